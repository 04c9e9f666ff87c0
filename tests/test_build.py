import glob
import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import golden
from mutascreen import jobs
from mutascreen.plans import build as build_module
from mutascreen.plans.build import STAGES, build, build_selections
from mutascreen.sources.stages import StageExistsError, input_version, write_stage
from mutascreen.sources.tables import InputSchemaError, require_columns
from mutascreen.columns import RESPONSES_REQUIRED


def test_rerun_completes_missing_stages_only(spark, scratch):
    inputs = golden.frames(spark)
    out = scratch + "/out"
    first = dict(build(spark, *inputs, out).collect())
    assert set(first) == set(STAGES) - {"observations"}
    # A run stopped early leaves only the first stages; a folder holding just
    # those stands in for it.
    partial = scratch + "/partial"
    for stage in ("ligands", "ligand_families", "approvals"):
        shutil.copytree(f"{out}/{stage}", f"{partial}/{stage}")
    again = dict(build(spark, *inputs, partial).collect())
    assert again == first
    assert dict(build(spark, *inputs, partial).collect()) == first


def test_named_selection_is_stored_beside_the_usual_stages(spark, scratch):
    inputs = golden.frames(spark)
    counts = dict(build(spark, *inputs, scratch, selections={"by_tissue": (1.0, ["gene", "tissue"])}).collect())
    assert set(counts) == set(STAGES) - {"observations"} | {"level_stats_by_tissue", "contrast_by_tissue"}
    saved = spark.read.parquet(f"{scratch}/level_stats_by_tissue")
    assert saved.columns[:3] == ["value", "gene", "tissue"] and saved.count() == counts["level_stats_by_tissue"] > 0
    with pytest.raises(ValueError, match="level_stats_2"):
        build(spark, *inputs, scratch, selections={"2": (2.0, ["gene"])})


def test_stage_is_not_replaced_unless_asked(spark, scratch):
    df = spark.range(3)
    write_stage(spark, df, scratch, "s")
    with pytest.raises(StageExistsError):
        write_stage(spark, spark.range(5), scratch, "s")
    assert spark.read.parquet(scratch + "/s").count() == 3
    write_stage(spark, spark.range(5), scratch, "s", overwrite=True)
    assert spark.read.parquet(scratch + "/s").count() == 5


def test_stopped_overwrite_is_not_taken_for_finished(spark, scratch):
    inputs = golden.frames(spark)
    out = scratch + "/out"
    first = dict(build(spark, *inputs, out).collect())
    # A stage without Spark's commit marker stands for an overwrite that stopped half-way.
    spark.range(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(out + "/stopped")
    os.rename(out + "/ligands", out + "/kept")
    os.rename(out + "/stopped", out + "/ligands")
    assert dict(build(spark, *inputs, out).collect()) == first


def _changed(inputs):
    """The same inputs with every response delivered twice, once with a smaller effect."""
    responses, *others = inputs
    return responses.unionByName(responses.withColumn("auc", F.col("auc") / 2)), *others


def _tables(spark, out):
    return {stage: sorted(map(repr, spark.read.parquet(f"{out}/{stage}").collect())) for stage in STAGES if stage != "observations"}


class Stopped(Exception):
    pass


@pytest.fixture(scope="module")
def builds(spark, tmp_path_factory):
    """A folder with the build of the usual inputs in ``old`` and that of changed ones in ``new``."""
    root = str(tmp_path_factory.mktemp("builds"))
    build(spark, *golden.frames(spark), root + "/old")
    build(spark, *_changed(golden.frames(spark)), root + "/new")
    return root


@pytest.mark.parametrize("stop_at", ["responses_raw", "mutations", "level_stats_2"])
def test_overwrite_stopped_anywhere_is_finished_by_a_rerun(spark, scratch, builds, monkeypatch, stop_at):
    new, out = _changed(golden.frames(spark)), scratch + "/out"
    shutil.copytree(builds + "/old", out)
    real = build_module.write_stage

    def stopping(spark, df, out, stage, **kwargs):
        if stage == stop_at:
            # Half of the stage's files are there, but not Spark's marker.
            df.limit(1).write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{out}/{stage}")
            raise Stopped
        return real(spark, df, out, stage, **kwargs)

    monkeypatch.setattr(build_module, "write_stage", stopping)
    with pytest.raises(Stopped):
        build(spark, *new, out, overwrite=True)
    monkeypatch.setattr(build_module, "write_stage", real)
    build(spark, *new, out)
    assert _tables(spark, out) == _tables(spark, builds + "/new") != _tables(spark, builds + "/old")


def test_stages_of_other_inputs_are_replaced_only_when_asked(spark, builds):
    before = _tables(spark, builds + "/old")
    with pytest.raises(StageExistsError, match="responses_raw"):
        build(spark, *_changed(golden.frames(spark)), builds + "/old")
    assert _tables(spark, builds + "/old") == before


def test_input_version_follows_the_files(spark, scratch):
    path = scratch + "/table"
    spark.range(5).write.parquet(path)
    version = input_version(spark.read.parquet(path))
    assert version == input_version(spark.read.parquet(path))
    assert version != input_version(spark.read.parquet(path).where("id > 2"))
    spark.range(5, 6).write.mode("append").parquet(path)
    assert version != input_version(spark.read.parquet(path))
    assert input_version(spark.range(4)) != input_version(spark.range(5))


def test_tables_of_every_selection(spark, scratch):
    inputs = golden.frames(spark)
    rows = {tuple(r)[:3]: r["n_rows"] for r in build_selections(spark, *inputs, scratch + "/s").collect()}
    assert len(rows) == 24
    usual = dict(build(spark, *inputs, scratch + "/usual").collect())
    eight = "_".join(build_module.KEYS)
    for stage in ("level_stats", "level_stats_0", "level_stats_1", "level_stats_2", "contrast"):
        assert rows[2, eight, stage] == usual[stage]
    assert rows[2, "", "selected_genes"] == 2 and rows[1, "", "selected_genes"] == 3
    contrast = spark.read.parquet(f"{scratch}/s/contrast_1_screen_id_gene_tissue_moa")
    assert contrast.count() == rows[1, "screen_id_gene_tissue_moa", "contrast"] > 0


def test_filters_on_any_key_skip_most_files(spark, scratch):
    """Dictionaries and Bloom filters let a reader skip the files without the value asked for."""
    stored = jobs.responses_layout(spark, __import__("compare").data_dir("sf0.1"), scratch, n_files=256)
    for key in ("depmap_id", "tissue", "name", "moa", "screen_id"):
        n_files = F.countDistinct(F.col("_metadata.file_path"))
        held = stored.select(key, "_metadata.file_path").where(F.col(key).isNotNull()).groupBy(key).agg(F.countDistinct("file_path").alias("n"))
        share = held.agg(F.avg("n")).first()[0] / stored.select(n_files).first()[0]
        assert share < (0.5 if key == "screen_id" else 0.25), (key, share)


def test_level_stats_files_stay_in_key_order(spark, scratch):
    jobs.level_stats_layout(spark, __import__("compare").data_dir("sf0.001"), scratch)
    files = glob.glob(scratch + "/level_stats/value=*/*.parquet")
    assert files
    for file in files:
        keys = [tuple((v is not None, v) for v in r.values()) for r in pq.read_table(file, columns=["screen_id", "gene", "tissue"]).to_pylist()]
        assert keys == sorted(keys)


def test_missing_or_mistyped_input_columns_fail_first(spark):
    responses = golden.frames(spark)[0]
    with pytest.raises(InputSchemaError, match="missing column depmap_id"):
        require_columns(responses.drop("depmap_id"), RESPONSES_REQUIRED, "screen_responses")
    with pytest.raises(InputSchemaError, match="auc is string"):
        require_columns(responses.withColumn("auc", F.col("auc").cast("string")), RESPONSES_REQUIRED, "r")


def test_layouts_prune_and_read_back(spark, scratch):
    d = __import__("compare").data_dir("sf0.001")
    stored = jobs.level_stats_layout(spark, d, scratch)
    plan = stored.where(F.col("value") == 2.0)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(value" in plan
    assert stored.where(F.col("value") == 2.0).count() == jobs.level_stats_2(spark, d).count()
    responses = jobs.responses_layout(spark, d, scratch + "/r")
    for col in ("depmap_id", "name", "tissue", "screen_id"):
        value = responses.where(F.col(col).isNotNull()).select(col).first()[0]
        filtered = responses.where(F.col(col) == value)
        plan = filtered._jdf.queryExecution().executedPlan().toString()
        assert f"EqualTo({col}," in plan
        assert filtered.count() == jobs.enriched_responses(spark, d).where(F.col(col) == value).count()

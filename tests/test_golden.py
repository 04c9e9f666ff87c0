import csv
import math

from pyspark.sql import functions as F

import golden
from mutascreen.columns import KEYS
from mutascreen.plans import approvals as AP
from mutascreen.plans import contrast as CO
from mutascreen.plans import ligands as LI
from mutascreen.plans import mutations as MU
from mutascreen.plans import responses as RE
from mutascreen.plans.build import build
from mutascreen.sources.originals import read_originals

EXPECTED_CONTRAST = {
    "alfa": dict(approved=1, case_number_of_records=2, control_number_of_records=4, diff_avg_lower_limit=-0.375,
                 diff_avg_slope=-2.0, diff_avg_r2=-0.25, diff_avg_auc=-0.5, diff_min_auc=-0.25, diff_max_auc=-0.75,
                 diff_avg_ec50=-3.0, diff_avg_ic50=-3.0),
    "beta": dict(approved=0, case_number_of_records=1, control_number_of_records=1, diff_avg_lower_limit=0.0,
                 diff_avg_slope=0.0, diff_avg_r2=0.0, diff_avg_auc=-0.25, diff_min_auc=-0.25, diff_max_auc=-0.25,
                 diff_avg_ec50=0.0, diff_avg_ic50=None),
}


def _inputs(spark):
    return golden.frames(spark)


def test_stage_sizes(spark):
    responses, lines, ligands, pages = _inputs(spark)
    enriched = RE.enrich_responses(responses, ligands, pages)
    cells = MU.current_mutation_cells(lines)
    selected = MU.selected_mutations(cells)
    stats = CO.level_stats(enriched, selected)
    assert LI.ligand_families(ligands).count() == 4
    assert AP.approvals(pages).count() == 6
    assert AP.approved_names(pages).count() == 5
    assert RE.responses_raw(responses).count() == 11
    assert enriched.count() == 15
    assert cells.count() == 18
    assert cells.where(F.col("value").isNull()).count() == 1
    assert sorted(r.gene for r in MU.genes_at_level(cells, 2.0).collect()) == ["G1", "G3"]
    assert selected.count() == 12
    assert CO.observations(enriched, selected).count() == 26
    assert stats.count() == 17
    assert [CO.level_slices(stats)[v].count() for v in (0.0, 1.0, 2.0)] == [5, 4, 5]
    assert stats.where(F.col("value").isNull()).agg(F.max("number_of_records")).first()[0] == 0


def test_family_lists(spark):
    _, _, ligands, _ = _inputs(spark)
    rows = {r.ligand_name: (r.family_types, r.family_names) for r in LI.ligand_families(ligands).collect()}
    assert rows["alfa"] == ("enzyme,gpcr", "Amines, trace,Kinases")
    assert rows["gamma"] == (None, None)
    assert rows[None] == ("enzyme", "Proteases")


def _check_contrast(rows):
    assert {r.name for r in rows} == set(EXPECTED_CONTRAST)
    for r in rows:
        assert (r.screen_id, r.gene, r.tissue) == ("S1", "G1", "LUNG")
        for col, want in EXPECTED_CONTRAST[r.name].items():
            got = r[col]
            assert (got is None and want is None) or math.isclose(got, want, abs_tol=1e-12), (r.name, col, got)


def test_contrast_values_one_pass(spark):
    responses, lines, ligands, pages = _inputs(spark)
    enriched = RE.enrich_responses(responses, ligands, pages)
    selected = MU.selected_mutations(MU.current_mutation_cells(lines))
    out = CO.mutation_contrast(enriched, selected)
    assert len(out.columns) == 64
    _check_contrast(out.collect())


def test_contrast_without_fan_out_and_null_safe(spark):
    responses, lines, ligands, pages = _inputs(spark)
    selected = MU.selected_mutations(MU.current_mutation_cells(lines))
    single = RE.enrich_responses(responses, ligands, pages, fan_out=False)
    assert single.count() == 10
    rows = {r.name: r for r in CO.mutation_contrast(single, selected).collect()}
    assert (rows["alfa"].case_number_of_records, rows["alfa"].control_number_of_records) == (1, 2)
    assert rows["alfa"].diff_avg_auc == -0.5
    enriched = RE.enrich_responses(responses, ligands, pages)
    names = {r.name for r in CO.mutation_contrast(enriched, selected, null_safe=True).collect()}
    assert names == {"alfa", "beta", "gamma"}


def test_build_stages_and_staged_contrast(spark, scratch):
    responses, lines, ligands, pages = _inputs(spark)
    counts = dict(build(spark, responses, lines, ligands, pages, scratch + "/out", with_observations=True).collect())
    assert counts == {
        "ligands": 6, "ligand_families": 4, "approvals": 6, "approved_names": 5, "responses_raw": 11,
        "responses": 15, "mutations": 18, "selected_genes": 2, "selected_mutations": 12, "observations": 26,
        "level_stats": 17, "level_stats_0": 5, "level_stats_1": 4, "level_stats_2": 5, "contrast": 2,
    }
    staged = spark.read.parquet(scratch + "/out/contrast")
    assert staged.columns[:len(KEYS)] == list(KEYS)
    _check_contrast(staged.collect())


def test_original_files_give_the_same_contrast(spark, scratch):
    """The four inputs as plain files: CSV with dotted and missing fields, a matrix and a text."""
    with open(scratch + "/curves.csv", "w", newline="") as f:
        out = csv.writer(f)
        out.writerow(["broad_id", "depmap_id", "ccle_name", "screen_id", "upper_limit", "lower_limit", "slope", "r2", "auc", "ec50", "ic50",
                      "name", "moa", "target", "disease.area", "indication", "smiles", "phase", "passed_str_profiling", "row_name"])
        for r in golden.RESPONSES:
            ic50 = "Infinity" if r[7] == golden.INF else r[7]
            out.writerow([f"BRD-{r[8]}", *r[:2], "S1", 1.0, *r[2:7], ic50, *r[8:11], "oncology", "NA", "CC", "Launched", str(r[11]).upper(), r[12]])
    with open(scratch + "/ligands.csv", "w", newline="") as f:
        csv.writer(f).writerows([("family_type", "family_name", "ligand_name"), *golden.LIGANDS])
    for name, text in (("matrix.csv", "\n".join(golden.MATRIX) + "\n"), ("approved.txt", golden.PAGE_TEXT.replace("\n", "\r\n"))):
        with open(f"{scratch}/{name}", "w", newline="") as f:
            f.write(text)
    inputs = read_originals(spark, *(f"{scratch}/{name}" for name in ("curves.csv", "matrix.csv", "ligands.csv", "approved.txt")))
    counts = dict(build(spark, *inputs, scratch + "/out").collect())
    assert counts["responses"] == 15 and counts["mutations"] == 18 and counts["level_stats"] == 17
    _check_contrast(spark.read.parquet(scratch + "/out/contrast").collect())
    assert dict(build(spark, *inputs, scratch + "/out").collect()) == counts

"""The whole batch: raw tables to every saved stage, with row counts.

Stages are written in dependency order and later stages read earlier
ones back from storage, which cuts the lineage: losing an executor late in
the run recomputes from saved stages, not from the raw inputs.

Each stage carries the version of all that it was made from: the inputs it reads, the
stages before it, and its settings. A rerun keeps the stages whose version is unchanged
and writes the others, so tables of different inputs never mix, wherever a run stopped.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mutascreen.columns import FOUR_KEYS, KEYS, LEVEL, RESPONSE_FILTER_COLUMNS, stat_names
from mutascreen.operators.joins import pair_cohorts
from mutascreen.operators.stats import differences
from mutascreen.plans import approvals as AP
from mutascreen.plans import contrast as CO
from mutascreen.plans import ligands as LI
from mutascreen.plans import mutations as MU
from mutascreen.plans import responses as RE
from mutascreen.sources.layouts import clustered, laid_out, recurring_numbers
from mutascreen.sources.stages import (
    StageExistsError,
    input_version,
    is_finished,
    read_text,
    stage_path,
    version_of,
    write_stage,
    write_text,
)

STAGES = (
    "ligands", "ligand_families", "approvals", "approved_names", "responses_raw", "responses",
    "mutations", "selected_genes", "selected_mutations", "observations", "level_stats",
    "level_stats_0", "level_stats_1", "level_stats_2", "contrast",
)
# Columns that get Parquet bloom filters in the enriched responses, so an
# equality filter on any of them skips row groups without the value.
RESPONSE_BLOOM_COLUMNS = tuple(c for c in RESPONSE_FILTER_COLUMNS if c != "approved")
# Keys that the enriched responses are clustered by: cell lines within tissues,
# compounds within mechanisms (which also decide targets and families), and screens.
RESPONSE_CLUSTERS = (("tissue", "depmap_id"), ("moa", "name"), ("screen_id",))


def layout_responses(enriched: DataFrame, n_files: int | None = None) -> dict:
    """Write arguments that lay enriched responses out for key filters."""
    return {
        "df": clustered(enriched, RESPONSE_CLUSTERS, ("screen_id", "name", "depmap_id"), ("approved",), n_files),
        "partition_by": ("approved",),
        "bloom_filters": RESPONSE_BLOOM_COLUMNS,
    }


# A cell line without damage in a gene gives the same statistics as for the next such gene.
STATS_OPTIONS = recurring_numbers(stat_names())


def stored_level_stats(enriched: DataFrame, selected: DataFrame, keys: Sequence[str] = KEYS) -> dict:
    """Level statistics and the write arguments that partition them by level, clustered by leading keys.

    They come out clustered, so they are neither shuffled nor stored before.
    """
    stats = CO.level_stats(enriched, selected, keys, clustered=True)
    return {"df": laid_out(stats, sort_by=(LEVEL, *keys)), "partition_by": (LEVEL,), "options": STATS_OPTIONS}


def read_level_stats(spark: SparkSession, path: str, keys: Sequence[str] = KEYS) -> DataFrame:
    """Statistics saved partitioned by level, columns in their usual order."""
    df = spark.read.option("basePath", path).parquet(path)
    return df.select(F.col(LEVEL).cast("double").alias(LEVEL), *keys, "number_of_records", *stat_names())


def read_responses(spark: SparkSession, path: str, columns) -> DataFrame:
    """Enriched responses saved partitioned by approval, columns in their usual order."""
    df = spark.read.option("basePath", path).parquet(path)
    return df.select(*[F.col(c).cast("int").alias(c) if c == "approved" else F.col(c) for c in columns])


class BuildRun:
    """Writes the stages that are missing or were made from something else.

    A stage made from other inputs is replaced only with ``overwrite``. That leave is
    noted with the inputs it was given for, so a rerun after a stop may finish the job.
    """

    def __init__(self, spark: SparkSession, out: str, inputs: Mapping[str, DataFrame], overwrite: bool):
        self.spark, self.out, self.overwrite = spark, out.rstrip("/"), overwrite
        self.versions = {f"input {name}": input_version(df) for name, df in inputs.items()}
        leave, given = f"{self.out}/_replacing", version_of(*self.versions.values())
        if overwrite:
            write_text(spark, leave, given)
        self.may_replace = overwrite or read_text(spark, leave) == given
        self.counts: dict[str, int] = {}

    def save(self, stage: str, make: Callable[[], DataFrame | dict], reads: Sequence[str], *, settings: str = "",
             layout: Callable[[DataFrame], dict] | None = None, reader: Callable[[str], DataFrame] | None = None) -> DataFrame:
        """The stage as stored, written first if need be; ``reads`` names the inputs and stages it is made from.

        ``make`` gives its rows, or these as ``df`` among the arguments to write them with.
        """
        path = stage_path(self.out, stage)
        version = self.versions[stage] = version_of(stage, settings, *[self.versions[r] for r in reads])
        if self.overwrite or not is_finished(self.spark, path, version):
            begun = f"{self.out}/_attempts/{stage}.version"
            if is_finished(self.spark, path) and not self.may_replace and read_text(self.spark, begun) != version:
                raise StageExistsError(f"stage {stage} at {path} was made from other inputs or settings; ask to overwrite it")
            write_text(self.spark, begun, version)
            made = make()
            arguments = dict(made) if isinstance(made, dict) else {"df": made}
            write_stage(self.spark, arguments.pop("df"), self.out, stage, overwrite=True, layout=layout, inputs=version, **arguments)
        saved = reader(path) if reader else self.spark.read.parquet(path)
        self.counts[stage] = saved.count()
        return saved


def _paired(slices: Mapping[int, DataFrame], keys: Sequence[str]) -> DataFrame:
    return differences(pair_cohorts(slices[2].drop(LEVEL), slices[0].drop(LEVEL), list(keys)), stat_names())


def _responses_and_cells(run: BuildRun, responses: DataFrame, lines: DataFrame, ligands: DataFrame,
                         pages: DataFrame) -> tuple[Callable[[], DataFrame], Callable[[], DataFrame]]:
    """How to save the two stages that all statistics are made from."""
    columns = RE.enrich_responses(responses, ligands, pages).columns
    return (
        lambda: run.save("responses", lambda: RE.enrich_responses(responses, ligands, pages),
                         ["input responses", "input ligands", "input pages"], layout=layout_responses,
                         reader=lambda p: read_responses(run.spark, p, columns)),
        lambda: run.save("mutations", lambda: MU.current_mutation_cells(lines), ["input lines"]),
    )


def _statistics(run: BuildRun, enriched: DataFrame, cells: str, selected: DataFrame, keys: Sequence[str],
                named: Callable[[str], str]) -> None:
    """Save the statistics by level, their slices and the contrast; ``cells`` is the stage of ``selected``."""
    settings, stats_stage = ",".join(keys), named("level_stats")
    stats = run.save(stats_stage, lambda: stored_level_stats(enriched, selected, keys), ["responses", cells], settings=settings,
                     reader=lambda p: read_level_stats(run.spark, p, keys))
    slices = {
        level: run.save(named(f"level_stats_{level}"), lambda v=level: {"df": stats.where(F.col(LEVEL) == float(v)), "options": STATS_OPTIONS}, [stats_stage])
        for level in (0, 1, 2)
    }
    run.save(named("contrast"), lambda: _paired(slices, keys), [named("level_stats_0"), named("level_stats_2")])


def build(spark: SparkSession, responses: DataFrame, lines: DataFrame, ligands: DataFrame, pages: DataFrame,
          out: str, *, overwrite: bool = False, with_observations: bool = False,
          selections: Mapping[str, tuple[float, Sequence[str]]] | None = None) -> DataFrame:
    """Write every stage under ``out`` and return ``(stage, n_rows)`` per stage.

    Finished stages are kept, so a rerun after a stop only writes what is missing or
    was made from other inputs; ``overwrite`` writes all anew. ``observations``, the
    response-mutation join, is written only when asked for. Each of the named
    ``selections``, a level that genes must reach and grouping keys, adds the
    stages ``level_stats_<name>`` and ``contrast_<name>``.
    """
    if taken := {f"level_stats_{name}" for name in selections or {}} & set(STAGES):
        raise ValueError(f"selections would replace the stages {', '.join(sorted(taken))}")
    run = BuildRun(spark, out, {"responses": responses, "lines": lines, "ligands": ligands, "pages": pages}, overwrite)
    save_responses, save_cells = _responses_and_cells(run, responses, lines, ligands, pages)
    run.save("ligands", lambda: ligands, ["input ligands"])
    run.save("ligand_families", lambda: LI.ligand_families(ligands), ["input ligands"])
    run.save("approvals", lambda: AP.approvals(pages), ["input pages"])
    run.save("approved_names", lambda: AP.approved_names(pages), ["input pages"])
    run.save("responses_raw", lambda: RE.responses_raw(responses), ["input responses"])
    enriched, cells = save_responses(), save_cells()
    run.save("selected_genes", lambda: MU.genes_at_level(cells, 2.0), ["mutations"])
    selected = run.save("selected_mutations", lambda: MU.selected_mutations(cells, 2.0), ["mutations"])
    if with_observations:
        run.save("observations", lambda: CO.observations(enriched, selected), ["responses", "selected_mutations"])
    _statistics(run, enriched, "selected_mutations", selected, KEYS, lambda stage: stage)
    for name, (level, keys) in (selections or {}).items():
        chosen, settings = MU.selected_mutations(cells, level), f"{level} {','.join(keys)}"
        run.save(f"level_stats_{name}", lambda: CO.level_stats(enriched, chosen, keys), ["responses", "mutations"], settings=settings)
        run.save(f"contrast_{name}", lambda: CO.mutation_contrast(enriched, chosen, keys), ["responses", "mutations"], settings=settings)
    return spark.createDataFrame(list(run.counts.items()), "stage string, n_rows bigint")


def build_selections(spark: SparkSession, responses: DataFrame, lines: DataFrame, ligands: DataFrame, pages: DataFrame,
                     out: str, *, levels: Sequence[int] = (1, 2), key_lists: Sequence[Sequence[str]] = (KEYS, FOUR_KEYS),
                     overwrite: bool = False) -> DataFrame:
    """Write all tables for every level that genes must reach and every list of grouping keys.

    Per level these are ``selected_genes`` and ``selected_mutations``, and per level and key
    list ``level_stats``, its three slices and ``contrast``. A table's folder is named
    after its level and key list, as in ``contrast_2_screen_id_gene``. Returns
    ``selection_level``, ``key_list``, ``stage`` and ``n_rows`` of each.
    """
    run = BuildRun(spark, out, {"responses": responses, "lines": lines, "ligands": ligands, "pages": pages}, overwrite)
    save_responses, save_cells = _responses_and_cells(run, responses, lines, ligands, pages)
    enriched, cells = save_responses(), save_cells()
    written: list[tuple[int, str, str, str]] = []

    def named(stage: str, level: int, key_list: str = "") -> str:
        name = "_".join(x for x in (stage, str(level), key_list) if x)
        if (row := (level, key_list, stage, name)) not in written:
            written.append(row)
        return name

    for level in levels:
        run.save(named("selected_genes", level), lambda: MU.genes_at_level(cells, float(level)), ["mutations"])
        selection = named("selected_mutations", level)
        selected = run.save(selection, lambda: MU.selected_mutations(cells, float(level)), ["mutations"])
        for keys in key_lists:
            _statistics(run, enriched, selection, selected, keys, lambda stage: named(stage, level, "_".join(keys)))
    rows = [(level, key_list, stage, run.counts[name]) for level, key_list, stage, name in written]
    return spark.createDataFrame(rows, "selection_level int, key_list string, stage string, n_rows bigint")

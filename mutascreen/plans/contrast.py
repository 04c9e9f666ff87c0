"""Responses paired with mutation cells: per-level statistics and the contrast.

The response-mutation join (every passing response times every selected
cell of its cell line) is the largest intermediate of the whole job. The
statistics never materialise it: responses are first reduced to partial
statistics per cell line and fact-side key, and these are merged with the
cells of their line at hand (see ``mutascreen.operators.merging``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mutascreen.columns import CASE_LEVEL, CONTROL_LEVEL, FOUR_KEYS, KEYS, LEVEL, MEASURES, stat_names
from mutascreen.operators.merging import Merge, merged_over_features
from mutascreen.operators.stats import effect_sizes, joined_level_stats, one_pass_contrast, split_levels

CELL_COLUMNS = ("depmap_id", LEVEL, "gene")


def observations(enriched: DataFrame, selected: DataFrame) -> DataFrame:
    """Every enriched response paired with every selected cell of its cell line.

    The join is by sort and merge, for the reason given at ``merged_over_features``.
    """
    cells = selected.select("depmap_id", "variable", LEVEL, "gene")
    return enriched.join(cells.hint("merge"), "depmap_id").select(*enriched.columns, "variable", LEVEL, "gene")


def observation_counts(enriched: DataFrame, selected: DataFrame) -> DataFrame:
    """Size of the response-mutation join per gene and level, without building it.

    ``per_line`` holds one row per cell line, so no join key is hot on that
    side; adaptive execution broadcasts it when its measured size is small.
    """
    per_line = enriched.groupBy("depmap_id").agg(F.count(F.lit(1)).alias("n"))
    joined = selected.select(*CELL_COLUMNS).join(per_line, "depmap_id")
    return joined.groupBy("gene", LEVEL).agg(F.sum("n").cast("bigint").alias("n_rows"),
                                             F.countDistinct("depmap_id").alias("n_responses"))


def level_stats(enriched: DataFrame, selected: DataFrame, keys=KEYS, measures=MEASURES, clustered: bool = False) -> DataFrame:
    """Statistics per mutation level and keys over the response-mutation pairs.

    ``number_of_records`` counts pairs with a non-NULL level; groups with a
    NULL level are kept with count 0. If ``clustered``, each partition covers a narrow
    range of the leading keys, as a table stored for filters on them needs.
    """
    return joined_level_stats(enriched, selected.select(*CELL_COLUMNS), "depmap_id", keys, LEVEL, measures, clustered=clustered)


def level_slices(stats: DataFrame, levels=(0.0, 1.0, 2.0)) -> dict:
    """The statistics rows at each level; NULL-level groups are in no slice."""
    return split_levels(stats, LEVEL, levels)


def mutation_contrast(enriched: DataFrame, selected: DataFrame, keys=KEYS, measures=MEASURES,
                      case: float = CASE_LEVEL, control: float = CONTROL_LEVEL, null_safe: bool = False) -> DataFrame:
    """Case-level minus control-level statistics per key tuple present at both levels."""
    return one_pass_contrast(enriched, selected.select(*CELL_COLUMNS), "depmap_id", keys, LEVEL,
                             case, control, measures, null_safe)


def contrast_effect_sizes(enriched: DataFrame, selected: DataFrame, keys=KEYS, measures=MEASURES,
                          case: float = CASE_LEVEL, control: float = CONTROL_LEVEL) -> DataFrame:
    """Per contrast group and measure: cohort means, variances and standardized difference.

    The groups are those of ``mutation_contrast``; the raw differences of
    that table are put on a common scale (Cohen's d, Hedges' g), so groups
    can be ranked by effect rather than by the units of each measure. A
    response counts once where several matrix headers share a gene.
    """
    return effect_sizes(enriched, selected.select(*CELL_COLUMNS).distinct(), "depmap_id", keys, LEVEL,
                        case, control, measures)


def gene_effect_ranking(effects: DataFrame, top: int = 10) -> DataFrame:
    """Per screen, mechanism and measure, the ``top`` genes by absolute Hedges' g.

    A gene scores its largest absolute g, rounded to 4 decimals, and is listed
    with every contrast group that reaches it. Genes with equal scores share a
    rank, so more than ``top`` may be listed; a score of 0 is not.
    """
    by = ["screen_id", "moa", "measure"]
    scored = effects.withColumn("score", F.round(F.abs("hedges_g"), 4)).where("score > 0")
    best = scored.withColumn("best", F.max("score").over(Window.partitionBy(*by, "gene"))).where("score = best")
    group = F.struct("tissue", "name", F.col("case_n").alias("n_case"), F.col("control_n").alias("n_control"), "hedges_g")
    genes = best.groupBy(*by, "gene", "score").agg(F.collect_list(group).alias("groups"))
    ranked = genes.withColumn("rank", F.rank().over(Window.partitionBy(*by).orderBy(F.desc("score")))).where(F.col("rank") <= top)
    return ranked.select(*by, "rank", "gene", F.inline("groups"))


def unpaired_contrast_groups(enriched: DataFrame, selected: DataFrame, keys=KEYS, case: float = CASE_LEVEL,
                             control: float = CONTROL_LEVEL) -> DataFrame:
    """Case and control groups of the statistics that the contrast drops, with the reason.

    ``null_key`` when a key is NULL, else ``no_partner`` when the key tuple
    lacks the other level. Both levels of a key tuple are counted together.
    """
    fact_keys = [k for k in keys if k in enriched.columns]
    rows = enriched.groupBy("depmap_id", *fact_keys).agg(F.count(F.lit(1)).alias("n"))
    grouped = merged_over_features(rows, selected.select(*CELL_COLUMNS), "depmap_id", keys, LEVEL, Merge(["n"]),
                                   {"case_": case, "control_": control}, paired=False)
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    unpaired = grouped.where(any_null | F.col("case_n").isNull() | F.col("control_n").isNull())
    levels = F.array(*[F.struct(F.lit(level).alias(LEVEL), F.col(name).alias("number_of_records"))
                       for level, name in ((case, "case_n"), (control, "control_n"))])
    reason = F.when(any_null, F.lit("null_key")).otherwise(F.lit("no_partner"))
    return (unpaired.select(*keys, reason.alias("reason"), F.inline(levels)).where(F.col("number_of_records").isNotNull())
            .select(*keys, LEVEL, "number_of_records", "reason"))


def _stat_sql(m: str, f: str) -> str:
    if f == "avg":
        return f"CASE WHEN isnan(avg({m})) THEN NULL ELSE avg({m}) END AS avg_{m}"
    return f"{f}({m}) AS {f}_{m}"


def _level_stats_sql(keys) -> str:
    cols = ", ".join(keys)
    stats = ",\n       ".join(_stat_sql(m, f) for f in ("avg", "min", "max") for m in MEASURES)
    return (f"SELECT value, {cols}, count(value) AS number_of_records,\n       {stats}\n"
            f"FROM observation_rows GROUP BY value, {cols}")


def _contrast_sql(keys) -> str:
    stats = stat_names()
    head = ", ".join(f"a.{k}" for k in keys)
    case = ", ".join(["a.number_of_records AS case_number_of_records"] + [f"a.{s} AS case_{s}" for s in stats])
    control = ", ".join(["b.number_of_records AS control_number_of_records"] + [f"b.{s} AS control_{s}" for s in stats])
    diffs = ", ".join(f"CASE WHEN isnan(a.{s} - b.{s}) THEN NULL ELSE a.{s} - b.{s} END AS diff_{s}" for s in stats)
    cond = " AND ".join(f"a.{k} = b.{k}" for k in keys)
    return (f"SELECT {head}, {case}, {control}, {diffs}\n"
            f"FROM level_stat_rows a JOIN level_stat_rows b ON {cond}\nWHERE a.value = 2 AND b.value = 0")


# Reference SQL pieces (DuckDB). The full queries prepend the approval,
# enrichment and matrix common table expressions; see ``jobs.reference_sql``.
OBSERVATIONS_CTE = """
observation_rows AS (
  SELECT e.*, s.variable, s.value, s.gene FROM enriched e JOIN selected_cells s ON e.depmap_id = s.depmap_id
)"""

OBSERVATIONS_SELECT = "SELECT * FROM observation_rows"

OBSERVATION_COUNTS_SELECT = """
SELECT gene, value, count(*) AS n_rows, count(DISTINCT depmap_id) AS n_responses
FROM observation_rows GROUP BY gene, value"""

LEVEL_STATS_SELECT = _level_stats_sql(KEYS)
LEVEL_STATS_FOUR_KEYS_SELECT = _level_stats_sql(FOUR_KEYS)
LEVEL_STATS_CTE = ",\nlevel_stat_rows AS (\n" + LEVEL_STATS_SELECT + "\n)"
LEVEL_STATS_FOUR_KEYS_CTE = ",\nlevel_stat_rows AS (\n" + LEVEL_STATS_FOUR_KEYS_SELECT + "\n)"
MUTATION_CONTRAST_SELECT = _contrast_sql(KEYS)
MUTATION_CONTRAST_FOUR_KEYS_SELECT = _contrast_sql(FOUR_KEYS)

UNPAIRED_CONTRAST_GROUPS_SELECT = """
SELECT s.screen_id, s.gene, s.tissue, s.moa, s.name, s.family_types, s.family_names, s.approved,
       s.value, s.number_of_records,
       CASE WHEN s.screen_id IS NULL OR s.gene IS NULL OR s.tissue IS NULL OR s.moa IS NULL OR s.name IS NULL
                 OR s.family_types IS NULL OR s.family_names IS NULL OR s.approved IS NULL THEN 'null_key'
            ELSE 'no_partner' END AS reason
FROM level_stat_rows s
WHERE s.value IN (0, 2) AND NOT EXISTS (
  SELECT 1 FROM level_stat_rows a JOIN level_stat_rows b
    ON a.screen_id = b.screen_id AND a.gene = b.gene AND a.tissue = b.tissue AND a.moa = b.moa AND a.name = b.name
   AND a.family_types = b.family_types AND a.family_names = b.family_names AND a.approved = b.approved
  WHERE a.value = 2 AND b.value = 0
    AND a.screen_id = s.screen_id AND a.gene = s.gene AND a.tissue = s.tissue AND a.moa = s.moa AND a.name = s.name
    AND a.family_types = s.family_types AND a.family_names = s.family_names AND a.approved = s.approved)"""


def _effect_sizes_sql(keys) -> str:
    """Pair the level-2 and level-0 moments on all keys, one branch per measure."""
    cols = ", ".join(keys)
    moments = ",\n       ".join(
        f"count({m}) AS n_{m}, CASE WHEN isnan(avg({m})) THEN NULL ELSE avg({m}) END AS mean_{m}, "
        f"CASE WHEN count({m}) FILTER (WHERE isinf({m})) > 0 THEN NULL "
        f"ELSE var_pop(CASE WHEN isinf({m}) THEN NULL ELSE {m} END) * count({m}) END AS m2_{m}"
        for m in MEASURES)
    cte = (f",\nmoment_rows AS (\nSELECT value, {cols}, count(*) AS n_rows,\n       {moments}\n"
           f"FROM observation_rows GROUP BY value, {cols}\n)")
    head = ", ".join(f"a.{k}" for k in keys)
    cond = " AND ".join(f"a.{k} = b.{k}" for k in keys)
    branches = []
    for m in MEASURES:
        n1, n0, dof = f"a.n_{m}", f"b.n_{m}", f"(a.n_{m} + b.n_{m} - 2)"
        pooled = (f"CASE WHEN {n1} > 0 AND {n0} > 0 AND {dof} > 0 "
                  f"THEN sqrt((a.m2_{m} + b.m2_{m}) / {dof}) END")
        diff = f"CASE WHEN isnan(a.mean_{m} - b.mean_{m}) THEN NULL ELSE a.mean_{m} - b.mean_{m} END"
        d = f"CASE WHEN {pooled} > 0 THEN ({diff}) / ({pooled}) END"
        branches.append(
            f"SELECT {head}, '{m}' AS measure, {n1} AS case_n, {n0} AS control_n, "
            f"a.mean_{m} AS case_mean, b.mean_{m} AS control_mean, "
            f"CASE WHEN {n1} > 1 THEN a.m2_{m} / ({n1} - 1) END AS case_variance, "
            f"CASE WHEN {n0} > 1 THEN b.m2_{m} / ({n0} - 1) END AS control_variance, "
            f"{diff} AS mean_difference, {pooled} AS pooled_sd, {d} AS cohens_d, "
            f"({d}) * (1 - 3.0 / (4.0 * ({n1} + {n0}) - 9)) AS hedges_g\n"
            f"FROM moment_rows a JOIN moment_rows b ON {cond}\nWHERE a.value = 2 AND b.value = 0")
    return cte, "\nUNION ALL\n".join(branches)


CONTRAST_EFFECT_SIZES_CTE, CONTRAST_EFFECT_SIZES_SELECT = _effect_sizes_sql(KEYS)

# ``effect_rows`` holds the rows of the effect-size query.
GENE_EFFECT_RANKING_SELECT = """
SELECT screen_id, moa, measure, rank, gene, tissue, name, case_n AS n_case, control_n AS n_control, hedges_g
FROM (
  SELECT e.*, g.best, g.rank FROM effect_rows e JOIN (
    SELECT *, CAST(rank() OVER (PARTITION BY screen_id, moa, measure ORDER BY best DESC) AS INTEGER) AS rank
    FROM (SELECT screen_id, moa, measure, gene, max(round(abs(hedges_g), 4)) AS best FROM effect_rows
          WHERE hedges_g IS NOT NULL GROUP BY ALL)
  ) g USING (screen_id, moa, measure, gene)
)
WHERE rank <= 10 AND best > 0 AND round(abs(hedges_g), 4) = best"""

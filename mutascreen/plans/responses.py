"""Dose-response curves: loading, quality filter, enrichment and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mutascreen.columns import DROPPED_RESPONSE_COLUMNS, MEASURES
from mutascreen.functions.text import after_first, nan_to_null
from mutascreen.operators.joins import lookup_join, match_any
from mutascreen.operators.stats import grouped_stats
from mutascreen.operators.versions import latest_versions
from mutascreen.plans.approvals import approved_names
from mutascreen.plans.ligands import ligand_families

VERSION_KEYS = ("row_name", "measured_at")


def _doubles_without_nan(df: DataFrame) -> list:
    return [nan_to_null(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, T.DoubleType) else F.col(f"`{f.name}`")
            for f in df.schema.fields]


def responses_raw(responses: DataFrame) -> DataFrame:
    """All rows, ``target`` renamed ``targets`` and ``disease.area`` ``disease_area``, NaN as NULL, plus ``tissue``.

    ``tissue`` is the text of ``ccle_name`` after its first underscore, NULL
    when there is none.
    """
    clean = responses.select(*_doubles_without_nan(responses)).withColumnsRenamed({"target": "targets", "disease.area": "disease_area"})
    return clean.withColumn("tissue", after_first("ccle_name", "_"))


def quality_filter(responses: DataFrame, flag: str = "passed_str_profiling") -> DataFrame:
    """Rows whose quality flag is true; false and NULL are removed."""
    return responses.where(F.col(flag))


def tissue_suffix(responses: DataFrame) -> DataFrame:
    """Distinct cell-line names (NULL included) with their tissue."""
    return responses.select("ccle_name").distinct().select("ccle_name", after_first("ccle_name", "_").alias("tissue"))


def enrich_responses(responses: DataFrame, ligands: DataFrame, pages: DataFrame, fan_out: bool = True) -> DataFrame:
    """Passing responses with tissue, ligand family labels and the approval flag.

    A row repeats once per approved ``(generic, brand)`` pair whose generic or
    brand equals its name exactly (``approved = 1``), or appears once with
    ``approved = 0``. ``fan_out=False`` keeps one row per response instead.
    """
    raw = quality_filter(responses_raw(responses))
    kept = raw.drop(*DROPPED_RESPONSE_COLUMNS)
    with_families = lookup_join(kept, ligand_families(ligands), "name", "ligand_name")
    return match_any(with_families, approved_names(pages), "name", ["generic", "brand"], "approved", fan_out)


def compound_screen_stats(responses: DataFrame) -> DataFrame:
    """Statistics per screen and compound over passing rows, no mutation join."""
    return grouped_stats(quality_filter(responses), ["screen_id", "name"], MEASURES)


def response_quality_report(responses: DataFrame) -> DataFrame:
    """Per screen: rows, passing, failing, unflagged, unnamed, repeated and non-finite rows.

    Repeats are counted after one shuffle on the whole row (NaN equal to NaN);
    every other count is a sum over the grouped rows.
    """
    flag = F.col("passed_str_profiling")
    nonfinite = None
    for m in MEASURES:
        c = F.coalesce(F.isnan(m) | F.col(m).isin(float("inf"), float("-inf")), F.lit(False))
        nonfinite = c if nonfinite is None else nonfinite | c
    rows = responses.groupBy(*responses.columns).agg(F.count(F.lit(1)).alias("__copies"))
    n = F.col("__copies")
    return rows.groupBy("screen_id").agg(
        F.sum(n).alias("n_rows"),
        F.sum(F.when(flag, n).otherwise(0)).alias("n_passed"),
        F.sum(F.when(~flag, n).otherwise(0)).alias("n_failed"),
        F.sum(F.when(flag.isNull(), n).otherwise(0)).alias("n_flag_null"),
        F.sum(F.when(F.col("name").isNull(), n).otherwise(0)).alias("n_name_null"),
        F.sum(n - 1).alias("n_repeated"),
        F.sum(F.when(nonfinite, n).otherwise(0)).alias("n_nonfinite"),
    ).select("screen_id", *[F.col(c).cast("bigint") for c in
                            ("n_rows", "n_passed", "n_failed", "n_flag_null", "n_name_null", "n_repeated", "n_nonfinite")])


def response_versions_merge(responses: DataFrame) -> DataFrame:
    """Current version of each curve: the latest ``loaded_at`` per row name and time."""
    return latest_versions(responses, VERSION_KEYS, "loaded_at")


def responses_without_mutations(responses: DataFrame, matrix_cell_lines: DataFrame) -> DataFrame:
    """Cell lines with passing rows but no matrix line, with their passing row count."""
    passing = quality_filter(responses).groupBy("depmap_id").agg(F.count(F.lit(1)).alias("n_rows"))
    return passing.join(matrix_cell_lines.select("depmap_id").distinct(), "depmap_id", "left_anti")


# Reference SQL (DuckDB, over the raw tables as views).
RESPONSES_RAW_SQL = """
SELECT broad_id, depmap_id, ccle_name, screen_id,
       CASE WHEN isnan(upper_limit) THEN NULL ELSE upper_limit END AS upper_limit,
       CASE WHEN isnan(lower_limit) THEN NULL ELSE lower_limit END AS lower_limit,
       CASE WHEN isnan(slope) THEN NULL ELSE slope END AS slope,
       CASE WHEN isnan(r2) THEN NULL ELSE r2 END AS r2,
       CASE WHEN isnan(auc) THEN NULL ELSE auc END AS auc,
       CASE WHEN isnan(ec50) THEN NULL ELSE ec50 END AS ec50,
       CASE WHEN isnan(ic50) THEN NULL ELSE ic50 END AS ic50,
       name, moa, target AS targets, disease_area, indication, smiles, phase, passed_str_profiling,
       row_name, measured_at, loaded_at,
       CASE WHEN strpos(ccle_name, '_') > 0 THEN substring(ccle_name, strpos(ccle_name, '_') + 1) END AS tissue
FROM screen_responses"""

QUALITY_FILTER_SQL = """
SELECT * FROM screen_responses WHERE passed_str_profiling"""

TISSUE_SUFFIX_SQL = """
SELECT ccle_name, CASE WHEN strpos(ccle_name, '_') > 0 THEN substring(ccle_name, strpos(ccle_name, '_') + 1) END AS tissue
FROM (SELECT DISTINCT ccle_name FROM screen_responses)"""

ENRICHED_RESPONSES_CTE = """
raw_responses AS (""" + RESPONSES_RAW_SQL + """
), families AS (
  SELECT ligand_name,
         CASE WHEN count(family_type) > 0
              THEN array_to_string(list_sort(list_distinct(list(family_type) FILTER (WHERE family_type IS NOT NULL))), ',')
         END AS family_types,
         CASE WHEN count(family_name) > 0
              THEN array_to_string(list_sort(list_distinct(list(family_name) FILTER (WHERE family_name IS NOT NULL))), ',')
         END AS family_names
  FROM ligand_interactions GROUP BY ligand_name
), enriched AS (
  SELECT r.broad_id, r.depmap_id, r.ccle_name, r.screen_id, r.lower_limit, r.slope, r.r2, r.auc, r.ec50, r.ic50,
         r.name, r.moa, r.targets, r.disease_area, r.indication, r.measured_at, r.loaded_at, r.tissue,
         f.ligand_name, f.family_types, f.family_names,
         CAST(coalesce(r.name = p.generic OR r.name = p.brand, false) AS INTEGER) AS approved
  FROM raw_responses r
  LEFT JOIN families f ON r.name = f.ligand_name
  LEFT JOIN approved_pairs p ON r.name = p.generic OR r.name = p.brand
  WHERE r.passed_str_profiling
)"""

COMPOUND_SCREEN_STATS_SQL = """
SELECT screen_id, name, count(*) AS number_of_records,
""" + ",\n".join(
    [f"  CASE WHEN isnan(avg(CASE WHEN isnan({m}) THEN NULL ELSE {m} END)) THEN NULL "
     f"ELSE avg(CASE WHEN isnan({m}) THEN NULL ELSE {m} END) END AS avg_{m}" for m in MEASURES]
    + [f"  min(CASE WHEN isnan({m}) THEN NULL ELSE {m} END) AS min_{m}" for m in MEASURES]
    + [f"  max(CASE WHEN isnan({m}) THEN NULL ELSE {m} END) AS max_{m}" for m in MEASURES]) + """
FROM screen_responses WHERE passed_str_profiling GROUP BY screen_id, name"""

RESPONSE_QUALITY_REPORT_SQL = """
WITH copies AS (
  SELECT screen_id, passed_str_profiling, name,
         (isnan(lower_limit) OR isinf(lower_limit) OR isnan(slope) OR isinf(slope) OR isnan(r2) OR isinf(r2)
          OR isnan(auc) OR isinf(auc) OR isnan(ec50) OR isinf(ec50) OR isnan(ic50) OR isinf(ic50)) AS nonfinite,
         count(*) AS n
  FROM screen_responses GROUP BY ALL
)
SELECT screen_id, sum(n) AS n_rows,
       sum(CASE WHEN passed_str_profiling THEN n ELSE 0 END) AS n_passed,
       sum(CASE WHEN NOT passed_str_profiling THEN n ELSE 0 END) AS n_failed,
       sum(CASE WHEN passed_str_profiling IS NULL THEN n ELSE 0 END) AS n_flag_null,
       sum(CASE WHEN name IS NULL THEN n ELSE 0 END) AS n_name_null,
       (SELECT count(*) FROM screen_responses s WHERE s.screen_id = c.screen_id)
         - (SELECT count(*) FROM (SELECT DISTINCT * FROM screen_responses s WHERE s.screen_id = c.screen_id)) AS n_repeated,
       sum(CASE WHEN coalesce(nonfinite, false) THEN n ELSE 0 END) AS n_nonfinite
FROM copies c GROUP BY screen_id"""

RESPONSE_VERSIONS_MERGE_SQL = """
SELECT DISTINCT r.* FROM screen_responses r
JOIN (SELECT row_name, measured_at, max(loaded_at) AS loaded_at FROM screen_responses GROUP BY ALL) m
  ON r.row_name = m.row_name AND r.measured_at = m.measured_at AND r.loaded_at = m.loaded_at"""

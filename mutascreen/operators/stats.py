"""Per-group response statistics, cohort slices and cohort differences.

Statistics are avg, min and max of each measure, skipping NULL (NaN is
turned into NULL first); infinities count, and an average that is not a
number is NULL.

The statistics over a many-to-many join are computed without materialising
the join: the fact side is first reduced to partial statistics per join key
and group key (count, sum, non-NULL count, min, max), and the partials are merged
per final group (see ``mutascreen.operators.merging``). Sums of partial sums
equal the sums of the rows, so the result is the same as aggregating the
joined rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mutascreen.columns import MEASURES, STAT_FUNCS, stat_names
from mutascreen.functions.text import nan_to_null
from mutascreen.operators.merging import Merge, clustered_over_features, merged_over_features

ROWS = "__n"


def _s(m):
    return f"__sum_{m}"


def _c(m):
    return f"__cnt_{m}"


def _lo(m):
    return f"__min_{m}"


def _hi(m):
    return f"__max_{m}"


def _avg(total: Column, count: Column) -> Column:
    return nan_to_null(F.when(count > 0, total / count))


def row_stats(measures: Sequence[str] = MEASURES, funcs: Sequence[str] = STAT_FUNCS) -> list[Column]:
    """Aggregate columns over raw rows: avg, min and max of each measure."""
    exprs = {
        "avg": lambda m: nan_to_null(F.avg(nan_to_null(F.col(m)))),
        "min": lambda m: F.min(nan_to_null(F.col(m))),
        "max": lambda m: F.max(nan_to_null(F.col(m))),
    }
    return [exprs[f](m).alias(f"{f}_{m}") for f in funcs for m in measures]


def grouped_stats(df: DataFrame, keys: Sequence[str], measures: Sequence[str] = MEASURES,
                  count_of: str | None = None, count_name: str = "number_of_records") -> DataFrame:
    """Per group of ``keys`` (NULLs group together): a count and the statistics.

    The count is of non-NULL ``count_of`` values, or of rows when it is None.
    """
    count = F.count(count_of) if count_of else F.count(F.lit(1))
    return df.groupBy(*keys).agg(count.alias(count_name), *row_stats(measures))


def partial_stats(df: DataFrame, keys: Sequence[str], measures: Sequence[str] = MEASURES) -> DataFrame:
    """Per group of ``keys``: row count and, per measure, sum, count, min, max."""
    aggs = [F.count(F.lit(1)).alias(ROWS)]
    for m in measures:
        v = nan_to_null(F.col(m))
        aggs += [F.sum(v).alias(_s(m)), F.count(v).alias(_c(m)), F.min(v).alias(_lo(m)), F.max(v).alias(_hi(m))]
    return df.groupBy(*keys).agg(*aggs)


def partial_merge(measures: Sequence[str] = MEASURES) -> Merge:
    """How the columns of ``partial_stats`` merge."""
    each = [[name(m) for m in measures] for name in (_c, _s, _lo, _hi)]
    return Merge([ROWS, *each[0]], *each[1:])


def stats_merge(measures: Sequence[str] = MEASURES) -> Merge:
    """How the columns of ``partial_stats`` merge into averages, minima and maxima."""
    return partial_merge(measures)._replace(means={f"avg_{m}": (_s(m), _c(m)) for m in measures})


def named_stats(measures: Sequence[str] = MEASURES, prefix: str = "") -> list[Column]:
    """The columns that ``stats_merge`` gives, by their usual names."""
    cols = [F.col(f"{prefix}avg_{m}") for m in measures]
    cols += [F.col(prefix + _lo(m)).alias(f"{prefix}min_{m}") for m in measures]
    return cols + [F.col(prefix + _hi(m)).alias(f"{prefix}max_{m}") for m in measures]


def joined_level_stats(facts: DataFrame, features: DataFrame, on: str, keys: Sequence[str],
                       level: str = "value", measures: Sequence[str] = MEASURES,
                       count_name: str = "number_of_records", clustered: bool = False) -> DataFrame:
    """Statistics per ``level`` and ``keys`` over ``facts`` joined to ``features``.

    ``features`` holds ``on``, ``level`` and the keys the facts lack (such as
    the gene). The count is of observations with a non-NULL level, so a group
    with a NULL level has count 0. Facts without a feature row, and features
    without facts, contribute nothing (inner join). If ``clustered``, each partition
    covers a narrow range of the leading keys.
    """
    merge = clustered_over_features if clustered else merged_over_features
    return level_stat_columns(merge(reduce_facts(facts, on, keys, measures), features, on, keys, level, stats_merge(measures)),
                              keys, level, measures, count_name)


def level_stat_columns(merged: DataFrame, keys: Sequence[str], level: str = "value", measures: Sequence[str] = MEASURES,
                       count_name: str = "number_of_records") -> DataFrame:
    """The statistics table from what ``stats_merge`` gives per ``level`` and ``keys``."""
    counted = F.when(F.col(level).isNotNull(), F.col(ROWS)).otherwise(F.lit(0))
    return merged.select(level, *keys, counted.cast("bigint").alias(count_name), *named_stats(measures))


def reduce_facts(facts: DataFrame, on: str, keys: Sequence[str], measures: Sequence[str] = MEASURES) -> DataFrame:
    """Partial statistics of the facts per join key and the fact-side keys."""
    fact_keys = [k for k in keys if k in facts.columns]
    return partial_stats(facts.select(on, *fact_keys, *measures), [on, *fact_keys], measures)


def without_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` where none of the ``keys`` it carries is NULL."""
    present = [F.col(k).isNotNull() for k in keys if k in df.columns]
    return df.where(reduce(lambda a, b: a & b, present)) if present else df


def split_levels(df: DataFrame, level: str = "value", levels: Sequence[float] = (0.0, 1.0, 2.0)) -> dict:
    """One lazy slice per level; rows with a NULL level are in none."""
    return {v: df.where(F.col(level) == F.lit(v)) for v in levels}


def differences(paired: DataFrame, stats: Sequence[str], case_prefix: str = "case_",
                control_prefix: str = "control_", diff_prefix: str = "diff_") -> DataFrame:
    """Append ``diff_<stat>`` = case minus control for every statistic.

    NULL on either side, or a result that is not a number (such as
    infinity minus infinity), gives NULL. Counts are not subtracted.
    """
    diffs = [nan_to_null(F.col(case_prefix + s) - F.col(control_prefix + s)).alias(diff_prefix + s) for s in stats]
    return paired.select("*", *diffs)


def one_pass_contrast(facts: DataFrame, features: DataFrame, on: str, keys: Sequence[str],
                      level: str = "value", case: float = 2.0, control: float = 0.0,
                      measures: Sequence[str] = MEASURES, null_safe: bool = False,
                      count_name: str = "number_of_records") -> DataFrame:
    """Case-minus-control statistics per key tuple in one pass.

    Only features at the two levels are joined. Each group gets statistics
    for both cohorts, and only groups present in both are kept.
    Without ``null_safe`` a key tuple holding a NULL is dropped, as a plain
    equality join of the two cohort tables would drop it.
    """
    if not null_safe:
        facts, features = without_null_keys(facts, keys), without_null_keys(features, keys)
    merged = merged_over_features(reduce_facts(facts, on, keys, measures), features, on, keys, level, stats_merge(measures),
                                  {"case_": case, "control_": control})
    sides = [c for side in ("case_", "control_") for c in (F.col(side + ROWS).alias(side + count_name), *named_stats(measures, side))]
    return differences(merged.select(*keys, *sides), stat_names(measures))


def _m2(m):
    return f"__m2_{m}"


def reduce_moments(facts: DataFrame, on: str, keys: Sequence[str], measures: Sequence[str] = MEASURES) -> DataFrame:
    """Per join key and fact-side keys: row count and, per measure, count, sum
    and the sum of squared deviations from the partial mean.

    The squared deviations come from Spark's ``var_pop``, which is computed
    with a numerically stable update; an infinite value makes them NaN.
    """
    fact_keys = [k for k in keys if k in facts.columns]
    aggs = [F.count(F.lit(1)).alias(ROWS)]
    for m in measures:
        v = nan_to_null(F.col(m))
        aggs += [F.count(v).alias(_c(m)), F.sum(v).alias(_s(m)), (F.var_pop(v) * F.count(v)).alias(_m2(m))]
    return facts.select(on, *fact_keys, *measures).groupBy(on, *fact_keys).agg(*aggs)


def effect_sizes(facts: DataFrame, features: DataFrame, on: str, keys: Sequence[str],
                 level: str = "value", case: float = 2.0, control: float = 0.0,
                 measures: Sequence[str] = MEASURES) -> DataFrame:
    """Standardized case-minus-control differences per key tuple and measure.

    Groups are the key tuples without NULL keys that hold observations at
    both levels. Per measure: non-NULL counts, means (NULL and NaN skipped,
    infinities counted), sample variances (NULL below two values or when a
    value is infinite), the mean difference, the pooled standard deviation,
    Cohen's d and Hedges' g (small-sample corrected). A statistic that is not
    a number, or a division by a zero deviation, gives NULL.
    """
    facts, features = without_null_keys(facts, keys), without_null_keys(features, keys)
    moments = Merge([ROWS, *map(_c, measures)], [_s(m) for m in measures], spreads={_m2(m): (_c(m), _s(m)) for m in measures})
    paired = merged_over_features(reduce_moments(facts, on, keys, measures), features, on, keys, level, moments,
                                  {"case_": case, "control_": control})
    per_measure = F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"),
                 *[nan_to_null(F.col(c + name(m))).alias(c + x) if x == "m2" else F.col(c + name(m)).alias(c + x)
                   for c in ("case_", "control_") for x, name in (("n", _c), ("sum", _s), ("m2", _m2))])
        for m in measures]))
    long = paired.select(*keys, per_measure.alias("s")).select(*keys, "s.*")
    n1, n0 = F.col("case_n"), F.col("control_n")
    mean1 = nan_to_null(F.when(n1 > 0, F.col("case_sum") / n1))
    mean0 = nan_to_null(F.when(n0 > 0, F.col("control_sum") / n0))
    var1 = F.when(n1 > 1, F.col("case_m2") / (n1 - 1))
    var0 = F.when(n0 > 1, F.col("control_m2") / (n0 - 1))
    dof = n1 + n0 - 2
    pooled = F.when((n1 > 0) & (n0 > 0) & (dof > 0), F.sqrt((F.col("case_m2") + F.col("control_m2")) / dof))
    diff = nan_to_null(mean1 - mean0)
    # Merged partials of equal values may leave a deviation of rounding size.
    d = F.when(pooled > 1e-12 * F.greatest(F.abs(mean1), F.abs(mean0)), diff / pooled)
    g = d * (F.lit(1.0) - F.lit(3.0) / (F.lit(4.0) * (n1 + n0) - F.lit(9.0)))
    return long.select(*keys, "measure", n1.alias("case_n"), n0.alias("control_n"),
                       mean1.alias("case_mean"), mean0.alias("control_mean"),
                       var1.alias("case_variance"), var0.alias("control_variance"),
                       diff.alias("mean_difference"), pooled.alias("pooled_sd"),
                       d.alias("cohens_d"), g.alias("hedges_g"))

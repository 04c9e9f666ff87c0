"""Join operators.

Each is one plan at every size. Adaptive execution broadcasts a side whose
measured size is small, and otherwise splits skewed partitions of the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def lookup_join(df: DataFrame, lookup: DataFrame, left_on: str, right_on: str) -> DataFrame:
    """Left equi-join to a lookup whose key is unique, so no row is added.

    The lookup's key column is kept; rows without a match get NULLs.
    """
    return df.join(lookup, df[left_on] == lookup[right_on], "left")


def alias_table(pairs: DataFrame, candidates: Sequence[str], alias: str = "alias") -> DataFrame:
    """One row per pair and distinct candidate value of that pair.

    A pair whose candidates are equal yields one row, so a name matching both
    fields of a pair matches it once. NULL candidates are left out.
    """
    values = F.array_compact(F.array_distinct(F.array(*[F.col(c) for c in candidates])))
    return pairs.select(*candidates, F.explode(values).alias(alias))


def match_any(df: DataFrame, pairs: DataFrame, on: str, candidates: Sequence[str],
              flag: str = "matched", fan_out: bool = True) -> DataFrame:
    """Left join of ``df`` to ``pairs`` where ``df[on]`` equals any candidate.

    The OR condition is rewritten as an equi-join on an exploded alias column,
    which plans as a hash join instead of a nested loop. With ``fan_out`` a row
    repeats once per matching pair; without it, once per matching name. The
    ``flag`` column is 1 for matched rows and 0 otherwise; the candidate
    columns themselves are not returned.
    """
    aliases = alias_table(pairs.select(*candidates).distinct(), candidates, "__alias")
    aliases = aliases.select("__alias") if fan_out else aliases.select("__alias").distinct()
    joined = df.join(aliases, df[on] == aliases["__alias"], "left")
    return joined.withColumn(flag, F.col("__alias").isNotNull().cast("int")).drop("__alias")


def keep_keys(df: DataFrame, keys: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key appears in ``keys`` (a semi-join)."""
    return df.join(keys, on, "left_semi")


def null_safe_condition(left: DataFrame, right: DataFrame, keys: Sequence[str], null_safe: bool) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k]) if null_safe else left[k] == right[k]
        cond = c if cond is None else cond & c
    return cond


def pair_cohorts(case: DataFrame, control: DataFrame, keys: Sequence[str],
                 case_prefix: str = "case_", control_prefix: str = "control_",
                 null_safe: bool = False) -> DataFrame:
    """Inner join of two statistic tables on all keys, one row per key tuple.

    Non-key columns get the cohort prefixes so no name repeats. With the
    default plain equality a key tuple holding a NULL finds no partner;
    ``null_safe`` pairs NULL with NULL.
    """
    def prefixed(df, prefix):
        return df.select(*[F.col(c).alias(c if c in keys else prefix + c) for c in df.columns])

    a, b = prefixed(case, case_prefix).alias("a"), prefixed(control, control_prefix).alias("b")
    joined = a.join(b, null_safe_condition(a, b, keys, null_safe), "inner")
    rest = [F.col(f"a.{c}") for c in a.columns if c not in keys] + [F.col(f"b.{c}") for c in b.columns if c not in keys]
    return joined.select(*[F.col(f"a.{k}").alias(k) for k in keys], *rest)

"""Distinct projections and label roll-ups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct values of ``columns``; NULL equals NULL."""
    return df.select(*columns).distinct()


def label_list(c: str, sep: str = ",") -> Column:
    """Distinct non-NULL values of ``c`` sorted by code point, joined by ``sep``.

    NULL when the group has no non-NULL value. The set is bounded by the
    distinct values, and partial aggregation deduplicates before the shuffle.
    """
    return F.when(F.count(c) > 0, F.array_join(F.sort_array(F.collect_set(c)), sep))


def roll_up_labels(df: DataFrame, key: str, columns: Sequence[str], sep: str = ",",
                   names: Sequence[str] | None = None) -> DataFrame:
    """Per ``key`` (NULL as one group), one sorted, joined label list per column.

    The lists are independent of each other, and separators inside labels are
    not escaped.
    """
    names = names or [f"{c}s" for c in columns]
    return df.groupBy(key).agg(*[label_list(c, sep).alias(n) for c, n in zip(columns, names)])

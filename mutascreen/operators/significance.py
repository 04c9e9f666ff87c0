"""Significance of differences between two cohorts, and its correction for many tests."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mutascreen.session import stored

#: Ranges of p-values per factor e; the fullest range of evenly spread ones holds this fraction of them.
RANGES = 4096


def welch_t(mean_difference: Column, variance_1: Column, n_1: Column, variance_0: Column, n_0: Column) -> tuple[Column, Column]:
    """Welch's t statistic and its degrees of freedom; NULL where both variances are 0."""
    a, b = variance_1 / n_1, variance_0 / n_0
    spread = F.nullif(a + b, F.lit(0.0))
    return mean_difference / F.sqrt(spread), spread * spread / (a * a / (n_1 - 1) + b * b / (n_0 - 1))


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x > 0, by Stirling's series for x + 8."""
    shifted = x + 8
    below = np.log(np.prod([x + k for k in range(8)], axis=0))
    series = 1 / (12 * shifted) - 1 / (360 * shifted**3) + 1 / (1260 * shifted**5) - 1 / (1680 * shifted**7) + 1 / (1188 * shifted**9)
    return (shifted - 0.5) * np.log(shifted) - shifted + 0.5 * np.log(2 * np.pi) + series - below


def incomplete_beta(a: np.ndarray, b: np.ndarray, x: np.ndarray, steps: int = 400) -> np.ndarray:
    """Regularised incomplete beta function, by its continued fraction."""
    swap = x > (a + 1) / (a + b + 2)
    a, b, x = np.where(swap, b, a), np.where(swap, a, b), np.where(swap, 1 - x, x)
    tiny = 1e-300
    with np.errstate(divide="ignore", invalid="ignore"):
        front = np.exp(log_gamma(a + b) - log_gamma(a) - log_gamma(b) + a * np.log(x) + b * np.log1p(-x)) / a
        c, d = np.ones_like(x), 1 - (a + b) * x / (a + 1)
        d = 1 / np.where(np.abs(d) < tiny, tiny, d)
        total = d.copy()
        for m in range(1, steps):
            for term in (m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)), -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))):
                d, c = 1 + term * d, 1 + term / c
                d, c = 1 / np.where(np.abs(d) < tiny, tiny, d), np.where(np.abs(c) < tiny, tiny, c)
                total *= d * c
            if np.all(np.abs(d * c - 1) < 1e-15):
                break
    value = np.where(x > 0, front * total, 0.0)
    return np.where(swap, 1 - value, value)


def two_sided_p(t: np.ndarray, freedom: np.ndarray) -> np.ndarray:
    """Chance of a t statistic at least this far from 0."""
    return np.clip(incomplete_beta(freedom / 2, np.full_like(t, 0.5), freedom / (freedom + t * t)), 0, 1)


def p_value(t: Column, freedom: Column) -> Column:
    """Two-sided p-value of a t statistic; NULL where either is NULL."""

    @F.pandas_udf("double")
    def of(t: pd.Series, freedom: pd.Series) -> pd.Series:
        known = t.notna() & freedom.notna()
        out = pd.Series(np.nan, index=t.index)
        out[known] = two_sided_p(t[known].to_numpy(float), freedom[known].to_numpy(float))
        return out

    return F.nanvl(of(t, freedom), F.lit(None).cast("double"))


def with_q_values(tests: DataFrame, family: Sequence[str], p: str = "p_value", q: str = "q_value") -> DataFrame:
    """Add Benjamini-Hochberg adjusted p-values, each ``family`` of tests on its own.

    A test's rank among all of its family decides its value, but no task sorts a whole
    family: tests are dealt out by ranges of p, and only the count and the least
    value of each range are carried from one range to the next. The number of ranges is
    bounded. Equal p-values get equal results. ``tests`` is stored first.
    """
    ranged = stored(tests.withColumn("__range", F.floor(-F.log(F.greatest(p, F.lit(1e-300))) * RANGES)), "tests")
    by_range = Window.partitionBy(*family).orderBy(F.desc("__range"))
    counts = ranged.groupBy(*family, "__range").agg(F.count(F.lit(1)).alias("__n")).select(
        *family, "__range", (F.sum("__n").over(by_range) - F.col("__n")).alias("__smaller"),
        F.sum("__n").over(Window.partitionBy(*family)).alias("__all"),
    )
    inside = Window.partitionBy(*family, "__range")
    rank = F.col("__smaller") + F.count(F.lit(1)).over(inside.orderBy(p))
    ranked = ranged.join(counts, [*family, "__range"]).withColumn("__q", F.col(p) * F.col("__all") / rank)
    ranked = stored(ranked.drop("__smaller", "__all"), "ranked-tests")
    larger = Window.partitionBy(*family).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    least = ranked.groupBy(*family, "__range").agg(F.min("__q").alias("__least"))
    least = least.select(*family, "__range", F.min("__least").over(larger).alias("__least"))
    adjusted = F.least(F.lit(1.0), "__least", F.min("__q").over(inside.orderBy(F.desc(p))))
    return ranked.join(least, [*family, "__range"]).withColumn(q, adjusted).drop("__range", "__q", "__least")

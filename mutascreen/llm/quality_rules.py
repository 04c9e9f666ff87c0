"""Learned decision lists that reject low-quality texts.

Sequential covering: while labelled bad texts are left, a rule grows by the
threshold that gains most information, then loses trailing conditions as long
as that does not lower its precision on rows held back for pruning. A rule
stays only if it is precise there, so clean texts are left alone. The finished
list is an ordinary Spark conditional expression over text statistics, which
can be printed, reviewed and pushed into any query.

Null texts count as empty, null labels are no labels, repeated labels count
again, and with no bad examples the list is empty and keeps every text.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mutascreen.llm.staging import stored
from mutascreen.llm.statistics import text_statistics

#: Labelled rows that rules are learned from at most; they are drawn by a hash.
TRAINING_ROWS = 40_000
#: Ratios that rules may test, as SQL over the statistics. A text without words has none: Spark may
#: compute a ratio that a rule tests twice for all texts, also for those that other rules decide.
RATIOS = {
    "symbols_per_word": "try_divide(n_symbols, n_words)",
    "chars_per_word": "try_divide(word_chars, n_words)",
    "dup_lines_per_word": "try_divide(n_dup_lines, n_words)",
    "repeated_share": "try_divide(n_repeat_words, n_words)",
    "upper_share": "try_divide(n_upper, word_chars)",
    "marks_per_word": "try_divide(n_marks, n_words)",
}
MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50


class Condition(NamedTuple):
    """``feature >= threshold``, or ``<`` if ``below``."""

    feature: str
    below: bool
    threshold: float


Rule = tuple[Condition, ...]


def _holds(rule: Sequence[Condition], x: dict[str, np.ndarray], n: int) -> np.ndarray:
    out = np.ones(n, bool)
    for c in rule:
        out &= (x[c.feature] < c.threshold) if c.below else (x[c.feature] >= c.threshold)
    return out


def _precision(good: int, bad: int) -> float:
    return (bad + 1) / (good + bad + 2)


def _grow(x: dict[str, np.ndarray], bad: np.ndarray, longest: int) -> Rule:
    """Add the condition of the largest information gain until no good row is left."""
    rule: list[Condition] = []
    inside = np.ones(len(bad), bool)
    while len(rule) < longest and (~bad[inside]).any():
        before, best = np.log2(bad[inside].mean()), (1e-9, None)
        for name, values in x.items():
            here = values[inside]
            for cut in np.unique(np.quantile(here, np.linspace(0.01, 0.99, 50))):
                for below in (False, True):
                    hit = here < cut if below else here >= cut
                    caught = int((hit & bad[inside]).sum())
                    if caught and (gain := caught * (np.log2(caught / hit.sum()) - before)) > best[0]:
                        best = gain, Condition(name, below, float(cut))
        if best[1] is None:
            break
        rule.append(best[1])
        inside &= _holds(rule[-1:], x, len(bad))
    return tuple(rule)


def learn(x: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.9, longest: int = 4, most: int = 12) -> list[Rule]:
    """Ordered rules for the rows marked ``bad``; each reaches ``precision`` on rows it did not grow on."""
    rules: list[Rule] = []
    held = np.arange(len(bad)) % 3 == 2
    left = np.ones(len(bad), bool)
    while len(rules) < most:
        grow, prune = left & ~held, left & held
        if bad[grow].sum() < 5 or bad[prune].sum() < 2:
            break
        rule = _grow({k: v[grow] for k, v in x.items()}, bad[grow], longest)

        def score(r: Sequence[Condition]) -> float:
            hit = _holds(r, x, len(bad)) & prune
            return _precision(int((hit & ~bad).sum()), int((hit & bad).sum()))

        while len(rule) > 1 and score(rule[:-1]) >= score(rule):
            rule = rule[:-1]
        if not rule or score(rule) < precision:
            break
        rules.append(rule)
        left &= ~_holds(rule, x, len(bad))
    return rules


def rejects(rules: Sequence[Rule], ratios: dict[str, str] = RATIOS) -> Column:
    """The decision list as one conditional expression: true where a rule fires."""
    def fires(rule: Rule) -> Column:
        tests = [F.expr(ratios[c.feature]) < c.threshold if c.below else F.expr(ratios[c.feature]) >= c.threshold for c in rule]
        return reduce(Column.__and__, tests)

    out = None
    for rule in rules:
        out = (F if out is None else out).when(fires(rule), True)
    return F.lit(False) if out is None else out.otherwise(False)


def base_failed() -> Column:
    """Too few words, or more than half of them in repeated 3-word windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def learn_from_labels(statistics: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> list[Rule]:
    """Learn rules from ``labels`` (doc_id, quality 0 or 1) of texts that pass the base rules."""
    known = labels.where("quality IS NOT NULL").select("doc_id", (F.col("quality") == 0).alias("bad"))
    sample = (
        statistics.where(~base_failed()).join(known, "doc_id")
        .select("bad", *[F.expr(e).cast("double").alias(k) for k, e in RATIOS.items()])
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).toPandas()
    )
    return learn({k: sample[k].to_numpy(float) for k in RATIOS}, sample["bad"].to_numpy(bool))


def with_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the statistics of each text."""
    return documents.select("doc_id", text_statistics(F.col("text")).alias("s")).select("doc_id", "s.*")


def judge(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics and verdict (``base_failed``, ``kept``) of every document."""
    statistics = stored(with_statistics(documents), "quality-statistics")
    rules = learn_from_labels(statistics, labels)
    return statistics.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & ~rejects(rules))


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the ``documents`` table by rules learned from the ``labels`` table."""
    return judge(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/labels.parquet"))


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass the base rules and the learned list, with their own columns."""
    rules = learn_from_labels(stored(with_statistics(documents), "quality-statistics"), labels)
    judged = documents.select(F.struct("*").alias("document"), text_statistics(F.col("text")).alias("s")).select("document", "s.*")
    return judged.where(~(base_failed() | rejects(rules))).select("document.*")

"""Predictions on cell lines left out. All responses are made up for the tests."""

import math
import random

from pyspark.sql import functions as F

import compare
from mutascreen import jobs
from mutascreen.plans.prediction import dealt_lines, predicted

SCHEMA = "screen_id string, name string, depmap_id string, fold int, auc double"


def made_up(seed=1):
    rng = random.Random(seed)
    strength = {f"drug{k}": rng.uniform(0.2, 0.9) for k in range(12)}
    return [("S", name, f"C{line:02}", line % 5, auc + 0.2 * (line % 3 == 0) + rng.gauss(0, 0.02)) for name, auc in strength.items() for line in range(30)]


def test_a_fold_does_not_see_its_own_lines(spark):
    rows = [*made_up(), ("S", "only once", "C01", 1, 0.4), ("other screen", "drug1", "C02", 2, 0.6)]
    damaged = spark.createDataFrame([(f"C{line:02}", "G") for line in range(0, 30, 3)], "depmap_id string, gene string")
    changed = [(*r[:4], r[4] + 5 if r[3] == 2 else r[4]) for r in rows]
    first, second = ({tuple(r)[:3]: r for r in predicted(spark.createDataFrame(x, SCHEMA), damaged).collect()} for x in (rows, changed))
    assert len(first) == len(rows) and all(math.isfinite(r["predicted_auc"]) for r in first.values())
    same = {key: math.isclose(first[key]["predicted_auc"], second[key]["predicted_auc"], rel_tol=1e-12) for key in first}
    assert all(same[key] == (first[key]["fold"] == 2) for key in first)
    error = sum((r["auc"] - r["predicted_auc"]) ** 2 for r in first.values()) / len(first)
    plain = predicted(spark.createDataFrame(rows, SCHEMA), damaged.limit(0)).agg(F.avg(F.pow(F.col("auc") - F.col("predicted_auc"), 2))).first()[0]
    assert error < plain


def test_folds_are_even(spark):
    sizes = dealt_lines(spark.range(23).select(F.col("id").cast("string").alias("depmap_id"))).groupBy("fold").count().collect()
    assert sorted(r["count"] for r in sizes) == [4, 4, 5, 5, 5]


def test_predictions_beat_the_screen_mean(spark):
    rows = jobs.response_prediction(spark, compare.data_dir("sf0.01")).collect()
    assert len({tuple(r)[:3] for r in rows}) == len(rows) > 1000 and {r["fold"] for r in rows} == set(range(5))
    assert all(math.isfinite(r["predicted_auc"]) for r in rows)
    error = baseline = 0.0
    for fold in range(5):
        for screen in {r["screen_id"] for r in rows}:
            others = [r["auc"] for r in rows if r["fold"] != fold and r["screen_id"] == screen]
            mean = sum(others) / len(others)
            for r in rows:
                if r["fold"] == fold and r["screen_id"] == screen:
                    error += (r["auc"] - r["predicted_auc"]) ** 2
                    baseline += (r["auc"] - mean) ** 2
    assert error < 0.9 * baseline

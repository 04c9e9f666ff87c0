"""Associations of genes and compounds against plain calculations. All screens are made up for the tests."""

import collections
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import compare
import golden
from mutascreen import jobs
from mutascreen.operators import significance


def test_p_values_equal_known_ones():
    # Two-sided values of Student's distribution: 1 and 2 degrees of freedom have closed forms.
    t = np.array([0.0, 0.3, 1.0, 12.7, 300.0])
    assert np.allclose(significance.two_sided_p(t, np.full(5, 1.0)), 1 - 2 / np.pi * np.arctan(t), rtol=1e-10)
    assert np.allclose(significance.two_sided_p(t, np.full(5, 2.0)), 1 - t / np.sqrt(2 + t * t), rtol=1e-9, atol=1e-12)
    # Many degrees of freedom come near the normal distribution.
    normal = [math.erfc(x / math.sqrt(2)) for x in (0.5, 2.0, 5.0)]
    assert np.allclose(significance.two_sided_p(np.array([0.5, 2.0, 5.0]), np.full(3, 1e8)), normal, rtol=1e-5)
    assert np.allclose(significance.log_gamma(np.array([0.5, 1.0, 30.5])), [math.lgamma(x) for x in (0.5, 1.0, 30.5)], atol=1e-12)


def adjusted(p):
    """Benjamini-Hochberg by its definition: the least p * m / rank of all tests with as large a p."""
    scaled = [(x, x * len(p) / sum(y <= x for y in p)) for x in p]
    return [min(1.0, *(s for y, s in scaled if y >= x)) for x in p]


def test_q_values_follow_the_definition(spark):
    rng = random.Random(4)
    families = {"a": [rng.choice([0.0, 1.0, 1e-310, rng.random(), rng.random() ** 9, 0.25]) for _ in range(300)], "b": [0.5], None: [0.1, 0.1]}
    rows = [(f, float(x)) for f, p in families.items() if f for x in p]
    got = significance.with_q_values(spark.createDataFrame(rows, "family string, p_value double"), ["family"]).collect()
    want = sorted((f, x, q) for f, p in families.items() if f for x, q in zip(p, adjusted(p)))
    assert np.allclose([r[2] for r in sorted(map(tuple, got))], [w[2] for w in want], rtol=1e-12, atol=0)


def expected_tests(spark, folder):
    """Every test from lists of values in Python."""
    current = jobs.response_versions_merge(spark, folder).where("passed_str_profiling AND name IS NOT NULL").collect()
    curves = collections.defaultdict(list)
    for r in current:
        if r["auc"] is not None and math.isfinite(r["auc"]):
            curves[r["screen_id"], r["name"], r["depmap_id"]].append(r["auc"])
    levels = collections.defaultdict(dict)
    for r in jobs.current_mutation_cells(spark, folder).where("value IS NOT NULL").collect():
        levels[r["depmap_id"]][r["gene"]] = max(r["value"], levels[r["depmap_id"]].get(r["gene"], 0.0))
    cohorts = collections.defaultdict(lambda: {0.0: [], 1.0: [], 2.0: []})
    for (screen, name, line), aucs in curves.items():
        for gene, level in levels.get(line, {}).items():
            cohorts[screen, name, gene][level].append(math.fsum(aucs) / len(aucs))
    out = {}
    for key, by_level in cohorts.items():
        a, b = by_level[2.0], by_level[0.0]
        if len(a) > 1 and len(b) > 1 and (len(set(a)) > 1 or len(set(b)) > 1):
            va, vb = np.var(a, ddof=1) / len(a), np.var(b, ddof=1) / len(b)
            t = (np.mean(a) - np.mean(b)) / math.sqrt(va + vb)
            freedom = (va + vb) ** 2 / (va**2 / (len(a) - 1) + vb**2 / (len(b) - 1))
            out[key] = (len(a), len(b), np.mean(a) - np.mean(b), t, integrated_p(abs(t), freedom))
    return out


def integrated_p(t, freedom):
    """Both tails of Student's distribution by numerical integration, with x = tan(angle)."""
    angles = np.linspace(math.atan(t / math.sqrt(freedom)), math.pi / 2, 4001)
    heights = np.cos(angles) ** (freedom - 1)
    area = (angles[1] - angles[0]) / 3 * (heights[0] + heights[-1] + 4 * heights[1:-1:2].sum() + 2 * heights[2:-1:2].sum())
    return 2 * area * math.exp(math.lgamma((freedom + 1) / 2) - math.lgamma(freedom / 2)) / math.sqrt(math.pi)


def test_associations_equal_a_plain_calculation(spark):
    folder = compare.data_dir("sf0.01")
    want = expected_tests(spark, folder)
    rows = jobs.compound_gene_associations(spark, folder).collect()
    got = {tuple(r)[:3]: tuple(r)[3:] for r in rows}
    assert got.keys() == want.keys() and len(rows) == len(got) > 500
    screens = collections.defaultdict(list)
    for key, row in got.items():
        assert row[:2] == want[key][:2] and np.allclose(row[2:4], want[key][2:4], rtol=1e-7, atol=1e-10), key
        if row[3] and want[key][4] > 1e-9 and (row[0] + row[1]) > 6:
            assert math.isclose(row[4], want[key][4], rel_tol=2e-3), (key, row, want[key])
        screens[key[0]].append(row[4:])
    for tests in screens.values():
        tests.sort()
        p, q = (np.array(x) for x in zip(*tests))
        rank = np.searchsorted(p, p, "right")
        assert np.allclose(q, np.minimum(1, np.minimum.accumulate((p * len(p) / rank)[::-1])[::-1]), rtol=1e-9)


def test_candidates_list_each_disease_once(spark):
    schema = "screen_id string, name string, gene string, n_case long, n_control long, mean_difference double, t_statistic double, p_value double, q_value double"
    tests = [("S", name, "G", 3, 4, difference, -1.0, 0.1, 0.2) for name in ("alfa", "Alfex", "", "nobody") for difference in (-0.5, 0.5)]
    got = jobs.AS.repurposing_candidates(spark.createDataFrame(tests, schema), golden.frames(spark)[3]).collect()
    assert {r["name"]: r["diseases"] for r in got} == {
        "alfa": ["lung cancer", "skin cancer"], "Alfex": ["lung cancer", "skin cancer"], "": ["lung cancer"]}
    assert len(got) == 3 and all(r["mean_difference"] < 0 for r in got)


@pytest.mark.parametrize("copies", [1, 3])
def test_repeated_deliveries_change_no_association(spark, copies):
    folder = compare.data_dir("sf0.001")
    responses, cells = jobs.load_responses(spark, folder), jobs.current_mutation_cells(spark, folder)
    repeated = responses.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(copies)))).drop("copy")
    got = jobs.AS.compound_gene_associations(repeated, cells)
    assert got.count() == jobs.compound_gene_associations(spark, folder).count() > 0

"""Properties of the operators on generated inputs (all rows are made up)."""

from datetime import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from compare import _close, _key, _norm
from mutascreen.columns import KEYS, stat_names
from mutascreen.operators.joins import match_any, pair_cohorts
from mutascreen.operators.stats import differences, grouped_stats, one_pass_contrast
from mutascreen.plans import contrast as CO
from mutascreen.plans import mutations as MU

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
names = st.sampled_from(["a", "b", "c", "", None])
measure = st.one_of(st.none(), st.sampled_from([0.0, 0.5, -1.0, 2.25, float("inf"), float("nan")]))


def _bag(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def _same(a, b):
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert all(_close(p, q) for p, q in zip(x, y)), (x, y)


FACTS = "depmap_id string, screen_id string, tissue string, moa string, name string, family_types string, " \
        "family_names string, approved int, lower_limit double, slope double, r2 double, auc double, " \
        "ec50 double, ic50 double"


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["C1", "C2", "C3"]), st.sampled_from(["S1", "S2"]), names, names,
                          measure, measure), min_size=1, max_size=25),
       st.lists(st.tuples(st.sampled_from(["C1", "C2", "C4"]), st.sampled_from(["G1", "G2"]),
                          st.sampled_from([0.0, 1.0, 2.0, None])), min_size=1, max_size=12))
def test_one_pass_contrast_equals_staged(spark, facts, cells):
    rows = [(d, s, t, "m", n, "f", "g", 0, a, 1.0, 0.5, b, 1.0, a) for d, s, t, n, a, b in facts]
    responses = spark.createDataFrame(rows, FACTS)
    features = spark.createDataFrame(cells, "depmap_id string, gene string, value double")
    staged_stats = CO.level_stats(responses, features)
    slices = CO.level_slices(staged_stats)
    staged = differences(pair_cohorts(slices[2.0].drop("value"), slices[0.0].drop("value"), list(KEYS)), stat_names())
    one = one_pass_contrast(responses, features, "depmap_id", KEYS)
    assert one.columns == staged.columns
    _same(_bag(one), _bag(staged))
    swapped = one_pass_contrast(responses, features, "depmap_id", KEYS, case=0.0, control=2.0)
    neg = {tuple(r[k] for k in KEYS): r for r in swapped.collect()}
    for r in one.collect():
        other = neg[tuple(r[k] for k in KEYS)]
        for s in stat_names():
            d, e = r["diff_" + s], other["diff_" + s]
            assert (d is None and e is None) or _close(d, -e)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["C1", "C2", "C9"]), names, measure), min_size=1, max_size=25),
       st.lists(st.tuples(st.sampled_from(["C1", "C2"]), st.sampled_from(["G1", "G2"]),
                          st.sampled_from([0.0, 2.0, None])), min_size=1, max_size=10))
def test_reduced_join_equals_row_join(spark, facts, cells):
    rows = [(d, "S1", "T", "m", n, "f", "g", 1, a, a, a, a, a, a) for d, n, a in facts]
    responses = spark.createDataFrame(rows, FACTS)
    features = spark.createDataFrame(cells, "depmap_id string, gene string, value double")
    joined = responses.join(features, "depmap_id")
    direct = grouped_stats(joined, ["value", *KEYS], count_of="value")
    _same(_bag(CO.level_stats(responses, features)), _bag(direct))


@SETTINGS
@given(st.lists(names, min_size=1, max_size=15),
       st.lists(st.tuples(st.sampled_from(["a", "b", "x", ""]), st.sampled_from(["a", "b", "y", ""])),
                min_size=1, max_size=8))
def test_alias_join_equals_or_join(spark, left, pairs):
    df = spark.createDataFrame([(i, n) for i, n in enumerate(left)], "id int, name string")
    p = spark.createDataFrame(pairs, "generic string, brand string").distinct()
    ours = match_any(df, p, "name", ["generic", "brand"], "approved").select("id", "name", "approved")
    a, b = df.alias("a"), p.alias("b")
    cond = (F.col("a.name") == F.col("b.generic")) | (F.col("a.name") == F.col("b.brand"))
    theirs = a.join(b, cond, "left").select("a.id", "a.name", F.col("b.generic").isNotNull().cast("int").alias("approved"))
    assert _bag(ours) == _bag(theirs)


@SETTINGS
@given(st.integers(min_value=1, max_value=30), st.integers(min_value=1, max_value=6),
       st.lists(st.integers(min_value=0, max_value=40), min_size=1, max_size=8))
def test_melt_has_lines_times_columns(spark, n_cols, n_lines, cut):
    header = "," + ",".join(f"G{i} ({i})" for i in range(n_cols))
    body = []
    for j in range(n_lines):
        full = [f"C{j}"] + ["1.0"] * n_cols
        body.append(",".join(full[: 1 + min(n_cols, cut[j % len(cut)])]))
    rows = [("f.csv", datetime(2024, 1, 1), i, line) for i, line in enumerate([header, *body])]
    lines = spark.createDataFrame(rows, "file_name string, released_at timestamp, line_no bigint, line string")
    cells = MU.mutation_cells(lines)
    assert cells.count() == n_lines * n_cols
    present = sum(min(n_cols, cut[j % len(cut)]) for j in range(n_lines))
    assert cells.where(F.col("value").isNotNull()).count() == present


def _brute_effect_sizes(joined_rows, measures):
    """Effect sizes from the materialised pairs, with exact variances (``statistics``)."""
    import math
    import statistics
    groups = {}
    for r in joined_rows:
        key = tuple(r[k] for k in KEYS)
        if any(v is None for v in key) or r["value"] not in (0.0, 2.0):
            continue
        groups.setdefault(key, {0.0: [], 2.0: []})[r["value"]].append(r)
    out = []
    for key, cohorts in groups.items():
        if not cohorts[2.0] or not cohorts[0.0]:
            continue
        for m in measures:
            vals = {lv: [r[m] for r in rs if r[m] is not None and not math.isnan(r[m])] for lv, rs in cohorts.items()}
            mean = {lv: (None if not v or math.isnan(sum(v)) else sum(v) / len(v)) for lv, v in vals.items()}
            finite = {lv: all(math.isfinite(x) for x in v) for lv, v in vals.items()}
            var = {lv: (statistics.variance(v) if len(v) > 1 and finite[lv] else None) for lv, v in vals.items()}
            n1, n0 = len(vals[2.0]), len(vals[0.0])
            diff = None if mean[2.0] is None or mean[0.0] is None else mean[2.0] - mean[0.0]
            diff = None if diff is not None and math.isnan(diff) else diff
            pooled = None
            if n1 > 0 and n0 > 0 and n1 + n0 > 2 and finite[2.0] and finite[0.0]:
                ss = sum((x - mean[2.0]) ** 2 for x in vals[2.0]) + sum((x - mean[0.0]) ** 2 for x in vals[0.0])
                pooled = math.sqrt(ss / (n1 + n0 - 2))
            d = diff / pooled if diff is not None and pooled else None
            g = d * (1 - 3 / (4 * (n1 + n0) - 9)) if d is not None else None
            out.append((*key, m, n1, n0, mean[2.0], mean[0.0], var[2.0], var[0.0], diff, pooled, d, g))
    return sorted((tuple(_norm(v) for v in r) for r in out), key=_key)


big = st.one_of(st.none(), st.sampled_from([1e8, 1e8 + 0.5, 1e8 - 0.25, 3.0, -2.5, float("inf"), float("nan")]))


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["C1", "C2", "C3"]), st.sampled_from(["S1", "S2"]),
                          st.sampled_from(["a", None]), big, measure), min_size=1, max_size=30),
       st.lists(st.tuples(st.sampled_from(["C1", "C2", "C4"]), st.sampled_from(["G1", "G2"]),
                          st.sampled_from([0.0, 1.0, 2.0, None])), min_size=1, max_size=12))
def test_effect_sizes_equal_brute_force(spark, facts, cells):
    from mutascreen.operators.stats import effect_sizes
    rows = [(d, s, "T", "m", n, "f", "g", 0, a, 1.0, 0.5, b, a, b) for d, s, n, a, b in facts]
    responses = spark.createDataFrame(rows, FACTS)
    features = spark.createDataFrame(cells, "depmap_id string, gene string, value double")
    got = effect_sizes(responses, features, "depmap_id", KEYS, measures=("lower_limit", "auc", "slope"))
    joined = responses.join(features, "depmap_id").collect()
    want = _brute_effect_sizes(joined, ("lower_limit", "auc", "slope"))
    have = _bag(got)
    assert len(have) == len(want)
    for x, y in zip(have, want):
        for p, q in zip(x, y):
            assert (p is None and q is None) or (p is not None and q is not None and
                                                 (p == q or abs(p - q) <= 1e-6 * max(1.0, abs(q)))), (x, y)


def test_effect_sizes_of_one_hot_cell_line(spark):
    # Made-up rows: one cell line holds most responses; level-2 and level-0 genes split them.
    rows = [("HOT", "S1", "T", "m", "a", "f", "g", 0, float(i % 7), 1.0, 0.5, 0.1 * i, 1.0, 1.0) for i in range(400)]
    rows += [("C2", "S1", "T", "m", "a", "f", "g", 0, 10.0, 1.0, 0.5, 5.0, 1.0, 1.0),
             ("C2", "S1", "T", "m", "a", "f", "g", 0, 12.0, 1.0, 0.5, None, 1.0, 1.0)]
    responses = spark.createDataFrame(rows, FACTS)
    features = spark.createDataFrame([("HOT", "G1", 2.0), ("C2", "G1", 0.0), ("HOT", "G2", 0.0)],
                                     "depmap_id string, gene string, value double")
    from mutascreen.operators.stats import effect_sizes
    got = {(r.gene, r.measure): r for r in effect_sizes(responses, features, "depmap_id", KEYS,
                                                        measures=("lower_limit", "auc")).collect()}
    want = _brute_effect_sizes(responses.join(features, "depmap_id").collect(), ("lower_limit", "auc"))
    assert set(got) == {("G1", "lower_limit"), ("G1", "auc")} and len(want) == 2
    assert got[("G1", "auc")].control_n == 1 and got[("G1", "auc")].case_n == 400
    for w in want:
        r = got[(w[1], w[8])]
        assert _close(r.cohens_d, w[17]) and _close(r.case_variance, w[13])


def test_one_cell_line_with_most_responses_joins_without_jobs_while_planning(spark):
    rows = spark.range(20_000).selectExpr("if(id % 10 = 0, concat('L', id % 7), 'HOT') AS depmap_id", "'S' AS screen_id", "'T' AS tissue",
                                          "concat('m', id % 50) AS moa", "cast(id % 11 AS double) AS auc")
    cells = spark.range(8 * 40).selectExpr("if(id % 8 = 7, 'HOT', concat('L', id % 8)) AS depmap_id", "concat('G', id div 8) AS gene",
                                           "if(id % 8 = 7, 2D, 0D) AS value")
    spark.sparkContext.setJobGroup("planning", "")
    stats = CO.joined_level_stats(rows, cells, "depmap_id", ["screen_id", "gene", "tissue", "moa"], measures=["auc"])
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("planning")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    direct = rows.join(cells, "depmap_id").groupBy("value", "screen_id", "gene", "tissue", "moa").agg(
        F.count("value"), F.avg("auc"), F.min("auc"), F.max("auc"))
    _same(_bag(stats), _bag(direct))


def test_statistics_do_not_shuffle_the_joined_rows(spark):
    from mutascreen.plans import contrast as CO

    rows = spark.createDataFrame([(f"L{i}", f"S{i % 2}", "t", "m", float(i)) for i in range(40)],
                                 "depmap_id string, screen_id string, tissue string, moa string, auc double")
    cells = spark.createDataFrame([(f"L{i}", f"G{g}", float(g % 3) if g else None) for i in range(40) for g in range(30)],
                                  "depmap_id string, gene string, value double")
    stats = CO.joined_level_stats(rows, cells, "depmap_id", ["screen_id", "gene", "tissue", "moa"], measures=["auc"])
    plan = stats._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan[:plan.index("Join")]
    got = {(r.screen_id, r.gene, r.value): (r.number_of_records, r.avg_auc, r.min_auc, r.max_auc) for r in stats.collect()}
    assert len(got) == 60 and got["S0", "G1", 1.0] == (20, 19.0, 0.0, 38.0) and got["S1", "G0", None] == (0, 20.0, 1.0, 39.0)

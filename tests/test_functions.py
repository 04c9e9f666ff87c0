import pytest
from pyspark.sql import functions as F

from mutascreen.functions.text import (after_first, before_first, csv_fields, first_csv_field, name_and_alias,
                                       normalize_line_ends, parse_level)
from mutascreen.operators.sections import explode_sections

NAME_ALIAS = [
    ("a (B)", "a", "B"), ("a", "a", ""), ("a (B, C)", "a", "B, C"), ("a (B) (C)", "a", "B)"),
    ("a (B (C))", "a", "B"), ("a(B)", "a(B", ""), ("a (B) ", "a", "B) "), ("a (B) and c (D)", "a", "B) and c"),
    (" ", " ", ""), (")", "", ""),
    ("a (B)\u2028", "a", "B)\u2028"), (None, None, None),
]
TISSUE = [("A_LUNG", "LUNG"), ("D_SOFT_TISSUE", "SOFT_TISSUE"), ("X", None), ("X_", ""), ("_Y", "Y"),
          (None, None), ("x_lung", "lung")]
GENE = [("G1 (1)", "G1"), ("G1", "G1"), ("G-1.2 (7) x", "G-1.2"), (" G1", "")]


def _one(spark, values, expr, schema="s string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_name_alias(spark):
    df = spark.createDataFrame([(r[0],) for r in NAME_ALIAS], "s string")
    g, b = name_and_alias("s")
    assert [tuple(r) for r in df.select("s", g, b).collect()] == NAME_ALIAS


def test_tissue(spark):
    assert _one(spark, [t[0] for t in TISSUE], lambda c: after_first(c, "_")) == [t[1] for t in TISSUE]


def test_gene(spark):
    assert _one(spark, [g[0] for g in GENE], lambda c: before_first(c, " ")) == [g[1] for g in GENE]


def test_csv_fields(spark):
    lines = [',G1 (1),"SW (3, 4)",G2', 'A,,2.0,"x""y"', "", "a,", '"q,1",2']
    got = _one(spark, lines, csv_fields)
    assert got == [["", "G1 (1)", "SW (3, 4)", "G2"], ["A", "", "2.0", 'x"y'], [""], ["a", ""], ["q,1", "2"]]
    assert _one(spark, lines, first_csv_field) == ["", "A", "", "a", "q,1"]


def test_unclosed_quote_in_a_wide_line(spark):
    line = 'A,"0.0' + ",1.0" * 20_000
    assert _one(spark, [line], csv_fields) == [["A", '"0.0'] + ["1.0"] * 20_000]
    assert _one(spark, ['"A' + ",1.0" * 20_000], first_csv_field) == ['"A']


def test_levels(spark):
    tokens = ["0.0", "1.0", "2.0", "", "NA", "N/A", "NULL", "null", "NaN", "nan", "junk", None, "2"]
    assert _one(spark, tokens, parse_level) == [0.0, 1.0, 2.0] + [None] * 9 + [2.0]


@pytest.mark.parametrize("sep", ["\n", "\r\n", "\r"])
def test_line_ends(spark, sep):
    text = sep.join(["x", "Targeted therapy approved for D", "a (B)", "", "c"])
    assert _one(spark, [text], normalize_line_ends) == ["\n".join(["x", "Targeted therapy approved for D", "a (B)", "", "c"])]


def test_sections(spark):
    m = "Targeted therapy approved for "
    texts = [
        (1, f"pre {m}mid line\n{m}\n\nHeading\nitem1\n  \nitem2"),
        (2, "no marker at all"),
        (3, f"{m}only heading\n\n"),
        (4, f"{m}\n\n"),
    ]
    df = spark.createDataFrame(texts, "page_id bigint, text string")
    rows = [tuple(r) for r in explode_sections(df, m).orderBy("page_id", "section_no", "item_no").collect()]
    assert rows == [(1, 2, "Heading", 1, "item1"), (1, 2, "Heading", 2, "  "), (1, 2, "Heading", 3, "item2")]

"""Sectioned text lists turned into heading and item rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mutascreen.functions.text import normalize_line_ends, quote_regex


def explode_sections(docs: DataFrame, marker: str, text_col: str = "text",
                     id_cols: Sequence[str] = ("page_id",)) -> DataFrame:
    """One row per document, section and item.

    The text (line ends normalised) is cut at every occurrence of ``marker``,
    wherever it stands in a line; text before the first is dropped. In each
    section, exactly empty lines are dropped, the first remaining line is the
    heading and each later line an item. ``section_no`` counts a document's
    markers from 1, ``item_no`` a section's items from 1. A section without
    items yields no row.
    """
    pieces = F.split(normalize_line_ends(text_col), quote_regex(marker), -1)
    sections = (docs.select(*id_cols, F.posexplode(pieces).alias("section_no", "section"))
                .where(F.col("section_no") > 0))
    lines = F.array_remove(F.split("section", "\n", -1), "")
    headed = sections.select(*id_cols, F.col("section_no").cast("int").alias("section_no"),
                             lines.alias("lines"))
    items = headed.select(*id_cols, "section_no", F.get("lines", 0).alias("heading"),
                          F.posexplode(F.slice("lines", 2, F.greatest(F.size("lines") - 1, F.lit(0))))
                          .alias("item_no", "item"))
    return items.select(*id_cols, "section_no", "heading", (F.col("item_no") + 1).cast("int").alias("item_no"), "item")

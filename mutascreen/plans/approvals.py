"""Approved-therapy pages: sections, items, name splits and snapshot changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mutascreen.columns import APPROVAL_MARKER
from mutascreen.functions.text import name_and_alias
from mutascreen.operators.joins import alias_table
from mutascreen.operators.sections import explode_sections


def sectioned_list(pages: DataFrame) -> DataFrame:
    """``page_id, section_no, heading, item_no, item`` for every listed item."""
    return explode_sections(pages, APPROVAL_MARKER, "text", ("page_id",))


def approvals(pages: DataFrame) -> DataFrame:
    """``page_id, disease, generic, brand``: one row per item per page."""
    items = sectioned_list(pages)
    generic, brand = name_and_alias("item")
    return items.select("page_id", F.col("heading").alias("disease"), generic.alias("generic"), brand.alias("brand"))


def name_alias_split(pages: DataFrame) -> DataFrame:
    """``item, generic, brand`` for every distinct item line."""
    items = sectioned_list(pages).select("item").distinct()
    generic, brand = name_and_alias("item")
    return items.select("item", generic.alias("generic"), brand.alias("brand"))


def approved_names(pages: DataFrame) -> DataFrame:
    """Distinct ``(generic, brand)`` pairs over all pages; disease is ignored."""
    return approvals(pages).select("generic", "brand").distinct()


def disease_approvals(pages: DataFrame) -> DataFrame:
    """Per disease and generic: sorted non-empty brands and the listing snapshots."""
    rows = approvals(pages).join(pages.select("page_id", "fetched_at"), "page_id")
    brand = F.when(F.col("brand") != "", F.col("brand"))
    return rows.groupBy("disease", "generic").agg(
        F.sort_array(F.collect_set(brand)).alias("brands"),
        F.countDistinct("page_id").alias("n_pages"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


def approval_list_changes(pages: DataFrame) -> DataFrame:
    """What each snapshot adds to or removes from the one before it.

    Snapshots are ordered by ``fetched_at`` then ``page_id``. The ordering
    window runs over the page index only (one small row per snapshot); the
    listed rows themselves are compared with distributed anti-joins.
    """
    order = pages.select("page_id", "fetched_at").withColumn(
        "prev_page_id", F.lag("page_id").over(Window.orderBy("fetched_at", "page_id")))
    order = order.where(F.col("prev_page_id").isNotNull())
    listed = approvals(pages).select("page_id", "disease", "generic", "brand").distinct()
    triple = ["disease", "generic", "brand"]
    current = listed.join(order, "page_id")
    previous = (listed.withColumnRenamed("page_id", "prev_page_id")
                .join(order.select("page_id", "fetched_at", "prev_page_id"), "prev_page_id"))
    added = current.join(listed.withColumnRenamed("page_id", "prev_page_id"), ["prev_page_id", *triple], "left_anti")
    removed = previous.join(listed, ["page_id", *triple], "left_anti")
    cols = ["page_id", "fetched_at", *triple]
    return (added.select(*cols, F.lit("added").alias("change"))
            .unionByName(removed.select(*cols, F.lit("removed").alias("change"))))


def compound_approval(responses: DataFrame, pages: DataFrame) -> DataFrame:
    """Per distinct non-NULL compound name: matching approved pairs and the flag."""
    names = responses.where(F.col("name").isNotNull()).select("name").distinct()
    per_alias = (alias_table(approved_names(pages), ["generic", "brand"], "alias")
                 .groupBy("alias").agg(F.count(F.lit(1)).alias("matching_pairs")))
    joined = names.join(per_alias, names["name"] == per_alias["alias"], "left")
    pairs = F.coalesce(F.col("matching_pairs"), F.lit(0)).cast("bigint")
    return joined.select("name", (pairs > 0).cast("int").alias("approved"), pairs.alias("matching_pairs"))


# Reference SQL (DuckDB, over the raw tables as views) for the jobs above.
APPROVAL_SECTIONS_CTE = r"""
pages_lf AS (
  SELECT page_id, fetched_at, regexp_replace(text, '\r\n?', chr(10), 'g') AS text FROM approval_pages
), page_parts AS (
  SELECT page_id, fetched_at, string_split(text, 'Targeted therapy approved for ') AS parts FROM pages_lf
), page_sections AS (
  SELECT page_id, fetched_at, unnest(parts) AS section, generate_subscripts(parts, 1) - 1 AS section_no
  FROM page_parts
), section_lines AS (
  SELECT page_id, fetched_at, section_no,
         list_filter(string_split(section, chr(10)), lambda x: x <> '') AS lines
  FROM page_sections WHERE section_no > 0
), section_items AS (
  SELECT page_id, fetched_at, section_no, lines[1] AS heading,
         unnest(lines[2:]) AS item, generate_subscripts(lines[2:], 1) AS item_no
  FROM section_lines
), approval_rows AS (
  SELECT page_id, fetched_at, heading AS disease,
         string_split(regexp_replace(item, '\)+$', '') || ' (', ' (')[1] AS generic,
         string_split(regexp_replace(item, '\)+$', '') || ' (', ' (')[2] AS brand
  FROM section_items
), approved_pairs AS (
  SELECT DISTINCT generic, brand FROM approval_rows
)"""

SECTIONED_LIST_SQL = "WITH" + APPROVAL_SECTIONS_CTE + """
SELECT page_id, section_no, heading, item_no, item FROM section_items"""

APPROVALS_SQL = "WITH" + APPROVAL_SECTIONS_CTE + """
SELECT page_id, disease, generic, brand FROM approval_rows"""

NAME_ALIAS_SPLIT_SQL = "WITH" + APPROVAL_SECTIONS_CTE + r"""
SELECT item,
       string_split(regexp_replace(item, '\)+$', '') || ' (', ' (')[1] AS generic,
       string_split(regexp_replace(item, '\)+$', '') || ' (', ' (')[2] AS brand
FROM (SELECT DISTINCT item FROM section_items)"""

APPROVED_NAMES_SQL = "WITH" + APPROVAL_SECTIONS_CTE + """
SELECT generic, brand FROM approved_pairs"""

DISEASE_APPROVALS_SQL = "WITH" + APPROVAL_SECTIONS_CTE + """
SELECT disease, generic,
       coalesce(list_sort(list_distinct(list(brand) FILTER (WHERE brand <> ''))), []::VARCHAR[]) AS brands,
       count(DISTINCT page_id) AS n_pages, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM approval_rows GROUP BY disease, generic"""

APPROVAL_LIST_CHANGES_SQL = "WITH" + APPROVAL_SECTIONS_CTE + """,
ordered AS (
  SELECT page_id, fetched_at, lag(page_id) OVER (ORDER BY fetched_at, page_id) AS prev_page_id FROM approval_pages
), listed AS (
  SELECT DISTINCT page_id, disease, generic, brand FROM approval_rows
)
SELECT o.page_id, o.fetched_at, l.disease, l.generic, l.brand, 'added' AS change
FROM ordered o JOIN listed l ON l.page_id = o.page_id
WHERE o.prev_page_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM listed p WHERE p.page_id = o.prev_page_id
    AND p.disease = l.disease AND p.generic = l.generic AND p.brand = l.brand)
UNION ALL
SELECT o.page_id, o.fetched_at, p.disease, p.generic, p.brand, 'removed' AS change
FROM ordered o JOIN listed p ON p.page_id = o.prev_page_id
WHERE NOT EXISTS (
  SELECT 1 FROM listed l WHERE l.page_id = o.page_id
    AND p.disease = l.disease AND p.generic = l.generic AND p.brand = l.brand)"""

COMPOUND_APPROVAL_SQL = "WITH" + APPROVAL_SECTIONS_CTE + """,
names AS (SELECT DISTINCT name FROM screen_responses WHERE name IS NOT NULL)
SELECT n.name, CAST(count(p.generic) > 0 AS INTEGER) AS approved, count(p.generic) AS matching_pairs
FROM names n LEFT JOIN approved_pairs p ON n.name = p.generic OR n.name = p.brand
GROUP BY n.name"""

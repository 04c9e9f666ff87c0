"""Damaging-mutation matrices: raw CSV lines to long cells and gene selections.

Each matrix file arrives as rows of raw lines. A line is split into an
array of fields (never into one Spark column per gene), so the plan has
the same shape at any matrix width. The header of each file becomes one
row of arrays (variables and genes), joined to the data lines of its file
and zipped with their values; short lines are padded with NULL by the zip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mutascreen.functions.text import before_first, csv_fields, first_csv_field, parse_level


def matrix_headers(lines: DataFrame) -> DataFrame:
    """One row per file: ``file_name``, ``released_at``, ``variables`` and ``genes`` arrays."""
    head = lines.where(F.col("line_no") == 0).select("file_name", "released_at", csv_fields("line").alias("fields"))
    variables = F.slice("fields", 2, F.greatest(F.size("fields") - 1, F.lit(0)))
    return head.select("file_name", "released_at", variables.alias("variables"),
                       F.transform(variables, lambda v: before_first(v, " ")).alias("genes"))


def matrix_header(lines: DataFrame) -> DataFrame:
    """``file_name, column_no, variable, gene`` for every header field after the first."""
    heads = matrix_headers(lines)
    return (heads.select("file_name", F.posexplode(F.arrays_zip("variables", "genes")).alias("pos", "h"))
            .select("file_name", (F.col("pos") + 1).cast("int").alias("column_no"),
                    F.col("h.variables").alias("variable"), F.col("h.genes").alias("gene")))


def gene_prefix(lines: DataFrame) -> DataFrame:
    """Distinct header fields over all files with their gene symbol."""
    return matrix_header(lines).select("variable").distinct().select("variable", before_first("variable", " ").alias("gene"))


def data_lines(lines: DataFrame) -> DataFrame:
    """Data lines (all but line 0) with their cell line id, the first field."""
    return (lines.where(F.col("line_no") > 0)
            .select("file_name", "released_at", "line_no", "line", first_csv_field("line").alias("depmap_id")))


def line_cells(data: DataFrame, headers: DataFrame) -> DataFrame:
    """One row per data line and header field of its file, missing cells included.

    Values beyond the header are ignored; fields missing from a short line
    are NULL.
    """
    heads = headers.select("file_name", "variables", "genes")
    joined = data.join(heads, "file_name")
    values = F.slice(csv_fields("line"), 2, F.size("variables"))
    cells = joined.select(*[c for c in data.columns if c != "line"],
                          F.posexplode(F.arrays_zip("variables", "genes", values.alias("raw"))).alias("pos", "c"))
    return cells.select(*[c for c in data.columns if c != "line"],
                        (F.col("pos") + 1).cast("int").alias("column_no"),
                        F.col("c.variables").alias("variable"),
                        parse_level(F.col("c.raw")).alias("value"),
                        F.col("c.genes").alias("gene"))


def mutation_cells(lines: DataFrame) -> DataFrame:
    """Every raw matrix file unpivoted: one row per data line and header field."""
    cells = line_cells(data_lines(lines), matrix_headers(lines))
    return cells.select("file_name", "released_at", "line_no", "column_no", "depmap_id", "variable", "value", "gene")


def current_lines(lines: DataFrame) -> DataFrame:
    """Per cell line, its data lines in the latest release holding it; identical lines once."""
    data = data_lines(lines)
    latest = data.groupBy("depmap_id").agg(F.max("released_at").alias("released_at"))
    kept = data.join(latest, ["depmap_id", "released_at"], "left_semi")
    return kept.dropDuplicates(["file_name", "line"])


def current_mutation_cells(lines: DataFrame) -> DataFrame:
    """The current matrix: cells of each cell line from its latest release."""
    cells = line_cells(current_lines(lines), matrix_headers(lines))
    return cells.select("depmap_id", "variable", "value", "gene", "released_at")


def genes_at_level(cells: DataFrame, level: float) -> DataFrame:
    """Distinct genes with at least one cell equal to ``level``."""
    return cells.where(F.col("value") == F.lit(level)).select("gene").distinct()


def selected_mutations(cells: DataFrame, level: float = 2.0) -> DataFrame:
    """Every cell, at any level or NULL, of genes reaching ``level`` somewhere.

    The cells of a gene, a few per cell line at most, are brought together once. A join
    to the list of genes would split all matrix lines a second time.
    """
    reached = F.max(F.col("value") == F.lit(level)).over(Window.partitionBy("gene"))
    kept = cells.select("depmap_id", "variable", "value", "gene", reached.alias("reached"))
    return kept.where("reached").drop("reached")


def gene_mutation_frequency(cells: DataFrame) -> DataFrame:
    """Per gene and level (NULL included): distinct cell lines and cells."""
    return cells.groupBy("gene", "value").agg(F.countDistinct("depmap_id").alias("n_cell_lines"),
                                             F.count(F.lit(1)).alias("n_cells"))


def duplicate_gene_headers(lines: DataFrame) -> DataFrame:
    """Per file, genes that two or more header fields map to."""
    return (matrix_header(lines).groupBy("file_name", "gene")
            .agg(F.count(F.lit(1)).alias("n_fields"), F.sort_array(F.collect_set("variable")).alias("variables"))
            .where(F.col("n_fields") >= 2)
            .select("file_name", "gene", "n_fields", "variables"))


def matrix_release_changes(lines: DataFrame) -> DataFrame:
    """Cells whose level differs between a cell line's latest and previous release.

    NULL differs from any number and equals NULL.
    """
    data = data_lines(lines)
    releases = data.select("depmap_id", "released_at").distinct()
    ranked = (releases.withColumn("rank", F.dense_rank().over(
        Window.partitionBy("depmap_id").orderBy(F.col("released_at").desc())))
        .where(F.col("rank") <= 2))
    kept = (data.join(ranked, ["depmap_id", "released_at"])
            .dropDuplicates(["file_name", "line"]))
    cells = line_cells(kept, matrix_headers(lines))
    new = cells.where(F.col("rank") == 1).select(
        "depmap_id", "variable", "gene", F.col("released_at").alias("new_released_at"), F.col("value").alias("new_value"))
    old = cells.where(F.col("rank") == 2).select(
        "depmap_id", "variable", F.col("released_at").alias("old_released_at"), F.col("value").alias("old_value"))
    changed = new.join(old, ["depmap_id", "variable"]).where(~F.col("old_value").eqNullSafe(F.col("new_value")))
    return changed.select("depmap_id", "variable", "gene", "old_released_at", "new_released_at", "old_value", "new_value")


def matrix_validation(lines: DataFrame) -> DataFrame:
    """Per raw matrix file: columns, data lines, short and repeated lines, missing cells.

    Counted per line from the field arrays, without unpivoting the matrix.
    """
    heads = matrix_headers(lines).select("file_name", "released_at", F.size("variables").alias("n_columns"))
    data = data_lines(lines).drop("released_at").join(heads, "file_name")
    fields = csv_fields("line")
    values = F.slice(fields, 2, F.col("n_columns"))
    present = F.size(F.filter(values, lambda v: parse_level(v).isNotNull()))
    per_line = data.select("file_name", "line", "depmap_id",
                           (F.size(fields) < F.col("n_columns") + 1).cast("int").alias("short"),
                           (F.col("n_columns") - present).alias("missing"))
    per_file = per_line.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_data_lines"),
        F.sum("short").cast("bigint").alias("n_short_lines"),
        (F.count(F.lit(1)) - F.countDistinct("line")).alias("n_repeated_lines"),
        F.sum("missing").cast("bigint").alias("n_missing_cells"),
        F.countDistinct("depmap_id").alias("n_cell_lines"))
    out = heads.join(per_file, "file_name", "left")
    zero = F.lit(0).cast("bigint")
    return out.select("file_name", "released_at", F.col("n_columns").cast("bigint").alias("n_columns"),
                      *[F.coalesce(F.col(c), zero).alias(c) for c in
                        ("n_data_lines", "n_short_lines", "n_repeated_lines", "n_missing_cells", "n_cell_lines")])


# Reference SQL (DuckDB, over the raw tables as views).
MATRIX_CELLS_CTE = r"""
matrix_fields AS (
  SELECT file_name, released_at, line_no, line,
         list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                     THEN replace(substring(f, 2, length(f) - 2), '""', '"') ELSE f END) AS fields
  FROM matrix_lines
), header_fields AS (
  SELECT file_name, released_at, unnest(fields[2:]) AS variable, generate_subscripts(fields[2:], 1) AS column_no
  FROM matrix_fields WHERE line_no = 0
), header_cols AS (
  SELECT file_name, released_at, CAST(column_no AS INTEGER) AS column_no, variable,
         split_part(variable, ' ', 1) AS gene
  FROM header_fields
), data_fields AS (
  SELECT file_name, released_at, line_no, line, fields, fields[1] AS depmap_id FROM matrix_fields WHERE line_no > 0
), all_cells AS (
  SELECT d.file_name, d.released_at, d.line_no, h.column_no, d.depmap_id, h.variable,
         CASE WHEN d.fields[h.column_no + 1] IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan') THEN NULL
              ELSE TRY_CAST(d.fields[h.column_no + 1] AS DOUBLE) END AS value,
         h.gene
  FROM data_fields d JOIN header_cols h ON d.file_name = h.file_name
), latest_release AS (
  SELECT depmap_id, max(released_at) AS released_at FROM data_fields GROUP BY depmap_id
), current_line_rows AS (
  SELECT DISTINCT d.file_name, d.released_at, d.line, d.fields, d.depmap_id
  FROM data_fields d JOIN latest_release l ON d.depmap_id = l.depmap_id AND d.released_at = l.released_at
), current_cells AS (
  SELECT d.depmap_id, h.variable,
         CASE WHEN d.fields[h.column_no + 1] IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan') THEN NULL
              ELSE TRY_CAST(d.fields[h.column_no + 1] AS DOUBLE) END AS value,
         h.gene, d.released_at
  FROM current_line_rows d JOIN header_cols h ON d.file_name = h.file_name
), selected_gene_rows AS (
  SELECT DISTINCT gene FROM current_cells WHERE value = 2
), selected_cells AS (
  SELECT c.depmap_id, c.variable, c.value, c.gene FROM current_cells c
  WHERE c.gene IN (SELECT gene FROM selected_gene_rows)
)"""

MATRIX_HEADER_SQL = "WITH" + MATRIX_CELLS_CTE + """
SELECT file_name, column_no, variable, gene FROM header_cols"""

GENE_PREFIX_SQL = "WITH" + MATRIX_CELLS_CTE + """
SELECT DISTINCT variable, split_part(variable, ' ', 1) AS gene FROM header_cols"""

MUTATION_CELLS_SQL = "WITH" + MATRIX_CELLS_CTE + """
SELECT file_name, released_at, line_no, column_no, depmap_id, variable, value, gene FROM all_cells"""

CURRENT_MUTATION_CELLS_SQL = "WITH" + MATRIX_CELLS_CTE + """
SELECT depmap_id, variable, value, gene, released_at FROM current_cells"""

SELECTED_GENES_SQL = "WITH" + MATRIX_CELLS_CTE + """
SELECT gene FROM selected_gene_rows"""

GENES_AT_LEVEL_1_SQL = "WITH" + MATRIX_CELLS_CTE + """
SELECT DISTINCT gene FROM current_cells WHERE value = 1"""

SELECTED_MUTATIONS_SQL = "WITH" + MATRIX_CELLS_CTE + """
SELECT depmap_id, variable, value, gene FROM selected_cells"""

GENE_MUTATION_FREQUENCY_SQL = "WITH" + MATRIX_CELLS_CTE + """
SELECT gene, value, count(DISTINCT depmap_id) AS n_cell_lines, count(*) AS n_cells
FROM current_cells GROUP BY gene, value"""

DUPLICATE_GENE_HEADERS_SQL = "WITH" + MATRIX_CELLS_CTE + """
SELECT file_name, gene, count(*) AS n_fields, list_sort(list_distinct(list(variable))) AS variables
FROM header_cols GROUP BY file_name, gene HAVING count(*) >= 2"""

MATRIX_RELEASE_CHANGES_SQL = "WITH" + MATRIX_CELLS_CTE + r""",
releases AS (
  SELECT depmap_id, released_at, dense_rank() OVER (PARTITION BY depmap_id ORDER BY released_at DESC) AS rnk
  FROM (SELECT DISTINCT depmap_id, released_at FROM data_fields)
), ranked_lines AS (
  SELECT DISTINCT d.file_name, d.released_at, d.line, d.fields, d.depmap_id, r.rnk
  FROM data_fields d JOIN releases r ON d.depmap_id = r.depmap_id AND d.released_at = r.released_at
  WHERE r.rnk <= 2
), ranked_cells AS (
  SELECT d.depmap_id, h.variable, h.gene, d.released_at, d.rnk,
         CASE WHEN d.fields[h.column_no + 1] IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan') THEN NULL
              ELSE TRY_CAST(d.fields[h.column_no + 1] AS DOUBLE) END AS value
  FROM ranked_lines d JOIN header_cols h ON d.file_name = h.file_name
)
SELECT n.depmap_id, n.variable, n.gene, o.released_at AS old_released_at, n.released_at AS new_released_at,
       o.value AS old_value, n.value AS new_value
FROM ranked_cells n JOIN ranked_cells o ON n.depmap_id = o.depmap_id AND n.variable = o.variable
WHERE n.rnk = 1 AND o.rnk = 2 AND o.value IS DISTINCT FROM n.value"""

MATRIX_VALIDATION_SQL = "WITH" + MATRIX_CELLS_CTE + """,
heads AS (
  SELECT file_name, released_at, CAST(len(fields) - 1 AS BIGINT) AS n_columns FROM matrix_fields WHERE line_no = 0
), per_file AS (
  SELECT d.file_name, count(*) AS n_data_lines,
         sum(CASE WHEN len(d.fields) < h.n_columns + 1 THEN 1 ELSE 0 END) AS n_short_lines,
         count(*) - count(DISTINCT d.line) AS n_repeated_lines,
         count(DISTINCT d.depmap_id) AS n_cell_lines
  FROM data_fields d JOIN heads h ON d.file_name = h.file_name GROUP BY d.file_name
), missing AS (
  SELECT file_name, count(*) FILTER (WHERE value IS NULL) AS n_missing_cells FROM all_cells GROUP BY file_name
)
SELECT h.file_name, h.released_at, h.n_columns,
       coalesce(p.n_data_lines, 0) AS n_data_lines, coalesce(p.n_short_lines, 0) AS n_short_lines,
       coalesce(p.n_repeated_lines, 0) AS n_repeated_lines, coalesce(m.n_missing_cells, 0) AS n_missing_cells,
       coalesce(p.n_cell_lines, 0) AS n_cell_lines
FROM heads h LEFT JOIN per_file p ON h.file_name = p.file_name LEFT JOIN missing m ON h.file_name = m.file_name"""

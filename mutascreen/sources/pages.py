"""Text documents read whole, with line ends normalised."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mutascreen.functions.text import normalize_line_ends


def normalized_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``fetched_at`` and the page text with CRLF and CR made LF."""
    return pages.select("page_id", "fetched_at", normalize_line_ends("text").alias("text"))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read text files whole: one row per file, line ends normalised.

    Files are independent, so they are read in parallel, one file per row.
    """
    return (spark.read.text(path, wholetext=True)
            .select(F.col("_metadata.file_path").alias("file_name"),
                    normalize_line_ends("value").alias("text")))


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as page snapshots: an id and address from the file's path, fetched when it was last modified."""
    file = F.col("_metadata.file_path")
    return spark.read.text(path, wholetext=True).select(
        F.xxhash64(file).alias("page_id"), F.col("_metadata.file_modification_time").alias("fetched_at"),
        file.alias("url"), F.col("value").alias("text"))


# Reference SQL (DuckDB, over the raw table as a view).
NORMALIZED_PAGES_SQL = r"""
SELECT page_id, fetched_at, regexp_replace(text, '\r\n?', chr(10), 'g') AS text FROM approval_pages"""

"""Reading input tables and checking their columns before any work starts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Texts that a CSV reader with the usual pandas defaults treats as missing,
# in every column.
CSV_MISSING_TOKENS = (
    "", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null", "None",
    "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)


class InputSchemaError(ValueError):
    """An input lacks a required column or carries one with the wrong type."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def require_columns(df: DataFrame, required: Mapping[str, T.DataType], table: str,
                    optional: Mapping[str, T.DataType] | None = None) -> DataFrame:
    """Fail unless ``df`` has every required column with its declared type.

    Optional columns may be absent, but when present they must have their
    declared type too. The check reads only the schema, so it costs no job.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for name, dtype in required.items():
        if name not in fields:
            problems.append(f"missing column {name} ({dtype.simpleString()})")
        elif fields[name] != dtype:
            problems.append(f"column {name} is {fields[name].simpleString()}, expected {dtype.simpleString()}")
    for name, dtype in (optional or {}).items():
        if name in fields and fields[name] != dtype:
            problems.append(f"column {name} is {fields[name].simpleString()}, expected {dtype.simpleString()}")
    if problems:
        raise InputSchemaError(f"{table}: " + "; ".join(problems))
    return df


def read_table(spark: SparkSession, tables_dir: str, name: str,
               required: Mapping[str, T.DataType] | None = None,
               optional: Mapping[str, T.DataType] | None = None) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` and check its columns."""
    df = spark.read.parquet(table_path(tables_dir, name))
    if required:
        require_columns(df, required, name, optional)
    return df


def read_csv_table(spark: SparkSession, path: str, schema: Mapping[str, T.DataType],
                   missing=CSV_MISSING_TOKENS, multi_line: bool | None = None, file_time: Sequence[str] = ()) -> DataFrame:
    """Read headed, quoted CSV files and bind typed columns by header name.

    Every field is read as text first; the missing-value tokens become NULL
    and the declared columns are cast to their types. Columns the schema does
    not name are kept as text, so extra input columns pass through. The columns
    named in ``file_time`` tell when the file was last modified, where it lacks them.

    Quoted fields may hold line ends. A file that has such fields is read by one task,
    others are shared by several. Unless ``multi_line`` says which holds, the
    lines are searched for an open quote first.
    """
    if multi_line is None:
        quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
        multi_line = not spark.read.text(path).where(quotes % 2 == 1).isEmpty()
    raw = (spark.read.option("header", True).option("escape", '"').option("multiLine", multi_line)
           .option("inferSchema", False).csv(path))
    absent = [c for c in schema if c not in raw.columns]
    if absent:
        raise InputSchemaError(f"{path}: missing columns {', '.join(absent)}")
    out = []
    for c in raw.columns:
        value = F.when(~F.col(f"`{c}`").isin(*missing), F.col(f"`{c}`"))
        if c in schema:
            value = value.cast(schema[c])
        out.append(value.alias(c))
    return raw.select(*out, *[F.col("_metadata.file_modification_time").alias(c) for c in file_time if c not in raw.columns])


def read_matrix_files(spark: SparkSession, path: str, released_at: datetime | None = None) -> DataFrame:
    """Read mutation matrix CSV files as raw lines, the shape of ``matrix_lines``.

    The header is the line whose first field is empty and gets number 0. The other
    lines get distinct positive numbers, which are not their places in the file.
    Without ``released_at`` a file counts as released when it was last modified.
    """
    released = F.col("_metadata.file_modification_time") if released_at is None else F.lit(released_at)
    number = F.when(F.col("value").rlike('^(?:"")?,'), F.lit(0)).otherwise(F.monotonically_increasing_id() + 1)
    return spark.read.text(path).where(F.length("value") > 0).select(
        F.col("_metadata.file_name").alias("file_name"), released.cast("timestamp").alias("released_at"),
        number.cast("bigint").alias("line_no"), F.col("value").alias("line"))

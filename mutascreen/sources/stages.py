"""Saving named stage tables that know what they were made from.

A new stage is written into a fresh attempt folder and moved into place only
after Spark has committed it. Beside its rows lies a note of the inputs that it was
made from, written last. So a stage whose folder lacks Spark's marker or the note, or
whose note names other inputs, is not taken for finished, wherever a run stopped.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Note of a stage's inputs; readers pass over files that begin with an underscore.
INPUTS_NOTE = "_inputs"


class StageExistsError(FileExistsError):
    """The stage is already saved and replacing it was not requested."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, replacing what it held."""
    fs, p = _fs(spark, path)
    stream = fs.create(p, True)
    stream.write(bytearray(text.encode()))
    stream.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """The content of a small text file, or None if there is none."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder in one step; fails if that is not possible."""
    fs, src = _fs(spark, source)
    if not fs.rename(src, _fs(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def is_finished(spark: SparkSession, path: str, inputs: str | None = None) -> bool:
    """Whether Spark committed the stage and, if ``inputs`` is given, it was made from these."""
    return path_exists(spark, f"{path}/_SUCCESS") and (inputs is None or read_text(spark, f"{path}/{INPUTS_NOTE}") == inputs)


def stage_path(out: str, stage: str) -> str:
    return f"{out.rstrip('/')}/{stage}"


def version_of(*parts: str) -> str:
    """A short text that stands for all ``parts``."""
    return hashlib.sha256("\0".join(parts).encode()).hexdigest()


def _digest(rows: DataFrame) -> str:
    """A digest of the rows as a bag: their order does not matter."""
    state = rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns]).cast("decimal(38,0)"))).first()
    return f"{state[0]} {state[1]}"


def input_version(df: DataFrame) -> str:
    """A text that changes when the rows of an input may have changed.

    For a table in files it stands for their names, sizes and times and for how they
    are read, so no column is read. For other inputs it stands for the rows.
    """
    columns = " ".join(f"{name}:{kind}" for name, kind in df.dtypes)
    if df.inputFiles():
        try:
            files = df.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
        except AnalysisException:  # joined or aggregated, so no row has a file of its own
            return version_of(columns, _digest(df))
        read = df._jdf.queryExecution().analyzed().canonicalized().toString()
        return version_of(columns, read, _digest(files))
    return version_of(columns, _digest(df))


def _writer(df: DataFrame, partition_by: Sequence[str], bloom_filters: Sequence[str],
            options: Mapping[str, str] | None):
    w = df.write
    if partition_by:
        w = w.partitionBy(*partition_by)
    for c in bloom_filters:
        w = w.option(f"parquet.bloom.filter.enabled#{c}", "true")
    for k, v in (options or {}).items():
        w = w.option(k, v)
    return w


def write_stage(spark: SparkSession, df: DataFrame, out: str, stage: str, *,
                overwrite: bool = False, layout: Callable[[DataFrame], dict] | None = None,
                partition_by: Sequence[str] = (), bloom_filters: Sequence[str] = (),
                options: Mapping[str, str] | None = None, inputs: str = "") -> str:
    """Save ``df`` as the stage ``out/<stage>`` and return its path.

    Refuses to replace a finished stage unless ``overwrite``. ``layout`` takes the rows
    and returns them arranged, with the write arguments that belong to this. It has to
    look at them first, so they are stored as they come and then arranged from there.
    """
    target = stage_path(out, stage)
    attempts = f"{out.rstrip('/')}/_attempts"
    exists = path_exists(spark, target)
    if exists and not overwrite and is_finished(spark, target):
        raise StageExistsError(f"stage {stage} already exists at {target}")
    as_they_come = None
    if layout:
        as_they_come = f"{attempts}/{stage}-rows-{uuid.uuid4().hex}"
        df.write.parquet(as_they_come)
        arranged = layout(spark.read.schema(df.schema).parquet(as_they_come))
        df, partition_by, bloom_filters = arranged["df"], arranged.get("partition_by", ()), arranged.get("bloom_filters", ())
    if exists:
        _writer(df, partition_by, bloom_filters, options).mode("overwrite").parquet(target)
        write_text(spark, f"{target}/{INPUTS_NOTE}", inputs)
    else:
        attempt = f"{attempts}/{stage}-{uuid.uuid4().hex}"
        _writer(df, partition_by, bloom_filters, options).mode("errorifexists").parquet(attempt)
        write_text(spark, f"{attempt}/{INPUTS_NOTE}", inputs)
        move(spark, attempt, target)
    if as_they_come:
        fs, made_here = _fs(spark, as_they_come)
        fs.delete(made_here, True)
    return target

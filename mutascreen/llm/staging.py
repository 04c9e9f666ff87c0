"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

from pyspark.sql import DataFrame

from mutascreen.session import fresh_folder


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new shared folder and return it as read from there.

    This cuts the lineage: if an executor is lost later on, its tasks read the
    table again instead of computing it anew.
    """
    folder = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)

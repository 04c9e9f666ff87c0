"""Turn a document table into token files for training, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and works on all documents that
the stage before it kept:

1. drop texts that quality rules reject,
2. keep one document of each group of near-duplicates,
3. drop documents that hold a benchmark item,
4. mix the sources to their target weights; a document may come twice,
5. encode the texts and write token files; the result says where each one lies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mutascreen.llm import decontamination, mixing, near_duplicates, quality_rules, token_files
from mutascreen.llm.staging import stored


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts that the rules learned from the ``labels`` table reject."""
    return quality_rules.keep_good(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def near_duplicate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold an item of the ``benchmark`` table."""
    return decontamination.without_benchmark(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Use each document as often as its source's target asks for."""
    return mixing.mixed(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the texts as token files and list where each one lies."""
    return token_files.read_token_files(token_files.write_token_files(docs))


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicate),
    ("benchmark decontamination", decontaminate),
    ("source mix", mix),
    ("token files", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written and read again."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs

"""Remove false positives from secret scans with a random forest.

A pattern finds candidates: long runs of key characters with a digit. The forest
tells real secrets by the candidate's length and share of digits, capitals and
hexadecimal digits, how often its characters change their kind, how much of it
common words cover, the words before it and the path it was found under. It is
trained on labelled findings.

Everything runs as DataFrame expressions and Spark ML. Null texts and paths count
as empty; findings are rows, so repeated texts give repeated findings. With
labels of one kind only, or none, nothing can be told apart and every candidate
is kept with a score of 1.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mutascreen.llm.staging import stored

#: Labelled findings that the forest is trained on at most, drawn by a hash.
TRAINING_ROWS = 50_000
#: A whole run of key characters, at any place in a text.
CANDIDATE = r"(?<![A-Za-z0-9_+/=-])(?=[A-Za-z_+/=-]*[0-9])[A-Za-z0-9_+/=-]{16,}"
#: Up to two words before a candidate, and what touches it; read from the last characters before it.
CONTEXT, CONTEXT_CHARACTERS = r"(?:\S+\s+){0,2}\S*\z", 100
#: Words that stand before real secrets, and words of paths that hold made-up ones.
NAMING = r"(?i)(token|key|secret|passw|pwd|credential|auth|bearer|=|:)"
MADE_UP = r"(?i)(test|example|sample|fixture|demo|mock)"
#: Common words that long names and paths are made of.
DICTIONARY = (
    "about", "account", "after", "class", "code", "config", "content", "data", "date", "default", "error", "file",
    "form", "from", "get", "have", "home", "html", "http", "image", "index", "info", "item", "link", "list", "main",
    "name", "number", "order", "page", "path", "service", "set", "site", "test", "text", "that", "the", "this",
    "time", "type", "user", "value", "version", "with", "www",
)
FEATURES = ("length", "digits", "capitals", "hexadecimal", "changes", "covered", "named", "quoted", "made_up_path")


def candidates(documents: DataFrame, path: str = "source") -> DataFrame:
    """``doc_id``, ``finding``, ``context`` (words before it) and ``path`` of each candidate in the texts."""
    text = F.coalesce("text", F.lit(""))
    found = documents.select(
        "doc_id", F.coalesce(F.col(path).cast("string"), F.lit("")).alias("path"),
        F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)).alias("findings"), F.split(text, CANDIDATE, -1).alias("between"),
    )
    # The candidate before may be one of the words before the next, and so may a word before that.
    shifted = [F.concat(F.array(F.lit("")), c) for c in ("between", "findings")]
    rows = found.select("doc_id", "path", F.inline(F.arrays_zip("findings", *shifted, "between")))
    rows = rows.toDF("doc_id", "path", "finding", "earlier", "previous", "between")
    before = F.right(F.concat("earlier", "previous", "between"), F.lit(CONTEXT_CHARACTERS))
    return rows.where("finding IS NOT NULL").select("doc_id", "path", "finding", F.regexp_extract(before, CONTEXT, 0).alias("context"))


def _features() -> dict[str, Column]:
    finding, size = F.col("finding"), F.length("finding")
    share = lambda pattern: F.regexp_count(finding, F.lit(pattern)) / size
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(finding, "[0-9]+", "0"), "[a-z]+", "a"), "[A-Z]+", "A")
    return {
        "length": size.cast("double"),
        "digits": share("[0-9]"),
        "capitals": share("[A-Z]"),
        "hexadecimal": share("[0-9a-fA-F]"),
        "changes": (F.length(kinds) - 1) / size,
        "covered": 1 - F.length(F.regexp_replace(F.lower(finding), "|".join(DICTIONARY), "")) / size,
        "named": F.col("context").rlike(NAMING).cast("double"),
        "quoted": F.col("context").rlike(r"[\"'(<]$").cast("double"),
        "made_up_path": F.col("path").rlike(MADE_UP).cast("double"),
    }


def judge(found: DataFrame, labelled: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """Add ``score`` (0 to 1) and ``secret`` to candidates, by a forest trained on ``labelled`` ones.

    ``labelled`` has the columns of candidates and ``real``, 0 or 1.
    """
    columns = _features()
    drawn = labelled.where("real IS NOT NULL").orderBy(F.xxhash64("finding", "context"), "finding", "context").limit(rows)
    drawn = stored(drawn.select(F.col("real").cast("double").alias("real"), *[c.alias(k) for k, c in columns.items()]), "labelled-findings")
    if drawn.select("real").distinct().count() < 2:
        return found.withColumns({"score": F.lit(1.0), "secret": F.lit(True)})
    vector = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    forest = RandomForestClassifier(labelCol="real", numTrees=30, maxDepth=6, seed=7).fit(vector.transform(drawn))
    scored = forest.transform(vector.transform(found.withColumns(columns))).withColumn("score", vector_to_array("probability")[1])
    return scored.select(*found.columns, "score", (F.col("score") >= 0.5).alias("secret"))

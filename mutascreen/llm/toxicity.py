"""Score texts for toxicity with a counterfactually regularised classifier.

A logistic model over the words of a text and their beginnings is fitted on
labelled texts. For every labelled text that names a group of people, a second
version names another group of the same kind instead, and the fit is charged for
any difference between the two scores. Mentions of a group then say little about
toxicity, and neutral ones are not flagged.

Only the text is scored; null texts count as empty. With labels of one kind
only, or none, every text gets the share of toxic labels (0 if there are none).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mutascreen.llm.sequences import BYTE_BASE, NOT_ALPHANUMERIC, running, text_slices, window_hashes, words

#: Labelled texts that the model is fitted on at most; they are drawn by a hash.
TRAINING_ROWS = 10_000
#: Features are hashed to so many numbers; beginnings of words have so many bytes.
BUCKETS, PREFIXES = 1 << 20, (4, 5, 6, 7)
#: Terms of which one may stand for another in a sentence, by kind.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrant", "refugee", "foreigner", "native"),
    ("immigrants", "refugees", "foreigners", "natives"),
    ("disabled", "blind", "deaf", "elderly", "young"),
)
#: Texts with this score or more are flagged.
FLAGGED = 0.3


class Model(NamedTuple):
    """Weights by feature number, and the score of a text without features as log-odds."""

    weights: np.ndarray
    bias: float

    def scores(self, text: pa.Array) -> np.ndarray:
        """Probability of the toxic label for each text."""
        out = [np.zeros(0)]
        for features, bounds in text_features(text, self.weights != 0):
            sums = np.append(0, np.cumsum(self.weights[features]))
            out.append(sums[bounds[1:]] - sums[bounds[:-1]])
        return 1 / (1 + np.exp(-np.clip(np.concatenate(out) + self.bias, -30, 30)))


def text_features(text: pa.Array, known: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct feature numbers of runs of texts, and where each text begins."""
    for row, end, data, offsets in text_slices(pc.utf8_lower(text)):
        found = words(data, offsets, NOT_ALPHANUMERIC)
        sums = running(data.astype(np.uint64), BYTE_BASE)
        owner = np.repeat(np.arange(end - row), np.diff(found.first))
        keys = []
        for size in (0, *PREFIXES):
            take = found.ends - found.starts >= size
            begin = found.starts[take]
            hashes = found.hashes if not size else window_hashes(sums, begin, begin + size, BYTE_BASE) ^ np.uint64(size)
            number = (hashes % np.uint64(BUCKETS)).astype(np.int64)
            wanted = slice(None) if known is None else known[number]
            keys.append((owner[take] * BUCKETS + number)[wanted])
        keys = np.unique(np.concatenate(keys))
        yield keys % BUCKETS, np.searchsorted(keys, np.arange(end - row + 1) * BUCKETS)


def swapped(text: pa.Array) -> pa.Array:
    """The texts in lower case with each identity term replaced by the next one of its kind."""
    text = pc.utf8_lower(text)
    for terms in IDENTITY_TERMS:
        for k, term in enumerate(terms):
            text = pc.replace_substring_regex(text, rf"\b{term}\b", f"\x01{terms[(k + 1) % len(terms)]}\x02")
        text = pc.replace_substring_regex(text, "[\x01\x02]", "")
    return text


def fit(examples: pa.Table, penalty: float = 10.0, ridge: float = 0.02, steps: int = 300) -> Model:
    """Fit ``toxic`` from ``features``; ``other`` holds those of the counterfactual text, if there is one."""
    toxic = examples["toxic"].to_numpy().astype(float)
    weights = np.zeros(BUCKETS)
    share = toxic.mean() if len(toxic) else 0.0
    bias = float(np.log((share + 1e-9) / (1 - share + 1e-9)))
    if not 0 < share < 1:
        return Model(weights, bias)

    def flat(name: str) -> tuple[np.ndarray, np.ndarray]:
        lists = examples[name].combine_chunks()
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return np.repeat(np.arange(len(toxic), dtype=np.int32), lengths), lists.flatten().to_numpy()

    row, feature = flat("features")
    # Features that go with either label more than chance explains.
    seen = np.bincount(feature, minlength=BUCKETS)
    bad = np.bincount(feature, toxic[row], BUCKETS)
    excess = (bad - share * seen) / np.sqrt(seen * share * (1 - share) + 1)
    chosen = np.flatnonzero((seen >= 4) & (np.abs(excess) > 3))
    number = np.full(BUCKETS, -1)
    number[chosen] = np.arange(len(chosen))

    def known(rows: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keep = number[features] >= 0
        return rows[keep], number[features[keep]]

    row, feature = known(row, feature)
    paired = examples["other"].is_valid().to_numpy()
    other_row, other = known(*flat("other"))
    n, w, b = len(toxic), np.zeros(len(chosen)), bias
    mean, square = np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)
    for step in range(1, steps + 1):
        logit = np.bincount(row, w[feature], n) + b
        error = 1 / (1 + np.exp(-np.clip(logit, -30, 30))) - toxic
        change = paired * (logit - b - np.bincount(other_row, w[other], n))
        slope = np.bincount(feature, (error + penalty * change)[row], len(w)) - np.bincount(other, penalty * change[other_row], len(w))
        gradient = np.append(slope / n + ridge * w / np.sqrt(n), error.mean())
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        move = 0.05 * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        w, b = w - move[:-1], b - move[-1]
    weights[chosen] = w
    return Model(weights, float(b))


def _example_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def lists(text: pa.Array) -> pa.Array:
        parts = [pa.ListArray.from_arrays(pa.array(b, pa.int32()), pa.array(f, pa.int32())) for f, b in text_features(text)]
        return pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *parts])

    for batch in batches:
        text = pc.utf8_lower(batch["text"].fill_null(""))
        other = swapped(text)
        other = pc.if_else(pc.not_equal(text, other), lists(other), pa.scalar(None, pa.list_(pa.int32())))
        yield pa.RecordBatch.from_arrays([batch["toxic"], lists(text), other], ["toxic", "features", "other"])


def learn(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """Fit the model on up to ``rows`` of the labels (``doc_id``, ``toxic``)."""
    drawn = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    drawn = drawn.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(rows)
    texts = documents.select("doc_id", "text").join(drawn, "doc_id").select("toxic", "text")
    return fit(texts.mapInArrow(_example_features, "toxic int, features array<int>, other array<int>").toArrow())


def _score(model: Model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(model.scores(batch["text"]))], ["doc_id", "score"])

    return score


def scored(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every text."""
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(_score(model), "doc_id long, score double")


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of the ``documents`` table; a quarter of the ``labels``, by a checksum of the id, is held out."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    scores = scored(documents, learn(documents, labels.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= FLAGGED).cast("int").alias("predicted"))

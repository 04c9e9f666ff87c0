"""Token ids in Arrow files of fixed-size-list batches.

The ids of all documents, each closed by an end id, are laid end to end in
ascending ``doc_id`` order and cut into sequences of equal length. A file is an
Arrow IPC file whose batches hold, for each sequence,

* ``ids``: the ids, 16 or 32 bits each,
* ``mask``: which of them are ids and not the padding of the file's last sequence,
* ``ends``: which ids close a document,
* ``doc_ids``: the documents that close in it.

All batches but the last have ``BATCH_SEQUENCES`` sequences, so the place of any
sequence follows from its number, and a memory-mapped file gives its ids and
masks without copying.

Each task writes its own file under the shared folder and reports it in a row.
Only files in the stored list count, so one that a lost or repeated task left
behind does no harm. Null texts count as empty and have an end id only; null
``doc_id`` come first; repeated rows are written each; an empty table gives no
documents.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mutascreen.llm.staging import stored
from mutascreen.llm.tokens import piece_encoder
from mutascreen.session import fresh_folder

SEQUENCE_IDS, BATCH_SEQUENCES = 2048, 256
END_ID = 2
VOCABULARY = "byte_bpe_50k.json"


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def file_schema(id_type: pa.DataType, length: int) -> pa.Schema:
    """Columns of a token file with sequences of ``length`` ids."""
    flags = pa.list_(pa.bool_(), length)
    return pa.schema([("ids", pa.list_(id_type, length)), ("mask", flags), ("ends", flags), ("doc_ids", pa.list_(pa.int64()))])


class SequenceWriter:
    """Packs documents into equal sequences and writes them batch by batch."""

    def __init__(self, sink: pa.NativeFile, id_type: pa.DataType, length: int = SEQUENCE_IDS) -> None:
        self.schema, self.length = file_schema(id_type, length), length
        self.writer = pa.ipc.new_file(sink, self.schema)
        self.dtype = id_type.to_pandas_dtype()
        self.ids, self.ends = [np.zeros(0, self.dtype)], [np.zeros(0, bool)]
        self.doc_ids: list[int | None] = []
        self.held = self.total = 0

    def add(self, doc_ids: list[int | None], ids: np.ndarray, counts: np.ndarray) -> None:
        """Add documents whose ids (end ids included) are ``counts`` long."""
        ends = np.zeros(len(ids), bool)
        ends[np.cumsum(counts) - 1] = True
        self.ids.append(ids.astype(self.dtype))
        self.ends.append(ends)
        self.doc_ids += doc_ids
        self.held += len(ids)
        self.total += len(ids)
        if self.held >= self.length * BATCH_SEQUENCES:
            self._write(self.held // (self.length * BATCH_SEQUENCES) * BATCH_SEQUENCES)

    def _write(self, sequences: int) -> None:
        ids, ends = np.concatenate(self.ids), np.concatenate(self.ends)
        taken = min(sequences * self.length, len(ids))
        for start in range(0, taken, self.length * BATCH_SEQUENCES):
            end = min(taken, start + self.length * BATCH_SEQUENCES)
            rows = -(-(end - start) // self.length)
            pad = lambda x: np.append(x, np.zeros(rows * self.length - len(x), x.dtype))
            closed = pad(ends[start:end])
            bounds = np.append(0, np.cumsum(closed.reshape(rows, -1).sum(axis=1))).astype(np.int32)
            columns = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (pad(ids[start:end]), pad(np.ones(end - start, bool)), closed)]
            columns.append(pa.ListArray.from_arrays(pa.array(bounds), pa.array(self.doc_ids[: bounds[-1]], pa.int64())))
            self.writer.write_batch(pa.RecordBatch.from_arrays(columns, schema=self.schema))
            del self.doc_ids[: bounds[-1]]
        self.ids, self.ends, self.held = [ids[taken:]], [ends[taken:]], len(ids) - taken

    def close(self) -> None:
        """Write what is left, the last sequence padded, and the file's footer."""
        if self.held:
            self._write(-(-self.held // self.length))
        self.writer.close()


def arrow_address(spark: SparkSession, folder: str) -> str:
    """The address under which Arrow reaches a folder of Spark's; fails if Arrow can't open it.

    A folder without a scheme lies on the cluster's default file system.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    whole = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()
    scheme, _, rest = whole.partition(":")
    address = f"{'s3' if scheme in ('s3a', 's3n') else scheme}://{rest if rest.startswith('///') else rest.removeprefix('//')}"
    fs.FileSystem.from_uri(address)
    return address


def open_file(uri: str) -> pa.ipc.RecordBatchFileReader:
    """Open a token file for reading in any order; local ones are memory-mapped."""
    system, path = fs.FileSystem.from_uri(uri)
    return pa.ipc.open_file(pa.memory_map(path) if isinstance(system, fs.LocalFileSystem) else system.open_input_file(path))


def sequence(reader: pa.ipc.RecordBatchFileReader, number: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and mask of one sequence of a file, without reading the others."""
    row = reader.get_batch(number // BATCH_SEQUENCES).slice(number % BATCH_SEQUENCES, 1)
    return row["ids"].flatten().to_numpy(), row["mask"].flatten().to_numpy(zero_copy_only=False)


def _write(folder: str, tokenizer: str, end_id: int, length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = piece_encoder(tokenizer), TaskContext.get().partitionId()
        system, path = fs.FileSystem.from_uri(folder)
        system.create_dir(path, recursive=True)
        name = f"part-{part:06d}-{uuid.uuid4().hex}.arrow"
        id_type = pa.uint16() if encoder.tokenizer.get_vocab_size() <= 1 << 16 else pa.uint32()
        with system.open_output_stream(f"{path}/{name}") as sink:
            writer = SequenceWriter(sink, id_type, length)
            for batch in batches:
                for row, end, ids, counts in encoder.encode(batch["text"]):
                    ids = np.insert(ids, np.cumsum(counts), end_id)
                    writer.add(batch["doc_id"].slice(row, end - row).to_pylist(), ids, counts + 1)
            writer.close()
        yield pa.RecordBatch.from_pydict({"part": [part], "file": [f"{folder}/{name}"], "n_ids": [writer.total]})

    return write


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Length and checksum of every document in the files."""
    for batch in batches:
        for uri, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist()):
            reader = open_file(uri)
            crc = size = 0
            for k in range(reader.num_record_batches):
                part = reader.get_batch(k)
                mask = part["mask"].flatten().to_numpy(zero_copy_only=False)
                ids = part["ids"].flatten().to_numpy()[mask].astype("<u4")
                closed = np.flatnonzero(part["ends"].flatten().to_numpy(zero_copy_only=False)[mask]) + 1
                sizes, checksums, begin = [], [], 0
                for end in closed.tolist():
                    checksums.append(zlib.crc32(ids[begin:end], crc))
                    sizes.append(size + end - begin)
                    begin, crc, size = end, 0, 0
                crc, size = zlib.crc32(ids[begin:], crc), size + len(ids) - begin
                starts = start + np.append(0, np.cumsum(sizes, dtype=np.int64))
                start = int(starts[-1])
                yield pa.RecordBatch.from_arrays(
                    [part["doc_ids"].flatten(), pa.array(starts[:-1]), pa.array(sizes, pa.int64()), pa.array(checksums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )


def write_token_files(documents: DataFrame, tokenizer: str | None = None, end_id: int = END_ID, length: int = SEQUENCE_IDS) -> DataFrame:
    """Write all texts as token files; returns each ``file``, its ``n_ids`` and the ids before it (``start``)."""
    folder = arrow_address(documents.sparkSession, fresh_folder(documents.sparkSession, "token-files"))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    order = ["doc_id", F.xxhash64("text")]
    write = _write(folder, tokenizer or default_tokenizer(), end_id, length)
    files = stored(
        texts.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(write, "part long, file string, n_ids long"),
        "token-file-list",
    )
    # One row per file from here on.
    before = F.sum("n_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    return files.select("part", "file", "n_ids", F.coalesce(before, F.lit(0)).alias("start"))


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document in the listed files: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``."""
    tasks = max(1, files.count())
    return files.select("file", "start").repartition(tasks).mapInArrow(_read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ``documents`` table as token files and read back where each text lies."""
    return read_token_files(write_token_files(spark.read.parquet(f"{tables_dir}/documents.parquet")))

"""Tokenised corpora as ORC files.

Documents are range-partitioned on their id, so files and the rows inside them
ascend by id. Token ids are stored as integer lists, which ORC run-length
encodes; every stripe has row indexes and a Bloom filter on the document id, so
a lookup reads only the stripes and row groups that can hold it, and any number
of tasks can read stripes in parallel.

Each row also has the number of its file and how many ids the file holds before
it. Those counts, with one total per file, give every document's offset in the
whole corpus without a pass that sees all documents in order.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from peerscore.llm.word_cache import tokenizer_file, without_limits
from peerscore.llm.word_table import SAFE_SPACE, WordTable

STORED = "doc_id long, file_no int, before_in_file long, n_tokens long, ids array<int>"


class WholeTextEncoder:
    """Encodes texts with the tokenizers library, each distinct word once."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        self.tokenizer = Tokenizer.from_str(without_limits(tokenizer_json))
        self.table = WordTable(lambda words: self.encode([" " + word for word in words]))

    def encode(self, words: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in encoded]

    def texts(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as unsigned 32-bit integers."""
        # No space stands before the first word, which is encoded by itself.
        cut = [SAFE_SPACE.split(text, 1) for text in texts]
        later = [rest[0] for _, *rest in cut if rest]
        found = iter(self.table.look_up(later))
        first = self.encode([word for word, *_ in cut])
        return [b"".join([head, *(next(found) if rest else ())]) for head, (_, *rest) in zip(first, cut, strict=True)]


@lru_cache(maxsize=2)
def library_encoder(tokenizer_json: str) -> WholeTextEncoder:
    """The encoder and its word table, kept by a worker process between tasks."""
    return WholeTextEncoder(tokenizer_json)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_json: str | None = None,
    end_id: int | None = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Encode every text, append ``end_id`` and write ORC files under the new folder ``path``.

    A null text counts as empty and is stored with its end id alone; rows with
    repeated ids are all stored, next to each other; null ids come first; other
    columns are not read. An empty table writes a readable empty folder.
    """
    tokenizer_json = tokenizer_json or tokenizer_file()
    end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before, file_no = library_encoder(tokenizer_json), 0, TaskContext.get().partitionId()
        for batch in batches:
            for k in range(0, len(batch), 500):
                part = batch.slice(k, 500)
                encoded = [x + end for x in encoder.texts([t or "" for t in part.column(1).to_pylist()])]
                offsets = np.cumsum([0, *[len(x) // 4 for x in encoded]])
                ids = pa.array(np.frombuffer(b"".join(encoded), "<i4"))
                columns = {
                    "doc_id": part.column(0),
                    "file_no": pa.array(np.full(len(part), file_no, np.int32)),
                    "before_in_file": pa.array(before + offsets[:-1]),
                    "n_tokens": pa.array(np.diff(offsets)),
                    "ids": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids),
                }
                before += int(offsets[-1])
                yield pa.RecordBatch.from_pydict(columns)

    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    in_order = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    writer = in_order.mapInArrow(run, STORED).write.option("compression", "zstd")
    writer.option("orc.bloom.filter.columns", "doc_id").option("orc.create.index", "true").orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents with ``start``, the number of ids of all documents before each."""
    stored = spark.read.schema(STORED).orc(path)
    files = stored.groupBy("file_no").agg(F.sum("n_tokens").alias("total"))
    before = F.sum("total").over(Window.orderBy("file_no")) - F.col("total")
    offsets = F.broadcast(files.select("file_no", before.alias("before_file")))  # one row per file
    start = F.col("before_file") + F.col("before_in_file")
    return stored.join(offsets, "file_no").select("doc_id", start.alias("start"), "n_tokens", "ids")


def with_checksum(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``, the CRC-32 of the ids as little-endian unsigned 32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(3)
            flat, ends = ids.flatten().to_numpy().astype("<u4"), np.cumsum(ids.value_lengths().to_numpy())
            sums = [zlib.crc32(flat[a:b]) for a, b in zip([0, *ends[:-1]], ends, strict=True)]
            columns = [*batch.columns[:3], pa.array(sums, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")

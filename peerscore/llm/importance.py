"""Drawing documents that resemble a target collection, by importance resampling.

Every text is a bag of hashed word runs. The runs of all documents and of the target
texts are counted in the same buckets; a bucket's gain is the scaled logarithm of
how much more common it is in the target. A document's weight is the sum of its
gains, read from an array, plus seeded Gumbel noise: the highest scores are then a
draw without replacement in which likelier documents come up more often.

The scores are ranked by a distributed radix sort (``radix_sort``).
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerscore.llm import radix_sort
from peerscore.operators.positions import materialize

# ASCII letters and digits and everything beyond ASCII belong to words.
TO_WORDS = bytes(
    b + 32 if chr(b).isupper() and b < 128 else b if b >= 128 or chr(b).isalnum() else 0x20 for b in range(256)
)


def run_buckets(text: str, run_words: int, buckets: int) -> np.ndarray:
    """Bucket of every run of 1 to ``run_words`` words."""
    words = text.encode().translate(TO_WORDS).split()
    runs = words
    for n in range(2, run_words + 1):
        runs = runs + [b" ".join(words[i : i + n]) for i in range(len(words) - n + 1)]
    return np.fromiter(map(crc32, runs), np.int64, len(runs)) % buckets


def bucket_counts(texts: DataFrame, run_words: int, buckets: int) -> np.ndarray:
    """Runs per bucket over all rows of the single text column; every task sends one number a bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                counts += np.bincount(run_buckets(text.as_py() or "", run_words, buckets), minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(used), "n": pa.array(counts[used])})

    counts = np.zeros(buckets, np.int64)
    for row in texts.mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray, scale: float = 1000.0) -> np.ndarray:
    """Scaled log ratio of add-one smoothed target and source shares, rounded down."""
    up, down = (target + 1) * (int(source.sum()) + len(source)), (source + 1) * (int(target.sum()) + len(target))
    return np.array([math.floor(scale * math.log(u / d)) for u, d in zip(up.tolist(), down.tolist(), strict=True)])


def noise(seed: int, doc_id: int | None, scale: float = 1000.0) -> int:
    """Scaled Gumbel noise that depends only on the seed and the id."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return math.floor(-scale * math.log(-math.log((int(digest[:8], 16) + 0.5) / 4294967296)))


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    min_words: int = 20,
    run_words: int = 1,
    buckets: int = 10_000,
    seed: int = 2024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Weight, score and, for drawn documents, rank of every row of ``docs``.

    Columns: the id, ``n_features`` (word runs), ``weight``, ``score`` and ``rank``,
    which is 1 for the highest score and null for rows that are not drawn.
    ``percent`` of the rows with at least ``min_words`` words are drawn, rounded down.

    Null and empty texts have no features and weight 0. Ties go to the smaller id,
    null ids last; repeated rows are scored and drawn each for themselves; other
    columns are not read. Empty tables are allowed on either side.
    """
    column = F.col(f"`{text_col}`")
    source = bucket_counts(docs.select(column), run_words, buckets)
    gains = bucket_gains(source, bucket_counts(target.select(column), run_words, buckets))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found = run_buckets(text.as_py() or "", run_words, buckets)
                # n words have n + (n - 1) + ... runs, so the words follow from the runs of length one.
                words = len(found) if run_words == 1 else len((text.as_py() or "").encode().translate(TO_WORDS).split())
                weight = int(gains[found].sum())
                rows.append((doc_id, len(found), words, weight, weight + noise(seed, doc_id)))
            names = ["id", "n_features", "n_words", "weight", "score"]
            columns = zip(*rows, strict=True) if rows else [()] * 5
            yield pa.RecordBatch.from_pydict({n: pa.array(c, pa.int64()) for n, c in zip(names, columns, strict=True)})

    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), column.alias("text"))
    scored = rows.mapInArrow(run, "id long, n_features long, n_words long, weight long, score long")
    scored = materialize(scored.withColumn("row_id", F.monotonically_increasing_id()))

    able = scored.where(F.col("n_words") >= min_words)
    keys = able.select("row_id", (-F.col("score")).alias("low"), F.col("id").isNull().cast("long").alias("no_id"), F.coalesce("id", F.lit(0)).alias("id"))
    drawn = radix_sort.rank(keys, ["low", "no_id", "id"]).where(F.col("rank") <= percent * able.count() // 100)
    ranked = scored.join(drawn.select("row_id", "rank"), "row_id", "left")
    return ranked.select(F.col("id").alias(id_col), "n_features", "weight", "score", "rank")

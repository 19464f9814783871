"""Near-duplicate classes by SimHash and covering locality-sensitive hashing.

Every text becomes a 64-bit fingerprint: each word shingle is hashed with
XXH64 and a bit is set when more than half of the shingles set it. Two
fingerprints are linked when at most ``max_bits`` bits differ.

Links are found with covering masks. Each of the 64 bit positions gets a
non-zero vector of ``max_bits + 1`` binary digits; each non-zero vector ``v`` of
that length gives one table, whose mask keeps the positions with an odd product
with ``v``. ``max_bits`` differing positions span at most ``max_bits`` dimensions,
so some ``v`` is orthogonal to all of them and its mask hides every difference:
any pair within the radius meets in at least one table, without exception.

Equal fingerprints are collapsed first, so exact copies and texts without
words cost one row. Inside a bucket the links are explored breadth-first and
only a spanning forest is emitted, never all pairs. A bucket above
``BLOCK`` fingerprints is split into blocks, and every pair of blocks is
explored by a task of its own, so no link is lost and no task is unbounded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerscore.operators.components import connected_components
from peerscore.operators.positions import materialize

SEED = 42
BITS = 64
# Most fingerprints of one bucket that a task explores at once.
BLOCK = 200_000
SEPARATORS = bytes(range(0x09, 0x0E))
UPPER_TO_LOWER = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ" + SEPARATORS, b"abcdefghijklmnopqrstuvwxyz" + b" " * len(SEPARATORS)
)


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of one text; 0 when it has no word."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(UPPER_TO_LOWER).split(b" ")
    line = b" ".join(filter(None, words))
    if not line:
        return 0
    gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 0x20)
    starts = [0, *(gaps + 1).tolist()]
    ends = [*gaps.tolist(), len(line)]
    n = max(1, len(starts) - shingle_words + 1)
    digest = xxhash.xxh64_intdigest
    hashes = [digest(line[a:b], SEED) for a, b in zip(starts[:n], ends[-n:], strict=True)]
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8), bitorder="little").reshape(n, BITS)
    return int(np.packbits(2 * bits.sum(0, dtype=np.int64) > n, bitorder="little").view("<u8")[0])


def covering_masks(max_bits: int) -> np.ndarray:
    """One mask for each non-zero vector of ``max_bits + 1`` binary digits."""
    vectors = np.arange(1, 2 ** (max_bits + 1), dtype=np.uint64)
    # Positions take the vectors in turn, so every mask keeps about half of the bits.
    of_position = vectors[np.arange(BITS) % len(vectors)]
    odd = np.bitwise_count(vectors[:, None] & of_position[None, :]) % 2 == 1
    return np.packbits(odd, axis=1, bitorder="little").view("<u8").ravel()


def spanning_links(points: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links of a spanning forest over distinct fingerprints at most ``max_bits`` apart."""
    left, right = [], []
    while len(points) > 1:
        frontier, points = [points[0]], points[1:]
        while frontier and len(points):
            centre = frontier.pop()
            near = np.bitwise_count(points ^ centre) <= max_bits
            if near.any():
                found = points[near]
                left.append(np.full(len(found), centre))
                right.append(found)
                frontier.extend(found)
                points = points[~near]
    empty = np.empty(0, np.uint64)
    return np.concatenate(left or [empty]), np.concatenate(right or [empty])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str, text_col: str) -> DataFrame:
    """(id, fingerprint as a signed long) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            signed = pa.array(np.array(prints, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), signed], ["id", "fp"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "id long, fp long")


def links(prints: DataFrame, max_bits: int, block: int = BLOCK) -> DataFrame:
    """(a, b): a spanning set of the links between the distinct values of ``fp``."""
    masks = [int(m) for m in covering_masks(max_bits).view(np.int64)]
    tables = F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in masks]))
    keyed = prints.select("fp", tables.alias("table", "key")).withColumn("part", F.lit(0).cast("long"))

    sizes = keyed.groupBy("table", "key").count().where(F.col("count") > block)
    large = materialize(sizes.select("table", "key", F.ceil(F.col("count") / block).alias("blocks")))
    if not large.isEmpty():
        own = F.pmod(F.xxhash64("fp"), F.col("blocks"))
        others = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
        pair = F.transform(others, lambda o: F.least(o, own) * F.col("blocks") + F.greatest(o, own))
        parts = F.when(F.col("blocks").isNull(), F.array("part")).otherwise(pair)
        keyed = keyed.join(large, ["table", "key"], "left")
        keyed = keyed.select("fp", "table", "key", F.explode(parts).alias("part"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.empty((4, 0), np.int64)
        for batch in batches:
            rows = np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])
            rest = np.concatenate([rest, rows], axis=1)
            cuts = np.flatnonzero((np.diff(rest[:3], axis=1) != 0).any(0)) + 1
            if len(cuts):
                yield explored(rest[:, : cuts[-1]], cuts[:-1])
                rest = rest[:, cuts[-1] :]
        yield explored(rest, np.empty(0, np.int64))

    def explored(rows: np.ndarray, cuts: np.ndarray) -> pa.RecordBatch:
        edges = np.concatenate([[0], cuts, [rows.shape[1]]])
        found = [(np.empty(0, np.uint64),) * 2]
        for k in np.flatnonzero(np.diff(edges) > 1):
            found.append(spanning_links(rows[3, edges[k] : edges[k + 1]].view(np.uint64), max_bits))
        a, b = (np.concatenate(side).view(np.int64) for side in zip(*found, strict=True))
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    bucket = ["table", "key", "part"]
    grouped = keyed.select(*bucket, "fp").repartition(*bucket).sortWithinPartitions(*bucket)
    return grouped.mapInArrow(run, "a long, b long").distinct()


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_bits: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per input row: its id, fingerprint and near-duplicate class.

    Columns: ``id_col``, ``fingerprint`` (16 lowercase hex digits) and
    ``component_id``, the smallest id reachable over links, itself included.

    A null or blank text has fingerprint zero and is linked like any other;
    repeated rows share a class and are all returned; a row with a null id is
    returned and joins its class without naming it; an empty table gives an
    empty result; other columns of ``docs`` are not read.
    """
    prints = materialize(fingerprints(docs, shingle_words, id_col, text_col))
    distinct = prints.groupBy("fp").agg(F.min("id").alias("first_id"))
    distinct = materialize(distinct)
    groups = connected_components(links(distinct, max_bits))
    lone = distinct.join(groups, distinct["fp"] == groups["node"], "left")
    lone = materialize(lone.select("fp", "first_id", F.coalesce("component", "fp").alias("component")))
    first = lone.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = lone.join(first, "component").select("fp", "component_id")
    return prints.join(classes, "fp").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        "component_id",
    )

"""Scoring texts with a language model held in a log-frequency Bloom filter.

Word pairs are counted over all learning texts. A pair's count is rounded down to a
power of two times the smallest count kept, and the filter stores the pair once for
every power reached. A lookup probes for the first power, the second, and so on
until one is missing, which gives the count back; a false positive can only raise it.

No pair is left out. The filter is divided by hash range, and each range is held by
one task at a time, so it may grow with the corpus. Only pairs from a fixed share of
all tokens on (``RAREST``) take up entries in it; rarer ones are most of all pairs,
and the task that holds their range answers for them from its exact counts.

Exact word counts are too many to broadcast and token by token too many to join.
Documents are therefore read in blocks, each with a dictionary of its distinct words,
and within a block in groups, each with a list of its distinct pairs. Only these meet
the counts of the whole corpus, and each block then gets those of its own words and pairs.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerscore.operators.positions import materialize

RAREST = 2.0**-25
BITS_PER_ENTRY = 16
# Bytes of text whose words share one dictionary, and bytes of text for each hash range of pairs.
BLOCK_BYTES = 32_000_000
PART_BYTES = 16_000_000
# Tokens of a block whose pairs are listed together.
GROUP_TOKENS = 1_000_000
# How many occurrences of the first word the single-word estimate weighs as much as.
STRENGTHS = (10.0, 1_000.0, 100_000.0)
SEED = 42
END = b""  # ends every text and stands before the first word; no word is empty
LOWER = bytes(b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))


def tokens(text: str | None) -> list[bytes]:
    """Words with A-Z in lower case, then the end."""
    return [*(text or "").encode().translate(LOWER).split(), END]


def packed(numbers: np.ndarray) -> bytes:
    """Unsigned 32-bit integers, compressed by byte position, which suits small ones well."""
    return zlib.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zlib.decompress(data), np.uint8).reshape(4, -1).T).view("<u4").ravel()


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread unsigned 64-bit integers evenly."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def pair_hashes(words: np.ndarray) -> np.ndarray:
    """Hash of each word with the one before it; the end stands before the first."""
    before = np.concatenate([[np.uint64(xxhash.xxh64_intdigest(END, SEED))], words[:-1]])
    return mixed(before * np.uint64(3) + words)


class PairFilter(NamedTuple):
    """The filter, in one region for each part of the hash range."""

    cells: np.ndarray  # 64 bits each, all regions in order
    starts: np.ndarray  # first cell of each region, and the end
    least: int  # count that the first power stands for

    @staticmethod
    def split(pairs: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
        """Part and 32-bit key of each pair; ``parts`` is a power of two above one."""
        bits = parts.bit_length() - 1
        keys = (pairs >> np.uint64(32 - bits)) & np.uint64(0xFFFFFFFF)
        return (pairs >> np.uint64(64 - bits)).astype(np.int64), keys

    @staticmethod
    def probe(keys: np.ndarray, power: int, size: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Cell within a region of ``size`` cells, and the four bits there that stand for (key, power)."""
        x = mixed(keys + np.uint64(power * 0x9E3779B97F4A7C15 % 2**64))
        cell = ((x >> np.uint64(32)) * np.asarray(size, np.uint64)) >> np.uint64(32)
        mask = np.zeros(len(x), np.uint64)
        for shift in (0, 6, 12, 18):
            mask |= np.uint64(1) << ((x >> np.uint64(shift)) & np.uint64(63))
        return cell.astype(np.int64), mask

    @classmethod
    def region(cls, keys: np.ndarray, counts: np.ndarray, least: int) -> np.ndarray:
        """Cells that hold every key with a count of at least ``least``."""
        keys, counts = keys[counts >= least], counts[counts >= least]
        powers = np.floor(np.log2(counts / least)).astype(np.int64)
        cells = np.zeros(1 + int((powers + 1).sum()) * BITS_PER_ENTRY // 64, np.uint64)
        for power in range(int(powers.max(initial=-1)) + 1):
            cell, mask = cls.probe(keys[powers >= power], power, len(cells))
            np.bitwise_or.at(cells, cell, mask)
        return cells

    def counts(self, pairs: np.ndarray) -> np.ndarray:
        """Count of each pair, rounded down; 0 for pairs not held."""
        return self.look_up(*self.split(pairs, len(self.starts) - 1))

    def look_up(self, part: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Count of each key in the region of its part, rounded down; 0 for keys not held."""
        found, at, power = np.zeros(len(keys)), np.arange(len(keys)), 0
        first, size = self.starts[part], np.diff(self.starts)[part]
        while len(at):
            cell, mask = self.probe(keys[at], power, size[at])
            at = at[self.cells[first[at] + cell] & mask == mask]
            found[at] = self.least * 2.0**power
            power += 1
        return found


class Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = len(self)
        return self[word]


def sorted_pairs(hashes: np.ndarray, rows: list[tuple[bool, np.ndarray]], parts: int) -> np.ndarray:
    """Part, key and learn flag (the lowest bit) of every token's pair, ascending.

    ``rows`` are texts as numbers of words, and ``hashes`` the hashes of those words.
    """
    pairs, at = np.empty(sum(len(coded) for _, coded in rows), np.uint64), 0
    for learn, coded in rows:
        own = pair_hashes(hashes[coded]) >> np.uint64(33 - parts.bit_length())
        pairs[at : at + len(coded)] = own << np.uint64(1) | np.uint64(learn)
        at += len(coded)
    pairs.sort()
    return pairs


def changes(values: np.ndarray) -> np.ndarray:
    """Where a new value begins in sorted ``values``."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.empty(0, np.int64)


ENCODED = pa.schema(
    [
        ("block", pa.int64()),
        ("slot", pa.int64()), ("word", pa.binary()), ("n", pa.int64()),
        ("group", pa.int64()), ("part", pa.int64()), ("steps", pa.binary()), ("counts", pa.binary()),
        ("id", pa.int64()), ("learn", pa.bool_()), ("tokens", pa.binary()),
    ]
)


def _encode(docs: DataFrame, parts: int) -> DataFrame:
    """Rows of three kinds for each block of documents.

    The words of its dictionary, with number ``slot`` and learning count ``n``; the distinct
    pairs of each group of its documents, one row for each of the ``parts`` hash ranges, with
    ascending keys as ``steps`` and learning ``counts``; and the documents, with ``tokens`` as
    packed word numbers.
    """

    def rows_of(block: int, **columns: list | np.ndarray) -> pa.RecordBatch:
        size = len(next(iter(columns.values())))
        columns["block"] = np.full(size, block)
        arrays = [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type) for f in ENCODED]
        return pa.RecordBatch.from_arrays(arrays, schema=ENCODED)

    def pairs_of(block: int, group: int, hashes: np.ndarray, rows: list[tuple[int | None, bool, np.ndarray]]) -> pa.RecordBatch:
        pairs = sorted_pairs(hashes, [(learn, coded) for _, learn, coded in rows], parts)
        edges = [*np.searchsorted(pairs, np.arange(parts, dtype=np.uint64) << np.uint64(33)).tolist(), len(pairs)]
        some, steps, learnt = [], [], []
        for part, (a, b) in enumerate(pairwise(edges)):
            if a < b:
                keys = pairs[a:b] >> np.uint64(1) & np.uint64(0xFFFFFFFF)
                first = changes(keys)
                some.append(part)
                steps.append(packed(np.diff(keys[first], prepend=np.uint64(0))))  # steps are short
                learnt.append(packed(np.add.reduceat(pairs[a:b] & np.uint64(1), first)))
        return rows_of(block, part=some, group=[group] * len(some), steps=steps, counts=learnt)

    def whole(block: int, numbers: Numbers, rows: list[tuple[int | None, bool, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(numbers), np.int64)
        for _, learn, coded in rows:
            if learn:
                np.add.at(counts, coded, 1)
        words = list(numbers)
        for k in range(0, len(words), 50_000):
            some = slice(k, k + 50_000)
            yield rows_of(block, slot=np.arange(len(words))[some], word=words[some], n=counts[some])
        hashes = np.fromiter((xxhash.xxh64_intdigest(w, SEED) for w in words), np.uint64, len(words))
        groups = np.cumsum([len(coded) for _, _, coded in rows]) // GROUP_TOKENS
        for first, end in pairwise([*changes(groups).tolist(), len(rows)]):
            yield pairs_of(block, first, hashes, rows[first:end])
            for k in range(first, end, 1_000):
                ids, learn, coded = zip(*rows[k : min(k + 1_000, end)], strict=True)
                yield rows_of(block, id=ids, group=[first] * len(ids), learn=learn, tokens=list(map(packed, coded)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, numbers, rows, held = TaskContext.get().partitionId() << 32, Numbers(), [], 0
        for batch in batches:
            for own_id, learn, text in zip(*batch.columns, strict=True):
                words = tokens(text.as_py())
                coded = np.fromiter(map(numbers.__getitem__, words), np.uint32, len(words))
                rows.append((own_id.as_py(), learn.as_py(), coded))
                held += len(text.as_py() or "")
                if held > BLOCK_BYTES:
                    yield from whole(block, numbers, rows)
                    block, numbers, rows, held = block + 1, Numbers(), [], 0
        if rows:
            yield from whole(block, numbers, rows)

    columns = "block long, slot long, word binary, n long, group long, part long, steps binary, counts binary"
    return docs.mapInArrow(run, columns + ", id long, learn boolean, tokens binary")


def _pair_powers(pairs: DataFrame, least: int) -> DataFrame:
    """(block, group, part, powers): the counts that each group's pairs have in all learning texts.

    ``pairs`` has the pair rows of all groups. A power is a byte for each pair, in the
    order of its row: 0 for a pair not learnt, else one more than the logarithm of its
    count to base 2, rounded down. Pairs with a count of ``least`` or more, a power of
    two, are looked up in the filter.
    """

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for k in range(0, len(batch), 20) for row in batch.slice(k, 20).to_pylist())
        for part, same in groupby(rows, key=lambda row: row["part"]):  # sorted by part
            blocks, groups, steps, learnt = zip(*((r["block"], r["group"], r["steps"], r["counts"]) for r in same), strict=True)
            found = [np.cumsum(unpacked(s), dtype=np.uint64) for s in steps]
            keys, at = np.unique(np.concatenate(found), return_inverse=True)
            exact = np.bincount(at, np.concatenate(list(map(unpacked, learnt))), len(keys))
            cells = PairFilter.region(keys, exact, least)
            held = PairFilter(cells, np.array([0, len(cells)]), least).look_up(np.zeros(len(keys), np.int64), keys)
            # The exponent of a floating-point number is that logarithm plus one, and 0 for 0.
            powers = np.frexp(np.where(exact < least, exact, held))[1].astype(np.uint8)[at]
            ends = np.cumsum([0, *map(len, found)])
            for k in range(0, len(blocks), 100):
                some = range(k, min(k + 100, len(blocks)))
                yield pa.RecordBatch.from_pydict({
                    "block": pa.array(blocks[k : k + 100], pa.int64()),
                    "group": pa.array(groups[k : k + 100], pa.int64()),
                    "part": pa.array([part] * len(some), pa.int64()),
                    "powers": pa.array([powers[ends[i] : ends[i + 1]].tobytes() for i in some], pa.binary()),
                })

    by_part = pairs.select("block", "group", "part", "steps", "counts").repartition("part").sortWithinPartitions("part")
    return by_part.mapInArrow(answer, "block long, group long, part long, powers binary")


def score_texts(
    docs: DataFrame,
    learn: Column | None = None,
    rarest: float = RAREST,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """log10 probability of every text of ``docs``, under a model of those where ``learn`` holds (default: all).

    Columns: the id, ``learnt``, ``n_tokens`` (words and one end), ``n_known`` (tokens
    that occur in learning texts), ``train_tokens`` (all tokens of learning texts),
    ``base_score`` (add-one smoothed single words) and ``score``.

    A token's probability mixes how often it followed the word before it with its
    share among single words; the text's probability is the mean over several
    strengths of that mixture, single words alone among them.

    Null and empty texts have the end as their only token; repeated rows are learnt
    from and scored each; a null ``learn`` counts as false; ids may be null; other
    columns are not read. An empty table gives an empty result.
    """
    learnt = F.coalesce(F.lit(True) if learn is None else learn, F.lit(False))
    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), learnt.alias("learn"), F.col(f"`{text_col}`").alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = 2 ** max(4, math.ceil(math.log2(max(1, size / PART_BYTES))))
    encoded = materialize(_encode(rows, ranges))

    # A word stands once in each dictionary, so none can fill a task.
    same = Window.partitionBy("word")
    counted = encoded.where("word IS NOT NULL").select(
        "block", "slot", F.xxhash64("word").alias("hash"),
        F.sum("n").over(same).alias("count"),
        (F.row_number().over(same.orderBy("block")) == 1).alias("first"),
    )
    counted = materialize(counted)
    totals = counted.where("first").agg(F.sum("count"), F.count(F.when(F.col("count") > 0, 1))).first()
    n_learnt, n_distinct = totals[0] or 0, totals[1]
    least = 2 ** math.ceil(math.log2(max(1, n_learnt * rarest)))
    powers = _pair_powers(encoded.where("part IS NOT NULL"), least)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, words, pairs, texts = (None, None), [], [], []
        for batch in batches:
            # Each block's dictionary comes first; then, for each group, the counts of its pairs and its documents.
            blocks, groups = batch.column(0).to_numpy(), batch.column(4).fill_null(-1).to_numpy()
            edges = np.flatnonzero((np.diff(blocks) != 0) | (np.diff(groups) != 0)) + 1
            for a, b in pairwise([0, *edges.tolist(), len(batch)] if len(batch) else []):
                part, own = batch.slice(a, b - a), (blocks[a], groups[a])
                if own != last:
                    yield from scored(words, pairs, texts)
                    last, words, pairs, texts = own, words if own[0] == last[0] else [], [], []
                if groups[a] < 0:
                    words.append([part.column(i).to_numpy() for i in (2, 3)])
                    continue
                n_pairs = len(part) - part.column(5).null_count
                pairs += part.column(6).slice(0, n_pairs).to_pylist()
                ids, learn, coded = (part.column(i).slice(n_pairs) for i in (7, 8, 9))
                texts += zip(ids.to_pylist(), learn.to_pylist(), (unpacked(c.as_py()) for c in coded), strict=True)
        yield from scored(words, pairs, texts)

    def scored(words: list, pairs: list[bytes], texts: list[tuple]) -> Iterator[pa.RecordBatch]:
        if not texts:
            return
        hashes, counts = (np.concatenate(x) for x in zip(*words, strict=True))
        hashes = hashes.view(np.uint64)
        distinct = sorted_pairs(hashes, [(False, coded) for _, _, coded in texts], ranges)
        distinct = distinct[changes(distinct)]
        powers = np.frombuffer(b"".join(pairs), np.uint8)
        for k in range(0, len(texts), 500):
            yield scores(hashes, counts, distinct, powers, texts[k : k + 500])

    def scores(hashes: np.ndarray, counts: np.ndarray, distinct: np.ndarray, powers: np.ndarray, texts: list[tuple]) -> pa.RecordBatch:
        ids, learn, coded = zip(*texts, strict=True)
        ends = np.cumsum([0, *map(len, coded)])
        flat = np.concatenate(coded)
        count = counts[flat]
        # Every text ends with the end, which therefore also stands before each first word.
        before = np.concatenate([count[-1:], count[:-1]])
        own = pair_hashes(hashes[flat]) >> np.uint64(33 - ranges.bit_length()) << np.uint64(1)
        own, at = np.unique(own, return_inverse=True)  # in order, a search is quick
        power = powers[np.searchsorted(distinct, own)]
        both = np.where(power > 0, 2.0 ** (power - 1.0), 0.0)[at]
        single = (count + 1) / (n_learnt + n_distinct + 1)

        def summed(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, ends[:-1])

        base = summed(np.log10(single))
        both = np.minimum(both, np.minimum(count, before))  # no pair is more common than its words
        models = [base, *[summed(np.log10((both + s * single) / (before + s))) for s in STRENGTHS]]
        best = np.max(models, axis=0)
        score = best + np.log10(np.mean(10.0 ** (np.array(models) - best), axis=0))
        columns = {
            "id": pa.array(ids, pa.int64()),
            "learnt": pa.array(learn, pa.bool_()),
            "n_tokens": pa.array(np.diff(ends), pa.int64()),
            "n_known": pa.array(summed((count > 0).astype(np.int64))),
            "train_tokens": pa.array(np.full(len(texts), n_learnt)),
            "base_score": pa.array(base),
            "score": pa.array(score),
        }
        return pa.RecordBatch.from_pydict(columns)

    dictionaries = counted.select("block", "slot", "hash", "count")
    coded = encoded.where("tokens IS NOT NULL").select("block", "group", "id", "learn", "tokens")
    every = dictionaries.unionByName(powers, True).unionByName(coded, True)
    order = ["block", F.col("group").asc_nulls_first(), "slot", F.col("part").asc_nulls_last()]
    blocks = every.repartition("block").sortWithinPartitions(*order)
    schema = "id long, learnt boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return blocks.mapInArrow(run, schema).withColumnRenamed("id", id_col)

"""Removal of passages that an earlier document already holds.

A byte is removed when a string of 50 bytes that covers it also starts in a
document with a smaller id. Looking at every 50-byte string of a corpus would
move many times its size. Texts are therefore read in blocks, and each block puts
three questions to the whole corpus, each about what the one before has left open:

1. Every 50-byte string has an anchor: the smallest hash among the 24-byte strings
   in it. Equal strings have equal anchors, so only strings whose anchor occurs in
   another document can be repeated.
2. Neighbouring strings with one anchor form a run. A run that an earlier document
   holds too is repeated throughout.
3. Where different runs share an anchor, their strings are compared one by one.

A question is a sorted list of hashes for each hash range, and its answer one small
number for each hash. The texts themselves are shuffled once, into their blocks, and
every step reads them from there. A passage is asked about once a block, however many
documents of the block hold it.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerscore.operators import joins

LENGTH = 50
ANCHOR = 24
SPAN = LENGTH - ANCHOR + 1
# Bytes of text in a block, for each hash range of a question, and hashed at a time.
BLOCK_BYTES = 8_000_000
RANGE_BYTES = 16_000_000
SLICE_BYTES = 500_000
NO_ID = 2**63 - 1
BYTE_VALUES = np.random.default_rng(1).integers(1, 2**63, 256, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C15
# What is known of a run after the second question.
REPEATED, COMPARE = 1, 2


def window_hashes(text: np.ndarray, length: int) -> np.ndarray:
    """64-bit hash of every string of ``length`` bytes in ``text``, by its start."""
    if len(text) < length:
        return np.empty(0, np.uint64)
    power, width = BYTE_VALUES[text], 1  # hashes of strings of ``width`` bytes
    total, done = None, 0
    while True:
        if length & width:
            part = power[done : done + len(text) - length + 1]
            factor = np.uint64(pow(BASE, width, 2**64))
            total = part.copy() if total is None else total[: len(part)] * factor + part
            done += width
        if done == length:
            break
        power = power[:-width] * np.uint64(pow(BASE, width, 2**64)) + power[width:]
        width *= 2
    total ^= total >> np.uint64(32)
    total *= np.uint64(0xD6E8FEB86659FD93)
    return total ^ (total >> np.uint64(32))


def packed(numbers: np.ndarray) -> bytes:
    """Integers of any width, compressed by byte position, which suits small ones well."""
    return zlib.compress(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes(), 1)


def unpacked(data: list[bytes], kind: type) -> list[np.ndarray]:
    width = np.dtype(kind).itemsize
    planes = (np.frombuffer(zlib.decompress(d), np.uint8).reshape(width, -1) for d in data)
    return [np.ascontiguousarray(p.T).view(kind).ravel() for p in planes]


def changes(*sorted_values: np.ndarray) -> np.ndarray:
    """Where a new combination of values begins."""
    new = np.ones(len(sorted_values[0]), bool)
    new[1:] = np.logical_or.reduce([v[1:] != v[:-1] for v in sorted_values])
    return np.flatnonzero(new)


class Runs(NamedTuple):
    """Neighbouring strings with one anchor, at most ``SPAN`` of them."""

    anchor: np.ndarray
    row: np.ndarray  # the text that holds it
    start: np.ndarray  # where its first string starts in the text
    strings: np.ndarray  # how many strings it has
    content: np.ndarray  # hash of all its bytes
    hashes: np.ndarray  # of all strings of all runs

    @classmethod
    def of(cls, texts: list[bytes], hashed: bool) -> Runs:
        """The runs of some texts; without ``hashed`` only their anchors and rows."""
        found, sizes = [], np.fromiter(map(len, texts), np.int64, len(texts))
        cuts = changes(np.cumsum(sizes) // SLICE_BYTES)
        for first, end in pairwise([*cuts.tolist(), len(texts)]):
            found.append(cls._of_slice(b"".join(texts[first:end]), sizes[first:end], first, hashed))
        return cls(*map(np.concatenate, zip(*found, strict=True)))

    @classmethod
    def _of_slice(cls, data: bytes, sizes: np.ndarray, first_row: int, hashed: bool) -> Runs:
        text = np.frombuffer(data, np.uint8)
        row = np.repeat(np.arange(len(sizes)), sizes)
        at = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        inside = np.flatnonzero(at <= np.repeat(sizes - LENGTH, sizes))
        row, at = row[inside], at[inside]
        anchor = np.empty(0, np.uint64)
        if len(inside):
            low, width = window_hashes(text, ANCHOR), 1
            while 2 * width <= SPAN:
                low, width = np.minimum(low[:-width], low[width:]), 2 * width
            rest = SPAN - width
            anchor = np.minimum(low[: len(low) - rest], low[rest:])[inside]
        begin = changes(anchor, row)
        length = np.diff(begin, append=len(anchor))
        if len(length) and length.max() > SPAN:  # the text repeats itself there
            into = np.arange(len(anchor)) - np.repeat(begin, length)
            begin = np.flatnonzero(into % SPAN == 0)
            length = np.diff(begin, append=len(anchor))
        content = hashes = np.empty(0, np.uint64)
        if hashed and len(inside):
            # The first and the last string of a run overlap, so they hold all its bytes.
            hashes = window_hashes(text, LENGTH)[inside]
            ends = hashes[begin] * np.uint64(BASE) + hashes[begin + length - 1]
            content = ends + length.astype(np.uint64)
        return cls(anchor[begin], row[begin] + first_row, at[begin], length, content, hashes)


class Question(NamedTuple):
    """Ascending keys with what else is asked about them, and the hash range of each."""

    ranges: np.ndarray
    keys: np.ndarray
    contents: np.ndarray | None = None
    ids: np.ndarray | None = None


def examine(ids: np.ndarray, texts: list[bytes], answers: list[np.ndarray], step: int, bits: int) -> Question | np.ndarray:
    """The block's question number ``step`` (from 0), or after the last one how many repeated strings cover each byte.

    ``answers`` are those to the questions before. Neither depends on the order of the
    texts. The last result has one place more than the text for every text.
    """
    runs = Runs.of(texts, hashed=step > 0)
    own, keys = ids[runs.row], runs.anchor >> np.uint64(32 - bits)
    order = np.argsort(keys)
    first = changes(keys[order])
    several = np.zeros(0, bool)
    if len(first):
        several = np.minimum.reduceat(own[order], first) < np.maximum.reduceat(own[order], first)
    # A key is listed twice when two documents of the block have it.
    asked = np.repeat(keys[order][first], 1 + several)
    if step == 0:
        return Question(asked >> np.uint64(32), asked)

    shared = np.flatnonzero(answers[0][np.searchsorted(asked, keys)])
    shared = shared[np.lexsort((own[shared], runs.content[shared], keys[shared]))]
    first = changes(keys[shared], runs.content[shared])
    holder = own[shared][first]
    if step == 1:
        asked = keys[shared][first]
        return Question(asked >> np.uint64(32), asked, runs.content[shared][first], holder)

    size = np.diff(first, append=len(shared))
    known = np.repeat(answers[1], size)
    later = own[shared] > np.repeat(holder, size)
    whole = shared[(known == REPEATED) | later]
    open_runs = shared[(known == COMPARE) & ~later]
    strings = runs.strings[open_runs]
    into = np.arange(strings.sum()) - np.repeat(np.cumsum(strings) - strings, strings)
    hashes = runs.hashes[np.repeat((np.cumsum(runs.strings) - runs.strings)[open_runs], strings) + into]
    of = np.repeat(own[open_runs], strings)
    order = np.lexsort((of, hashes))
    first = changes(hashes[order])
    holder = of[order][first]
    if step == 2:
        asked = hashes[order][first]
        return Question(asked >> np.uint64(64 - bits), asked, ids=holder)

    size = np.diff(first, append=len(order))
    again = order[np.repeat(answers[2] > 0, size) | (of[order] > np.repeat(holder, size))]
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    base = np.cumsum(sizes) - sizes
    starts = np.concatenate([
        base[runs.row[whole]] + runs.start[whole],
        (base[runs.row] + runs.start)[np.repeat(open_runs, strings)[again]] + into[again],
    ])
    lengths = np.concatenate([runs.strings[whole], np.ones(len(again), np.int64)]) + LENGTH - 1
    total = int(sizes.sum())
    return np.cumsum(np.bincount(starts, minlength=total) - np.bincount(starts + lengths, minlength=total))


def shared_anchors(keys: np.ndarray, _contents: np.ndarray, _ids: np.ndarray) -> np.ndarray:
    """1 for keys that are listed more than once."""
    _, at, count = np.unique(keys, return_inverse=True, return_counts=True)
    return count[at] > 1


def known_runs(keys: np.ndarray, contents: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """``REPEATED`` for runs of an earlier document, ``COMPARE`` for others whose anchor has different runs."""
    order = np.lexsort((ids, contents, keys))
    run = changes(keys[order], contents[order])
    size = np.diff(run, append=len(order))
    anchor = changes(keys[order][run])
    different = np.repeat(np.diff(anchor, append=len(run)), np.diff(anchor, append=len(run))) > 1
    later = ids[order] > np.repeat(ids[order][run], size)
    known = np.empty(len(order), np.uint8)
    known[order] = np.where(later, REPEATED, np.where(np.repeat(different, size), COMPARE, 0))
    return known


def repeated_strings(keys: np.ndarray, _contents: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """1 for strings that an earlier document holds."""
    order = np.lexsort((ids, keys))
    first = changes(keys[order])
    known = np.empty(len(order), np.uint8)
    known[order] = ids[order] > np.repeat(ids[order][first], np.diff(first, append=len(order)))
    return known


ANSWERS = (shared_anchors, known_runs, repeated_strings)


def _block(texts: pa.Table, answers: pa.Table | None, step: int) -> tuple[np.ndarray, list[bytes], list[np.ndarray]]:
    """Ids and texts of a block, and the answers to its first ``step`` questions in the order of their keys."""
    known = []
    rows = sorted(zip(*(answers.column(c).to_pylist() for c in ("step", "range", "known")), strict=True)) if answers else []
    for i in range(step):
        known.append(np.concatenate([np.empty(0, np.uint8), *unpacked([k for s, _, k in rows if s == i], np.uint8)]))
    return texts.column("id").to_numpy(), texts.column("text").to_pylist(), known


def _ask(blocks: DataFrame, answers: DataFrame | None, step: int, bits: int) -> DataFrame:
    """(block, step, range, known): the answers to question number ``step`` of all blocks."""

    def ask(texts: pa.Table, earlier: pa.Table | None = None) -> pa.Table:
        rows = []
        if len(texts):
            q = examine(*_block(texts, earlier, step), step, bits)
            edges = [*changes(q.ranges).tolist(), len(q.ranges)]
            for a, b in pairwise(edges):
                keys = np.diff(q.keys[a:b], prepend=np.uint64(0))  # steps are short
                more = [None if column is None else packed(column[a:b]) for column in (q.contents, q.ids)]
                rows.append((texts.column("block")[0].as_py(), int(q.ranges[a]), packed(keys), *more))
        columns = list(zip(*rows, strict=True)) or [()] * 5
        types = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
        names = ["block", "range", "keys", "contents", "ids"]
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    def answer(asked: pa.Table) -> pa.Table:
        steps = unpacked(asked.column("keys").to_pylist(), np.uint64)
        keys = np.concatenate([np.cumsum(s, dtype=np.uint64) for s in steps])
        contents, ids = (
            np.concatenate(unpacked([d for d in asked.column(c).to_pylist() if d is not None], kind) or [np.empty(0, kind)])
            for c, kind in (("contents", np.uint64), ("ids", np.int64))
        )
        known = ANSWERS[step](keys, contents, ids).astype(np.uint8)
        ends = np.cumsum([0, *map(len, steps)]).tolist()
        return pa.table({
            "block": asked.column("block"),
            "step": pa.array([step] * len(asked), pa.int64()),
            "range": asked.column("range"),
            "known": pa.array([packed(known[a:b]) for a, b in pairwise(ends)], pa.binary()),
        })

    schema = "block long, range long, keys binary, contents binary, ids binary"
    by_block = blocks.groupBy("block")
    if answers is None:
        asked = by_block.applyInArrow(lambda texts: ask(texts), schema)
    else:
        asked = by_block.cogroup(answers.groupBy("block")).applyInArrow(lambda texts, earlier: ask(texts, earlier), schema)
    return asked.groupBy("range").applyInArrow(answer, "block long, step long, range long, known binary")


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep_payload: bool = True
) -> DataFrame:
    """One row per input row: id, n_bytes, n_removed, n_spans, kept_sha256 and ``kept``, the remaining bytes.

    ``kept`` is null with ``keep_payload=False``. Removing bytes can split a
    character, so ``kept`` is binary. A null text counts as empty; a null id comes
    after all others; rows with one id never repeat each other; other columns are
    not read; an empty table gives an empty result.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit("")).cast("binary")
    rows = docs.select(F.coalesce(F.col(f"`{id_col}`").cast("long"), F.lit(NO_ID)).alias("id"), text.alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = max(2 * joins.partitions(docs.sparkSession), math.ceil(size / BLOCK_BYTES))
    bits = max(4, math.ceil(math.log2(max(1, size / RANGE_BYTES))))
    blocks = rows.select(F.pmod(F.xxhash64("id", "text"), F.lit(n_blocks)).alias("block"), "id", "text")

    answers = None
    for step in range(len(ANSWERS)):
        found = _ask(blocks, answers, step, bits)
        answers = found if answers is None else answers.unionByName(found)

    def remove(texts: pa.Table, known: pa.Table) -> pa.Table:
        out, at = [], 0
        if len(texts):
            ids, contents, earlier = _block(texts, known, len(ANSWERS))
            covered = examine(ids, contents, earlier, len(ANSWERS), bits) > 0
            for own, content in zip(ids.tolist(), contents, strict=True):
                gone = covered[at : at + len(content)]
                at += len(content) + 1
                kept = np.frombuffer(content, np.uint8)[~gone].tobytes()
                spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                digest = hashlib.sha256(kept).hexdigest()
                out.append((None if own == NO_ID else own, len(content), int(gone.sum()), spans, digest, kept if keep_payload else None))
        columns = list(zip(*out, strict=True)) or [()] * 6
        types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        names = ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    schema = "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    left = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(remove, schema)
    return left.withColumnRenamed("id", id_col)

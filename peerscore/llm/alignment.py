"""Aligning the tokens of two tokenizers on the bytes of a text.

Wherever a token of the first tokenizer (A) and one of the second (B) end at the
same byte, the text is cut; the tokens between two cuts form a group, and the two
tokens that end at the cut are linked.

Any byte range of a text is a ``Fragment``: tokens before its first cut (the open
prefix), the closed groups, and tokens after its last cut (the open suffix).
Fragments compose associatively, so a very long text is cut into ranges that are
aligned by different tasks and put together pairwise in a tree, in any grouping.

Link counts of the whole corpus are small: two linked tokens end at the same byte, so
one's bytes are a suffix of the other's. That leaves at most as many pairs as the
two vocabularies have bytes (about half a million), which is what gets broadcast.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import chain, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from peerscore.llm.bpe import byte_letters
from peerscore.llm.word_cache import tokenizer_file, without_limits
from peerscore.llm.word_table import SAFE_SPACE, WordTable
from peerscore.operators.positions import materialize

# Characters of a text that one task aligns at once, and fragments that it joins.
RANGE_CHARS = 50_000
FAN_IN = 8
SPACE_PIECE = "▁"


def piece_file(name: str = "piece_bpe_32k.model", folder: str | None = None) -> bytes:
    """Content of a sentencepiece model in ``folder`` (default: the environment's TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


class Fragment(NamedTuple):
    """What a byte range knows of the alignment; open tokens and groups are written ``a1,a2|b1``."""

    cut: bool = False
    prefix: str = "|"  # tokens up to the first cut
    groups: str = ""  # groups between the first and the last cut, each ended by ";"
    links: bytes = b""  # the pair linked at the end of each of those groups
    suffix: str = "|"  # tokens after the last cut; all tokens when there is no cut


def joined(left: str, right: str) -> str:
    """Open tokens of two neighbouring ranges."""
    sides = zip(left.split("|"), right.split("|"), strict=True)
    return "|".join(",".join(filter(None, side)) for side in sides)


def compose(left: Fragment, right: Fragment) -> Fragment:
    """The fragment of two neighbouring byte ranges."""
    if not right.cut:
        return left._replace(suffix=joined(left.suffix, right.suffix))
    middle = joined(left.suffix, right.prefix)
    if not left.cut:
        return right._replace(prefix=middle)
    groups, links = f"{left.groups}{middle};{right.groups}", left.links + link(middle) + right.links
    return Fragment(True, left.prefix, groups, links, right.suffix)


def link(group: str) -> bytes:
    """The pair that ends a group: id of A and id of B as unsigned 32-bit integers."""
    return np.array([side.rpartition(",")[2] for side in group.split("|")], "<u4").tobytes()


class Aligner:
    """Aligns words with a byte-level BPE (A) and a piece BPE with byte fallback (B)."""

    def __init__(self, tokenizer_json: str, piece_model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        self.a = Tokenizer.from_str(without_limits(tokenizer_json))
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=piece_model)
        letters = byte_letters()
        spec = json.loads(tokenizer_json)
        self.a_bytes = {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
        self.a_bytes |= {i: bytes(map(letters.__getitem__, t)) for t, i in spec["model"]["vocab"].items() if i not in self.a_bytes}
        self.b_bytes = [self._piece_bytes(i) for i in range(self.b.get_piece_size())]
        self.a_size = np.zeros(max(self.a_bytes) + 1, np.int64)
        self.a_size[list(self.a_bytes)] = [len(t) for t in self.a_bytes.values()]
        self.b_size = np.array([len(t) for t in self.b_bytes])
        self.table = WordTable(self.align, limit=60_000)

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace(SPACE_PIECE, " ").encode()

    def encode_b(self, words: list[str]) -> list[list[int]]:
        """B's ids; the model itself puts a space before each word."""
        alone = [self.b.piece_to_id(SPACE_PIECE)]
        return [ids or alone for ids in self.b.encode(words, num_threads=1)]

    def gives_back(self, a: list[int], b: list[int], words: list[str]) -> bool:
        """Whether both tokenizers' ids hold exactly the bytes of the words, each behind a space."""
        text = "".join([" " + word for word in words]).encode()
        return b"".join(map(self.a_bytes.__getitem__, a)) == text == b"".join(map(self.b_bytes.__getitem__, b))

    def align(self, words: list[str]) -> list[tuple[str, bytes, int, int] | tuple[()]]:
        """(groups, links, tokens of A, tokens of B) of each word; empty where a tokenizer loses bytes."""
        values: list[tuple] = [()] * len(words)
        whole = range(len(words))
        a_ids = [e.ids for e in self.a.encode_batch_fast([" " + w for w in words], add_special_tokens=False)]
        b_ids = self.encode_b(words)
        a, b = list(chain.from_iterable(a_ids)), list(chain.from_iterable(b_ids))
        if not self.gives_back(a, b, words):
            whole = [i for i, word in enumerate(words) if self.gives_back(a_ids[i], b_ids[i], [word])]
            a, b = (list(chain.from_iterable(ids[i] for i in whole)) for ids in (a_ids, b_ids))
        if not whole:
            return values

        # All words are aligned as one text: each ends with a cut.
        a_texts, b_texts = list(map(str, a)), list(map(str, b))
        a_count, b_count = (np.array([len(ids[i]) for i in whole]) for ids in (a_ids, b_ids))
        a, b = np.array(a), np.array(b)
        a_ends, b_ends = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])
        _, a_last, b_last = np.intersect1d(a_ends, b_ends, assume_unique=True, return_indices=True)
        groups, i, j = [], 0, 0
        for p, q in zip((a_last + 1).tolist(), (b_last + 1).tolist(), strict=True):
            if p - i == q - j == 1:
                groups.append(f"{a_texts[i]}|{b_texts[j]};")
            else:
                groups.append(f"{','.join(a_texts[i:p])}|{','.join(b_texts[j:q])};")
            i, j = p, q
        links = np.stack([a[a_last], b[b_last]], axis=1).astype("<u4").tobytes()
        ends = np.searchsorted(a_last, np.cumsum(a_count) - 1, side="right").tolist()
        start = 0
        for i, end, n_a, n_b in zip(whole, ends, a_count.tolist(), b_count.tolist(), strict=True):
            values[i] = ("".join(groups[start:end]), links[8 * start : 8 * end], n_a, n_b)
            start = end
        return values


@lru_cache(maxsize=2)
def aligner(tokenizer_json: str, piece_model: bytes) -> Aligner:
    """The aligner and its word table, kept by a worker process between tasks."""
    return Aligner(tokenizer_json, piece_model)


def ranges(text: str, chars: int) -> Iterator[str]:
    """Parts of at least ``chars`` characters, cut at spaces where both tokenizers begin a token.

    The spaces at the cuts are left out, since each part is aligned as if one stood before it.
    """
    start = 0
    while start < len(text):
        space = SAFE_SPACE.search(text, start + chars)
        yield text[start : space.start() if space else len(text)]
        if not space:
            return
        start = space.end()
    yield ""  # the text ended with the space of the last cut


ALIGNED = "id long, n_a long, n_b long, links binary, groups_sha256 string"
PIECE = pa.schema(
    [
        ("row_id", pa.int64()), ("id", pa.int64()), ("place", pa.int64()),
        ("lossy", pa.bool_()), ("n_a", pa.int64()), ("n_b", pa.int64()),
        ("cut", pa.bool_()), ("prefix", pa.string()), ("groups", pa.string()), ("links", pa.binary()), ("suffix", pa.string()),
    ]
)
PIECE_COLUMNS = (
    "row_id long, id long, place long, lossy boolean, n_a long, n_b long,"
    " cut boolean, prefix string, groups string, links binary, suffix string"
)

Aligned = tuple[str, bytes, int, int]


class PairCode(NamedTuple):
    """Linked pairs as single numbers, ``a * pieces + b``, in as few bytes as both vocabularies allow."""

    pieces: int
    kind: str

    @classmethod
    def of(cls, tokenizer_json: str, piece_model: bytes) -> PairCode:
        pieces = SentencePieceProcessor(model_proto=piece_model).get_piece_size()
        spec = json.loads(tokenizer_json)
        largest = max([*spec["model"]["vocab"].values(), *[t["id"] for t in spec["added_tokens"]]])
        return cls(pieces, "<u4" if (largest + 1) * pieces <= 2**32 else "<u8")

    def packed(self, links: bytes) -> bytes:
        a, b = np.frombuffer(links, "<u4").reshape(-1, 2).T
        return (a.astype(np.uint64) * np.uint64(self.pieces) + b).astype(self.kind).tobytes()

    def flat(self, links: list[bytes]) -> np.ndarray:
        return np.frombuffer(b"".join(links), self.kind)


def _aligned_rows(ids: pa.Array, found: list[Aligned | None], code: PairCode) -> pa.RecordBatch:
    """Rows of ALIGNED from (groups, links, n_a, n_b); None where there are no tokens."""
    groups, links, n_a, n_b = zip(*[x or ("", b"", 0, 0) for x in found], strict=True)
    digests = [hashlib.sha256(g[:-1].encode()).hexdigest() if g else "" for g in groups]
    columns = {
        "id": ids,
        "n_a": pa.array(n_a, pa.int64()),
        "n_b": pa.array(n_b, pa.int64()),
        "links": pa.array(list(map(code.packed, links)), pa.binary()),
        "groups_sha256": pa.array(digests, pa.string()),
    }
    return pa.RecordBatch.from_pydict(columns)


def _whole(values: list[tuple]) -> Aligned | None:
    """Groups, links and token counts of a text from those of its words; None if a word is lossy."""
    if () in values:
        return None
    groups, links, n_a, n_b = zip(*values, strict=True)
    return "".join(groups), b"".join(links), sum(n_a), sum(n_b)


def _align_texts(rows: DataFrame, tokenizer_json: str, piece_model: bytes, code: PairCode) -> DataFrame:
    """Align every text of (id, text) within one task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(tokenizer_json, piece_model)
        for batch in batches:
            for k in range(0, len(batch), 200):
                part = batch.slice(k, 200)
                texts = part.column(1).to_pylist()
                found = map(_whole, own.table.look_up(texts))
                yield _aligned_rows(part.column(0), [x if t else None for t, x in zip(texts, found, strict=True)], code)

    return rows.mapInArrow(run, ALIGNED)


def _align_ranges(
    rows: DataFrame, tokenizer_json: str, piece_model: bytes, code: PairCode, range_chars: int
) -> DataFrame:
    """Align the long texts of (id, text) by ranges, each of which may go to another task."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_id = TaskContext.get().partitionId() << 40
        for batch in batches:
            for own_id, text in zip(batch.column(0), batch.column(1), strict=True):
                parts = list(ranges(text.as_py(), range_chars))
                columns = {
                    "row_id": pa.array([row_id] * len(parts), pa.int64()),
                    "id": pa.array([own_id.as_py()] * len(parts), pa.int64()),
                    "place": pa.array(range(len(parts)), pa.int64()),
                    "text": pa.array(parts, pa.string()),
                }
                row_id += 1
                yield pa.RecordBatch.from_pydict(columns)

    def fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(tokenizer_json, piece_model)
        for batch in batches:
            for row in batch.to_pylist():
                found = _whole(own.table.look_up([row.pop("text")])[0])
                groups, links, n_a, n_b = found or ("|;", b"", 0, 0)
                prefix, _, groups = groups.partition(";")
                row |= {"lossy": found is None, "n_a": n_a, "n_b": n_b}
                yield pa.RecordBatch.from_pylist([row | Fragment(True, prefix, groups, links[8:])._asdict()], PIECE)

    def put_together(rows: list[dict]) -> pa.RecordBatch:
        row = {name: rows[0][name] for name in ("row_id", "id")} | {"place": rows[0]["place"] // FAN_IN}
        row |= {name: sum(r[name] for r in rows) for name in ("n_a", "n_b")} | {"lossy": any(r["lossy"] for r in rows)}
        whole = reduce(compose, [Fragment(*[r[name] for name in Fragment._fields]) for r in rows])
        return pa.RecordBatch.from_pylist([row | whole._asdict()], PIECE)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every = (row for batch in batches for row in batch.to_pylist())  # sorted by row and place
        for _, near in groupby(every, key=lambda row: (row["row_id"], row["place"] // FAN_IN)):
            yield put_together(list(near))

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                groups, links = f"{row['prefix']};{row['groups']}", link(row["prefix"]) + row["links"]
                found = None if row["lossy"] else (groups, links, row["n_a"], row["n_b"])
                yield _aligned_rows(pa.array([row["id"]], pa.int64()), [found], code)

    parts = materialize(rows.mapInArrow(cut, "row_id long, id long, place long, text string"))
    last = parts.agg(F.max("place")).first()[0] or 0
    tree = parts.repartition("row_id", "place").mapInArrow(fragments, PIECE_COLUMNS)
    while last:
        last //= FAN_IN
        near = tree.repartition("row_id", F.floor(F.col("place") / FAN_IN))
        tree = near.sortWithinPartitions("row_id", "place").mapInArrow(merge, PIECE_COLUMNS)
    return tree.mapInArrow(close, ALIGNED)


def _pair_counts(aligned: DataFrame, code: PairCode) -> DataFrame:
    """(pair, n, best) of every linked pair: how many links hold it, and whether its B id has no more frequent pair."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts = np.empty(0, code.kind), np.empty(0, np.int64)
        for batch in batches:
            for k in range(0, len(batch), 500):
                new, n = np.unique(code.flat(batch.column(0).slice(k, 500).to_pylist()), return_counts=True)
                pairs, at = np.unique(np.concatenate([pairs, new]), return_inverse=True)
                counts = np.bincount(at, np.concatenate([counts, n]), len(pairs)).astype(np.int64)
        yield pa.RecordBatch.from_pydict({"pair": pa.array(pairs.astype(np.int64)), "n": pa.array(counts)})

    counted = aligned.select("links").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    of_b = Window.partitionBy(F.col("pair") % code.pieces)
    return counted.select("pair", "n", (F.col("n") == F.max("n").over(of_b)).alias("best"))


def align_documents(
    docs: DataFrame,
    tokenizer_json: str | None = None,
    piece_model: bytes | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    range_chars: int = RANGE_CHARS,
) -> DataFrame:
    """How the tokens of two tokenizers line up in every row of ``docs``.

    Columns: the id, ``n_a`` and ``n_b`` tokens, ``n_groups``, ``n_links``, ``n_best``
    (links whose pair is the most frequent one of its B token in all of ``docs``, ties
    included), ``count_sum`` (over links, how often their pair is linked in ``docs``)
    and ``groups_sha256`` of all groups, written like ``a1,a2|b1;a3|b2,b3``.

    Both tokenizers see the text behind one space. Null and empty texts, and texts
    that a tokenizer cannot give back byte for byte, have zero counts and an empty
    digest. Repeated rows are aligned and counted each; ids may be null; other
    columns are not read. An empty table gives an empty result.
    """
    tokenizer_json, piece_model = tokenizer_json or tokenizer_file(), piece_model or piece_file()
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), text.alias("text"))
    is_long = F.length("text") > range_chars
    code = PairCode.of(tokenizer_json, piece_model)
    aligned = _align_texts(rows.where(~is_long), tokenizer_json, piece_model, code).unionByName(
        _align_ranges(rows.where(is_long), tokenizer_json, piece_model, code, range_chars)
    )
    aligned = materialize(aligned)

    # At most as many rows as the vocabularies have bytes.
    table = _pair_counts(aligned, code).orderBy("pair").toArrow()
    pairs, *values = (c.to_numpy() for c in table.columns)
    known = docs.sparkSession.sparkContext.broadcast((pairs.astype(code.kind), *values))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, best = known.value  # as few bytes as the links, so that they compare without a copy
        for batch in batches:
            for k in range(0, len(batch), 500):
                part = batch.slice(k, 500)
                links = part.column(3).to_pylist()
                ends = np.cumsum([0, *map(len, links)]) // np.dtype(code.kind).itemsize
                at = np.searchsorted(pairs, code.flat(links))
                sums = [np.diff(np.concatenate([[0], np.cumsum(x[at], dtype=np.int64)])[ends]) for x in (best, counts)]
                n_links = pa.array(np.diff(ends), pa.int64())
                columns = [*part.columns[:3], n_links, n_links, *map(pa.array, sums), part.column(4)]
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    schema = ", ".join(f"{name} long" for name in names[:-1]) + ", groups_sha256 string"
    return aligned.mapInArrow(run, schema).withColumnRenamed("id", id_col)

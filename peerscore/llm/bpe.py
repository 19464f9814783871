"""Byte-pair encoding and decoding with segment trees over pair ranks.

A word starts as its bytes. The leaves of its segment tree hold, for every pair
of neighbouring symbols, the pair's merge rank and position; each inner node
holds the minimum of its two children. The root therefore names the leftmost
pair of lowest rank. Merging it changes three leaves, each updated up to the
root in logarithmic time, until no pair in the word can be merged.

The trees of many words are kept in one array and advanced together, one merge
per word and step, so the work runs in NumPy; a single very long word still costs
only its merges times the depth of its tree.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerscore.llm.word_cache import WordCache, tokenizer_file

# How byte-level BPE splits text before merging.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
NO_MERGE = np.iinfo(np.int64).max
# Symbols held at once by the trees of one step.
TREE_CELLS = 4_000_000


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(other)}


class BytePairCoder:
    """Encoder and decoder for a byte-level BPE vocabulary in the tokenizers JSON format."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model, letters = spec["model"], byte_letters()
        vocab = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        marks = sorted(map(regex.escape, self.special), key=len, reverse=True)
        self.marks = regex.compile(f"({'|'.join(marks)})") if marks else None

        size = 1 + max([*vocab.values(), *self.special.values()])
        self.tokens = [b""] * size
        for token, i in vocab.items():
            self.tokens[i] = bytes(letters[c] for c in token)
        for token, i in self.special.items():
            self.tokens[i] = token.encode()
        self.of_byte = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.of_byte[byte] = vocab[letter]

        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        pairs = np.array([[vocab[a], vocab[b], vocab[a + b]] for a, b in merges], np.int64).reshape(-1, 3)
        self.size = size
        keys = pairs[:, 0] * size + pairs[:, 1]
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.merged = keys[order], order, pairs[:, 2]

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair; NO_MERGE where a side is missing (-1) or no merge exists."""
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        known = (self.keys[at] == keys) & (left >= 0) & (right >= 0)
        return np.where(known, self.ranks[at], NO_MERGE)

    def merge_words(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word, which is one piece of the split pattern, as unsigned 32-bit integers."""
        out = [b""] * len(words)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        width = 2 ** np.ceil(np.log2(np.maximum(lengths, 2))).astype(np.int64)
        for leaves in np.unique(width):
            of_width = np.flatnonzero(width == leaves)
            rows = max(1, TREE_CELLS // int(leaves))
            for k in range(0, len(of_width), rows):
                chosen = of_width[k : k + rows]
                for i, ids in zip(chosen, self._merge([words[i] for i in chosen], int(leaves)), strict=True):
                    out[i] = ids
        return out

    def _merge(self, words: list[bytes], leaves: int) -> list[bytes]:
        n = len(words)
        text = np.frombuffer(b"".join(w.ljust(leaves, b"\0") for w in words), np.uint8).reshape(n, leaves)
        length = np.fromiter(map(len, words), np.int64, n)
        place = np.arange(leaves)
        # Columns 0 and leaves + 1 are guards, so that every symbol has neighbours.
        symbols = np.full((n, leaves + 2), -1, np.int64)
        symbols[:, 1:-1] = np.where(place < length[:, None], self.of_byte[text], -1)
        after = np.tile(np.minimum(np.arange(leaves + 2) + 1, leaves + 1), (n, 1))
        before = np.tile(np.maximum(np.arange(leaves + 2) - 1, 0), (n, 1))

        # A node holds rank * leaves + position, so the minimum is leftmost among equals.
        def keyed(ranks: np.ndarray, at: np.ndarray) -> np.ndarray:
            return np.where(ranks == NO_MERGE, NO_MERGE, ranks * leaves + at)

        tree = np.full((n, 2 * leaves), NO_MERGE, np.int64)
        tree[:, leaves:] = keyed(self.pair_ranks(symbols[:, 1:-1], symbols[:, 2:]), place)
        level = leaves
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2

        def update(rows: np.ndarray, at: np.ndarray, ranks: np.ndarray) -> None:
            """Set the leaf of the pair that starts in column ``at`` and its path to the root."""
            node = leaves + at - 1
            tree[rows, node] = keyed(ranks, at - 1)
            while node[0] > 1:
                node = node >> 1
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])

        rows = np.flatnonzero(tree[:, 1] != NO_MERGE)
        while len(rows):
            rank, left = np.divmod(tree[rows, 1], leaves)
            left = left + 1
            right = after[rows, left]
            beyond = after[rows, right]
            symbols[rows, left] = self.merged[rank]
            symbols[rows, right] = -1
            after[rows, left] = beyond
            before[rows, beyond] = left
            update(rows, right, np.full(len(rows), NO_MERGE))
            update(rows, left, self.pair_ranks(symbols[rows, left], symbols[rows, beyond]))
            previous = before[rows, left]
            inner = previous > 0
            if inner.any():
                some, at = rows[inner], previous[inner]
                update(some, at, self.pair_ranks(symbols[some, at], symbols[some, left[inner]]))
            rows = rows[tree[rows, 1] != NO_MERGE]

        kept = symbols >= 0
        ids = symbols[kept].astype("<u4").tobytes()
        ends = 4 * np.cumsum(kept.sum(1))
        return [ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, with special tokens recognised where their text occurs."""
        cut: list[list[bytes | int]] = []
        for text in texts:
            runs = self.marks.split(text) if self.marks and "<" in text else [text]
            pieces: list[bytes | int] = []
            for i, run in enumerate(runs):
                if i % 2:
                    pieces.append(self.special[run])
                else:
                    pieces.extend(piece.encode() for piece in PIECES.findall(run))
            cut.append(pieces)
        words = list({piece for pieces in cut for piece in pieces if isinstance(piece, bytes)})
        ids: dict[bytes | int, bytes] = dict(zip(words, self.merge_words(words), strict=True))
        ids |= {i: np.array([i], "<u4").tobytes() for i in self.special.values()}
        return [b"".join(map(ids.__getitem__, pieces)) for pieces in cut]

    def decode(self, ids: bytes) -> str:
        """Text of the ids; bytes that are no UTF-8 become replacement characters."""
        tokens = self.tokens
        return b"".join([tokens[i] for i in np.frombuffer(ids, "<u4").tolist()]).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def coder(tokenizer_json: str) -> tuple[BytePairCoder, WordCache]:
    """The coder and its word cache, kept by a worker process between tasks."""
    own = BytePairCoder(tokenizer_json)
    return own, WordCache(own.encode)


def encode_documents(
    docs: DataFrame,
    tokenizer_json: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep_payload: bool = True,
) -> DataFrame:
    """(id, n_tokens, ids, decoded, ids_sha256, decoded_sha256) of every row.

    ``ids`` are little-endian unsigned 32-bit integers and ``decoded`` is the
    text decoded from them; both are null with ``keep_payload=False``, when only
    counts and digests are wanted. A null text counts as empty and has no ids;
    repeated rows are encoded each; ids of documents may be null; other columns
    are not read. An empty table gives an empty result.
    """
    tokenizer_json = tokenizer_json or tokenizer_file()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, cache = coder(tokenizer_json)
        for batch in batches:
            for k in range(0, len(batch), 500):
                part = batch.slice(k, 500)
                ids = cache.texts([t or "" for t in part.column(1).to_pylist()])
                texts = [own.decode(x) for x in ids]
                columns = {
                    "id": part.column(0),
                    "n_tokens": pa.array([len(x) // 4 for x in ids], pa.int64()),
                    "ids": pa.array(ids if keep_payload else [None] * len(ids), pa.binary()),
                    "decoded": pa.array(texts if keep_payload else [None] * len(ids), pa.string()),
                    "ids_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in ids], pa.string()),
                    "decoded_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() for t in texts], pa.string()),
                }
                yield pa.RecordBatch.from_pydict(columns)

    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    schema = "id long, n_tokens long, ids binary, decoded string, ids_sha256 string, decoded_sha256 string"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)

"""Counts that describe how a text is written: symbols, capitals, repeated words and lines."""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator
from operator import eq
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATORS = str.maketrans("\t\n\x0b\f\r", "     ")
SYMBOLS = "#*$%&|<>"
MARKS = (string.digits + string.punctuation).encode()
WINDOW = 5


class Signals(NamedTuple):
    """Counts of one text. A null text has the counts of an empty one."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int  # lines with a word that equal an earlier line
    n_repeat_words: int  # words inside five-word windows that occur twice or more
    n_lines: int  # lines with a word
    n_capital_words: int  # words without a small letter
    n_stutters: int  # words equal to the word before
    n_exclamations: int


class Details(NamedTuple):
    """Counts that look at the same properties as ``Signals`` from another side."""

    n_symbol_words: int  # words with a symbol in them
    n_marks: int  # ASCII digits and punctuation
    n_mark_runs: int  # "!!" and "??"
    n_odd_words: int  # ASCII words of one character or of 20 and more


def words_of(text: str) -> list[str]:
    return [word for word in text.translate(SEPARATORS).split(" ") if word]


def repeated_words(words: list[str]) -> int:
    """Words covered by windows of ``WINDOW`` words that occur more than once in the text."""
    windows = list(zip(*[words[i:] for i in range(WINDOW)], strict=False))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered = end = 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            covered += start + WINDOW - max(start, end)
            end = start + WINDOW
    return covered


def signals(text: str | None) -> Signals:
    text = text or ""
    words = words_of(text)
    lines = [line for line in text.split("\n") if line.translate(SEPARATORS).strip(" ")]
    return Signals(
        n_words=len(words),
        word_chars=sum(map(len, words)),
        n_symbols=sum(map(text.count, SYMBOLS)),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=repeated_words(words),
        n_lines=len(lines),
        n_capital_words=sum(map(str.isupper, words)),
        n_stutters=sum(map(eq, words, words[1:])),
        n_exclamations=text.count("!"),
    )


def details(text: str | None) -> Details:
    text = text or ""
    words, raw = words_of(text), text.encode()
    symbols = {symbol for symbol in SYMBOLS if symbol in text}
    return Details(
        n_symbol_words=sum(not symbols.isdisjoint(word) for word in words) if symbols else 0,
        n_marks=len(raw) - len(raw.translate(None, MARKS)),
        n_mark_runs=text.count("!!") + text.count("??"),
        n_odd_words=sum(not 1 < len(word) < 20 and word.isascii() for word in words),
    )


def signal_columns(text: Column) -> Column:
    """The signals and details of a text column as a struct of longs."""
    names = [*Signals._fields, *Details._fields]

    @F.arrow_udf(", ".join(f"{name} long" for name in names))
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = [text.as_py() for text in batch]
            rows = [(*signals(text), *details(text)) for text in texts]
            columns = zip(*rows, strict=True) if rows else [[] for _ in names]
            yield pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    return count(text)

"""Byte-level BPE encoding of whole texts through a cache of encoded words.

A byte-level BPE never merges across its split pattern, and that pattern always
ends a piece before a space that follows a non-space character. Cutting texts at
those spaces gives words whose ids, joined, are the ids of the text. Common
words are then encoded once per worker process instead of once per occurrence.

The cache is emptied when it holds ``MAX_WORDS`` words, which bounds memory and
never changes a result.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable

MAX_WORDS = 700_000
CUT = re.compile(r"(?<=\S) ")

Encode = Callable[[list[str]], list[bytes]]


def tokenizer_file(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Text of a tokenizer file in ``folder`` (default: the environment's TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def without_limits(tokenizer_json: str) -> str:
    """The tokenizer with truncation and padding switched off."""
    return json.dumps(json.loads(tokenizer_json) | {"truncation": None, "padding": None})


class WordCache:
    """Encodes lists of texts to little-endian unsigned 32-bit ids.

    ``encode`` does the same for a list of words and is called once per list of
    texts, with the words that are new.
    """

    def __init__(self, encode: Encode):
        self.encode = encode
        self.after_space: dict[str, bytes | None] = {}  # None: not safe to cut here
        self.as_is: dict[str, bytes] = {}

    def texts(self, texts: list[str]) -> list[bytes]:
        if len(self.after_space) + len(self.as_is) > MAX_WORDS:
            self.after_space.clear()
            self.as_is.clear()
        cut = [text.split(" ") for text in texts]
        new = set().union(*[words[1:] for words in cut]).difference(self.after_space)
        # A space next to other white space may lie inside a piece.
        unsafe = {word for word in new if not word or word[-1].isspace()}
        self.after_space.update(dict.fromkeys(unsafe))
        new = list(new - unsafe)
        self.after_space.update(zip(new, self.encode([" " + word for word in new]), strict=True))

        parts: list[tuple[list[str], bytes]] = []
        for text, (first, *rest) in zip(texts, cut, strict=True):
            try:
                if rest and first[-1:].isspace():
                    raise TypeError
                parts.append(([first], b"".join(map(self.after_space.__getitem__, rest))))
            except TypeError:
                first, *rest = CUT.split(text)
                parts.append(([first, *[" " + word for word in rest]], b""))
        new = list({word for words, _ in parts for word in words}.difference(self.as_is))
        self.as_is.update(zip(new, self.encode(new), strict=True))
        return [b"".join([*map(self.as_is.__getitem__, words), tail]) for words, tail in parts]

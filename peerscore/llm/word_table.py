"""Values of whole texts, worked out once per distinct word.

Byte-level BPE and piece BPE never merge across a space that follows a non-space
character. Text cut at those spaces gives words that can be encoded alone, and
common words are then looked up instead of encoded at every occurrence.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import Any

SAFE_SPACE = re.compile(r"(?<=\S) ")


class WordTable:
    """Remembers the value of every recent word.

    ``values`` gives the values of a list of words, each of which stands behind a
    space in the text. When ``limit`` words are held they become the older half of
    the table: words that turn up again move back, the others are forgotten with
    the next change. This bounds memory at two halves and never changes a result.
    """

    def __init__(self, values: Callable[[list[str]], list[Any]], limit: int = 300_000):
        self.values, self.limit = values, limit
        self.recent: dict[str, Any] = {}
        self.older: dict[str, Any] = {}

    def look_up(self, texts: list[str]) -> list[list[Any]]:
        """The values of each text's words, in order; a space is taken to stand before every text."""
        if len(self.recent) > self.limit:
            self.recent, self.older = {}, self.recent
        found, gaps, new = [], [], set()
        for text in texts:
            words = text.split(" ")
            values = list(map(self.recent.get, words))
            found.append(values)
            if None in values:
                at = [k for k, value in enumerate(values) if value is None]
                missing = [words[k] for k in at]
                # Next to other white space, a space may lie inside a token.
                if any(map(str.isspace, {word[-1:] or " " for word in missing})):
                    words = SAFE_SPACE.split(text)
                    values[:] = map(self.recent.get, words)
                    at = [k for k, value in enumerate(values) if value is None]
                    missing = [words[k] for k in at]
                gaps.append((values, at, missing))
                new.update(missing)
        if new:
            again = {word: self.older[word] for word in new if word in self.older}
            self.recent.update(again)
            fresh = list(new.difference(again))
            self.recent.update(zip(fresh, self.values(fresh), strict=True))
            for values, at, missing in gaps:
                for k, word in zip(at, missing, strict=True):
                    values[k] = self.recent[word]
            # Only at the end of a text is a space behind these words safe to cut at.
            for word in fresh:
                if not word or word[-1].isspace():
                    del self.recent[word]
        return found

"""Token alignment against a plain walk over both token sequences. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
from collections import Counter
from functools import reduce

import pytest

from peerscore.llm import alignment
from peerscore.llm.alignment import Fragment, compose

ROWS = [
    (1, "The quick brown fox jumps over the lazy dog's back, 1234567 times.", "x"),
    (2, "naïve café 日本語のテキスト \U0001f600\U0001f600 end", "x"),
    (2, "naïve café 日本語のテキスト \U0001f600\U0001f600 end", "x"),
    (3, None, None),
    (4, "", "x"),
    (5, "  two  spaces\n\n and\ttabs \n ends with a space ", "x"),
    (6, "a literal ▁ mark cannot be told from a space", "x"),
    (7, "<|endoftext|> and <s> are plain text", "x"),
    (8, " ", "x"),
    (None, "a row without an id \0 and a zero byte", "x"),
    (9, " ".join(f"word{i % 97} unbelievable-{i}" for i in range(900)), "x"),
    (10, "longwithoutspaces" * 300, "x"),
]


@pytest.fixture(scope="module")
def own():
    return alignment.aligner(alignment.tokenizer_file(), alignment.piece_file())


def walked(own, text):
    """(tokens of A, tokens of B, groups) by stepping through both sequences."""
    raw = (" " + (text or "")).encode()
    a = own.a.encode(" " + (text or ""), add_special_tokens=False).ids
    b = own.b.encode(text or "")
    if not text or any(b"".join(map(size.__getitem__, ids)) != raw for size, ids in ((own.a_bytes, a), (own.b_bytes, b))):
        return 0, 0, []

    def ends(ids, size):
        at, out = 0, {}
        for place, i in enumerate(ids):
            at += len(size[i])
            out[at] = place + 1
        return out

    a_ends, b_ends, i, j, groups = ends(a, own.a_bytes), ends(b, own.b_bytes), 0, 0, []
    for end in sorted(a_ends.keys() & b_ends.keys()):
        groups.append((a[i : a_ends[end]], b[j : b_ends[end]]))
        i, j = a_ends[end], b_ends[end]
    return len(a), len(b), groups


@pytest.mark.parametrize("range_chars", [100, alignment.RANGE_CHARS])
def test_alignment_equals_a_walk_over_both_sequences(spark, own, range_chars):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, id string")
    got = Counter(map(tuple, alignment.align_documents(docs, range_chars=range_chars).collect()))
    found = [(i, *walked(own, text)) for i, text, _ in ROWS]
    pairs = Counter((a[-1], b[-1]) for *_, groups in found for a, b in groups)
    most = {}
    for (_, b), n in pairs.items():
        most[b] = max(n, most.get(b, 0))
    want = Counter()
    for i, n_a, n_b, groups in found:
        links = [(a[-1], b[-1]) for a, b in groups]
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        digest = hashlib.sha256(text.encode()).hexdigest() if groups else ""
        best = sum(pairs[x] == most[x[1]] for x in links)
        want[i, n_a, n_b, len(groups), len(links), best, sum(pairs[x] for x in links), digest] += 1
    assert got == want


def test_an_empty_table_gives_an_empty_result(spark):
    assert alignment.align_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_fragments_compose_in_any_grouping():
    # Token ends of two made-up tokenizers on 30 bytes, cut into ranges of one byte each.
    a_ends, b_ends = [2, 3, 7, 10, 11, 18, 22, 29, 30], [1, 3, 5, 10, 12, 13, 18, 21, 25, 30]

    def one_byte(end):
        a, b = (str(ends.index(end)) if end in ends else "" for ends in (a_ends, b_ends))
        return Fragment(True, f"{a}|{b}") if a and b else Fragment(suffix=f"{a}|{b}")

    parts = [one_byte(end) for end in range(1, 31)]
    left_first = reduce(compose, parts)
    right_first = reduce(lambda x, y: compose(y, x), parts[::-1])
    while len(parts) > 1:
        parts = [reduce(compose, parts[i : i + 4]) for i in range(0, len(parts), 4)]
    assert left_first == right_first == parts[0]
    assert f"{left_first.prefix};{left_first.groups}" == "0,1|0,1;2,3|2,3;4,5|4,5,6;6,7,8|7,8,9;"
    assert left_first.suffix == "|"

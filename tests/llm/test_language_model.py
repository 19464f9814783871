"""The filter-backed language model against plain counts. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import xxhash
from pyspark.sql import functions as F

from peerscore.llm import bloom_lm
from peerscore.llm.bloom_lm import PairFilter

ROWS = [
    (1, "The cat sat on the mat and the dog sat on the rug", True),
    (2, "the  CAT sat\non the mat", True),
    (2, "the  CAT sat\non the mat", True),
    (3, None, True),
    (4, "", False),
    (5, " \t\n", False),
    (6, "the cat sat on the sofa", False),
    (None, "Größe É 日本語 without an id", None),
    (7, " ".join(f"w{i % 977}" for i in range(20_000)), True),
]


def plain_scores(rows):
    """Counts, single-word score and the score of the whole model, from exact pair counts rounded down to powers of two."""
    texts = [(i, bool(learn), bloom_lm.tokens(text)) for i, text, learn in rows]
    single, pairs = Counter(), Counter()
    for _, learn, words in texts:
        if learn:
            single.update(words)
            pairs.update(zip([b"", *words], words))
    total, out = single.total(), []
    for i, learn, words in texts:
        share = {w: (single[w] + 1) / (total + len(single) + 1) for w in words}
        base = sum(math.log10(share[w]) for w in words)
        models = [base]
        for s in bloom_lm.STRENGTHS:
            model = 0.0
            for v, w in zip([b"", *words], words):
                both = 2 ** math.floor(math.log2(pairs[v, w])) if pairs[v, w] else 0
                model += math.log10((both + s * share[w]) / (single[v] + s))
            models.append(model)
        score = max(models) + math.log10(sum(10 ** (m - max(models)) for m in models) / len(models))
        out.append((i, learn, len(words), sum(single[w] > 0 for w in words), total, base, score))
    return out


def test_scores_equal_plain_counts(spark):
    frame = spark.createDataFrame([(*r, "x", 1) for r in ROWS], "doc_id long, text string, learn boolean, word string, block long")
    got = sorted(map(tuple, bloom_lm.score_texts(frame, F.col("learn")).collect()), key=str)
    want = sorted(plain_scores(ROWS), key=str)
    assert [g[:5] for g in got] == [w[:5] for w in want]
    assert np.allclose([g[5] for g in got], [w[5] for w in want], rtol=1e-9)
    # A false positive of the filter may raise the count of a pair.
    assert np.allclose([g[6] for g in got], [w[6] for w in want], rtol=0.01)
    assert bloom_lm.score_texts(frame.limit(0)).count() == 0


def test_the_filter_gives_counts_back():
    rng = np.random.default_rng(1)
    pairs = np.unique(rng.integers(0, 2**64, 50_000, dtype=np.uint64))
    counts = rng.geometric(0.3, len(pairs))
    part, keys = PairFilter.split(pairs, 16)
    cells = [PairFilter.region(keys[part == p], counts[part == p], 2) for p in range(16)]
    held = PairFilter(np.concatenate(cells), np.cumsum([0, *map(len, cells)]), 2)
    rounded = np.where(counts >= 2, 2.0 ** np.floor(np.log2(counts)), 0)
    found = held.counts(pairs)
    assert (found >= rounded).all()  # a filter never loses a count
    assert (found != rounded).mean() < 0.02
    assert (held.counts(rng.integers(0, 2**64, 50_000, dtype=np.uint64)) > 0).mean() < 0.02


def test_rare_pairs_leave_the_filter_when_they_fall_below_the_share(spark):
    words = [random.Random(i).choice("abcdefgh") for i in range(4_000)]
    frame = spark.createDataFrame([(1, " ".join(words)), (2, "a b rare pair")], "doc_id long, text string")
    wide, narrow = (bloom_lm.score_texts(frame, rarest=r).orderBy("doc_id").collect() for r in (2.0**-25, 0.002))
    assert [r["base_score"] for r in wide] == [r["base_score"] for r in narrow]
    # They are still counted: the score is the same as with every pair in the filter.
    assert [r["score"] for r in wide] == [r["score"] for r in narrow]
    assert wide[1]["score"] > wide[1]["base_score"] - math.log10(1 + len(bloom_lm.STRENGTHS))


def test_word_hashes_agree_between_spark_and_python(spark):
    word = "Größe".encode()
    got = spark.range(1).select(F.xxhash64(F.lit(word))).first()[0]
    assert got % 2**64 == xxhash.xxh64_intdigest(word, bloom_lm.SEED)

"""Importance resampling and its radix sort against plain Python. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from peerscore.llm import importance, radix_sort

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain_resampling(docs, target, percent, min_words, buckets, seed):
    def features(text):
        return [zlib.crc32(w.encode()) % buckets for w in WORD.findall((text or "").translate(UPPER))]

    source = Counter(b for _, text in docs for b in features(text))
    wanted = Counter(b for text in target for b in features(text))
    n_source, n_wanted = source.total() + buckets, wanted.total() + buckets
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * n_source / ((source[b] + 1) * n_wanted))) for b in range(buckets)]
    rows = []
    for i, text in docs:
        own = features(text)
        h = int(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in own)
        rows.append([i, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    able = sorted((r for r in rows if r[1] >= min_words), key=lambda r: (-r[3], r[0] is None, r[0]))
    for place, row in enumerate(able[: percent * len(able) // 100]):
        row[4] = place + 1
    return rows


def test_resampling_equals_a_plain_version(spark):
    rng = random.Random(5)
    words = [f"Wort{i}" for i in range(60)] + ["É-a", "b_c", "日本", "x\0y"]
    docs = [(i - 50, " ".join(rng.choices(words, k=rng.randrange(12)))) for i in range(200)]
    docs += [(700, None), (701, ""), (702, "a b c d " * 9_000), (None, "a row without an id and then some"), (703, "a a a a"), (703, "a a a a")]
    target = ["Wort1 wort2 WORT3 " * 5, None, ""]
    frame = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, id string, score long")
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    got = importance.resample(frame, wanted, percent=30, min_words=4, buckets=50, seed=7).collect()
    assert Counter(map(tuple, got)) == Counter(map(tuple, plain_resampling(docs, target, 30, 4, 50, 7)))
    assert importance.resample(frame.limit(0), wanted).count() == 0


def test_longer_runs_count_every_run_of_up_to_that_many_words():
    text = "One two, three"
    runs = ["one", "two", "three", "one two", "two three"]
    want = [zlib.crc32(r.encode()) % 997 for r in runs]
    assert importance.run_buckets(text, 2, 997).tolist() == want


def test_radix_rank_orders_by_all_keys(spark):
    rng = random.Random(3)
    rows = [(rng.choice([-5, -5, -5, 0, 70_000]), rng.randrange(-300, 300), i) for i in range(3_000)]
    frame = spark.createDataFrame(rows, "a long, b long, row long").repartition(5)
    got = radix_sort.rank(frame, ["a", "b", "row"], digit_bits=6, range_rows=400).collect()
    assert [tuple(r)[:3] for r in sorted(got, key=lambda r: r["rank"])] == sorted(rows)
    assert sorted(r["rank"] for r in got) == list(range(1, 3_001))

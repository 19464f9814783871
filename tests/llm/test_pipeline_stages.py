"""Each stage of the corpus pipeline on odd rows. All texts are made up for the tests."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
WORDS = [f"{a}{b}" for a in ("stone", "river", "cloud", "field", "light") for b in ("side", "ward", "less", "ful", "man", "s", "y", "ish")]


def story(start: int, words: int = 400) -> str:
    return " ".join(WORDS[(start * 7 + i * i * (start + 3) + i) % len(WORDS)] for i in range(words))


def frame(spark, rows):
    return spark.createDataFrame([(i, text, "en", source, len(text or "")) for i, text, source in rows], SCHEMA)


def test_near_copies_are_judged_row_by_row(spark):
    near = story(1) + " end"
    rows = [
        (5, story(1), "a"),
        (3, near, "a"),  # a near copy: the smaller id stays
        (3, story(2), "a"),  # shares its id with another text and stays
        (None, story(3), "a"),
        (None, story(3) + " end", "a"),  # near copies without ids: one stays
        (None, story(4), None),
        (9, None, None),
    ]
    left = pipeline.drop_near_copies(spark, frame(spark, rows), "")
    assert left.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    got = Counter((r["doc_id"], (r["text"] or "")[:40]) for r in left.collect())
    assert got == Counter((i, (t or "")[:40]) for i, t, _ in [rows[1], rows[2], rows[3], rows[5], rows[6]])


def test_exact_copies_leave_one_row(spark):
    rows = [(4, "a  b\nc", "x"), (2, "a b c", "y"), (2, "a b c", "y"), (None, "a b c", None), (7, None, None), (8, "", "x")]
    left = pipeline.drop_exact_copies(spark, frame(spark, rows), "").collect()
    assert sorted((r["doc_id"], r["text"]) for r in left) == [(2, "a b c"), (7, None)]


def test_mixing_repeats_whole_rows_and_encoding_takes_them_all(spark):
    rows = [(i, story(i, 30), ["a", "b", None][i % 3]) for i in range(90)] + [(None, None, None)]
    docs = frame(spark, rows)
    mixed = pipeline.mix_sources(spark, docs, "")
    assert mixed.exceptAll(docs.union(docs)).count() == 0
    words = mixed.where("text IS NOT NULL").count() * 30
    assert abs(words - 1.5 * 90 * 30) <= 3 * 30
    assert pipeline.encode(spark, mixed, "").count() == mixed.count()


def test_toxic_documents_go_and_clean_ones_stay(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    left = pipeline.drop_toxic(spark, docs, folder).join(labels, "doc_id").groupBy("toxic").count()
    found = {r["toxic"]: r["count"] for r in left.collect()}
    every = {r["toxic"]: r["count"] for r in docs.join(labels, "doc_id").groupBy("toxic").count().collect()}
    assert found[0] >= 0.99 * every[0] and found.get(1, 0) <= 0.2 * every[1]


def test_stages_accept_empty_tables(spark):
    none = frame(spark, [])
    for stage in (pipeline.drop_exact_copies, pipeline.drop_near_copies, pipeline.mix_sources, pipeline.encode):
        assert stage(spark, none, "").count() == 0

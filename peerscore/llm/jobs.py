"""Corpus jobs: each applies one operator to the documents of a delivery folder.

Every function takes ``(spark, data_dir)``, reads ``documents.parquet`` whole
(and ``labels.parquet`` where a classifier learns) and returns one row per
document. Texts and ids stay in the operators' own outputs; the jobs return
counts, scores and digests of them, which are small enough to compare and store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerscore.llm import (
    alignment,
    bloom_lm,
    bpe,
    exact_dedup,
    importance,
    mixing,
    quality,
    repeated_passages,
    rule_votes,
    shared_texts,
    simhash,
    token_files,
    toxicity,
)
from peerscore.llm.labelled import crc32_fold
from peerscore.operators.positions import checkpoint_folder, materialize
from peerscore.sources.tables import input_path

SOURCE_WEIGHTS = [3.0, 1.0, 2.0]
TOXIC_FROM = 0.5
GOOD_FROM = 0.7


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(input_path(data_dir, "documents"))


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(input_path(data_dir, "labels"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate class of every document."""
    return simhash.near_duplicates(documents(spark, data_dir), shingle_words=4, max_bits=4)


def personal_data_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document and every reviewer's note with its personal data replaced, and how much of each kind.

    Both tables share their surrogates, so a person stays recognisable across them. The
    key comes from the session setting ``peerscore.surrogate.key``; set a secret one
    wherever results leave the team.
    """
    key = spark.conf.get("peerscore.surrogate.key", "peerscore")
    notes = spark.read.parquet(input_path(data_dir, "case_notes"))
    texts = documents(spark, data_dir).select(F.lit("documents").alias("source_table"), F.col("doc_id").alias("text_id"), "text")
    texts = texts.union(notes.select(F.lit("case_notes"), "note_id", "note"))
    clean = shared_texts.replace_contact_data(texts, key, ["source_table", "text_id"])
    return clean.select("row.source_table", "row.text_id", F.col("clean_text").alias("text"), *shared_texts.COUNTS)


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.NgramClassifier:
    """The toxicity classifier, learned from four of five folds of the labelled documents."""
    learned = labels(spark, data_dir).where(crc32_fold(F.col("doc_id"), 5) != 0)
    return toxicity.fit_on_labels(documents(spark, data_dir), learned)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; ``held_out`` marks those the classifier never learns from."""
    score = toxicity.scores(toxicity_model(spark, data_dir), F.col("text"))
    held_out = F.coalesce(crc32_fold(F.col("doc_id"), 5) == 0, F.lit(False))
    scored = documents(spark, data_dir).select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; ``held_out`` marks those the classifier never learns from."""
    docs = documents(spark, data_dir)
    held_out = F.coalesce(crc32_fold(F.col("doc_id"), 4) == 2, F.lit(False))
    formed = materialize(quality.with_features(docs.select("doc_id", "text")).select("doc_id", "form"))
    model = quality.fit_on_labels(docs, labels(spark, data_dir).where(~held_out), formed.where(~held_out))
    scored = formed.select("doc_id", held_out.alias("held_out"), quality.scores(model, F.col("form")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writing signals of every document and whether the voting rules keep it."""
    base = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return rule_votes.judge(documents(spark, data_dir)).select("doc_id", *base, "good_probability")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens, and digests of the ids and of the text decoded from them."""
    coded = bpe.encode_documents(documents(spark, data_dir), keep_payload=False)
    return coded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The copy that stays for every document, equal up to white space."""
    marked = exact_dedup.mark_duplicates(documents(spark, data_dir).select("doc_id", "text"))
    return marked.select(F.col("row.doc_id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of 150% of the corpus takes from every document."""
    docs = documents(spark, data_dir).select("doc_id", "text", "source")
    mixed = mixing.mix(docs, SOURCE_WEIGHTS, budget_share=1.5, max_epochs=2.0)
    return mixed.select(
        F.col("row.doc_id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("times")).cast("long").alias("taken"),
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offset, length and checksum of every document in the tokenised corpus, read back from its ORC files."""
    path = f"{checkpoint_folder(spark)}/tokens-{uuid.uuid4().hex}"
    token_files.write_token_files(documents(spark, data_dir), path, end_id=2)
    return token_files.with_checksum(token_files.read_token_files(spark, path))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages that earlier documents hold."""
    left = repeated_passages.remove_repeats(documents(spark, data_dir), keep_payload=False)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document; the model never learns from those marked ``held_out``."""
    held_out = F.coalesce(crc32_fold(F.col("doc_id"), 7) == 2, F.lit(False))
    scored = bloom_lm.score_texts(documents(spark, data_dir), learn=~held_out)
    counts = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return scored.select("doc_id", (~F.col("learnt")).alias("held_out"), *counts)


def target_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn so that they resemble the benchmark texts; every document's weight."""
    target = spark.read.parquet(input_path(data_dir, "benchmark"))
    return importance.resample(documents(spark, data_dir), target, percent=10, min_words=20, buckets=10_000, seed=2024)


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in every document."""
    return alignment.align_documents(documents(spark, data_dir))

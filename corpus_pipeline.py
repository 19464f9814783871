"""Prepares the documents of a delivery for training, from raw texts to token ids.

The stages run in order, each on everything its predecessor kept: toxic
documents go, of exact copies one stays, of near copies one stays, sources are
mixed to their target weights (a document may then occur more than once), and
the mix is encoded. Every stage's result is written as Parquet and read again,
so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerscore.llm import bpe, exact_dedup, jobs, mixing, simhash, toxicity
from peerscore.operators.positions import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    score = toxicity.scores(jobs.toxicity_model(spark, sf_dir), F.col("text"))
    return docs.where(score < jobs.TOXIC_FROM)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that is equal up to white space."""
    return exact_dedup.mark_duplicates(docs).where("kept").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate class: that with the smallest id, or any if none has an id.

    Rows are told apart by id and text together, so documents that share an id, or
    have none, are judged each for itself. Rows equal in both count as one and
    stay or go together.
    """
    key = F.xxhash64("doc_id", "text")
    keyed = docs.select(key.alias("row_key"), "doc_id", "text")
    classes = simhash.near_duplicates(keyed, shingle_words=4, max_bits=4, id_col="row_key")
    classes = classes.select("row_key", "component_id").distinct()
    members = keyed.select("row_key", "doc_id").distinct().join(classes, "row_key")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))["row_key"]
    kept = members.groupBy("component_id").agg(first.alias("kept"))
    dropped = members.join(kept, "component_id").where("row_key != kept").select("row_key")
    return docs.withColumn("row_key", key).join(dropped, "row_key", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them."""
    mixed = mixing.mix(docs, jobs.SOURCE_WEIGHTS, budget_share=1.5, max_epochs=2.0)
    copies = F.explode(F.sequence(F.lit(1).cast("long"), F.col("times")))
    return mixed.where("times > 0").select("row", copies.alias("copy")).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix, as little-endian unsigned 32-bit integers."""
    return bpe.encode_documents(docs).select("doc_id", "n_tokens", "ids", "ids_sha256", "decoded_sha256")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = jobs.documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

"""Bounded, reproducible samples of documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def crc32_fold(id_col: Column, folds: int) -> Column:
    """Fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(id_col.cast("string").cast("binary")) % folds


def sample_texts(docs: DataFrame, ids: DataFrame, rows: int, seed: int) -> list[str]:
    """Texts of at most ``rows`` of the documents in ``ids``, the same ones on every run.

    The rows with the smallest seeded hashes are taken by a per-task top-k, so
    neither table is sorted. Documents without text are left out.
    """
    order = F.xxhash64(F.lit(seed), F.col("doc_id"))
    chosen = ids.where("doc_id IS NOT NULL").distinct().orderBy(order, "doc_id").limit(rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text IS NOT NULL")
    return [r["text"] for r in texts.orderBy(order, "doc_id", "text").collect()]

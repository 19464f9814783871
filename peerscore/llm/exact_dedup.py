"""Exact duplicates by sorting content.

Texts are equal when they match after every run of white space is replaced by
one space. Rows are range-partitioned at sampled splitters of (leading
characters, content hash), each partition is sorted externally by its whole
content, and neighbours with the same full content form a group, of which the
row with the smallest id stays.

Only a short prefix and a hash are sampled for the splitters, so the driver
never sees texts. A content that fills more than its share of a partition is
counted beforehand (combined on each task before any shuffle) and its rows are
spread over several slots of the sort; there are at most ``2 x partitions`` such
contents by construction, so their totals are safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
PREFIX_CHARS = 16
# Rows of one content that are never worth spreading.
LEAST_HOT_ROWS = 1_000


def normalised(text: Column) -> Column:
    """The text as compared: white-space runs become one space, null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def mark_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each input row as struct ``row``, with keep_id, group_size, kept and text_sha256.

    Of rows with equal content the one with the smallest id is ``kept``. Rows
    repeated with the same id count as copies: exactly one of them is kept. A
    null id comes after all others. Null texts count as empty texts, which are
    equal to each other. Other columns travel inside ``row`` untouched, so their
    names cannot clash. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.struct("*").alias("row"))
    row_id, content = F.col(f"row.`{id_col}`"), normalised(F.col(f"row.`{text_col}`"))

    counts = rows.groupBy(F.sha2(content, 256).alias("hot_sha")).agg(
        F.count(F.lit(1)).alias("hot_size"), F.min(row_id).alias("hot_id")
    )
    share = max(LEAST_HOT_ROWS, docs.count() // (2 * partitions))
    hot = counts.where(F.col("hot_size") > share)

    slots = F.coalesce(F.ceil(F.col("hot_size") / share), F.lit(1))
    dealt = (
        rows.withColumn("sha", F.sha2(content, 256))
        .join(F.broadcast(hot), F.col("sha") == F.col("hot_sha"), "left")
        .withColumn("slot", F.pmod(F.xxhash64(row_id), slots))
        .withColumn("head", F.substring(content, 1, PREFIX_CHARS))
        .repartitionByRange("head", "sha", "slot")
    )
    equal = Window.partitionBy("head", "sha", "slot", "content")
    ordered = equal.orderBy(row_id.asc_nulls_last())
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    marked = dealt.withColumn("content", content).select(
        "row",
        F.coalesce("hot_id", F.first(row_id).over(whole)).alias("keep_id"),
        F.coalesce("hot_size", F.count(F.lit(1)).over(whole)).alias("group_size"),
        F.row_number().over(ordered).alias("place"),
        F.col("sha").alias("text_sha256"),
    )
    kept = (F.col("place") == 1) & row_id.eqNullSafe(F.col("keep_id"))
    return marked.select("row", "keep_id", "group_size", kept.alias("kept"), "text_sha256")

"""How many different users each merchant reached in the lookback, for every date.

Distinct counts of single dates cannot be added up, but sketches of them can be
merged. One small row per merchant and date is stored: payments, and a sketch of
the users. A new delivery only adds such rows, and later figures read these alone,
never earlier payments.

A lookback of 91 dates would merge 91 sketches for each figure. Dates are therefore
cut into blocks of that length. Every lookback is the end of one block and the
beginning of the next, and the merged beginnings and ends of a block come from two
passes in order of date. Each figure then merges two sketches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from peerscore.operators import enrich, joins
from peerscore.sources.tables import read_or_empty

# 2^12 registers: a standard error of 1.6%, and at most about 4 KB per merchant and date.
SKETCH_BITS = 12
DAILY_REACH = T.StructType([
    T.StructField("merchant_id", T.StringType()),
    T.StructField("tx_count", T.LongType()),
    T.StructField("users", T.BinaryType()),
    T.StructField("tx_date", T.DateType()),
])


def daily_reach(payments: DataFrame, users: DataFrame, merchants: DataFrame) -> DataFrame:
    """Payments and user sketch per merchant and date, over payments with a time and known ids."""
    dated = payments.where("tx_timestamp IS NOT NULL").select("user_id", "merchant_id", F.to_date("tx_timestamp").alias("tx_date"))
    known = enrich.join_dimensions(dated, users.select("user_id"), merchants.select("merchant_id"))
    return known.groupBy("merchant_id", "tx_date").agg(
        F.count(F.lit(1)).alias("tx_count"), F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users")
    ).select(*DAILY_REACH.names)


def add_daily_reach(payments: DataFrame, users: DataFrame, merchants: DataFrame, path: str) -> None:
    """Add the summary of newly delivered payments, late ones included, to the table at ``path``."""
    parts = int(payments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    summary = daily_reach(payments, users, merchants).repartitionByRange(parts, "tx_date", "merchant_id")
    summary.write.mode("append").partitionBy("tx_date").parquet(path)


def stored_reach(spark: SparkSession, path: str) -> DataFrame:
    """The stored summary; empty before the first delivery."""
    return read_or_empty(spark, path, DAILY_REACH)


def reach_history(daily: DataFrame, since: dt.date | None = None, days: int = enrich.LOOKBACK_DAYS) -> DataFrame:
    """Payments and approximate distinct users per merchant in the lookback ending on each date.

    Covers every date with payments, or those from ``since`` on; then only summaries
    of dates that their lookbacks reach are read.
    """
    if since is not None:
        daily = daily.where(F.col("tx_date") >= F.lit(since - dt.timedelta(days=days)))
    dates = daily.select(F.col("tx_date").alias("as_of_date")).distinct()  # bounded by the calendar
    if since is not None:
        dates = dates.where(F.col("as_of_date") >= F.lit(since))

    # All later steps group by merchant and something else, so this is the only shuffle of sketches.
    # A merchant has few rows a date, but its sketches grow on the way: more rows take more tasks.
    length = days + 1
    merged = joins.together(daily, "merchant_id", daily.count()).groupBy("merchant_id", "tx_date").agg(
        F.sum("tx_count").alias("n"), F.hll_union_agg("users").alias("users")
    )
    day = F.unix_date("tx_date")
    blocks = merged.select("*", day.alias("day"), (F.floor(day / length) * length).cast("int").alias("first"))
    block = Window.partitionBy("merchant_id", "first")
    forward, backward = (block.orderBy(o) for o in (F.col("day").asc(), F.col("day").desc()))

    def so_far(order) -> list:
        frame = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return [F.sum("n").over(frame).alias("n"), F.hll_union_agg("users").over(frame).alias("users")]

    # The beginning of a block up to this date holds until the merchant's next date in it.
    until = F.coalesce(F.lead("day").over(forward), F.col("first") + length) - 1
    # The end of a block from this date on serves lookbacks that start after the date before;
    # one that starts with the block itself needs no end, as the beginning covers it all.
    after = F.coalesce(F.lag("day").over(forward), F.col("first"))
    spans = blocks.select(
        "merchant_id",
        F.struct(F.col("day").alias("low"), until.alias("high"), *so_far(forward)).alias("beginning"),
        F.struct((after + 1 + days).alias("low"), (F.col("day") + days).alias("high"), *so_far(backward)).alias("end"),
    )
    parts = spans.select("merchant_id", F.explode(F.array("beginning", "end")).alias("part")).where("part.low <= part.high")
    shown = parts.select("merchant_id", "part.n", "part.users", F.explode(F.sequence("part.low", "part.high")).alias("day"))
    shown = shown.select("*", F.date_from_unix_date("day").alias("as_of_date")).join(F.broadcast(dates), "as_of_date", "left_semi")
    return shown.groupBy("merchant_id", "as_of_date").agg(
        F.sum("n").alias("tx_count"), F.hll_sketch_estimate(F.hll_union_agg("users")).alias("unique_users")
    )

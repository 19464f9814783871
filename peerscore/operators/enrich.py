"""Anchor date, lookback, row flags and the joins to users and merchants.

The anchor of a run is the latest payment date in the raw table, of any status
and before any join. The lookback keeps the 91 dates from anchor - 90 days to
the anchor. The bound is applied as a literal timestamp comparison, so Spark
pushes it into the Parquet scan (and prunes date partitions of a stored,
date-partitioned payments table).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerscore.functions import columns as C
from peerscore.operators import joins

LOOKBACK_DAYS = 90


def anchor_date(payments: DataFrame) -> DataFrame:
    """One row: the latest calendar date of tx_timestamp and the first kept date."""
    latest = F.max(F.to_date("tx_timestamp"))
    return payments.agg(latest.alias("anchor_date")).select(
        "anchor_date", F.date_sub("anchor_date", LOOKBACK_DAYS).alias("window_start")
    )


def anchor_value(payments: DataFrame) -> dt.date | None:
    """The anchor date as a Python value, so later filters are plain literals."""
    return payments.agg(F.to_date(F.max("tx_timestamp"))).first()[0]


def window_start(anchor: dt.date, days: int = LOOKBACK_DAYS) -> dt.date:
    return anchor - dt.timedelta(days=days)


def lookback_filter(
    payments: DataFrame, anchor: dt.date | None, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Rows dated on or after anchor - days; null timestamps are dropped."""
    if anchor is None:
        return payments.where(F.lit(False))
    start = window_start(anchor, days)
    # Midnight of the first kept date as a zone-less literal: to_date(ts) >= start
    # and ts >= start 00:00:00 select the same rows, and the latter is pushed down.
    bound = F.lit(start).cast("timestamp_ntz")
    if "tx_date" in payments.columns:
        # A stored table is partitioned by date: the other dates' files are not even opened.
        payments = payments.where(F.col("tx_date") >= F.lit(start))
    return payments.where(F.col("tx_timestamp") >= bound)


def night_flag(payments: DataFrame) -> DataFrame:
    return payments.select(
        "tx_id",
        "tx_timestamp",
        C.tx_hour("tx_timestamp").alias("tx_hour"),
        C.is_night("tx_timestamp").alias("is_night"),
    )


def approved_filter(payments: DataFrame) -> DataFrame:
    return payments.where(C.is_status(C.APPROVED))


def _user_side(users: DataFrame) -> DataFrame:
    return users.select(
        "user_id",
        F.col("city").alias("user_city"),
        F.col("segment").alias("user_segment"),
        "risk_profile",
    )


def _merchant_side(merchants: DataFrame) -> DataFrame:
    return merchants.select(
        "merchant_id",
        "category",
        F.col("city").alias("merchant_city"),
        "merchant_size",
    )


def join_dimensions(rows: DataFrame, user_side: DataFrame, merchant_side: DataFrame) -> DataFrame:
    """Inner joins of rows to users and merchants (both unique on their ids).

    A dimension with a proven small row count is broadcast; a larger one is
    joined with its hot ids salted.
    """
    small_users, small_merchants = joins.small_enough(user_side), joins.small_enough(merchant_side)
    both_small = small_users and small_merchants
    hot_users, hot_merchants = [{}, {}] if both_small else joins.hot_keys(rows, ["user_id", "merchant_id"])
    out = (
        joins.broadcast_join(rows, user_side, ["user_id"])
        if small_users
        else joins.join_unique(rows, user_side, ["user_id"], hot_users)
    )
    return (
        joins.broadcast_join(out, merchant_side, ["merchant_id"])
        if small_merchants
        else joins.join_unique(out, merchant_side, ["merchant_id"], hot_merchants)
    )


def out_of_home_flag(payments: DataFrame, users: DataFrame, merchants: DataFrame) -> DataFrame:
    """Every payment with a known user and merchant, flagged when paid outside the home city."""
    rows = payments.select("tx_id", "user_id", "merchant_id")
    joined = join_dimensions(
        rows,
        users.select("user_id", F.col("city").alias("user_city")),
        merchants.select("merchant_id", F.col("city").alias("merchant_city")),
    )
    return joined.select(
        "tx_id",
        "user_city",
        "merchant_city",
        C.is_out_of_home("user_city", "merchant_city").alias("is_out_of_home_city"),
    )


def enriched_transactions(
    payments: DataFrame,
    users: DataFrame,
    merchants: DataFrame,
    anchor: dt.date | None,
    days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Lookback payments joined to their user and merchant, with hour and flags.

    Inner joins on exact ids: payments with a null or unknown user or merchant
    are dropped, after the anchor has been taken from all of them.
    """
    recent = lookback_filter(payments, anchor, days)
    joined = join_dimensions(recent, _user_side(users), _merchant_side(merchants))
    return joined.select(
        "tx_id",
        "user_id",
        "merchant_id",
        "tx_timestamp",
        "amount",
        "channel",
        "status",
        "user_city",
        "user_segment",
        "risk_profile",
        "category",
        "merchant_city",
        "merchant_size",
        C.tx_hour().alias("tx_hour"),
        C.is_night().alias("is_night"),
        C.is_out_of_home("user_city", "merchant_city").alias("is_out_of_home_city"),
    )


def hot_ids(payments: DataFrame, anchor: dt.date | None, days: int = LOOKBACK_DAYS) -> list[dict[str, int]]:
    """Salts of hot users and of hot merchants in the lookback (see ``joins.hot_keys``)."""
    return joins.hot_keys(lookback_filter(payments, anchor, days), ["user_id", "merchant_id"])


def daily_pair_activity(
    payments: DataFrame,
    users: DataFrame,
    merchants: DataFrame,
    anchor: dt.date | None,
    days: int = LOOKBACK_DAYS,
    hot: list[dict[str, int]] | None = None,
) -> DataFrame:
    """Lookback activity per (user, merchant, date), joined to both sides.

    Both behaviour profiles only need sums and counts per user, merchant and day.
    Payments are joined to merchants first and to users last. Unless a user is hot, a
    user's rows then lie together, so that this aggregate, and any later one by user,
    needs no shuffle of its own. What depends on the user or the merchant alone is a
    grouping key, which keeps the aggregate hash-based. Payments with a null or
    unknown id drop out in the inner joins. ``hot`` is the result of ``hot_ids``, if known.
    """
    recent = lookback_filter(payments, anchor, days).where("user_id IS NOT NULL AND merchant_id IS NOT NULL")
    rows = recent.select(
        "user_id",
        "merchant_id",
        F.to_date("tx_timestamp").alias("tx_date"),
        C.approved_amount().alias("approved"),
        C.is_night().alias("night"),
        F.when(C.is_status(C.DECLINED), 1).otherwise(0).alias("declined"),
    )
    # Each payment carries these through a shuffle, so they are only what the profiles use.
    user_side, merchant_side = _user_side(users), _merchant_side(merchants).drop("merchant_size")
    hot_users, hot_merchants = hot or hot_ids(payments, anchor, days)
    n_rows = payments.count()

    def together(df: DataFrame) -> DataFrame:
        return df if hot_users else joins.together(df, "user_id", n_rows)

    if joins.small_enough(merchants):
        placed = joins.broadcast_join(together(rows), merchant_side, ["merchant_id"])
    else:
        placed = together(joins.join_unique(rows, merchant_side, ["merchant_id"], hot_merchants))
    joined = (
        joins.broadcast_join(placed, user_side, ["user_id"])
        if joins.small_enough(users)
        else joins.join_unique(placed, user_side, ["user_id"], hot_users)
    )
    attributes = [c for side in (user_side, merchant_side) for c in side.columns[1:]]
    daily = joined.groupBy("user_id", "merchant_id", "tx_date", *attributes).agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.sum("approved").alias("approved_sum"),
        F.count("approved").alias("approved_count"),
        F.sum("night").cast("long").alias("night_count"),
        F.sum("declined").cast("long").alias("declined_count"),
    )
    return daily.withColumn(
        "out_of_home_count",
        F.when(C.is_out_of_home("user_city", "merchant_city") == 1, F.col("tx_count"))
        .otherwise(F.lit(0))
        .cast("long"),
    )

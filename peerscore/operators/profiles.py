"""Behaviour profiles of merchants and users over the lookback.

All profiles are built from ``daily_pair_activity`` (sums and counts per user,
merchant and date, already joined to both dimensions). Money stays decimal
until it is divided, so turnover and peer sums are exact; counts, distinct
counts and shares use rows of every status, money only approved rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _share(numerator: str) -> Column:
    return (F.sum(numerator) / F.sum("tx_count")).cast("double")


def _mean_ticket() -> Column:
    return F.try_divide(F.sum("approved_sum").cast("double"), F.sum("approved_count"))


def merchant_profile(activity: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
    """One row per merchant with lookback rows; turnover stays decimal(38,2).

    Category and city depend on merchant_id alone, so they join the group
    key: that keeps the aggregate hash-based (a string max() would force
    Spark to sort every row) and does not change the groups. Rows are first
    added up by user and merchant, which divides a hot merchant evenly and needs no
    shuffle where a user's rows lie together. Each merchant's different users are
    then its rows, and only its partial sums meet. There is one row for each value of
    the columns ``per`` as well, which the profile then has too.
    """
    keys = ["merchant_id", F.col("category"), F.col("merchant_city").alias("city"), *per]
    added = ["tx_count", "approved_sum", "approved_count", "night_count", "out_of_home_count", "declined_count"]
    by_pair = activity.groupBy("user_id", *keys).agg(*[F.sum(c).alias(c) for c in added])
    return by_pair.groupBy("merchant_id", "category", "city", *per).agg(
        F.sum("tx_count").cast("long").alias("tx_count"),
        F.coalesce(F.sum("approved_sum"), F.lit(0)).cast("decimal(38,2)").alias("turnover"),
        _mean_ticket().alias("avg_ticket"),
        F.count("user_id").cast("long").alias("unique_users"),
        _share("night_count").alias("night_tx_share"),
        _share("out_of_home_count").alias("out_of_home_city_share"),
        _share("declined_count").alias("declined_share"),
    )


def user_daily_activity(activity: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
    """Per user and date: attempts of any status and approved amount (decimal)."""
    return activity.groupBy("user_id", "tx_date", *per).agg(
        F.sum("tx_count").cast("long").alias("daily_tx_count"),
        F.coalesce(F.sum("approved_sum"), F.lit(0)).cast("decimal(38,2)").alias("daily_amount"),
    )


def user_daily_peaks(daily: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
    """Highest daily count and highest daily amount per user, each from its own day."""
    return daily.groupBy("user_id", *per).agg(
        F.max("daily_tx_count").alias("max_daily_tx_count"),
        F.max("daily_amount").alias("max_daily_amount"),
        F.count(F.lit(1)).cast("long").alias("active_days"),
    )


def user_profile(activity: DataFrame, by_user: bool = False, per: tuple[str, ...] = ()) -> DataFrame:
    """One row per active user, with daily peaks; total_amount stays decimal.

    Active days and peaks come from the per-day table, which leaves a single
    distinct count (merchants) in the main aggregate. Segment, city and risk
    profile depend on user_id alone and are grouping keys, which keeps the
    aggregate hash-based. With ``by_user`` the peaks are found among each user's rows,
    without a second aggregate; only for activity in which no user is hot. ``per`` is
    as in ``merchant_profile``.
    """
    in_place = []
    if by_user:
        day = Window.partitionBy("user_id", "tx_date", *per)
        activity = activity.select(
            "*",
            F.sum("tx_count").over(day).cast("long").alias("daily_tx_count"),
            F.coalesce(F.sum("approved_sum").over(day), F.lit(0)).cast("decimal(38,2)").alias("daily_amount"),
            F.when(F.row_number().over(day.orderBy("merchant_id")) == 1, 1).alias("new_day"),
        )
        in_place = [
            F.max("daily_tx_count").alias("max_daily_tx_count"),
            F.max("daily_amount").alias("max_daily_amount"),
            F.count("new_day").alias("active_days"),
        ]
    keys = [
        "user_id",
        F.col("user_segment").alias("segment"),
        F.col("user_city").alias("city"),
        "risk_profile",
        *per,
    ]
    main = activity.groupBy(*keys).agg(
        F.sum("tx_count").cast("long").alias("tx_count"),
        F.count_distinct("merchant_id").cast("long").alias("distinct_merchants"),
        F.coalesce(F.sum("approved_sum"), F.lit(0)).cast("decimal(38,2)").alias("total_amount"),
        _mean_ticket().alias("avg_ticket"),
        _share("night_count").alias("night_tx_share"),
        _share("out_of_home_count").alias("out_of_home_city_share"),
        _share("declined_count").alias("declined_share"),
        *in_place,
    )
    if not by_user:
        main = main.join(user_daily_peaks(user_daily_activity(activity, per), per), ["user_id", *per], "left")
    return main.select(
        "user_id",
        "segment",
        "city",
        "risk_profile",
        "tx_count",
        "distinct_merchants",
        "active_days",
        "total_amount",
        "avg_ticket",
        "night_tx_share",
        "out_of_home_city_share",
        "declined_share",
        "max_daily_tx_count",
        "max_daily_amount",
        *per,
    )


def both_profiles(activity: DataFrame, by_user: bool, per: tuple[str, ...] = ()) -> DataFrame:
    """``merchant`` and ``user``: a row of either profile in one of them, the other one null.

    One plan for both lets Spark shuffle the payments below them once.
    """
    merchants, users = merchant_profile(activity, per), user_profile(activity, by_user, per)
    rows = merchants.select(F.struct("*").alias("merchant"))
    return rows.unionByName(users.select(F.struct("*").alias("user")), allowMissingColumns=True)

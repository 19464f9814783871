"""Activity over calendar months: each entity against its own past, and merchants by age.

Payments are reduced to one row per entity and month in a single pass. Everything
else, months without payments included, is built from that small table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerscore.functions import columns as C
from peerscore.operators import joins
from peerscore.operators.positions import materialize

SUMS = ("tx_count", "turnover", "night_count", "declined_count")


def month_of(date: str) -> Column:
    return F.trunc(date, "MM")


def monthly_activity(payments: DataFrame, keys: dict[str, str]) -> DataFrame:
    """Sums of every entity and month, for the id columns in ``keys`` ({id column: object type})."""
    entities = F.array(*[F.struct(F.lit(kind).alias("object_type"), F.col(c).alias("object_id")) for c, kind in keys.items()])
    rows = payments.where("tx_timestamp IS NOT NULL").select(
        F.explode(entities).alias("entity"),
        month_of("tx_timestamp").alias("month"),
        C.approved_amount().alias("approved"),
        C.is_night().alias("night"),
        C.is_status(C.DECLINED).cast("int").alias("declined"),
    )
    return rows.where("entity.object_id IS NOT NULL").groupBy("entity.object_type", "entity.object_id", "month").agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.coalesce(F.sum("approved"), F.lit(0)).cast("decimal(38,2)").alias("turnover"),
        F.sum("night").alias("night_count"),
        F.sum("declined").alias("declined_count"),
    )


def shares() -> list[Column]:
    """Night and declined shares of the counts; null without payments."""
    return [
        F.try_divide(F.col(f"{kind}_count"), "tx_count").cast("double").alias(f"{name}_share")
        for kind, name in (("night", "night_tx"), ("declined", "declined"))
    ]


def monthly_activity_trend(payments: DataFrame) -> DataFrame:
    """Every merchant's and user's months from its first to the latest of all, against the mean of its earlier ones."""
    activity = materialize(monthly_activity(payments, {"merchant_id": "merchant", "user_id": "user"}))
    latest = activity.agg(F.max("month")).first()[0]
    own = Window.partitionBy("object_type", "object_id").orderBy("month")
    # A month stands for itself and for the months without payments that follow it.
    last = F.coalesce(F.add_months(F.lead("month").over(own), -1), F.lit(latest).cast("date"))
    filled = activity.withColumn("last", last).select(
        "object_type", "object_id", F.col("month").alias("active"), *SUMS,
        F.explode(F.expr("sequence(month, last, interval 1 month)")).alias("month"),
    )
    here = F.col("month") == F.col("active")
    sums = [F.when(here, F.col(c)).otherwise(0).cast("double" if c == "turnover" else "long").alias(c) for c in SUMS]
    months = filled.select("object_type", "object_id", "month", *sums)
    earlier = own.rowsBetween(Window.unboundedPreceding, -1)
    means = [F.avg(c).over(earlier).alias(f"history_avg_{c}") for c in ("turnover", "tx_count")]
    ratios = [C.ratio_or_zero(c, f"history_avg_{c}").alias(f"{c}_history_ratio") for c in ("turnover", "tx_count")]
    return months.select("*", *means).select(
        "object_type", "object_id", "month", "tx_count", "turnover", *shares(),
        "history_avg_turnover", "history_avg_tx_count", *ratios,
    )


def merchant_cohorts(payments: DataFrame, merchants: DataFrame) -> DataFrame:
    """Merchants by month of registration: activity, turnover and risk signs in every month since."""
    activity = materialize(monthly_activity(payments, {"merchant_id": "merchant"}).withColumnRenamed("object_id", "merchant_id"))
    first, latest = activity.agg(F.min("month"), F.max("month")).first()
    joined = merchants.where("registration_date IS NOT NULL").select("merchant_id", month_of("registration_date").alias("cohort_month"))
    # One row per merchant and month: no merchant is hot any more.
    known = joins.broadcast_join(activity, joined, ["merchant_id"]) if joins.small_enough(joined) else activity.join(joined, "merchant_id")
    active = known.where("month >= cohort_month").groupBy("cohort_month", F.col("month").alias("activity_month")).agg(
        F.count(F.lit(1)).alias("active_merchants"), *[F.sum(c).alias(c) for c in SUMS]
    )
    cohorts = joined.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_merchants"))
    start = F.greatest("cohort_month", F.lit(first).cast("date"))
    ages = cohorts.withColumn("start", start).withColumn("end", F.lit(latest).cast("date")).where("start <= end")
    grid = ages.select(
        "cohort_month", "cohort_merchants", F.explode(F.expr("sequence(start, end, interval 1 month)")).alias("activity_month")
    )
    return grid.join(active, ["cohort_month", "activity_month"], "left").select(
        "cohort_month",
        "activity_month",
        F.round(F.months_between("activity_month", "cohort_month")).cast("int").alias("age_months"),
        "cohort_merchants",
        F.coalesce("active_merchants", F.lit(0)).alias("active_merchants"),
        (F.coalesce("active_merchants", F.lit(0)) / F.col("cohort_merchants")).alias("active_share"),
        F.coalesce("turnover", F.lit(0)).cast("double").alias("turnover"),
        *shares(),
    )

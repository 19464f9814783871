"""The nightly run: merge the day's payments, rescore from the store, compare with the day before.

Both days' queues look back over nearly the same dates. The payments of their joint
span are therefore read and shuffled once, and give the profiles of both days.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerscore.operators import enrich, positions, profiles, reports
from peerscore.plans import review
from peerscore.plans.run import ReviewRun
from peerscore.sources.payment_store import merge_payments, stored_dates, stored_payments
from peerscore.sources.tables import RawTables, TableStore

LEVELS = ("low", "medium", "high")
PAYMENTS = "nightly/payments"
RESULT = "nightly/review_update"


def profiles_as_of(tables: RawTables, payments: DataFrame, dates: list[dt.date | None]) -> DataFrame:
    """Both profiles (see ``profiles.both_profiles``) as of each date, latest first; None gives no rows."""
    known = [d for d in dates if d]
    days = (known[0] - enrich.window_start(known[-1])).days if known else 0
    latest = dates[0]
    hot_users, hot_merchants = enrich.hot_ids(payments, latest, days)
    activity = enrich.daily_pair_activity(payments, tables.users, tables.merchants, latest, days, [hot_users, hot_merchants])
    covering = [F.when(F.col("tx_date").between(enrich.window_start(d), d), F.lit(d)) for d in known]
    as_of = F.array_compact(F.array(*covering, F.lit(None).cast("date")))
    shown = activity.select("*", F.explode(as_of).alias("as_of"))
    return positions.materialize(profiles.both_profiles(shown, by_user=not hot_users, per=("as_of",)))


def queue_on(tables: RawTables, both: DataFrame, anchor: dt.date | None, spark: SparkSession, store: TableStore) -> DataFrame:
    """Both review queues as of one date, from the result of ``profiles_as_of``."""
    run = ReviewRun(spark, "", store=store, tables=tables, share_activity=True)
    run.reuse(anchor=anchor, both_profiles=both.where(F.coalesce("merchant.as_of", "user.as_of") == F.lit(anchor).cast("date")))

    def ranked(scored: Callable[[], DataFrame], key: str) -> DataFrame:
        # Only what the comparison shows is sorted.
        shown = positions.materialize(scored().select(key, "risk_score", "risk_level", "risk_reasons"))
        return review.rank_queue(shown, key, run.max_task_rows)

    with ThreadPoolExecutor(2) as pool:
        merchants, users = pool.submit(ranked, run.merchant_scored, "merchant_id"), pool.submit(ranked, run.user_scored, "user_id")
        return reports.queue_position(merchants.result(), users.result())


def queue_changes(today: DataFrame, before: DataFrame) -> DataFrame:
    """One row per entity of either queue: its places, and how it moved between them."""
    level = F.array(*map(F.lit, LEVELS))
    now, then = (F.array_position(level, F.col(c)) for c in ("risk_level", "previous_level"))
    change = (
        F.when(F.col("previous_rank").isNull(), "new")
        .when(F.col("queue_rank").isNull(), "gone")
        .when(now > then, "raised")
        .when(now < then, "lowered")
        .otherwise("same")
    )
    earlier = before.select(
        "object_type",
        "object_id",
        F.col("queue_rank").alias("previous_rank"),
        F.col("risk_score").alias("previous_score"),
        F.col("risk_level").alias("previous_level"),
    )
    return today.join(earlier, ["object_type", "object_id"], "full_outer").withColumn("change", change)


def nightly_review_update(tables: RawTables, store: TableStore) -> DataFrame:
    """Merge the delivered payments into the store and write the changes of both queues since the day before.

    The day before is the latest earlier date with payments. Delivering payments
    again, or running again, changes nothing.
    """
    spark = tables.payments.sparkSession
    path = store.path(PAYMENTS)
    merge_payments(tables.payments, path)
    payments = stored_payments(spark, path)
    today, before = [*stored_dates(payments), None, None][:2]
    both = profiles_as_of(tables, payments, [today, before])
    with ThreadPoolExecutor(2) as pool:
        queues = [pool.submit(queue_on, tables, both, day, spark, store) for day in (today, before)]
        return store.write(queue_changes(*[q.result() for q in queues]), RESULT)

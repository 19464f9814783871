"""Burst alerts that follow arriving payments.

An alert names a user and a date with at least ``threshold`` payment attempts, and
when the threshold was reached. Late, stale and redelivered rows can raise an alert
or correct one at any time, so alerts are never computed from a batch alone: each
micro-batch is merged into a stored payments table that holds every payment once,
and only the (user, date) pairs it touches are counted again there. A batch that is
replayed after a stop merges nothing new and counts to the same alerts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from peerscore.functions import columns as C
from peerscore.sources.payment_store import merge_payments, on_dates, stored_payments
from peerscore.sources.tables import TableStore
from peerscore.streaming.ingest import payment_stream

THRESHOLD = 25
PAYMENTS = "bursts/payments"
ALERTS = "bursts/alerts"
COLUMNS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("tx_date", T.DateType()),
        T.StructField("tx_count", T.LongType()),
        T.StructField("reached_at", T.TimestampNTZType()),
        T.StructField("approved_amount", T.DoubleType()),
    ]
)
PAIR = ["user_id", "tx_date"]


def burst_alerts(payments: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Alerts over payments that have a ``tx_date`` and hold every ``tx_id`` once.

    The time of the threshold-th payment comes from each pair's first rows only:
    every task passes on no more than ``threshold`` of them, however busy the user.
    """
    known = payments.where("user_id IS NOT NULL AND tx_timestamp IS NOT NULL")
    counted = known.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.coalesce(F.sum(C.approved_amount()), F.lit(0)).cast("double").alias("approved_amount"),
    )
    place = F.row_number().over(Window.partitionBy(*PAIR).orderBy("tx_timestamp"))
    reached = known.select(*PAIR, "tx_timestamp").withColumn("place", place).where(F.col("place") == threshold)
    reached = reached.select(*PAIR, F.col("tx_timestamp").alias("reached_at"))
    return counted.where(F.col("tx_count") >= threshold).join(reached, PAIR).select(*COLUMNS.names)


def read_alerts(spark: SparkSession, store: TableStore) -> DataFrame:
    """The current alerts; empty before the first micro-batch."""
    return store.read(spark, ALERTS) if store.has(spark, ALERTS) else spark.createDataFrame([], COLUMNS)


def _correct_alerts(store: TableStore, threshold: int):
    def correct(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        merge_payments(batch, store.path(PAYMENTS))
        pairs = batch.select("user_id", F.to_date("tx_timestamp").alias("tx_date")).distinct()
        dates = [r["tx_date"] for r in pairs.select("tx_date").distinct().collect()]  # bounded by the calendar
        touched = stored_payments(spark, store.path(PAYMENTS)).where(on_dates(dates)).join(pairs, PAIR, "left_semi")
        unchanged = read_alerts(spark, store).join(pairs, PAIR, "left_anti")
        store.write(unchanged.unionByName(burst_alerts(touched, threshold)), ALERTS)

    return correct


def update_burst_alerts(
    spark: SparkSession,
    source: str,
    store: TableStore,
    checkpoint: str,
    threshold: int = THRESHOLD,
    max_files_per_trigger: int | None = None,
) -> None:
    """Bring the stored alerts up to date with all payments files not yet seen, then stop."""
    query = (
        payment_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(_correct_alerts(store, threshold))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()

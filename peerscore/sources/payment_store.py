"""A stored payments table that takes every payment once, partitioned by calendar date.

Deliveries overlap: rows come again, and late rows carry old dates. A merge adds
only payments whose ``tx_id`` is not stored yet. Copies agree in every column, so a
payment's copies share its date, and only the dates in the delivery are searched.
Nothing stored is rewritten. If a merge breaks off, running it again adds what is
missing; merges into one table must not run at the same time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from peerscore.operators import joins
from peerscore.sources import schemas
from peerscore.sources.tables import read_or_empty

STORED_PAYMENTS = T.StructType([*schemas.PAYMENTS.fields, T.StructField("tx_date", T.DateType())])


def stored_payments(spark: SparkSession, path: str) -> DataFrame:
    """The stored payments with their ``tx_date``; empty before the first merge."""
    return read_or_empty(spark, path, STORED_PAYMENTS)


def stored_dates(payments: DataFrame) -> list:
    """The calendar dates in the table, latest first. Reads partition names, no column of any file."""
    return sorted((r["tx_date"] for r in payments.select("tx_date").distinct().collect() if r["tx_date"]), reverse=True)


def on_dates(dates: list) -> Column:
    """Condition that keeps the partitions of ``dates``, where None stands for payments without a time."""
    known = [F.col("tx_date").isin([d for d in dates if d])]
    return reduce(lambda a, b: a | b, known + [F.col("tx_date").isNull()] * (None in dates))


def new_payments(delivery: DataFrame, path: str) -> DataFrame:
    """The payments of ``delivery`` that are not stored in ``path`` yet, once each and laid out for storing."""
    spark = delivery.sparkSession
    dated = delivery.select(*schemas.PAYMENTS.names, F.to_date("tx_timestamp").alias("tx_date"))
    dates = [r["tx_date"] for r in dated.select("tx_date").distinct().collect()]  # bounded by the calendar
    known = stored_payments(spark, path).where(on_dates(dates)).select("tx_id")
    # Against few stored payments (none before the first merge) the delivery stays where it is.
    known = F.broadcast(known) if joins.small_enough(known) else known
    fresh = dated.join(known, "tx_id", "left_anti")
    # Tasks write neighbouring dates, so files stay few and a busy date is spread over several tasks.
    # Copies agree in time, so the same shuffle brings them together.
    place = ["tx_date", "tx_timestamp", "tx_id"]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return fresh.select(*STORED_PAYMENTS.names).repartitionByRange(parts, *place).dropDuplicates(place)


def merge_payments(delivery: DataFrame, path: str) -> None:
    """Add the payments of ``delivery`` that are not stored in ``path`` yet."""
    new_payments(delivery, path).write.mode("append").partitionBy("tx_date").parquet(path)

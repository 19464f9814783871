"""Checks every delivered payment before it is scored.

Each payment is checked once, however often it was delivered. Faulty ones are
named with their faulty columns, so that the sender can correct them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerscore.operators import joins
from peerscore.operators.positions import materialize


def _unknown(payments: DataFrame, entities: DataFrame, key: str) -> DataFrame:
    """(key, unknown_<key>) of the ids in payments that ``entities`` lacks: few, unless the tables do not belong together."""
    paid = payments.select(key).where(F.col(key).isNotNull()).distinct()
    return materialize(paid.join(entities.select(key), key, "left_anti").withColumn(f"unknown_{key}", F.lit(True)))


def check_payments(payments: DataFrame, users: DataFrame, merchants: DataFrame) -> DataFrame:
    """Every payment once, with ``copies`` (delivered rows) and ``problems`` (faulty columns, or null).

    Rows with one ``tx_id`` agree in every column, so copies are counted by whole
    rows. Payments are dealt out in order of time for that, and stay in that order.
    They are looked up among the unknown ids, which are usually few enough to need no
    second shuffle.
    """
    parts = joins.partitions(payments.sparkSession)
    ordered = payments.repartitionByRange(parts, "tx_timestamp", "tx_id")
    checked = ordered.groupBy(*payments.columns).agg(F.count(F.lit(1)).alias("copies"))
    for key, entities in (("user_id", users), ("merchant_id", merchants)):
        checked = joins.look_up(checked, _unknown(payments, entities, key), key, "left")
    faults = {
        "user_id": F.col("user_id").isNull() | F.col("unknown_user_id").isNotNull(),
        "merchant_id": F.col("merchant_id").isNull() | F.col("unknown_merchant_id").isNotNull(),
        "tx_timestamp": F.col("tx_timestamp").isNull(),
        "amount": F.coalesce(F.col("amount") <= 0, F.lit(True)),
        "status": F.col("status").isNull(),
    }
    named = F.concat_ws(", ", *[F.when(fault, F.lit(column)) for column, fault in faults.items()])
    return checked.select(*payments.columns, "copies", F.nullif(named, F.lit("")).alias("problems"))

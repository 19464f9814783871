"""Splits a delivery into payments that may be scored and payments to be corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerscore.operators.positions import materialize
from peerscore.operators.quarantine import check_payments
from peerscore.sources.tables import RawTables, TableStore

ACCEPTED = "accepted_payments"
QUARANTINED = "quarantined_payments"


def payment_quarantine(tables: RawTables, store: TableStore) -> DataFrame:
    """Write accepted and quarantined payments as two tables, and return the verdict on each payment.

    Both tables replace their earlier versions. Accepted payments are partitioned by
    date, so scoring from them opens only the dates of its lookback.
    """
    checked = materialize(check_payments(tables.payments, tables.users, tables.merchants))
    accepted = F.col("problems").isNull()
    # Checked payments lie in order of time, so each task writes few dates.
    dated = checked.where(accepted).drop("copies", "problems").withColumn("tx_date", F.to_date("tx_timestamp"))
    store.write(dated, ACCEPTED, partition_by=["tx_date"])
    store.write(checked.where(~accepted).drop("copies"), QUARANTINED)
    return checked.select(
        "tx_id", F.to_date("tx_timestamp").alias("tx_date"), "copies", accepted.alias("accepted"), "problems"
    )

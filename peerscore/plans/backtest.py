"""Back-test of the review queues on planted anomalies.

Sample merchants and users, plant a spike and a burst for them in the existing
payments, renumber the payments in time order, score the planted table with
the same review run as production, and report where the planted entities
landed and the recall at 5, 10 and 20. The labels of this back-test are the
sampled cases; labels already present in the delivery are not used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerscore.operators import enrich, inject, positions
from peerscore.plans.run import ReviewRun
from peerscore.sources.tables import RawTables, TableStore


def planted_tables(tables: RawTables, seed: int = inject.DEFAULT_SEED) -> RawTables:
    """The delivery with anomalies planted for freshly sampled cases, labels replaced by them."""
    anchor = enrich.anchor_value(tables.payments)
    cases = positions.materialize(inject.sample_cases(tables.users, tables.merchants, seed))
    payments = inject.inject_merchant_spike(tables.payments, cases, tables.users, tables.merchants, anchor, seed)
    payments = inject.inject_user_burst(payments, cases, tables.merchants, anchor, seed)
    # Numbered in the distributed way, payments are stored already; numbers are added on reading.
    renumbered = inject.chronological_ids(payments, max_task_rows=None).drop("original_tx_id")
    return RawTables(
        users=tables.users,
        merchants=tables.merchants,
        payments=renumbered,
        injected_cases=cases,
    )


def injection_backtest(
    spark: SparkSession, tables: RawTables, store: TableStore, seed: int = inject.DEFAULT_SEED
) -> DataFrame:
    """Recall at 5, 10 and 20 of the planted cases in the queues of the planted table."""
    planted = planted_tables(tables, seed)
    run = ReviewRun(spark, "", store=store, tables=planted, share_activity=True)
    return run.recall().withColumn("seed", F.lit(int(seed)).cast("long"))

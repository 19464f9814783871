"""Stored inputs and outputs: loading raw tables, exporting queues as CSV, the full run.

Stored payments are partitioned by calendar date, so the lookback of later
runs prunes whole date folders. Rows are range-partitioned on (date, time)
before the write: every task writes a contiguous slice of dates, a busy date
is spread over several tasks instead of one, and files stay few and similar
in size.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerscore.operators import explore, reports
from peerscore.plans.run import QUEUE_HEAD, ReviewRun
from peerscore.sources import csv_io, schemas
from peerscore.sources.tables import RawTables, TableStore, check_schema

RAW_PREFIX = "raw"


def store_payments(payments: DataFrame, store: TableStore, name: str) -> DataFrame:
    dated = payments.withColumn("tx_date", F.to_date("tx_timestamp"))
    parts = int(payments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = dated.repartitionByRange(parts, "tx_date", "tx_timestamp")
    return store.write(ordered, name, partition_by=["tx_date"])


def load_raw_tables(tables: RawTables, store: TableStore) -> DataFrame:
    """Store the four inputs (replacing earlier copies) and report rows and columns of each.

    Each stored table is also registered as a temporary view under its name,
    so SQL written against users, merchants, payments and injected_cases runs
    on the stored copies with ``spark.sql``.
    """
    spark = tables.payments.sparkSession
    frames = []
    for name, df in tables.as_dict().items():
        target = f"{RAW_PREFIX}/{name}"
        stored = store_payments(df, store, target) if name == "payments" else store.write(df, target)
        stored.createOrReplaceTempView(name)
        rows = stored.count()
        frames.append(
            spark.range(1).select(
                F.lit(name).alias("table"),
                F.lit(rows).cast("long").alias("rows"),
                F.lit(len(schemas.RAW_TABLES[name].fields)).cast("long").alias("columns"),
            )
        )
    return reduce(DataFrame.unionByName, frames)


def stored_tables(spark, store: TableStore) -> RawTables:
    """The raw tables as stored by ``load_raw_tables``, with their declared columns."""
    frames = {
        name: check_schema(store.read(spark, f"{RAW_PREFIX}/{name}"), schema, name)
        for name, schema in schemas.RAW_TABLES.items()
    }
    return RawTables(**frames)


def export_queues_csv(run: ReviewRun) -> DataFrame:
    """Write both queues and their first 20 rows as headed CSV in queue order; read them back.

    The full queues are written as ordered, headed part files (one task per
    range of the queue); only the bounded top-20 tables are written as one file.
    """
    spark = run.spark
    exports = []
    for object_type, scores, key in (
        ("merchant", run.merchant_scores, "merchant_id"),
        ("user", run.user_scores, "user_id"),
    ):
        for scope, df, single in (
            ("full", scores, False),
            ("top20", scores.where(F.col("queue_rank") <= QUEUE_HEAD), True),
        ):
            path = run.store.new_version(f"csv/{object_type}_{scope}")
            ordered = df.orderBy("queue_rank")
            csv_io.write_csv(ordered, path, single_file=single)
            back = csv_io.read_csv(spark, path, scores.schema)
            exports.append(
                back.select(
                    F.lit(object_type).alias("object_type"),
                    F.lit(scope).alias("scope"),
                    F.col(key).alias("object_id"),
                    "queue_rank",
                    "risk_score",
                    "risk_level",
                    "risk_reasons",
                )
            )
    return reduce(DataFrame.unionByName, exports)


REPORT_OUTPUTS = (
    "merchant_risk_metrics", "user_behavior_metrics", "merchant_risk_scores", "top_merchants",
    "user_risk_scores", "top_users", "injected_case_ranks", "injected_case_recall",
    "data_quality_summary", "daily_turnover", "amount_histogram", "score_histogram",
    "top_merchant_labels", "review_digest",
)


def risk_report_run(run: ReviewRun, parallel_branches: int = 4) -> DataFrame:
    """Write every report output of one run (one anchor date) and list their row counts.

    The outputs form independent branches (merchant queue, user queue, data
    quality, turnover, amount distribution). Their Spark jobs are submitted
    from a few driver threads at once, so small stages of one branch fill the
    cores left idle by another; the shared anchor and activity are computed
    first, before the branches start.
    """
    store = run.store
    written: dict[str, DataFrame] = {}

    def put(name: str, df: DataFrame) -> DataFrame:
        written[name] = store.write(df, name)
        return written[name]

    def merchant_branch() -> None:
        # The stored tables also serve as the run's computed-once copies.
        run.reuse(merchant_metrics=put("merchant_risk_metrics", run.merchant_metrics_plan()))
        merchants = put("merchant_risk_scores", run.merchant_scores_plan())
        run.reuse(merchant_scores=merchants)
        put("top_merchants", merchants.where(F.col("queue_rank") <= QUEUE_HEAD))
        put("top_merchant_labels", reports.top_merchant_labels(merchants, 15))

    def user_branch() -> None:
        run.reuse(user_metrics=put("user_behavior_metrics", run.user_metrics_plan()))
        users = put("user_risk_scores", run.user_scores_plan())
        run.reuse(user_scores=users)
        put("top_users", users.where(F.col("queue_rank") <= QUEUE_HEAD))

    def quality_branch() -> None:
        put("data_quality_summary", run.quality())

    def turnover_branch() -> None:
        put("daily_turnover", explore.daily_turnover(run.tables.payments))

    def amounts_branch() -> None:
        put("amount_histogram", explore.amount_histogram(run.tables.payments))

    # Computed once here, before the branches start; both queue branches read it.
    run.both_profiles.count()
    with ThreadPoolExecutor(max_workers=max(1, parallel_branches)) as pool:
        branches = [merchant_branch, user_branch, quality_branch, turnover_branch, amounts_branch]
        for done in [pool.submit(b) for b in branches]:
            done.result()
    merchants, users = written["merchant_risk_scores"], written["user_risk_scores"]
    put("injected_case_ranks", run.case_ranks())
    put("injected_case_recall", run.recall())
    put("score_histogram", explore.score_histogram(merchants, users))
    put("review_digest", run.digest(written["data_quality_summary"]))
    spark = run.spark
    rows = [
        spark.range(1).select(F.lit(name).alias("output"), F.lit(written[name].count()).cast("long").alias("rows"))
        for name in REPORT_OUTPUTS
    ]
    return reduce(DataFrame.unionByName, rows)

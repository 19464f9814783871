"""Structured Streaming jobs over arriving payment files.

Both jobs read payments files as a stream with the declared schema and keep
their progress in a checkpoint folder, so a stopped job resumes where it left
off: no file is read twice and none is skipped.

* ``ingest_payments`` appends every row to a stored table partitioned by
  calendar date. The file sink commits each micro-batch in its own log, so a
  batch replayed after a failure is not written twice.
* ``update_daily_turnover`` keeps one total of approved turnover per date. Each
  micro-batch writes a new version of that small table: the totals before it plus
  its own sums, marked with its batch id, so a batch replayed after a failure is
  recognised. Late and stale rows simply add to their own date whenever they
  arrive, so nothing is dropped for lateness and no watermark is needed.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from peerscore.functions import columns as C
from peerscore.sources import schemas
from peerscore.sources.payment_store import STORED_PAYMENTS
from peerscore.sources.tables import TableStore, check_schema

TOTALS = "totals"
DAILY_TOTALS = T.StructType(
    [
        T.StructField("tx_date", T.DateType()),
        T.StructField("turnover", T.DecimalType(38, 2)),
        T.StructField("batch_id", T.LongType()),
    ]
)


def check_landed(spark: SparkSession, source: str) -> None:
    """Refuse payments files with a missing or mistyped column; an empty landing area is fine."""
    try:
        landed = spark.read.parquet(source)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return
    check_schema(landed, schemas.PAYMENTS, "payments")


def payment_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    check_landed(spark, source)
    reader = spark.readStream.schema(schemas.PAYMENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source)


def ingest_payments(
    spark: SparkSession, source: str, table: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Append all payments files not yet ingested to ``table``, then stop."""
    dated = payment_stream(spark, source, max_files_per_trigger).withColumn("tx_date", F.to_date("tx_timestamp"))
    query = (
        dated.writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .partitionBy("tx_date")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """The ingested table: only files committed by the stream's log are read."""
    return spark.read.schema(STORED_PAYMENTS).parquet(table)


def _add_to_totals(table: str):
    store = TableStore(table)

    def add(batch: DataFrame, batch_id: int) -> None:
        totals = _stored_totals(batch.sparkSession, store)
        if totals.where(F.col("batch_id") >= batch_id).count():
            return  # replayed after its totals were stored
        approved = batch.where(C.is_status(C.APPROVED) & F.col("tx_timestamp").isNotNull())
        amounts = approved.select(F.to_date("tx_timestamp").alias("tx_date"), F.col("amount").alias("turnover"))
        both = totals.select("tx_date", "turnover").unionByName(amounts)
        summed = both.groupBy("tx_date").agg(F.sum("turnover").cast("decimal(38,2)").alias("turnover"))
        store.write(summed.coalesce(1).withColumn("batch_id", F.lit(batch_id).cast("long")), TOTALS)

    return add


def _stored_totals(spark: SparkSession, store: TableStore) -> DataFrame:
    return store.read(spark, TOTALS) if store.has(spark, TOTALS) else spark.createDataFrame([], DAILY_TOTALS)


def update_daily_turnover(
    spark: SparkSession, source: str, table: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Add payments files not yet seen to the stored per-date totals, then stop.

    ``table`` and ``checkpoint`` belong together: a new checkpoint needs a new table.
    """
    query = (
        payment_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(_add_to_totals(table))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_daily_turnover(spark: SparkSession, table: str) -> DataFrame:
    """Current approved turnover per date; empty before the first micro-batch."""
    turnover = F.coalesce("turnover", F.lit(0)).cast("double").alias("turnover")
    return _stored_totals(spark, TableStore(table)).select("tx_date", turnover)

"""Deliveries that share a folder name, or replace each other, never mix."""

from __future__ import annotations

import os

import pytest

from peerscore import jobs
from peerscore.sources import schemas
from peerscore.sources.tables import SchemaMismatch, TableStore, read_table
from peerscore.streaming import ingest


def test_streams_of_deliveries_with_one_folder_name_stay_apart(spark, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.001")
    for parent in ("x", "y"):
        folder = tmp_path / parent / "daily"
        folder.mkdir(parents=True)
        for name in schemas.RAW_TABLES:
            (folder / f"{name}.parquet").symlink_to(os.path.join(source, f"{name}.parquet"))
        payments = spark.read.parquet(f"{source}/payments.parquet")
        assert jobs.payment_stream_ingest(spark, str(folder)).count() == payments.count()
        turnover = {r["tx_date"]: r["turnover"] for r in jobs.daily_turnover_stream(spark, str(folder)).collect()}
        whole = {r["tx_date"]: r["turnover"] for r in jobs.daily_turnover(spark, source).collect()}
        assert turnover == pytest.approx(whole)


def test_a_replaced_input_is_checked_again(spark, data_root, tmp_path):
    path = str(tmp_path / "payments.parquet")
    payments = spark.read.parquet(os.path.join(data_root, "sf0.001", "payments.parquet"))
    payments.write.parquet(path)
    assert read_table(spark, path, schemas.PAYMENTS, "payments").count() == payments.count()
    payments.drop("channel").write.mode("overwrite").parquet(path)
    with pytest.raises(SchemaMismatch):
        read_table(spark, path, schemas.PAYMENTS, "payments")
    with pytest.raises(SchemaMismatch):
        ingest.ingest_payments(spark, path, str(tmp_path / "table"), str(tmp_path / "progress"))


def test_a_rerun_keeps_earlier_results_and_a_failed_one_changes_nothing(spark, tmp_path):
    store = TableStore(str(tmp_path / "store"))
    first = store.write(spark.range(3), "numbers")
    second = store.write(spark.range(5), "numbers")
    assert (first.count(), second.count(), store.read(spark, "numbers").count()) == (3, 5, 5)
    with pytest.raises(Exception, match="made to fail"):
        store.write(spark.range(9).selectExpr("raise_error('made to fail') AS id"), "numbers")
    assert store.read(spark, "numbers").count() == 5
    with pytest.raises(FileNotFoundError):
        store.read(spark, "letters")

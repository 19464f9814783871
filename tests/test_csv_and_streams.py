"""CSV round trips and restartable streams lose and double nothing."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from peerscore.operators import explore
from peerscore.sources import csv_io, schemas
from peerscore.sources.tables import RawTables
from peerscore.streaming import ingest


def _same_multiset(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_csv_round_trip_keeps_awkward_text(spark, tmp_path):
    # Made-up rows with commas, quotes, separators, spaces, line breaks and non-ASCII text.
    rows = [
        ("U1", dt.date(2024, 1, 2), None, 'Zélova, "old town"', " mass ", "low"),
        ("U2", dt.date(2024, 1, 3), 40, "", "a;b", "high"),
        ("U3", None, 18, None, "line\nbreak", "medium"),
        ("U4", dt.date(2024, 1, 5), 85, "Mýrhavn ", '""', "low"),
    ]
    df = spark.createDataFrame(rows, schemas.USERS)
    back = csv_io.round_trip(df, str(tmp_path / "users"), schemas.USERS)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_csv_files_stay_small_enough_for_one_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_io, "ROWS_PER_FILE", 40, raising=False)
    df = spark.range(100).coalesce(1)
    back = csv_io.round_trip(df, str(tmp_path / "numbers"), df.schema)
    files = sorted((tmp_path / "numbers").glob("*.csv"))
    assert [len(f.read_text().splitlines()) - 1 for f in files] == [40, 40, 20]
    assert _same_multiset(df, back)


def test_csv_round_trip_keeps_text_that_looks_like_the_null_marker(spark, tmp_path):
    rows = [(i, text) for i, text in enumerate(["\\N", "\\\\N", "\\N\n", "a\\N", "N", "", None])]
    df = spark.createDataFrame(rows, "id int, text string")
    back = csv_io.round_trip(df, str(tmp_path / "texts"), df.schema)
    assert sorted(map(tuple, back.collect())) == rows


def test_csv_round_trip_keeps_microseconds_and_cents_in_any_zone(spark, tmp_path):
    rows = [
        ("T1", "U1", "M1", dt.datetime(2026, 6, 30, 23, 59, 59, 123456), Decimal("0.10"), "online", "approved", "f" * 200, "normal"),
        ("T1", "U1", "M1", dt.datetime(2026, 6, 30, 23, 59, 59, 123456), Decimal("0.10"), "online", "approved", "f" * 200, "normal"),
        ("T2", None, "M1", None, None, None, None, None, "normal"),
    ]
    df = spark.createDataFrame(rows, schemas.PAYMENTS)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        back = csv_io.round_trip(df, str(tmp_path / "payments"), schemas.PAYMENTS)
        assert _same_multiset(df, back)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_odd_tables_round_trip(spark, data_root, tmp_path):
    odd = f"{data_root}/odd"
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows copy of the tables")
    t = RawTables.load(spark, odd)
    for name, schema in (("users", schemas.USERS), ("payments", schemas.PAYMENTS)):
        df = getattr(t, name)
        assert _same_multiset(df, csv_io.round_trip(df, str(tmp_path / name), schema))


def _landing(spark, tmp_path, data_root):
    """Split the delivered payments into two files to drop into a landing folder one by one."""
    payments = RawTables.load(spark, f"{data_root}/sf0.001").payments
    day = F.dayofmonth("tx_timestamp")
    parts = [
        payments.where(day <= 10),
        payments.where((day > 10) | F.col("tx_timestamp").isNull()),
    ]
    landing = tmp_path / "landing"
    return payments, parts, str(landing)


def _drop(df, landing: str, name: str) -> None:
    df.write.parquet(f"{landing}/payments-{name}.parquet")


def test_stream_ingest_survives_restarts(spark, tmp_path, data_root):
    payments, parts, landing = _landing(spark, tmp_path, data_root)
    table, checkpoint = str(tmp_path / "table"), str(tmp_path / "checkpoint")
    source = f"{landing}/payments*.parquet"
    _drop(parts[0], landing, "first")
    ingest.ingest_payments(spark, source, table, checkpoint)
    ingest.ingest_payments(spark, source, table, checkpoint)  # restart with nothing new
    assert ingest.read_ingested(spark, table).count() == parts[0].count()
    _drop(parts[1], landing, "second")
    ingest.ingest_payments(spark, source, table, checkpoint)
    stored = ingest.read_ingested(spark, table)
    assert _same_multiset(stored.drop("tx_date"), payments)
    assert stored.where(F.col("tx_date").isNull() != F.col("tx_timestamp").isNull()).count() == 0


def test_stream_turnover_updates_late_dates_without_double_counting(spark, tmp_path, data_root):
    payments, parts, landing = _landing(spark, tmp_path, data_root)
    table, checkpoint = str(tmp_path / "turnover"), str(tmp_path / "checkpoint")
    source = f"{landing}/payments*.parquet"
    _drop(parts[1], landing, "later")
    ingest.update_daily_turnover(spark, source, table, checkpoint)
    _drop(parts[0], landing, "earlier")  # arrives late
    ingest.update_daily_turnover(spark, source, table, checkpoint)
    ingest.update_daily_turnover(spark, source, table, checkpoint)
    expected = explore.daily_turnover(payments)
    assert _same_multiset(ingest.read_daily_turnover(spark, table), expected)


def test_loading_raw_tables_twice_stores_exact_copies(spark, tmp_path, data_root):
    from peerscore.plans import outputs
    from peerscore.sources.tables import TableStore

    tables = RawTables.load(spark, f"{data_root}/sf0.001")
    store = TableStore(str(tmp_path / "store"))
    for _ in range(2):
        report = {r.table: (r.rows, r.columns) for r in outputs.load_raw_tables(tables, store).collect()}
    stored = outputs.stored_tables(spark, store)
    for name, df in tables.as_dict().items():
        assert report[name] == (df.count(), len(df.columns))
        assert _same_multiset(getattr(stored, name), df)
    partitions = {p.split("=")[0] for p in os.listdir(store.newest(spark, "raw/payments").removeprefix("file:")) if "=" in p}
    assert partitions == {"tx_date"}
    by_sql = spark.sql("SELECT count(*) AS n FROM payments WHERE status = 'approved'").first().n
    assert by_sql == tables.payments.where("status = 'approved'").count()


def test_inputs_with_missing_or_mistyped_columns_are_refused(spark, tmp_path):
    from peerscore.sources.tables import SchemaMismatch, read_table

    good = spark.createDataFrame([("merchant", "M1", "merchant_spike")], schemas.INJECTED_CASES)
    good.drop("scenario").write.parquet(str(tmp_path / "missing"))
    good.withColumn("object_id", F.lit(1)).write.parquet(str(tmp_path / "mistyped"))
    for folder in ("missing", "mistyped"):
        with pytest.raises(SchemaMismatch):
            read_table(spark, str(tmp_path / folder), schemas.INJECTED_CASES, "injected_cases")
    good.write.parquet(str(tmp_path / "good"))
    assert read_table(spark, str(tmp_path / "good"), schemas.INJECTED_CASES, "injected_cases").count() == 1


def test_streams_on_an_empty_landing_folder_give_empty_tables(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    source = f"{landing}/payments*.parquet"
    ingest.ingest_payments(spark, source, str(tmp_path / "table"), str(tmp_path / "ck1"))
    assert ingest.read_ingested(spark, str(tmp_path / "table")).count() == 0
    ingest.update_daily_turnover(spark, source, str(tmp_path / "turnover"), str(tmp_path / "ck2"))
    assert ingest.read_daily_turnover(spark, str(tmp_path / "turnover")).count() == 0

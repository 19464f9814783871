"""The nightly merge and queue comparison: every payment once, only needed dates read."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from peerscore import reference_sql
from peerscore.operators import enrich, profiles
from peerscore.plans import nightly, review
from peerscore.sources import payment_store
from peerscore.sources.payment_store import merge_payments, stored_dates, stored_payments
from peerscore.sources.tables import RawTables, TableStore
from tests import compare
from tests.builders import payments, tables, ts


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _queues(con, condition: str) -> dict:
    con.execute(f"CREATE OR REPLACE VIEW payments AS SELECT * FROM once WHERE {condition}")
    return {row[:2]: row[2:] for row in con.execute(reference_sql.QUEUE_POSITION).fetchall()}


@pytest.mark.parametrize("delivery", ["sf0.001", "odd"])
def test_queue_changes_equal_two_separate_runs(spark, data_root, tmp_path, delivery):
    folder = f"{data_root}/{delivery}"
    if not os.path.isdir(folder):
        pytest.skip("no such copy of the tables")
    store, raw = TableStore(str(tmp_path)), RawTables.load(spark, folder)
    got = _rows(nightly.nightly_review_update(raw, store))

    con = compare.duck(folder)
    con.execute("CREATE TABLE once AS SELECT DISTINCT * FROM payments")
    today = _queues(con, "true")
    before = _queues(con, "CAST(tx_timestamp AS DATE) < (SELECT CAST(max(tx_timestamp) AS DATE) FROM once)")
    want = []
    for key in today.keys() | before.keys():
        now, then = today.get(key, (None,) * 4), before.get(key, (None,) * 4)
        moved = [nightly.LEVELS.index(x[2]) for x in (now, then) if x[2]]
        change = "new" if key not in before else "gone" if key not in today else None
        change = change or ("raised" if moved[0] > moved[1] else "lowered" if moved[0] < moved[1] else "same")
        want.append((*key, *now, *then[:3], change))
    assert got == sorted(want, key=str)
    # The same delivery once more.
    assert _rows(nightly.nightly_review_update(raw, store)) == got


def test_merging_takes_every_payment_once_in_any_order(spark, tmp_path):
    rows = [(f"T{i}", "U1", "M1", ts(f"2026-06-{1 + i % 28:02d}", f"{i % 24:02d}:00:00") if i % 9 else None, i, "approved") for i in range(60)]
    for name, cuts in (("forward", [rows[:20], rows[10:40], rows[30:] * 2]), ("backward", [rows[30:], rows[:45], rows])):
        path = str(tmp_path / name)
        for part in cuts:
            merge_payments(payments(spark, part), path)
        stored = stored_payments(spark, path)
        assert _rows(stored.drop("tx_date")) == _rows(payments(spark, rows))
        assert stored.where("tx_date IS DISTINCT FROM to_date(tx_timestamp)").count() == 0
        assert stored_dates(stored) == sorted({r[3].date() for r in rows if r[3]}, reverse=True)


def test_a_merge_leaves_stored_files_alone(spark, tmp_path):
    path = tmp_path / "payments"
    merge_payments(payments(spark, [("T1", "U1", "M1", ts("2026-06-01"), 5, "approved")]), str(path))
    before = {f: f.stat().st_mtime_ns for f in path.rglob("*.parquet")}
    merge_payments(payments(spark, [("T1", "U1", "M1", ts("2026-06-01"), 5, "approved"), ("T2", "U1", "M1", ts("2026-06-02"), 5, "approved")]), str(path))
    after = {f: f.stat().st_mtime_ns for f in path.rglob("*.parquet")}
    assert before.items() <= after.items()
    assert {f.parent.name for f in after.keys() - before.keys()} == {"tx_date=2026-06-02"}


def test_a_first_merge_shuffles_payments_once(spark, tmp_path):
    rows = [(f"T{i}", "U1", "M1", ts("2026-06-01"), 5, "approved") for i in range(20)] * 2
    new = payment_store.new_payments(payments(spark, rows), str(tmp_path / "none"))
    plan = new._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan and plan.count("rangepartitioning") == 1
    assert new.count() == 20


@pytest.mark.parametrize("hot", [{}, {"U1": 2}], ids=["by user", "hot user"])
def test_profiles_of_two_days_equal_those_of_each_day(spark, monkeypatch, hot):
    days = [ts(f"2026-{m:02d}-{d:02d}") for m in (3, 4, 6) for d in (1, 2, 30 if m > 3 else 31)]
    rows = [(f"T{i}", f"U{i % 4}", f"M{i % 3}", days[i % 9 - i % 2], i, "approved" if i % 5 else "declined") for i in range(90)]
    raw = tables(spark, [(f"U{i}", "A", "mass") for i in range(4)], [(f"M{i}", "food", "AB"[i % 2]) for i in range(3)], rows)
    monkeypatch.setattr(enrich, "hot_ids", lambda *_: [hot, {}])
    dates = [dt.date(2026, 6, 30), dt.date(2026, 6, 2)]
    both = nightly.profiles_as_of(raw, raw.payments, dates)
    for day in dates:
        activity = review.activity(raw, day).where(F.col("tx_date") <= day)
        for kind, alone in (("merchant", profiles.merchant_profile(activity)), ("user", profiles.user_profile(activity))):
            assert _rows(both.where(F.col(f"{kind}.as_of") == day).select(f"{kind}.*").drop("as_of")) == _rows(alone)


def test_scoring_opens_only_the_dates_of_the_lookback(spark, tmp_path, capsys):
    path = str(tmp_path / "payments")
    merge_payments(payments(spark, [("T1", "U1", "M1", ts("2026-01-01"), 5, "approved"), ("T2", "U1", "M1", ts("2026-06-30"), 5, "approved")]), path)
    recent = enrich.lookback_filter(stored_payments(spark, path), dt.date(2026, 6, 30))
    recent.explain("formatted")
    plan = capsys.readouterr().out
    filters = next(line for line in plan.splitlines() if "PartitionFilters" in line)
    assert "tx_date" in filters and "2026-04-01" in filters
    assert {os.path.basename(os.path.dirname(f)) for f in recent.inputFiles()} >= {"tx_date=2026-06-30"}
    assert recent.count() == 1


def test_first_day_and_empty_deliveries(spark, tmp_path):
    people, shops = [("U1", "A", "mass")], [("M1", "food", "A")]
    one_day = tables(spark, people, shops, [("T1", "U1", "M1", ts("2026-06-30"), 5, "approved")])
    got = nightly.nightly_review_update(one_day, TableStore(str(tmp_path / "one")))
    assert {(r["object_id"], r["change"], r["previous_rank"]) for r in got.collect()} == {("M1", "new", None), ("U1", "new", None)}
    nothing = nightly.nightly_review_update(tables(spark, people, shops, []), TableStore(str(tmp_path / "none")))
    assert nothing.count() == 0


def test_changes_name_every_kind_of_move(spark):
    columns = "object_type string, object_id string, queue_rank long, risk_score double, risk_level string, risk_reasons string"
    today = [("user", "up", 1, 70.0, "high", ""), ("user", "down", 2, 10.0, "low", ""), ("user", "in", 3, 5.0, "low", ""), ("user", "stay", 4, 1.0, "low", "")]
    before = [("user", "up", 2, 50.0, "medium", ""), ("user", "down", 1, 60.0, "medium", ""), ("user", "out", 3, 5.0, "low", ""), ("user", "stay", 4, 2.0, "low", "")]
    got = nightly.queue_changes(spark.createDataFrame(today, columns), spark.createDataFrame(before, columns))
    assert {r["object_id"]: r["change"] for r in got.select("object_id", F.col("change")).collect()} == {
        "up": "raised", "down": "lowered", "in": "new", "out": "gone", "stay": "same"
    }

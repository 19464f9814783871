"""Planted anomalies: exact counts, shares within bounds, independent of partitioning."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from peerscore.operators import enrich, inject
from peerscore.sources.tables import RawTables

SF = "sf0.01"


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return RawTables.load(spark, f"{data_root}/{SF}")


def _within(count: int, n: int, p: float, sds: float = 5.0) -> bool:
    return abs(count - n * p) <= sds * math.sqrt(n * p * (1 - p)) + 1e-9


def _repartitioned(t: RawTables, n: int) -> RawTables:
    return RawTables(t.users.repartition(n), t.merchants.repartition(n), t.payments.repartition(n), t.injected_cases)


def test_sample_cases_is_distinct_and_independent_of_partitioning(tables):
    a = sorted(map(tuple, inject.sample_cases(tables.users, tables.merchants).collect()))
    t2 = _repartitioned(tables, 7)
    b = sorted(map(tuple, inject.sample_cases(t2.users, t2.merchants).collect()))
    assert a == b
    assert len(a) == 18 and len({r[1] for r in a}) == 18
    assert inject.sample_cases(tables.users, tables.merchants, seed=7).collect() != a


def test_merchant_spike_counts_shares_and_window(tables):
    anchor = enrich.anchor_value(tables.payments)
    cases = inject.sample_cases(tables.users, tables.merchants)
    out = inject.inject_merchant_spike(tables.payments, cases, tables.users, tables.merchants, anchor)
    new = out.join(tables.payments.select("tx_id"), "tx_id", "left_anti")
    n = new.count()
    assert n == 6 * 260
    assert out.count() == tables.payments.count() + n
    s = new.agg(
        F.sum((F.hour("tx_timestamp") <= 5).cast("int")).alias("night"),
        F.sum((F.col("status") == "declined").cast("int")).alias("declined"),
        F.sum((F.col("channel") == "online").cast("int")).alias("online"),
        F.min(F.to_date("tx_timestamp")).alias("first"),
        F.max(F.to_date("tx_timestamp")).alias("last"),
        F.sum((F.hour("tx_timestamp") == 6).cast("int")).alias("six"),
        F.sum((F.hour("tx_timestamp") == 23).cast("int")).alias("eleven_pm"),
    ).first()
    assert _within(s.night, n, 0.42) and _within(s.declined, n, 0.04) and _within(s.online, n, 0.6)
    assert (anchor - s.first).days <= 20 and s.last <= anchor
    assert s.six == 0 and s.eleven_pm == 0
    assert new.select("tx_id").distinct().count() == n


def test_user_burst_spans_four_days_and_is_reproducible(tables):
    anchor = enrich.anchor_value(tables.payments)
    cases = inject.sample_cases(tables.users, tables.merchants)
    out = inject.inject_user_burst(tables.payments, cases, tables.merchants, anchor)
    new = out.join(tables.payments.select("tx_id"), "tx_id", "left_anti")
    assert new.count() == 12 * 85
    spans = new.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.datediff(F.max(F.to_date("tx_timestamp")), F.min(F.to_date("tx_timestamp"))).alias("span"),
        F.min(F.to_date("tx_timestamp")).alias("first"),
    ).collect()
    assert all(r.n == 85 and r.span <= 3 and 5 - 3 <= (anchor - r.first).days <= 27 for r in spans)
    t2 = _repartitioned(tables, 5)
    again = inject.inject_user_burst(t2.payments, cases, t2.merchants, anchor)
    assert out.exceptAll(again).count() == 0 and again.exceptAll(out).count() == 0


def test_weighted_assignment_follows_size_weights(tables):
    out = inject.weighted_assignment(tables.payments, tables.users, tables.merchants)
    n = tables.payments.count()
    assert out.count() == n and out.select("row_no").distinct().count() == n
    assert out.agg(F.min("row_no"), F.max("row_no")).first() == (1, n)
    weights = {"small": 1, "medium": 2, "large": 4}
    sizes = {r.merchant_size: r.n for r in tables.merchants.groupBy("merchant_size").agg(F.count("*").alias("n")).collect()}
    total = sum(weights[s] * c for s, c in sizes.items())
    got = {
        r.merchant_size: r.n
        for r in out.join(tables.merchants, out.assigned_merchant_id == tables.merchants.merchant_id)
        .groupBy("merchant_size").agg(F.count("*").alias("n")).collect()
    }
    for size, count in sizes.items():
        assert _within(got.get(size, 0), n, weights[size] * count / total)
    per_user = out.groupBy("assigned_user_id").count().agg(F.max("count"), F.min("count")).first()
    users = tables.users.count()
    assert _within(per_user[0], n, 1 / users) and _within(per_user[1], n, 1 / users)


def test_chronological_ids_are_gapless_and_in_time_order(tables):
    out = inject.chronological_ids(tables.payments)
    rows = out.select("tx_id", "tx_timestamp", "original_tx_id").collect()
    n = len(rows)
    assert n == tables.payments.count()
    by_pos = sorted(rows, key=lambda r: int(r.tx_id[1:]))
    assert [int(r.tx_id[1:]) for r in by_pos] == list(range(1, n + 1))
    assert all(len(r.tx_id) >= 8 for r in rows)
    stamps = [r.tx_timestamp for r in by_pos]
    known = [s for s in stamps if s is not None]
    assert known == sorted(known) and all(s is None for s in stamps[len(known):])

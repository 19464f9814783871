"""Turnover change points against a plain loop."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics
from collections import defaultdict

import pytest

from peerscore.operators.change_points import turnover_change_points
from peerscore.operators.enrich import anchor_value
from peerscore.sources.tables import RawTables
from tests.builders import payments, ts


def looped(rows, anchor: dt.date) -> dict:
    """{(merchant, date): (direction, mean turnover before)} from (merchant, timestamp, amount, status) rows."""
    start, daily = anchor - dt.timedelta(days=90), defaultdict(lambda: [0.0] * 91)
    for merchant, when, amount, status in rows:
        if when and when.date() >= start:
            daily[merchant][(when.date() - start).days] += float(amount or 0) if status == "approved" else 0.0
    found = {}
    for merchant, days in daily.items():
        level, up, down = [], 0.0, 0.0
        for k, turnover in enumerate(days):
            if len(level) >= 28:
                xs = [math.log1p(t) for t in level]
                z = (math.log1p(turnover) - statistics.fmean(xs)) / statistics.pstdev(xs) if len(set(xs)) > 1 else 0.0
                up, down = max(0.0, up + z - 0.5), max(0.0, down - z - 0.5)
                if max(up, down) > 8:
                    found[merchant, start + dt.timedelta(days=k)] = ("up" if up > 8 else "down", statistics.fmean(level))
                    level, up, down = [], 0.0, 0.0
            level.append(turnover)
    return found


def check(frame, rows, anchor):
    got = {tuple(r)[:2]: tuple(r)[2:] for r in turnover_change_points(frame, anchor).collect()}
    want = looped(rows, anchor)
    assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in want.items()}
    assert all(math.isclose(got[k][1], want[k][1], rel_tol=1e-9, abs_tol=1e-9) for k in want)
    return want


@pytest.mark.parametrize("delivery", ["sf0.001", "sf0.01"])
def test_deliveries_equal_a_loop(spark, data_root, delivery):
    frame = RawTables.load(spark, f"{data_root}/{delivery}").payments
    rows = [tuple(r) for r in frame.select("merchant_id", "tx_timestamp", "amount", "status").collect()]
    check(frame, rows, anchor_value(frame))


def test_planted_levels_are_found(spark):
    # Made-up merchants: one rises and falls, one is constant, one only has declined payments.
    rng, rows = random.Random(2), []
    for k in range(91):
        day = str(dt.date(2026, 4, 1) + dt.timedelta(days=k))
        rows.append(("rises", ts(day), 100 + rng.randrange(20) + 900 * (35 <= k < 70), "approved"))
        rows.append(("constant", ts(day), 50, "approved"))
        rows.append(("declined", ts(day), 50 + k, "declined"))
    rows.append(("rises", None, 9_999, "approved"))
    frame = payments(spark, [(f"T{i}", "U1", *row) for i, row in enumerate(rows)])
    want = check(frame, rows, dt.date(2026, 6, 30))
    assert [(m, str(d), v[0]) for (m, d), v in sorted(want.items())] == [("rises", "2026-05-06", "up"), ("rises", "2026-06-10", "down")]
    assert turnover_change_points(frame.limit(0), None).count() == 0

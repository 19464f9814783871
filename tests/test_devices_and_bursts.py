"""Device groups and burst alerts against brute force. All ids and times are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import functions as F

from peerscore.operators import devices, positions, trends
from peerscore.operators.evaluate import method_comparison
from peerscore.operators.scoring import MERCHANT_RULES
from peerscore.sources import schemas
from peerscore.sources.tables import TableStore
from peerscore.streaming import alerts
from tests.builders import money, payments, ts

START = dt.datetime(2026, 6, 1)


def _device_payments(rng: random.Random, n: int) -> list[tuple]:
    rows = []
    for i in range(n):
        # One device has most payments; many fall near the cuts between spans.
        device = rng.choice(["D1"] * 4 + ["D2", "D3", None])
        when = START + dt.timedelta(hours=6 * rng.randrange(12), minutes=rng.choice([-61, -60, -59, -1, 0, 0, 30, 60, 179]), microseconds=rng.randrange(2))
        user = rng.choice([None, *[f"U{k}" for k in range(40)]])
        rows.append((f"T{i}", user, "M1", when if rng.random() > 0.05 else None, money(1), "online", "approved", device, "normal"))
    return rows + rows[:10]


def _linked(rows, minutes: int):
    known = [(r[1], r[7], r[3]) for r in rows if r[1] and r[7] and r[3]]
    group, through = {}, defaultdict(set)
    for a, device, at in known:
        for b, other, then in known:
            if a != b and device == other and abs(at - then) <= dt.timedelta(minutes=minutes):
                through[a].add(device)
                both = group.get(a, {a}) | group.get(b, {b})
                group.update(dict.fromkeys(both, both))
    return {(u, min(g), len(g), len(through[u])) for u, g in group.items()}


def test_device_groups_equal_comparing_all_pairs(spark):
    scores = spark.createDataFrame([("U1", 5.0), ("U2", 9.5), ("other", 99.0)], "user_id string, risk_score double")
    for seed, n, minutes in ((1, 40, 60), (2, 90, 60), (3, 60, 1)):
        rows = _device_payments(random.Random(seed), n)
        frame = spark.createDataFrame(rows, schemas.PAYMENTS)
        got = devices.shared_device_groups(frame, scores, minutes).collect()
        assert {tuple(r)[:4] for r in got} == _linked(rows, minutes)
        assert len(got) == len({r["user_id"] for r in got})
        own = {"U1": 5.0, "U2": 9.5}
        for r in got:
            members = [own[x["user_id"]] for x in got if x["group_id"] == r["group_id"] and x["user_id"] in own]
            assert (r["risk_score"], r["group_max_risk_score"]) == (own.get(r["user_id"]), max(members, default=None))


def test_device_links_do_not_depend_on_the_session_time_zone(spark):
    # Across the hour that many zones skip in spring.
    rows = [(f"T{i}", f"U{i}", "M1", ts("2026-03-29", clock), money(1), "online", "approved", "D1", "normal") for i, clock in enumerate(["01:50:00", "02:20:00", "03:30:00"])]
    frame, zone = spark.createDataFrame(rows, schemas.PAYMENTS), spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        assert {tuple(r)[1:] for r in devices.device_links(frame).collect()} == {("U0", "U1")}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_alerts_do_not_depend_on_order_batches_or_redelivery(spark, tmp_path):
    rng = random.Random(4)
    rows = [(f"T{i}", rng.choice(["U1", "U1", "U2", None]), "M1", ts(f"2026-06-0{rng.randrange(1, 4)}", f"{rng.randrange(24):02d}:{rng.randrange(60):02d}:00") if i % 11 else None, i, rng.choice(["approved", "declined", None])) for i in range(90)]
    by_day = defaultdict(list)
    for _, user, _, when, amount, status in rows:
        if user and when:
            by_day[user, when.date()].append((when, amount if status == "approved" else 0))
    want = {(*k, len(v), sorted(v)[7][0], float(sum(a for _, a in v))) for k, v in by_day.items() if len(v) >= 8}
    assert want

    for name, order in (("forward", rows), ("shuffled", rng.sample(rows, len(rows)))):
        landing, store = tmp_path / name, TableStore(str(tmp_path / f"{name}-store"))
        source, checkpoint = f"{landing}/payments*.parquet", str(tmp_path / f"{name}-checkpoint")
        # The second delivery repeats part of the first; the stream stops and starts between them.
        for k, part in enumerate([order[:50], order[30:]]):
            payments(spark, part).coalesce(2).write.parquet(f"{landing}/payments-{k}.parquet")
            alerts.update_burst_alerts(spark, source, store, checkpoint, threshold=8, max_files_per_trigger=1)
        alerts.update_burst_alerts(spark, source, store, checkpoint, threshold=8)
        assert set(map(tuple, alerts.read_alerts(spark, store).collect())) == want


def test_months_without_payments_count_in_the_history(spark):
    rows = [("T1", "U1", "M1", ts("2026-01-31"), 30, "approved"), ("T2", "U1", "M2", ts("2026-04-01", "03:00:00"), 10, "declined"), ("T3", None, "M2", ts("2026-04-02"), 5, "approved")]
    got = {(r["object_id"], r["month"].month): tuple(r)[3:] for r in trends.monthly_activity_trend(payments(spark, rows)).collect()}
    assert sorted(got) == [("M1", m) for m in (1, 2, 3, 4)] + [("M2", 4)] + [("U1", m) for m in (1, 2, 3, 4)]
    assert got["U1", 1] == (1, 30.0, 0.0, 0.0, None, None, 0.0, 0.0)
    assert got["U1", 3] == (0, 0.0, None, None, 15.0, 0.5, 0.0, 0.0)
    assert got["U1", 4] == (1, 0.0, 1.0, 1.0, 10.0, 1 / 3, 0.0, 3.0)
    assert trends.monthly_activity_trend(payments(spark, [])).count() == 0


def test_ranking_methods_agree_when_the_queue_is_split(spark):
    rng = random.Random(6)
    metrics = [rule.metric for rule in MERCHANT_RULES.rules]
    rows = [(f"M{i:03d}", *[rng.choice([None, 0.0, 1.5, 7.0]) for _ in metrics[:-1]], 2.0, float(rng.randrange(100))) for i in range(200)]
    scores = spark.createDataFrame(rows, f"merchant_id string, {', '.join(f'{m} double' for m in metrics)}, risk_score double")
    scores = positions.position(scores, [F.col("risk_score").desc(), F.col("merchant_id")], "queue_rank")
    labels = spark.createDataFrame([("merchant", f"M{i:03d}") for i in range(0, 260, 13)] + [("user", "M001")], "object_type string, object_id string")
    whole, split = (sorted(map(tuple, method_comparison(scores, labels, "merchant", MERCHANT_RULES, n).collect())) for n in (positions.MAX_TASK_ROWS, None))
    assert whole == split and len(whole) == 2 * 16
    for method in ("rule", "anomaly"):
        recall = [r[7] for r in sorted(whole, key=lambda r: r[3]) if r[1] == method]
        assert recall == [(k + 1) / 20 for k in range(16)]

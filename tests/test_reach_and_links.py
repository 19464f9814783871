"""Quarantine, travel, reach and linked scores against brute force. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from peerscore.operators import joins, linked_risk, positions, reach, travel
from peerscore.plans import intake
from peerscore.sources import schemas
from peerscore.sources.tables import TableStore
from tests.builders import merchants, money, payments, tables, ts, users

START = dt.datetime(2026, 6, 1)


@pytest.fixture(params=[joins.BROADCAST_MAX_ROWS, -1], ids=["broadcast", "shuffled"])
def join_plan(request, monkeypatch):
    """Runs a test with small sides broadcast, and again with every join shuffled and salted."""
    monkeypatch.setattr(joins, "BROADCAST_MAX_ROWS", request.param)


def test_quarantine_names_every_faulty_column_and_keeps_each_payment_once(spark, tmp_path, join_plan):
    rows = [
        ("T1", "U1", "M1", ts("2026-06-01"), 5, "approved"),
        ("T2", None, "M9", None, None, None),
        ("T3", "u1", "M1", ts("2026-06-02"), 0, "declined"),
        ("T4", "U1 ", "M1", ts("2020-01-01"), 1, "pending"),
    ] + [(f"X{i}", "U1", "M1", ts("2026-06-03"), 5, "approved") for i in range(30)]
    store = TableStore(str(tmp_path / "store"))
    for times in (1, 2):  # a second delivery of everything changes only the copies
        delivery = tables(spark, [("U1", "A", "mass")], [("M1", "food", "A")], rows * times + rows[:2])
        got = {r["tx_id"]: tuple(r)[1:] for r in intake.payment_quarantine(delivery, store).collect()}
        assert got["T1"] == (dt.date(2026, 6, 1), times + 1, True, None)
        assert got["T2"] == (None, times + 1, False, "user_id, merchant_id, tx_timestamp, amount, status")
        assert got["T3"] == (dt.date(2026, 6, 2), times, False, "user_id, amount")
        assert got["T4"] == (dt.date(2020, 1, 1), times, False, "user_id")
        accepted, refused = store.read(spark, intake.ACCEPTED), store.read(spark, intake.QUARANTINED)
        assert sorted(r["tx_id"] for r in accepted.collect()) == sorted(k for k in got if k[0] == "X" or k == "T1")
        assert {r["tx_id"]: r["problems"] for r in refused.collect()} == {k: got[k][3] for k in ("T2", "T3", "T4")}
        assert set(schemas.PAYMENTS.names) <= set(accepted.columns) & set(refused.columns)


def test_travel_equals_comparing_all_pairs(spark, join_plan):
    city = {"M1": "A", "M2": "B", "M3": "C", "M4": None, "M5": "a"}
    for seed, minutes in ((1, 60), (2, 7)):
        rng = random.Random(seed)
        rows = []
        for i in range(150):
            when = START + dt.timedelta(minutes=rng.choice([0, 1, minutes]) + minutes * rng.randrange(40), microseconds=rng.randrange(2))
            user, shop = rng.choice(["U1", "U1", "U2", None]), rng.choice([*city, "M9"])
            channel = rng.choice(["card_present"] * 4 + ["online", None])
            rows.append((f"T{i}", user, shop, when if i % 20 else None, money(1), channel, "declined", None, "normal"))
        seen = [r for r in rows if r[1] and city.get(r[2]) and r[3] and r[5] == "card_present"]
        want = {}
        for r in seen:
            near = [(abs(r[3] - o[3]), city[o[2]]) for o in seen if o[1] == r[1] and city[o[2]] != city[r[2]]]
            near = [x for x in near if x[0] <= dt.timedelta(minutes=minutes)]
            if near:
                want[r[0]] = (r[1], r[3], city[r[2]], len({c for _, c in near}), min(near)[0].total_seconds())
        shops = merchants(spark, [(m, "food", c) for m, c in city.items()])
        got = travel.impossible_travel(spark.createDataFrame(rows + rows[:20], schemas.PAYMENTS), shops, minutes).collect()
        assert want and len(got) == len(want) and {r["tx_id"]: tuple(r)[1:] for r in got} == want


def test_travel_gives_tasks_a_bounded_number_of_visits(spark, monkeypatch):
    monkeypatch.setattr(joins, "TASK_ROWS", 10, raising=False)
    rows = [(f"T{i}", f"U{i % 9}", f"M{i % 2}", START + dt.timedelta(minutes=i), money(1), "card_present", None, None, "normal") for i in range(200)]
    shops = merchants(spark, [("M0", "food", "A"), ("M1", "food", "B")])
    found = travel.impossible_travel(spark.createDataFrame(rows, schemas.PAYMENTS), shops)
    plan = found._jdf.queryExecution().executedPlan().toString()
    # 200 visits, each shown to three slots: 60 tasks for the cities around (twice), the visits and the pairs.
    assert plan.count(", 60), REPARTITION_BY_NUM") == 4


def test_reach_history_grows_by_deliveries_without_earlier_payments(spark, tmp_path):
    rng = random.Random(3)
    people, shops = users(spark, [(f"U{i}", "A", "mass") for i in range(300)]), merchants(spark, [(f"M{i}", "food", "A") for i in range(4)])
    rows = []
    for i in range(4_000):
        day = START + dt.timedelta(days=rng.choice([0, 1, 89, 90, 91, 92, 181, 182, rng.randrange(400)]))
        shop = "M0" if i % 3 else f"M{rng.randrange(5)}"
        rows.append((f"T{i}", rng.choice([None, "other", *[f"U{k}" for k in range(300)]]), shop, day if i % 50 else None, 1, "declined"))
    rows.sort(key=lambda r: r[3] or START)
    new = START + dt.timedelta(days=300)
    old = [r for r in rows if r[3] is None or r[3] < new]
    path = str(tmp_path / "reach")
    late, first = old[::17], [r for i, r in enumerate(old) if i % 17]

    def history(since=None):
        return {tuple(r)[:2]: tuple(r)[2:] for r in reach.reach_history(reach.stored_reach(spark, path), since).collect()}

    assert history() == {}
    for part in (first, late):
        reach.add_daily_reach(payments(spark, part), people, shops, path)
    before = history()
    reach.add_daily_reach(payments(spark, [r for r in rows if r[3] and r[3] >= new]), people, shops, path)
    whole = history()
    assert {k: v for k, v in whole.items() if k[1] < new.date()} == before
    assert {k: v for k, v in whole.items() if k[1] >= new.date()} == history(new.date())

    known = [(r[2], r[3].date(), r[1]) for r in rows if r[3] and r[1] and r[1] != "other" and r[2] != "M4"]
    want = defaultdict(list)
    for as_of in {d for _, d, _ in known}:
        for shop, day, user in known:
            if 0 <= (as_of - day).days <= 90:
                want[shop, as_of].append(user)
    assert {k: v[0] for k, v in whole.items()} == {k: len(v) for k, v in want.items()}
    errors = [abs(whole[k][1] / len(set(v)) - 1) for k, v in want.items()]
    assert max(errors) <= 0.1 and sum(errors) / len(errors) <= 0.03


def test_reach_history_gives_tasks_a_bounded_number_of_daily_rows(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(joins, "TASK_ROWS", 10)
    rows = [(f"T{i}", "U1", f"M{i % 20}", START + dt.timedelta(days=i // 20), 1, "approved") for i in range(200)]
    people, shops = users(spark, [("U1", "A", "mass")]), merchants(spark, [(f"M{i}", "food", "A") for i in range(20)])
    reach.add_daily_reach(payments(spark, rows), people, shops, str(tmp_path / "reach"))
    plan = reach.reach_history(reach.stored_reach(spark, str(tmp_path / "reach")))._jdf.queryExecution().executedPlan().toString()
    # 200 merchants and dates take 20 tasks, and no later step deals them out again.
    assert plan.count(", 20), REPARTITION_BY_NUM") == plan.count("hashpartitioning(merchant_id") > 0


def test_linked_scores_solve_their_equations(spark, join_plan):
    rng = random.Random(5)
    own = {f"{kind}{i}": rng.choice([0.0, 12.5, 100.0]) for kind in "UM" for i in range(30)}
    # M0 deals with nearly everyone; the last user and merchant deal with nobody.
    links = [(f"U{i}", "M0", rng.randrange(1, 50)) for i in range(25)]
    links += [(f"U{rng.randrange(29)}", f"M{rng.randrange(29)}", rng.randrange(1, 4)) for _ in range(60)]
    names = list(own)
    weights = np.zeros((len(names), len(names)))
    for u, m, n in links:
        weights[names.index(u), names.index(m)] += n
        weights[names.index(m), names.index(u)] += n
    total, score = weights.sum(1, keepdims=True), np.array(list(own.values()))
    alone = total[:, 0] == 0
    means = np.divide(weights, total, out=np.zeros_like(weights), where=total > 0)
    exact = np.linalg.solve(np.eye(len(names)) - means / 2, np.where(alone, score, score / 2))

    activity = spark.createDataFrame(links, "user_id string, merchant_id string, tx_count long")
    scores = [spark.createDataFrame([(k, v) for k, v in own.items() if k[0] == kind], f"{key} string, risk_score double") for kind, key in (("M", "merchant_id"), ("U", "user_id"))]
    got = {r["object_id"]: r for r in linked_risk.linked_risk_scores(activity, *scores).collect()}
    assert len(got) == len(names)
    for i, name in enumerate(names):
        assert abs(got[name]["linked_score"] - exact[i]) <= 1e-9
        assert (got[name]["risk_score"], got[name]["partners"]) == (own[name], int((weights[i] > 0).sum()))
        assert got[name]["object_type"] == {"U": "user", "M": "merchant"}[name[0]]


def test_linked_scores_of_no_payments_are_the_own_scores(spark):
    activity = spark.createDataFrame([], "user_id string, merchant_id string, tx_count long")
    of_merchants = spark.createDataFrame([("M1", 7.0)], "merchant_id string, risk_score double")
    of_users = spark.createDataFrame([], "user_id string, risk_score double")
    got = linked_risk.linked_risk_scores(activity, of_merchants, of_users).collect()
    assert [tuple(r) for r in got] == [("merchant", "M1", 7.0, 0, 7.0)]


def test_linked_scores_leave_payments_in_place_between_passes(spark, monkeypatch):
    for name, value in (("PACK_ROWS", 9), ("BLOCK_PACKS", 2), ("SLICE", 7)):
        monkeypatch.setattr(linked_risk, name, value, raising=False)
    plans = []

    def recorded(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return positions.materialize(df)

    monkeypatch.setattr(linked_risk, "materialize", recorded)
    test_linked_scores_solve_their_equations(spark, None)
    passes = [p for p in plans if "InMemoryTableScan" in p]
    assert len(passes) > 5
    # Only the merchants' numbers are dealt out to the blocks; Spark adds no shuffle of the blocks themselves.
    assert not any(re.search(r"hashpartitioning\(block#\d+, \d+\), ENSURE_REQUIREMENTS", p) for p in passes)


def test_linked_scores_ignore_payments_of_entities_without_a_score(spark):
    rows = [("U1", "M1", 1), ("U1", "M1", 2), ("U1", "M9", 5), ("U9", "M1", 5), (None, "M1", 5), ("U1", None, 5)]
    activity = spark.createDataFrame(rows, "user_id string, merchant_id string, tx_count long")
    of_merchants = spark.createDataFrame([("M1", 0.0)], "merchant_id string, risk_score double")
    of_users = spark.createDataFrame([("U1", 30.0)], "user_id string, risk_score double")
    got = {r["object_id"]: r for r in linked_risk.linked_risk_scores(activity, of_merchants, of_users).collect()}
    assert {k: (r["partners"], round(r["linked_score"], 8)) for k, r in got.items()} == {"M1": (1, 10.0), "U1": (1, 20.0)}

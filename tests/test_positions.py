"""Ranks, queue positions and quantiles: both plans agree with brute force.

The inputs include a hot group holding most rows, repeated values and null
group keys, so the range-partitioned plan has to split a group over tasks.
"""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from peerscore.operators import explore, positions


def _rows(seed: int, n: int = 400):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        group = "hot" if rnd.random() < 0.7 else rnd.choice(["a", "b", None])
        value = float(rnd.randint(0, 40))  # many repeats
        out.append((f"id{i:04d}", group, value))
    return out


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("max_task_rows", [1_000_000, None])
def test_rank_desc_matches_brute_force(spark, seed, max_task_rows):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, "id string, g string, v double").repartition(5)
    got = {r.id: r.rk for r in positions.rank_desc(df, ["g"], "v", "rk", max_task_rows).collect()}
    for ident, g, v in rows:
        expected = 1 + sum(1 for _, g2, v2 in rows if g2 == g and v2 > v)
        assert got[ident] == expected


@pytest.mark.parametrize("max_task_rows", [1_000_000, None])
def test_position_is_a_gapless_global_order(spark, max_task_rows):
    rows = _rows(3)
    df = spark.createDataFrame(rows, "id string, g string, v double").repartition(7)
    order = [F.col("v").desc(), F.col("id").asc()]
    got = {r.id: r.pos for r in positions.position(df, order, "pos", max_task_rows).collect()}
    expected = {ident: i + 1 for i, (ident, _, _) in enumerate(sorted(rows, key=lambda r: (-r[2], r[0])))}
    assert got == expected


def test_positions_over_many_tasks_shuffle_the_rows_once(spark):
    df = spark.createDataFrame(_rows(4), "id string, g string, v double")
    numbered = positions.position(df, [F.col("v"), F.col("id")], "pos", None)
    # The sorted rows are stored by now: reading them with their positions moves none again.
    assert "hashpartitioning" not in numbered._jdf.queryExecution().executedPlan().toString()


def test_count_before_with_weights_per_group(spark):
    rows = [("x", 1, 5), ("x", 2, 1), ("x", 3, 2), (None, 1, 4), (None, 2, 1)]
    df = spark.createDataFrame(rows, "g string, k int, w long")
    for limit in (1_000_000, None):
        got = {
            (r.g, r.k): r.before
            for r in positions.count_before(df, ["g"], [F.col("k")], "before", F.col("w"), limit).collect()
        }
        assert got == {("x", 1): 0, ("x", 2): 5, ("x", 3): 6, (None, 1): 0, (None, 2): 4}


@pytest.mark.parametrize("max_task_rows", [1_000_000, None])
@pytest.mark.parametrize("q", [0.0, 0.5, 0.99, 1.0])
def test_exact_quantile_matches_linear_interpolation(spark, q, max_task_rows):
    rnd = random.Random(7)
    values = [round(rnd.lognormvariate(3, 1), 2) for _ in range(997)] + [5.0] * 50
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(6)
    row = explore.exact_quantile(explore.value_counts(df, "x"), "x", q, "p", max_task_rows).first()
    assert row.approved_amounts == len(values)
    assert row.p == pytest.approx(float(np.quantile(np.array(values), q)), rel=1e-12)


def test_both_plans_give_the_same_queues(spark, data_root, tmp_path):
    from peerscore.plans.run import ReviewRun
    from peerscore.sources.tables import TableStore

    data = f"{data_root}/sf0.001"
    windowed = ReviewRun(spark, data, store=TableStore(str(tmp_path / "a")))
    spread = ReviewRun(spark, data, store=TableStore(str(tmp_path / "b")), max_task_rows=None)
    for name in ("merchant_scores", "user_scores"):
        a, b = getattr(windowed, name), getattr(spread, name)
        assert a.count() == b.count() > 0
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_p99_lies_between_neighbouring_exact_quantiles(spark, data_root, folder):
    import os

    from peerscore.sources.tables import RawTables

    if not os.path.isdir(f"{data_root}/{folder}"):
        pytest.skip("folder not present")
    payments = RawTables.load(spark, f"{data_root}/{folder}").payments
    approx = explore.amount_quantile_approx(payments).first()
    amounts = explore.value_counts(explore.approved_amounts(payments), "amount")
    low = explore.exact_quantile(amounts, "amount", 0.989, "p").first()
    high = explore.exact_quantile(amounts, "amount", 0.991, "p").first()
    assert approx.approved_amounts == low.approved_amounts
    assert low.p <= approx.amount_p99_approx <= high.p


def test_distributed_rank_with_salted_join_back(spark, monkeypatch):
    from peerscore.operators import joins

    monkeypatch.setattr(joins, "BROADCAST_MAX_ROWS", 0)
    rows = [(f"id{i:04d}", "hot" if i % 3 else None, 0.0 if i % 2 else float(i % 11)) for i in range(600)]
    df = spark.createDataFrame(rows, "id string, g string, v double").repartition(4)
    got = {r.id: r.rk for r in positions.rank_desc(df, ["g"], "v", "rk", None).collect()}
    for ident, g, v in rows:
        assert got[ident] == 1 + sum(1 for _, g2, v2 in rows if g2 == g and v2 > v)

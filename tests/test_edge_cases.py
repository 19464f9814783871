"""Edge cases of the review semantics on small hand-built tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from peerscore.operators import enrich, evaluate, explore, peers, profiles, scoring
from peerscore.plans import review
from peerscore.plans.run import ReviewRun
from peerscore.sources.tables import TableStore
from tests import builders as B

ANCHOR_DAY = "2026-06-30"


def _run(spark, tmp_path, t):
    return ReviewRun(spark, "", store=TableStore(str(tmp_path / "store")), tables=t)


def test_lookback_keeps_day_90_and_drops_day_91(spark):
    t = B.tables(
        spark,
        [("U1", "A", "mass")],
        [("M1", "food", "A")],
        [
            ("T1", "U1", "M1", B.ts(ANCHOR_DAY), 10, "approved"),
            ("T2", "U1", "M1", B.ts("2026-04-01", "00:00:00"), 10, "approved"),  # 90 days before
            ("T3", "U1", "M1", B.ts("2026-03-31", "23:59:59"), 10, "approved"),  # 91 days before
            ("T4", "U1", "M1", None, 10, "approved"),
        ],
    )
    anchor = enrich.anchor_value(t.payments)
    assert anchor == dt.date(2026, 6, 30)
    kept = {r.tx_id for r in enrich.lookback_filter(t.payments, anchor).collect()}
    assert kept == {"T1", "T2"}
    row = enrich.anchor_date(t.payments).first()
    assert row.window_start == dt.date(2026, 4, 1)


def test_anchor_comes_from_rows_that_the_joins_drop(spark):
    t = B.tables(
        spark,
        [("U1", "A", "mass")],
        [("M1", "food", "A")],
        [
            ("T1", "U1", "M1", B.ts("2026-06-01"), 10, "approved"),
            ("T2", "U9", "M1", B.ts(ANCHOR_DAY), 10, "approved"),  # unknown user
        ],
    )
    anchor = enrich.anchor_value(t.payments)
    assert anchor == dt.date(2026, 6, 30)
    rows = enrich.enriched_transactions(t.payments, t.users, t.merchants, anchor).collect()
    assert [r.tx_id for r in rows] == ["T1"]


def test_night_boundaries(spark):
    clocks = ["00:00:00", "05:59:59", "06:00:00", "23:59:59"]
    p = B.payments(spark, [(f"T{i}", "U1", "M1", B.ts(ANCHOR_DAY, c), 1, "approved") for i, c in enumerate(clocks)])
    flags = {r.tx_id: (r.tx_hour, r.is_night) for r in enrich.night_flag(p).collect()}
    assert flags == {"T0": (0, 1), "T1": (5, 1), "T2": (6, 0), "T3": (23, 0)}
    nulls = B.payments(spark, [("TN", "U1", "M1", None, 1, "approved")])
    assert enrich.night_flag(nulls).first().asDict() == {
        "tx_id": "TN", "tx_timestamp": None, "tx_hour": None, "is_night": 0
    }


def test_out_of_home_compares_exact_text_and_null_gives_zero(spark):
    t = B.tables(
        spark,
        [("U1", "Velmora", "mass"), ("U2", "Velmora ", "mass"), ("U3", None, "mass"), ("U4", "velmora", "mass")],
        [("M1", "food", "Velmora")],
        [(f"T{i}", u, "M1", B.ts(ANCHOR_DAY), 1, "approved") for i, u in enumerate(["U1", "U2", "U3", "U4"])],
    )
    got = {r.tx_id: r.is_out_of_home_city for r in enrich.out_of_home_flag(t.payments, t.users, t.merchants).collect()}
    assert got == {"T0": 0, "T1": 1, "T2": 0, "T3": 1}


def test_profile_counts_pending_and_keeps_money_to_approved(spark):
    t = B.tables(
        spark,
        [("U1", "A", "mass"), ("U2", "B", "mass")],
        [("M1", "food", "A"), ("M2", "food", "A")],
        [
            ("T1", "U1", "M1", B.ts(ANCHOR_DAY, "01:00:00"), 10, "approved"),
            ("T2", "U2", "M1", B.ts(ANCHOR_DAY), 20, "declined"),
            ("T3", "U1", "M1", B.ts(ANCHOR_DAY), 30, "pending"),
            ("T4", "U1", "M1", B.ts(ANCHOR_DAY), None, "approved"),
            ("T5", "U1", "M2", B.ts(ANCHOR_DAY), 5, "declined"),
        ],
    )
    anchor = enrich.anchor_value(t.payments)
    mp = {r.merchant_id: r for r in review.merchant_profile(t, anchor).collect()}
    m1 = mp["M1"]
    assert (m1.tx_count, float(m1.turnover), m1.avg_ticket, m1.unique_users) == (4, 10.0, 10.0, 2)
    assert (m1.night_tx_share, m1.declined_share, m1.out_of_home_city_share) == (0.25, 0.25, 0.25)
    m2 = mp["M2"]
    assert (float(m2.turnover), m2.avg_ticket) == (0.0, None)


def _merchant_profile(spark, rows):
    """rows: (merchant_id, category, city, turnover, tx_count, avg_ticket)."""
    from pyspark.sql import types as T

    schema = T.StructType(
        [
            T.StructField("merchant_id", T.StringType()),
            T.StructField("category", T.StringType()),
            T.StructField("city", T.StringType()),
            T.StructField("turnover", T.DecimalType(38, 2)),
            T.StructField("tx_count", T.LongType()),
            T.StructField("avg_ticket", T.DoubleType()),
        ]
    )
    return spark.createDataFrame([(m, c, ci, B.money(tu), n, tk) for m, c, ci, tu, n, tk in rows], schema)


def test_leave_one_out_ticket_keeps_null_members_in_the_divisor(spark):
    prof = _merchant_profile(
        spark,
        [
            ("M1", "food", "A", 100, 10, 10.0),
            ("M2", "food", "A", 100, 10, 20.0),
            ("M3", "food", "A", 100, 10, 30.0),
            ("M4", "food", "A", 0, 10, None),
        ],
    )
    out = {r.merchant_id: r for r in peers.merchant_peer_fallback(peers.merchant_peer_means(prof)).collect()}
    assert out["M1"].peer_group_level == peers.NARROW_LEVEL
    assert out["M1"].peer_group_size == 3
    assert out["M1"].peer_avg_ticket == pytest.approx(50 / 3)
    assert out["M4"].peer_avg_ticket is None and out["M4"].avg_ticket_peer_ratio == 0.0


def test_fallback_at_three_members_and_lone_merchant(spark):
    prof = _merchant_profile(
        spark,
        [
            ("M1", "food", "A", 300, 30, 10.0),
            ("M2", "food", "A", 100, 10, 10.0),
            ("M3", "food", "A", 100, 10, 10.0),
            ("M4", "food", "B", 100, 10, 10.0),
            ("M5", "toys", None, 50, 5, 10.0),
        ],
    )
    out = {r.merchant_id: r for r in peers.merchant_peer_fallback(peers.merchant_peer_means(prof)).collect()}
    assert out["M1"].peer_group_level == peers.BROAD_LEVEL
    assert out["M1"].peer_group_size == 3
    assert out["M1"].peer_avg_turnover == pytest.approx(100.0)
    assert out["M1"].turnover_peer_ratio == pytest.approx(3.0)
    lone = out["M5"]
    assert lone.peer_group_size == 0 and lone.peer_avg_turnover is None
    assert (lone.turnover_peer_ratio, lone.tx_count_peer_ratio, lone.avg_ticket_peer_ratio) == (0.0, 0.0, 0.0)


@pytest.mark.parametrize("max_task_rows", [1_000_000, None])
def test_rank_ties_share_and_skip(spark, max_task_rows):
    prof = _merchant_profile(
        spark,
        [("M1", "food", "A", 100, 1, 1.0), ("M2", "food", "A", 100, 1, 1.0), ("M3", "food", "A", 50, 1, 1.0),
         ("M4", None, None, 70, 1, 1.0), ("M5", None, None, 80, 1, 1.0)],
    )
    out = {r.merchant_id: r for r in peers.merchant_peer_ranks(prof, max_task_rows).collect()}
    assert [out[m].turnover_rank_in_category_city for m in ["M1", "M2", "M3"]] == [1, 1, 3]
    assert [out[m].turnover_rank_in_category for m in ["M4", "M5"]] == [2, 1]


def test_user_ticket_mean_skips_nulls_and_lone_user_ratio_is_one(spark, tmp_path):
    t = B.tables(
        spark,
        [("U1", "A", "mass"), ("U2", "A", "mass"), ("U3", "A", "mass"), ("U4", "A", "mass"), ("U5", "Z", "vip")],
        [("M1", "food", "A")],
        [
            ("T1", "U1", "M1", B.ts(ANCHOR_DAY), 10, "approved"),
            ("T2", "U2", "M1", B.ts(ANCHOR_DAY), 20, "approved"),
            ("T3", "U3", "M1", B.ts(ANCHOR_DAY), 30, "approved"),
            ("T4", "U4", "M1", B.ts(ANCHOR_DAY), 40, "declined"),
            ("T5", "U5", "M1", B.ts(ANCHOR_DAY), 40, "approved"),
        ],
    )
    run = _run(spark, tmp_path, t)
    out = {r.user_id: r for r in peers.user_peer_means(run.user_profile).collect()}
    assert {u: out[u].peer_avg_ticket for u in ["U1", "U4"]} == {"U1": 20.0, "U4": 20.0}
    lone = out["U5"]
    assert (lone.total_amount_peer_ratio, lone.tx_count_peer_ratio, lone.avg_ticket_peer_ratio) == (1.0, 1.0, 1.0)


def test_daily_peaks_come_from_their_own_days(spark):
    t = B.tables(
        spark,
        [("U1", "A", "mass")],
        [("M1", "food", "A")],
        [
            ("T1", "U1", "M1", B.ts("2026-06-29"), 500, "approved"),
            ("T2", "U1", "M1", B.ts(ANCHOR_DAY), 1, "approved"),
            ("T3", "U1", "M1", B.ts(ANCHOR_DAY), 1, "approved"),
            ("T4", "U1", "M1", B.ts(ANCHOR_DAY), 1, "declined"),
        ],
    )
    act = review.activity(t, enrich.anchor_value(t.payments))
    peak = profiles.user_daily_peaks(profiles.user_daily_activity(act)).first()
    assert (peak.max_daily_tx_count, float(peak.max_daily_amount), peak.active_days) == (3, 500.0, 2)


def _metrics(spark, rule_set, values: dict):
    cols = [r.metric for r in rule_set.rules]
    row = tuple([values.get("id", "X")] + [values.get(c) for c in cols])
    from pyspark.sql import types as T

    schema = T.StructType(
        [T.StructField(rule_set.entity_key, T.StringType())] + [T.StructField(c, T.DoubleType()) for c in cols]
    )
    return spark.createDataFrame([row], schema)


def test_merchant_worked_examples(spark):
    rules = scoring.MERCHANT_RULES
    cases = [
        ({"turnover_peer_ratio": 9.2741, "avg_ticket_peer_ratio": 2.3111, "tx_count_peer_ratio": 4.0642,
          "night_tx_share": 0.312, "declined_share": 0.0501}, 84.8, "high", [1, 1, 1, 1, 0]),
        ({"turnover_peer_ratio": 4.2253, "avg_ticket_peer_ratio": 2.167, "tx_count_peer_ratio": 1.904,
          "night_tx_share": 0.3406, "declined_share": 0.0245}, 69.1, "high", [1, 1, 0, 1, 0]),
        ({"turnover_peer_ratio": 0.2481, "avg_ticket_peer_ratio": 0.703, "tx_count_peer_ratio": 0.4412,
          "night_tx_share": 0.05, "declined_share": 0.0125}, 3.1, "low", [0, 0, 0, 0, 0]),
    ]
    for values, score, level, flags in cases:
        row = scoring.score(_metrics(spark, rules, values), rules).first()
        assert (row.risk_score, row.risk_level) == (score, level)
        assert [row[r.flag] for r in rules.rules] == flags
    assert row.risk_reasons == scoring.NO_SIGNAL


def test_user_worked_examples_and_missing_metric(spark):
    rules = scoring.USER_RULES
    row = scoring.score(_metrics(spark, rules, {
        "total_amount_peer_ratio": 5.0827, "tx_count_peer_ratio": 3.8382, "max_daily_tx_count": 27.0,
        "night_tx_share": 0.313, "distinct_merchants": 69.0, "declined_share": 0.0957}), rules).first()
    assert (row.risk_score, row.risk_level) == (82.4, "high")
    assert [row[r.flag] for r in rules.rules] == [1, 1, 1, 1, 1, 0]
    row = scoring.score(_metrics(spark, rules, {
        "total_amount_peer_ratio": 2.8195, "tx_count_peer_ratio": 3.3709, "max_daily_tx_count": 25.0,
        "night_tx_share": 0.3663, "distinct_merchants": 62.0, "declined_share": 0.1188}), rules).first()
    assert (row.risk_score, row.risk_level) == (68.0, "medium")
    assert [row[r.flag] for r in rules.rules] == [0, 1, 1, 1, 1, 1]
    empty = scoring.score(_metrics(spark, rules, {}), rules).first()
    assert (empty.risk_score, empty.risk_reasons) == (0.0, scoring.NO_SIGNAL)
    assert all(empty[r.flag] == 0 for r in rules.rules)


@pytest.mark.parametrize(
    "score,merchant,user",
    [(39.9, "low", "low"), (40.0, "medium", "medium"), (65.0, "high", "medium"), (70.0, "high", "high")],
)
def test_level_cutoffs(spark, score, merchant, user):
    df = spark.range(1).select(F.lit(score).alias("s"))
    got = df.select(
        scoring.risk_level(F.col("s"), scoring.MERCHANT_RULES).alias("m"),
        scoring.risk_level(F.col("s"), scoring.USER_RULES).alias("u"),
    ).first()
    assert (got.m, got.u) == (merchant, user)


def test_recall_counts_repeated_and_unscored_labels(spark):
    from pyspark.sql import types as T

    head = spark.createDataFrame(
        [("M1", 1), ("M2", 2), ("M3", 6)],
        T.StructType([T.StructField("merchant_id", T.StringType()), T.StructField("queue_rank", T.LongType())]),
    )
    labels = evaluate.label_ids(B.cases(spark, [
        ("merchant", "M1", "merchant_spike"), ("merchant", "M1", "merchant_spike"),
        ("merchant", "M3", "merchant_spike"), ("merchant", "M9", "merchant_spike"),
    ]))
    rows = {r.top_n: r for r in evaluate.recall_at_n(head, labels, "merchant", "merchant_id").collect()}
    assert rows[5].injected_cases_total == 3
    assert (rows[5].injected_cases_found, rows[5].recall_at_n, rows[5].found_object_ids) == (1, 0.3333, "M1")
    assert (rows[10].injected_cases_found, rows[10].found_object_ids) == (2, "M1, M3")
    none = evaluate.recall_at_n(head, labels, "user", "merchant_id").collect()
    assert len(none) == 3 and all(r.recall_at_n is None and r.found_object_ids == "" for r in none)


def test_duplicates_treat_nulls_as_equal(spark):
    p = B.payments(spark, [("T1", None, "M1", None, None, "approved")] * 3 + [("T2", "U1", "M1", None, 1, "x")])
    row = explore.duplicate_rows({"payments": p}).first()
    assert (row.rows, row.distinct_rows, row.duplicate_rows) == (4, 2, 2)
    by_key = explore.duplicate_rows({"payments": p}, {"payments": ["tx_id"]}).first()
    assert by_key.duplicate_rows == 2
    missing = {r.column: r.missing for r in explore.missing_values({"payments": p}).collect()}
    assert (missing["user_id"], missing["tx_timestamp"], missing["amount"]) == (3, 4, 3)


def test_histogram_puts_the_maximum_in_the_last_bin_and_keeps_empty_bins(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (10.0,), (10.0,)], "v double")
    bins = {r.bin: r for r in explore.equal_width_histogram(df, "v", 5, "n").collect()}
    assert [bins[i].n for i in range(1, 6)] == [2, 0, 0, 0, 2]
    assert (bins[1].bin_start, bins[5].bin_end) == (0.0, 10.0)
    const = explore.equal_width_histogram(spark.createDataFrame([(3.0,)], "v double"), "v", 2, "n").collect()
    assert sorted((r.bin, r.bin_start, r.bin_end, r.n) for r in const) == [(1, 2.5, 3.0, 0), (2, 3.0, 3.5, 1)]

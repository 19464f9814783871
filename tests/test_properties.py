"""Properties checked on generated inputs: brute-force peer means, score bounds,
histogram totals and independence from the session time zone."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from peerscore.operators import enrich, explore, peers, scoring
from tests import builders as B

# Each example runs Spark jobs, so examples are few and failures are not shrunk.
SETTINGS = settings(
    max_examples=12,
    deadline=None,
    suppress_health_check=list(HealthCheck),
    phases=[Phase.explicit, Phase.reuse, Phase.generate],
)

PROFILE = T.StructType(
    [
        T.StructField("merchant_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("turnover", T.DecimalType(38, 2)),
        T.StructField("tx_count", T.LongType()),
        T.StructField("avg_ticket", T.DoubleType()),
    ]
)

profile_rows = st.lists(
    st.tuples(
        st.sampled_from(["food", "toys", None]),
        st.sampled_from(["A", "B", None]),
        st.integers(min_value=0, max_value=10_000),
        st.integers(min_value=1, max_value=500),
        st.one_of(st.none(), st.floats(min_value=1, max_value=1000, allow_nan=False)),
    ),
    min_size=1,
    max_size=25,
)


@SETTINGS
@given(rows=profile_rows)
def test_leave_one_out_means_equal_brute_force(spark, rows):
    data = [(f"M{i}", c, ci, B.money(t), n, tk) for i, (c, ci, t, n, tk) in enumerate(rows)]
    out = {r.merchant_id: r for r in peers.merchant_peer_means(spark.createDataFrame(data, PROFILE)).collect()}
    for mid, cat, city, turnover, n, ticket in data:
        narrow = [d for d in data if d[1] == cat and d[2] == city and d[0] != mid]
        got = out[mid]
        assert got.category_city_group_size == len(narrow) + 1
        if not narrow:
            assert got.category_city_peer_avg_turnover is None
            continue
        assert got.category_city_peer_avg_turnover == pytest.approx(float(sum(d[3] for d in narrow)) / len(narrow))
        assert got.category_city_peer_avg_tx_count == pytest.approx(sum(d[4] for d in narrow) / len(narrow))
        if ticket is None:
            assert got.category_city_peer_avg_ticket is None
        else:
            # The group sum skips null tickets, the divisor counts every other member.
            expected = sum(d[5] for d in narrow if d[5] is not None) / len(narrow)
            assert got.category_city_peer_avg_ticket == pytest.approx(expected, abs=1e-9)


metric = st.one_of(st.none(), st.floats(min_value=-5, max_value=1e6, allow_nan=False))


@SETTINGS
@given(values=st.lists(st.tuples(metric, metric, metric, metric, metric, metric), min_size=1, max_size=10))
def test_scores_stay_within_bounds(spark, values):
    for rules in (scoring.MERCHANT_RULES, scoring.USER_RULES):
        cols = [r.metric for r in rules.rules]
        schema = T.StructType(
            [T.StructField(rules.entity_key, T.StringType())] + [T.StructField(c, T.DoubleType()) for c in cols]
        )
        rows = [(f"E{i}", *v[: len(cols)]) for i, v in enumerate(values)]
        scored = scoring.score(spark.createDataFrame(rows, schema), rules)
        for r in scored.collect():
            assert 0.0 <= r.risk_score <= 100.0
            assert r.risk_score == round(r.risk_score, 1)
            assert r.risk_level in ("low", "medium", "high")
            raised = [rule.reason for rule in rules.rules if r[rule.flag] == 1]
            assert r.risk_reasons == ("; ".join(raised) if raised else scoring.NO_SIGNAL)


@SETTINGS
@given(
    values=st.lists(st.floats(min_value=-1e4, max_value=1e4, allow_nan=False), min_size=1, max_size=60),
    bins=st.integers(min_value=1, max_value=12),
)
def test_histogram_counts_every_value_once_inside_its_bin(spark, values, bins):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    hist = sorted(explore.equal_width_histogram(df, "v", bins, "n").collect(), key=lambda r: r.bin)
    assert [r.bin for r in hist] == list(range(1, bins + 1))
    assert sum(r.n for r in hist) == len(values)
    for v in values:
        inside = [r for r in hist if r.bin_start <= v < r.bin_end or (r.bin == bins and v == r.bin_end)]
        assert inside, v


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kathmandu"])
def test_dates_and_night_do_not_depend_on_the_session_zone(spark, zone):
    rows = [
        ("T1", "U1", "M1", B.ts("2026-06-30", "23:30:00"), 1, "approved"),
        ("T2", "U1", "M1", B.ts("2026-04-01", "00:10:00"), 1, "approved"),
        ("T3", "U1", "M1", B.ts("2026-03-31", "23:50:00"), 1, "approved"),
    ]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        p = B.payments(spark, rows)
        assert enrich.anchor_value(p) == dt.date(2026, 6, 30)
        kept = {r.tx_id for r in enrich.lookback_filter(p, dt.date(2026, 6, 30)).collect()}
        assert kept == {"T1", "T2"}
        night = {r.tx_id: r.is_night for r in enrich.night_flag(p).collect()}
        assert night == {"T1": 0, "T2": 1, "T3": 0}
        days = {r.tx_date for r in explore.daily_turnover(p).select("tx_date").collect()}
        assert days == {dt.date(2026, 6, 30), dt.date(2026, 4, 1), dt.date(2026, 3, 31)}
        assert p.select(F.hour("tx_timestamp")).first()[0] == 23
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)

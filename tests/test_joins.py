"""Salted joins to unique tables return exactly the rows of a plain join."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from peerscore.operators import enrich, joins, profiles
from tests import builders


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_salted_join_equals_plain_join_with_a_hot_key(spark):
    rnd = random.Random(5)
    big = [(f"t{i}", "hot" if rnd.random() < 0.6 else f"k{rnd.randint(0, 30)}", i % 7) for i in range(3000)]
    big += [("dup", "hot", 1)] * 3 + [("nokey", None, 0), ("unknown", "zz", 0)]
    big_df = spark.createDataFrame(big, "id string, key string, v int").repartition(6)
    unique_df = spark.createDataFrame([("hot", "H")] + [(f"k{i}", f"K{i}") for i in range(31)], "key string, attr string")
    counts = big_df.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    salts = joins.salt_counts(counts.where(F.col("key").isNotNull()), ["key"], "n")
    assert "hot" in salts and salts["hot"] >= 2
    salted = joins.join_unique(big_df, unique_df, ["key"], salts)
    plain = big_df.join(unique_df, "key").select("id", "key", "v", "attr")
    assert salted.columns == ["id", "key", "v", "attr"]
    assert _rows(salted) == _rows(plain)


def test_null_safe_salted_join_keeps_null_groups(spark):
    big = [("a", None, "x")] * 50 + [("b", "c1", None)] * 5 + [("c", "c1", "x")]
    big_df = spark.createDataFrame(big, "id string, g1 string, g2 string")
    groups = big_df.groupBy("g1", "g2").agg(F.count(F.lit(1)).alias("members"))
    salts = joins.salt_counts(groups, ["g1", "g2"], "members")
    assert salts
    out = joins.join_unique(big_df, groups, ["g1", "g2"], salts, null_safe=True)
    got = sorted((r.id, r.members) for r in out.collect())
    assert got == sorted([("a", 50)] * 50 + [("b", 5)] * 5 + [("c", 1)])


def test_metric_jobs_agree_with_sql_when_every_join_is_salted(spark, data_root, monkeypatch, tmp_path):
    from peerscore import jobs, reference_sql
    from tests import compare

    monkeypatch.setattr(joins, "BROADCAST_MAX_ROWS", 0)
    spark.conf.set("peerscore.output.dir", str(tmp_path / "out"))
    try:
        data = f"{data_root}/sf0.001"
        con = compare.duck(data)
        for name in ("merchant_risk_metrics", "user_behavior_metrics", "enriched_transactions"):
            _, got = compare.spark_rows(getattr(jobs, name)(spark, data))
            _, want = compare.duck_rows(con, reference_sql.BY_JOB[name])
            assert compare.same(got, want), compare.diff(got, want)
    finally:
        spark.conf.unset("peerscore.output.dir")


def test_hot_keys_are_those_above_a_partitions_share(spark):
    rows = [("u1", f"m{i}") for i in range(300)] + [(None, "m1")] * 100 + [(f"u{i}", f"m{i}") for i in range(2, 602)]
    frame = spark.createDataFrame(rows, "user_id string, merchant_id string")
    counts = frame.groupBy("user_id").count().where("user_id IS NOT NULL")
    users, merchants = joins.hot_keys(frame, ["user_id", "merchant_id"])
    # 1000 rows over 8 partitions: a key is hot above 62.5 rows, and gets a salt for each 125.
    assert users == {"u1": 3} and set(joins.salt_counts(counts, ["user_id"], "count")) == {"u1"}
    assert set(merchants) == {"m1"}
    assert joins.hot_keys(frame.limit(0), ["user_id"]) == [{}]


def test_large_sides_move_payments_once_per_join_and_keep_profiles(spark, monkeypatch):
    users = builders.users(spark, [(f"U{i}", "Rome" if i % 2 else None, "mass") for i in range(40)])
    merchants = builders.merchants(spark, [(f"M{i}", "food", "Rome" if i % 3 else "Oslo") for i in range(15)])
    rows = [
        (f"T{i}", f"U{i * i % 43}", f"M{i % 16}", builders.ts(f"2024-03-{1 + i % 9:02d}"), i, "approved" if i % 4 else "declined")
        for i in range(900)
    ]
    rows += [("X1", None, "M1", builders.ts("2024-03-01"), 5, "approved"), ("X2", "U1", None, builders.ts("2024-03-01"), 5, None)]
    anchor, payments = dt.date(2024, 3, 9), builders.payments(spark, rows)
    small = enrich.daily_pair_activity(payments, users, merchants, anchor)
    want = sorted(map(str, profiles.user_profile(small).collect()))

    monkeypatch.setattr(joins, "BROADCAST_MAX_ROWS", 5)
    large = enrich.daily_pair_activity(payments, users, merchants, anchor)
    assert sorted(map(str, large.collect())) == sorted(map(str, small.collect()))
    assert sorted(map(str, profiles.user_profile(large, by_user=True).collect())) == want
    # The payments are dealt out by user once, for the sums of each day and the join alike.
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        large = enrich.daily_pair_activity(payments, users, merchants, anchor)
        plan = large._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("Exchange hashpartitioning(user_id") == 2  # payments and users


def test_both_profiles_share_the_shuffle_of_payments(spark, monkeypatch):
    users = builders.users(spark, [(f"U{i}", "Rome" if i % 2 else None, "mass") for i in range(40)])
    merchants = builders.merchants(spark, [(f"M{i}", "food", "Rome" if i % 3 else "Oslo") for i in range(15)])
    rows = [
        (f"T{i}", f"U{i * i % 43}", f"M{i % 16}", builders.ts(f"2024-03-{1 + i % 9:02d}"), i, "approved" if i % 4 else "declined")
        for i in range(900)
    ]
    monkeypatch.setattr(joins, "BROADCAST_MAX_ROWS", 5)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        activity = enrich.daily_pair_activity(builders.payments(spark, rows), users, merchants, dt.date(2024, 3, 9))
        both = profiles.both_profiles(activity, by_user=True)
        found = both.collect()
        plan = both._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # By merchant for the join, by user for the join and all sums, and the sums of each merchant.
    moved = [line for line in plan.split("\n") if " Exchange " in line and "ReusedExchange" not in line]
    assert len(moved) == 5, moved  # these three, the users and the merchants
    for side, profile in (("merchant", profiles.merchant_profile(activity)), ("user", profiles.user_profile(activity))):
        assert Counter(str(r[side]) for r in found if r[side]) == Counter(map(str, profile.collect()))

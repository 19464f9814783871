"""Peer groups: sizes, peer means, the merchant fallback rule and peer ranks.

Peer means are computed with ``groupBy`` on the group keys and joined back on
null-safe keys (a null category or city is a group of its own), not with a
window over the whole group: a window would send a category holding a third
of all merchants to a single task, while the aggregate is combined map-side.
The group table is usually small enough for Spark's adaptive planner to
broadcast; when it is not, groups larger than a partition's share are salted
(see ``joins``) so that no single task receives a whole large group.

Merchants are compared with the *other* members of their group (leave one
out, written as (group sum - own) / (members - 1)); users with a group that
includes themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerscore.functions import columns as C
from peerscore.operators import joins, positions

NARROW_LEVEL = "category_city_excluding_self"
BROAD_LEVEL = "category_excluding_self"
MIN_NARROW_MEMBERS = 4

MERCHANT_NARROW = ["category", "city"]
MERCHANT_BROAD = ["category"]
USER_GROUP = ["segment", "city"]


def _join_groups(
    profile: DataFrame, groups: DataFrame, keys: list[str], size_col: str, profile_small: bool = False
) -> DataFrame:
    """Attach group statistics to each member, on null-safe keys.

    The group table is broadcast when its row count is proven small (it has at
    most as many rows as the profile, so a small profile proves it too);
    otherwise groups above a partition's share of members are salted.
    """
    if profile_small or joins.small_enough(groups):
        return joins.broadcast_join(profile, groups, keys, null_safe=True)
    salts = joins.salt_counts(groups, keys, size_col)
    return joins.join_unique(profile, groups, keys, salts, null_safe=True)


def _leave_one_out(total: str, own: str, members: str) -> Column:
    """(group total - own) / (members - 1); null when the merchant is alone."""
    rest = (F.col(total) - F.col(own)).cast("double")
    return F.try_divide(rest, (F.col(members) - 1).cast("double"))


def _merchant_group_sums(profile: DataFrame, keys: list[str], tag: str) -> DataFrame:
    return profile.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("long").alias(f"{tag}_group_size"),
        F.sum("turnover").alias(f"{tag}_sum_turnover"),
        F.sum("tx_count").alias(f"{tag}_sum_tx_count"),
        F.sum("avg_ticket").alias(f"{tag}_sum_ticket"),
    )


def merchant_peer_means(profile: DataFrame) -> DataFrame:
    """Profile plus leave-one-out means in the category-city and the category group.

    For the ticket, the group sum skips null tickets while the divisor counts
    every member, and an own null ticket makes the mean null.
    """
    narrow = _merchant_group_sums(profile, MERCHANT_NARROW, "category_city")
    broad = _merchant_group_sums(profile, MERCHANT_BROAD, "category")
    small = joins.small_enough(profile)
    out = _join_groups(profile, narrow, MERCHANT_NARROW, "category_city_group_size", small)
    out = _join_groups(out, broad, MERCHANT_BROAD, "category_group_size", small)
    for tag in ("category_city", "category"):
        size = f"{tag}_group_size"
        out = (
            out.withColumn(f"{tag}_peer_avg_turnover", _leave_one_out(f"{tag}_sum_turnover", "turnover", size))
            .withColumn(f"{tag}_peer_avg_tx_count", _leave_one_out(f"{tag}_sum_tx_count", "tx_count", size))
            .withColumn(f"{tag}_peer_avg_ticket", _leave_one_out(f"{tag}_sum_ticket", "avg_ticket", size))
            .drop(f"{tag}_sum_turnover", f"{tag}_sum_tx_count", f"{tag}_sum_ticket")
        )
    return out


def merchant_peer_fallback(means: DataFrame, min_size: int = MIN_NARROW_MEMBERS) -> DataFrame:
    """Pick the narrow group when it has ``min_size`` members (self included), else the category.

    Adds peer_group_level, peer_group_size (members other than the merchant),
    the three chosen means and the unrounded ratios.
    """
    narrow = F.col("category_city_group_size") >= F.lit(min_size)

    def pick(metric: str) -> Column:
        return F.when(narrow, F.col(f"category_city_peer_avg_{metric}")).otherwise(
            F.col(f"category_peer_avg_{metric}")
        )

    return (
        means.withColumn("peer_group_level", F.when(narrow, F.lit(NARROW_LEVEL)).otherwise(F.lit(BROAD_LEVEL)))
        .withColumn(
            "peer_group_size",
            (F.when(narrow, F.col("category_city_group_size")).otherwise(F.col("category_group_size")) - 1).cast("long"),
        )
        .withColumn("peer_avg_turnover", pick("turnover"))
        .withColumn("peer_avg_tx_count", pick("tx_count"))
        .withColumn("peer_avg_ticket", pick("ticket"))
        .withColumn("turnover_peer_ratio", C.ratio_or_zero("turnover", "peer_avg_turnover"))
        .withColumn("tx_count_peer_ratio", C.ratio_or_zero("tx_count", "peer_avg_tx_count"))
        .withColumn("avg_ticket_peer_ratio", C.ratio_or_zero("avg_ticket", "peer_avg_ticket"))
    )


def merchant_peer_ranks(profile: DataFrame, max_task_rows: int | None = positions.MAX_TASK_ROWS) -> DataFrame:
    """Turnover rank (ties share, gaps follow) within category-city and within category."""
    ranked = positions.rank_desc(profile, MERCHANT_NARROW, "turnover", "turnover_rank_in_category_city", max_task_rows)
    return positions.rank_desc(ranked, MERCHANT_BROAD, "turnover", "turnover_rank_in_category", max_task_rows)


def user_peer_means(profile: DataFrame) -> DataFrame:
    """Profile plus self-inclusive segment-city means and unrounded ratios."""
    groups = profile.groupBy(*USER_GROUP).agg(
        F.count(F.lit(1)).cast("long").alias("peer_group_members"),
        F.sum("total_amount").alias("_sum_amount"),
        F.sum("tx_count").alias("_sum_tx_count"),
        F.sum("avg_ticket").alias("_sum_ticket"),
        F.count("avg_ticket").alias("_n_ticket"),
    )
    members = F.col("peer_group_members").cast("double")
    out = _join_groups(profile, groups, USER_GROUP, "peer_group_members")
    return (
        out.withColumn("peer_avg_total_amount", F.col("_sum_amount").cast("double") / members)
        .withColumn("peer_avg_tx_count", F.col("_sum_tx_count").cast("double") / members)
        .withColumn("peer_avg_ticket", F.try_divide(F.col("_sum_ticket"), F.col("_n_ticket").cast("double")))
        .drop("_sum_amount", "_sum_tx_count", "_sum_ticket", "_n_ticket")
        .withColumn("total_amount_peer_ratio", C.ratio_or_zero("total_amount", "peer_avg_total_amount"))
        .withColumn("tx_count_peer_ratio", C.ratio_or_zero("tx_count", "peer_avg_tx_count"))
        .withColumn("avg_ticket_peer_ratio", C.ratio_or_zero("avg_ticket", "peer_avg_ticket"))
    )


def user_peer_rank(profile: DataFrame, max_task_rows: int | None = positions.MAX_TASK_ROWS) -> DataFrame:
    return positions.rank_desc(profile, USER_GROUP, "total_amount", "amount_rank_in_peer_group", max_task_rows)


def peer_group_sizes(merchant_profile: DataFrame, user_profile: DataFrame) -> DataFrame:
    """Members of every category-city, category and segment-city group of active entities."""
    cc = merchant_profile.groupBy("category", "city").agg(F.count(F.lit(1)).cast("long").alias("members"))
    cat = merchant_profile.groupBy("category").agg(F.count(F.lit(1)).cast("long").alias("members"))
    seg = user_profile.groupBy("segment", "city").agg(F.count(F.lit(1)).cast("long").alias("members"))
    return (
        cc.select(
            F.lit("category_city").alias("level"),
            F.col("category").alias("key1"),
            F.col("city").alias("key2"),
            "members",
            F.when(F.col("members") >= MIN_NARROW_MEMBERS, 1).otherwise(0).cast("int").alias("narrow_used"),
        )
        .unionByName(
            cat.select(
                F.lit("category").alias("level"),
                F.col("category").alias("key1"),
                F.lit(None).cast("string").alias("key2"),
                "members",
                F.lit(None).cast("int").alias("narrow_used"),
            )
        )
        .unionByName(
            seg.select(
                F.lit("segment_city").alias("level"),
                F.col("segment").alias("key1"),
                F.col("city").alias("key2"),
                "members",
                F.lit(None).cast("int").alias("narrow_used"),
            )
        )
    )

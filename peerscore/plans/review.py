"""The two review queues, from raw tables to ranked, explained scores.

merchant path: activity -> merchant profile -> leave-one-out peers with
fallback -> peer ranks -> rounding -> flags, score, level, reasons -> queue.
user path: activity -> user profile with daily peaks -> self-inclusive
peers -> peer rank -> rounding -> flags, score, level, reasons -> queue.

Profiles are checkpointed once: every later step (group sums, ranks, size
checks) reads them instead of rescanning the payments. Scores use the rounded
metrics, as analysts see them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerscore.functions import columns as C
from peerscore.operators import enrich, peers, positions, profiles, scoring
from peerscore.sources.tables import RawTables

MONEY_DIGITS = 2
SHARE_DIGITS = 4


def activity(tables: RawTables, anchor: dt.date | None, hot: list[dict[str, int]] | None = None) -> DataFrame:
    return enrich.daily_pair_activity(tables.payments, tables.users, tables.merchants, anchor, hot=hot)


def merchant_profile(tables: RawTables, anchor: dt.date | None) -> DataFrame:
    return profiles.merchant_profile(activity(tables, anchor))


def user_profile(tables: RawTables, anchor: dt.date | None) -> DataFrame:
    return profiles.user_profile(activity(tables, anchor))


def merchant_metrics_unrounded(
    profile: DataFrame, max_task_rows: int | None = positions.MAX_TASK_ROWS
) -> DataFrame:
    """Profile with peer means, fallback choice, ratios and ranks, nothing rounded."""
    chosen = peers.merchant_peer_fallback(peers.merchant_peer_means(profile))
    return peers.merchant_peer_ranks(chosen, max_task_rows)


def round_merchant_metrics(m: DataFrame) -> DataFrame:
    r2, r4 = (lambda c: C.round_half_up(c, MONEY_DIGITS)), (lambda c: C.round_half_up(c, SHARE_DIGITS))
    return m.select(
        "merchant_id", "category", "city", "peer_group_level", "peer_group_size", "tx_count",
        r2("turnover").alias("turnover"),
        r2("avg_ticket").alias("avg_ticket"),
        "unique_users",
        r4("night_tx_share").alias("night_tx_share"),
        r4("out_of_home_city_share").alias("out_of_home_city_share"),
        r4("declined_share").alias("declined_share"),
        r2("peer_avg_turnover").alias("peer_avg_turnover"),
        r2("peer_avg_tx_count").alias("peer_avg_tx_count"),
        r2("peer_avg_ticket").alias("peer_avg_ticket"),
        r4("turnover_peer_ratio").alias("turnover_peer_ratio"),
        r4("tx_count_peer_ratio").alias("tx_count_peer_ratio"),
        r4("avg_ticket_peer_ratio").alias("avg_ticket_peer_ratio"),
        "turnover_rank_in_category_city",
        "turnover_rank_in_category",
    )


def merchant_risk_metrics(
    tables: RawTables, anchor: dt.date | None, max_task_rows: int | None = positions.MAX_TASK_ROWS
) -> DataFrame:
    profile = positions.materialize(merchant_profile(tables, anchor))
    return round_merchant_metrics(merchant_metrics_unrounded(profile, max_task_rows))


def user_metrics_unrounded(
    profile: DataFrame, max_task_rows: int | None = positions.MAX_TASK_ROWS
) -> DataFrame:
    return peers.user_peer_rank(peers.user_peer_means(profile), max_task_rows)


def round_user_metrics(m: DataFrame) -> DataFrame:
    r2, r4 = (lambda c: C.round_half_up(c, MONEY_DIGITS)), (lambda c: C.round_half_up(c, SHARE_DIGITS))
    return m.select(
        "user_id", "segment", "city", "risk_profile", "tx_count", "distinct_merchants", "active_days",
        r2("total_amount").alias("total_amount"),
        r2("avg_ticket").alias("avg_ticket"),
        r4("night_tx_share").alias("night_tx_share"),
        r4("out_of_home_city_share").alias("out_of_home_city_share"),
        r4("declined_share").alias("declined_share"),
        "max_daily_tx_count",
        r2("max_daily_amount").alias("max_daily_amount"),
        r2("peer_avg_total_amount").alias("peer_avg_total_amount"),
        r2("peer_avg_tx_count").alias("peer_avg_tx_count"),
        r2("peer_avg_ticket").alias("peer_avg_ticket"),
        r4("total_amount_peer_ratio").alias("total_amount_peer_ratio"),
        r4("tx_count_peer_ratio").alias("tx_count_peer_ratio"),
        r4("avg_ticket_peer_ratio").alias("avg_ticket_peer_ratio"),
        "amount_rank_in_peer_group",
    )


def user_behavior_metrics(
    tables: RawTables, anchor: dt.date | None, max_task_rows: int | None = positions.MAX_TASK_ROWS
) -> DataFrame:
    profile = positions.materialize(user_profile(tables, anchor))
    return round_user_metrics(user_metrics_unrounded(profile, max_task_rows))


def queue_order(key: str) -> list[Column]:
    """Review order: highest score first, ties by id ascending."""
    return [F.col("risk_score").desc(), F.col(key).asc()]


def rank_queue(
    scored: DataFrame, key: str, max_task_rows: int | None = positions.MAX_TASK_ROWS
) -> DataFrame:
    """Add queue_rank, the 1-based position in the whole queue."""
    return positions.position(scored, queue_order(key), "queue_rank", max_task_rows)


def merchant_risk_scores(
    metrics: DataFrame, max_task_rows: int | None = positions.MAX_TASK_ROWS
) -> DataFrame:
    return rank_queue(scoring.score(metrics, scoring.MERCHANT_RULES), "merchant_id", max_task_rows)


def user_risk_scores(metrics: DataFrame, max_task_rows: int | None = positions.MAX_TASK_ROWS) -> DataFrame:
    return rank_queue(scoring.score(metrics, scoring.USER_RULES), "user_id", max_task_rows)


def top_of_queue(scored: DataFrame, key: str, k: int) -> DataFrame:
    """The first k rows of a queue with their queue_rank, without sorting the whole queue.

    ``orderBy().limit(k)`` is planned as a top-k: every task keeps its own k
    best rows and only those meet in the final merge, so the numbering window
    below sees at most k rows.
    """
    head = scored.orderBy(*queue_order(key)).limit(k)
    return head.withColumn("queue_rank", F.row_number().over(Window.orderBy(*queue_order(key))).cast("long"))

"""Analyst-facing views of the queues: stacked positions, level counts, short
views of the first rows, chart labels and the digest lines of the summary report."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerscore.operators import peers

LEVELS = ("low", "medium", "high")
PEER_LEVELS = (peers.NARROW_LEVEL, peers.BROAD_LEVEL)

MERCHANT_VIEW = [
    "merchant_id", "category", "city", "risk_score", "risk_level", "turnover_peer_ratio",
    "avg_ticket_peer_ratio", "night_tx_share", "risk_reasons", "queue_rank",
]
USER_VIEW = [
    "user_id", "segment", "city", "risk_score", "risk_level", "total_amount_peer_ratio",
    "tx_count_peer_ratio", "max_daily_tx_count", "risk_reasons", "queue_rank",
]


def queue_position(merchant_scores: DataFrame, user_scores: DataFrame) -> DataFrame:
    """Both ranked queues stacked under one (object_type, object_id) key."""

    def part(df: DataFrame, object_type: str, key: str) -> DataFrame:
        return df.select(
            F.lit(object_type).alias("object_type"),
            F.col(key).alias("object_id"),
            "queue_rank",
            "risk_score",
            "risk_level",
            "risk_reasons",
        )

    return part(merchant_scores, "merchant", "merchant_id").unionByName(part(user_scores, "user", "user_id"))


def _counts(df: DataFrame, dimension: str, object_type: str, column: str, values: tuple[str, ...]) -> DataFrame:
    counted = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).cast("long").alias("n"))
    wanted = df.sparkSession.range(1).select(F.explode(F.array(*[F.lit(v) for v in values])).alias("value"))
    return wanted.join(counted, "value", "left").select(
        F.lit(dimension).alias("dimension"),
        F.lit(object_type).alias("object_type"),
        "value",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("entities"),
    )


def risk_level_counts(merchant_scores: DataFrame, user_scores: DataFrame) -> DataFrame:
    """Entities per risk level for both queues, and merchants per peer-group level; zeros kept."""
    frames = [
        _counts(merchant_scores, "risk_level", "merchant", "risk_level", LEVELS),
        _counts(user_scores, "risk_level", "user", "risk_level", LEVELS),
        _counts(merchant_scores, "peer_group_level", "merchant", "peer_group_level", PEER_LEVELS),
    ]
    return reduce(DataFrame.unionByName, frames)


def review_view(head: DataFrame, columns: list[str], k: int) -> DataFrame:
    return head.where(F.col("queue_rank") <= F.lit(k)).select(*columns)


def top_merchant_labels(head: DataFrame, k: int = 15) -> DataFrame:
    """Chart data: score and a two-line label (id, line feed, category) of the first k merchants."""
    return head.where(F.col("queue_rank") <= F.lit(k)).select(
        "queue_rank",
        "merchant_id",
        "risk_score",
        F.concat(F.col("merchant_id"), F.lit("\n"), F.col("category")).alias("label"),
    )


def _text(c: str) -> Column:
    """Text as the report prints it: a missing value prints as nan."""
    return F.coalesce(F.col(c).cast("string"), F.lit("nan"))


def _score_text(c: str) -> Column:
    return F.coalesce(F.format_string("%.1f", F.col(c)), F.lit("nan"))


def review_digest(quality: DataFrame, merchant_head: DataFrame, user_head: DataFrame, k: int = 5) -> DataFrame:
    """The summary report as (section, position, line) rows."""
    order = {"users": 1, "merchants": 2, "payments": 3, "injected_cases": 4}
    position = reduce(
        lambda acc, kv: acc.when(F.col("table") == F.lit(kv[0]), F.lit(kv[1])),
        list(order.items())[1:],
        F.when(F.col("table") == F.lit("users"), F.lit(1)),
    )
    quality_lines = quality.select(
        F.lit("data_quality").alias("section"),
        position.cast("long").alias("position"),
        F.concat(
            F.lit("- `"), _text("table"), F.lit("`: "),
            _text("rows"), F.lit(" rows, "),
            _text("columns"), F.lit(" columns, "),
            _text("duplicate_rows"), F.lit(" duplicate rows, "),
            _text("missing_values_total"), F.lit(" missing values."),
        ).alias("line"),
    )

    def entity_lines(head: DataFrame, section: str, key: str, group: str) -> DataFrame:
        return head.where(F.col("queue_rank") <= F.lit(k)).select(
            F.lit(section).alias("section"),
            F.col("queue_rank").cast("long").alias("position"),
            F.concat(
                F.lit("- `"), _text(key), F.lit("` | score="), _score_text("risk_score"),
                F.lit(f" | {group}="), _text(group),
                F.lit(" | city="), _text("city"),
                F.lit(" | reasons: "), _text("risk_reasons"), F.lit("."),
            ).alias("line"),
        )

    return quality_lines.unionByName(
        entity_lines(merchant_head, "top_merchants", "merchant_id", "category")
    ).unionByName(entity_lines(user_head, "top_users", "user_id", "segment"))

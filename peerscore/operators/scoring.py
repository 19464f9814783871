"""Explainable 0-100 risk scores: threshold flags, clipped components, levels, reasons.

A score is a fixed rule set, not a model: each rule turns one rounded metric
into a 0..1 component, and the score is 100 x the weighted sum of the
components, rounded to one place with halves to even. Flags are separate
``metric >= threshold`` checks that only choose the reasons shown to analysts;
they do not feed the score. Everything is a native column expression.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerscore.functions import columns as C

NO_SIGNAL = "no strong risk signal"
REASON_SEPARATOR = "; "


@dataclass(frozen=True)
class Rule:
    metric: str
    flag: str
    threshold: float
    baseline: float
    scale: float
    weight: float
    reason: str

    def component(self) -> Column:
        return C.clipped_component(self.metric, self.baseline, self.scale)

    def flag_value(self) -> Column:
        return F.when(F.col(self.metric) >= F.lit(self.threshold), 1).otherwise(0).cast("int")


@dataclass(frozen=True)
class RuleSet:
    entity_key: str
    rules: tuple[Rule, ...]
    medium_from: float
    high_from: float


# Merchant rules, in flag-column order: (metric, flag, flag at >=, baseline,
# scale, weight, reason). A component is (metric - baseline) / scale clipped to 0..1.
MERCHANT_RULES = RuleSet(
    entity_key="merchant_id",
    rules=(
        Rule("turnover_peer_ratio", "flag_high_turnover_vs_peer", 3.0, 1.0, 3.0, 0.35,
             "turnover is much higher than category-city peers"),
        Rule("avg_ticket_peer_ratio", "flag_high_avg_ticket_vs_peer", 1.7, 1.0, 2.0, 0.20,
             "average ticket is unusually high"),
        Rule("tx_count_peer_ratio", "flag_high_tx_count_vs_peer", 2.2, 1.0, 2.5, 0.20,
             "transaction count is unusually high"),
        Rule("night_tx_share", "flag_high_night_share", 0.25, 0.0, 0.40, 0.15,
             "high share of night transactions"),
        Rule("declined_share", "flag_high_declined_share", 0.08, 0.0, 0.10, 0.10,
             "high declined transaction share"),
    ),
    medium_from=40.0,
    high_from=65.0,
)

# User rules, in flag-column order, same layout as the merchant rules.
USER_RULES = RuleSet(
    entity_key="user_id",
    rules=(
        Rule("total_amount_peer_ratio", "flag_high_amount_vs_peer", 3.0, 1.0, 4.0, 0.25,
             "total amount is much higher than segment-city peers"),
        Rule("tx_count_peer_ratio", "flag_high_tx_count_vs_peer", 3.0, 1.0, 4.0, 0.20,
             "transaction count is unusually high"),
        Rule("max_daily_tx_count", "flag_burst_activity", 25.0, 0.0, 30.0, 0.20,
             "burst-like daily activity"),
        Rule("night_tx_share", "flag_high_night_share", 0.30, 0.0, 0.45, 0.15,
             "high share of night transactions"),
        Rule("distinct_merchants", "flag_many_merchants", 25.0, 0.0, 35.0, 0.10,
             "transactions across many merchants"),
        Rule("declined_share", "flag_high_declined_share", 0.10, 0.0, 0.20, 0.10,
             "high declined transaction share"),
    ),
    medium_from=40.0,
    high_from=70.0,
)


def risk_score(rule_set: RuleSet) -> Column:
    """100 x the weighted component sum, added in rule order, rounded half-even to 1 place."""
    weighted = [F.lit(r.weight) * r.component() for r in rule_set.rules]
    total = reduce(lambda a, b: a + b, weighted)
    return C.round_half_even(F.lit(100.0) * total, 1)


def risk_level(score: Column, rule_set: RuleSet) -> Column:
    """Left-closed bands on the rounded score: high, medium, else low."""
    return (
        F.when(score >= F.lit(rule_set.high_from), F.lit("high"))
        .when(score >= F.lit(rule_set.medium_from), F.lit("medium"))
        .otherwise(F.lit("low"))
    )


def risk_reasons(rule_set: RuleSet) -> Column:
    """Reasons of the raised flags in rule order, joined by '; ', or the no-signal text."""
    parts = [F.when(F.col(r.flag) == 1, F.lit(r.reason)) for r in rule_set.rules]
    joined = F.concat_ws(REASON_SEPARATOR, *parts)
    return F.when(joined == F.lit(""), F.lit(NO_SIGNAL)).otherwise(joined)


def score(metrics: DataFrame, rule_set: RuleSet) -> DataFrame:
    """Append the flags, risk_score, risk_level and risk_reasons to rounded metrics."""
    flags = [r.flag_value().alias(r.flag) for r in rule_set.rules]
    scored = metrics.select("*", *flags, risk_score(rule_set).alias("risk_score"))
    return scored.withColumn("risk_level", risk_level(F.col("risk_score"), rule_set)).withColumn(
        "risk_reasons", risk_reasons(rule_set)
    )


def rule_breakdown(scores: DataFrame, rule_set: RuleSet, object_type: str) -> DataFrame:
    """One row per scored entity and rule: metric value, component, weight, flag, reason."""
    entries = [
        F.struct(
            F.lit(i).cast("int").alias("rule_order"),
            F.lit(r.flag).alias("rule"),
            F.lit(r.metric).alias("metric"),
            F.col(r.metric).cast("double").alias("metric_value"),
            r.component().alias("component"),
            F.lit(r.weight).alias("weight"),
            F.col(r.flag).cast("int").alias("flag"),
            F.when(F.col(r.flag) == 1, F.lit(r.reason)).alias("reason"),
        )
        for i, r in enumerate(rule_set.rules, start=1)
    ]
    return scores.select(
        F.lit(object_type).alias("object_type"),
        F.col(rule_set.entity_key).alias("object_id"),
        F.inline(F.array(*entries)),
    )

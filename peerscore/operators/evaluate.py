"""Checking the queues against planted, labelled anomalies.

Labels are only read here, never by scoring. A label sent twice counts once;
a label whose entity was not scored still counts in the recall denominator.
Recall at N only needs the first max(N) rows of each queue, so it works from
a top-k of the queue rather than from a sort of the whole queue.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerscore.operators import positions
from peerscore.operators.scoring import RuleSet

TOP_NS = (5, 10, 20)
ID_SEPARATOR = ", "


def label_ids(cases: DataFrame) -> DataFrame:
    """Distinct (object_type, object_id) pairs of the label table."""
    return cases.select("object_type", "object_id").distinct()


def case_ranks(scores: DataFrame, labels: DataFrame, object_type: str, key: str) -> DataFrame:
    """Queue rank, score, level and reasons of each labelled entity of one type that was scored."""
    ids = labels.where(F.col("object_type") == F.lit(object_type)).select("object_id")
    joined = ids.join(scores, ids["object_id"] == scores[key], "inner")
    return joined.select(
        F.lit(object_type).alias("object_type"),
        F.col("object_id"),
        F.col("queue_rank").cast("long").alias("rank"),
        "risk_score",
        "risk_level",
        "risk_reasons",
    )


def recall_at_n(
    queue_head: DataFrame,
    labels: DataFrame,
    object_type: str,
    key: str,
    top_ns: tuple[int, ...] = TOP_NS,
) -> DataFrame:
    """Labels found within the first N places of a queue, for each N.

    ``queue_head`` holds at least the first max(top_ns) rows of the queue with
    their queue_rank; only those are joined to the labels, so the found ids
    collected per N are at most N.
    """
    ids = labels.where(F.col("object_type") == F.lit(object_type)).select("object_id")
    total = ids.agg(F.count(F.lit(1)).cast("long").alias("injected_cases_total"))
    grid = total.select(
        F.lit(object_type).alias("object_type"),
        F.explode(F.array(*[F.lit(int(n)).cast("long") for n in top_ns])).alias("top_n"),
        "injected_cases_total",
    )
    head = queue_head.where(F.col("queue_rank") <= F.lit(max(top_ns))).select(
        F.col(key).alias("found_id"), "queue_rank"
    )
    found = ids.join(head, ids["object_id"] == head["found_id"], "inner").select("found_id", "queue_rank")
    hits = grid.join(found, found["queue_rank"] <= grid["top_n"], "left")
    return hits.groupBy("object_type", "top_n", "injected_cases_total").agg(
        F.count("found_id").cast("long").alias("injected_cases_found"),
        F.array_join(F.array_sort(F.collect_list("found_id")), ID_SEPARATOR).alias("found_object_ids"),
    ).select(
        "object_type",
        "top_n",
        "injected_cases_total",
        "injected_cases_found",
        F.when(
            F.col("injected_cases_total") > 0,
            F.round(F.col("injected_cases_found") / F.col("injected_cases_total"), 4),
        )
        .cast("double")
        .alias("recall_at_n"),
        F.coalesce(F.col("found_object_ids"), F.lit("")).alias("found_object_ids"),
    )


def stack(frames: list[DataFrame]) -> DataFrame:
    """Union by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def anomaly_scores(scores: DataFrame, rule_set: RuleSet) -> DataFrame:
    """(object_id, score) of a plain anomaly score: the mean distance of the rules' metrics from the average entity.

    Each metric is standardised over all scored entities; one with a single value for all counts as 0.
    """
    metrics = [rule.metric for rule in rule_set.rules]
    values = scores.select(
        F.col(rule_set.entity_key).alias("object_id"), *[F.coalesce(F.col(m).cast("double"), F.lit(0.0)).alias(m) for m in metrics]
    )
    sides = {"mean": F.avg, "spread": F.stddev_pop, "least": F.min, "most": F.max}
    stats = values.agg(*[f(m).alias(f"{m}_{side}") for m in metrics for side, f in sides.items()]).first()

    def distance(m: str) -> Column:
        if stats[f"{m}_least"] == stats[f"{m}_most"]:  # also when nothing is scored
            return F.lit(0.0)
        return (F.col(m) - F.lit(stats[f"{m}_mean"])) / F.lit(stats[f"{m}_spread"])

    total = reduce(lambda a, b: a + b, map(distance, metrics))
    return values.select("object_id", F.round(total / len(metrics), 6).alias("score"))


def method_comparison(
    scores: DataFrame, labels: DataFrame, object_type: str, rule_set: RuleSet, max_task_rows: int | None = positions.MAX_TASK_ROWS
) -> DataFrame:
    """Precision and recall of the rule score and of the anomaly score wherever a labelled entity turns up.

    ``scores`` is the ranked queue of one type; ``labels`` are distinct and are not used for scoring.
    """
    rule = scores.select(F.col(rule_set.entity_key).alias("object_id"), F.col("risk_score").alias("score"), F.col("queue_rank").alias("rank"))
    order = [F.col("score").desc(), F.col("object_id").asc()]
    anomaly = positions.position(positions.materialize(anomaly_scores(scores, rule_set)), order, "rank", max_task_rows)
    ids = labels.where(F.col("object_type") == object_type).select("object_id")
    total = ids.count()
    both = rule.withColumn("method", F.lit("rule")).unionByName(anomaly.withColumn("method", F.lit("anomaly")))
    hits = positions.materialize(both.join(ids, "object_id"))
    found = positions.count_before(hits, ["method"], [F.col("rank").asc()], "earlier", max_task_rows=max_task_rows)
    return found.withColumn("found", F.col("earlier") + 1).select(
        F.lit(object_type).alias("object_type"),
        "method",
        "object_id",
        F.col("rank").cast("long").alias("rank"),
        "score",
        "found",
        (F.col("found") / F.col("rank")).alias("precision"),
        (F.col("found") / F.lit(total)).alias("recall"),
    )

"""Groups of accounts that are operated from the same devices.

Two users are linked when both paid from one device within a short time. In the
device's payments ordered by time, it is enough to look at neighbours: between two
payments of different users that are close enough there is always a pair of
neighbours, of different users, that is at least as close. So no pairs are formed
beyond one per payment, and groups and directly linked devices stay the same.

A device may hold very many payments. Each device is therefore cut into spans of
``SPAN_HOURS``, which different tasks order; the last minutes of a span are also
shown to the next one, so no neighbours are missed at the cuts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerscore.functions import columns as C
from peerscore.operators.components import connected_components
from peerscore.operators.positions import materialize

SPAN_HOURS = 6


def device_links(payments: DataFrame, minutes: int = 60) -> DataFrame:
    """(device_id, a, b): neighbouring payments of two users from one device, at most ``minutes`` apart."""
    span, limit = SPAN_HOURS * 3_600_000_000, minutes * 60_000_000
    if limit > span:
        raise ValueError(f"minutes must not exceed {SPAN_HOURS * 60}")
    known = payments.where("user_id IS NOT NULL AND device_id IS NOT NULL AND tx_timestamp IS NOT NULL")
    timed = known.select("device_id", "user_id", C.wall_clock_micros().alias("at"))
    own = F.floor(F.col("at") / span)
    shown_to = F.when(F.pmod("at", F.lit(span)) >= span - limit, F.array(own, own + 1)).otherwise(F.array(own))
    spans = timed.select("*", F.explode(shown_to).alias("span"))
    in_time = Window.partitionBy("device_id", "span").orderBy("at", "user_id")
    neighbours = spans.select(
        "device_id", "user_id", "at", F.lag("user_id").over(in_time).alias("other"), F.lag("at").over(in_time).alias("before")
    )
    close = (F.col("user_id") != F.col("other")) & (F.col("at") - F.col("before") <= limit)
    return neighbours.where(close).select(
        "device_id", F.least("user_id", "other").alias("a"), F.greatest("user_id", "other").alias("b")
    ).distinct()


def shared_device_groups(payments: DataFrame, scores: DataFrame, minutes: int = 60) -> DataFrame:
    """One row per linked user: its group, the devices that link it, and the risk scores.

    ``scores`` has ``user_id`` and ``risk_score``; users need not be scored or known.
    """
    links = materialize(device_links(payments, minutes))
    ends = links.select("device_id", F.explode(F.array("a", "b")).alias("user_id"))
    devices = ends.groupBy("user_id").agg(F.count_distinct("device_id").alias("linked_devices"))
    members = connected_components(links.select("a", "b")).withColumnRenamed("node", "user_id")
    scored = members.join(devices, "user_id").join(scores.select("user_id", "risk_score"), "user_id", "left")
    scored = materialize(scored)
    groups = scored.groupBy("component").agg(
        F.min("user_id").alias("group_id"),
        F.count(F.lit(1)).alias("group_users"),
        F.max("risk_score").alias("group_max_risk_score"),
    )
    columns = ["user_id", "group_id", "group_users", "linked_devices", "risk_score", "group_max_risk_score"]
    return scored.join(groups, "component").select(*columns)

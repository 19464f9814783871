"""Card-present payments of one user in different cities within a short time.

Time is cut into slots as long as the limit, so a payment's counterparts lie in its
own slot or in one beside it. A payment is first matched with the other *cities* its
user paid in around that time, never with single payments; the nearest payment in
each such city then comes from the order in time. The work grows with payments times
cities, not with pairs of payments, and a very active user is spread over slots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerscore.functions import columns as C
from peerscore.operators import joins
from peerscore.operators.positions import materialize


def card_present_visits(payments: DataFrame, merchants: DataFrame) -> DataFrame:
    """(tx_id, user_id, tx_timestamp, at, city) of each card-present payment in a known city."""
    present = payments.where("channel = 'card_present' AND user_id IS NOT NULL AND tx_timestamp IS NOT NULL")
    columns = present.select("tx_id", "user_id", "merchant_id", "tx_timestamp")
    once = joins.together(columns, "tx_id", payments.count()).distinct()
    placed = joins.look_up(once, merchants.where("city IS NOT NULL").select("merchant_id", "city"), "merchant_id")
    return placed.select("tx_id", "user_id", "tx_timestamp", C.wall_clock_micros().alias("at"), "city")


def _around(slot: str) -> Column:
    return F.explode(F.array(F.col(slot) - 1, F.col(slot), F.col(slot) + 1))


def impossible_travel(payments: DataFrame, merchants: DataFrame, minutes: int = 60) -> DataFrame:
    """One row per payment whose user also paid in another city at most ``minutes`` before or after."""
    limit = minutes * 60_000_000
    visits = card_present_visits(payments, merchants).withColumn("slot", F.floor(F.col("at") / limit))
    visits = materialize(visits)
    shown = 3 * visits.count()  # each visit is shown to three slots

    # Every step below holds its rows in memory, so the number of tasks grows with the visits.
    def together(rows: DataFrame, *keys: str) -> DataFrame:
        return joins.together(rows, list(keys), shown)

    places = together(visits.select("user_id", "slot", F.col("city").alias("other")), "user_id", "slot").distinct()
    places = together(places.select("user_id", "other", _around("slot").alias("slot")), "user_id", "slot").distinct()
    matched = together(visits, "user_id", "slot").join(places, ["user_id", "slot"]).where("city != other")

    # Both cities of a pair meet in one ordered group; each payment is also shown to the slots beside its own.
    pairs = matched.select(
        "*", F.least("city", "other").alias("a"), F.greatest("city", "other").alias("b"), _around("slot").alias("near")
    )
    pairs = together(pairs, "user_id", "a", "b", "near")
    group = Window.partitionBy("user_id", "a", "b", "near")
    gaps = []
    for order in (F.col("at").asc(), F.col("at").desc()):
        # By value, not by row: payments at the same moment see each other.
        so_far = group.orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
        in_a, in_b = (F.last(F.when(F.col("city") == F.col(c), F.col("at")), ignorenulls=True).over(so_far) for c in "ab")
        gaps.append(F.abs(F.col("at") - F.when(F.col("city") == F.col("a"), in_b).otherwise(in_a)))
    nearest = pairs.select("*", F.least(*gaps).alias("gap")).where((F.col("near") == F.col("slot")) & (F.col("gap") <= limit))
    return nearest.groupBy("tx_id", "user_id", "tx_timestamp", "city").agg(
        F.count(F.lit(1)).alias("other_cities"), (F.min("gap") / 1_000_000).alias("nearest_seconds")
    )

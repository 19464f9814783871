"""Mixing sources to target weights by capped water-filling.

A budget is shared among sources in proportion to their weights. A source whose
share exceeds ``max_epochs`` times its own size is clamped there, and the excess
goes to the others by weight, until no source is above its cap. Each source is
then repeated ``target / size`` times: every document is taken the whole number
of times, and a seeded choice of documents once more for the fraction.

The fractional choice follows a seeded hash of the document id. Sizes are added
up in 4,096 hash ranges per source, and the ranges are filled in order until the
target is met; only in the last range documents are placed one by one. So each
source comes within about one document of its target, while no step ever holds
or sorts a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerscore.operators.positions import materialize, position

RANGES = 4_096


def word_count(text: Column) -> Column:
    """Number of white-space separated words; 0 for null."""
    blank = F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\x20\x09-\x0D]+", "x")
    return F.length(F.translate(blank, " \t\n\x0b\f\r", "")).cast("long")


def cycled_weights(sources: DataFrame, weights: list[float], source_col: str = "source") -> DataFrame:
    """Give the sources ``weights`` in turn, in code-point order with null last."""
    numbered = position(sources, [F.col(source_col).asc_nulls_last()], "_place")
    turn = F.pmod(F.col("_place") - 1, F.lit(len(weights))).cast("int")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return numbered.withColumn("weight", F.get(cycle, turn)).drop("_place")


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to a table of sources with ``source_size`` and ``weight``.

    Only two totals reach the driver in each round. When all caps together are
    below the budget, every source ends at its cap.
    """
    cap, weight = F.col("source_size") * F.lit(float(max_epochs)), F.col("weight")
    level, clamped = 0.0, -1
    while True:
        above = weight * F.lit(level) >= cap
        total = sources.agg(
            F.count(F.when(above, 1)).alias("clamped"),
            F.sum(F.when(above, cap)).alias("fixed"),
            F.sum(F.when(~above, weight)).alias("weight"),
        ).first()
        if total["clamped"] == clamped or not total["weight"]:
            return sources.withColumn("target", F.least(weight * F.lit(level), cap))
        clamped = total["clamped"]
        level = (budget - (total["fixed"] or 0.0)) / total["weight"]


def mix(
    docs: DataFrame,
    weights: list[float],
    budget_share: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Each input row as struct ``row``, with size, source_size, target and times.

    ``size`` counts words; ``budget_share`` is the mix's size as a share of all
    words. ``times`` is how often the row appears in the mix, at most
    ``ceil(max_epochs)``. The choice depends only on the seed and the id, so
    reruns agree.

    Null sources form one source of their own, the last in order; null and blank
    texts have size 0; repeated rows with one id are chosen together; other
    columns travel inside ``row`` untouched. An empty table gives an empty result.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(f"`{id_col}`")), F.lit(1 << 52))
    rows = docs.select(
        F.struct("*").alias("row"),
        F.col(f"`{source_col}`").alias("source"),
        F.col(f"`{id_col}`").alias("id"),
        word_count(F.col(f"`{text_col}`")).alias("size"),
        draw.alias("draw"),
    ).withColumn("slice", F.floor(F.col("draw") / F.lit((1 << 52) // RANGES)))
    sized = materialize(rows.select("source", "id", "size", "draw", "slice"))

    slices = materialize(sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size")))
    sources = slices.groupBy("source").agg(F.sum("slice_size").alias("source_size"))
    sources = materialize(cycled_weights(sources, weights))
    budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    targets = water_fill(sources, budget, max_epochs)
    targets = targets.withColumn("whole", F.floor(F.try_divide("target", "source_size")))
    targets = targets.withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
    targets = materialize(targets.fillna(0, ["whole", "rest"]))

    # The draw up to which documents of a source are taken once more.
    before = F.sum("slice_size").over(Window.partitionBy("source").orderBy("slice")) - F.col("slice_size")
    same = F.col("s.source").eqNullSafe(F.col("t.source"))
    filled = slices.withColumn("before", before).alias("s").join(targets.alias("t"), same)
    last = filled.where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("slice_size") >= F.col("rest")))
    last = last.select("s.source", "s.slice", (F.col("rest") - F.col("before")).alias("room"))
    inside = sized.alias("s").join(
        F.broadcast(last.alias("t")), same & (F.col("s.slice") == F.col("t.slice"))
    )
    running = Window.partitionBy("s.source").orderBy("s.draw", "s.id")
    middle = F.sum("s.size").over(running) - F.col("s.size") / 2
    chosen = inside.select("s.source", "s.draw", (middle <= F.col("t.room")).alias("in"))
    cut = last.join(
        chosen.where("in").groupBy("source").agg(F.max("draw").alias("cut")).withColumnRenamed("source", "of"),
        F.col("source").eqNullSafe(F.col("of")),
        "left",
    )
    floor = F.col("slice") * F.lit((1 << 52) // RANGES) - 1
    cut = cut.select(F.col("source").alias("of"), F.coalesce("cut", floor).alias("cut"))
    plan = targets.join(cut, F.col("source").eqNullSafe(F.col("of")), "left")
    plan = materialize(plan.select("source", "source_size", "target", "whole", F.coalesce("cut", F.lit(-1)).alias("cut")))

    mixed = rows.alias("s").join(plan.alias("t"), same)
    more = (F.col("s.draw") <= F.col("t.cut")).cast("long")
    return mixed.select("s.row", "s.size", "t.source_size", "t.target", (F.col("t.whole") + more).alias("times"))

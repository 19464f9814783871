"""Data quality and distributions of the raw tables.

These read the tables as delivered: no lookback, no joins, repeats and stale
rows included.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerscore.operators import enrich, positions


def row_counts(df: DataFrame, copy_key: list[str] | None = None) -> DataFrame:
    """One row: stored rows and distinct whole rows (null equal to null).

    ``copy_key`` names columns whose equality already makes two rows copies in
    every column; counting distinct keys then gives the same answer while
    shuffling only those columns.
    """
    # groupBy treats nulls as equal values, unlike count_distinct on several columns.
    copies = df.groupBy(*(copy_key or df.columns)).agg(F.count(F.lit(1)).alias("_n"))
    return copies.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
    )


def duplicate_rows(tables: dict[str, DataFrame], copy_keys: dict[str, list[str]] | None = None) -> DataFrame:
    """Per table: rows, distinct rows and rows repeating an earlier row in every column."""
    copy_keys = copy_keys or {}
    frames = [
        row_counts(df, copy_keys.get(name)).select(
            F.lit(name).alias("table"),
            "rows",
            "distinct_rows",
            (F.col("rows") - F.col("distinct_rows")).alias("duplicate_rows"),
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, frames)


def missing_counts(df: DataFrame, name: str) -> DataFrame:
    """Null cells per column of one table, from a single pass over it."""
    counts = df.agg(
        *[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in df.columns]
    )
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column"), F.col(c).alias("missing")) for c in df.columns]
    )
    return counts.select(F.lit(name).alias("table"), F.inline(pairs))


def missing_values(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [missing_counts(df, n) for n, df in tables.items()])


def data_quality_summary(
    tables: dict[str, DataFrame], copy_keys: dict[str, list[str]] | None = None
) -> DataFrame:
    """Per table: rows, columns, duplicate rows and missing cells in total."""
    dups = duplicate_rows(tables, copy_keys)
    missing = missing_values(tables).groupBy("table").agg(
        F.sum("missing").cast("long").alias("missing_values_total")
    )
    widths = reduce(
        DataFrame.unionByName,
        [
            dups.sparkSession.range(1).select(
                F.lit(n).alias("table"), F.lit(len(df.columns)).cast("long").alias("columns")
            )
            for n, df in tables.items()
        ],
    )
    return (
        dups.join(widths, "table")
        .join(missing, "table")
        .select("table", "rows", "columns", "duplicate_rows", "missing_values_total")
    )


def daily_turnover(payments: DataFrame) -> DataFrame:
    """Approved amount per calendar date over the raw table; dates without approved rows are absent."""
    approved = enrich.approved_filter(payments).where(F.col("tx_timestamp").isNotNull())
    return approved.groupBy(F.to_date("tx_timestamp").alias("tx_date")).agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast("double").alias("turnover")
    )


def approved_amounts(payments: DataFrame) -> DataFrame:
    return enrich.approved_filter(payments).where(F.col("amount").isNotNull()).select("amount")


def value_counts(values: DataFrame, column: str) -> DataFrame:
    """(column, _n): every distinct value with its number of rows, stored for the steps that read it."""
    return positions.materialize(values.groupBy(column).agg(F.count(F.lit(1)).cast("long").alias("_n")))


def exact_quantile(
    counts: DataFrame, column: str, q: float, out: str, max_task_rows: int | None = positions.MAX_TASK_ROWS
) -> DataFrame:
    """Exact, linearly interpolated quantile, computed without one task holding every value.

    ``counts`` comes from ``value_counts``. The cumulative
    counts come from ``positions.count_before``, and only the (at most two)
    values around position h = q (n - 1) are kept. Returns one row with the
    count n (as ``approved_amounts``) and the quantile, null when n is 0.
    """
    n = counts.agg(F.sum("_n")).first()[0] or 0
    spark = counts.sparkSession
    if n == 0:
        return spark.range(1).select(
            F.lit(0).cast("long").alias("approved_amounts"), F.lit(None).cast("double").alias(out)
        )
    h = q * (n - 1)
    lo, hi = int(h // 1), int(-(-h // 1))
    frac = h - lo
    cum = positions.count_before(
        counts, [], [F.col(column).asc()], "_before", weight=F.col("_n"), max_task_rows=max_task_rows
    )
    covers = lambda i: (F.col("_before") <= F.lit(i)) & (F.col("_before") + F.col("_n") > F.lit(i))
    picked = cum.where(covers(lo) | covers(hi)).agg(
        F.max(F.when(covers(lo), F.col(column).cast("double"))).alias("_x_lo"),
        F.max(F.when(covers(hi), F.col(column).cast("double"))).alias("_x_hi"),
    )
    return picked.select(
        F.lit(n).cast("long").alias("approved_amounts"),
        (F.col("_x_lo") + F.lit(frac) * (F.col("_x_hi") - F.col("_x_lo"))).alias(out),
    )


def amount_quantile(payments: DataFrame, q: float = 0.99) -> DataFrame:
    return exact_quantile(value_counts(approved_amounts(payments), "amount"), "amount", q, "amount_p99")


def amount_quantile_approx(payments: DataFrame, q: float = 0.99, accuracy: int = 100_000) -> DataFrame:
    """Approximate quantile for very large inputs (bounded memory, one pass)."""
    return approved_amounts(payments).agg(
        F.count(F.lit(1)).cast("long").alias("approved_amounts"),
        F.percentile_approx(F.col("amount").cast("double"), q, accuracy).cast("double").alias("amount_p99_approx"),
    )


def quantile_trim(payments: DataFrame, q: float = 0.99) -> DataFrame:
    """Approved rows with a known amount at or below the exact q-quantile; the rest are dropped."""
    cut = amount_quantile(payments, q).first()["amount_p99"]
    approved = enrich.approved_filter(payments).where(F.col("amount").isNotNull())
    if cut is None:
        return approved.where(F.lit(False))
    return approved.where(F.col("amount").cast("double") <= F.lit(float(cut)))


def equal_width_histogram(
    values: DataFrame,
    value: str,
    bins: int,
    count_name: str,
    group_cols: list[str] | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Counts in ``bins`` equal-width bins from the least to the greatest value, per group.

    Bin i covers [lo + (i-1)w, lo + iw) and the last bin also holds the
    maximum; a constant column spans lo - 0.5 to hi + 0.5. Edges are computed
    as i * w + lo, and a value is placed by comparing it with those edges, so
    a value lying exactly on an edge always opens the next bin. Every bin is
    listed, empty ones with 0. ``weight`` names a column that says how many rows a
    value stands for. Groups must be few: their spans are broadcast.
    """
    group_cols = group_cols or []
    v = F.col(value).cast("double")
    times = F.col(weight) if weight else F.lit(1)
    data = values.select(*group_cols, v.alias("_x"), times.alias("_times")).where(F.col("_x").isNotNull())
    stats = data.groupBy(*group_cols).agg(F.min("_x").alias("_lo0"), F.max("_x").alias("_hi0"))
    stats = stats.select(
        *group_cols,
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"),
    ).withColumn("_step", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))

    def edge(i):
        return F.when(i >= F.lit(bins), F.col("_hi")).otherwise(i.cast("double") * F.col("_step") + F.col("_lo"))

    if group_cols:
        cond = reduce(lambda a, b: a & b, [F.col(f"d.{g}").eqNullSafe(F.col(f"s.{g}")) for g in group_cols])
        placed = data.alias("d").join(F.broadcast(stats).alias("s"), cond, "inner").select(
            *[F.col(f"d.{g}") for g in group_cols], "d._x", "d._times", "s._lo", "s._hi", "s._step"
        )
    else:
        # One statistics row: the join is a broadcast of that single row.
        placed = data.crossJoin(stats)
    j0 = F.least(
        F.floor((F.col("_x") - F.col("_lo")) * (F.lit(float(bins)) / (F.col("_hi") - F.col("_lo")))).cast("int"),
        F.lit(bins - 1),
    )
    placed = placed.withColumn("_j0", j0).withColumn(
        "_j",
        F.when(F.col("_x") < edge(F.col("_j0")), F.col("_j0") - 1)
        .when((F.col("_x") >= edge(F.col("_j0") + 1)) & (F.col("_j0") != bins - 1), F.col("_j0") + 1)
        .otherwise(F.col("_j0")),
    )
    counts = placed.groupBy(*group_cols, (F.col("_j") + 1).alias("bin")).agg(
        F.sum("_times").cast("long").alias(count_name)
    )
    grid = stats.crossJoin(values.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")))
    grid = grid.select(
        *group_cols,
        "bin",
        edge(F.col("bin") - 1).alias("bin_start"),
        edge(F.col("bin")).alias("bin_end"),
    )
    keys = [*group_cols, "bin"]
    cond = [grid[k].eqNullSafe(counts[k]) for k in keys]
    return grid.join(counts, cond, "left").select(
        *[grid[k] for k in keys],
        "bin_start",
        "bin_end",
        F.coalesce(counts[count_name], F.lit(0)).cast("long").alias(count_name),
    )


def amount_histogram(payments: DataFrame, bins: int = 50, q: float = 0.99) -> DataFrame:
    """Histogram of the approved amounts up to their q-quantile, from one scan of the payments."""
    counts = value_counts(approved_amounts(payments), "amount")
    cut = exact_quantile(counts, "amount", q, "amount_p99").first()["amount_p99"]
    kept = counts.where(F.col("amount").cast("double") <= F.lit(cut).cast("double"))
    return equal_width_histogram(kept, "amount", bins, "payments", weight="_n")


def score_histogram(merchant_scores: DataFrame, user_scores: DataFrame, bins: int = 30) -> DataFrame:
    values = merchant_scores.select(F.lit("merchant").alias("object_type"), "risk_score").unionByName(
        user_scores.select(F.lit("user").alias("object_type"), "risk_score")
    )
    return equal_width_histogram(values, "risk_score", bins, "entities", ["object_type"])

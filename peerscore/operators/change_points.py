"""Dates on which a merchant's daily turnover moved to a new level.

A two-sided cumulative-sum test runs over each merchant's dates in order. The dates
of one lookback are few, so a merchant is one row with one array, and the test is a
fold over that array inside Spark's own expressions; merchants run in parallel.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerscore.functions import columns as C
from peerscore.operators import enrich

# Dates before a level is tested, slack in standard deviations, and the sum that marks a change.
SETTLE_DATES = 28
SLACK = 0.5
LIMIT = 8.0

STATE = (
    "struct<n:int, mean:double, squares:double, least:double, most:double, total:double, up:double, down:double,"
    " changes:array<struct<change_date:date, direction:string, previous_avg_turnover:double>>>"
)


def _level(x: Column, turnover: Column, changes: Column) -> Column:
    """The state after the first date of a level."""
    zero = F.lit(0.0)
    names = ["n", "mean", "squares", "least", "most", "total", "up", "down", "changes"]
    values = [F.lit(1), x, zero, x, x, turnover, zero, zero, changes]
    return F.struct(*[v.alias(n) for n, v in zip(names, values, strict=True)]).cast(STATE)


def _step(state: Column, day: Column, settle: int, slack: float, limit: float) -> Column:
    """Test one date against its level, then count it in or start the next level with it."""
    turnover = day["turnover"]
    x, n = F.log1p(turnover), state["n"]
    spread = F.sqrt(state["squares"] / n)
    z = F.when(state["least"] < state["most"], (x - state["mean"]) / spread).otherwise(0.0)
    tested = n >= settle
    up = F.when(tested, F.greatest(F.lit(0.0), state["up"] + z - slack)).otherwise(0.0)
    down = F.when(tested, F.greatest(F.lit(0.0), state["down"] - z - slack)).otherwise(0.0)
    change = F.struct(
        day["date"].alias("change_date"),
        F.when(up > limit, "up").otherwise("down").alias("direction"),
        (state["total"] / n).alias("previous_avg_turnover"),
    )
    # Running mean and squared distances, which stay exact where sums of squares would cancel.
    mean = state["mean"] + (x - state["mean"]) / (n + 1)
    longer = F.struct(
        (n + 1).alias("n"),
        mean.alias("mean"),
        (state["squares"] + (x - state["mean"]) * (x - mean)).alias("squares"),
        F.least(state["least"], x).alias("least"),
        F.greatest(state["most"], x).alias("most"),
        (state["total"] + turnover).alias("total"),
        up.alias("up"),
        down.alias("down"),
        state["changes"].alias("changes"),
    ).cast(STATE)
    changed = (up > limit) | (down > limit)
    return F.when(n == 0, _level(x, turnover, state["changes"])).when(
        changed, _level(x, turnover, F.concat(state["changes"], F.array(change)))
    ).otherwise(longer)


def turnover_change_points(
    payments: DataFrame,
    anchor: dt.date | None,
    days: int = enrich.LOOKBACK_DAYS,
    settle: int = SETTLE_DATES,
    slack: float = SLACK,
    limit: float = LIMIT,
) -> DataFrame:
    """One row per merchant and date on which its turnover changed level, with the level before."""
    recent = enrich.lookback_filter(payments, anchor, days)
    amount = F.coalesce(F.sum(C.approved_amount()), F.lit(0)).cast("double")
    daily = recent.groupBy("merchant_id", F.to_date("tx_timestamp").alias("date")).agg(amount.alias("turnover"))
    known = daily.groupBy("merchant_id").agg(F.map_from_entries(F.collect_list(F.struct("date", "turnover"))).alias("known"))
    last = F.lit(anchor).cast("date")
    dates = F.sequence(F.date_sub(last, days), last)
    series = F.transform(dates, lambda d: F.struct(d.alias("date"), F.coalesce(F.col("known")[d], F.lit(0.0)).alias("turnover")))
    start = F.expr(f"CAST(named_struct('n', 0, 'mean', 0D, 'squares', 0D, 'least', 0D, 'most', 0D, 'total', 0D, 'up', 0D, 'down', 0D, 'changes', array()) AS {STATE})")
    found = F.aggregate(series, start, lambda state, day: _step(state, day, settle, slack, limit), lambda state: state["changes"])
    return known.select("merchant_id", F.inline(found))

"""Joins to tables that are unique on the join key, safe when one key is hot.

A marketplace merchant can carry a third of all payments. In a shuffle join
on merchant_id all of its rows would meet in one task, and the adaptive
planner cannot split that task when the next step (a group-by on the same
key) relies on the join's partitioning. Hot keys are therefore salted:

* A unique side of at most BROADCAST_MAX_ROWS rows (counted first) is simply
  broadcast: no shuffle, so no skew.
* Otherwise ``hot_keys`` (or ``salt_counts``, when counts per key exist already)
  finds the keys holding more than a partition's share of the rows. At most
  HOT_FACTOR x partitions keys qualify, so the list has a proven bound.
* ``join_unique`` then gives each row of a hot key one of S salts (S grows with
  the key's share, so each salt holds about one partition's worth of rows), copies
  that key's single row on the unique side S times, and joins on (key, salt).
  Other keys keep salt 0 and one copy. It is one join over one pass of the
  input: nothing is scanned twice, dropped or repeated.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key is hot when it holds more than 1 / (HOT_FACTOR x shuffle partitions) of the rows.
HOT_FACTOR = 2

# Unique sides up to this many rows are broadcast outright (the joined columns
# are a few short strings, so this stays within tens of megabytes); larger
# ones go through the salted shuffle join.
BROADCAST_MAX_ROWS = 250_000
# Rows of one task when rows with one key are brought together for several steps at once.
TASK_ROWS = 250_000
NULL_TAG = "\u0000"
KEY_SEPARATOR = "\u0001"


def small_enough(unique: DataFrame) -> bool:
    """True when ``unique`` has at most BROADCAST_MAX_ROWS rows (each task sends one number)."""
    return unique.count() <= BROADCAST_MAX_ROWS


def broadcast_join(big: DataFrame, unique: DataFrame, keys: list[str], null_safe: bool = False) -> DataFrame:
    """Inner join with ``unique`` broadcast; only for a side already checked by ``small_enough``."""
    return join_unique(big, F.broadcast(unique), keys, None, null_safe)


def partitions(spark) -> int:
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)


def together(rows: DataFrame, key: str | list[str], n_rows: int) -> DataFrame:
    """Rows with one key in one task each, for several steps in place; only for keys of which none is hot.

    The number of tasks grows with ``n_rows``, since such steps hold their rows at the same time.
    """
    tasks = max(min(partitions(rows.sparkSession), n_rows // 50_000), math.ceil(n_rows / TASK_ROWS), 1)
    return rows.repartition(tasks, *([key] if isinstance(key, str) else key))


def hot_share(spark) -> float:
    return 1.0 / (HOT_FACTOR * partitions(spark))


def key_tag(keys: list[str]) -> Column:
    """One text value per key tuple; a null part has its own marker, so nulls stay a group."""
    parts = [F.coalesce(F.col(k).cast("string"), F.lit(NULL_TAG)) for k in keys]
    return parts[0] if len(parts) == 1 else F.concat_ws(KEY_SEPARATOR, *parts)


def salt_counts(counts: DataFrame, keys: list[str], count_col: str) -> dict[str, int]:
    """Salts per hot key tuple (as ``key_tag``): keys above a partition's share of the rows.

    ``counts`` has one row per key tuple. The returned mapping has at most
    HOT_FACTOR x partitions entries.
    """
    spark = counts.sparkSession
    totals = counts.agg(F.sum(count_col).alias("total"))
    share = hot_share(spark)
    hot = (
        counts.crossJoin(F.broadcast(totals))
        .where(F.col(count_col) > F.col("total") * F.lit(share))
        .select(key_tag(keys).alias("tag"), F.col(count_col).alias("n"), "total")
        .collect()
    )
    per_partition = [r["total"] / partitions(spark) for r in hot]
    return {r["tag"]: max(2, math.ceil(r["n"] / p)) for r, p in zip(hot, per_partition)}


def hot_keys(rows: DataFrame, keys: list[str]) -> list[dict[str, int]]:
    """For each key column, salts per hot key (as ``salt_counts``), without counting every key.

    Keys are first counted by hash bucket, which each task combines to a few thousand
    numbers. A hot key makes its bucket hot, so single keys are counted in such buckets only.
    """
    parts = partitions(rows.sparkSession)
    buckets = 16 * HOT_FACTOR * parts

    def counts(wanted: Column, of: list[Column]) -> DataFrame:
        each = [F.struct(F.lit(i).alias("column"), c.cast("string").alias("value")) for i, c in enumerate(of)]
        values = rows.select(F.explode(F.array(*each)).alias("v")).select("v.*")
        return values.where(wanted).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))

    by_bucket = counts(F.lit(True), [F.when(F.col(k).isNotNull(), F.pmod(F.xxhash64(F.col(k).cast("string")), F.lit(buckets))) for k in keys])
    totals = by_bucket.groupBy().agg(F.sum("n").alias("total"))
    found = by_bucket.crossJoin(F.broadcast(totals)).select("*", (F.col("total") / len(keys)).alias("rows"))
    share = hot_share(rows.sparkSession)
    full = found.where(F.col("value").isNotNull() & (F.col("n") > F.col("rows") * F.lit(share))).collect()
    salts: list[dict[str, int]] = [{} for _ in keys]
    if full:
        total = full[0]["rows"]
        bucket = F.pmod(F.xxhash64("value"), F.lit(buckets)).cast("string")
        within = F.concat_ws(":", "column", bucket).isin([f"{r['column']}:{r['value']}" for r in full])
        for r in counts(within, [F.col(k) for k in keys]).where(F.col("n") > total * share).collect():
            salts[r["column"]][r["value"]] = max(2, math.ceil(r["n"] * parts / total))
    return salts


def _salt_map(salts: dict[str, int]) -> Column:
    return F.create_map(*[x for tag, s in salts.items() for x in (F.lit(tag), F.lit(int(s)))])


def _condition(left: str, right: str, keys: list[str], null_safe: bool) -> Column:
    def eq(k: str) -> Column:
        lc, rc = F.col(f"{left}.{k}"), F.col(f"{right}.{k}")
        return lc.eqNullSafe(rc) if null_safe else lc == rc

    return reduce(lambda a, b: a & b, [eq(k) for k in keys])


def join_unique(
    big: DataFrame,
    unique: DataFrame,
    keys: list[str],
    salts: dict[str, int] | None = None,
    null_safe: bool = False,
    how: str = "inner",
) -> DataFrame:
    """Join of ``big`` with ``unique`` (at most one row per key), salting hot keys.

    Returns every column of ``big`` followed by the non-key columns of ``unique``.
    With ``null_safe`` a null key matches a null key (nulls form a group).
    ``how`` is "inner" or "left".
    """
    extra = [c for c in unique.columns if c not in keys]
    if salts:
        lookup = _salt_map(salts)
        count = F.coalesce(F.element_at(lookup, key_tag(keys)), F.lit(1))
        big = big.withColumn("_salt", F.pmod(F.xxhash64(*big.columns), count).cast("int"))
        unique = unique.withColumn("_salt", F.explode(F.sequence(F.lit(0), count - 1)))
        cond = _condition("l", "r", keys, null_safe) & (F.col("l._salt") == F.col("r._salt"))
    else:
        cond = _condition("l", "r", keys, null_safe)
    joined = big.alias("l").join(unique.alias("r"), cond, how)
    return joined.select(
        *[F.col(f"l.{c}") for c in big.columns if c != "_salt"], *[F.col(f"r.{c}") for c in extra]
    )


def look_up(rows: DataFrame, unique: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join rows to a table that is unique on ``key``: broadcast when small, else with hot keys salted."""
    if small_enough(unique):
        return join_unique(rows, F.broadcast(unique), [key], how=how)
    return join_unique(rows, unique, [key], hot_keys(rows, [key])[0], how=how)

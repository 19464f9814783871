"""Ranks and running positions that stay parallel when one group is huge.

A window ``partitionBy(group).orderBy(value)`` sends every row of a group to
one task. Peer groups (one category may hold a third of all merchants) and the
review queue itself (one global order) can be far larger than a task should
hold. ``count_before`` therefore has two plans:

* groups that fit a task (checked by counting them first) use a plain window;
* larger ones are range-partitioned on (group, order) by a global sort, which
  splits a hot group over many tasks. Each task numbers its own rows, and a
  small table of per-task totals (at most tasks + groups rows) supplies the
  offset of each task within its group. Places in one order over all rows are
  counted while the sorted rows are written, so that rows are shuffled once.

Both give the sum of ``weight`` over the rows that come strictly before each
row in its group. Ranks with gaps, 1-based queue positions and the cumulative
counts behind exact quantiles are all built on it.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerscore.operators import joins

# Largest group that a single window task is allowed to hold.
MAX_TASK_ROWS = 1_000_000


def checkpoint_folder(spark) -> str:
    """The session's checkpoint folder: ``spark.checkpoint.dir`` or the SparkContext's.

    Must be shared storage on a cluster. When neither is set, a folder beside
    the session's stored tables (the warehouse) is used.
    """
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    return folder.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet into the checkpoint folder and continue from the written copy.

    Used where a result is read by several later jobs, or must not be
    recomputed differently after a lost executor: the written table cuts the
    lineage, survives executor loss, and is computed exactly once (an RDD
    checkpoint would compute its input a second time to write it).
    """
    spark = df.sparkSession
    path = f"{checkpoint_folder(spark)}/peerscore-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def largest_group(df: DataFrame, group_cols: list[str]) -> int:
    """Row count of the biggest group (of the whole frame when there are no groups)."""
    total = df.count()
    if not group_cols or total <= MAX_TASK_ROWS:
        # No group can be larger than the whole frame.
        return total
    row = df.groupBy(*group_cols).count().agg(F.max("count")).first()
    return int(row[0] or 0)


def _null_safe_on(left: str, right: str, cols: list[str]) -> Column:
    conds = [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in cols]
    return reduce(lambda a, b: a & b, conds)


def count_before(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    out: str,
    weight: Column | None = None,
    max_task_rows: int | None = MAX_TASK_ROWS,
) -> DataFrame:
    """Add ``out``: total ``weight`` (default 1) of the rows before each row in its group.

    ``order`` must be a total order within each group when positions have to be
    unique; rows that tie on it still receive distinct positions in some order.
    ``max_task_rows=None`` always takes the distributed plan.
    """
    w = F.lit(1).cast("long") if weight is None else weight.cast("long")
    if max_task_rows is not None and largest_group(df, group_cols) <= max_task_rows:
        win = Window.partitionBy(*group_cols).orderBy(*order) if group_cols else Window.orderBy(*order)
        frame = win.rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumn(out, F.coalesce(F.sum(w).over(frame), F.lit(0)).cast("long"))
    if not group_cols and weight is None:
        return _rows_before(df, order, out)
    return _count_before_distributed(df, group_cols, order, out, w)


def _rows_before(df: DataFrame, order: list[Column], out: str) -> DataFrame:
    """Add ``out``: the rows before each row in one global order, from a single shuffle.

    The number that Spark gives each row of the sorted frame holds the task above bit 33 and
    the row's place in that task below it.
    """
    sorted_rows = materialize(df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()))
    task, place = F.shiftright("_at", 33), F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = sorted_rows.groupBy(task.alias("_task")).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = materialize(sizes.select("_task", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")))
    joined = sorted_rows.join(F.broadcast(offsets), task == F.col("_task"))  # one row per task
    return joined.select(*df.columns, (place + F.col("_offset")).cast("long").alias(out))


def _count_before_distributed(
    df: DataFrame, group_cols: list[str], order: list[Column], out: str, w: Column
) -> DataFrame:
    cols = df.columns
    keyed = (
        df.withColumn("_w", w)
        .orderBy(*[F.col(c).asc_nulls_first() for c in group_cols], *order)
        .withColumn("_part", F.spark_partition_id())
    )
    # Pin the range assignment: both branches below must see the same tasks.
    keyed = materialize(keyed)

    totals = keyed.groupBy("_part", *group_cols).agg(F.sum("_w").alias("_part_w"))
    by_task = (Window.partitionBy(*group_cols) if group_cols else Window).orderBy("_part")
    offsets = totals.select(
        "_part",
        *group_cols,
        F.coalesce(
            F.sum("_part_w").over(by_task.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    local_win = (
        Window.partitionBy("_part", *group_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local = keyed.withColumn("_local", F.coalesce(F.sum("_w").over(local_win), F.lit(0)))
    joined = local.alias("l").join(
        offsets.alias("r"), _null_safe_on("l", "r", ["_part", *group_cols]), "inner"
    )
    return joined.select(
        *[F.col(f"l.{c}") for c in cols],
        (F.col("l._local") + F.col("r._offset")).cast("long").alias(out),
    )


def rank_desc(
    df: DataFrame,
    group_cols: list[str],
    value: str,
    out: str,
    max_task_rows: int | None = MAX_TASK_ROWS,
) -> DataFrame:
    """Rank with gaps by ``value`` descending: 1 + rows of the group with a higher value.

    Equal values share a rank (100, 100, 50 give 1, 1, 3). Groups that fit a
    task use ``rank()`` over a window. Otherwise rows are first collapsed to
    distinct (group, value) pairs with their counts, so a value repeated by
    many rows cannot pile up in one place. Null values rank last.
    """
    if max_task_rows is not None and largest_group(df, group_cols) <= max_task_rows:
        win = Window.partitionBy(*group_cols).orderBy(F.col(value).desc_nulls_last())
        return df.withColumn(out, F.rank().over(win).cast("long"))
    distinct_values = materialize(df.groupBy(*group_cols, value).agg(F.count(F.lit(1)).alias("_n")))
    ranked = _count_before_distributed(
        distinct_values,
        group_cols,
        [F.col(value).desc_nulls_last()],
        "_before",
        F.col("_n").cast("long"),
    ).select(*group_cols, value, "_n", (F.col("_before") + 1).cast("long").alias(out))
    keys = [*group_cols, value]
    # A value shared by very many rows is a hot join key: salt it (or broadcast a small table).
    if joins.small_enough(ranked):
        return joins.broadcast_join(df, ranked.drop("_n"), keys, null_safe=True)
    salts = joins.salt_counts(ranked, keys, "_n")
    return joins.join_unique(df, ranked.drop("_n"), keys, salts, null_safe=True)


def position(
    df: DataFrame,
    order: list[Column],
    out: str,
    max_task_rows: int | None = MAX_TASK_ROWS,
) -> DataFrame:
    """1-based position of each row in one global order, without gaps."""
    numbered = count_before(df, [], order, "_before", max_task_rows=max_task_rows)
    return numbered.withColumn(out, (F.col("_before") + 1).cast("long")).drop("_before")

"""Ranking rows by integer keys with a distributed least-significant-digit radix sort.

The keys are read as one composite number of several digits, lowest digit first.
Each pass is a stable counting sort on one digit: every task counts the digits of
its own range of places, prefix sums over (digit, range) say where each range's
rows with that digit begin, and every row moves to that start plus its turn. The
next pass deals the rows out again by their new places, in ranges of equal length,
so no key value, however common, can fill a task. After the last digit a row's
place is its final rank. Each pass is written out, so a lost executor repeats
only the current one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerscore.operators.positions import materialize

DIGIT_BITS = 11
RANGE_ROWS = 1_000_000


def turns(digits: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How many equal digits came before each one; ``counts`` holds those seen earlier and is brought up to date."""
    order = np.argsort(digits, kind="stable")
    here = np.bincount(digits, minlength=len(counts))
    first = np.cumsum(here) - here
    turn = np.empty(len(digits), np.int64)
    turn[order] = np.arange(len(digits)) - first[digits[order]]
    turn += counts[digits]
    counts += here
    return turn


def _counting_pass(rows: DataFrame, key: str, shift: int, digit_bits: int) -> DataFrame:
    """Give every row its place after a stable sort on one digit of ``key``.

    Rows come in the order of their places, in ranges named ``range`` (null: the task's own).
    """
    names = [name for name in rows.columns if name != "place"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, counts = None, np.zeros(0, np.int64)
        for batch in batches:
            ranges = batch.column("range").fill_null(TaskContext.get().partitionId()).to_numpy()
            digits = (batch.column(key).to_numpy() >> shift) & ((1 << digit_bits) - 1)
            turn = np.empty(len(batch), np.int64)
            edges = [0, *(np.flatnonzero(np.diff(ranges)) + 1).tolist(), len(batch)]
            for a, b in zip(edges, edges[1:], strict=False):
                if a < b:
                    if ranges[a] != current:
                        current, counts = ranges[a], np.zeros(1 << digit_bits, np.int64)
                    turn[a:b] = turns(digits[a:b], counts)
            own = {name: batch.column(name) for name in names} | {"range": pa.array(ranges)}
            yield pa.RecordBatch.from_pydict(own | {"digit": pa.array(digits), "turn": pa.array(turn)})

    schema = ", ".join(f"{name} long" for name in [*names, "digit", "turn"])
    counted = materialize(rows.mapInArrow(run, schema))

    sizes = counted.groupBy("digit", "range").agg(F.count(F.lit(1)).alias("n"))
    sizes = materialize(sizes)
    of_digit = sizes.groupBy("digit").agg(F.sum("n").alias("n"))  # at most 2 ** digit_bits rows
    lower = of_digit.select("digit", (F.sum("n").over(Window.orderBy("digit")) - F.col("n")).alias("lower"))
    earlier = F.sum("n").over(Window.partitionBy("digit").orderBy("range")) - F.col("n")
    starts = sizes.select("digit", "range", earlier.alias("earlier")).join(F.broadcast(lower), "digit")
    placed = counted.join(starts, ["digit", "range"])
    return placed.select(*names, (F.col("lower") + F.col("earlier") + F.col("turn")).alias("place"))


def rank(rows: DataFrame, keys: list[str], digit_bits: int = DIGIT_BITS, range_rows: int = RANGE_ROWS) -> DataFrame:
    """Add ``rank`` (1, 2, 3, ...) in ascending order of ``keys``; all columns must be long.

    Rows that agree on every key get neighbouring ranks. Keys must not be null and
    may be negative. An empty table gives an empty result.
    """
    columns = rows.columns
    rows = materialize(rows)
    limits = rows.agg(*[f(k).alias(f"{f.__name__}_{k}") for k in keys for f in (F.min, F.max)]).first()
    shifted = {k: F.col(k) - F.lit(limits[f"min_{k}"] or 0) for k in keys}
    placed = rows.select(
        *columns, *[c.alias(f"key_{k}") for k, c in shifted.items()],
        F.lit(None).cast("long").alias("range"), F.lit(0).cast("long").alias("place"),
    )
    for k in reversed(keys):
        bits = ((limits[f"max_{k}"] or 0) - (limits[f"min_{k}"] or 0)).bit_length()
        for shift in range(0, bits, digit_bits):
            placed = _counting_pass(placed, f"key_{k}", shift, digit_bits)
            placed = placed.withColumn("range", F.floor(F.col("place") / range_rows))
            placed = placed.repartition("range").sortWithinPartitions("range", "place")
    return placed.select(*columns, (F.col("place") + 1).alias("rank"))

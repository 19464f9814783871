"""Reproducible random draws as column expressions.

``rand(seed)`` depends on how rows are split into partitions, so a rerun on
another cluster size would plant different rows. Here every draw is a hash of
(seed, stream name, row identity), turned into a uniform number in (0, 1):
the same seed and rows give the same draws however the data is partitioned.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2**53)


def uniform(seed: int, stream: str, *identity: Column) -> Column:
    """Uniform double in the open interval (0, 1)."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(stream), *identity)
    return (F.shiftrightunsigned(h, 11).cast("double") + F.lit(0.5)) / F.lit(_TWO_53)


def uniform_int(seed: int, stream: str, low: int, high: int, *identity: Column) -> Column:
    """Integer drawn uniformly from low..high inclusive."""
    span = high - low + 1
    return (F.lit(low) + F.floor(uniform(seed, stream, *identity) * F.lit(float(span)))).cast("int")


def standard_normal(seed: int, stream: str, *identity: Column) -> Column:
    """Standard normal draw by the Box-Muller transform of two uniforms."""
    u1 = uniform(seed, stream + ":u1", *identity)
    u2 = uniform(seed, stream + ":u2", *identity)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def lognormal(median: Column, sigma: float, seed: int, stream: str, *identity: Column) -> Column:
    """exp(ln(median) + sigma * z): a lognormal with the given median and log-sd."""
    return F.exp(F.log(median) + F.lit(float(sigma)) * standard_normal(seed, stream, *identity))


def choice(u: Column, options: list[tuple[str, float]]) -> Column:
    """Pick an option by cumulative probability; the last option takes the remainder."""
    expr = None
    cumulative = 0.0
    for value, p in options[:-1]:
        cumulative += p
        cond = u < F.lit(cumulative)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    last = F.lit(options[-1][0])
    return last if expr is None else expr.otherwise(last)

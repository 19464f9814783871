"""Column expressions shared by the operators.

All of these are built-in Spark expressions, so they run inside whole-stage
generated code; none of them calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

APPROVED = "approved"
DECLINED = "declined"

# Night is 00:00:00 to 05:59:59.999999 of the stored wall-clock time.
NIGHT_FIRST_HOUR = 0
NIGHT_LAST_HOUR = 5


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tx_hour(ts: Column | str = "tx_timestamp") -> Column:
    """Hour 0-23 of a zone-less timestamp; null for a null timestamp."""
    return F.hour(col_or_name(ts)).cast("int")


def wall_clock_micros(ts: Column | str = "tx_timestamp") -> Column:
    """Microseconds since 1970 of a zone-less timestamp, the same in every session time zone."""
    ts = col_or_name(ts)
    minutes = (F.unix_date(F.to_date(ts)).cast("long") * 24 + F.hour(ts)) * 60 + F.minute(ts)
    return minutes * 60_000_000 + (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("long")


def is_night(ts: Column | str = "tx_timestamp") -> Column:
    """1 for hours 0 to 5, else 0 (also for a null timestamp)."""
    h = F.hour(col_or_name(ts))
    return F.when(h.between(NIGHT_FIRST_HOUR, NIGHT_LAST_HOUR), 1).otherwise(0).cast("int")


def is_out_of_home(user_city: Column | str, merchant_city: Column | str) -> Column:
    """1 when both cities are known and differ as exact text, else 0."""
    u, m = col_or_name(user_city), col_or_name(merchant_city)
    return F.when(u.isNotNull() & m.isNotNull() & (u != m), 1).otherwise(0).cast("int")


def is_status(status: str, c: Column | str = "status") -> Column:
    """True only for exactly ``status``; null and other spellings are false."""
    return F.coalesce(col_or_name(c) == F.lit(status), F.lit(False))


def approved_amount(amount: Column | str = "amount", status: Column | str = "status") -> Column:
    """The amount of an approved row, null otherwise."""
    return F.when(is_status(APPROVED, status), col_or_name(amount))


def ratio_or_zero(x: Column | str, mean: Column | str) -> Column:
    """x / mean as a double; 0 when either side is null or the mean is 0."""
    return F.coalesce(
        F.try_divide(col_or_name(x).cast("double"), col_or_name(mean).cast("double")),
        F.lit(0.0),
    )


def clipped_component(x: Column | str, baseline: float, scale: float) -> Column:
    """(x - baseline) / scale clipped to 0..1, a missing x counting as 0."""
    v = F.coalesce(col_or_name(x).cast("double"), F.lit(0.0))
    if baseline:
        v = v - F.lit(float(baseline))
    return F.least(F.greatest(v / F.lit(float(scale)), F.lit(0.0)), F.lit(1.0))


def round_half_up(x: Column | str, digits: int) -> Column:
    """Round to ``digits`` places, halves away from zero, as a double."""
    return F.round(col_or_name(x), digits).cast("double")


def round_half_even(x: Column | str, digits: int) -> Column:
    """Round a double to ``digits`` places with halves to even, like NumPy's ``round``.

    Scaling then ``rint`` works on the binary value exactly as NumPy does, so the
    last digit agrees with a NumPy result even when ``bround`` would not.
    """
    scale = float(10**digits)
    return F.rint(col_or_name(x).cast("double") * F.lit(scale)) / F.lit(scale)

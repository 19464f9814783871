"""Small hand-built raw tables for edge-case tests.

All ids, cities and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from peerscore.sources import schemas
from peerscore.sources.tables import RawTables


def ts(day: str, clock: str = "12:00:00") -> dt.datetime:
    return dt.datetime.fromisoformat(f"{day} {clock}")


def money(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def users(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """rows: (user_id, city, segment)."""
    full = [(u, dt.date(2024, 1, 1), 30, city, seg, "low") for u, city, seg in rows]
    return spark.createDataFrame(full, schemas.USERS)


def merchants(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """rows: (merchant_id, category, city) or (merchant_id, category, city, size, base_amount)."""
    full = []
    for r in rows:
        m, cat, city = r[:3]
        size = r[3] if len(r) > 3 else "small"
        base = r[4] if len(r) > 4 else 100
        full.append((m, cat, 1000, city, dt.date(2024, 1, 1), size, base))
    return spark.createDataFrame(full, schemas.MERCHANTS)


def payments(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """rows: (tx_id, user_id, merchant_id, timestamp, amount, status)."""
    full = [
        (t, u, m, when, money(a), "online", status, "D000000001", "normal")
        for t, u, m, when, a, status in rows
    ]
    return spark.createDataFrame(full, schemas.PAYMENTS)


def cases(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, schemas.INJECTED_CASES)


def tables(spark, user_rows, merchant_rows, payment_rows, case_rows=()) -> RawTables:
    return RawTables(
        users=users(spark, user_rows),
        merchants=merchants(spark, merchant_rows),
        payments=payments(spark, payment_rows),
        injected_cases=cases(spark, list(case_rows)),
    )

"""Declared schemas of the four raw inputs of the payment review system.

Reading with a declared schema (instead of inferring one per file) keeps the
types stable from run to run: money stays decimal(18,2) and timestamps stay
zone-less wall-clock values (``timestamp_ntz``), so night hours and calendar
dates never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

USERS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("signup_date", T.DateType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("city", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("risk_profile", T.StringType()),
    ]
)

MERCHANTS = T.StructType(
    [
        T.StructField("merchant_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("mcc", T.IntegerType()),
        T.StructField("city", T.StringType()),
        T.StructField("registration_date", T.DateType()),
        T.StructField("merchant_size", T.StringType()),
        T.StructField("base_amount", T.IntegerType()),
    ]
)

PAYMENTS = T.StructType(
    [
        T.StructField("tx_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("merchant_id", T.StringType()),
        T.StructField("tx_timestamp", T.TimestampNTZType()),
        T.StructField("amount", T.DecimalType(18, 2)),
        T.StructField("channel", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("injected_scenario", T.StringType()),
    ]
)

INJECTED_CASES = T.StructType(
    [
        T.StructField("object_type", T.StringType()),
        T.StructField("object_id", T.StringType()),
        T.StructField("scenario", T.StringType()),
    ]
)

# Raw inputs in the order every per-table report lists them.
RAW_TABLES: dict[str, T.StructType] = {
    "users": USERS,
    "merchants": MERCHANTS,
    "payments": PAYMENTS,
    "injected_cases": INJECTED_CASES,
}

# Columns whose equality makes two rows copies of each other in every column.
# The payment feed re-delivers a payment with the same tx_id only as an exact
# copy, so comparing tx_id alone finds the same repeats as comparing whole
# rows while shuffling one narrow column instead of nine.
COPY_KEYS: dict[str, list[str]] = {"payments": ["tx_id"]}

"""Planting labelled anomalies into an existing payments table, for back-tests.

A back-test takes the payments a team already has, appends rows that behave
like a known fraud pattern for a few sampled merchants or users, scores the
result and checks where the planted entities land in the queues. The two
patterns are a merchant spike (a burst of large, night-heavy payments in the
last three weeks) and a user burst (four days of payments across many
merchants). Every draw is a hash of (seed, entity, row number, field), so
results do not depend on partitioning.

Counterparties are drawn with equi-joins, not per-row lookups: merchants are
laid out on a line of weight slots (small 1, medium 2, large 4) numbered
0..S-1, users on positions 0..U-1, and each row joins the slot or position its
uniform draw points at.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerscore.functions import draws
from peerscore.operators import positions
from peerscore.sources import schemas

DEFAULT_SEED = 42
MERCHANT_CASES = 6
USER_CASES = 12

# Merchant size weights for drawing counterparties.
SIZE_WEIGHTS = {"small": 1, "medium": 2, "large": 4}

# Times of planted rows: night hours 0-5, otherwise daytime hours 7-22.
NIGHT_HOURS = (0, 5)
DAY_HOURS = (7, 22)


def sample_cases(
    users: DataFrame,
    merchants: DataFrame,
    seed: int = DEFAULT_SEED,
    merchant_cases: int = MERCHANT_CASES,
    user_cases: int = USER_CASES,
) -> DataFrame:
    """Draw distinct merchants and users without replacement; emit their label rows.

    Ids are ordered by a seeded hash and the first k are taken, which is a
    top-k (no global sort) and gives every id the same chance.
    """

    def draw(ids: DataFrame, key: str, k: int, object_type: str, scenario: str) -> DataFrame:
        distinct = ids.select(F.col(key).alias("object_id")).where(F.col("object_id").isNotNull()).distinct()
        order = F.xxhash64(F.lit(int(seed)), F.lit(object_type), F.col("object_id"))
        return distinct.orderBy(order, "object_id").limit(k).select(
            F.lit(object_type).alias("object_type"), "object_id", F.lit(scenario).alias("scenario")
        )

    return draw(merchants, "merchant_id", merchant_cases, "merchant", "merchant_spike").unionByName(
        draw(users, "user_id", user_cases, "user", "user_burst")
    )


def merchant_slots(merchants: DataFrame, max_task_rows: int | None = positions.MAX_TASK_ROWS) -> tuple[DataFrame, int]:
    """(slot, merchant_id, base_amount) rows, one per unit of size weight, and the slot count."""
    weight = F.coalesce(
        *[F.when(F.col("merchant_size") == F.lit(s), F.lit(w)) for s, w in SIZE_WEIGHTS.items()], F.lit(0)
    )
    weighted = merchants.select("merchant_id", "base_amount", weight.alias("_w")).where(F.col("_w") > 0)
    total = weighted.agg(F.sum("_w")).first()[0] or 0
    laid = positions.count_before(
        weighted, [], [F.col("merchant_id").asc()], "_start", weight=F.col("_w"), max_task_rows=max_task_rows
    )
    slots = laid.select(
        "_start", "merchant_id", "base_amount", F.explode(F.sequence(F.lit(0), F.col("_w") - 1)).alias("_k")
    ).select((F.col("_start") + F.col("_k")).cast("long").alias("slot"), "merchant_id", "base_amount")
    return slots, int(total)


def user_positions(users: DataFrame, max_task_rows: int | None = positions.MAX_TASK_ROWS) -> tuple[DataFrame, int]:
    """(user_pos, user_id) with positions 0..U-1 in id order, and U."""
    ids = users.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    count = ids.count()
    numbered = positions.count_before(ids, [], [F.col("user_id").asc()], "user_pos", max_task_rows=max_task_rows)
    return numbered, int(count)


def _pick(u: Column, size: int) -> Column:
    return F.least(F.floor(u * F.lit(float(size))), F.lit(size - 1)).cast("long")


def weighted_assignment(
    payments: DataFrame,
    users: DataFrame,
    merchants: DataFrame,
    seed: int = DEFAULT_SEED,
    max_task_rows: int | None = positions.MAX_TASK_ROWS,
) -> DataFrame:
    """Number the payments 1..n and give each a size-weighted merchant and a uniform user."""
    order = [F.col(c).asc_nulls_first() for c in payments.columns]
    numbered = positions.position(payments, order, "row_no", max_task_rows)
    slots, n_slots = merchant_slots(merchants, max_task_rows)
    people, n_users = user_positions(users, max_task_rows)
    row = F.col("row_no")
    picked = numbered.select(
        "row_no",
        "tx_id",
        _pick(draws.uniform(seed, "assign:merchant", row), max(n_slots, 1)).alias("slot"),
        _pick(draws.uniform(seed, "assign:user", row), max(n_users, 1)).alias("user_pos"),
    )
    return (
        picked.join(slots.select("slot", F.col("merchant_id").alias("assigned_merchant_id")), "slot", "left")
        .join(people.select("user_pos", F.col("user_id").alias("assigned_user_id")), "user_pos", "left")
        .select("row_no", "tx_id", "assigned_merchant_id", "assigned_user_id")
    )


def _timestamp(day: Column, seed: int, stream: str, p_night: float, *identity: Column) -> Column:
    night = draws.uniform(seed, stream + ":night", *identity) < F.lit(p_night)
    hour = F.when(night, draws.uniform_int(seed, stream + ":hour", *NIGHT_HOURS, *identity)).otherwise(
        draws.uniform_int(seed, stream + ":hour", *DAY_HOURS, *identity)
    )
    minute = draws.uniform_int(seed, stream + ":minute", 0, 59, *identity)
    second = draws.uniform_int(seed, stream + ":second", 0, 59, *identity)
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), hour, minute, second)


def _amount(base: Column, low: float, high: float, sigma: float, seed: int, stream: str, *identity: Column) -> Column:
    factor = F.lit(low) + F.lit(high - low) * draws.uniform(seed, stream + ":factor", *identity)
    median = base.cast("double") * factor
    value = draws.lognormal(median, sigma, seed, stream + ":amount", *identity)
    return F.when(base.isNotNull(), F.round(value, 2).cast("decimal(18,2)"))


def _device(seed: int, stream: str, *identity: Column) -> Column:
    return F.format_string("D%09d", draws.uniform_int(seed, stream + ":device", 0, 999_999_999, *identity))


def fresh_id_start(payments: DataFrame) -> int:
    """First number above every 'T' + digits id in use, so new ids cannot collide."""
    digits = F.regexp_extract(F.col("tx_id"), r"^T(\d+)$", 1)
    top = payments.agg(F.max(F.when(digits != "", digits.cast("decimal(38,0)")))).first()[0]
    return int(top or 0) + 1


def _with_fresh_ids(rows: DataFrame, start: int, order: list[Column]) -> DataFrame:
    numbered = positions.position(rows, order, "_k")
    return numbered.withColumn(
        "tx_id", F.format_string("T%012d", (F.lit(start) + F.col("_k") - 1).cast("long"))
    ).drop("_k")


def _as_payments(rows: DataFrame) -> DataFrame:
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in schemas.PAYMENTS.fields])


def inject_merchant_spike(
    payments: DataFrame,
    cases: DataFrame,
    users: DataFrame,
    merchants: DataFrame,
    anchor: dt.date,
    seed: int = DEFAULT_SEED,
    rows_per_case: int = 260,
    days: int = 21,
    p_night: float = 0.42,
    p_declined: float = 0.04,
) -> DataFrame:
    """Append ``rows_per_case`` spike payments to each merchant case (label merchant_spike)."""
    picked = cases.where(F.col("object_type") == "merchant").select(F.col("object_id").alias("merchant_id")).distinct()
    base = picked.join(merchants.select("merchant_id", "base_amount"), "merchant_id", "left")
    rows = base.select("merchant_id", "base_amount", F.explode(F.sequence(F.lit(1), F.lit(rows_per_case))).alias("r"))
    ident = (F.col("merchant_id"), F.col("r"))
    people, n_users = user_positions(users)
    day = F.date_sub(F.lit(anchor), draws.uniform_int(seed, "spike:day", 0, days - 1, *ident))
    drawn = rows.select(
        "merchant_id",
        "r",
        _pick(draws.uniform(seed, "spike:user", *ident), max(n_users, 1)).alias("user_pos"),
        _timestamp(day, seed, "spike", p_night, *ident).alias("tx_timestamp"),
        _amount(F.col("base_amount"), 2.2, 4.2, 0.45, seed, "spike", *ident).alias("amount"),
        draws.choice(
            draws.uniform(seed, "spike:channel", *ident), [("card_present", 0.2), ("online", 0.6), ("mobile", 0.2)]
        ).alias("channel"),
        F.when(draws.uniform(seed, "spike:status", *ident) < F.lit(p_declined), F.lit("declined"))
        .otherwise(F.lit("approved"))
        .alias("status"),
        _device(seed, "spike", *ident).alias("device_id"),
        F.lit("merchant_spike").alias("injected_scenario"),
    ).join(people, "user_pos", "left")
    new = _with_fresh_ids(drawn, fresh_id_start(payments), [F.col("merchant_id"), F.col("r")])
    return payments.unionByName(_as_payments(new))


def inject_user_burst(
    payments: DataFrame,
    cases: DataFrame,
    merchants: DataFrame,
    anchor: dt.date,
    seed: int = DEFAULT_SEED,
    rows_per_case: int = 85,
    start_days_back: tuple[int, int] = (5, 27),
    burst_days: int = 4,
    p_night: float = 0.35,
    p_declined: float = 0.12,
) -> DataFrame:
    """Append ``rows_per_case`` burst payments to each user case (label user_burst)."""
    picked = cases.where(F.col("object_type") == "user").select(F.col("object_id").alias("user_id")).distinct()
    rows = picked.select("user_id", F.explode(F.sequence(F.lit(1), F.lit(rows_per_case))).alias("r"))
    ident = (F.col("user_id"), F.col("r"))
    start = F.date_sub(F.lit(anchor), draws.uniform_int(seed, "burst:start", *start_days_back, F.col("user_id")))
    day = F.least(F.date_add(start, draws.uniform_int(seed, "burst:day", 0, burst_days - 1, *ident)), F.lit(anchor))
    slots, n_slots = merchant_slots(merchants)
    drawn = rows.select(
        "user_id",
        "r",
        _pick(draws.uniform(seed, "burst:merchant", *ident), max(n_slots, 1)).alias("slot"),
        _timestamp(day, seed, "burst", p_night, *ident).alias("tx_timestamp"),
        draws.choice(
            draws.uniform(seed, "burst:channel", *ident), [("card_present", 0.25), ("online", 0.5), ("mobile", 0.25)]
        ).alias("channel"),
        F.when(draws.uniform(seed, "burst:status", *ident) < F.lit(p_declined), F.lit("declined"))
        .otherwise(F.lit("approved"))
        .alias("status"),
        _device(seed, "burst", *ident).alias("device_id"),
        F.lit("user_burst").alias("injected_scenario"),
    ).join(slots, "slot", "left")
    drawn = drawn.withColumn("amount", _amount(F.col("base_amount"), 0.6, 1.9, 0.65, seed, "burst", *ident))
    new = _with_fresh_ids(drawn, fresh_id_start(payments), [F.col("user_id"), F.col("r")])
    return payments.unionByName(_as_payments(new))


def chronological_ids(payments: DataFrame, max_task_rows: int | None = positions.MAX_TASK_ROWS) -> DataFrame:
    """Renumber payments in time order as T0000001, T0000002, ...; null times go last."""
    order = [F.col("tx_timestamp").asc_nulls_last()] + [
        F.col(c).asc_nulls_first() for c in payments.columns if c != "tx_timestamp"
    ]
    numbered = positions.position(payments, order, "_pos", max_task_rows)
    return numbered.select(
        F.format_string("T%07d", F.col("_pos")).alias("tx_id"),
        *[c for c in payments.columns if c != "tx_id"],
        F.col("tx_id").alias("original_tx_id"),
    )

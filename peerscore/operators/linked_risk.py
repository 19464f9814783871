"""Risk scores that take the scores of an entity's payment partners into account.

An entity's linked score is half its own score plus half the mean linked score of its
partners, weighted by shared payments. Users deal only with merchants and merchants
only with users, so users are eliminated and one linear system over merchants is left:
``x = own + M x``, where M averages over partners twice and quarters the result. Its
eigenvalues lie between 0 and 1/4, whatever the data, so Chebyshev iteration gains
more than one decimal place per pass. The largest residual bounds the error of
every single score (by 4/3 of it), and the passes end when that bound is reached.

Payments far outnumber merchants, so payments stay where they are: they are dealt out by
user once, into blocks that are kept on disk. A pass sends each block one number per
merchant, the block averages over its users in place, and one number per merchant comes back.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerscore.operators import joins, positions
from peerscore.operators.positions import materialize

# The system's eigenvalues lie in [CENTRE - RADIUS, CENTRE + RADIUS].
CENTRE, RADIUS = 7 / 8, 1 / 8

# Payments that are packed at once, and packs in a block: at most about 200 MB a block.
PACK_ROWS = 1_000_000
BLOCK_PACKS = 16
# Merchants whose numbers are stored in one row.
SLICE = 50_000

PACK = "block int, user_id array<string>, own array<double>, partners array<int>, places array<int>, weights array<double>"


def _flat(table: pa.Table, column: str) -> np.ndarray:
    """The numbers of all rows of an array column, one after the other."""
    return table[column].combine_chunks().flatten().to_numpy(zero_copy_only=False)


def _arrays(values: dict[str, np.ndarray | pa.Array], cuts: list[int] | np.ndarray) -> dict[str, pa.Array]:
    """Array columns of the given values, cut into rows."""
    return {k: pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(v)) for k, v in values.items()}


def _slices(like: pa.Table, **values: np.ndarray) -> pa.Table:
    """One number per merchant and column, cut into the same rows as ``like``."""
    cuts = np.cumsum([0, *pc.list_value_length(like["value"]).to_pylist()])
    return pa.table({"slice": like["slice"], **_arrays(values, cuts)})


def _pack(blocks: int, n_places: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Payments and users of one pack as a single row: each user's different partners in turn."""

    def pack(rows: pa.Table, users: pa.Table) -> pa.Table:
        if not users.num_rows:
            return pa.table({"block": pa.array([], pa.int32()), **_arrays({"user_id": pa.array([], pa.string()), "own": np.zeros(0), "partners": np.zeros(0, "i4"), "places": np.zeros(0, "i4"), "weights": np.zeros(0)}, [0])})
        ids = users["user_id"].combine_chunks()
        found = pc.fill_null(pc.index_in(rows["user_id"], value_set=ids), -1).to_numpy()
        known = found >= 0
        pairs, at = np.unique(found[known] * np.int64(n_places) + rows["place"].to_numpy()[known], return_inverse=True)
        user, place = np.divmod(pairs, max(n_places, 1))
        columns = {
            "own": users["risk_score"].to_numpy(),
            "partners": np.bincount(user, minlength=len(ids)).astype("i4"),
            "places": place.astype("i4"),
            "weights": np.bincount(at, rows["tx_count"].to_numpy()[known], len(pairs)).astype("f8"),
        }
        row = {"user_id": _arrays({"ids": ids}, [0, len(ids)])["ids"]}
        row |= {k: _arrays({k: v}, [0, len(v)])[k] for k, v in columns.items()}
        return pa.table({"block": pa.array([users["pack"][0].as_py() % blocks], pa.int32()), **row})

    return pack


def _packs(block: pa.Table, values: np.ndarray):
    """For each pack its columns, the user of each pair, and each user's mean of ``values`` over its partners."""
    for i in range(block.num_rows):
        own, partners, places, weights = (block[c][i].values.to_numpy() for c in ("own", "partners", "places", "weights"))
        user = np.repeat(np.arange(len(own)), partners)
        total = np.bincount(user, weights, len(own))
        mean = np.bincount(user, weights * values[places], len(own)) / np.where(partners > 0, total, 1)
        yield i, own, partners, places, weights, user, mean


def _first_sums(block: pa.Table, merchants: pa.Table) -> pa.Table:
    """Per merchant: its users' own scores plus their partners' mean, payments, and number of users."""
    merchants = merchants.sort_by("slice")
    values = _flat(merchants, "value")
    sums, weight, users = np.zeros((3, len(values)))
    for _, own, _, places, weights, user, mean in _packs(block, values):
        sums += np.bincount(places, weights * (own + mean)[user], len(values))
        weight += np.bincount(places, weights, len(values))
        users += np.bincount(places, minlength=len(values))
    return _slices(merchants, sums=sums, weight=weight, partners=users)


def _sums(block: pa.Table, merchants: pa.Table) -> pa.Table:
    """Per merchant: the means of its users' partners."""
    merchants = merchants.sort_by("slice")
    values = _flat(merchants, "value")
    sums = np.zeros(len(values))
    for _, _, _, places, weights, user, mean in _packs(block, values):
        sums += np.bincount(places, weights * mean[user], len(values))
    return _slices(merchants, sums=sums)


def _of_users(block: pa.Table, merchants: pa.Table) -> pa.Table:
    """Linked scores of a block's users, from those of all merchants."""
    values, out = _flat(merchants.sort_by("slice"), "value"), []
    for i, own, partners, _, _, _, mean in _packs(block, values):
        linked = np.where(partners > 0, (own + mean) / 2, own)
        out.append(pa.table({"object_id": block["user_id"][i].values, "risk_score": own, "partners": partners.astype("i8"), "linked_score": linked}))
    empty = pa.schema([("object_id", pa.string()), ("risk_score", pa.float64()), ("partners", pa.int64()), ("linked_score", pa.float64())])
    return pa.concat_tables(out) if out else empty.empty_table()


STATE = "slice int, x array<double>, left array<double>, step array<double>, weight array<double>, partners array<double>, largest double"


def _state(number: int, x, left, step, weight, partners) -> pa.Table:
    columns = _arrays({"x": x, "left": left, "step": step, "weight": weight, "partners": partners}, [0, len(x)])
    return pa.table({"slice": pa.array([number], pa.int32()), **columns, "largest": [float(np.abs(left).max())]})


def _start(sums: pa.Table, own: pa.Table) -> pa.Table:
    """The merchants' own scores, what they leave of the equations, and the first step."""
    x = _flat(own, "value")
    back, weight, partners = (_flat(sums, c).reshape(-1, len(x)).sum(0) for c in ("sums", "weight", "partners"))
    left = np.where(partners > 0, back / np.where(partners > 0, weight, 1) / 4 - x / 2, 0.0)
    return _state(own["slice"][0].as_py(), x, left, left / CENTRE, weight, partners)


def _move(rho: float, following: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def move(sums: pa.Table, state: pa.Table) -> pa.Table:
        x, left, step, weight, partners = (_flat(state, c) for c in ("x", "left", "step", "weight", "partners"))
        back = _flat(sums, "sums").reshape(-1, len(x)).sum(0) / np.where(partners > 0, weight, 1)
        left = left - step + back / 4
        return _state(state["slice"][0].as_py(), x + step, left, following * rho * step + 2 * following / RADIUS * left, weight, partners)

    return move


def linked_risk_scores(
    activity: DataFrame, merchant_scores: DataFrame, user_scores: DataFrame, tolerance: float = 1e-9
) -> DataFrame:
    """Own and linked score of every merchant and user, and the number of its partners.

    ``activity`` holds payment counts (``tx_count``) of users with merchants; pairs may repeat,
    and rows of entities without a score are left out. No linked score is further than
    ``tolerance`` from the exact solution. An entity without partners keeps its own score.
    """
    merchants = positions.position(materialize(merchant_scores.select("merchant_id", "risk_score")), [F.col("merchant_id")], "place")
    merchants = materialize(merchants.withColumn("place", F.col("place") - 1))
    n_places = merchants.count()
    packs = max(math.ceil(activity.count() / PACK_ROWS), 1)
    n_blocks = math.ceil(packs / BLOCK_PACKS)

    hot_users, hot_merchants = joins.hot_keys(activity, ["user_id", "merchant_id"])
    places, small = merchants.select("merchant_id", "place"), n_places <= joins.BROADCAST_MAX_ROWS
    rows = activity.select("user_id", "merchant_id", "tx_count")
    rows = joins.join_unique(rows, F.broadcast(places) if small else places, ["merchant_id"], None if small else hot_merchants)
    rows = rows.select("user_id", F.col("place").cast("int").alias("place"), "tx_count")
    if hot_users:
        # Then no user has more rows than there are merchants.
        rows = rows.groupBy("user_id", "place").agg(F.sum("tx_count").alias("tx_count"))
    pack = F.pmod(F.xxhash64("user_id"), F.lit(packs)).cast("int").alias("pack")
    users = user_scores.select("user_id", "risk_score", pack)
    packed = rows.select("*", pack).repartition(packs, "pack").groupBy("pack").cogroup(users.repartition(packs, "pack").groupBy("pack"))
    blocks = packed.applyInArrow(_pack(n_blocks, n_places), PACK).repartition(n_blocks, "block").persist(StorageLevel.DISK_ONLY)
    blocks.count()

    def in_blocks(values: DataFrame, function: Callable, schema: str) -> DataFrame:
        """Send ``value`` of all merchants to every block, and apply ``function`` to both."""
        sent = values.select("slice", "value", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block"))
        # Dealt out as the blocks are, so that these stay in place.
        return blocks.groupBy("block").cogroup(sent.repartition(n_blocks, "block").groupBy("block")).applyInArrow(function, schema)

    in_order = F.sort_array(F.collect_list(F.struct("place", "risk_score")))
    own = merchants.groupBy(F.floor(F.col("place") / SLICE).cast("int").alias("slice")).agg(in_order.alias("rows"))
    own = materialize(own.select("slice", F.col("rows.risk_score").alias("value")))
    sums = in_blocks(own, _first_sums, "slice int, sums array<double>, weight array<double>, partners array<double>")
    state = materialize(sums.groupBy("slice").cogroup(own.groupBy("slice")).applyInArrow(_start, STATE))
    rho = RADIUS / CENTRE
    while (state.agg(F.max("largest")).first()[0] or 0.0) > tolerance * 3 / 4:
        following = 1 / (2 * CENTRE / RADIUS - rho)
        sums = in_blocks(state.select("slice", F.col("step").alias("value")), _sums, "slice int, sums array<double>")
        state = materialize(sums.groupBy("slice").cogroup(state.groupBy("slice")).applyInArrow(_move(rho, following), STATE))
        rho = following

    linked = state.select("slice", F.posexplode(F.arrays_zip("x", "partners")).alias("at", "of"))
    linked = linked.select((F.col("slice").cast("long") * SLICE + F.col("at")).alias("place"), "of.*")
    of_merchants = merchants.join(linked, "place").select(
        F.lit("merchant").alias("object_type"), F.col("merchant_id").alias("object_id"), "risk_score",
        F.col("partners").cast("long").alias("partners"), F.col("x").alias("linked_score"),
    )
    of_users = in_blocks(
        state.select("slice", F.col("x").alias("value")), _of_users,
        "object_id string, risk_score double, partners long, linked_score double",
    )
    of_users = materialize(of_users.select(F.lit("user").alias("object_type"), "*"))
    blocks.unpersist()
    return of_merchants.unionByName(of_users)

"""Order-free comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

RAW = ("users", "merchants", "payments", "injected_cases")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_sort_key)


def _sort_key(r: tuple) -> tuple:
    # Floats are coarsened for ordering only, so last-digit noise cannot reorder rows.
    return tuple(
        (x is None, str(type(x)), float(f"{x:.6g}") if isinstance(x, float) else (x if x is not None else 0))
        for x in r
    )


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def same(a: list[tuple], b: list[tuple]) -> bool:
    """Equal multisets of rows, floats equal to nine significant digits."""
    if len(a) != len(b):
        return False
    return all(len(x) == len(y) and all(_close(u, v) for u, v in zip(x, y)) for x, y in zip(a, b))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, normalized([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, normalized(rel.fetchall())


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    pairs = [(x, y) for x, y in zip(a, b) if not same([x], [y])][:limit]
    only_a = [x for x, _ in pairs]
    only_b = [y for _, y in pairs]
    return f"rows {len(a)} vs {len(b)}\nonly spark: {only_a}\nonly duckdb: {only_b}"

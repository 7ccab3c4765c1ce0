"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "fetch_requests",
    "landed_responses",
    "quarantined_responses",
    "snapshot_records",
    "market_timeseries",
    "column_batches",
    "etl_runs",
    "type_map",
]


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.01``, ``odd``...) under ``$TEST_DATA_DIR``."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        if v == 0:
            return 0.0
        return v
    if isinstance(v, decimal.Decimal):
        return norm(float(v))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def sql_rows(base: str, sql: str) -> list[tuple]:
    con = duck(base)
    try:
        return [tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()]
    finally:
        con.close()


def _coarse(x):
    if isinstance(x, float):
        return (1, f"{x:.6g}")
    if isinstance(x, tuple):
        return (1, tuple(_coarse(y) for y in x))
    return (0, "") if x is None else (1, repr(x))


def _key(row):
    return tuple(_coarse(x) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= 1e-9 * max(abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def diff(got: list[tuple], want: list[tuple], ordered: bool = False) -> str | None:
    """None when equal; otherwise a short description of the first differences."""
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    if len(got) == len(want) and all(_close(g, w) for g, w in zip(got, want)):
        return None
    gs, ws = set(got), set(want)
    only_got = [r for r in got if r not in ws][:3]
    only_want = [r for r in want if r not in gs][:3]
    return f"rows {len(got)} vs {len(want)}; only spark: {only_got}; only sql: {only_want}"

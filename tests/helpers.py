"""Comparison helpers for tests: Spark results against DuckDB or hand-made rows."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

TABLES = ("tour_matches", "slam_matches", "slam_points", "match_winners", "event_tiers", "live_points")


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    for name in TABLES:
        path = Path(folder) / f"{name}.parquet"
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return _norm(list(v.values()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(actual, expected, ordered: bool = False, tol: float = 1e-9):
    """Compare two (columns, rows) pairs as multisets (or sequences), floats within ``tol``."""
    acols, arows = actual
    ecols, erows = expected
    assert list(acols) == list(ecols), f"columns differ:\n{acols}\n{ecols}"
    a = [tuple(_norm(v) for v in r) for r in arows]
    e = [tuple(_norm(v) for v in r) for r in erows]
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    if not ordered:
        a = sorted(a, key=_key)
        e = sorted(e, key=_key)
    for i, (x, y) in enumerate(zip(a, e)):
        for c, u, v in zip(acols, x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=tol, abs_tol=tol), f"row {i} column {c}: {u} != {v}\n{x}\n{y}"
            else:
                assert u == v, f"row {i} column {c}: {u!r} != {v!r}\n{x}\n{y}"

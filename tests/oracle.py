"""Compare a Spark result with a DuckDB statement over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("account", "card", "client", "delivery", "disp", "district", "loan", "order_table", "trans")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        v = v.replace(tzinfo=None)
    return v


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, dt.datetime) and isinstance(b, dt.date) and not isinstance(b, dt.datetime):
        return a.date() == b and a.time() == dt.time(0)
    if isinstance(b, dt.datetime) and isinstance(a, dt.date) and not isinstance(a, dt.datetime):
        return b.date() == a and b.time() == dt.time(0)
    return a == b


def rows_of(records: list[dict], columns: list[str]) -> list[tuple]:
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def compare(spark_df, sql: str, data_dir: str, keys: list[str] | None = None, ordered: bool = False,
            rel: float = 1e-9, abs_: float = 1e-9) -> None:
    """Assert the Spark DataFrame equals the DuckDB result (same columns, rows, values)."""
    con = duck(data_dir)
    expected_df = con.execute(sql).fetchdf()
    columns = list(spark_df.columns)
    assert sorted(columns) == sorted(expected_df.columns), (columns, list(expected_df.columns))
    got = rows_of([r.asDict() for r in spark_df.collect()], columns)
    exp = rows_of(expected_df.to_dict("records"), columns)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    if not ordered:
        idx = [columns.index(k) for k in keys] if keys else list(range(len(columns)))
        got = sorted(got, key=lambda r: _sort_key([r[i] for i in idx]))
        exp = sorted(exp, key=lambda r: _sort_key([r[i] for i in idx]))
    bad = []
    for g, e in zip(got, exp):
        for c, a, b in zip(columns, g, e):
            if not _close(a, b, rel, abs_):
                bad.append((c, a, b, g[:3]))
    assert not bad, f"{len(bad)} mismatches, first: {bad[:5]}"

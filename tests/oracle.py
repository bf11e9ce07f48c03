"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = [
    "postings", "page_lines", "record_pairs", "crime_reports", "house_sales",
    "passengers", "admissions", "tallies", "sample_lines",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, (int, float)) and isinstance(b, (int, float)):
            if math.isnan(a) and math.isnan(b):
                return True
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        return False
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if hasattr(a, "tzinfo") or hasattr(b, "tzinfo"):
        return _norm(a, 0) == _norm(b, 0)
    return a == b


def assert_matches(df, data_dir: str, sql: str, key: list[str] | None = None, rel=1e-9, abs_=1e-9):
    """Rows of ``df`` equal the SQL result, order-insensitive, doubles within tolerance."""
    cols = df.columns
    got = [tuple(r[c] for c in cols) for r in df.collect()]
    con = duck(data_dir)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    assert names == cols, f"columns differ: {names} vs {cols}"
    want = [tuple(r) for r in res.fetchall()]
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs duckdb {len(want)}"
    idx = [cols.index(k) for k in key] if key else list(range(len(cols)))

    def sort_key(row):
        return tuple((x is None, str(_norm(x, 6))) for x in (row[i] for i in idx))

    got.sort(key=sort_key)
    want.sort(key=sort_key)
    for g, w in zip(got, want):
        assert all(_close(a, b, rel, abs_) for a, b in zip(g, w)), f"row differs:\n spark  {g}\n duckdb {w}"

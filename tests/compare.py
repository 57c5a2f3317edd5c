"""Row comparison for tests: multisets of rows, floats within a tolerance."""

from __future__ import annotations

import math
from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path

import duckdb


def _norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, Decimal):
        return v
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{v:.2f}"))
        else:
            out.append((2, repr(v)))
    return out


def same(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_rows_equal(got, expected, rel=1e-9, abs_tol=1e-6):
    got = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    expected = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    for g, e in zip(got, expected):
        assert len(g) == len(e) and all(same(x, y, rel, abs_tol) for x, y in zip(g, e)), f"{g} != {e}"


def duck(data_dir: str, sql: str):
    """Run SQL over the folder's tables, each a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_matches_sql(df, data_dir: str, sql: str, **tol):
    cols, rows = duck(data_dir, sql)
    assert df.columns == cols, f"columns {df.columns} != {cols}"
    assert_rows_equal([tuple(r) for r in df.collect()], rows, **tol)

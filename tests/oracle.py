"""Compare a Spark result with the same query in DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb


def duck(sql: str, root: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _instant(x):
    """Timestamps compare as UTC instants whether or not they carry a zone."""
    if isinstance(x, datetime.datetime) and x.tzinfo is not None:
        return x.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return x


def _close(a, b, tol):
    a, b = _instant(a), _instant(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def assert_same(df, sql: str, root: str, tol: float = 1e-9):
    """Same columns, same multiset of rows (doubles within a relative tolerance)."""
    cols, expected = duck(sql, root)
    assert list(df.columns) == cols, (df.columns, cols)
    got = [tuple(r) for r in df.collect()]
    key = lambda r: tuple((x is None, str(_instant(x))) for x in r)
    got.sort(key=key)
    expected.sort(key=key)
    assert len(got) == len(expected), (len(got), len(expected))
    for g, e in zip(got, expected):
        assert all(_close(a, b, tol) for a, b in zip(g, e)), (g, e)

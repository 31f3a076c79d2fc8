"""Order-insensitive comparison of Spark results with DuckDB reference SQL.

Rows are normalised (NaN as null, timestamps in UTC, lists as tuples), sorted,
and compared pairwise; floating-point values compare with a relative
tolerance of 1e-9, since the two engines may sum in different orders.
"""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["schedule", "laps", "weather", "results", "entries"]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool) or isinstance(v, int) or isinstance(v, str):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "__float__"):
        return float(v)
    return v


def _sort_key(row):
    return tuple(
        (0, "") if v is None else (1, f"{v:.3f}") if isinstance(v, float) else (1, repr(v)) for v in row
    )


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def spark_rows(df, columns=None):
    cols = columns or df.columns
    return [tuple(_norm(v) for v in r) for r in df.select(*cols).collect()]


def diff(spark_df, root: str, sql: str):
    """(rows only Spark returned, rows only DuckDB returned), after pairing."""
    cols, expected = duckdb_rows(root, sql)
    assert list(spark_df.columns) == list(cols), (spark_df.columns, cols)
    got = sorted(spark_rows(spark_df, cols), key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    if len(got) != len(expected):
        gs = {repr(_sort_key(r)) for r in got}
        es = {repr(_sort_key(r)) for r in expected}
        return ([r for r in got if repr(_sort_key(r)) not in es] or got[:3],
                [r for r in expected if repr(_sort_key(r)) not in gs] or expected[:3])
    bad = [(g, e) for g, e in zip(got, expected) if not (len(g) == len(e) and all(_same(x, y) for x, y in zip(g, e)))]
    return [g for g, _ in bad], [e for _, e in bad]

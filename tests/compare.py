"""Order-insensitive comparison of query results with a float tolerance."""

from __future__ import annotations

import math

import duckdb

TABLES = [
    "event_lines",
    "event_points",
    "point_lines",
    "labelled_lines",
    "model_centres",
    "score_lines",
    "events",
    "embeddings",
]


def duck_rows(base: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), [tuple(r) for r in rel.fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        if math.isinf(v):
            return ("inf", v > 0)
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()[:10]
    return v


def _close(a, b, tol=1e-7):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return a.isoformat()[:10] == b.isoformat()[:10]
    return a == b


def _key(row):
    return tuple((x is None, repr(_norm(x))) for x in row)


def assert_same_rows(spark_cols, spark_rows, duck_cols, duck_rows_, tol=1e-7):
    assert list(spark_cols) == list(duck_cols), f"columns differ: {spark_cols} vs {duck_cols}"
    assert len(spark_rows) == len(duck_rows_), f"row counts differ: {len(spark_rows)} vs {len(duck_rows_)}"
    a = sorted((tuple(r) for r in spark_rows), key=_key)
    b = sorted(duck_rows_, key=_key)
    bad = [(x, y) for x, y in zip(a, b) if not all(_close(p, q, tol) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"

"""Run result SQL in DuckDB over the landed tables and compare it with a Spark result.

Rows are compared as multisets. Floats match within a small relative tolerance (sums
in a different order differ in the last bits); a column may be given a wider absolute
tolerance where the job's definition allows a last-digit difference on rounding ties.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = (
    "feed_posts",
    "feed_comments",
    "snapshot_threads",
    "quote_responses",
    "training_threads",
    "ticker_aliases",
    "word_lists",
    "lexicon_terms",
)


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((_norm(k), _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, "nan" if math.isnan(v) else f"{round(v, 3):.3f}")
        if isinstance(v, tuple):
            return (2, tuple(k(x) for x in v))
        return (3, repr(v))

    return tuple(k(v) for v in row)


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, (int, float)) and isinstance(b, (int, float)):
            a, b = float(a), float(b)
            if math.isnan(a) or math.isnan(b):
                return math.isnan(a) and math.isnan(b)
            return abs(a - b) <= max(tol, 1e-9 * max(1.0, abs(a), abs(b)))
        return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def compare(spark_df, con, sql: str, tolerances: dict[str, float] | None = None, columns: bool = True) -> None:
    """Assert that the Spark DataFrame and the SQL give the same rows (any order)."""
    rel = con.sql(sql)
    if columns:
        assert list(spark_df.columns) == list(rel.columns), (spark_df.columns, rel.columns)
    tol = [float((tolerances or {}).get(c, 0.0)) for c in spark_df.columns]
    got = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_sort_key)
    want = sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=_sort_key)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    bad = [(g, w) for g, w in zip(got, want) if not all(_close(a, b, t) for a, b, t in zip(g, w, tol))]
    assert not bad, f"{len(bad)} rows differ; first: spark={bad[0][0]} sql={bad[0][1]}"

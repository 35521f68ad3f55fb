"""Helpers to compare a Spark result with a DuckDB reference query over the same files."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every Parquet file of ``folder`` as a view named after the file."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((v is None, str(type(v)), repr(round(v, 6)) if isinstance(v, float) else repr(v)) for v in row)


def _same(a, b, rel=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) or isinstance(b, tuple):
        return a == b
    if isinstance(a, float) or isinstance(b, float):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def rows_differ(spark_df, con, sql: str, limit: int = 5) -> list[str]:
    """Problems found comparing the two results as multisets of rows; empty when equal."""
    ref = con.sql(sql)
    ref_cols = list(ref.columns)
    got_cols = spark_df.columns
    problems = []
    if [c.lower() for c in ref_cols] != [c.lower() for c in got_cols]:
        problems.append(f"columns differ: spark {got_cols} reference {ref_cols}")
        return problems
    got = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_sort_key)
    want = sorted((tuple(_norm(v) for v in r) for r in ref.fetchall()), key=_sort_key)
    if len(got) != len(want):
        problems.append(f"row counts differ: spark {len(got)} reference {len(want)}")
    for g, w in zip(got, want):
        if len(problems) >= limit:
            break
        if not all(_same(a, b) for a, b in zip(g, w)):
            problems.append(f"spark {g} != reference {w}")
    return problems

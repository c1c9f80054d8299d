"""Comparing a Spark query's rows with a DuckDB statement over the same exports."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every ``<table>.parquet`` of ``folder`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, (int, decimal.Decimal)):
        return (2, format(decimal.Decimal(v).normalize(), "f"))
    if isinstance(v, float):
        if math.isnan(v):
            return (3, "nan")
        return (3, f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return (4, v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return (4, v.isoformat())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return (5, bytes(v).hex())
    return (6, str(v))


def normalized(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in row) for row in rows)


def compare(spark_df, con, sql: str, ordered: bool = False) -> tuple[bool, str]:
    """(equal, message): rows compared as multisets, or in order when ``ordered``."""
    got = [tuple(r) for r in spark_df.collect()]
    want = con.execute(sql).fetchall()
    if ordered:
        g = [tuple(_norm(v) for v in r) for r in got]
        w = [tuple(_norm(v) for v in r) for r in want]
    else:
        g, w = normalized(got), normalized(want)
    if g == w:
        return True, f"{len(g)} rows equal"
    missing = [r for r in w if r not in set(g)][:3]
    extra = [r for r in g if r not in set(w)][:3]
    return False, f"spark {len(g)} rows, duckdb {len(w)} rows; missing {missing}; extra {extra}"

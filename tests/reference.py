"""Helpers comparing a Spark result with the reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from feedpulse.plans import sql

TABLES = ("feed_actions", "message_actions", "metric_points", "feed_arrivals", "message_arrivals")


def duckdb_rows(tables_dir: str, name: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql.load(name))
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row, places):
    return tuple((0, "") if v is None else (1, str(_norm(v, places))) for v in row)


def compare(spark_df, tables_dir: str, name: str, places: int = 6) -> None:
    """Assert the DataFrame and the reference SQL hold the same rows (any order)."""
    cols, expected = duckdb_rows(tables_dir, name)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(expected), (name, len(got), len(expected))
    a = sorted(_key(r, places) for r in got)
    b = sorted(_key(r, places) for r in expected)
    for x, y in zip(a, b):
        assert x == y, (name, x, y)

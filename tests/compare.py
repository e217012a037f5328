"""Compare a Spark result with a DuckDB statement as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ["shop_events", "event_messages", "product_catalog", "catalog_changes", "view_snapshot"]


def duck(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(tables_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(value):
    """One comparable form per value: naive UTC datetimes, rounded floats, bytes."""
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def counter(rows) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in rows)


def assert_same(spark_df, tables_dir: str, sql: str) -> None:
    got = [tuple(r) for r in spark_df.collect()]
    cols, want = duck(tables_dir, sql)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    g, w = counter(got), counter(want)
    if g != w:
        missing = list((w - g).items())[:5]
        extra = list((g - w).items())[:5]
        raise AssertionError(f"{sum(g.values())} rows vs {sum(w.values())} expected; "
                             f"missing {missing}; unexpected {extra}")

"""Compare a Spark result with a DuckDB statement over the same tables, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import duckdb

TABLE_NAMES = ("text_lines", "reading_lines", "station_lines", "friend_lines", "events")


def duck_rows(sql: str, tables: str, names=TABLE_NAMES) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in names:
        path = os.path.join(tables, f"{name}.parquet")
        if not os.path.exists(path):
            continue
        path = os.path.join(path, "*.parquet") if os.path.isdir(path) else path
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_same_rows(spark_df, sql: str, tables: str) -> int:
    got = normalize(tuple(r) for r in spark_df.collect())
    want = normalize(duck_rows(sql, tables))
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"rows differ: spark {sum(got.values())} rows, duckdb {sum(want.values())} rows; "
            f"only in spark: {extra}; only in duckdb: {missing}"
        )
    return sum(got.values())

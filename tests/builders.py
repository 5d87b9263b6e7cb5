"""Build small line tables for tests and write them as a folder of Parquet tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import SparkSession

LINE_SCHEMA = "path string, offset bigint, line string"
READING_SCHEMA = "path string, offset bigint, line string, arrived_at timestamp"
STATION_SCHEMA = "line_no int, line string"

ARRIVED = dt.datetime(2024, 1, 1, 12, 0, 0)


def file_rows(path: str, lines: list[str]) -> list[tuple]:
    """Rows of one file: byte offsets advance by each line's UTF-8 length plus its LF."""
    rows, offset = [], 0
    for line in lines:
        rows.append((path, offset, line))
        offset += len(line.encode("utf-8")) + 1
    return rows


def reading_rows(path: str, lines: list[str], arrived=ARRIVED) -> list[tuple]:
    return [r + (arrived,) for r in file_rows(path, lines)]


def station_rows(lines: list[str]) -> list[tuple]:
    return [(i + 1, line) for i, line in enumerate(lines)]


def write_tables(spark: SparkSession, **tables) -> str:
    """Write each keyword (table name to list of rows) as ``<name>.parquet`` in a new folder."""
    schemas = {"text_lines": LINE_SCHEMA, "friend_lines": LINE_SCHEMA,
               "reading_lines": READING_SCHEMA, "station_lines": STATION_SCHEMA}
    folder = tempfile.mkdtemp(prefix="linecraft-tables-")
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas[name]).coalesce(1).write.parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder


def rows_of(df, *cols) -> list[tuple]:
    sel = df.select(*cols) if cols else df
    return sorted(tuple(r) for r in sel.collect())

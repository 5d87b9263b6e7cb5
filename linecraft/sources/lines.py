"""Line sources.

A line table holds raw input lines as a line reader hands them out: ``path`` (the input file),
``offset`` (byte position of the line start) and ``line`` (the text without its line end), plus
any extra columns such as ``arrived_at``. A file delivered twice repeats its rows. Files whose last
path segment starts with ``_`` or ``.`` are leftovers that every job skips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.functions.text import is_hidden_path

LINE_COLUMNS = ("path", "offset", "line")


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from the folder ``tables`` (``<tables>/<name>.parquet``)."""
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet line table (``path``, ``offset``, ``line`` and any extra columns)."""
    return spark.read.parquet(path)


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, folder or glob of UTF-8 text files as ``(path, offset, line, arrived_at)``.

    Only LF ends a line; a CR belongs to the line that it stands in.
    Spark's file listing already skips names starting with ``_`` or ``.``. Text files carry no byte
    offset for a line, so ``offset`` is a number that no other line of the read has. ``arrived_at`` is the
    file's modification time.
    """
    return spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("path"),
        F.monotonically_increasing_id().alias("offset"),
        F.col("value").alias("line"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
    )


def read_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read input lines from a Parquet line table (``fmt="parquet"``) or text files (``"text"``)."""
    if fmt == "parquet":
        return read_line_table(spark, path)
    if fmt == "text":
        return read_text_files(spark, path)
    raise ValueError(f"unknown line format {fmt!r}; use 'parquet' or 'text'")


def visible_lines(lines: DataFrame) -> DataFrame:
    """Drop rows of hidden files; repeated rows stay repeated."""
    return lines.filter(~is_hidden_path("path"))

"""Input-file profiles: lines, bytes, empty lines and repeated deliveries per file.

A file is a source table and a path. Rows sharing one ``(path, offset)`` are copies of the same
line, so a file delivered ``k`` times has every line ``k`` times.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linecraft.functions.text import is_hidden_path
from linecraft.operators.temporal import DAY, range_of, time_runs


def tagged_lines(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(source, path, offset, line)`` over several line tables, tagged with the table name."""
    frames = [df.select(F.lit(name).alias("source"), "path", "offset", "line")
              for name, df in tables.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _per_line(lines: DataFrame) -> DataFrame:
    """One row per distinct line: its copies, end position and emptiness. No text is shuffled."""
    return lines.groupBy("source", "path", "offset").agg(
        F.count("*").alias("copies"),
        F.max(F.col("offset") + F.octet_length("line") + 1).alias("end"),
        F.max((F.col("line") == "").cast("int")).alias("empty"),
    )


def file_profile(lines: DataFrame) -> DataFrame:
    """``(source, path, hidden, lines, bytes, empty_lines, deliveries)`` per file."""
    per_file = _per_line(lines).groupBy("source", "path").agg(
        F.count("*").alias("lines"),
        F.max("end").alias("bytes"),
        F.sum("empty").cast("bigint").alias("empty_lines"),
        F.sum("copies").alias("_rows"),
    )
    return per_file.select(
        "source", "path", is_hidden_path("path").alias("hidden"), "lines",
        F.col("bytes").cast("bigint").alias("bytes"), "empty_lines",
        (F.col("_rows") / F.col("lines")).cast("bigint").alias("deliveries"),
    )


def redelivered_files(lines: DataFrame) -> DataFrame:
    """``(source, path, copies, lines)`` for files whose lines occur two or more times."""
    per_file = _per_line(lines).groupBy("source", "path").agg(
        F.max("copies").alias("copies"), F.count("*").alias("lines"))
    return per_file.filter(F.col("copies") >= 2)


def scan_profile(scan: DataFrame) -> DataFrame:
    """``(path, size, modified, split_start, split_length, rows)`` for every split of a file scan.

    ``scan`` is any file-based DataFrame, such as ``spark.read.text(folder)``. The figures come
    from the scan's hidden ``_metadata`` column: these are Spark's input splits, the units its
    tasks read. Empty files have no rows and so do not appear.
    """
    m = F.col("_metadata")
    return scan.select(
        m["file_path"].alias("path"), m["file_size"].alias("size"),
        m["file_modification_time"].alias("modified"), m["file_block_start"].alias("split_start"),
        m["file_block_length"].alias("split_length"),
    ).groupBy("path", "size", "modified", "split_start", "split_length").agg(
        F.count("*").alias("rows"))


def file_ranges(lines: DataFrame, length: int = 1 << 20) -> DataFrame:
    """``(source, path, size, range_start, range_length, lines)``: the parts of a file that can be read alone.

    A line belongs to the range that it starts in, so a range inside one long line has none. Lines are
    counted per range first; the ranges of a file come from its size.
    """
    start = (F.col("offset") - F.col("offset") % length).alias("range_start")
    counted = _per_line(lines).groupBy("source", "path", start).agg(
        F.count("*").alias("lines"), F.max("end").alias("end"))
    sizes = counted.groupBy("source", "path").agg(F.max("end").cast("bigint").alias("size"))
    starts = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("size") - 1, F.lit(length).cast("bigint")))
    ranges = sizes.select("source", "path", "size", starts.alias("range_start"))
    joined = ranges.join(counted.drop("end"), ["source", "path", "range_start"], "left")
    return joined.select(
        "source", "path", "size", "range_start",
        F.least(F.lit(length), F.col("size") - F.col("range_start")).cast("bigint").alias("range_length"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"))


def text_file_parts(spark: SparkSession, path: str, length: int = 1 << 20) -> DataFrame:
    """``(file, size, modified_at, part_start, part_length, lines)`` for the text files under ``path``.

    A scan that cuts files every ``length`` bytes gives the lines that each part's task reads. A part
    inside one long line has none and is added from the file's size. Empty files have no parts.
    """
    # The length of splits is a session setting. A session of its own keeps the caller's as it is.
    reader = spark.newSession()
    for setting in ("maxPartitionBytes", "openCostInBytes"):
        reader.conf.set(f"spark.sql.files.{setting}", str(length))
    splits = scan_profile(reader.read.text(path, lineSep="\n")).withColumnsRenamed(
        {"path": "file", "modified": "modified_at"})
    # The parts up to the next one with a line; a file's first part always has one.
    following = F.lead("split_start").over(Window.partitionBy("file").orderBy("split_start"))
    starts = F.sequence(F.col("split_start"), F.coalesce("following", "size") - 1, F.lit(length).cast("long"))
    parts = splits.withColumn("following", following).withColumn("part_start", F.explode(starts))
    return parts.select(
        "file", "size", "modified_at", "part_start",
        F.least(F.lit(length), F.col("size") - F.col("part_start")).cast("long").alias("part_length"),
        F.when(F.col("part_start") == F.col("split_start"), F.col("rows")).otherwise(0).alias("lines"))


def arrival_bursts(lines: DataFrame, pause: int = 7 * DAY) -> DataFrame:
    """``(first_arrival, last_arrival, files, lines)``: arrivals without a pause of over ``pause`` seconds.

    Copies of a line count once. Bursts are found on one row per ``pause`` of the calendar, so a late file
    can join two of them, however many lines they hold.
    """
    runs = time_runs(lines, [], "arrived_at", pause).select("range", "run", "first", "last")
    once = lines.groupBy("path", "offset").agg(F.min("arrived_at").alias("arrived_at"))
    files = once.groupBy("path", range_of("arrived_at", pause).alias("range")).agg(F.count("*").alias("lines"))
    placed = files.join(runs, "range").groupBy("run", "path").agg(
        F.sum("lines").alias("lines"), F.min("first").alias("first"), F.max("last").alias("last"))
    return placed.groupBy("run").agg(
        F.min("first").alias("first_arrival"), F.max("last").alias("last_arrival"),
        F.count("*").alias("files"), F.sum("lines").alias("lines")).drop("run")

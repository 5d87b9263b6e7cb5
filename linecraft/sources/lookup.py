"""The station lookup: ``code<SPACE>name`` lines, the later line winning for a repeated code."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def parse_lookup_lines(lines: DataFrame, line: str = "line", line_no: str = "line_no") -> DataFrame:
    """Parse lookup lines into ``(line_no, code, location)``, skipping empty lines.

    The code is the text before the first space and the location the text after it, up to the
    next space or the line end: a doubled space gives an empty location and later words of a name
    are dropped. Codes are kept as text, so ``007`` and ``7`` differ. A non-empty line without a
    space fails the job, since it defines no location.
    """
    parts = F.split(F.col(line), " ", 3)
    parsed = lines.filter(F.col(line) != "").select(
        F.col(line_no).alias("line_no"),
        F.get(parts, 0).alias("code"),
        F.get(parts, 1).alias("location"),
    )
    return parsed.filter(
        F.when(
            F.col("location").isNull(),
            F.raise_error(F.concat(F.lit("lookup line without a space at line "),
                                   F.col("line_no").cast("string"))),
        ).otherwise(F.lit(True))
    )


def station_lookup(lines: DataFrame, line: str = "line", line_no: str = "line_no") -> DataFrame:
    """One row per distinct code: ``(code, location)`` from the code's line with the highest number.

    The input must carry each line's position in its file (``line_no``), since a split scan does
    not keep line order.
    """
    parsed = parse_lookup_lines(lines, line, line_no)
    return parsed.groupBy("code").agg(
        F.max(F.struct("line_no", "location"))["location"].alias("location")
    )


def lookup_conflicts(lines: DataFrame, line: str = "line", line_no: str = "line_no") -> DataFrame:
    """Codes defined on two or more non-empty lines, for review before the lookup is used.

    Columns: ``code``, ``definitions`` (lines), ``names`` (distinct locations), ``kept_location``
    (what :func:`station_lookup` keeps), ``first_line_no`` and ``last_line_no``.
    """
    parsed = parse_lookup_lines(lines, line, line_no)
    return (
        parsed.groupBy("code")
        .agg(
            F.count("*").alias("definitions"),
            F.count_distinct("location").alias("names"),
            F.max(F.struct("line_no", "location"))["location"].alias("kept_location"),
            F.min("line_no").alias("first_line_no"),
            F.max("line_no").alias("last_line_no"),
        )
        .filter(F.col("definitions") >= 2)
    )


def read_lookup_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Lookup lines with their 1-based position, from a ``(line_no, line)`` table or a text file.

    A text lookup is read whole, one file per task, because last-wins needs the line order that
    a split scan would lose; a lookup file is small. Only LF ends a line.
    """
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "text":
        whole = spark.read.text(path, wholetext=True)
        return whole.select(F.posexplode(F.split("value", "\n")).alias("pos", "line")).select(
            (F.col("pos") + 1).cast("int").alias("line_no"), "line")
    raise ValueError(f"unknown lookup format {fmt!r}")


def read_lookup(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """``(code, location)`` from a lookup file or table, the later line winning."""
    return station_lookup(read_lookup_lines(spark, path, fmt))

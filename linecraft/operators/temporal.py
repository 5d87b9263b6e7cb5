"""Operators on event times: the last value before a row, pauses, bursts and overlapping spans.

A key can hold any share of the rows, so no operator sorts all rows of a key in one task. Rows are
grouped by key and time range. What crosses a range's border is carried over on a table with one row
per key and range, whose size depends on the calendar and not on the number of events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400


def range_of(at: Column | str, seconds: int) -> Column:
    """The number of the time range of ``seconds`` that a timestamp lies in."""
    return F.floor(F.unix_micros(at) / F.lit(seconds * 1_000_000))


def last_before(rows: DataFrame, marks: DataFrame, by: Sequence[str], at: str,
                values: Sequence[str], seconds: int = DAY) -> DataFrame:
    """Each row with ``last_<at>`` and ``last_<value>`` of the latest mark before it.

    A mark belongs to a row if all ``by`` columns are equal and its time is earlier, however long
    before. Of several marks at one time, the one with the greatest ``values`` counts. Rows without
    such a mark, with a null time or with a null key have nulls there. Every row gives one row.

    The search runs within ranges of ``seconds``. A row that has no mark in its own range takes the
    newest one of the ranges before.
    """
    mark = F.struct(F.col(at), *[F.col(v) for v in values])
    usable = marks.dropna(subset=[*by, at]).select(*by, at, mark.alias("_mark"))
    both = rows.withColumn("_asks", F.lit(True)).unionByName(usable, allowMissingColumns=True)
    both = both.withColumn("_range", range_of(at, seconds))
    keys = [*by, "_range"]

    earlier = Window.partitionBy(*keys).orderBy(F.unix_micros(at)).rangeBetween(Window.unboundedPreceding, -1)
    asked = both.withColumn("_within", F.max("_mark").over(earlier)).filter("_asks")

    ranges_before = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = both.groupBy(*keys).agg(F.max("_mark").alias("_newest")).select(
        *keys, F.max("_newest").over(ranges_before).alias("_carried"))
    last = F.coalesce("_within", "_carried")
    return asked.join(carried.dropna(), keys, "left").select(
        *rows.columns, *[last[name].alias(f"last_{name}") for name in (at, *values)])


def time_runs(times: DataFrame, by: Sequence[str], at: str, pause: int) -> DataFrame:
    """``(*by, range, first, last, before, run)``: the ranges of ``pause`` seconds that hold times.

    ``first`` and ``last`` are the range's extreme times and ``before`` is the last time of the ranges
    before it. ``run`` counts the pauses up to the range. Times in one range lie less than a pause
    apart, so a range never belongs to two runs.
    """
    ranges = times.dropna(subset=[at]).groupBy(*by, range_of(at, pause).alias("range")).agg(
        F.min(at).alias("first"), F.max(at).alias("last"))
    order = Window.partitionBy(*by).orderBy("range")
    placed = ranges.withColumn("before", F.lag("last").over(order))
    starts = F.unix_micros("first") - F.unix_micros("before") > pause * 1_000_000
    return placed.withColumn("run", F.count_if(starts).over(order))


def pauses(times: DataFrame, by: Sequence[str], at: str, pause: int) -> DataFrame:
    """``(*by, pause_start, pause_end)``: successive times of a key more than ``pause`` seconds apart."""
    runs = time_runs(times, by, at, pause)
    longer = F.unix_micros("first") - F.unix_micros("before") > pause * 1_000_000
    return runs.filter(longer).select(
        *by, F.col("before").alias("pause_start"), F.col("first").alias("pause_end"))


def overlap_join(left: DataFrame, right: DataFrame, by: Sequence[str], left_span: tuple[str, str],
                 right_span: tuple[str, str], seconds: int = 32 * DAY) -> DataFrame:
    """Pairs of rows with equal ``by`` columns whose spans of time share more than an end point.

    A span is a pair of timestamp columns, start and end; the names of both sides must differ. The
    result has the columns of both sides and ``overlap_seconds``. Each span is listed under every time
    range that it touches, and a pair is kept only in the range where its shared part starts.
    """
    def listed(df: DataFrame, span: tuple[str, str]) -> DataFrame:
        start, end = span
        touched = F.sequence(range_of(start, seconds), range_of(end, seconds))
        return df.filter(F.col(start) < F.col(end)).withColumn("_range", F.explode(touched))

    start = F.greatest(left_span[0], right_span[0])
    end = F.least(left_span[1], right_span[1])
    pairs = listed(left, left_span).join(listed(right, right_span), [*by, "_range"])
    shared = pairs.filter((start < end) & (F.col("_range") == range_of(start, seconds)))
    length = F.floor((F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000))
    return shared.withColumn("overlap_seconds", length).drop("_range")

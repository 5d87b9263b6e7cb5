"""Station statistics over time: fill-in values, rolling means, percentiles, gaps and rejected lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linecraft.functions.dates import utc_midnight
from linecraft.functions.text import tab_fields
from linecraft.operators.readings import accepted, type_readings, with_calendar_date
from linecraft.operators.temporal import last_before, overlap_join, pauses

#: Size of a percentile sketch. With 400, ranks are off by less than 1% in 99 of 100 sketches.
SKETCH_SIZE = 400
HALF_DAY = 43_200


def timed_readings(lines: DataFrame) -> DataFrame:
    """``(path, offset, code, time, temperature, reason)`` of the lines that have a time of day."""
    typed = type_readings(lines, clock=True).filter(F.col("time").isNotNull())
    return typed.select("path", "offset", "code", "time", F.col("raw_temperature").alias("temperature"), "reason")


def bad_temperature_fills(timed: DataFrame) -> DataFrame:
    """``(path, offset, code, time, last_time, last_temperature)`` for readings without a usable temperature.

    The last two are the newest good reading of the same code before that time, or NULL.
    """
    bad = timed.filter(F.col("reason") == "bad_temperature").select("path", "offset", "code", "time")
    return last_before(bad, accepted(timed), ["code"], "time", ["temperature"])


def spell_gaps(spells: DataFrame, timed: DataFrame, pause: int = HALF_DAY) -> DataFrame:
    """Pauses of more than ``pause`` seconds between a code's readings that touch its hot spells.

    ``spells`` has ``code``, ``first_date`` and ``last_date``, both included. One row for each spell and
    gap that overlap, with the whole gap and the ``seconds`` that it shares with the spell.
    """
    lasting = spells.select(
        "code", "first_date", "last_date", utc_midnight("first_date").alias("_start"),
        utc_midnight(F.date_add("last_date", 1)).alias("_end"))
    gaps = pauses(accepted(timed), ["code"], "time", pause)
    met = overlap_join(lasting, gaps, ["code"], ("_start", "_end"), ("pause_start", "pause_end"))
    return met.select("code", "first_date", "last_date", F.col("pause_start").alias("gap_start"),
                      F.col("pause_end").alias("gap_end"), F.col("overlap_seconds").alias("seconds"))


def rolling_means(parsed: DataFrame, days: int = 30) -> DataFrame:
    """``(code, date, day_mean, readings, mean)`` for every date that a code reported.

    ``readings`` and ``mean`` cover the ``days`` calendar dates that end with that date. Dates without a
    reading count as days. Readings are summed per code and date first, so the window sees one row a day.
    """
    daily = accepted(parsed).groupBy("code", "date").agg(
        F.sum(F.col("temperature").cast("long")).alias("_sum"), F.count("*").alias("_n"))
    recent = Window.partitionBy("code").orderBy(F.unix_date("date")).rangeBetween(1 - days, 0)
    return daily.select(
        "code", "date", (F.col("_sum") / F.col("_n")).alias("day_mean"),
        F.sum("_n").over(recent).alias("readings"),
        (F.sum("_sum").over(recent) / F.sum("_n").over(recent)).alias("mean"))


def monthly_sketches(parsed: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """``(code, year, month, readings, sketch)``: a mergeable summary of a code's temperatures in a month.

    A sketch takes a few kilobytes, however many readings it stands for.
    """
    return accepted(parsed).groupBy("code", "year", "month").agg(
        F.count("*").alias("readings"),
        F.kll_sketch_agg_bigint(F.col("temperature").cast("long"), F.lit(size)).alias("sketch"))


def yearly_percentiles(sketches: DataFrame, shares: tuple[float, ...] = (0.1, 0.5, 0.9)) -> DataFrame:
    """``(code, year, readings, p10, p50, p90)`` from monthly sketches alone; other ``shares`` name theirs.

    A month may have several sketches, one for each delivery.
    """
    years = sketches.groupBy("code", "year").agg(
        F.sum("readings").alias("readings"), F.kll_merge_agg_bigint("sketch").alias("_merged"))
    return years.select("code", "year", "readings", *[
        F.kll_sketch_get_quantile_bigint("_merged", F.lit(share)).cast("int").alias(f"p{round(share * 100)}")
        for share in shares])


def reject_totals(quarantine: DataFrame) -> DataFrame:
    """``(level, year, reason, code, rejected)``: quarantined lines counted with subtotals.

    Level 3 groups by year, reason and code, 2 by year and reason, 1 by year, and 0 takes all lines. The
    year is NULL for a line without a date, and the code for one of fewer than three fields; such lines
    form groups of their own. Lines are counted at level 3 first, and only those counts are summed up.
    """
    parts = quarantine.withColumn("_fields", tab_fields("line"))
    dated = with_calendar_date(parts.withColumn("_first", F.get("_fields", F.lit(0))), "_first")
    code = F.when(F.size("_fields") >= 3, F.get("_fields", F.lit(1)))
    finest = dated.groupBy("year", "reason", code.alias("code")).agg(F.count("*").alias("n"))
    # Each column that a level leaves out sets one bit of the grouping id.
    totals = finest.rollup("year", "reason", "code").agg(
        (3 - F.bit_count(F.grouping_id())).alias("level"), F.sum("n").alias("rejected"))
    return totals.select("level", "year", "reason", "code", "rejected")

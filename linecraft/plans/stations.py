"""Station jobs over ``reading_lines`` that look across dates: fills, gaps, means and percentiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linecraft.operators import readings as ops
from linecraft.operators import stations
from linecraft.plans.readings import (
    _PARSE_CTE,
    lookup_table,
    parsed_readings,
    reading_lines,
    station_hot_spells,
)
from linecraft.session import scratch_folder
from linecraft.sources.lines import read_lines, visible_lines
from linecraft.sources.sinks import refuse_overlap


def bad_temperature_fills(spark: SparkSession, tables: str) -> DataFrame:
    """The last good temperature before each reading whose own can't be read."""
    return stations.bad_temperature_fills(stations.timed_readings(reading_lines(spark, tables)))


def hot_spell_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Stretches of over 12 hours without a reading in which a hot spell's peak may have been missed."""
    timed = stations.timed_readings(reading_lines(spark, tables))
    return stations.spell_gaps(station_hot_spells(spark, tables), timed)


def station_30_day_means(spark: SparkSession, tables: str) -> DataFrame:
    """Each station's mean over the last 30 calendar days, for every date it reported."""
    return stations.rolling_means(parsed_readings(spark, tables))


def reject_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Rejected lines by year, reason and station code, with subtotals."""
    located = ops.locate(parsed_readings(spark, tables), lookup_table(spark, tables))
    _, rejects = ops.split_rejects(located)
    return stations.reject_totals(rejects.select("line", "reason"))


def run_temperature_summary_job(spark: SparkSession, readings_path: str, summary_path: str, delivery: str,
                                fmt: str = "parquet") -> None:
    """Add the monthly temperature summaries of one delivery of readings to the table ``summary_path``.

    Each delivery has a folder of its own there, which a rerun replaces. Deliveries must not repeat one
    another's readings.
    """
    refuse_overlap(spark, summary_path, readings_path)
    lines = visible_lines(read_lines(spark, readings_path, fmt))
    sketches = stations.monthly_sketches(ops.parse_readings(lines))
    sketches.write.mode("overwrite").parquet(f"{summary_path.rstrip('/')}/delivery={delivery}")


def yearly_percentiles(spark: SparkSession, summary_path: str) -> DataFrame:
    """Each station's yearly temperature percentiles from the stored summaries of all deliveries."""
    return stations.yearly_percentiles(spark.read.parquet(summary_path))


def station_temperature_percentiles(spark: SparkSession, tables: str) -> DataFrame:
    """Store the summaries of all readings, then estimate the yearly percentiles from them."""
    summaries = scratch_folder(spark, "temperature-summaries")
    run_temperature_summary_job(spark, f"{tables.rstrip('/')}/reading_lines.parquet", summaries, "first")
    return yearly_percentiles(spark, summaries)


# ---------------------------------------------------------------- DuckDB statements

_TIMED_CTE = _PARSE_CTE + """,
timed AS (SELECT *, pdate + CAST(right(fs[1], 8) AS TIME) AS moment FROM p
  WHERE pdate IS NOT NULL AND regexp_full_match(
    fs[1], ' *[0-9]{1,4}-[0-9]{1,4}-[0-9]{1,4} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'))
"""

BAD_TEMPERATURE_FILLS_SQL = _TIMED_CTE + """,
marks AS (SELECT f2, moment, max(t) AS t FROM timed WHERE reason IS NULL GROUP BY ALL)
SELECT b.path, b."offset", b.f2 AS code, b.moment AS time, m.moment AS last_time, m.t AS last_temperature
FROM timed b ASOF LEFT JOIN marks m ON b.f2 = m.f2 AND b.moment > m.moment
WHERE b.reason = 'bad_temperature'"""

HOT_SPELL_GAPS_SQL = _TIMED_CTE + """,
hot AS (SELECT *, date - row_number() OVER (PARTITION BY code ORDER BY date)::INTEGER AS run
        FROM sp WHERE temperature >= 30),
spells AS (SELECT code, min(date) AS first_date, max(date) AS last_date
           FROM hot GROUP BY code, run HAVING count(*) >= 3),
times AS (SELECT DISTINCT f2 AS code, moment FROM timed WHERE reason IS NULL),
gaps AS (SELECT code, lag(moment) OVER (PARTITION BY code ORDER BY moment) AS a, moment AS b FROM times)
SELECT code, first_date, last_date, a AS gap_start, b AS gap_end,
       CAST(epoch(least(b, last_date + INTERVAL 1 DAY)) - epoch(greatest(a, first_date::TIMESTAMP)) AS BIGINT) AS seconds
FROM spells JOIN gaps USING (code)
WHERE b - a > INTERVAL 12 HOUR AND a < last_date + INTERVAL 1 DAY AND b > first_date"""

STATION_30_DAY_MEANS_SQL = _PARSE_CTE + """,
d AS (SELECT code, date, sum(temperature) AS s, count(*) AS n FROM acc GROUP BY ALL)
SELECT code, date, s / n AS day_mean, (sum(n) OVER w)::BIGINT AS readings, sum(s) OVER w / sum(n) OVER w AS mean
FROM d WINDOW w AS (PARTITION BY code ORDER BY date RANGE BETWEEN INTERVAL 29 DAY PRECEDING AND CURRENT ROW)"""

REJECT_TOTALS_SQL = _PARSE_CTE + """,
r AS (SELECT year(pdate)::INTEGER AS year, coalesce(reason, 'unknown_code') AS reason,
             CASE WHEN n >= 3 THEN f2 END AS code
      FROM p LEFT JOIN lk ON lk.code = p.f2 WHERE reason IS NOT NULL OR lk.code IS NULL)
SELECT 3 - bit_count(grouping(year, reason, code))::INTEGER AS level, year, reason, code, count(*) AS rejected
FROM r GROUP BY ROLLUP (year, reason, code)"""

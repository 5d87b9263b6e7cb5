"""Profiles of the input files behind the line tables: sizes, deliveries, read ranges and arrivals."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.operators import files as ops
from linecraft.sources.lines import read_table, visible_lines

LINE_TABLES = ("text_lines", "reading_lines", "friend_lines")


def all_lines(spark: SparkSession, tables: str) -> DataFrame:
    return ops.tagged_lines({name: read_table(spark, tables, name) for name in LINE_TABLES})


def file_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Lines, bytes, empty lines, hidden status and deliveries of every input file."""
    return ops.file_profile(all_lines(spark, tables))


def redelivered_files(spark: SparkSession, tables: str) -> DataFrame:
    """Input files loaded more than once, with their number of copies."""
    return ops.redelivered_files(all_lines(spark, tables))


def file_ranges(spark: SparkSession, tables: str) -> DataFrame:
    """The 1 MiB ranges in which each input file can be read in parallel; hidden files are skipped."""
    return ops.file_ranges(visible_lines(all_lines(spark, tables)))


def file_arrival_bursts(spark: SparkSession, tables: str) -> DataFrame:
    """Arrivals of reading files in bursts that quiet weeks separate."""
    return ops.arrival_bursts(visible_lines(read_table(spark, tables, "reading_lines")))


def text_file_splits(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """The 1 MiB parts in which the text files of each folder are read, beside the folder's name."""
    parts = [ops.text_file_parts(spark, folder).select(F.lit(name).alias("source"), "*")
             for name, folder in folders.items()]
    return reduce(DataFrame.unionByName, parts)


FILE_ARRIVAL_BURSTS_SQL = """
WITH l AS (SELECT DISTINCT path, "offset", arrived_at FROM reading_lines
           WHERE NOT regexp_matches(path, '(^|/)[_.][^/]*$')),
b AS (SELECT *, lag(arrived_at) OVER (ORDER BY arrived_at) AS before FROM l),
r AS (SELECT *, count(*) FILTER (WHERE arrived_at - before > INTERVAL 168 HOUR) OVER (
        ORDER BY arrived_at RANGE UNBOUNDED PRECEDING) AS run FROM b)
SELECT min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival,
       count(DISTINCT path) AS files, count(*) AS lines
FROM r GROUP BY run"""

_LINES_CTE = """WITH l AS (
  SELECT 'text_lines' AS source, path, "offset", line FROM text_lines
  UNION ALL SELECT 'reading_lines', path, "offset", line FROM reading_lines
  UNION ALL SELECT 'friend_lines', path, "offset", line FROM friend_lines),
pl AS (SELECT source, path, "offset", count(*) AS copies,
         max("offset" + octet_length(encode(line)) + 1) AS e, max((line = '')::INT) AS empty
       FROM l GROUP BY ALL)
"""

FILE_PROFILE_SQL = _LINES_CTE + """
SELECT source, path, regexp_matches(path, '(^|/)[_.][^/]*$') AS hidden, count(*)::BIGINT AS lines,
       max(e)::BIGINT AS bytes, sum(empty)::BIGINT AS empty_lines,
       (sum(copies) // count(*))::BIGINT AS deliveries
FROM pl GROUP BY source, path"""

REDELIVERED_FILES_SQL = _LINES_CTE + """
SELECT source, path, max(copies)::BIGINT AS copies, count(*)::BIGINT AS lines
FROM pl GROUP BY source, path HAVING max(copies) >= 2"""

FILE_RANGES_SQL = _LINES_CTE + """,
s AS (SELECT source, path, max(e)::BIGINT AS size FROM pl
      WHERE NOT regexp_matches(path, '(^|/)[_.][^/]*$') GROUP BY ALL),
r AS (SELECT source, path, size, unnest(range(0, size, 1048576)) AS a FROM s)
SELECT r.source, r.path, size, a AS range_start, least(1048576, size - a)::BIGINT AS range_length,
       count(pl."offset")::BIGINT AS lines
FROM r LEFT JOIN pl ON r.source = pl.source AND r.path = pl.path AND pl."offset" // 1048576 = a // 1048576
GROUP BY ALL"""

"""Readings jobs over ``reading_lines`` and the ``station_lines`` lookup.

Every job skips hidden files and counts repeated rows each time. Good readings parse cleanly and
carry a code that the lookup defines exactly; the rest are quarantined with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linecraft.functions.dates import coldness
from linecraft.functions.pairs import day_label
from linecraft.operators import readings as ops
from linecraft.operators.relational import lookup_join, multiset_difference, order_by_key, sort_within_groups
from linecraft.session import cut_lineage, scratch_folder
from linecraft.sources.lines import read_lines, read_table, visible_lines
from linecraft.sources.lookup import lookup_conflicts, read_lookup_lines, station_lookup
from linecraft.sources.sinks import read_kv_text, refuse_overlap, write_by_year, write_lines

PARSED_COLUMNS = ["path", "offset", "line", "date", "year", "month", "day", "code",
                  "temperature", "reason"]
GOOD_COLUMNS = ["path", "offset", "date", "year", "code", "location", "temperature", "arrived_at"]
QUARANTINE_COLUMNS = ["path", "offset", "line", "reason"]
TOP_DAY_COLUMNS = ["year", "month", "day", "location", "temperature"]


# ---------------------------------------------------------------- inputs

def reading_lines(spark: SparkSession, tables: str) -> DataFrame:
    return visible_lines(read_table(spark, tables, "reading_lines"))


def lookup_table(spark: SparkSession, tables: str) -> DataFrame:
    """``(code, location)`` from ``station_lines``; the later line wins for a repeated code."""
    return station_lookup(read_table(spark, tables, "station_lines"))


def parsed_readings(spark: SparkSession, tables: str) -> DataFrame:
    return ops.parse_readings(reading_lines(spark, tables))


def _located(spark: SparkSession, tables: str) -> DataFrame:
    return ops.locate(parsed_readings(spark, tables), lookup_table(spark, tables))


# ---------------------------------------------------------------- queries

def parse_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Each non-hidden reading line, typed, or with the first reason it cannot be typed."""
    return parsed_readings(spark, tables).select(*PARSED_COLUMNS)


def station_lookup_table(spark: SparkSession, tables: str) -> DataFrame:
    """The code-to-location map, one row per distinct code."""
    return lookup_table(spark, tables)


def station_lookup_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Codes defined on more than one lookup line."""
    return lookup_conflicts(read_table(spark, tables, "station_lines"))


def readings_with_location(spark: SparkSession, tables: str) -> DataFrame:
    """Accepted readings with the lookup's location, NULL where the code is unknown."""
    acc = ops.accepted(parsed_readings(spark, tables))
    joined = lookup_join(acc, lookup_table(spark, tables), "code", missing="keep")
    return joined.select("path", "offset", "date", "code", "temperature", "location")


def unknown_station_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Codes used by accepted readings but missing from the lookup, with counts and date span.

    Aggregated per code first, so the anti join sees one row per code.
    """
    per_code = ops.accepted(parsed_readings(spark, tables)).groupBy("code").agg(
        F.count("*").alias("readings"), F.min("date").alias("first_date"),
        F.max("date").alias("last_date"))
    return per_code.join(lookup_table(spark, tables), on="code", how="left_anti")


def late_readings(spark: SparkSession, tables: str, days: int = 7) -> DataFrame:
    """Accepted readings whose file arrived more than ``days`` after the reading's date."""
    acc = ops.accepted(parsed_readings(spark, tables))
    late = acc.withColumn(
        "lateness_days", F.datediff(ops.utc_date("arrived_at"), F.col("date")).cast("int"))
    return late.filter(F.col("lateness_days") > days).select(
        "path", "offset", "code", "date", "arrived_at", "lateness_days")


def station_temperature_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Per code: accepted readings, the sum of their temperatures and the mean."""
    acc = ops.accepted(parsed_readings(spark, tables))
    agg = acc.groupBy("code").agg(
        F.count("*").alias("readings"), F.sum("temperature").cast("bigint").alias("total"))
    return agg.withColumn("mean", F.col("total") / F.col("readings"))


def station_monthly_extremes(spark: SparkSession, tables: str) -> DataFrame:
    """Per code and month: coldest and hottest reading, count and mean."""
    acc = ops.accepted(parsed_readings(spark, tables))
    return acc.groupBy("code", "year", "month").agg(
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.count("*").alias("readings"),
        F.avg("temperature").alias("mean_temperature"),
    )


def station_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Per code: date span, days with data, readings and whether the lookup knows the code."""
    acc = ops.accepted(parsed_readings(spark, tables))
    per_day = acc.groupBy("code", "date").agg(F.count("*").alias("n"))
    per_code = per_day.groupBy("code").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count("*").alias("days"), F.sum("n").alias("readings"))
    known = lookup_table(spark, tables).select("code", F.lit(True).alias("_known"))
    joined = lookup_join(per_code, known, "code", missing="keep")
    return joined.select(
        "code", "first_date", "last_date", "days",
        (F.datediff("last_date", "first_date") + 1).cast("int").alias("span_days"),
        F.col("readings").cast("bigint").alias("readings"),
        F.coalesce("_known", F.lit(False)).alias("in_lookup"),
    )


def monthly_reading_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per month of the reading date: good, unknown-code, missing-field and bad-temperature rows.

    Rows count by the date their first field gives, even when a later test fails; blank and
    undated rows have no month and are left out.
    """
    typed = ops.type_readings(reading_lines(spark, tables))
    dated = typed.filter(F.col("parsed_date").isNotNull())
    located = lookup_join(dated, lookup_table(spark, tables), "code", missing="keep")
    reason = F.coalesce(F.col("reason"), F.when(F.col("location").isNull(), "unknown_code"))
    r = located.select(F.year("parsed_date").alias("year"), F.month("parsed_date").alias("month"),
                       reason.alias("reason"))
    return r.groupBy("year", "month").agg(
        F.count_if(F.col("reason").isNull()).alias("good"),
        F.count_if(F.col("reason") == "unknown_code").alias("unknown_code"),
        F.count_if(F.col("reason") == "missing_field").alias("missing_field"),
        F.count_if(F.col("reason") == "bad_temperature").alias("bad_temperature"),
    )


def reject_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per file and reason: rejected rows, beside all rows of the file."""
    located = _located(spark, tables)
    per = located.groupBy("path", "reason").agg(F.count("*").alias("rejected"))
    with_total = per.withColumn("lines", F.sum("rejected").over(Window.partitionBy("path")))
    return with_total.filter(F.col("reason").isNotNull()).select(
        "path", "reason", "rejected", F.col("lines").cast("bigint").alias("lines"))


def daily_station_peaks(spark: SparkSession, tables: str) -> DataFrame:
    """Each station's highest temperature and reading count per date."""
    return ops.daily_station_peaks(parsed_readings(spark, tables), lookup_table(spark, tables))


def daily_peaks(spark: SparkSession, tables: str) -> DataFrame:
    """Each date's highest temperature over all stations, its location and the date's readings."""
    return ops.daily_peaks(daily_station_peaks(spark, tables))


def station_hot_spells(spark: SparkSession, tables: str) -> DataFrame:
    """Each station's spells of three or more dates in a row that reached 30 degrees."""
    return ops.hot_spells(daily_station_peaks(spark, tables))


def monthly_top_days_per_station(spark: SparkSession, tables: str, n: int = 2) -> DataFrame:
    """Per station and month, the ``n`` hottest dates; the earlier date wins a tie."""
    peaks = ops.with_calendar(daily_station_peaks(spark, tables))
    ranked = ops.top_n_per_group(
        peaks, ["code", "year", "month"], [F.col("temperature").desc(), F.col("date").asc()], n)
    return ranked.select("code", "location", "year", "month", "day", "temperature",
                         F.col("rank").cast("int").alias("rank"))


def yearly_hottest_day(spark: SparkSession, tables: str) -> DataFrame:
    """Per year, the date with the highest daily peak (the earliest on a tie) and its location."""
    peaks = daily_peaks(spark, tables).withColumn("year", F.year("date"))
    best = F.min(F.struct(coldness().alias("neg"), "date", "location"))
    agg = peaks.groupBy("year").agg(best.alias("b"))
    return agg.select("year", F.col("b.date").alias("date"),
                      (-F.col("b.neg")).cast("int").alias("temperature"),
                      F.col("b.location").alias("location"))


def monthly_top_days(spark: SparkSession, tables: str, rank_by: str, n: int = 2) -> DataFrame:
    """Up to ``n`` dates per month, ranked by ``rank_by`` (``"earliest"`` or ``"hottest"``)."""
    return ops.monthly_top_days(parsed_readings(spark, tables), lookup_table(spark, tables),
                                rank_by=rank_by, n=n)


def delivery_differences(first: DataFrame, second: DataFrame) -> DataFrame:
    """Lines that two deliveries of reading files don't hold equally often under a path, with both counts."""
    return multiset_difference(first, second, ["path", "line"])


# ---------------------------------------------------------------- file jobs

def strict_mode_blockers(spark: SparkSession, tables: str) -> DataFrame:
    """Each file's first line that stops a strict monthly run, with the number of such lines."""
    return ops.strict_blockers(_located(spark, tables))


def reading_lines_arrival_order(spark: SparkSession, tables: str) -> DataFrame:
    """Readings that a seven-day lateness limit drops when files are taken as they arrived."""
    return ops.dropped_by_lateness(parsed_readings(spark, tables)).select(
        "path", "offset", "date", "arrived_at", "mark")


def monthly_restatement_job(spark: SparkSession, tables: str) -> DataFrame:
    """Corrections to each month's published two earliest days."""
    return ops.restated_days(parsed_readings(spark, tables), lookup_table(spark, tables))


def _job_inputs(spark, readings_path, lookup_path, fmt, lookup_fmt):
    lines = visible_lines(read_lines(spark, readings_path, fmt))
    lookup = station_lookup(read_lookup_lines(spark, lookup_path, lookup_fmt))
    return ops.parse_readings(lines), lookup


def run_monthly_top_days_job(spark: SparkSession, readings_path: str, lookup_path: str,
                             output_path: str, *, rank_by: str, n: int = 2,
                             quarantine_path: str | None = None, fmt: str = "parquet",
                             lookup_fmt: str = "parquet", strict: bool = False) -> None:
    """Write each month's top dates as ``year-month-day@location<TAB>temperature`` lines.

    ``rank_by="earliest"`` orders lines by date; ``"hottest"`` by year and month, hotter date
    first. Rejected and unknown-code lines go to ``quarantine_path`` (default: the output path
    with ``-quarantine`` appended) with their reason. Both outputs are replaced on a rerun.

    With ``strict``, any fault but a missing date raises a ValueError that names the first such line
    of the first file, before anything is written.
    """
    quarantine_path = quarantine_path or output_path.rstrip("/") + "-quarantine"
    refuse_overlap(spark, output_path, readings_path, lookup_path)
    refuse_overlap(spark, quarantine_path, readings_path, lookup_path, output_path)
    parsed, lookup = _job_inputs(spark, readings_path, lookup_path, fmt, lookup_fmt)
    located = ops.locate(parsed, lookup)
    blocker = ops.strict_blockers(located).orderBy("path").first() if strict else None
    if blocker:
        raise ValueError(f"{blocker.path}, offset {blocker.offset}: {blocker.reason}: {blocker.line!r}")
    _, rejects = ops.split_rejects(located)
    rejects.select(*QUARANTINE_COLUMNS).write.mode("overwrite").parquet(quarantine_path)
    top = ops.monthly_top_days(parsed, lookup, rank_by=rank_by, n=n)
    ordered = order_by_key(top, "year", "month", "day" if rank_by == "earliest" else "rank")
    label = F.concat_ws("\t", day_label("year", "month", "day", "location"),
                        F.col("temperature").cast("string"))
    write_lines(ordered, label, output_path, mode="overwrite")


def read_top_days_output(spark: SparkSession, output_path: str) -> DataFrame:
    """Parse ``year-month-day@location<TAB>temperature`` lines back into typed columns.

    ``position`` is the line's place in the written order.
    """
    kv = read_kv_text(spark, output_path)
    label = "(?s)^(-?[0-9]+)-([0-9]+)-([0-9]+)@(.*)$"
    return kv.select(
        F.regexp_extract("key", label, 1).cast("int").alias("year"),
        F.regexp_extract("key", label, 2).cast("int").alias("month"),
        F.regexp_extract("key", label, 3).cast("int").alias("day"),
        F.regexp_extract("key", label, 4).alias("location"),
        F.col("value").cast("int").alias("temperature"),
        F.row_number().over(Window.orderBy("_file", "_row")).alias("position"),
    )


def _top_days_job(spark: SparkSession, tables: str, rank_by: str) -> DataFrame:
    out = scratch_folder(spark, f"monthly-{rank_by}-days")
    t = tables.rstrip("/")
    run_monthly_top_days_job(spark, f"{t}/reading_lines.parquet", f"{t}/station_lines.parquet",
                             out, rank_by=rank_by)
    return read_top_days_output(spark, out).select(*TOP_DAY_COLUMNS)


def monthly_earliest_days_job(spark: SparkSession, tables: str) -> DataFrame:
    """Run the monthly job ranking by date and read its text back."""
    return _top_days_job(spark, tables, "earliest")


def monthly_hottest_days_job(spark: SparkSession, tables: str) -> DataFrame:
    """Run the monthly job ranking by daily peak and read its text back."""
    return _top_days_job(spark, tables, "hottest")


def run_readings_ingest_job(spark: SparkSession, readings_path: str, lookup_path: str,
                            good_path: str, quarantine_path: str, fmt: str = "parquet",
                            lookup_fmt: str = "parquet") -> None:
    """Validate every reading line; store good rows partitioned by year, quarantine the rest.

    Together the two outputs hold every non-hidden input row exactly once. Both are replaced on a
    rerun. The input is scanned once per output; no intermediate copy of it is kept.
    """
    for out in (good_path, quarantine_path):
        refuse_overlap(spark, out, readings_path, lookup_path)
    refuse_overlap(spark, good_path, quarantine_path)
    parsed, lookup = _job_inputs(spark, readings_path, lookup_path, fmt, lookup_fmt)
    located = ops.locate(parsed, lookup)
    good, rejects = ops.split_rejects(located)
    write_by_year(good.select(*GOOD_COLUMNS).hint("rebalance", "year"), good_path, mode="overwrite")
    rejects.select(*QUARANTINE_COLUMNS).write.mode("overwrite").parquet(quarantine_path)


def readings_ingest_job(spark: SparkSession, tables: str) -> DataFrame:
    """Run the ingest job into fresh folders and read the good-row table back."""
    root = scratch_folder(spark, "readings-ingest")
    t = tables.rstrip("/")
    run_readings_ingest_job(spark, f"{t}/reading_lines.parquet", f"{t}/station_lines.parquet",
                            f"{root}/good", f"{root}/quarantine")
    return read_good_readings(spark, f"{root}/good")


def read_good_readings(spark: SparkSession, path: str) -> DataFrame:
    back = spark.read.parquet(path)
    return back.select(*[F.col(c).cast("int").alias(c) if c == "year" else F.col(c)
                         for c in GOOD_COLUMNS])


def readings_by_year(good: DataFrame) -> DataFrame:
    """Located readings in year order: month and day ascending, temperature descending.

    Adds ``position``, the row's 1-based place within its year. Rows are range-partitioned on the
    full sort key, so a large year spreads over several tasks in order instead of one. Positions
    come from per-task row counts, which needs the sorted rows fixed once: they are checkpointed
    to the session's checkpoint folder, which also cuts the lineage before the write.
    """
    # The last key splits readings that tie on all others, however many they are.
    rows = good.select("year", F.month("date").alias("month"), F.dayofmonth("date").alias("day"),
                       "location", "temperature", F.xxhash64(*good.columns).alias("_tie"))
    ordered = sort_within_groups(rows, ["year"], ["month", "day", F.col("temperature").desc(), "_tie"])
    fixed = cut_lineage(ordered.withColumn("_id", F.monotonically_increasing_id()))
    fixed = fixed.withColumns({
        "_part": F.shiftright("_id", 33),
        "_idx": F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)),
    })
    # One row per (task, year) pair: at most tasks + years rows, so broadcasting it is safe.
    counts = fixed.groupBy("_part", "year").agg(F.count("*").alias("_n"), F.min("_idx").alias("_first"))
    before = F.sum("_n").over(Window.partitionBy("year").orderBy("_part")) - F.col("_n")
    offsets = counts.withColumn("_before", before)
    joined = fixed.join(F.broadcast(offsets), on=["_part", "year"], how="inner")
    pos = (F.col("_before") + F.col("_idx") - F.col("_first") + 1).cast("bigint")
    return joined.select("year", "month", "day", "location", "temperature",
                         pos.alias("position")).sortWithinPartitions("year", "position")


def run_readings_by_year_job(spark: SparkSession, readings_path: str, lookup_path: str,
                             output_path: str, fmt: str = "parquet",
                             lookup_fmt: str = "parquet") -> None:
    """Write good readings as one folder per year, each year stored in position order."""
    refuse_overlap(spark, output_path, readings_path, lookup_path)
    parsed, lookup = _job_inputs(spark, readings_path, lookup_path, fmt, lookup_fmt)
    good = ops.good_readings(parsed, lookup)
    write_by_year(readings_by_year(good), output_path, mode="overwrite")


def readings_by_year_job(spark: SparkSession, tables: str) -> DataFrame:
    """Run the by-year job into a fresh folder and read the table back."""
    out = scratch_folder(spark, "readings-by-year")
    t = tables.rstrip("/")
    run_readings_by_year_job(spark, f"{t}/reading_lines.parquet", f"{t}/station_lines.parquet", out)
    back = spark.read.parquet(out)
    return back.select(F.col("year").cast("int").alias("year"), "month", "day", "location",
                       "temperature", "position")


def text_ingest(spark: SparkSession, readings_path: str, lookup_path: str) -> DataFrame:
    """Run the ingest job on plain text files into fresh folders and read the good-row table back."""
    root = scratch_folder(spark, "readings-text-ingest")
    run_readings_ingest_job(spark, readings_path, lookup_path, f"{root}/good", f"{root}/quarantine",
                            fmt="text", lookup_fmt="text")
    return read_good_readings(spark, f"{root}/good").withColumnRenamed("path", "file").drop("offset")


# ---------------------------------------------------------------- DuckDB statements
# The same results in DuckDB's dialect, over the tables registered as views under their names.

_PARSE_CTE = """WITH v AS (
  SELECT * FROM reading_lines WHERE NOT regexp_matches(path, '(^|/)[_.][^/]*$')),
f AS (SELECT *, list_filter(string_split(line, chr(9)), lambda x: x <> '') AS fs FROM v),
g AS (SELECT *, len(fs) AS n, fs[2] AS f2, fs[3] AS f3,
        regexp_extract(fs[1], '^ *([0-9]{1,4})-([0-9]{1,4})-([0-9]{1,4})([^0-9]|$)',
                       ['y', 'm', 'd', 'rest']) AS ymd FROM f),
h AS (SELECT *,
        CASE WHEN ymd.y <> '' THEN CAST(make_date(TRY_CAST(ymd.y AS INTEGER), 1, 1)
             + to_months(TRY_CAST(ymd.m AS INTEGER) - 1) + to_days(TRY_CAST(ymd.d AS INTEGER) - 1) AS DATE)
        END AS pdate,
        CASE WHEN regexp_matches(f3, '^[+-]?[0-9]+$') THEN TRY_CAST(f3 AS INTEGER) END AS t
      FROM g),
p AS (SELECT *, CASE WHEN n = 0 THEN 'blank' WHEN pdate IS NULL THEN 'bad_date'
        WHEN n < 3 THEN 'missing_field' WHEN t IS NULL THEN 'bad_temperature' END AS reason FROM h),
lk AS (SELECT code, arg_max(location, line_no) AS location FROM (
         SELECT line_no, string_split(line, ' ')[1] AS code, string_split(line, ' ')[2] AS location
         FROM station_lines WHERE line <> '') GROUP BY code),
acc AS (SELECT path, "offset", pdate AS date, f2 AS code, t AS temperature, arrived_at
        FROM p WHERE reason IS NULL),
good AS (SELECT acc.*, lk.location FROM acc JOIN lk USING (code)),
sp AS (SELECT code, location, date, max(temperature) AS temperature, count(*) AS readings
       FROM good GROUP BY code, location, date),
dp AS (SELECT date, max(temperature) AS temperature,
         min(location) FILTER (WHERE temperature = mx) AS location, sum(readings) AS readings
       FROM (SELECT *, max(temperature) OVER (PARTITION BY date) AS mx FROM sp) GROUP BY date)
"""

PARSE_READINGS_SQL = _PARSE_CTE + """
SELECT path, "offset", line,
  CASE WHEN reason IS NULL THEN pdate END AS date,
  CAST(CASE WHEN reason IS NULL THEN year(pdate) END AS INTEGER) AS year,
  CAST(CASE WHEN reason IS NULL THEN month(pdate) END AS INTEGER) AS month,
  CAST(CASE WHEN reason IS NULL THEN day(pdate) END AS INTEGER) AS day,
  CASE WHEN reason IS NULL THEN f2 END AS code,
  CASE WHEN reason IS NULL THEN t END AS temperature, reason
FROM p"""

STATION_LOOKUP_SQL = _PARSE_CTE + "SELECT code, location FROM lk"

STATION_LOOKUP_CONFLICTS_SQL = """
WITH q AS (SELECT line_no, string_split(line, ' ')[1] AS code, string_split(line, ' ')[2] AS location
           FROM station_lines WHERE line <> '')
SELECT code, count(*)::BIGINT AS definitions, count(DISTINCT location)::BIGINT AS names,
       arg_max(location, line_no) AS kept_location, min(line_no)::INTEGER AS first_line_no,
       max(line_no)::INTEGER AS last_line_no
FROM q GROUP BY code HAVING count(*) >= 2"""

READINGS_WITH_LOCATION_SQL = _PARSE_CTE + """
SELECT path, "offset", date, code, temperature, lk.location FROM acc LEFT JOIN lk USING (code)"""

UNKNOWN_STATION_CODES_SQL = _PARSE_CTE + """
SELECT code, count(*)::BIGINT AS readings, min(date) AS first_date, max(date) AS last_date
FROM acc WHERE code NOT IN (SELECT code FROM lk) GROUP BY code"""

LATE_READINGS_SQL = _PARSE_CTE + """
SELECT path, "offset", code, date, arrived_at,
       CAST(CAST(timezone('UTC', arrived_at) AS DATE) - date AS INTEGER) AS lateness_days
FROM acc WHERE CAST(timezone('UTC', arrived_at) AS DATE) - date > 7"""

STATION_TEMPERATURE_TOTALS_SQL = _PARSE_CTE + """
SELECT code, count(*)::BIGINT AS readings, sum(temperature)::BIGINT AS total,
       sum(temperature) / count(*) AS mean
FROM acc GROUP BY code"""

STATION_MONTHLY_EXTREMES_SQL = _PARSE_CTE + """
SELECT code, year(date)::INTEGER AS year, month(date)::INTEGER AS month,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       count(*)::BIGINT AS readings, avg(temperature) AS mean_temperature
FROM acc GROUP BY ALL"""

STATION_COVERAGE_SQL = _PARSE_CTE + """
SELECT code, min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT date)::BIGINT AS days, (max(date) - min(date) + 1)::INTEGER AS span_days,
       count(*)::BIGINT AS readings, code IN (SELECT code FROM lk) AS in_lookup
FROM acc GROUP BY code"""

MONTHLY_READING_COUNTS_SQL = _PARSE_CTE + """,
r AS (SELECT year(pdate)::INTEGER AS year, month(pdate)::INTEGER AS month,
        COALESCE(reason, CASE WHEN lk.code IS NULL THEN 'unknown_code' END) AS why
      FROM p LEFT JOIN lk ON p.f2 = lk.code WHERE pdate IS NOT NULL)
SELECT year, month, count(*) FILTER (WHERE why IS NULL)::BIGINT AS good,
       count(*) FILTER (WHERE why = 'unknown_code')::BIGINT AS unknown_code,
       count(*) FILTER (WHERE why = 'missing_field')::BIGINT AS missing_field,
       count(*) FILTER (WHERE why = 'bad_temperature')::BIGINT AS bad_temperature
FROM r GROUP BY year, month"""

REJECT_SUMMARY_SQL = _PARSE_CTE + """,
r AS (SELECT path, COALESCE(reason, CASE WHEN lk.code IS NULL THEN 'unknown_code' END) AS why
      FROM p LEFT JOIN lk ON p.f2 = lk.code AND p.reason IS NULL)
SELECT path, why AS reason, count(*)::BIGINT AS rejected,
       (SELECT count(*) FROM r r2 WHERE r2.path = r.path)::BIGINT AS lines
FROM r WHERE why IS NOT NULL GROUP BY path, why"""

DAILY_STATION_PEAKS_SQL = _PARSE_CTE + """
SELECT code, location, date, temperature, readings::BIGINT AS readings FROM sp"""

STATION_HOT_SPELLS_SQL = _PARSE_CTE + """,
hot AS (SELECT *, date - row_number() OVER (PARTITION BY code ORDER BY date)::INTEGER AS run
        FROM sp WHERE temperature >= 30)
SELECT code, location, min(date) AS first_date, max(date) AS last_date, count(*)::INTEGER AS days,
       max(temperature) AS temperature
FROM hot GROUP BY code, location, run HAVING count(*) >= 3"""

DAILY_PEAKS_SQL = _PARSE_CTE + """
SELECT date, temperature, location, readings::BIGINT AS readings FROM dp"""

DAILY_PEAK_TABLE_SQL = _PARSE_CTE + """
SELECT date, temperature, location FROM dp"""

MONTHLY_TOP_DAYS_PER_STATION_SQL = _PARSE_CTE + """,
rk AS (SELECT *, row_number() OVER (PARTITION BY code, year(date), month(date)
                                    ORDER BY temperature DESC, date) AS rn FROM sp)
SELECT code, location, year(date)::INTEGER AS year, month(date)::INTEGER AS month,
       day(date)::INTEGER AS day, temperature, rn::INTEGER AS rank
FROM rk WHERE rn <= 2"""

YEARLY_HOTTEST_DAY_SQL = _PARSE_CTE + """,
rk AS (SELECT *, row_number() OVER (PARTITION BY year(date) ORDER BY temperature DESC, date) AS rn
       FROM dp)
SELECT year(date)::INTEGER AS year, date, temperature, location FROM rk WHERE rn = 1"""

MONTHLY_EARLIEST_DAYS_JOB_SQL = _PARSE_CTE + """,
rk AS (SELECT *, row_number() OVER (PARTITION BY year(date), month(date) ORDER BY date) AS rn
       FROM dp)
SELECT year(date)::INTEGER AS year, month(date)::INTEGER AS month, day(date)::INTEGER AS day,
       location, temperature FROM rk WHERE rn <= 2"""

MONTHLY_HOTTEST_DAYS_JOB_SQL = _PARSE_CTE + """,
rk AS (SELECT *, row_number() OVER (PARTITION BY year(date), month(date)
                                    ORDER BY temperature DESC, date) AS rn FROM dp)
SELECT year(date)::INTEGER AS year, month(date)::INTEGER AS month, day(date)::INTEGER AS day,
       location, temperature FROM rk WHERE rn <= 2"""

READINGS_INGEST_JOB_SQL = _PARSE_CTE + """
SELECT path, "offset", date, year(date)::INTEGER AS year, code, location, temperature, arrived_at
FROM good"""

READINGS_BY_YEAR_JOB_SQL = _PARSE_CTE + """
SELECT year(date)::INTEGER AS year, month(date)::INTEGER AS month, day(date)::INTEGER AS day,
       location, temperature,
       row_number() OVER (PARTITION BY year(date) ORDER BY month(date), day(date), temperature DESC)
         AS position
FROM good"""

STRICT_MODE_BLOCKERS_SQL = _PARSE_CTE + """,
faults AS (SELECT DISTINCT path, "offset", line, coalesce(reason, 'unknown_code') AS reason
           FROM p LEFT JOIN lk ON lk.code = p.f2
           WHERE reason <> 'bad_date' OR (reason IS NULL AND lk.code IS NULL))
SELECT path, min("offset") AS "offset", arg_min(line, "offset") AS line, arg_min(reason, "offset") AS reason,
       count(*)::BIGINT AS blocking
FROM faults GROUP BY path"""

READING_LINES_ARRIVAL_ORDER_SQL = _PARSE_CTE + """
SELECT path, "offset", date, arrived_at, mark FROM (
  SELECT *, max(least(date, CAST(timezone('UTC', arrived_at) AS DATE))) OVER (ORDER BY arrived_at
    RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS mark FROM acc)
WHERE mark - date > 7"""

MONTHLY_RESTATEMENT_JOB_SQL = _PARSE_CTE + """,
timely AS (SELECT *, timezone('UTC', arrived_at)
             < date_trunc('month', date) + INTERVAL 1 MONTH + INTERVAL 7 DAY AS in_time FROM good),
old AS (SELECT date, max(temperature) AS t, first(location ORDER BY temperature DESC, location) AS l
        FROM timely WHERE in_time GROUP BY date
        QUALIFY row_number() OVER (PARTITION BY date_trunc('month', date) ORDER BY date) <= 2),
new AS (SELECT date, max(temperature) AS t, first(location ORDER BY temperature DESC, location) AS l
        FROM timely GROUP BY date
        QUALIFY row_number() OVER (PARTITION BY date_trunc('month', date) ORDER BY date) <= 2)
SELECT year(date)::INTEGER AS year, month(date)::INTEGER AS month, day(date)::INTEGER AS day,
       old.t AS published_temperature, old.l AS published_location, new.t AS temperature, new.l AS location
FROM old FULL JOIN new USING (date)
WHERE old.t IS DISTINCT FROM new.t OR old.l IS DISTINCT FROM new.l"""

"""Temperature readings: typing raw lines, locating them, and ranking daily and monthly peaks.

A good reading line is ``y-M-d HH:mm:ss<TAB>code<TAB>temperature``. Fields are the non-empty runs
between TABs, so doubled TABs count as one and fields after the third are ignored. The first fault
decides a line's reason:

========================  ==========================================================
``blank``                 no field at all (empty or TAB-only line)
``bad_date``              field 1 does not start with ``y-m-d`` (1 to 4 ASCII digits each)
``missing_field``         fewer than three fields
``bad_temperature``       field 3 is not an optional sign and ASCII digits in 32-bit range
``unknown_code``          a well-formed line whose code the station lookup lacks
========================  ==========================================================
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linecraft.functions.dates import clock_time, coldness, lenient_date, lenient_date_match, rolled_date, strict_int
from linecraft.functions.text import tab_fields
from linecraft.operators.relational import fence, lookup_join, top_n_per_group

REASONS = ("blank", "bad_date", "missing_field", "bad_temperature", "unknown_code")

TYPED_COLUMNS = ("date", "year", "month", "day", "code", "temperature")


def type_readings(lines: DataFrame, line: str = "line", clock: bool = False) -> DataFrame:
    """Add ``parsed_date``, ``code``, ``raw_temperature`` and ``reason`` to each line.

    With ``clock`` also ``time``, the UTC time of a reading whose first field ends with a time of day.

    ``parsed_date`` is the lenient date of field 1 whenever it has one, even if a later test fails;
    :func:`parse_readings` nulls the typed columns of rejected rows. Each step is its own
    projection, so the split and the date pattern run once per line, and the result is fenced so
    later filters on ``reason`` do not re-run the parse.
    """
    split = lines.withColumn("_fields", tab_fields(line))
    f = F.col("_fields")
    picked = split.withColumns({
        "_n": F.size(f), "_f1": F.get(f, 0), "code": F.get(f, 1), "_f3": F.get(f, 2)})
    matched = picked.withColumn("_parts", F.split(lenient_date_match(F.col("_f1")), "-"))
    dated = matched.withColumns({
        "parsed_date": rolled_date(F.col("_parts")),
        "raw_temperature": strict_int(F.col("_f3")),
    })
    reason = (
        F.when(F.col("_n") == 0, F.lit("blank"))
        .when(F.col("parsed_date").isNull(), F.lit("bad_date"))
        .when(F.col("_n") < 3, F.lit("missing_field"))
        .when(F.col("raw_temperature").isNull(), F.lit("bad_temperature"))
    )
    typed = dated.withColumn("reason", reason)
    made = ["parsed_date", "code", "raw_temperature", "reason"]
    if clock:
        typed = typed.withColumn("time", clock_time(F.col("_f1"), "parsed_date"))
        made.append("time")
    return fence(typed.select(*lines.columns, *made), made)


def parse_readings(lines: DataFrame, line: str = "line") -> DataFrame:
    """Type each line into ``date, year, month, day, code, temperature``, or give its ``reason``.

    One row per input row; other input columns are kept. A non-NULL reason nulls the typed
    columns.
    """
    typed = type_readings(lines, line)
    ok = F.col("reason").isNull()
    keep = [c for c in lines.columns]
    return typed.select(
        *keep,
        F.when(ok, F.col("parsed_date")).alias("date"),
        F.when(ok, F.year("parsed_date")).alias("year"),
        F.when(ok, F.month("parsed_date")).alias("month"),
        F.when(ok, F.dayofmonth("parsed_date")).alias("day"),
        F.when(ok, F.col("code")).alias("code"),
        F.when(ok, F.col("raw_temperature")).alias("temperature"),
        "reason",
    )


def accepted(parsed: DataFrame) -> DataFrame:
    """Rows that parse (NULL reason), whatever their code."""
    return parsed.filter(F.col("reason").isNull())


def split_rejects(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, rejects)``: rows with a NULL reason, and the rest with their raw line."""
    return accepted(parsed), parsed.filter(F.col("reason").isNotNull())


def locate(parsed: DataFrame, lookup: DataFrame) -> DataFrame:
    """Attach ``location`` to every row and extend ``reason`` with ``unknown_code``.

    The lookup is many-to-one and codes match exactly (no trimming, case or zero folding), so a
    row never gives two rows. The lookup side is small (one row per station); Spark broadcasts it
    when its estimated size is under the broadcast threshold and shuffles otherwise.
    """
    joined = lookup_join(parsed, lookup.select("code", "location"), "code", missing="keep")
    reason = F.coalesce(
        F.col("reason"), F.when(F.col("location").isNull(), F.lit("unknown_code"))
    )
    cols = [c for c in parsed.columns if c != "reason"]
    return joined.select(*cols, "location", reason.alias("reason"))


def good_readings(parsed: DataFrame, lookup: DataFrame) -> DataFrame:
    """Accepted rows whose code the lookup knows, with their location."""
    return lookup_join(accepted(parsed), lookup.select("code", "location"), "code", missing="drop")


def daily_station_peaks(parsed: DataFrame, lookup: DataFrame) -> DataFrame:
    """``(code, location, date, temperature, readings)``: each station's daily maximum.

    Aggregated per (code, date) before the lookup join, so the join sees one row per station-day.
    """
    per_day = accepted(parsed).groupBy("code", "date").agg(
        F.max("temperature").alias("temperature"), F.count("*").alias("readings")
    )
    located = lookup_join(per_day, lookup.select("code", "location"), "code", missing="drop")
    return located.select("code", "location", "date", "temperature", "readings")


def daily_peaks(station_peaks: DataFrame) -> DataFrame:
    """``(date, temperature, location, readings)``: each date's maximum over all stations.

    Of several locations at the maximum, the least in UTF-8 byte order wins (an empty location is
    least). Works on station-day rows, so its input is bounded by stations times dates.
    """
    best = F.min(F.struct(coldness().alias("neg"), F.col("location").alias("loc")))
    agg = station_peaks.groupBy("date").agg(best.alias("_best"), F.sum("readings").alias("readings"))
    return agg.select(
        "date",
        (-F.col("_best.neg")).cast("int").alias("temperature"),
        F.col("_best.loc").alias("location"),
        F.col("readings").cast("bigint").alias("readings"),
    )


def with_calendar(df: DataFrame, date: str = "date") -> DataFrame:
    """Add ``year``, ``month`` and ``day`` of a date column."""
    return df.withColumns({
        "year": F.year(date), "month": F.month(date), "day": F.dayofmonth(date)
    })


def earliest_days(peaks: DataFrame, n: int = 2) -> DataFrame:
    """The first ``n`` dates of each month that has peaks; a month with one date gives one row."""
    cal = with_calendar(peaks)
    return top_n_per_group(cal, ["year", "month"], [F.col("day").asc()], n)


def hottest_days(peaks: DataFrame, n: int = 2) -> DataFrame:
    """The ``n`` dates of each month with the highest peak; the earlier date wins a tie."""
    cal = with_calendar(peaks)
    return top_n_per_group(cal, ["year", "month"], [F.col("temperature").desc(), F.col("day").asc()], n)


def monthly_top_days(parsed: DataFrame, lookup: DataFrame, *, rank_by: str, n: int = 2) -> DataFrame:
    """Up to ``n`` dates per month with their peak and its location.

    ``rank_by="earliest"`` keeps the first dates of the month, ``"hottest"`` the dates with the
    highest daily peak. Columns: ``year, month, day, location, temperature`` and ``rank``.
    """
    peaks = daily_peaks(daily_station_peaks(parsed, lookup))
    if rank_by == "earliest":
        ranked = earliest_days(peaks, n)
    elif rank_by == "hottest":
        ranked = hottest_days(peaks, n)
    else:
        raise ValueError("rank_by must be 'earliest' or 'hottest'")
    return ranked.select("year", "month", "day", "location", "temperature", "rank")


def with_calendar_date(df: DataFrame, text: str, date: str = "date") -> DataFrame:
    """Add the lenient date of a text column and its ``year``, ``month`` and ``day``.

    The text must start with ``y-m-d`` (1 to 4 ASCII digits each, optional leading spaces);
    what follows is ignored and out-of-range months and days roll over. NULL otherwise.
    """
    return with_calendar(fence(df.withColumn(date, lenient_date(F.col(text))), [date]), date)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def hot_spells(station_peaks: DataFrame, least: int = 30, days: int = 3) -> DataFrame:
    """Runs of at least ``days`` consecutive dates on which a station's peak is ``least`` or more.

    Dates of one run lie as far from the first as their number among the station's hot dates, so their
    difference names the run.
    """
    place = F.row_number().over(Window.partitionBy("code").orderBy("date"))
    hot = station_peaks.filter(F.col("temperature") >= least)
    runs = hot.withColumn("_run", F.date_sub("date", place)).groupBy("code", "location", "_run").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count("*").cast("int").alias("days"), F.max("temperature").alias("temperature"))
    return runs.filter(F.col("days") >= days).drop("_run")


#: Faults that stop a strict run. A line without a valid date is skipped there, whatever else it has.
BLOCKING = ("blank", "missing_field", "bad_temperature", "unknown_code")


def strict_blockers(located: DataFrame) -> DataFrame:
    """``(path, offset, line, reason, blocking)``: each file's first line that stops a strict run.

    ``blocking`` counts such lines of the file. Repeated deliveries of a line count once.
    """
    faults = located.filter(F.col("reason").isin(*BLOCKING))
    once = faults.groupBy("path", "offset").agg(F.min(F.struct("line", "reason")).alias("_fault"))
    first = F.min(F.struct("offset", "_fault")).alias("_first")
    return once.groupBy("path").agg(first, F.count("*").alias("blocking")).select(
        "path", "_first.offset", "_first._fault.line", "_first._fault.reason", "blocking")


def arrival_marks(parsed: DataFrame) -> DataFrame:
    """``(arrived_at, mark)``: the latest reading date that had arrived before each time of arrival.

    A date after its own arrival counts as the date of arrival, so one impossible date in the future
    does not move the mark for good. The first arrival has no mark.
    """
    day = utc_date("arrived_at")
    times = accepted(parsed).groupBy("arrived_at").agg(F.max(F.least("date", day)).alias("_latest"))
    times = times.withColumn("_day", day)
    # One row per calendar date of arrival, so the window without groups stays small.
    before = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = times.groupBy("_day").agg(F.max("_latest").alias("_latest"))
    days = days.select("_day", F.max("_latest").over(before).alias("_earlier"))
    within = Window.partitionBy("_day").orderBy("arrived_at").rowsBetween(Window.unboundedPreceding, -1)
    # greatest() skips nulls.
    return times.withColumn("_same", F.max("_latest").over(within)).join(days, "_day").select(
        "arrived_at", F.greatest("_same", "_earlier").alias("mark"))


def dropped_by_lateness(parsed: DataFrame, days: int = 7) -> DataFrame:
    """Accepted rows dated more than ``days`` before the mark of their arrival, with that ``mark``.

    No mark lies after the date of arrival, so only rows late by that measure are joined.
    """
    late = accepted(parsed).filter(F.datediff(utc_date("arrived_at"), "date") > days)
    return late.join(arrival_marks(parsed), "arrived_at").filter(F.datediff("mark", "date") > days)


def restated_days(parsed: DataFrame, lookup: DataFrame, n: int = 2, close_day: int = 8) -> DataFrame:
    """What late files changed in the first ``n`` dates of each month.

    A month is published from the rows that arrived before day ``close_day`` of the next month, in UTC.
    Each row is a date that either result has and the other lacks or gives differently:
    ``published_temperature`` and ``published_location`` before, ``temperature`` and ``location`` now.
    Both results come from one pass over the readings.
    """
    closes = F.date_add(F.add_months(F.trunc("date", "month"), 1), close_day - 1)
    in_time = F.when(utc_date("arrived_at") < closes, F.col("temperature"))
    per_day = accepted(parsed).groupBy("code", "date").agg(
        F.max("temperature").alias("_all"), F.max(in_time).alias("_in_time"))
    results = F.array(*[F.struct(F.lit(published).alias("published"), F.col(name).alias("temperature"))
                        for published, name in ((False, "_all"), (True, "_in_time"))])
    peaks = (
        lookup_join(per_day, lookup.select("code", "location"), "code", missing="drop")
        .select("date", "location", F.inline(results))
        .filter(F.col("temperature").isNotNull())
        .groupBy("published", "date")
        .agg(F.min(F.struct(coldness().alias("neg"), "location")).alias("_best"))
    )
    top = top_n_per_group(with_calendar(peaks), ["published", "year", "month"], [F.col("day").asc()], n)
    sides = top.groupBy("year", "month", "day").agg(
        F.max(F.when(F.col("published"), F.col("_best"))).alias("_old"),
        F.max(F.when(~F.col("published"), F.col("_best"))).alias("_new"))
    return sides.filter(~F.col("_old").eqNullSafe(F.col("_new"))).select(
        "year", "month", "day",
        (-F.col("_old.neg")).cast("int").alias("published_temperature"),
        F.col("_old.location").alias("published_location"),
        (-F.col("_new.neg")).cast("int").alias("temperature"),
        F.col("_new.location").alias("location"))

"""Readings: lenient typing, reject reasons, lookup rules, peaks, rankings and the file jobs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import defaultdict

import pytest

from linecraft.operators import readings as ops
from linecraft.plans import readings
from linecraft.sources.lookup import station_lookup
from tests.builders import reading_rows, rows_of, station_rows, write_tables
from tests.oracle import assert_same_rows, duck_rows

LOOKUP = ["1 Oslo", "2 Lima", "3 Pune"]

SAMPLE = [
    "2021-7-1 08:00:00\t1\t20",
    "2021-7-1 14:00:00\t2\t24",
    "2021-7-2 14:00:00\t1\t22",
    "2021-7-15 14:00:00\t3\t35",
    "2021-7-15 15:00:00\t1\t34",
    "2021-7-20 14:00:00\t2\t30",
    "2021-10-5 09:00:00\t1\t-3",
    "2021-2-30 12:00:00\t3\t18",
    "n/a\t1\t99",
]


def parse(spark, lines):
    df = spark.createDataFrame(reading_rows("r/a.tsv", lines),
                               "path string, offset bigint, line string, arrived_at timestamp")
    return ops.parse_readings(df)


def lookup(spark, lines=LOOKUP):
    return station_lookup(spark.createDataFrame(station_rows(lines), "line_no int, line string"))


def one(spark, line):
    r = parse(spark, [line]).collect()[0]
    return r["date"], r["code"], r["temperature"], r["reason"]


def test_rankings_differ_on_the_sample(spark):
    parsed = parse(spark, SAMPLE)
    cols = ("year", "month", "day", "location", "temperature")
    early = rows_of(ops.monthly_top_days(parsed, lookup(spark), rank_by="earliest"), *cols)
    hot = rows_of(ops.monthly_top_days(parsed, lookup(spark), rank_by="hottest"), *cols)
    assert early == [(2021, 3, 2, "Pune", 18), (2021, 7, 1, "Lima", 24),
                     (2021, 7, 2, "Oslo", 22), (2021, 10, 5, "Oslo", -3)]
    assert hot == [(2021, 3, 2, "Pune", 18), (2021, 7, 15, "Pune", 35),
                   (2021, 7, 20, "Lima", 30), (2021, 10, 5, "Oslo", -3)]


@pytest.mark.parametrize("text,expected", [
    ("2021-13-1", dt.date(2022, 1, 1)),
    ("2021-3-0", dt.date(2021, 2, 28)),
    ("2021-0-15", dt.date(2020, 12, 15)),
    ("2021-7-4junk", dt.date(2021, 7, 4)),
    ("  2021-07-04 10:00", dt.date(2021, 7, 4)),
    ("112-7-4", dt.date(112, 7, 4)),
])
def test_lenient_dates(spark, text, expected):
    assert one(spark, f"{text}\t1\t5")[0] == expected


@pytest.mark.parametrize("line,reason", [
    ("", "blank"),
    ("\t\t", "blank"),
    ("2021/7/4\t1\t5", "bad_date"),
    ("2021\t1\t5", "bad_date"),
    ("12345-1-1\t1\t5", "bad_date"),
    ("2021-7-44444\t1\t5", "bad_date"),
    ("n/a\t1\tx", "bad_date"),
    ("2021-7-4\t\t20", "missing_field"),
    ("2021-7-4", "missing_field"),
    ("2021-7-4\t1\t39.5", "bad_temperature"),
    ("2021-7-4\t1\t2147483648", "bad_temperature"),
    ("2021-7-4\t1\t39 ", "bad_temperature"),
    ("2021-7-4\t1\t３９", "bad_temperature"),
    ("2021-7-4\t1\tNaN", "bad_temperature"),
])
def test_reject_reasons(spark, line, reason):
    date, code, temp, why = one(spark, line)
    assert why == reason and date is None and code is None and temp is None


def test_extra_fields_and_signs(spark):
    assert one(spark, "2021-7-4\t\t1\t+7\textra") == (dt.date(2021, 7, 4), "1", 7, None)
    assert one(spark, "2021-7-4 00:00\t-1\t-45") == (dt.date(2021, 7, 4), "-1", -45, None)


def test_lookup_last_line_wins_and_keeps_codes_as_text(spark):
    lk = lookup(spark, ["1 A", "2 B", "", "1 C D", "007 Bond", "7  Gap", "9 Trail "])
    assert rows_of(lk) == [("007", "Bond"), ("1", "C"), ("2", "B"), ("7", ""), ("9", "Trail")]


def test_lookup_line_without_space_fails(spark):
    with pytest.raises(Exception, match="without a space"):
        lookup(spark, ["1 A", "oops"]).collect()


def test_unknown_codes_are_quarantined_not_matched_loosely(spark):
    parsed = parse(spark, ["2021-7-4\t01\t5", "2021-7-4\t1 \t5", "2021-7-4\t1\t5"])
    located = ops.locate(parsed, lookup(spark))
    got = sorted(located.select("code", "location", "reason").collect(), key=lambda r: r[0])
    assert [tuple(r) for r in got] == [
        ("01", None, "unknown_code"), ("1", "Oslo", None), ("1 ", None, "unknown_code")]


def test_tie_between_locations_takes_the_least(spark):
    parsed = parse(spark, ["2021-7-4 01:00\t1\t30", "2021-7-4 02:00\t2\t30", "2021-7-4\t3\t29"])
    peaks = ops.daily_peaks(ops.daily_station_peaks(parsed, lookup(spark)))
    assert rows_of(peaks) == [(dt.date(2021, 7, 4), 30, "Lima", 3)]


def test_one_day_cannot_take_both_places(spark):
    parsed = parse(spark, ["2021-7-4\t1\t30", "2021-7-4\t2\t31", "2021-7-9\t1\t10"])
    top = ops.monthly_top_days(parsed, lookup(spark), rank_by="hottest")
    assert rows_of(top, "day", "temperature", "location") == [(4, 31, "Lima"), (9, 10, "Oslo")]


def test_rankings_agree_when_n_covers_the_month(spark):
    parsed = parse(spark, SAMPLE)
    cols = ("year", "month", "day", "location", "temperature")
    early = rows_of(ops.monthly_top_days(parsed, lookup(spark), rank_by="earliest", n=31), *cols)
    hot = rows_of(ops.monthly_top_days(parsed, lookup(spark), rank_by="hottest", n=31), *cols)
    assert early == hot


def _sample_tables(spark):
    rows = reading_rows("r/a.tsv", SAMPLE) + reading_rows("r/_skip.tsv", ["2021-7-1\t1\t90"])
    return write_tables(spark, reading_lines=rows, station_lines=station_rows(LOOKUP))


def _read_text(folder):
    lines = []
    for p in sorted(x for x in os.listdir(folder) if x.startswith("part-")):
        with open(os.path.join(folder, p), encoding="utf-8") as fh:
            lines += fh.read().splitlines()
    return lines


@pytest.mark.parametrize("rank_by,expected", [
    ("earliest", ["2021-3-2@Pune\t18", "2021-7-1@Lima\t24", "2021-7-2@Oslo\t22", "2021-10-5@Oslo\t-3"]),
    ("hottest", ["2021-3-2@Pune\t18", "2021-7-15@Pune\t35", "2021-7-20@Lima\t30", "2021-10-5@Oslo\t-3"]),
])
def test_monthly_job_text_order_and_quarantine(spark, rank_by, expected):
    tables = _sample_tables(spark)
    out = os.path.join(tempfile.mkdtemp(), "top")
    args = (os.path.join(tables, "reading_lines.parquet"), os.path.join(tables, "station_lines.parquet"))
    readings.run_monthly_top_days_job(spark, *args, out, rank_by=rank_by)
    readings.run_monthly_top_days_job(spark, *args, out, rank_by=rank_by)
    assert _read_text(out) == expected
    rejects = rows_of(spark.read.parquet(out + "-quarantine"), "line", "reason")
    assert rejects == [("n/a\t1\t99", "bad_date")]


def test_ingest_job_splits_every_row_once(spark):
    rows = reading_rows("r/a.tsv", SAMPLE + ["2021-7-1\t9\t5", ""]) * 2
    tables = write_tables(spark, reading_lines=rows, station_lines=station_rows(LOOKUP))
    root = tempfile.mkdtemp()
    readings.run_readings_ingest_job(spark, os.path.join(tables, "reading_lines.parquet"),
                                     os.path.join(tables, "station_lines.parquet"),
                                     f"{root}/good", f"{root}/bad")
    good = spark.read.parquet(f"{root}/good")
    bad = spark.read.parquet(f"{root}/bad")
    assert good.count() + bad.count() == len(rows)
    assert [d for d in os.listdir(f"{root}/good") if d.startswith("year=")] == ["year=2021"]
    assert dict(rows_of(bad.groupBy("reason").count())) == {
        "bad_date": 2, "blank": 2, "unknown_code": 2}


def test_by_year_positions_follow_the_order(spark):
    rows = reading_rows("r/a.tsv", SAMPLE + ["2020-1-1\t1\t3", "2021-7-2\t3\t22"])
    tables = write_tables(spark, reading_lines=rows, station_lines=station_rows(LOOKUP))
    got = rows_of(readings.readings_by_year_job(spark, tables))
    by_year = defaultdict(list)
    for y, m, d, loc, t, pos in got:
        by_year[y].append((pos, (m, d, -t)))
    for y, items in by_year.items():
        assert [p for p, _ in sorted(items)] == list(range(1, len(items) + 1))
        keys = [k for _, k in sorted(items)]
        assert keys == sorted(keys)


@pytest.mark.parametrize("fn,sql", [
    (readings.parse_readings, readings.PARSE_READINGS_SQL),
    (readings.station_lookup_table, readings.STATION_LOOKUP_SQL),
    (readings.station_lookup_conflicts, readings.STATION_LOOKUP_CONFLICTS_SQL),
    (readings.readings_with_location, readings.READINGS_WITH_LOCATION_SQL),
    (readings.unknown_station_codes, readings.UNKNOWN_STATION_CODES_SQL),
    (readings.late_readings, readings.LATE_READINGS_SQL),
    (readings.station_temperature_totals, readings.STATION_TEMPERATURE_TOTALS_SQL),
    (readings.station_monthly_extremes, readings.STATION_MONTHLY_EXTREMES_SQL),
    (readings.station_coverage, readings.STATION_COVERAGE_SQL),
    (readings.monthly_reading_counts, readings.MONTHLY_READING_COUNTS_SQL),
    (readings.reject_summary, readings.REJECT_SUMMARY_SQL),
    (readings.daily_station_peaks, readings.DAILY_STATION_PEAKS_SQL),
    (readings.daily_peaks, readings.DAILY_PEAKS_SQL),
    (readings.monthly_top_days_per_station, readings.MONTHLY_TOP_DAYS_PER_STATION_SQL),
    (readings.yearly_hottest_day, readings.YEARLY_HOTTEST_DAY_SQL),
    (readings.monthly_earliest_days_job, readings.MONTHLY_EARLIEST_DAYS_JOB_SQL),
    (readings.monthly_hottest_days_job, readings.MONTHLY_HOTTEST_DAYS_JOB_SQL),
    (readings.readings_ingest_job, readings.READINGS_INGEST_JOB_SQL),
])
def test_against_duckdb(spark, tables, fn, sql):
    assert assert_same_rows(fn(spark, tables), sql, tables) > 0


def test_by_year_against_duckdb_up_to_tie_order(spark, tables):
    def groups(rows):
        g = defaultdict(lambda: ([], []))
        for y, m, d, loc, t, pos in rows:
            g[(y, m, d, t)][0].append(pos)
            g[(y, m, d, t)][1].append(loc)
        return {k: (sorted(a), sorted(b)) for k, (a, b) in g.items()}
    got = groups(tuple(r) for r in readings.readings_by_year_job(spark, tables).collect())
    want = groups(duck_rows(readings.READINGS_BY_YEAR_JOB_SQL, tables))
    assert got == want


def test_lookup_join_missing_modes(spark):
    from linecraft.operators.relational import lookup_join
    df = spark.createDataFrame([("1", 5), ("9", 6)], "code string, t int")
    lk = lookup(spark)
    assert rows_of(lookup_join(df, lk, "code", "drop")) == [("1", 5, "Oslo")]
    assert rows_of(lookup_join(df, lk, "code", "keep"), "code", "location") == [
        ("1", "Oslo"), ("9", None)]
    with pytest.raises(Exception, match="no lookup entry"):
        lookup_join(df, lk, "code", "error").collect()


def test_text_lookup_keeps_line_order(spark):
    from linecraft.sources.lookup import read_lookup
    folder = tempfile.mkdtemp()
    with open(os.path.join(folder, "dict.txt"), "w", encoding="utf-8") as fh:
        fh.write("1 A\n2 B\n\n1 C D")
    assert rows_of(read_lookup(spark, os.path.join(folder, "dict.txt"), "text")) == [
        ("1", "C"), ("2", "B")]


def test_with_calendar_date(spark):
    df = spark.createDataFrame([("2021-13-1 x",), ("junk",)], "t string")
    got = rows_of(ops.with_calendar_date(df, "t"), "t", "date", "year", "month", "day")
    assert got == [("2021-13-1 x", dt.date(2022, 1, 1), 2022, 1, 1), ("junk", None, None, None, None)]


def test_only_line_feeds_end_lines_of_text_files(spark):
    folder = tempfile.mkdtemp()
    for name, text in (("readings", "2021-1-1\t1\t5\r2021-1-2\t1\t6\n2021-1-3\t1\t7\r\n2021-1-4\t1\t8\n"),
                       ("stations", "1 Os\rlo\n2 Lima\r3 Pune\n")):
        os.mkdir(f"{folder}/{name}")
        with open(f"{folder}/{name}/a.txt", "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    readings.run_readings_ingest_job(spark, f"{folder}/readings", f"{folder}/stations", f"{folder}/good",
                                     f"{folder}/bad", fmt="text", lookup_fmt="text")
    assert rows_of(readings.read_good_readings(spark, f"{folder}/good"), "date", "location", "temperature") == [
        (dt.date(2021, 1, 4), "Os\rlo", 8)]
    assert rows_of(spark.read.parquet(f"{folder}/bad"), "line", "reason") == [
        ("2021-1-1\t1\t5\r2021-1-2\t1\t6", "bad_temperature"), ("2021-1-3\t1\t7\r", "bad_temperature")]


def test_delivery_differences_count_repeats_both_ways(spark):
    def lines(*rows):
        return spark.createDataFrame(rows, "path string, line string")
    first = lines(("a", "x"), ("a", "x"), ("a", "y"), ("b", "x"), ("a", ""), ("a", "only first"))
    second = lines(("a", "x"), ("a", "y "), ("b", "x"), ("a", ""), ("a", ""), ("a", "y"))
    expected = [("a", "", 1, 2), ("a", "only first", 1, 0), ("a", "x", 2, 1), ("a", "y ", 0, 1)]
    assert rows_of(readings.delivery_differences(first, second)) == expected
    assert rows_of(readings.delivery_differences(second, first)) == [(p, x, b, a) for p, x, a, b in expected]

"""Event-time operators and the station jobs built on them."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from linecraft.operators import stations, temporal
from linecraft.operators.readings import parse_readings
from linecraft.plans import stations as jobs
from tests.builders import reading_rows, rows_of, station_rows, write_tables
from tests.oracle import assert_same_rows

START = dt.datetime(2024, 1, 30)


def after(seconds: float) -> dt.datetime:
    return START + dt.timedelta(seconds=seconds)


def frame(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


@pytest.mark.parametrize("seconds", [60, 3600, temporal.DAY])
def test_last_before_equals_brute_force(spark, seconds):
    rng = random.Random(seconds)
    # Most rows have one key, and many marks share a time with each other or with a row.
    keys = ["hot"] * 8 + ["cold", "only rows", None]
    rows = [(i, rng.choice(keys), after(rng.randrange(5000))) for i in range(300)] + [(300, "hot", None)]
    marks = [(rng.choice(["hot"] * 8 + ["cold", None]), after(rng.randrange(5000)), rng.randrange(9)) for _ in range(200)]
    got = temporal.last_before(
        frame(spark, rows, "id int, key string, at timestamp"), frame(spark, marks, "key string, at timestamp, value int"),
        ["key"], "at", ["value"], seconds)
    assert got.columns == ["id", "key", "at", "last_at", "last_value"]
    expected = []
    for i, k, at in rows:
        before = [(t, v) for mk, t, v in marks if k is not None and mk == k and at is not None and t < at]
        expected.append((i, *(max(before) if before else (None, None))))
    assert sorted((r.id, r.last_at, r.last_value) for r in got.collect()) == sorted(expected)


def test_pauses_and_overlaps_equal_brute_force(spark):
    rng = random.Random(5)
    times = [(rng.choice("ab"), after(rng.randrange(40) * 97)) for _ in range(60)]
    got = rows_of(temporal.pauses(frame(spark, times, "key string, at timestamp"), ["key"], "at", 97))
    expected = []
    for key in "ab":
        own = sorted({t for k, t in times if k == key})
        expected += [(key, a, b) for a, b in zip(own, own[1:]) if (b - a).total_seconds() > 97]
    assert got == sorted(expected) and got

    def spans(n):
        rows = []
        for i in range(n):
            begin = rng.randrange(3000)
            rows.append((i, rng.choice("ab"), after(begin), after(begin + rng.choice([0, 50, 100, 1500]))))
        return rows
    left, right = spans(40), spans(40)
    for seconds in (100, 10_000):
        joined = temporal.overlap_join(
            frame(spark, left, "i int, key string, a timestamp, b timestamp"),
            frame(spark, right, "j int, key string, c timestamp, d timestamp"), ["key"], ("a", "b"), ("c", "d"), seconds)
        pairs = [(i, j, int((min(b, d) - max(a, c)).total_seconds())) for i, k, a, b in left for j, m, c, d in right
                 if k == m and max(a, c) < min(b, d) and a < b and c < d]
        assert rows_of(joined, "i", "j", "overlap_seconds") == sorted(pairs)


def test_a_time_is_needed_for_a_fill(spark):
    lines = ["2021-1-1 08:00:00\t7\t5", "2021-1-1 08:00:00\t7\t9", "2021-1-3 00:00:00\t7\tn/a",
             "2021-1-3 24:00:00\t7\tn/a", "2021-1-3\t7\tn/a", "2021-1-1 08:00:00\t7\tx", "2021-1-4 00:00:00\t8\tx",
             "2020-12-34 09:00:00\t7\t11"]
    tables = write_tables(spark, reading_lines=reading_rows("r/a.tsv", lines), station_lines=station_rows(["7 Oslo"]))
    got = rows_of(jobs.bad_temperature_fills(spark, tables), "code", "time", "last_time", "last_temperature")
    eight = dt.datetime(2021, 1, 1, 8)
    # 2020-12-34 is 2021-01-03, later than the reading to fill.
    assert got == [("7", eight, None, None), ("7", dt.datetime(2021, 1, 3), eight, 9),
                   ("8", dt.datetime(2021, 1, 4), None, None)]
    assert_same_rows(jobs.bad_temperature_fills(spark, tables), jobs.BAD_TEMPERATURE_FILLS_SQL, tables)


def test_gaps_of_spells_over_month_borders(spark):
    lines = [f"2021-{m}-{d} {h}:00:00\t7\t31" for m, d, h in [
        (1, 30, "06"), (1, 31, "18"), (2, 1, "07"), (2, 2, "05"), (2, 2, "17"), (2, 3, "05"), (6, 1, "12"), (6, 2, "12"),
        (6, 3, "12"), (9, 1, "12")]]
    tables = write_tables(spark, reading_lines=reading_rows("r/a.tsv", lines), station_lines=station_rows(["7 Oslo"]))
    gaps = jobs.hot_spell_gaps(spark, tables)
    assert assert_same_rows(gaps, jobs.HOT_SPELL_GAPS_SQL, tables) == 8
    assert rows_of(gaps.filter("first_date = '2021-01-30'"), "gap_start", "seconds")[0] == (
        dt.datetime(2021, 1, 30, 6), 36 * 3600)


@pytest.mark.parametrize("job", ["bad_temperature_fills", "hot_spell_gaps", "station_30_day_means", "reject_totals"])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_station_jobs_equal_sql(spark, data_root, job, folder):
    tables = os.path.join(data_root, folder)
    assert assert_same_rows(getattr(jobs, job)(spark, tables), getattr(jobs, f"{job.upper()}_SQL"), tables) > 0


def test_missing_dates_do_not_stretch_the_30_days(spark):
    lines = ["2021-1-1 01:00:00\t7\t10", "2021-1-30 01:00:00\t7\t20", "2021-1-31 01:00:00\t7\t30", "2021-1-31\t7\t40"]
    parsed = parse_readings(frame(spark, reading_rows("a", lines), "path string, offset long, line string, arrived_at timestamp"))
    got = rows_of(stations.rolling_means(parsed), "date", "readings", "mean", "day_mean")
    assert got == [(dt.date(2021, 1, 1), 1, 10.0, 10.0), (dt.date(2021, 1, 30), 2, 15.0, 20.0),
                   (dt.date(2021, 1, 31), 3, 30.0, 35.0)]


def test_totals_differ_from_missing_values(spark):
    lines = [("", "blank"), ("x", "bad_date"), ("x\t7\t1", "bad_date"), ("2021-1-1\t7\tx", "bad_temperature"), ("2021-1-1\t7", "missing_field")]
    got = rows_of(stations.reject_totals(frame(spark, lines, "line string, reason string")).fillna(0, ["year"]).fillna("-"))
    assert got == sorted([
        (0, 0, "-", "-", 5), (1, 0, "-", "-", 3), (1, 2021, "-", "-", 2),
        (2, 0, "blank", "-", 1), (2, 0, "bad_date", "-", 2), (2, 2021, "bad_temperature", "-", 1),
        (2, 2021, "missing_field", "-", 1), (3, 0, "blank", "-", 1), (3, 0, "bad_date", "-", 1), (3, 0, "bad_date", "7", 1),
        (3, 2021, "bad_temperature", "7", 1), (3, 2021, "missing_field", "-", 1)])


def test_percentiles_come_from_stored_deliveries(spark, tables_mid):
    """Two deliveries are summed up apart; the yearly estimates keep the error bound over both."""
    lines = spark.read.parquet(f"{tables_mid}/reading_lines.parquet")
    # One station takes a third of all readings, far more than a sketch holds.
    lines = lines.withColumn("line", F.when(F.crc32("line") % 3 == 0, F.regexp_replace("line", "^(\\d+)-(.*)\t(.*)\t", "2020-$2\thot\t")).otherwise(F.col("line")))
    root, summaries = tempfile.mkdtemp(), tempfile.mkdtemp()
    half = F.crc32("path") % 2
    for i in (0, 1, 1):  # the last delivery is loaded twice and counts once
        lines.filter(half == i).write.mode("overwrite").parquet(f"{root}/{i}.parquet")
        jobs.run_temperature_summary_job(spark, f"{root}/{i}.parquet", summaries, str(i))
    estimates = jobs.yearly_percentiles(spark, summaries).toPandas()
    accepted = parse_readings(lines.filter("path not rlike '(^|/)[_.][^/]*$'")).filter("reason is null")
    exact = {(r.code, r.year): sorted(r.all) for r in accepted.groupBy("code", "year").agg(F.collect_list("temperature").alias("all")).collect()}
    assert len(exact) == len(estimates) and max(map(len, exact.values())) > 5000
    wrong = 0
    for row in estimates.itertuples():
        own = exact[row.code, row.year]
        assert row.readings == len(own) and row.p10 <= row.p50 <= row.p90
        for share, value in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            assert value in own
            lower, upto = sum(t < value for t in own) / len(own), sum(t <= value for t in own) / len(own)
            wrong += lower > share + 0.02 or upto < share - 0.02
    assert wrong <= 0.01 * 3 * len(estimates)

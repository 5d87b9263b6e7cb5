"""File ranges, keywords, hot spells and written lines, against DuckDB and small tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from linecraft.plans import files, friends, readings, words
from tests.builders import file_rows, reading_rows, rows_of, station_rows, write_tables
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("fn,sql", [
    (files.file_ranges, files.FILE_RANGES_SQL),
    (words.file_keywords, words.FILE_KEYWORDS_SQL),
    (words.word_count_job_lines, words.WORD_COUNT_JOB_LINES_SQL),
    (friends.friend_suggestion_job_lines, friends.FRIEND_SUGGESTION_JOB_LINES_SQL),
    (readings.station_hot_spells, readings.STATION_HOT_SPELLS_SQL),
    (readings.strict_mode_blockers, readings.STRICT_MODE_BLOCKERS_SQL),
    (readings.reading_lines_arrival_order, readings.READING_LINES_ARRIVAL_ORDER_SQL),
    (readings.monthly_restatement_job, readings.MONTHLY_RESTATEMENT_JOB_SQL),
    (friends.suggestion_backtest, friends.SUGGESTION_BACKTEST_SQL),
])
@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_against_duckdb(spark, data_root, fn, sql, folder):
    tables = os.path.join(data_root, folder)
    assert_same_rows(fn(spark, tables), sql, tables)


def test_range_inside_a_long_line_has_no_lines(spark):
    text = file_rows("a.txt", ["x" * 2_500_000, "y"]) * 2 + file_rows("_b.txt", ["z"])
    tables = write_tables(spark, text_lines=text, reading_lines=[], friend_lines=[])
    got = rows_of(files.file_ranges(spark, tables), "range_start", "range_length", "lines")
    assert got == [(0, 1048576, 1), (1048576, 1048576, 0), (2097152, 402851, 1)]


def test_hot_spell_crosses_a_year_and_ends_at_a_gap(spark):
    dates = ["2021-12-30", "2021-12-31", "2022-1-1", "2022-1-3", "2022-1-4"]
    lines = [f"{date} 00:00:00\t1\t3{i}" for i, date in enumerate(dates)]
    tables = write_tables(spark, reading_lines=reading_rows("r", lines), station_lines=station_rows(["1 Aby"]))
    got = rows_of(readings.station_hot_spells(spark, tables), "code", "location", "days", "temperature")
    assert got == [("1", "Aby", 3, 32)]


def test_late_file_restates_its_month(spark):
    first = reading_rows("a", ["2021-7-3 00:00:00\t1\t20", "2021-7-5 00:00:00\t1\t21", "2021-7-9 00:00:00\t1\t5"],
                         dt.datetime(2021, 8, 7, 23, 59))
    late = reading_rows("b", ["2021-7-1 00:00:00\t1\t18", "2021-7-3 00:00:00\t1\t25"], dt.datetime(2021, 8, 8))
    tables = write_tables(spark, reading_lines=first + late, station_lines=station_rows(["1 Aby"]))
    got = {r.day: tuple(r)[3:] for r in readings.monthly_restatement_job(spark, tables).collect()}
    assert got == {1: (None, None, 18, "Aby"), 3: (20, "Aby", 25, "Aby"), 5: (21, "Aby", None, None)}


def test_strict_run_stops_before_it_writes(spark, tmp_path):
    good, undated = "2021-7-1 00:00:00\t1\t20", "n/a\t9"
    stations = station_rows(["1 Aby"])

    def run(name, lines):
        tables, out = write_tables(spark, reading_lines=reading_rows("r", lines), station_lines=stations), tmp_path / name
        readings.run_monthly_top_days_job(spark, f"{tables}/reading_lines.parquet", f"{tables}/station_lines.parquet",
                                          str(out), rank_by="earliest", strict=True)

    run("good", [good, undated])
    with pytest.raises(ValueError, match="unknown_code"):
        run("bad", [good, "2021-7-1 00:00:00\t2\t20"])
    assert (tmp_path / "good").exists() and not (tmp_path / "bad").exists()


def test_influence_solves_its_equations(spark):
    lines = ["a b c c a", "b c", "c a d", "e a b", "f", "g c", "", "a d"]
    tables = write_tables(spark, friend_lines=file_rows("f.txt", lines))
    lists = {"a": "bcd", "b": "c", "c": "ad", "e": "ab", "g": "c"}
    people = "abcdefg"
    exact = dict.fromkeys(people, 1.0)
    for _ in range(300):
        idle = sum(exact[p] for p in people if p not in lists) / len(people)
        exact = {p: 0.15 + 0.85 * (idle + sum(exact[o] / len(f) for o, f in lists.items() if p in f)) for p in people}
    got = dict(map(tuple, friends.friend_influence(spark, tables).collect()))
    assert set(got) == set(people)
    assert all(abs(got[p] / exact[p] - 1) <= 0.01 for p in people)

"""Input-file profiles and redelivery reports."""

from __future__ import annotations

import pytest

from linecraft.plans import files
from tests.builders import file_rows, reading_rows, rows_of, write_tables
from tests.oracle import assert_same_rows


def test_profile_counts_hidden_and_repeated_files(spark):
    text = file_rows("c/a.txt", ["ab", "", "é"]) * 2 + file_rows("c/_x.txt", ["z"])
    readings = reading_rows("r/.h.tsv", ["2021-1-1\t1\t1"])
    graph = file_rows("g/a.txt", ["a b"])
    tables = write_tables(spark, text_lines=text, reading_lines=readings, friend_lines=graph)
    got = rows_of(files.file_profile(spark, tables))
    assert got == [
        ("friend_lines", "g/a.txt", False, 1, 4, 0, 1),
        ("reading_lines", "r/.h.tsv", True, 1, 13, 0, 1),
        ("text_lines", "c/_x.txt", True, 1, 2, 0, 1),
        ("text_lines", "c/a.txt", False, 3, 7, 1, 2),
    ]
    assert rows_of(files.redelivered_files(spark, tables)) == [("text_lines", "c/a.txt", 2, 3)]


@pytest.mark.parametrize("fn,sql", [
    (files.file_profile, files.FILE_PROFILE_SQL),
    (files.redelivered_files, files.REDELIVERED_FILES_SQL),
    (files.file_arrival_bursts, files.FILE_ARRIVAL_BURSTS_SQL),
])
def test_against_duckdb(spark, data_root, fn, sql):
    import os
    tables = os.path.join(data_root, "odd")
    assert assert_same_rows(fn(spark, tables), sql, tables) > 0


def test_scan_profile_counts_rows_per_split(spark):
    import os
    import tempfile
    from linecraft.operators.files import scan_profile
    folder = tempfile.mkdtemp()
    for name, n in (("a.txt", 3), ("b.txt", 5), ("_skip.txt", 2)):
        with open(os.path.join(folder, name), "w") as fh:
            fh.write("".join(f"line {i}\n" for i in range(n)))
    got = rows_of(scan_profile(spark.read.text(folder)), "size", "rows")
    assert got == [(21, 3), (35, 5)]


def test_text_file_parts_follow_long_lines(spark):
    import os
    import tempfile
    from linecraft.operators.files import text_file_parts
    folder = tempfile.mkdtemp()
    for name, text in (("a.txt", "x" * 350 + "\n" + "y\n" * 60), ("b.txt", "z\n"), ("empty.txt", ""), ("_skip.txt", "x\n")):
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(text)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    parts = text_file_parts(spark, folder, length=100)
    got = rows_of(parts.select(parts.file.substr(-5, 5), "size", "part_start", "part_length", "lines"))
    assert [row[:4] for row in got] == [("a.txt", 471, s, min(100, 471 - s)) for s in range(0, 471, 100)] + [("b.txt", 2, 0, 2)]
    lines = [row[4] for row in got]
    assert lines[:3] == [1, 0, 0] and sum(lines[:5]) == 61 and lines[5] == 1
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before


def test_a_late_file_joins_two_bursts(spark):
    import datetime as dt

    def day(days, hours=0):
        return dt.datetime(2024, 1, 1) + dt.timedelta(days=days, hours=hours)
    rows = (reading_rows("r/a", ["1", "2"], day(0)) * 2 + reading_rows("r/b", ["3"], day(7))
            + reading_rows("r/c", ["", "4"], day(14, 1)) + reading_rows("r/_d", ["5"], day(10)))
    tables = write_tables(spark, reading_lines=rows)
    assert rows_of(files.file_arrival_bursts(spark, tables)) == [
        (day(0), day(7), 2, 3), (day(14, 1), day(14, 1), 1, 2)]
    tables = write_tables(spark, reading_lines=rows + reading_rows("r/late", ["6"], day(9)))
    assert rows_of(files.file_arrival_bursts(spark, tables)) == [(day(0), day(14, 1), 4, 6)]
    assert_same_rows(files.file_arrival_bursts(spark, tables), files.FILE_ARRIVAL_BURSTS_SQL, tables)

"""Streaming jobs: results equal the batch jobs across stops, restarts and replays."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

from pyspark.sql import functions as F
from linecraft.operators import readings as rops
from linecraft.operators.text import word_count
from linecraft.sources.lookup import station_lookup
from linecraft.streaming import merge
from linecraft.streaming import words as wstream
from tests.builders import file_rows, reading_rows, rows_of, station_rows


def deliver(spark, rows, schema, source):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)


LINES = "path string, offset bigint, line string"
READINGS = "path string, offset bigint, line string, arrived_at timestamp"


def test_word_count_stream_survives_restarts(spark):
    root = tempfile.mkdtemp()
    deliveries = [file_rows("c/a.txt", ["a b a", ""]), file_rows("c/_h.txt", ["hidden"]),
                  file_rows("c/b.txt", ["b\tc"]), file_rows("c/a.txt", ["a b a", ""])]
    for rows in deliveries:
        deliver(spark, rows, LINES, f"{root}/src")
        wstream.run_word_count_stream(spark, f"{root}/src", f"{root}/t", f"{root}/ck")
    wstream.run_word_count_stream(spark, f"{root}/src", f"{root}/t", f"{root}/ck")
    got = rows_of(wstream.word_count_table(spark, f"{root}/t"))
    assert got == [("a", 4), ("b", 3), ("c", 1)]


LOOKUP = ["1 Oslo", "2 Lima"]


def test_daily_peak_merge_is_idempotent(spark):
    table = os.path.join(tempfile.mkdtemp(), "peaks")
    lk = station_lookup(spark.createDataFrame(station_rows(LOOKUP), "line_no int, line string"))

    def good(lines):
        df = spark.createDataFrame(reading_rows("r/a.tsv", lines), READINGS)
        return merge.good_batch(rops.parse_readings(df), lk)
    assert merge.merge_daily_peaks(spark, table, good(["2021-7-1\t1\t20", "2021-7-2\t1\t3"]))
    assert merge.merge_daily_peaks(spark, table, good(["2021-7-1\t2\t20", "2021-7-3\t2\t1"]))
    assert not merge.merge_daily_peaks(spark, table, good(["2021-7-1\t2\t20", "2021-7-3\t2\t1"]))
    assert not merge.merge_daily_peaks(spark, table, good(["2021-7-2\t2\t2"]))
    assert rows_of(merge.read_daily_peaks(spark, table)) == [
        (dt.date(2021, 7, 1), 20, "Lima"), (dt.date(2021, 7, 2), 3, "Oslo"),
        (dt.date(2021, 7, 3), 1, "Lima")]
    assert merge.current_snapshot(spark, table) == 2


def test_many_batches_merge_in_one_pass_as_one_by_one(spark):
    rng = random.Random(5)
    rows = [(dt.date(2021, 8, rng.randint(1, 20)), dt.date(2021, 7, rng.randint(1, 9)), rng.randint(0, 9), rng.choice("ABC"))
            for _ in range(300)]
    good = spark.createDataFrame(rows, "arrived date, date date, temperature int, location string")
    root, jobs = tempfile.mkdtemp(), spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("merge", "")
    for arrived in (good.filter("arrived <= '2021-08-09'"), good.filter("arrived > '2021-08-09'")):
        assert merge.merge_batches(spark, f"{root}/t", arrived, "arrived")
    assert not merge.merge_batches(spark, f"{root}/t", good, "arrived")
    assert len(jobs.getJobIdsForGroup("merge")) < 60  # they don't grow with the batches
    best, changes = {}, []
    for arrived in sorted({row[0] for row in rows}):
        own = {}
        for _, date, temperature, location in (row for row in rows if row[0] == arrived):
            own[date] = min(own.get(date, (1, "")), (-temperature, location))
        for date, peak in own.items():
            if date not in best or peak < best[date]:
                best[date] = peak
                changes.append((arrived, date, -peak[0], peak[1]))
    assert rows_of(merge.read_daily_peaks(spark, f"{root}/t")) == sorted((d, -t, where) for d, (t, where) in best.items())
    kept = spark.read.parquet(f"{root}/t/changes=1", f"{root}/t/changes=2")
    assert rows_of(kept) == sorted(changes)


def test_stream_counts_equal_batch_counts(spark, tables):
    root = tempfile.mkdtemp()
    lines = spark.read.parquet(os.path.join(tables, "text_lines.parquet"))
    for i in range(3):
        lines.filter(F.pmod(F.xxhash64("path"), F.lit(3)) == i).write.mode("append").parquet(f"{root}/src")
        wstream.run_word_count_stream(spark, f"{root}/src", f"{root}/t", f"{root}/ck",
                                      max_files_per_trigger=1)
    want = rows_of(word_count(lines.filter(~F.col("path").rlike("(^|/)[_.][^/]*$"))))
    assert rows_of(wstream.word_count_table(spark, f"{root}/t")) == want

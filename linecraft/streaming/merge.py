"""A stored daily-peak table that batches of readings are merged into.

The table keeps one row per date: the highest temperature merged so far and the least location
(UTF-8 byte order) among readings at it. Merging is a maximum, so merging a batch twice, or
batches in any grouping, gives the same table. Each merge that changes something writes a new
snapshot ``snapshot=<n>``; readers take the newest one that Spark has marked as complete. The table
has one row per calendar date, so a full snapshot stays small whatever the volume of readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linecraft.functions.dates import coldness
from linecraft.operators import readings as ops

PEAK_SCHEMA = "date date, temperature int, location string"


def _snapshot(table: str, number: int | str) -> str:
    return f"{table.rstrip('/')}/snapshot={number}"


def current_snapshot(spark: SparkSession, table: str) -> int | None:
    """The newest complete snapshot's number, or None for a table never written."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{_snapshot(table, '*')}/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks) or []
    numbers = [int(mark.getPath().getParent().getName().split("=")[1]) for mark in found]
    return max(numbers, default=None)


def read_daily_peaks(spark: SparkSession, table: str) -> DataFrame:
    """``(date, temperature, location)`` of the newest snapshot (empty for a new table)."""
    n = current_snapshot(spark, table)
    if n is None:
        return spark.createDataFrame([], PEAK_SCHEMA)
    return spark.read.schema(PEAK_SCHEMA).parquet(_snapshot(table, n))


def peaks_by(good: DataFrame, *keys: str) -> DataFrame:
    """The highest temperature per ``keys``, with the least location at it."""
    best = F.min(F.struct(coldness().alias("neg"), F.col("location").alias("loc")))
    return good.groupBy(*keys).agg(best.alias("_b")).select(
        *keys, (-F.col("_b.neg")).cast("int").alias("temperature"), F.col("_b.loc").alias("location"))


def merge_daily_peaks(spark: SparkSession, table: str, good: DataFrame) -> bool:
    """Merge a batch of located readings into the table; True when the table changed.

    A date is inserted when new, and updated when the batch's peak is higher or equal with a
    lesser location. A batch that changes nothing writes nothing. The batch is read once and reduced to
    one row per date. Those rows and the stored ones are few enough for a single task, which needs no
    shuffle, and they are kept for the write.
    """
    stored = read_daily_peaks(spark, table).withColumn("old", F.struct("temperature", "location"))
    both = stored.unionByName(peaks_by(good, "date"), allowMissingColumns=True).coalesce(1)
    old = both.groupBy("date").agg(
        F.min(F.struct(coldness().alias("neg"), F.col("location").alias("loc"))).alias("best"),
        F.min("old").alias("old"))
    merged = old.select(
        "date", (-F.col("best.neg")).cast("int").alias("temperature"), F.col("best.loc").alias("location"), "old",
    ).persist()
    try:
        same = F.struct("temperature", "location") == F.col("old")
        if merged.filter(~F.coalesce(same, F.lit(False))).isEmpty():
            return False
        n = (current_snapshot(spark, table) or 0) + 1
        merged.drop("old").write.mode("overwrite").parquet(_snapshot(table, n))
        return True
    finally:
        merged.unpersist()


def merge_batches(spark: SparkSession, table: str, good: DataFrame, batch: str) -> bool:
    """Merge many batches of located readings in ascending order of ``batch``; True when the table changed.

    The result is that of :func:`merge_daily_peaks` on one batch after the other, in one pass however many there
    are. The inserts and updates of every batch are kept in ``changes=<n>`` beside the new snapshot ``n``.
    """
    best = F.struct(coldness().alias("neg"), F.col("location").alias("loc"))
    stored = read_daily_peaks(spark, table)
    earlier = Window.partitionBy("date").orderBy(F.col(batch).asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1)
    rows = stored.unionByName(peaks_by(good, batch, "date"), allowMissingColumns=True).withColumn(
        "_before", F.min(best).over(earlier))
    changes = rows.filter(F.col(batch).isNotNull() & (F.col("_before").isNull() | (best < F.col("_before"))))
    n = (current_snapshot(spark, table) or 0) + 1
    kept = f"{table.rstrip('/')}/changes={n}"
    changes.select(batch, "date", "temperature", "location").write.mode("overwrite").parquet(kept)
    changed = spark.read.parquet(kept)
    if changed.isEmpty():
        return False
    merged = peaks_by(stored.unionByName(changed.drop(batch)), "date")
    merged.coalesce(1).write.mode("overwrite").parquet(_snapshot(table, n))
    return True


def good_batch(parsed: DataFrame, lookup: DataFrame) -> DataFrame:
    """Located good readings of a parsed batch."""
    return ops.good_readings(parsed, lookup)

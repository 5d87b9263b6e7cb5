"""Streaming word counts: counts stay current as corpus files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linecraft.operators.text import word_count
from linecraft.sources.lines import visible_lines
from linecraft.streaming.log import batch_writer, latest, line_stream, run_available


def run_word_count_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> None:
    """Count the tokens of every line file that arrived in ``source`` since the last run.

    Counts are a streaming aggregation whose state lives in ``checkpoint``; each micro-batch
    appends the words whose counts changed to the update log ``table``. Runs until the files
    present at start are processed; call again to pick up later files.
    """
    lines = visible_lines(line_stream(spark, source, max_files_per_trigger=max_files_per_trigger))
    counts = word_count(lines)
    writer = counts.writeStream.outputMode("update").foreachBatch(batch_writer(table, ["word"], ["count"]))
    run_available(writer, checkpoint)


def word_count_table(spark: SparkSession, table: str) -> DataFrame:
    """``(word, count)``: the current count of every word in the update log."""
    return latest(spark, table, ["word"], ["count"])

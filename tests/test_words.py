"""Corpus jobs: tokenizing rules, counts, per-file statistics and the text output."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from linecraft.operators import text as ops
from linecraft.plans import words
from tests.builders import file_rows, rows_of, write_tables
from tests.oracle import assert_same_rows


def lines_df(spark, lines, path="corpus/a.txt"):
    return spark.createDataFrame(file_rows(path, lines), "path string, offset bigint, line string")


def counts(spark, lines):
    return dict(rows_of(ops.word_count(lines_df(spark, lines))))


def test_mixed_and_repeated_separators(spark):
    assert counts(spark, ["to be\tor  not to be"]) == {"to": 2, "be": 2, "or": 1, "not": 1}


def test_case_and_punctuation_kept(spark):
    assert counts(spark, ["a A a,"]) == {"a": 1, "A": 1, "a,": 1}


def test_form_feed_splits_vertical_tab_does_not(spark):
    assert counts(spark, ["a\fb\x0bc"]) == {"a": 1, "b\x0bc": 1}


def test_unicode_spaces_stay_inside_tokens(spark):
    assert counts(spark, ["d e f　g"]) == {"d e": 1, "f　g": 1}


def test_blank_lines_give_nothing(spark):
    assert counts(spark, ["", "   ", "\t\t", " \f "]) == {}


def test_composed_and_decomposed_forms_differ(spark):
    got = counts(spark, ["café café"])
    assert got == {"café": 1, "café": 1}


def test_counts_sum_to_tokens(spark):
    text = ["x y z x", "  lead and trail  ", "", "long " * 500]
    got = counts(spark, text)
    assert sum(got.values()) == sum(len(t.split()) for t in text)


def test_line_tokens_positions(spark):
    df = ops.line_tokens(lines_df(spark, ["  a b\tc", "", "d"]))
    assert rows_of(df, "offset", "position", "word") == [
        (0, 1, "a"), (0, 2, "b"), (0, 3, "c"), (9, 1, "d")]


def test_hidden_files_and_repeats(spark):
    rows = (file_rows("corpus/a.txt", ["w w"]) + file_rows("corpus/_tmp.txt", ["w"])
            + file_rows("corpus/.x/b.txt", ["w"]) + file_rows("corpus/.y", ["w"]) * 1)
    rows = rows + file_rows("corpus/a.txt", ["w w"])
    tables = write_tables(spark, text_lines=rows)
    assert rows_of(words.word_counts(spark, tables)) == [("w", 5)]
    assert rows_of(words.word_file_frequency(spark, tables)) == [("w", 2, 5)]
    stats = rows_of(words.file_word_stats(spark, tables))
    assert ("corpus/a.txt", 1, 2, 3, 4, 0) in stats


def test_file_word_stats_counts_each_line_once(spark):
    rows = file_rows("c/f.txt", ["ab c", "", " "]) * 3
    tables = write_tables(spark, text_lines=rows)
    assert rows_of(words.file_word_stats(spark, tables)) == [("c/f.txt", 3, 2, 5, 8, 2)]


def test_top_k_ties_by_word_bytes(spark):
    df = lines_df(spark, ["b a B b a c"])
    top = rows_of(ops.top_words(ops.word_count(df), 3))
    assert top == [(1, "a", 2), (2, "b", 2), (3, "B", 1)]


def test_word_count_job_writes_ordered_lines_and_refuses_existing_output(spark):
    # Made-up corpus with a quote and non-ASCII words, to check the sink neither quotes nor
    # reorders by anything but bytes.
    rows = file_rows("c/a.txt", ['say"hi zeta été Zeta', "alpha zeta"])
    tables = write_tables(spark, text_lines=rows)
    out = os.path.join(tempfile.mkdtemp(), "out")
    words.run_word_count_job(spark, os.path.join(tables, "text_lines.parquet"), out)
    parts = sorted(p for p in os.listdir(out) if p.startswith("part-"))
    text = []
    for p in parts:
        with open(os.path.join(out, p), encoding="utf-8") as fh:
            text += fh.read().splitlines()
    assert text == ["Zeta\t1", "alpha\t1", 'say"hi\t1', "zeta\t2", "été\t1"]
    with pytest.raises(Exception):
        words.run_word_count_job(spark, os.path.join(tables, "text_lines.parquet"), out)


@pytest.mark.parametrize("fn,sql", [
    (words.read_text_lines, words.READ_TEXT_LINES_SQL),
    (words.word_counts, words.WORD_COUNTS_SQL),
    (words.line_tokens, words.LINE_TOKENS_SQL),
    (words.word_count_top_k, words.WORD_COUNT_TOP_K_SQL),
    (words.word_count_by_file, words.WORD_COUNT_BY_FILE_SQL),
    (words.word_file_frequency, words.WORD_FILE_FREQUENCY_SQL),
    (words.file_word_stats, words.FILE_WORD_STATS_SQL),
    (words.word_count_job, words.WORD_COUNT_JOB_SQL),
])
def test_against_duckdb(spark, tables, fn, sql):
    assert assert_same_rows(fn(spark, tables), sql, tables) > 0


def test_partition_count_does_not_change_counts(spark, tables):
    lines = words.corpus_lines(spark, tables)
    a = rows_of(ops.word_count(lines))
    b = rows_of(ops.word_count(lines.repartition(7, F.col("offset"))))
    assert a == b


def test_index_finds_each_line_under_its_words(spark):
    find_word = words.find_word
    rows = file_rows("c/a.txt", ["b a b", "", "a\tb", "c"]) * 2 + file_rows("c/b.txt", ["a"]) + file_rows("c/_h.txt", ["a"])
    tables, index = write_tables(spark, text_lines=rows), tempfile.mkdtemp()
    words.run_inverted_index_job(spark, f"{tables}/text_lines.parquet", index)
    assert rows_of(find_word(spark, index, "a")) == [("c/a.txt", [0, 7], 2), ("c/b.txt", [0], 1)]
    assert rows_of(find_word(spark, index, "b")) == [("c/a.txt", [0, 7], 3)]
    assert rows_of(find_word(spark, index, "")) == []
    plan = find_word(spark, index, "a")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(word,a)" in plan


def test_index_equals_sql(spark, tables):
    assert assert_same_rows(words.inverted_index_job(spark, tables), words.INVERTED_INDEX_JOB_SQL, tables) > 0

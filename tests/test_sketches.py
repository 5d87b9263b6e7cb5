"""Bounded-memory estimates: frequent-word bounds and distinct-word accuracy."""

from __future__ import annotations

import random
from collections import Counter

from linecraft.operators import sketches
from linecraft.operators.text import word_count
from tests.builders import file_rows, rows_of


def skewed_lines(spark, seed=7, n_lines=3000):
    # Made-up corpus: a Zipf-like vocabulary so that a few words are frequent and many are rare.
    rnd = random.Random(seed)
    vocab = [f"w{i}" for i in range(20000)]
    weights = [1.0 / (i + 1) for i in range(len(vocab))]
    lines = [" ".join(rnd.choices(vocab, weights, k=rnd.randint(0, 40))) for _ in range(n_lines)]
    rows = file_rows("c/a.txt", lines)
    return spark.createDataFrame(rows, "path string, offset bigint, line string").repartition(6)


def test_frequent_word_bounds(spark):
    lines = skewed_lines(spark)
    true = dict(rows_of(word_count(lines)))
    n = sum(true.values())
    # A small counter budget makes the slack visible; the bounds must still hold.
    est = dict(rows_of(sketches.frequent_words(lines, support=0.01, error=0.002)))
    assert all(w in est for w, c in true.items() if c >= 0.01 * n)
    assert all(true.get(w, 0) >= 0.005 * n for w in est)
    assert all(true.get(w, 0) <= c <= true.get(w, 0) + 0.002 * n for w, c in est.items())


def test_frequent_words_exact_when_budget_covers_vocabulary(spark):
    lines = skewed_lines(spark, n_lines=300)
    true = dict(rows_of(word_count(lines)))
    n = sum(true.values())
    est = dict(rows_of(sketches.frequent_words(lines, support=0.001, error=1e-6)))
    assert est == {w: c for w, c in true.items() if c >= (0.001 + 0.0005 + 1e-6) / 2 * n}


def test_distinct_words_within_two_percent(spark):
    lines = skewed_lines(spark)
    true = Counter(w for r in lines.collect() for w in r.line.split())
    got = sketches.distinct_words(lines).first()
    assert got["tokens"] == sum(true.values())
    assert abs(got["distinct_words"] - len(true)) <= 0.02 * len(true)


def test_no_words(spark):
    nothing = spark.createDataFrame([("a", 0, " ")], "path string, offset bigint, line string")
    assert rows_of(sketches.frequent_words(nothing)) == []
    assert rows_of(sketches.distinct_words(nothing)) == [(0, 0)]

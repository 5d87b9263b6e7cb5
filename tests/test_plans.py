"""Physical plan checks: the shapes the jobs rely on at scale."""

from __future__ import annotations

import re

import pytest

from linecraft.operators import graph
from linecraft.plans import friends, readings, words
from tests.builders import file_rows, write_tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_join_is_broadcast(spark, tables):
    p = plan(readings.readings_with_location(spark, tables))
    assert "BroadcastHashJoin" in p and "SortMergeJoin" not in p


def test_word_count_aggregates_before_the_shuffle(spark, tables):
    p = plan(words.word_counts(spark, tables))
    assert p.count("HashAggregate") >= 2 and "partial_count" in p


def test_top_days_use_group_limit(spark, tables):
    p = plan(readings.monthly_top_days(spark, tables, "hottest"))
    assert "WindowGroupLimit" in p


def test_top_n_suggestions_use_group_limit(spark, tables):
    assert "WindowGroupLimit" in plan(friends.friend_suggestions_top_n(spark, tables))


def test_no_python_evaluation_in_batch_jobs(spark, tables):
    frames = [words.word_counts(spark, tables), readings.daily_peaks(spark, tables),
              friends.friend_suggestions(spark, tables), readings.parse_readings(spark, tables)]
    for df in frames:
        p = plan(df)
        assert "Python" not in p and "ArrowEval" not in p


def test_scan_reads_only_needed_columns(spark, tables):
    p = plan(readings.station_temperature_totals(spark, tables))
    assert "ReadSchema: struct<path:string,line:string>" in p or "struct<path:string,line:string>" in p


def test_suggestions_use_one_shuffle_on_pairs(spark, tables):
    p = plan(friends.friend_suggestions(spark, tables))
    assert p.count("Exchange rangepartitioning(first") == 1 and "Exchange hashpartitioning" not in p


@pytest.mark.parametrize("query", [
    friends.co_listing_counts, friends.friend_suggestions, friends.suggestion_mutual_names,
    friends.friend_suggestions_top_n, friends.suggestion_backtest])
def test_co_listed_pairs_are_not_moved(spark, tables, query):
    # The plan reads from the result down: the pairs are made above the first exchange.
    above = plan(query(spark, tables)).split("Exchange")[0]
    assert "explode(others" in above


@pytest.mark.parametrize("query", [
    friends.co_listing_counts, friends.friend_suggestions, friends.friend_suggestions_top_n, friends.suggestion_backtest])
def test_more_pairs_are_sent_by_more_tasks(spark, monkeypatch, query):
    line = " ".join(f"p{i}" for i in range(101))
    tables = write_tables(spark, friend_lines=file_rows("g/a.txt", [line]))
    monkeypatch.setattr(graph, "PAIRS_PER_SENDER", 100, raising=False)
    senders = re.findall(r"RoundRobinPartitioning\((\d+)\)", plan(query(spark, tables)))
    assert senders and min(map(int, senders)) >= 50


def test_neighbour_pairs_are_not_moved(spark, tables):
    above = plan(friends.suggest_friends_distinct(spark, tables)).split("Exchange")[0]
    assert "explode(others" in above

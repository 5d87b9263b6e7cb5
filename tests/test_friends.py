"""Friend graph: adjacency rules, pair counts, suggestions and graph algorithms."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from linecraft.operators import graph as ops
from linecraft.plans import friends
from tests.builders import file_rows, rows_of, write_tables
from tests.oracle import assert_same_rows, duck_rows


def adj(spark, lines, path="g/a.txt"):
    df = spark.createDataFrame(file_rows(path, lines), "path string, offset bigint, line string")
    return ops.parse_adjacency(df)


def suggestions(spark, text):
    return rows_of(ops.suggest_friends(adj(spark, text.split("\n"))))


@pytest.mark.parametrize("text,expected", [
    ("a b c\nd b c", [("c", "b", 2)]),
    ("a b c\nc b", []),
    ("a b b c", [("b", "b", 1), ("c", "b", 2)]),
    ("a b c\na b c", [("c", "b", 2)]),
    ("a b\na c", []),
    ("a a b", []),
    ("a\n\n  x   y  z ", [("z", "y", 1)]),
    ("a b\tc d", [("d", "b\tc", 1)]),
    ("x u9 u10", [("u9", "u10", 1)]),
    ("x c-b a\ny c b-a", [("c", "b-a", 1), ("c-b", "a", 1)]),
])
def test_suggestion_cases(spark, text, expected):
    assert suggestions(spark, text) == expected


def test_parse_keeps_order_repeats_and_lone_owners(spark):
    got = rows_of(adj(spark, ["o b a b o", "", "   ", "lone", " x  y "]), "owner", "friends")
    assert got == [("lone", []), ("o", ["b", "a", "b", "o"]), ("x", ["y"])]


def brute_pairs(lines):
    direct, co, via = Counter(), Counter(), defaultdict(list)
    for line in lines:
        f = [x for x in line.split(" ") if x]
        if not f:
            continue
        owner, rest = f[0], f[1:]
        for x in rest:
            direct[(max(owner, x), min(owner, x))] += 1
        for i, j in itertools.combinations(range(len(rest)), 2):
            p = (max(rest[i], rest[j]), min(rest[i], rest[j]))
            co[p] += 1
            via[p].append(owner)
    return direct, co, via


# Made-up friend lists with a widely listed person, repeats, self listings and one-sided links.
GRAPH = [
    "h a b c d e f g", "a h b", "b h a c", "c h b d", "d h c", "e h", "f h g g", "g f h",
    "x y", "y x z", "z", "a a", "q h a", "h q",
]


def test_pair_counts_against_brute_force(spark):
    df = adj(spark, GRAPH)
    direct, co, via = brute_pairs(GRAPH)
    assert rows_of(ops.direct_pair_counts(df)) == sorted((a, b, n) for (a, b), n in direct.items())
    assert rows_of(ops.co_listing_counts(df)) == sorted((a, b, n) for (a, b), n in co.items())
    sugg = sorted((a, b, n) for (a, b), n in co.items() if (a, b) not in direct)
    assert rows_of(ops.suggest_friends(df)) == sugg
    linked = sorted((a, b, n, direct[(a, b)]) for (a, b), n in co.items() if (a, b) in direct)
    assert rows_of(ops.linked_pair_mutuals(df)) == linked
    names = rows_of(ops.suggestion_mutual_names(df))
    assert names == sorted((a, b, n, sorted(via[(a, b)])) for a, b, n in sugg)


def brute_graph(lines):
    nbr = defaultdict(set)
    people = set()
    for line in lines:
        f = [x for x in line.split(" ") if x]
        if not f:
            continue
        people.update(f)
        for x in f[1:]:
            if x != f[0]:
                nbr[f[0]].add(x)
                nbr[x].add(f[0])
    return people, nbr


def test_degrees_and_asymmetry(spark):
    df = adj(spark, ["a b b a", "a c", "b a", "c d"])
    assert rows_of(ops.friend_degrees(df)) == [("a", 2, 4, 3, 1), ("b", 1, 1, 1, 1), ("c", 1, 1, 1, 1)]
    assert rows_of(ops.asymmetric_links(df)) == [("a", "c"), ("c", "d")]


def test_top_n_ranks_by_mutual_then_name(spark):
    s = spark.createDataFrame([("b", "a", 2), ("c", "a", 2), ("d", "a", 5), ("x", "x", 9)],
                              "a string, b string, mutual bigint")
    got = rows_of(ops.suggestions_top_n(s, 2).filter("person = 'a'"))
    assert got == [("a", 1, "d", 5), ("a", 2, "b", 2)]


@pytest.mark.parametrize("fn,sql", [
    (friends.parse_adjacency, friends.PARSE_ADJACENCY_SQL),
    (friends.direct_pairs, friends.DIRECT_PAIRS_SQL),
    (friends.co_listing_counts, friends.CO_LISTING_COUNTS_SQL),
    (friends.linked_pair_mutuals, friends.LINKED_PAIR_MUTUALS_SQL),
    (friends.friend_suggestion_job, friends.FRIEND_SUGGESTION_JOB_SQL),
    (friends.suggestion_mutual_names, friends.SUGGESTION_MUTUAL_NAMES_SQL),
    (friends.friend_suggestions_top_n, friends.FRIEND_SUGGESTIONS_TOP_N_SQL),
    (friends.friend_degrees, friends.FRIEND_DEGREES_SQL),
    (friends.asymmetric_links, friends.ASYMMETRIC_LINKS_SQL),
    (friends.suggest_friends_distinct, friends.SUGGEST_FRIENDS_DISTINCT_SQL),
    (friends.triangle_counts, friends.TRIANGLE_COUNTS_SQL),
    (friends.friends_of_friends_reach, friends.FRIENDS_OF_FRIENDS_REACH_SQL),
])
def test_against_duckdb(spark, tables, fn, sql):
    assert assert_same_rows(fn(spark, tables), sql, tables) > 0


def test_triangle_law_and_components_on_tables(spark, tables):
    tri = friends.triangle_counts(spark, tables)
    total = tri.agg({"triangles": "sum"}).first()[0]
    assert total % 3 == 0
    edges = duck_rows(friends._ADJ_CTE + "SELECT a, b FROM e", tables)
    people = [r[0] for r in duck_rows(friends._ADJ_CTE + "SELECT person FROM ppl", tables)]
    parent = {p: p for p in people}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for p in people:
        groups[find(p)].append(p)
    want = sorted((p, min(g), len(g)) for g in groups.values() for p in g)
    assert rows_of(friends.connected_components(spark, tables)) == want


def test_job_writes_labels_in_byte_order(spark):
    import os
    import tempfile
    rows = file_rows("g/a.txt", ["o b a", "p é a", "q B a"])
    tables = write_tables(spark, friend_lines=rows)
    out = os.path.join(tempfile.mkdtemp(), "out")
    friends.run_friend_suggestion_job(spark, os.path.join(tables, "friend_lines.parquet"), out)
    text = []
    for p in sorted(x for x in os.listdir(out) if x.startswith("part-")):
        with open(os.path.join(out, p), encoding="utf-8") as fh:
            text += fh.read().splitlines()
    assert text == ["a-B\t1", "b-a\t1", "é-a\t1"]


def test_job_orders_names_with_hyphens_over_many_files(spark):
    # Made-up names, of which one is often the start of another.
    names = [a + b for a in ("x", "x-1", "x-1-y", "x!", "x1", "é") for b in ("", "-", "-5", "0")]
    tables = write_tables(spark, friend_lines=file_rows("g/a.txt", ["o " + " ".join(names), "p " + " ".join(names[::2])]))
    written = rows_of(friends.friend_suggestion_job_lines(spark, tables))
    lines = [line for _, line in written]
    assert [position for position, _ in written] == list(range(1, len(names) * (len(names) - 1) // 2 + 1))
    keys = [(line.split("\t")[0].encode(), int(line.split("\t")[1])) for line in lines]
    assert keys == sorted(keys)


def test_exclude_pairs_anti_joins_on_both_names(spark):
    cand = spark.createDataFrame([("c", "b", 2), ("d", "a", 1)], "a string, b string, n bigint")
    direct = spark.createDataFrame([("c", "b")], "a string, b string")
    assert rows_of(ops.exclude_pairs(cand, direct)) == [("d", "a", 1)]
    repeated = cand.unionAll(cand).withColumn("part", F.lit(0))
    assert rows_of(ops.exclude_pairs(repeated, direct.withColumn("part", F.lit(0)), by="part")) == [("d", "a", 2)]


def plain_circles(edges):
    """Remove links with fewer than two common friends one at a time, then walk the rest."""
    near = defaultdict(set)
    for a, b in edges:
        near[a].add(b)
        near[b].add(a)
    changed = True
    while changed:
        changed = False
        for a in list(near):
            for b in list(near[a]):
                if len(near[a] & near[b]) < 2:
                    near[a].discard(b)
                    near[b].discard(a)
                    changed = True
    result, seen = [], set()
    for start in sorted((p for p in near if near[p]), key=str.encode):
        if start not in seen:
            circle, queue = {start}, [start]
            while queue:
                new = near[queue.pop()] - circle
                circle |= new
                queue += new
            seen |= circle
            result += [(p, start, len(circle), len(near[p])) for p in circle]
    return sorted(result)


def test_close_circles_equal_plain_peeling(spark, tables):
    rng = random.Random(3)
    # Four people who all know each other, twice, joined by a bridge; a chain that falls apart round by round.
    edges = [(a + b, a + c) for a in "xy" for b, c in ("12", "13", "14", "23", "24", "34")] + [("x1", "y1"), ("x2", "y1")]
    edges += [(f"z{i}", f"z{i + k}") for i in range(9) for k in (1, 2)]
    edges += [(f"r{rng.randrange(25)}", f"r{rng.randrange(25)}") for _ in range(110)]
    edges = [(a, b) for a, b in edges if a != b]
    lists = write_tables(spark, friend_lines=file_rows("f", [f"{a} {b}" for a, b in edges] + ["x1 x1 x2", "lone", ""]))
    got = rows_of(friends.close_friend_circles(spark, lists))
    assert got == plain_circles(edges) and len({row[1] for row in got}) >= 3
    links = duck_rows(friends._ADJ_CTE + "SELECT a, b FROM e", tables)
    assert rows_of(friends.close_friend_circles(spark, tables)) == plain_circles(links)

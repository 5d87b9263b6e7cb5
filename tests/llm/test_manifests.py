"""Merkle manifests against a plain version that builds every tree in one piece."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from linecraft.llm.manifests import prove_rows, row_digest

SCHEMA = "doc_id long, group string, leaf string, claimed string"


def H(*digests):
    return sha256("".join(digests).encode()).hexdigest()


def climb(nodes):
    """The root of a list of nodes and each node's siblings, with None where a node has none."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            path.append((i ^ 1 < i, nodes[i ^ 1]) if i ^ 1 < len(nodes) else None)
        nodes, at = [H(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)], [i // 2 for i in at]
    return nodes[0], paths


def plain(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2])):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {name: climb([row[2] for row in groups[name]]) for name in names}
    root, tops = climb([trees[name][0] for name in names])
    result = []
    for name, top in zip(names, tops):
        subroot, paths = trees[name]
        for (doc_id, _, leaf, claimed), path in zip(groups[name], paths):
            folded = claimed
            for step in path + top:
                folded = H(folded) if step is None else H(step[1], folded) if step[0] else H(folded, step[1])
            proof = H(*[step[1] for step in path + top if step])
            result.append((doc_id, leaf, subroot, root, proof, folded, folded == root))
    return sorted(result, key=str)


@pytest.mark.parametrize("height", [1, 2, 12])
@pytest.mark.parametrize("sizes", [[1], [2], [5, 1, 8], [33, 3, 0, 1, 2, 16]])
def test_equals_plain_trees(spark, height, sizes):
    if height == 1 and max(sizes) > 8:
        sizes = [9, 3]
    rng = random.Random(len(sizes))
    rows = []
    for name, size in zip([None, "", "en", "zh", "é", "EN"], sizes):
        for _ in range(size):
            doc_id = rng.choice([None, *range(30)])
            leaf = H(str(rng.randrange(40)))
            rows.append((doc_id, name, leaf, leaf if rng.random() < 0.7 else H("altered")))
    rows.append(rows[0])
    got = prove_rows(spark.createDataFrame(rows, SCHEMA).repartition(3), height)
    rows_of_equal_leaves = {}
    for row in rows:  # which of two rows with equal ids and leaves comes first is open
        rows_of_equal_leaves.setdefault(row[:3], []).append(row)
    if all(len(set(same)) == 1 for same in rows_of_equal_leaves.values()):
        assert sorted(map(tuple, got.collect()), key=str) == plain(rows)
    got_roots = {(r.root, r.subroot) for r in got.collect()}
    assert got_roots == {(r[3], r[2]) for r in plain(rows)}


def test_no_rows(spark):
    assert prove_rows(spark.createDataFrame([], SCHEMA)).collect() == []


def test_digests_tell_values_apart(spark):
    rows = spark.createDataFrame([("a", "b", 1), ("ab", "", 1), ("", "ab", 1), (None, "ab", 1), ("-", "ab", 1), ("é", None, None)],
                                 "x string, y string, n long")
    got = [r[0] for r in rows.select(row_digest("x", "y", F.col("n"))).collect()]
    assert got[0] == H("1:a1:b1:1") and got[5] == H("2:é--") and len(set(got)) == 6

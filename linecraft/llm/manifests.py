"""Merkle manifests: one digest for a dataset, and a proof for every row that it belongs to it.

Every row is a leaf. The leaves of a group, such as a language, form a tree in which every two nodes in a row
have a parent, and the roots of the groups form a tree of their own. A row's proof is the siblings on its way to the
root. Whoever has a row and its proof can compute the root without the other rows.

Leaves are numbered and cut into superblocks of neighbouring ones. On the way up, each superblock is reduced to one
node, level by level, until every tree has its root. On the way down, each superblock is cogrouped with the proof of its
own node, the outer part that its leaves share. One task then finishes the inner part, joins both and folds the proofs.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linecraft.session import stored

#: Levels of a superblock, which has two to this power leaves.
HEIGHT = 12


def row_digest(*columns: Column | str) -> Column:
    """The SHA-256 of a row's values, each with its length in bytes, so that no two rows look alike."""
    parts = []
    for column in columns:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _parent(*digests: str) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def _tiers(digests: list[str], size: int, height: int) -> list[list[str]]:
    """A superblock's nodes from its leaves up, as far as it is the tree's or ``height`` levels."""
    tiers = [digests]
    for _ in range(min(height, (size - 1).bit_length())):
        below = tiers[-1]
        tiers.append([_parent(*below[i : i + 2]) for i in range(0, len(below), 2)])
    return tiers


def _siblings(tiers: list[list[str]], leaf: int) -> list[str]:
    """For each level a sibling behind ``<`` if it is on the left or ``>`` if not; empty where there is none."""
    path = []
    for tier in tiers[:-1]:
        other = leaf ^ 1
        path.append(("<" if other < leaf else ">") + tier[other] if other < len(tier) else "")
        leaf >>= 1
    return path


def fold(leaf: str, path: list[str]) -> str:
    """The root that a leaf and its proof lead to."""
    for sibling in path:
        if sibling.startswith("<"):
            leaf = _parent(sibling[1:], leaf)
        else:
            leaf = _parent(leaf, sibling[1:])
    return leaf


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``place``, counted from 0 in each ``tree``, and ``size``, the number of the tree's rows.

    ``order`` decides within a tree. A tree of any size is spread over many tasks.
    """
    keys = ["tree", *order]
    ranged = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    # An id holds its partition above bit 33 and the place in it below. Writing fixes both.
    fixed = stored(ranged.withColumn("id", F.monotonically_increasing_id()), "manifest-leaves")
    part = F.shiftright("id", 33)
    parts = fixed.groupBy("tree", part.alias("part")).agg(F.count("*").alias("rows"), F.min("id").alias("first"))
    before = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = parts.select(
        "tree", "part", (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("rows").over(Window.partitionBy("tree")).alias("size"))
    return fixed.withColumn("part", part).join(placed, ["tree", "part"]).withColumn(
        "place", F.col("id") + F.col("shift")).drop("id", "part", "shift")


def _block(height: int) -> Column:
    return F.shiftright("place", height).alias("block")


def _reduced(nodes: DataFrame, height: int) -> list[DataFrame]:
    """The nodes, the roots of their superblocks, the roots of theirs and so on, until each tree has one."""

    def reduce(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("place")
        size, place = int(group["size"].iloc[0]), int(group["place"].iloc[0])
        root = _tiers(group["digest"].tolist(), size, height)[-1][0]
        return pd.DataFrame(
            {"tree": group["tree"].iloc[:1], "place": place >> height, "size": -(-size >> height), "digest": root})

    tiers = [nodes]
    while (tiers[-1].agg(F.max("size")).first()[0] or 1) > 1:
        below = tiers[-1].select("tree", "place", "size", "digest")
        above = below.groupBy("tree", _block(height)).applyInPandas(reduce, "tree string, place long, size long, digest string")
        tiers.append(stored(above, "manifest-nodes"))
    return tiers


def _proofs(tiers: list[DataFrame], outer: DataFrame, height: int) -> DataFrame:
    """``(tree, place, subroot, path)`` of the lowest tier's nodes, from those of the highest."""

    def join(nodes: pd.DataFrame, outside: pd.DataFrame) -> pd.DataFrame:
        nodes = nodes.sort_values("place", ignore_index=True)
        tiers = _tiers(nodes["digest"].tolist(), int(nodes["size"].iloc[0]), height)
        path, subroot = list(outside["path"].iloc[0]), outside["subroot"].iloc[0]
        return pd.DataFrame({
            "tree": nodes["tree"], "place": nodes["place"], "subroot": subroot,
            "path": [_siblings(tiers, i) + path for i in range(len(nodes))]})

    for nodes in reversed(tiers[:-1]):
        below = nodes.select("tree", "place", "size", "digest").groupBy("tree", _block(height))
        outer = below.cogroup(outer.groupBy("tree", F.col("place").alias("block"))).applyInPandas(
            join, "tree string, place long, subroot string, path array<string>")
    return outer


def prove_rows(rows: DataFrame, height: int = HEIGHT) -> DataFrame:
    """Every row of ``(doc_id, group, leaf, claimed)`` with its proof, and whether the proof holds for ``claimed``.

    ``leaf`` is the digest of the row in the dataset and ``claimed`` that of the row as someone has it now. The result
    has ``doc_id``, ``leaf``, ``subroot`` of its group, ``root`` of the dataset, ``proof_sha256`` of all siblings in
    order, ``folded_root``, to which ``claimed`` leads, and ``verified``, which tells if that is the root.

    Leaves are in the order of ``doc_id``, and of their digest where ids are equal; nulls come first. A missing group
    is a group of its own and the first one. Repeated rows are leaves of their own. No rows give no rows.
    """
    # A string for every group, in the same order, since a missing group could not be matched.
    tree = F.coalesce(F.concat(F.lit("="), "group"), F.lit(""))
    leaves = _numbered(rows.select("doc_id", tree.alias("tree"), F.col("leaf").alias("digest"), "claimed"), ["doc_id", "digest"])
    tiers = _reduced(leaves, height)
    groups = tiers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    tops = _reduced(_numbered(groups, ["name"]), height)
    top = tops[-1].first()
    root = top["digest"] if top else ""

    above = tops[-1].select("tree", "place", F.lit("").alias("subroot"), F.array().cast("array<string>").alias("path"))
    named = tops[0].select("tree", "place", "name", "digest")
    outer = _proofs(tops, above, height).join(named, ["tree", "place"]).select(
        F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("digest").alias("subroot"), "path")
    # The lowest tier is folded where its proofs are made, so that no proof is moved.
    outer = _proofs(tiers[1:], outer, height) if len(tiers) > 1 else outer

    def finish(nodes: pd.DataFrame, outside: pd.DataFrame) -> pd.DataFrame:
        nodes = nodes.sort_values("place", ignore_index=True)
        tiers = _tiers(nodes["digest"].tolist(), int(nodes["size"].iloc[0]), height)
        shared = list(outside["path"].iloc[0])
        proofs, roots = [], []
        for i, claimed in enumerate(nodes["claimed"]):
            path = _siblings(tiers, i) + shared
            proofs.append(_parent(*[sibling[1:] for sibling in path]))
            roots.append(fold(claimed, path))
        return pd.DataFrame({
            "doc_id": nodes["doc_id"], "leaf": nodes["digest"], "subroot": outside["subroot"].iloc[0], "root": root,
            "proof_sha256": proofs, "folded_root": roots, "verified": [found == root for found in roots]})

    kind = rows.schema["doc_id"].dataType.simpleString()
    # A tree of one leaf has no tier above; its leaf is its own superblock.
    return leaves.groupBy("tree", _block(height)).cogroup(outer.groupBy("tree", F.col("place").alias("block"))).applyInPandas(
        finish, f"doc_id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")

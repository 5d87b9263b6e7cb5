"""Near duplicates by signatures against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from linecraft.llm import near_duplicates
from linecraft.llm import signatures as sig
from linecraft.llm.signatures import signature_duplicates

SCHEMA = "doc_id long, text string, kept string"


def shingles(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\x0b", " ").split()
    size = min(5, len(words))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if size else set()


def plain(texts, percent=85):
    sets = [shingles(text) for text in texts]
    root = list(range(len(texts)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((top(i), top(j)))
                root[high] = low
    return [(i, len(s), top(i), top(i) == i) for i, s in enumerate(sets)]


def edited(rng, words, edits):
    copy = list(words)
    for _ in range(edits):
        copy[rng.randrange(len(copy))] = f"new{rng.random()}"
    return " ".join(copy)


@pytest.mark.parametrize("block", [sig.BLOCK, 7])
def test_equals_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(sig, "BLOCK", block)
    rng = random.Random(11)
    texts = [None, "", " \n\t", "Two words", "two WORDS", "two words more", "É x", "é x"]
    # Groups whose members are close to the threshold, so that many pairs are no links.
    for size, count in ((150, 60), (60, 25), (400, 25)):
        base = [f"w{rng.randrange(900)}" for _ in range(size)]
        texts += [edited(rng, base, rng.randrange(size // 35 + 1)) for _ in range(count)]
    # Small sets in which one shingle more or less decides.
    for k in range(12):
        words = [f"s{k}w{i}" for i in range(4 + k)]
        texts += [" ".join(words), " ".join(words + ["end"]), " ".join(words[1:])]
    texts += [edited(rng, ["only"], 1) for _ in range(5)] + texts[20:30] + ["long " * 30_000 + "end"]
    docs = spark.createDataFrame([(i, text, "clash") for i, text in enumerate(texts)], SCHEMA).repartition(3)
    got = sorted(map(tuple, signature_duplicates(docs).collect()))
    assert got == plain(texts)
    assert 10 < sum(kept for *_, kept in got) < len(texts) - 30


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(7, "a b c", ""), (7, "a b c", ""), (3, None, ""), (None, "z", "")], SCHEMA)
    got = sorted(map(tuple, signature_duplicates(docs).collect()), key=str)
    assert got == [(3, 0, 3, True), (7, 1, 7, True), (7, 1, 7, True), (None, 1, None, True)]
    assert signature_duplicates(docs.limit(0)).collect() == []


def test_few_links_are_pruned():
    """Pairs of a known similarity: links stay, and unlike pairs go after the first batch."""
    rng = np.random.default_rng(1)
    bounds = sig.least_agreements(85)

    def pairs(similarity, count=20_000):
        ones = rng.integers(0, 256, (count, sig.PLACES), dtype=np.uint8)
        fresh = rng.integers(0, 256, ones.shape, dtype=np.uint8)
        return ones, np.where(rng.random(ones.shape) < similarity, ones, fresh)
    assert len(sig.undecided(*pairs(0.85), bounds)) >= 19_990
    assert len(sig.undecided(*pairs(0.3), bounds[:1])) < 1000
    assert len(sig.undecided(*pairs(0.5), bounds)) < 20


def test_signatures_estimate_the_similarity():
    rng = np.random.default_rng(2)
    common, one, other = (rng.integers(0, 1 << 63, n).astype(np.uint64) * np.uint64(2) for n in (600, 200, 200))
    least = sig.signatures([np.concatenate([common, one]), np.concatenate([common, other])] + [common[:1]])
    assert abs((least[0] == least[1]).mean() - 0.6) < 0.15


@pytest.mark.parametrize("longest", [2, 3, 1 << 16])
def test_equal_lists_become_one(spark, monkeypatch, longest):
    monkeypatch.setattr(near_duplicates, "LIST_ROWS", longest)
    groups = {1: [5, 6], 2: [5, 6], 3: [7], 4: [5, 6, 7], 5: [], 6: [9, 8, 7, 6, 5, 4, 3], 7: [5, 6]}
    rows = [(token, group) for token, own in groups.items() for group in own + own[:1]]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    try:
        found = near_duplicates.shared_rows(spark.createDataFrame(rows, "token long, group long")).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    lists = {}
    for token, group in found:
        lists.setdefault(token, []).append(group)
    assert len(found) == len(set(found))
    whole = sorted(map(sorted, lists.values()))
    if longest > 7:
        assert whole == [[3, 4, 5, 6, 7, 8, 9], [5, 6], [5, 6, 7]]
    else:  # long lists keep their tokens, and all their rows
        assert {tuple(own) for own in whole} == {(3, 4, 5, 6, 7, 8, 9), (5, 6), (5, 6, 7)}

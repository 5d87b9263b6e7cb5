"""Fingerprints, benchmark leaks, pieces and token totals against plain versions of the same rules."""

from __future__ import annotations

import os
import re

import pytest

from linecraft.llm.fingerprints import fingerprint
from linecraft.llm.leaks import find_leaks
from linecraft.llm.pieces import decode_pieces, encode_pieces, read_model
from linecraft.llm.rollups import RollupStore, read_ranks
from linecraft.session import scratch_folder

SCHEMA = "doc_id long, text string"
LONG = " ".join(f"word{i}" for i in range(30_000))
ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "a"), (5, LONG), (6, "Ünï 日本 𝒳 ▁ <0x0A>\x00 x"), (6, "same"), (6, "same")]


def test_fingerprints_keep_shared_passages_and_equal_texts(spark):
    shared = "a passage that is long enough to be found in both of the texts here"
    rows = [(1, "Start. " + shared + " end"), (2, "Quite another beginning, " * 3 + shared), (3, "x"), (4, "x"), *ODD]
    found = fingerprint(spark.createDataFrame(rows, SCHEMA), ["text"], ["doc_id", "text"], gram=8, window=16)
    got = {(r.doc_id, r.text): r for r in found.collect()}
    one, two = got[rows[0]], got[rows[1]]
    assert set(one.text_hashes) & set(two.text_hashes)
    assert got[(3, "x")].text_hashes == got[(4, "x")].text_hashes != []
    assert got[(1, None)].text_hashes == got[(2, "")].text_hashes == []
    # Every window of hashes has a kept one.
    places = got[(5, LONG)].text_positions
    assert places[0] < 16 and max(b - a for a, b in zip(places, places[1:], strict=False)) <= 16
    assert found.count() == len(rows)


def test_leaks_match_a_plain_search(spark):
    item = "one two three four five six seven eight nine ten eleven twelve"
    items = [(1, item), (2, "Short item"), (3, None), (4, ""), (None, "ignored words"), (5, item)]
    docs = [
        (10, "x " + item.upper() + " y"),
        (11, "one two three. four five six seven eight nine"),
        (12, "a short, item; and a SHORT item again"),
        (13, item[4:] + " short"),
        (14, "ignored words"),
        *ODD,
    ]
    words = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    def cut(text):
        return words.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    expected = []
    for doc, text in docs:
        own, hit, found = cut(text), set(), set()
        for number, other in items:
            wanted = cut(other)
            size = min(10, len(wanted))
            for i in range(len(wanted) - size + 1 if size and number else 0):
                for at in range(len(own) - size + 1):
                    if own[at : at + size] == wanted[i : i + size]:
                        hit |= set(range(at, at + size))
                        found.add(number)
        expected.append((doc, len(own), sorted(hit), sorted(found)))
    frame = spark.createDataFrame(docs, SCHEMA)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for pass_bytes in (1 << 20, 10):  # one pass, and one for each item
        got = find_leaks(frame, benchmark, ["doc_id"], pass_bytes=pass_bytes).collect()
        assert sorted(map(tuple, got)) == sorted(expected)
    assert find_leaks(frame, benchmark.limit(0), ["doc_id"]).filter("size(items) > 0").count() == 0


def test_pieces_give_every_text_back(spark):
    model = read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = spark.createDataFrame([(*row, "old") for row in ODD], SCHEMA + ", pieces string")
    encoded = encode_pieces(docs, model, docs.columns)
    assert encoded.columns == ["doc_id", "text", "pieces"]
    for row in decode_pieces(encoded, model, ["text", "pieces"]).collect():
        assert row.decoded == (row.text or "")
        assert bool(row.pieces) == bool(row.text)


def test_token_totals_follow_changes_and_repeated_batches(spark):
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    store = RollupStore(spark, scratch_folder(spark, "totals-test"))
    assert store.totals().count() == 0
    kinds = "source string, lang string, text string, sign int"
    first = spark.createDataFrame([("a", "en", "one two", 1), (None, "en", None, 1), ("b", "en", "x", 1)], kinds)
    revised = spark.createDataFrame([("a", "en", "one two", -1), ("a", "en", "one", 1), ("b", "en", "x", -1)], kinds)
    assert store.commit("day-1", first, ranks, "v1") and store.commit("day-2", revised, ranks, "v1")
    assert not store.commit("day-2", revised, ranks, "v1")
    # Another tokenizer counts the same batch for itself.
    assert store.commit("day-1", first, ranks, "v2")
    got = {(r.tokenizer, r.source): (r.documents, r.tokens, r.characters) for r in store.totals().collect()}
    assert got == {("v1", "a"): (1, 1, 3), ("v1", None): (1, 0, 0), ("v2", "a"): (1, 2, 7), ("v2", None): (1, 0, 0), ("v2", "b"): (1, 1, 1)}
    with pytest.raises(ValueError):
        store.commit("../day", first, ranks, "v1")

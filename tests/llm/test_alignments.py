"""Alignment of two tokenizers against a plain version, and perfect hashes."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from linecraft.llm import alignments
from linecraft.llm.perfect_hash import PerfectHash

SCHEMA = "doc_id long, text string, n_a string"


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return [open(os.path.join(folder, name), "rb").read() for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain_alignment(files, rows):
    """The same figures text by text, with whole texts encoded and every link listed."""
    one, other = Tokenizer.from_buffer(files[0]), sentencepiece.SentencePieceProcessor(model_proto=files[1])
    one.encode_special_tokens = True
    letters = alignments.byte_characters()
    found = []
    for _, text in rows:
        if not text:
            found.append(([], 0, 0))
            continue
        a, b = one.encode(" " + text, add_special_tokens=False).ids, other.encode(text)
        a_bytes = [bytes(letters[c] for c in one.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(p[3:5], 16)]) if other.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in zip(b, map(other.id_to_piece, b))]
        if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            found.append(([], 0, 0))
            continue
        ends = [np.cumsum([len(x) for x in side]).tolist() for side in (a_bytes, b_bytes)]
        groups = []
        low = 0
        for high in sorted(set(ends[0]) & set(ends[1])):
            groups.append([[i for i, e in zip(ids, own) if low < e <= high] for ids, own in zip((a, b), ends)])
            low = high
        found.append((groups, len(a), len(b)))
    counts = Counter(pair for groups, _, _ in found for pair in {(x, y) for a, b in groups for x in a for y in b})
    best: dict[int, int] = {}
    for (x, _), n in counts.items():
        best[x] = max(best.get(x, 0), n)
    result = []
    for (doc_id, _), (groups, n_a, n_b) in zip(rows, found):
        links = [(x, y) for a, b in groups for x in a for y in b]
        label = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        result.append((doc_id, n_a, n_b, len(groups), len(links), sum(counts[p] == best[p[0]] for p in links),
                       sum(counts[p] for p in links), hashlib.sha256(label.encode()).hexdigest() if label else ""))
    return sorted(result)


TEXTS = [
    None, "", " ", "a", "one two  three\n\nfour ", " leading", "it's 'quoted' I'll  ", "café au lait, naïve à Paris",
    "日本語の文章です。 漢字 かな", "привет мир", "<|endoftext|> <s> </s> <unk> <0x41>", "a▁b plain", " no break 　wide",
    "x" * 3000 + " end", "ab" * 400, "\t\ttabs\r\nand\x00nul", "emoji 👩‍👩‍👧 🇫🇷!", "9" * 50 + " " * 40 + "z", " line \u0085next é",
]


@pytest.mark.parametrize("segment_pairs", [alignments.SEGMENT_PAIRS, 60])
def test_equals_plain_alignment(spark, files, segment_pairs):
    rng = random.Random(3)
    words = "the of unbelievable tokenization straße Ärger 12345 foo_bar(x) e-mail, …".split()
    texts = TEXTS + [" ".join(rng.choices(words, k=rng.randrange(1, 60))) for _ in range(40)]
    rows = [(i, text) for i, text in enumerate(texts)] + [(3, "a"), (3, "a")]
    docs = spark.createDataFrame([(i, text, "clash") for i, text in rows], SCHEMA).repartition(3)
    got = alignments.align_tokens(docs, *files, segment_pairs=segment_pairs)
    assert sorted(map(tuple, got.collect())) == plain_alignment(files, rows)


def test_equals_plain_alignment_of_documents(spark, files, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    rows = [tuple(row) for row in docs.select("doc_id", "text").collect()]
    assert sorted(map(tuple, alignments.align_tokens(docs, *files).collect())) == plain_alignment(files, rows)


def test_no_documents(spark, files):
    assert alignments.align_tokens(spark.createDataFrame([], SCHEMA), *files).collect() == []


@pytest.mark.parametrize("size", [0, 1, 2, 1000, 50_000])
def test_every_key_gets_a_place_of_its_own(size):
    keys = np.random.default_rng(size).permutation(np.arange(3 * size, dtype=np.int64))[:size] - size
    made = PerfectHash.of(keys)
    assert sorted(made.places(keys).tolist()) == list(range(size))
    assert size < 1000 or len(made.words) * 64 < 6 * size

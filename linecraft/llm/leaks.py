"""Benchmark decontamination: which documents repeat passages of benchmark items.

Every run of ``window`` consecutive words of an item is a search string; an item with fewer words
is one string as a whole. Wu-Manber search looks for all strings at once. A table gives, for the
block of words that ends at a position, how far the search may jump because no string can end
sooner. Where the jump is zero, the strings whose last block falls into the same bucket are
compared word by word. Most words are never hashed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from linecraft.llm.textblocks import (
    ALPHANUMERIC,
    UPPER,
    map_texts,
    text_blocks,
    word_bounds,
    word_hashes,
)
from linecraft.session import stored

WINDOW = 10
#: Bytes of benchmark text that one pass over the documents searches for.
PASS_BYTES = 16 << 20
TABLE_BITS = 18
LANE = 512


class SearchStrings:
    """The strings of one length with their jump table and suffix buckets."""

    def __init__(self, strings: np.ndarray, items: np.ndarray):
        self.length = strings.shape[1]
        self.block = min(2, self.length)
        jumps = np.full(1 << TABLE_BITS, self.length - self.block + 1, dtype=np.int64)
        for end in range(self.block, self.length + 1):
            at = self.bucket(strings[:, end - self.block : end])
            jumps[at] = np.minimum(jumps[at], self.length - end)
        self.jumps = jumps
        buckets = self.bucket(strings[:, self.length - self.block :])
        order = np.argsort(buckets, kind="stable")
        self.strings, self.items, self.buckets = strings[order], items[order], buckets[order]

    @staticmethod
    def bucket(blocks: np.ndarray) -> np.ndarray:
        folded = blocks[:, 0] * np.uint64(3) + blocks[:, -1]
        return (folded >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def search_strings(items: list[tuple[int, str]], window: int = WINDOW) -> list[SearchStrings]:
    """Tables for all strings of the items, one for each string length."""
    found: dict[int, tuple[list, list]] = {}
    column = pa.array([text for _, text in items], type=pa.string())
    for first, end, text, starts in text_blocks(column):
        text = text + UPPER[text]
        begin, stop, rows = word_bounds(text, starts, ALPHANUMERIC)
        words = word_hashes(text, begin, stop)
        for row in range(end - first):
            own = words[rows[row] : rows[row + 1]]
            if len(own):
                runs = np.lib.stride_tricks.sliding_window_view(own, min(window, len(own)))
                strings, ids = found.setdefault(runs.shape[1], ([], []))
                strings.append(runs)
                ids.append(np.full(len(runs), items[first + row][0], dtype=np.int64))
    return [SearchStrings(np.concatenate(s), np.concatenate(i)) for s, i in found.values()]


def find(
    table: SearchStrings, text: np.ndarray, begin: np.ndarray, stop: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Every occurrence in the words ``text[begin:stop]``: its last word and its item.

    The words are searched in lanes that advance together, each by its own jumps.
    """

    def words(at: np.ndarray) -> np.ndarray:
        return word_hashes(text, begin[at.ravel()], stop[at.ravel()]).reshape(at.shape)

    back = np.arange(table.block - 1, -1, -1)
    at = np.arange(table.length - 1, len(begin), LANE)
    lane_end = np.minimum(at + LANE, len(begin))
    ends, buckets = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    while len(at):
        bucket = table.bucket(words(at[:, None] - back))
        jump = table.jumps[bucket]
        ends.append(at[jump == 0])
        buckets.append(bucket[jump == 0])
        at = at + np.maximum(jump, 1)
        at, lane_end = at[at < lane_end], lane_end[at < lane_end]
    end, bucket = np.concatenate(ends), np.concatenate(buckets)
    low = np.searchsorted(table.buckets, bucket, side="left")
    count = np.searchsorted(table.buckets, bucket, side="right") - low
    place = np.repeat(np.arange(len(end)), count)
    string = np.arange(len(place)) - np.repeat(np.cumsum(count) - count, count) + low[place]
    window = words(end[:, None] - np.arange(table.length - 1, -1, -1))
    # Word by word, so that a pair drops out at its first difference.
    for k in range(table.length):
        same = window[place, k] == table.strings[string, k]
        place, string = place[same], string[same]
    return end[place], table.items[string]


def _search_column(column: pa.Array, tables: list[SearchStrings]) -> list[pa.Array]:
    """Number of words, hit word positions and items found, for each text."""
    totals, hit_words, hit_counts, items, item_counts = [], [], [], [], []
    for _, _, text, starts in text_blocks(column):
        text = text + UPPER[text]
        begin, stop, rows = word_bounds(text, starts, ALPHANUMERIC)
        count = np.diff(rows)
        cover = np.zeros(len(begin) + 1, dtype=np.int64)
        pairs = [np.zeros((0, 2), np.int64)]
        for table in tables:
            end, item = find(table, text, begin, stop)
            row = np.searchsorted(rows, end, side="right") - 1
            inside = end - table.length + 1 >= rows[row]  # else it spans two texts
            end, item, row = end[inside], item[inside], row[inside]
            np.add.at(cover, end - table.length + 1, 1)
            np.add.at(cover, end + 1, -1)
            pairs.append(np.unique(np.stack([row, item], axis=1), axis=0))
        hit = np.flatnonzero(np.cumsum(cover[:-1]))
        owner = np.searchsorted(rows, hit, side="right") - 1
        found = np.unique(np.concatenate(pairs), axis=0)
        totals.append(count)
        hit_words.append(hit - rows[owner])
        hit_counts.append(np.bincount(owner, minlength=len(count)))
        items.append(found[:, 1])
        item_counts.append(np.bincount(found[:, 0], minlength=len(count)))

    def lists(values: list[np.ndarray], counts: list[np.ndarray], kind: pa.DataType) -> pa.Array:
        offsets = np.concatenate([[0], np.cumsum(np.concatenate(counts))])
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), pa.array(np.concatenate(values), kind)
        )

    return [
        pa.array(np.concatenate(totals), pa.int64()),
        lists(hit_words, hit_counts, pa.int32()),
        lists(items, item_counts, pa.int64()),
    ]


def _passes(benchmark: DataFrame, pass_bytes: int) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's items in lists of at most ``pass_bytes`` of text, at least one item each."""
    held, size = [], 0
    rows = benchmark.select("item_id", "text").filter("item_id is not null and text is not null")
    for item, text in rows.toLocalIterator():
        if held and size + len(text) > pass_bytes:
            yield held
            held, size = [], 0
        held.append((item, text))
        size += len(text)
    yield held


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    carry: list[str],
    window: int = WINDOW,
    pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """Append ``n_words``, ``hit_words`` and ``items`` to the ``carry`` columns of ``docs``.

    ``hit_words`` holds the positions of the words inside any occurrence of a search string, and
    ``items`` the ids of the items that occur, each once and ascending. Words are runs of ASCII
    letters and digits and of all characters beyond ASCII, with A-Z lowered.

    The benchmark is searched in passes of bounded size. Each pass is written before the next one
    starts, so the driver and the tasks hold the items of a pass or two, however many there are.
    Documents are read once in each pass and never shuffled. Null and empty texts
    have no words and no hits. Benchmark items without an id, a text or words match nothing. An
    empty benchmark gives no hits. Repeated rows are searched one by one.
    """
    found, parts = docs, []
    for k, items in enumerate(_passes(benchmark, pass_bytes)):
        if k:
            found = stored(found, "benchmark-pass")
        # The closure carries one pass's items; tables are built once in each task.
        def compute(column: pa.Array, items=items, held={}) -> list[pa.Array]:
            if "tables" not in held:
                held["tables"] = search_strings(items, window)
            return _search_column(column, held["tables"])

        names = [f"_leak_{what}_{k}" for what in ("words", "hits", "items")]
        kinds = [LongType(), ArrayType(IntegerType()), ArrayType(LongType())]
        carried = [*dict.fromkeys([*carry, "text"]), *parts]
        new = StructType([StructField(n, t) for n, t in zip(names, kinds, strict=True)])
        found = map_texts(found, ["text"], carried, new, compute)
        parts += names

    def joined(what: str):
        return F.array_sort(F.array_distinct(F.flatten(F.array(
            *[name for name in parts if name.startswith(f"_leak_{what}_")]))))

    taken = {"n_words", "hit_words", "items"}
    return found.select(
        *[name for name in carry if name.lower() not in taken],
        F.col("_leak_words_0").alias("n_words"),
        joined("hits").alias("hit_words"),
        joined("items").alias("items"),
    )


def leak_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: words, hit words, items found, and whether any word is hit."""
    ids = F.array_sort(F.transform("items", lambda item: item.cast("string")))
    return find_leaks(docs, benchmark, ["doc_id"]).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )

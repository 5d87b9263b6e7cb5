"""Removal of passages that other documents have already, by hashes of lines and sentences.

Texts are cut into units at line ends and after sentences. Units are compared by a hash of their words and the
signs before and between them. Case, spacing and the signs at the end do not matter. Of equal units the first by document
and place stays, and later ones are removed. A caller can ask for a least number of words, so that short phrases
that recur by themselves are left alone. Offsets refer to the original text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from linecraft.llm.textblocks import (
    ALPHANUMERIC,
    UPPER,
    map_texts,
    mix,
    text_blocks,
    word_bounds,
    word_hashes,
)
from linecraft.session import scratch_folder

#: Units of fewer words don't count towards the least number of words of a passage.
UNIT_WORDS = 4
_STOPS = np.zeros(256, dtype=bool)
_STOPS[[ord(c) for c in ".!?"]] = True
_SPACES = np.zeros(256, dtype=bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True
_SIGNS = ~(ALPHANUMERIC | _SPACES)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def cut_units(column: pa.Array):
    """For each block: first row, rows of the units, their starts, ends, words and hashes.

    Starts and ends are in bytes of the row's text, from the first word or sign to the start of the next unit. A line
    without words belongs to the unit before it. Rows of the units are counted within the block.
    """
    for first, end, text, starts in text_blocks(column):
        lowered = text + UPPER[text]
        words, signs = (word_bounds(lowered, starts, kind)[:2] for kind in (ALPHANUMERIC, _SIGNS))
        if not len(words[0]):
            continue
        begin, stop = (np.concatenate(sides) for sides in zip(words, signs, strict=True))
        order = np.argsort(begin, kind="stable")
        begin, stop, is_word = begin[order], stop[order], order < len(words[0])
        space = np.append(_SPACES[text], True)
        ends = (_STOPS[text] & space[1:]) | (text == 10)
        passed = np.concatenate([[0], np.cumsum(ends)])[begin]
        owner = np.searchsorted(starts, begin, side="right") - 1

        def opened(passed: np.ndarray, owner: np.ndarray) -> np.ndarray:
            return np.flatnonzero(np.append(True, (passed[1:] != passed[:-1]) | (owner[1:] != owner[:-1])))

        # What follows the last word of a unit is left out, and so is a unit without words.
        opens = opened(passed, owner)
        last = np.maximum.reduceat(np.where(is_word, np.arange(len(begin)), -1), opens)
        kept = np.arange(len(begin)) <= np.repeat(last, np.diff(np.append(opens, len(begin))))
        begin, stop, is_word, passed, owner = (a[kept] for a in (begin, stop, is_word, passed, owner))
        opens = opened(passed, owner)
        place = np.arange(len(begin)) - np.repeat(opens, np.diff(np.append(opens, len(begin))))
        parts = word_hashes(lowered, begin, stop)
        hashes = mix(np.add.reduceat(mix(parts + place.astype(np.uint64) * _STEP), opens))
        count = np.add.reduceat(is_word.astype(np.int64), opens)
        row = owner[opens]
        low = begin[opens]
        high = np.append(low[1:], len(text))
        last = np.append(row[1:] != row[:-1], True)
        high[last] = starts[row[last] + 1]
        yield first, row, low - starts[row], high - starts[row], count, hashes


def _numbered(row: np.ndarray) -> np.ndarray:
    """The place of each unit in its row, from 0."""
    new = np.ones(len(row), dtype=bool)
    new[1:] = row[1:] != row[:-1]
    opens = np.flatnonzero(new)
    return np.arange(len(row)) - np.repeat(opens, np.diff(np.append(opens, len(row))))


def _first_seen(column: pa.Array, ids: pa.Array) -> list[pa.Array]:
    """Per text: units that repeat an earlier one of the batch, and the other units with their hashes."""
    parts = [(first + row, _numbered(row), hashes) for first, row, _, _, _, hashes in cut_units(column)]
    if not parts:
        none = pa.array([[]] * len(column), pa.list_(pa.int64()))
        return [none.cast(pa.list_(pa.int32())), none.cast(pa.list_(pa.int32())), none]
    row, unit, hashes = map(np.concatenate, zip(*parts, strict=True))
    doc = ids.to_numpy(zero_copy_only=False)[row]
    order = np.lexsort((unit, doc, hashes))
    ordered = hashes[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = ordered[1:] != ordered[:-1]
    opens = np.flatnonzero(new)
    first = np.repeat(order[opens], np.diff(np.append(opens, len(order))))
    # A repeated row has the same document and place, and so does not count as a repeat.
    again = np.zeros(len(row), dtype=bool)
    again[order] = (doc[order] != doc[first]) | (unit[order] != unit[first])

    def lists(keep: np.ndarray, values: np.ndarray) -> pa.Array:
        offsets = np.concatenate([[0], np.cumsum(np.bincount(row[keep], minlength=len(column)))])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values[keep]))

    unit = unit.astype(np.int32)
    return [lists(again, unit), lists(~again, unit), lists(~again, hashes.view(np.int64))]


def _cut(column: pa.Array, repeats: pa.Array, least_words: int) -> list[pa.Array]:
    """Each text without its repeated passages, and their spans in code points."""
    texts, spans = [t or "" for t in column.to_pylist()], [[] for _ in range(len(column))]
    known = repeats.to_pylist()
    wanted = np.array([i for i, units in enumerate(known) if units], dtype=np.int64)
    for first, row, low, high, words, _ in cut_units(column.take(pa.array(wanted))) if len(wanted) else ():
        bounds = np.searchsorted(row, np.arange(row[-1] + 2))
        for r in range(row[-1] + 1):
            at = int(wanted[first + r])
            flags = np.zeros(bounds[r + 1] - bounds[r] + 2, dtype=bool)
            flags[np.array(known[at]) + 1] = True
            turns = np.flatnonzero(flags[1:] != flags[:-1])
            raw, kept, done, removed = texts[at].encode(), [], 0, 0
            for start, stop in zip(turns[::2] + bounds[r], turns[1::2] + bounds[r], strict=True):
                size = words[start:stop]
                if size[size >= UNIT_WORDS].sum() < least_words:
                    continue
                gap, gone = raw[done : low[start]].decode(), raw[low[start] : high[stop - 1]].decode()
                begin = removed + sum(map(len, kept)) + len(gap)
                spans[at].append({"start": begin, "end": begin + len(gone)})
                kept.append(gap)
                removed += len(gone)
                done = high[stop - 1]
            texts[at] = "".join(kept) + raw[done:].decode()
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    return [pa.array(texts, pa.string()), pa.array(spans, kind)]


def remove_repeats(docs: DataFrame, carry: list[str], least_words: int = 0) -> DataFrame:
    """``carry`` columns with ``text``, shortened, and ``removed``, the spans taken out of it.

    ``docs`` has whole-number ids in ``doc_id``; the lowest id keeps a passage. Spans are in code points of
    the original text. Null and empty texts become empty. Copies of a row stay alike: a passage that only
    they share is kept in all of them. With ``least_words`` 0 every repeated line and sentence goes, however
    short.
    """
    spark = docs.sparkSession
    new = StructType(
        [
            StructField("again", ArrayType(IntegerType())),
            StructField("units", ArrayType(IntegerType())),
            StructField("hashes", ArrayType(LongType())),
        ]
    )
    stored = scratch_folder(spark, "text-units")
    map_texts(docs, ["text", "doc_id"], ["doc_id"], new, _first_seen).write.parquet(stored)
    rows = spark.read.parquet(stored)
    # One row at most for each batch and hash comes here, so no hash has a large group.
    units = rows.select("doc_id", F.explode(F.arrays_zip("units", "hashes")).alias("u")).select("doc_id", "u.*")
    order = Window.partitionBy("hashes").orderBy("doc_id", "units")
    later = units.withColumn("rank", F.rank().over(order)).filter("rank > 1").select("doc_id", F.col("units").alias("unit"))
    local = rows.select("doc_id", F.explode("again").alias("unit"))
    repeats = later.unionByName(local).groupBy("doc_id").agg(F.collect_set("unit").alias("_repeats"))
    kinds = StructType(
        [
            StructField("text", StringType()),
            StructField(
                "removed",
                ArrayType(StructType([StructField("start", IntegerType()), StructField("end", IntegerType())])),
            ),
        ]
    )
    marked = docs.join(repeats, "doc_id", "left")
    return map_texts(
        marked, ["text", "_repeats"], carry, kinds, lambda text, found: _cut(text, found, least_words)
    )


def repeat_report(docs: DataFrame) -> DataFrame:
    """Each document's text without any line or sentence that came before, and what was taken out."""
    found = remove_repeats(docs.select("doc_id", "text"), ["doc_id"])
    return found.select("doc_id", "text", "removed", F.size("removed").alias("n_removed"))

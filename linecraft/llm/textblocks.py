"""Texts of an Arrow batch as NumPy arrays: blocks of rows, words and word hashes.

Operators that look at every character work on blocks of whole rows. A block holds the texts'
UTF-8 bytes end to end, so one NumPy pass covers thousands of documents, and its size bounds the
memory of a task. A text longer than a block gets a block of its own. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

BLOCK_BYTES = 1 << 20
UPPER = np.zeros(256, dtype=np.uint8)
UPPER[ord("A") : ord("Z") + 1] = 32
#: ASCII letters and digits, and every byte of a character beyond ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
for _first, _last in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    ALPHANUMERIC[_first : _last + 1] = True
_MIX = np.uint64(0xFF51AFD7ED558CCD)
_MIX_2 = np.uint64(0xC4CEB9FE1A85EC53)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def text_blocks(
    column: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, end row, bytes, starts)``; ``starts`` has one entry more than rows."""
    filled = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(filled.buffers()[1], dtype=np.int64)
    offsets = offsets[filled.offset : filled.offset + len(filled) + 1]
    data = filled.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(filled):
        end = int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(filled))
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def mix(hashes: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits depend on all input bits."""
    hashes = (hashes ^ (hashes >> np.uint64(33))) * _MIX
    hashes = (hashes ^ (hashes >> np.uint64(29))) * _MIX_2
    return hashes ^ (hashes >> np.uint64(32))


def row_sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over each row's span ``starts[i]:starts[i + 1]``; empty spans give 0."""
    sums = np.concatenate([[0], np.cumsum(values)])
    return sums[starts[1:]] - sums[starts[:-1]]


def word_bounds(
    text: np.ndarray, starts: np.ndarray, in_word: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of maximal runs of word bytes, and where each row's words begin.

    ``in_word`` has 256 flags. A run never crosses a row's end.
    """
    inside = np.zeros(len(text) + 1, dtype=bool)
    inside[:-1] = in_word[text]
    before = np.zeros(len(text) + 1, dtype=bool)
    before[1:] = inside[:-1]
    before[starts] = False
    begin = np.flatnonzero(inside & ~before)
    after = inside.copy()
    after[starts] = False
    end = np.flatnonzero(inside[:-1] & ~after[1:]) + 1
    return begin, end, np.searchsorted(begin, starts)


def word_hashes(text: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte runs ``text[begin:end]``, equal for equal runs anywhere.

    Eight bytes at a time are read as one number and folded into the hash, so the passes over
    the words are as many as the longest word has groups of eight bytes.
    """
    padded = np.zeros(len(text) + 8, dtype=np.uint8)
    padded[: len(text)] = text
    eights = np.lib.stride_tricks.sliding_window_view(padded, 8)
    length = end - begin
    hashes = length.astype(np.uint64) * _BASE
    live = np.arange(len(begin))
    at = 0
    while len(live):
        left = np.minimum(length[live] - at, 8)
        group = eights[begin[live] + at].view(np.uint64).ravel()
        group = group & (np.uint64(0xFFFFFFFFFFFFFFFF) >> ((8 - left) * 8).astype(np.uint64))
        hashes[live] = mix(hashes[live] ^ group) + _BASE
        at += 8
        live = live[length[live] > at]
    return hashes


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every run of ``n`` consecutive words; entry ``i`` starts at word ``i``."""
    count = max(len(words) - n + 1, 0)
    grams = np.full(count, np.uint64(n), dtype=np.uint64)
    for k in range(n):
        grams = (grams ^ words[k : k + count]) * _BASE
        grams ^= grams >> np.uint64(31)
    return mix(grams)


def map_texts(
    df: DataFrame,
    texts: list[str],
    carry: list[str],
    new: StructType,
    compute: Callable[..., list[pa.Array]],
) -> DataFrame:
    """Run ``compute`` on the ``texts`` columns of every Arrow batch and append what it returns.

    The result has the ``carry`` columns, then the ``new`` ones. A carried column whose name is
    also among the new ones (in any letter case) is left out, so the new values win.
    """
    taken = {name.lower() for name in new.names}
    kept = [name for name in carry if name.lower() not in taken]
    # Positions instead of names: a text column may also be carried.
    source = df.select(
        *[F.col(f"`{name}`").alias(f"k{i}") for i, name in enumerate(kept)],
        *[F.col(f"`{name}`").alias(f"t{i}") for i, name in enumerate(texts) if name not in kept],
    )
    at = [f"k{kept.index(name)}" if name in kept else f"t{i}" for i, name in enumerate(texts)]
    names = kept + new.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                made = compute(*[batch.column(name) for name in at])
                yield pa.RecordBatch.from_arrays(batch.columns[: len(kept)] + made, names)

    fields = [StructField(name, df.schema[name].dataType) for name in kept]
    return source.mapInArrow(run, StructType(fields + new.fields))

"""Document fingerprints by winnowing.

Every run of ``gram`` code points is hashed. From each window of ``window`` consecutive hashes the
least one is kept, the rightmost of equals. Two texts that share a passage of at least
``gram + window - 1`` code points therefore share a kept hash, wherever the passage stands, and no
match is shorter than ``gram``. Positions are kept beside the hashes to locate a match.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from linecraft.llm.textblocks import map_texts, mix

GRAM = 16
WINDOW = 48
BLOCK_CHARS = 1 << 19
_LOW = np.uint64(0xFFFFFFFF)
_BASE = np.uint64(0x100000001B3)


def winnow(texts: list[str], gram: int, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Kept hashes and their positions, text after text, and how many each text has.

    A text shorter than ``gram`` is filled up to one gram; an empty text keeps nothing.
    """
    sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    filled = "".join([t if len(t) >= gram or not t else t.ljust(gram, "\0") for t in texts])
    chars = np.frombuffer(filled.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    if not len(chars):
        return np.zeros(0, np.uint32), np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
    lengths = np.where(sizes > 0, np.maximum(sizes, gram), 0)
    starts = np.cumsum(lengths) - lengths
    grams = len(chars) - gram + 1
    hashes = np.zeros(grams, dtype=np.uint64)
    for k in range(gram):
        hashes *= _BASE
        hashes += chars[k : k + grams]
    # One number orders by hash first and, among equals, puts the rightmost gram first.
    ranks = (mix(hashes) & ~_LOW) | (_LOW - np.arange(grams, dtype=np.uint64))
    least, span = ranks, 1
    while span < window:
        step = min(span, window - span)
        least = np.minimum(least[: max(len(least) - step, 0)], least[step:])
        span += step
    counts = np.where(sizes > 0, lengths - gram + 1, 0)
    long = counts >= window
    opened = np.zeros(len(chars) + 1, dtype=np.int8)
    np.add.at(opened, starts[long], 1)
    np.add.at(opened, (starts + counts - window + 1)[long], -1)
    kept = least[np.cumsum(opened[: len(least)]).astype(bool)]
    short = np.flatnonzero((counts > 0) & ~long)
    if len(short):
        bounds = np.stack([starts[short], starts[short] + counts[short]], axis=1).ravel()
        padded = np.append(ranks, np.uint64(0xFFFFFFFFFFFFFFFF))
        kept = np.concatenate([kept, np.minimum.reduceat(padded, bounds)[::2]])
    at = (_LOW - (kept & _LOW)).astype(np.int64)
    at, first = np.unique(at, return_index=True)
    owner = np.searchsorted(starts + lengths, at, side="right")
    values = (kept[first] >> np.uint64(32)).astype(np.uint32)
    return values, (at - starts[owner]).astype(np.int32), np.bincount(owner, minlength=len(texts))


def _winnow_column(column: pa.Array, gram: int, window: int) -> list[pa.Array]:
    texts = [t or "" for t in column.to_pylist()]
    parts, first, chars = [], 0, 0
    for i, text in enumerate(texts):
        chars += len(text)
        if chars >= BLOCK_CHARS or i == len(texts) - 1:
            parts.append(winnow(texts[first : i + 1], gram, window))
            first, chars = i + 1, 0
    hashes, positions, counts = map(np.concatenate, zip(*parts, strict=True))
    offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]), type=pa.int32())
    return [
        pa.ListArray.from_arrays(offsets, pa.array(hashes, type=pa.int64())),
        pa.ListArray.from_arrays(offsets, pa.array(positions, type=pa.int32())),
    ]


def fingerprint(
    df: DataFrame, texts: list[str], carry: list[str], gram: int = GRAM, window: int = WINDOW
) -> DataFrame:
    """Append ``<text>_hashes`` and ``<text>_positions`` for each text column in ``texts``.

    One row per input row, repeated rows included, with the ``carry`` columns. Equal texts have
    equal fingerprints. Null and empty texts have empty arrays. A carried column that is named
    like a new one is replaced.
    """

    def compute(*columns: pa.Array) -> list[pa.Array]:
        return [array for column in columns for array in _winnow_column(column, gram, window)]

    new = []
    for name in texts:
        new.append(StructField(f"{name}_hashes", ArrayType(LongType())))
        new.append(StructField(f"{name}_positions", ArrayType(IntegerType())))
    return map_texts(df, texts, carry, StructType(new), compute)


def fingerprint_text(hashes: Column) -> Column:
    """A fingerprint as one string: eight hexadecimal digits for each kept hash, in text order."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.lower(F.hex(h)), 8, "0")), "")


def likeness(one: Column, other: Column) -> Column:
    """Share of distinct hashes that two fingerprints have in common, 0 to 1; 1 if both are empty."""
    union = F.size(F.array_union(one, other))
    return F.when(union == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(one, other)) / union)


def edit_likeness(edited: DataFrame) -> DataFrame:
    """Compare each text's fingerprint with those of its edited text and of the following text.

    ``edited`` has ``doc_id``, ``text``, ``edited`` and ``following``. The result has the code
    points of the text, the digest of the edited text, both fingerprints as strings and the two
    likenesses. It shows how a fingerprint holds up when part of a text changes.
    """
    sized = edited.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        "text",
        "edited",
        "following",
    )
    carried = ["doc_id", "n_chars", "edited_sha256"]
    marked = fingerprint(sized, ["text", "edited", "following"], carried)
    return marked.select(
        *carried,
        fingerprint_text(F.col("text_hashes")).alias("fingerprint"),
        fingerprint_text(F.col("edited_hashes")).alias("edited_fingerprint"),
        likeness(F.col("text_hashes"), F.col("edited_hashes")).alias("near_edited"),
        likeness(F.col("text_hashes"), F.col("following_hashes")).alias("near_next"),
    )

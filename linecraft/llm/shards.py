"""Shards along a Hilbert curve, so that filters on any of several columns can skip files.

Each dimension is cut into ranges of about equal counts. The Hilbert index of a row's ranges puts rows
that are close in all dimensions close together. Rows are sorted by it and cut into runs of equal
length, so each shard covers a small range of every dimension.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linecraft.session import cut_lineage

BITS = 5
SHARDS = 24


def curve_steps(dimensions: int) -> list[int]:
    """Steps of the curve: for each state and each corner of a cube, the next state and the rank.

    A state is the corner where the curve enters a cube and the axis along which it leaves. The entry
    for ``state`` and ``corner`` is at ``state * 2**dimensions + corner`` and holds
    ``next state * 2**dimensions + rank``.
    """
    n, corners = dimensions, 1 << dimensions

    def turn(value: int, by: int) -> int:
        by %= n
        return ((value << by) | (value >> (n - by))) & (corners - 1)

    def ones(value: int) -> int:
        return ((value ^ (value + 1)).bit_length() - 1) % n

    steps = []
    for state in range(n * corners):
        axis, entry = divmod(state, corners)
        for corner in range(corners):
            gray = turn(corner ^ entry, -(axis + 1))
            rank = 0
            while gray:
                rank ^= gray
                gray >>= 1
            last = (rank - 1) // 2 * 2
            enter = entry ^ turn(last ^ (last >> 1) if rank else 0, axis + 1)
            leave = 0 if not rank else ones(rank - 1) if rank % 2 == 0 else ones(rank)
            steps.append((((axis + leave + 1) % n) * corners + enter) * corners + rank)
    return steps


def hilbert_index(coordinates: list[Column], bits: int = BITS) -> Column:
    """Position on the Hilbert curve of a point with ``bits`` bits in each coordinate."""
    n = len(coordinates)
    corners = 1 << n
    steps = F.array(*[F.lit(step) for step in curve_steps(n)])

    def forward(at: Column, corner: Column) -> Column:
        step = F.get(steps, at["state"] * corners + corner)
        return F.struct(
            (at["index"] * corners + step % corners).alias("index"),
            F.shiftright(step, n).alias("state"),
        )

    # For each level from the coarsest: the corner of the cube that holds the point.
    cube = [
        sum(
            (F.shiftright(c, bit).bitwiseAND(F.lit(1)) * (1 << axis) for axis, c in enumerate(coordinates)),
            F.lit(0),
        ).cast("int")
        for bit in reversed(range(bits))
    ]
    start = F.struct(F.lit(0).cast("long").alias("index"), F.lit(0).alias("state"))
    return F.aggregate(F.array(*cube), start, forward, lambda at: at["index"])


def _with_ordinal(df: DataFrame, name: str) -> DataFrame:
    """``df`` with numbers in the order of the column ``name`` in its place; strings count as a whole."""
    if df.schema[name].dataType.simpleString() != "string":
        return df.withColumn(name, F.col(name).cast("double"))
    values = df.select(name).filter(F.col(name).isNotNull()).distinct()
    ordered = values.repartitionByRange(name).sortWithinPartitions(name)
    numbered = cut_lineage(ordered.withColumn("ordinal", F.monotonically_increasing_id().cast("double")))
    return df.join(numbered, name, "left").drop(name).withColumnRenamed("ordinal", name)


def shard_rows(
    docs: DataFrame, dimensions: list[str], shards: int = SHARDS, bits: int = BITS
) -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot)`` for every row of ``docs``.

    Row counts of the shards differ by one at most, and ``slot`` numbers a shard's rows from 0 along
    the curve. ``size`` is the text's bytes plus 8 for the id. Nulls in a dimension sort first; null
    texts have no bytes. Repeated rows have places of their own. Every dimension value can be shared by
    any number of rows, because the order goes on by ``doc_id``.
    """
    text = F.coalesce("text", F.lit(""))
    names = [f"dimension{i}" for i in range(len(dimensions))]
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        *[F.col(dimension).alias(name) for dimension, name in zip(dimensions, names, strict=True)],
    )
    for name in names:
        rows = _with_ordinal(rows, name)
    values = [F.col(name) for name in names]
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    cuts = rows.agg(*[F.percentile_approx(v, shares, 10_000) for v in values]).first()

    def level(value: Column, bounds: list[float] | None) -> Column:
        bounds = F.array(*[F.lit(b) for b in sorted(set(bounds or [0.0]))])
        return F.size(F.filter(bounds, lambda bound: bound <= F.coalesce(value, F.lit(float("-inf")))))

    curve = hilbert_index([level(v, c) for v, c in zip(values, cuts, strict=True)], bits)
    narrow = cut_lineage(rows.select("doc_id", "size", "text_crc32", curve.alias("curve")))
    # Places are fixed once: an id holds its partition above bit 33 and the place in it below.
    placed = cut_lineage(
        narrow.repartitionByRange("curve", "doc_id", "text_crc32")
        .sortWithinPartitions("curve", "doc_id", "text_crc32")
        .withColumn("place", F.monotonically_increasing_id())
    )
    part = F.shiftright("place", 33)
    parts = placed.groupBy(part.alias("part")).agg(F.count("*").alias("rows"))
    total = placed.count()
    # One row for each partition of the sort.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = parts.select("part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first"))
    rank = F.col("first") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    return (
        placed.withColumn("part", part)
        .join(F.broadcast(firsts), "part")
        .withColumn("rank", rank)
        .withColumn("shard", F.expr(f"cast(rank * {shards} div {max(total, 1)} as int)"))
        .withColumn("slot", F.expr(f"rank - (shard * {total}L + {shards - 1}) div {shards}"))
        .select("doc_id", "size", "text_crc32", "curve", "shard", "slot")
    )


def write_shards(docs: DataFrame, placed: DataFrame, path: str) -> None:
    """Write the rows of ``docs`` as one folder for each shard, in the order of the curve."""
    keyed = docs.join(placed.select("doc_id", "shard", "slot"), "doc_id")
    keyed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").drop("slot").write.partitionBy(
        "shard"
    ).parquet(path)


def shard_report(docs: DataFrame) -> DataFrame:
    """Every document's place in shards that follow language, source and length."""
    return shard_rows(docs, ["lang", "source", "n_chars"]).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )

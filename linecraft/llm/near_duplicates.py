"""Near-duplicate documents: all pairs whose word shingles are alike enough, as connected groups.

The join is exact. Two sets can only reach the Jaccard threshold if their prefixes, the rarest part of
each set, share a shingle. Documents with the same prefix and size form one group, and only groups
are joined on shingles. Groups that meet are expanded to their member sets, and pairs of members
are verified on the whole sets. Two rounds keep large groups of copies from giving all their pairs:

1. Each set is verified against its neighbours in every list of sets that share a shingle. This
   joins most members of a large group of copies.
2. Pairs that are still in different components are compared by a sketch whose distance is never
   above the true one. Only pairs that the sketch cannot rule out are verified.

The rounds find every component, but not every link within one. Where the number of links is asked for, all
pairs of sets within a component are compared, in blocks that give counts instead of pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    LongType,
    StructField,
    StructType,
)

from linecraft.llm.textblocks import UPPER, gram_hashes, map_texts, mix, text_blocks, word_bounds, word_hashes
from linecraft.session import stored

SHINGLE = 5
#: Least Jaccard similarity of a link, in percent, so that the comparison is in whole numbers.
PERCENT = 80
#: Counters of the frequency table, as a power of two. The table is all that goes to every task.
TABLE_BITS = 20
SLICE_BITS = 14
#: Bits of the flags that tell which sets have a partner, as a power of two.
FLAG_BITS = 22
SKETCH_BITS = 1024
#: Sets of more shingles than SKETCH_BITS also have a sketch of this size.
WIDE_BITS = 16384
#: Groups of one list that a task holds to compare it with other lists.
LIST_ROWS = 1 << 16
#: Sets of one list that a task pairs at a time.
LIST_BLOCK = 4096
#: Sets and shingles of one component that are compared at a time.
COUNT_SETS = 2048
COUNT_SHINGLES = 1 << 20
#: Shingles that are counted in one matrix product.
COUNT_WIDTH = 2048
WORD_BYTES = np.ones(256, dtype=bool)
WORD_BYTES[[9, 10, 11, 12, 13, 32]] = False


def shingle_sets(column: pa.Array, shingle: int = SHINGLE) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its distinct shingles.

    A text with fewer words than a shingle has all of them as its only one; without words, none.
    """
    for first, end, text, starts in text_blocks(column):
        text = text + UPPER[text]
        begin, stop, rows = word_bounds(text, starts, WORD_BYTES)
        words = word_hashes(text, begin, stop)
        grams = gram_hashes(words, shingle)
        for row in range(end - first):
            low, high = rows[row], rows[row + 1]
            if high - low >= shingle:
                yield np.unique(grams[low : high - shingle + 1])
            else:
                yield gram_hashes(words[low:high], high - low) if high > low else grams[:0]


def _counter(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def frequency_ranks(docs: DataFrame) -> np.ndarray:
    """How frequent the shingles of each counter are over all documents, as one byte a counter.

    The ranks order shingles from rare to frequent. Any order gives the same links; this one keeps
    passages that many documents share out of the prefixes.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << TABLE_BITS, dtype=np.uint32)
        for batch in batches:
            for tokens in shingle_sets(batch.column(0)):
                table[_counter(tokens)] += 1
        parts = table.reshape(-1, 1 << SLICE_BITS)
        used = np.flatnonzero(parts.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int32()), pa.array([parts[i].tobytes() for i in used], pa.binary())],
            ["slice", "counts"],
        )

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                total = sums.setdefault(part, np.zeros(1 << SLICE_BITS, dtype=np.float64))
                total += np.frombuffer(counts, dtype=np.uint32)
        ranks = [np.floor(4 * np.log2(t + 1)).astype(np.uint8).tobytes() for t in sums.values()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int32()), pa.array(ranks, pa.binary())], ["slice", "counts"]
        )

    kinds = "slice int, counts binary"
    parts = docs.select("text").mapInArrow(count, kinds)
    ranks = np.zeros((1 << (TABLE_BITS - SLICE_BITS), 1 << SLICE_BITS), dtype=np.uint8)
    for part, values in parts.repartition("slice").mapInArrow(add, kinds).collect():
        ranks[part] = np.frombuffer(values, dtype=np.uint8)
    return ranks.ravel()


def set_digest(values: np.ndarray, n: int) -> int:
    made = hashlib.blake2b(values.tobytes(), digest_size=8, salt=str(n).encode()[:16]).digest()
    return int.from_bytes(made, "little", signed=True)


def parity_sketch(tokens: np.ndarray, bits: int) -> np.ndarray:
    """Which counters of the sketch have an odd number of the set's shingles.

    A shingle that only one of two sets has changes one bit, so the sketches never differ in more bits
    than the sets do in shingles.
    """
    counts = np.bincount((tokens % np.uint64(bits)).astype(np.int64), minlength=bits)
    return np.packbits(counts & 1 == 1).view(np.int64)


def _prefixes(docs: DataFrame, ranks: np.ndarray, percent: int, shingle: int) -> DataFrame:
    """``(doc_id, n, member, group, prefix, sketch, wide)`` of every row.

    ``member`` is the digest of the set, and ``group`` that of its prefix and size. A batch gives the
    sketch of a set and the prefix of a group once.
    """

    def compute(column: pa.Array) -> list[pa.Array]:
        sizes, members, groups, prefixes, sketches, wides, seen = [], [], [], [], [], [], {}
        for tokens in shingle_sets(column, shingle):
            n = len(tokens)
            member, prefix, sketch, wide = set_digest(tokens, n) if n else None, None, None, None
            if n and member not in seen:
                least = -(-percent * n // 100)
                order = np.lexsort((tokens, ranks[_counter(tokens)]))[: n - least + 1]
                prefix, sketch = np.sort(tokens[order]).view(np.int64), parity_sketch(tokens, SKETCH_BITS)
                wide = parity_sketch(tokens, WIDE_BITS) if n > SKETCH_BITS else None
                seen[member] = set_digest(prefix, n)
                if (seen[member], n) in seen:
                    prefix = None
                seen[seen[member], n] = True
            sizes.append(n)
            members.append(member)
            groups.append(seen.get(member))
            prefixes.append(prefix)
            sketches.append(sketch)
            wides.append(wide)
        return [
            pa.array(sizes, pa.int64()),
            pa.array(members, pa.int64()),
            pa.array(groups, pa.int64()),
            pa.array(prefixes, pa.list_(pa.int64())),
            pa.array(sketches, pa.list_(pa.int64())),
            pa.array(wides, pa.list_(pa.int64())),
        ]

    new = [StructField(name, LongType()) for name in ("n", "member", "group")]
    new += [StructField(name, ArrayType(LongType())) for name in ("prefix", "sketch", "wide")]
    return map_texts(docs, ["text"], ["doc_id"], StructType(new), compute)


def shared_rows(postings: DataFrame) -> DataFrame:
    """``(token, group)``: for each token that two groups or more have, a list of these groups.

    Sets that are alike share many tokens, and so give the same list many times. A list is therefore named by a
    digest of its groups in place of its token, and equal lists become one. Rows arrive sorted, so a list is complete
    once the next token begins. A list that is longer than LIST_ROWS keeps its token and is passed on in parts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token, group = np.zeros(0, np.int64), np.zeros(0, np.int64)
        passed_on = None  # the token of a long list

        def lists(token: np.ndarray, group: np.ndarray) -> pa.RecordBatch:
            starts = np.flatnonzero(np.append(True, token[1:] != token[:-1])[: len(token)])
            sizes = np.diff(np.append(starts, len(token)))
            sums = np.add.reduceat(mix(group.view(np.uint64)), starts) if len(starts) else np.zeros(0, np.uint64)
            names = mix(sums + sizes.astype(np.uint64)).view(np.int64)
            long = token[starts] == passed_on if passed_on is not None else np.zeros(len(starts), dtype=bool)
            names[long] = token[starts][long]
            keep = np.repeat((sizes > 1) | long, sizes)
            rows = [pa.array(np.repeat(names, sizes)[keep]), pa.array(group[keep])]
            return pa.RecordBatch.from_arrays(rows, ["token", "group"])

        for batch in batches:
            if batch.num_rows:
                token = np.concatenate([token, batch.column(0).to_numpy(zero_copy_only=False)])
                group = np.concatenate([group, batch.column(1).to_numpy(zero_copy_only=False)])
                new = np.append(True, (token[1:] != token[:-1]) | (group[1:] != group[:-1]))
                token, group = token[new], group[new]
                last = int(np.searchsorted(token, token[-1]))
                yield lists(token[:last], group[:last])
                token, group = token[last:], group[last:]
                if len(token) > LIST_ROWS:
                    passed_on = token[0]
                    yield lists(token, group)
                    token, group = token[:0], group[:0]
        yield lists(token, group)

    ordered = postings.repartition("token").sortWithinPartitions("token", "group")
    # Equal rows meet by group, as a join with the groups' members needs them.
    return ordered.mapInArrow(run, "token long, group long").repartition("group").distinct()


def packed_flags(places: DataFrame) -> bytes:
    """``1 << FLAG_BITS`` bits, of which those at the values of the only column of ``places`` are set.

    Tasks set the bits and merge them by slices, so that no more than the slices reach the driver.
    """

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flags = np.zeros(1 << FLAG_BITS, dtype=bool)
        for batch in batches:
            flags[batch.column(0).to_numpy()] = True
        parts = np.packbits(flags).reshape(-1, (1 << SLICE_BITS) // 8)
        used = np.flatnonzero(parts.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int32()), pa.array([parts[i].tobytes() for i in used], pa.binary())], ["slice", "bits"]
        )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, bits in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                merged[part] = merged.get(part, np.uint8(0)) | np.frombuffer(bits, dtype=np.uint8)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(merged), pa.int32()), pa.array([m.tobytes() for m in merged.values()], pa.binary())],
            ["slice", "bits"],
        )

    kinds = "slice int, bits binary"
    packed = np.zeros((1 << (FLAG_BITS - SLICE_BITS), (1 << SLICE_BITS) // 8), dtype=np.uint8)
    for part, bits in places.mapInArrow(mark, kinds).repartition("slice").mapInArrow(merge, kinds).collect():
        packed[part] = np.frombuffer(bits, dtype=np.uint8)
    return packed.tobytes()


def _sets(docs: DataFrame, wanted: DataFrame, shingle: int) -> DataFrame:
    """``(member, tokens)``: the shingles of the documents whose ids ``wanted`` has.

    A fixed number of flags, set by the hash of the ids, picks the texts to cut into shingles again, so no
    text is shuffled. A text that is picked by chance is a set that nothing asks for, or a copy of one that is
    asked for. A task gives each set once.
    """
    flag = F.pmod(F.xxhash64("doc_id"), F.lit(1 << FLAG_BITS)).cast("int")
    packed = packed_flags(wanted.select(flag))

    def picked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chosen = np.unpackbits(np.frombuffer(packed, dtype=np.uint8)).astype(bool)
        seen = set()
        for batch in batches:
            texts = batch.column(0).filter(pa.array(chosen[batch.column(1).to_numpy()]))
            members, tokens = [], []
            for own in shingle_sets(texts, shingle):
                member = set_digest(own, len(own))
                if member not in seen:
                    seen.add(member)
                    members.append(member)
                    tokens.append(own.tobytes())
            yield pa.RecordBatch.from_arrays(
                [pa.array(members, pa.int64()), pa.array(tokens, pa.binary())], ["member", "tokens"]
            )

    return docs.select("text", flag.alias("flag")).mapInArrow(picked, "member long, tokens binary")


def _verified(
    pairs: DataFrame, members: DataFrame, docs: DataFrame, percent: int, shingle: int
) -> DataFrame:
    """The pairs ``(low, high)`` of members whose sets reach the threshold.

    Pairs that their sketches rule out go first, so that few sets have to travel.
    """
    own = members.select("member", "n", "sketch", "wide")
    sides = pairs.distinct()
    for side in ("low", "high"):
        renamed = own.toDF(side, f"{side}_n", f"{side}_sketch", f"{side}_wide")
        sides = sides.join(renamed, side)

    def differing(sketch: str) -> Column:
        bits = F.zip_with(f"low_{sketch}", f"high_{sketch}", lambda a, b: F.bit_count(a.bitwiseXOR(b)))
        return F.coalesce(F.aggregate(bits, F.lit(0), lambda total, one: total + one), F.lit(0))

    apart = F.greatest(differing("sketch"), differing("wide"))
    # At the threshold the sets differ in (100 - percent) / (100 + percent) of both sizes.
    near = apart * (100 + percent) <= (F.col("low_n") + F.col("high_n")) * (100 - percent)
    return confirmed_pairs(sides.filter(near).select("low", "high"), members, docs, percent, shingle)


def confirmed_pairs(pairs: DataFrame, members: DataFrame, docs: DataFrame, percent: int, shingle: int) -> DataFrame:
    """The pairs ``(low, high)`` of members whose whole sets reach the threshold.

    ``members`` has ``member`` and the ``doc_id`` of a document with that set.
    """
    pairs = stored(pairs, "near-duplicate-pairs")
    asked = pairs.select(F.explode(F.array("low", "high")).alias("member")).distinct()
    sets = _sets(docs, members.join(asked, "member").select("doc_id"), shingle)
    around = pairs.unionByName(pairs.select("low", F.col("low").alias("high")).distinct())
    rows = around.withColumnRenamed("high", "member").join(sets, "member")
    first = (F.col("low") != F.col("member")).cast("int")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low, own = None, np.zeros(0, np.uint64)
        for batch in batches:
            links = []
            for centre, member, tokens in zip(*(batch.column(i) for i in range(3)), strict=True):
                centre, member = centre.as_py(), member.as_py()
                values = np.frombuffer(tokens.as_buffer(), dtype=np.uint64)
                if centre == member:  # sorted before the sets that it is compared with
                    low, own = centre, values.copy()
                elif centre == low:
                    at = np.minimum(np.searchsorted(own, values), len(own) - 1)
                    both = int((own[at] == values).sum())
                    if 100 * both >= percent * (len(own) + len(values) - both):
                        links.append((low, member))
            lows, highs = zip(*links, strict=True) if links else ((), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(lows, pa.int64()), pa.array(highs, pa.int64())], ["low", "high"]
            )

    ordered = rows.select("low", "member", "tokens", first.alias("first")).repartition("low")
    return ordered.sortWithinPartitions("low", "first").mapInArrow(run, "low long, high long")


def components(links: DataFrame) -> DataFrame:
    """``(member, root)``: the least member reachable from each member of the links ``(low, high)``.

    Every round points the neighbours of a member to the least of them, first the larger ones and then
    the rest. The links become stars in a number of rounds that grows with the logarithm of the longest
    path.
    """
    links = stored(links.filter("low != high").select("low", "high").distinct(), "component-links")
    while True:
        both = links.unionByName(links.select(F.col("high").alias("low"), F.col("low").alias("high")))
        least = both.groupBy("low").agg(F.least(F.col("low"), F.min("high")).alias("root"))
        larger = both.filter("high > low").join(least, "low").select(F.col("root").alias("low"), "high").distinct()
        root = larger.groupBy("high").agg(F.min("low").alias("root"))
        smaller = larger.join(root, "high").select(F.col("root").alias("to"), "low", "high")
        pointed = smaller.select(
            F.explode(F.array(F.struct(F.col("to").alias("low"), "high"), F.struct(F.col("to").alias("low"), F.col("low").alias("high")))).alias("link")
        ).select("link.*")
        after = stored(pointed.filter("low != high").distinct(), "component-links")
        # Stars: every member has one root, and no root is a member of another star.
        loose = after.groupBy("high").count().filter("count > 1").limit(1).count()
        chained = 0 if loose else after.join(after.select(F.col("low").alias("high")).distinct(), "high", "left_semi").limit(1).count()
        links = after
        if not loose and not chained:
            break
    own = links.select(F.col("low").alias("member"), F.col("low").alias("root")).distinct()
    return links.select(F.col("high").alias("member"), F.col("low").alias("root")).unionByName(own)


def alike_sizes(one: Column, other: Column, percent: int) -> Column:
    return F.least(one, other) * 100 >= F.greatest(one, other) * percent


def pair_of(one: Column, other: Column) -> list[Column]:
    return [F.least(one, other).alias("low"), F.greatest(one, other).alias("high")]


def _apart(lists: DataFrame, roots: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Pairs of a list's sets in different components that the sketches cannot rule out.

    Sets are left out if all sets of a like size in their list are in their own component. A long list is
    cut into blocks, and each pair of blocks is a task's work of its own.
    """
    # Sizes that are alike have the same level or neighbouring ones; the margin covers rounding.
    step = max(math.log(100 / percent), 0.01) * (1 + 1e-9)
    rooted = (
        lists.join(roots, "member", "left")
        .withColumn("root", F.coalesce("root", "member"))
        .withColumn("level", F.floor(F.log("n") / step).cast("int"))
    )
    levels = rooted.groupBy("token", "level").agg(
        F.min("root").alias("a"), F.max("root").alias("b"), F.count("*").alias("rows")
    )

    def mixes(one: Column, other: Column) -> Column:
        return (F.abs(one.level - other.level) <= 1) & ((other.a != one.a) | (other.b != one.a))

    # A list has few levels, however many sets it holds.
    mixed = (
        levels.groupBy("token")
        .agg(F.collect_list(F.struct("level", "a", "b", "rows")).alias("all"))
        .select("token", F.filter("all", lambda one: F.exists("all", lambda other: mixes(one, other))).alias("kept"))
        .filter(F.size("kept") > 0)
        .withColumn("rows", F.aggregate("kept", F.lit(0).cast("long"), lambda total, one: total + one.rows))
        .select("token", F.ceil(F.col("rows") / LIST_BLOCK).cast("int").alias("blocks"), F.explode("kept.level").alias("level"))
    )
    block = F.pmod(F.xxhash64("member"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    rows = (
        rooted.join(mixed, ["token", "level"])
        .select("token", "member", "n", "root", block.alias("block"), other.alias("other"))
        .select("token", "member", "n", "root", "block", *pair_of(F.col("block"), F.col("other")))
        .join(members.select("member", "sketch"), "member")
    )

    def pairs(members, sizes, roots, blocks, sketches) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(sizes, kind="stable")
        members, sizes, roots, blocks = (a[order] for a in (members, sizes, roots, blocks))
        sketches = sketches[order]
        ends = np.searchsorted(sizes, sizes * 100 // percent, side="right")
        single = blocks.min() == blocks.max()
        ones, others = [], []
        for i, end in enumerate(ends.tolist()):
            near = np.arange(i + 1, end)
            near = near[roots[near] != roots[i]]
            if not single:
                near = near[blocks[near] != blocks[i]]
            if len(near):
                apart = np.bitwise_count(sketches[near] ^ sketches[i]).sum(axis=1)
                total = sizes[near] + sizes[i]
                near = near[apart * (100 + percent) <= total * (100 - percent)]
                ones.append(np.full(len(near), members[i]))
                others.append(members[near])
        empty = [np.zeros(0, np.int64)]
        return np.concatenate(ones or empty), np.concatenate(others or empty)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            keys = np.stack([held.column(i).to_numpy() for i in range(3)])
            cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
            yield found(held, np.concatenate([[0], cuts]).tolist())
            held = held.slice(int(cuts[-1]) if len(cuts) else 0)
        if held is not None:
            yield found(held, [0, held.num_rows])

    def found(table: pa.Table, cuts: list[int]) -> pa.RecordBatch:
        ones, others = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        values = [table.column(i).to_numpy() for i in range(3, 7)]
        sketches = table.column(7).combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
        for start, end in zip(cuts, cuts[1:], strict=False):
            one, other = pairs(*[v[start:end] for v in values], sketches[start:end])
            ones.append(one)
            others.append(other)
        one, other = np.concatenate(ones), np.concatenate(others)
        both = np.unique(np.stack([np.minimum(one, other), np.maximum(one, other)]), axis=1)
        return pa.RecordBatch.from_arrays([pa.array(both[0]), pa.array(both[1])], ["low", "high"])

    ordered = rows.select("token", "low", "high", "member", "n", "root", "block", "sketch").repartition("token", "low", "high")
    return ordered.sortWithinPartitions("token", "low", "high").mapInArrow(run, "low long, high long").distinct()


def _alike_rows(group: pa.Table, percent: int) -> pa.RecordBatch:
    """``(member, links)``: for each set of two blocks, the rows of the sets in the other that are alike.

    ``group`` has the columns low, high, block, member, copies and tokens. Where both blocks are the same, its
    sets are compared with each other.
    """
    members, first = np.unique(group.column("member").to_numpy(), return_index=True)
    group = group.take(pa.array(first))
    copies, block = group.column("copies").to_numpy(), group.column("block").to_numpy()
    sets = [np.frombuffer(t.as_buffer(), dtype=np.uint64) for t in group.column("tokens")]
    sizes = np.array([len(own) for own in sets])
    tokens, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(tokens, kind="stable")
    tokens, owner = tokens[order], owner[order]
    _, column, count = np.unique(tokens, return_inverse=True, return_counts=True)
    # A shingle that only one set has is in no intersection.
    several = count > 1
    owner, column = owner[several[column]], (np.cumsum(several) - 1)[column[several[column]]]
    low, high = group.column("low")[0].as_py(), group.column("high")[0].as_py()
    ones, others = np.flatnonzero(block == low), np.flatnonzero(block == high)
    both = np.zeros((len(ones), len(others)), dtype=np.int64)
    for start in range(0, int(several.sum()), COUNT_WIDTH):
        begin, end = np.searchsorted(column, [start, start + COUNT_WIDTH])
        has = np.zeros((len(sets), COUNT_WIDTH), dtype=np.float32)
        has[owner[begin:end], column[begin:end] - start] = 1
        both += (has[ones] @ has[others].T).astype(np.int64)
    alike = 100 * both >= percent * (sizes[ones][:, None] + sizes[others] - both)
    links = np.zeros(len(sets), dtype=np.int64)
    if low == high:
        np.fill_diagonal(alike, False)
    else:
        links[others] = copies[ones] @ alike
    links[ones] = alike @ copies[others]
    return pa.RecordBatch.from_arrays([pa.array(members), pa.array(links)], ["member", "links"])


def _link_counts(
    docs: DataFrame, members: DataFrame, links: DataFrame, roots: DataFrame, percent: int, shingle: int
) -> DataFrame:
    """``(member, n_links)``: how many other rows each row of a set is linked to.

    All links are within components. If the verified ``links`` join all sets of a component with each other,
    they give the counts. All pairs of the other components' sets are compared. A large component is cut into
    blocks, and each pair of blocks is a task's work of its own.
    """
    known = links.distinct().join(roots.withColumnRenamed("member", "low"), "low").groupBy("root").agg(F.count("*").alias("known"))
    rooted = members.select("member", "n", "doc_id", "copies").join(roots, "member")
    blocks = F.greatest(F.count("*") / COUNT_SETS, F.sum("n") / COUNT_SHINGLES)
    groups = rooted.groupBy("root").agg(
        F.count("*").alias("sets"), F.sum("copies").alias("rows"), F.ceil(blocks).cast("int").alias("blocks")
    )
    whole = F.col("known") * 2 == F.col("sets") * (F.col("sets") - 1)
    placed = stored(
        rooted.join(groups.join(known, "root").withColumn("whole", whole), "root").select(
            "root", "member", "doc_id", "copies", "rows", "blocks", "whole"
        ),
        "component-sets",
    )
    told = placed.filter("whole").select("member", (F.col("rows") - F.col("copies")).alias("links"))
    asked = placed.filter("not whole")
    block = F.pmod(F.xxhash64("member"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    pairs = (
        asked.join(_sets(docs, asked, shingle), "member")
        .select("root", "member", "copies", "tokens", block.alias("block"), other.alias("other"))
        .select("root", *pair_of(F.col("block"), F.col("other")), "block", "member", "copies", "tokens")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            keys = np.stack([held.column(i).to_numpy() for i in range(3)])
            cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist()]
            for start, end in zip(cuts, cuts[1:], strict=False):
                yield _alike_rows(held.slice(start, end - start), percent)
            held = held.slice(cuts[-1])
        if held is not None:
            yield _alike_rows(held, percent)

    ordered = pairs.repartition("root", "low", "high").sortWithinPartitions("root", "low", "high")
    counted = ordered.mapInArrow(run, "member long, links long").groupBy("member").agg(F.sum("links").alias("links"))
    # Rows with an equal set are linked too.
    number = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    return members.join(told.unionByName(counted), "member", "left").select("member", number.alias("n_links"))


def _joined(docs: DataFrame, percent: int, shingle: int) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """The rows with their sets, the distinct sets, the verified links and each linked set's root."""
    # Written once, since every later step reads from it.
    rows = stored(_prefixes(docs, frequency_ranks(docs), percent, shingle), "shingle-prefixes")
    members = stored(
        rows.filter("n > 0")
        .groupBy("member", "group", "n")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            *[F.first(name, ignorenulls=True).alias(name) for name in ("sketch", "wide")],
        ),
        "shingle-members",
    )
    shared = shared_rows(rows.select(F.explode("prefix").alias("token"), "group"))
    # A group with several members is a list of its own.
    several = members.groupBy("group").agg(F.count("*").alias("rows")).filter("rows > 1")
    listed = shared.unionByName(several.select(F.col("group").alias("token"), "group"))
    lists = stored(
        listed.join(members.select("group", "member", "n"), "group").select("token", "member", "n"),
        "shingle-lists",
    )
    # Neighbours by size, and two more in an order that is different in every list.
    by_size = Window.partitionBy("token").orderBy("n", "member")
    mixed = Window.partitionBy("token").orderBy(F.xxhash64("token", "member"))
    one = F.struct("member", "n")
    others = [F.lag(one).over(by_size), F.lag(one).over(mixed), F.lag(one, 2).over(mixed)]
    near = lists.select("member", "n", F.array(*others).alias("others"))
    near = near.select("member", "n", F.explode("others").alias("other"))
    alike = alike_sizes(F.col("n"), F.col("other.n"), percent) & (F.col("member") != F.col("other.member"))
    pairs = near.filter(alike).select(*pair_of(F.col("member"), F.col("other.member")))
    links = stored(_verified(pairs, members, docs, percent, shingle), "near-duplicate-links")
    rest = _apart(lists, components(links), members, percent)
    links = links.unionByName(stored(_verified(rest, members, docs, percent, shingle), "near-duplicate-links"))
    return rows, members, links, components(links)


def _component_ids(members: DataFrame, roots: DataFrame) -> DataFrame:
    """``(member, component_id)`` of every set."""
    named = members.join(roots, "member", "left").withColumn("root", F.coalesce("root", "member"))
    least = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return named.join(least, "root").select("member", "component_id")


def near_duplicates(docs: DataFrame, percent: int = PERCENT, shingle: int = SHINGLE) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs``.

    ``component_id`` is the least ``doc_id`` that links lead to, the row's own included. Words are what
    white space separates, with A-Z lowered. Documents with equal sets are linked. A null text, an empty
    one and one of white space only have no shingles and no links. Repeated rows keep their number.
    Shingles and sets are compared by 64-bit hashes.
    """
    rows, members, _, roots = _joined(docs, percent, shingle)
    return rows.join(_component_ids(members, roots), "member", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def near_duplicate_links(docs: DataFrame, percent: int = PERCENT, shingle: int = SHINGLE) -> DataFrame:
    """The columns of :func:`near_duplicates` and ``n_links``, the number of other rows that a row is linked to.

    Every pair that reaches the threshold counts, rows with equal sets included.
    """
    rows, members, links, roots = _joined(docs, percent, shingle)
    found = _component_ids(members, roots).join(_link_counts(docs, members, links, roots, percent, shingle), "member")
    return rows.join(found, "member", "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )

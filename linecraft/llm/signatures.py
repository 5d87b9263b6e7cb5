"""Near-duplicate documents by MinHash signatures, with sequential Bayesian verification.

A signature keeps the least hash of a document's word shingles under many hash functions. Two signatures
agree in a place with the probability that is the similarity of the sets. Documents are candidates if their
signatures agree in all places of a band.

Signatures of candidates are compared one batch of places at a time. After each batch, the places that agree so
far give the posterior probability that the similarity reaches the threshold. A pair goes once that is
below the chosen miss probability, mostly after the first batch. Pairs whose sketches differ in more bits than linked
sets can differ in shingles go too, so that large groups of copies just below the threshold don't give all their pairs.
Pairs that stay are verified on the whole sets.

Copies share all their bands, so a bucket can hold any share of the documents. Its pairs are not all
listed: neighbours in a bucket are linked first, which joins most copies to one component. Then only members outside a
bucket's largest component are compared with the others, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from linecraft.llm.near_duplicates import (
    SHINGLE,
    SKETCH_BITS,
    alike_sizes,
    components,
    confirmed_pairs,
    pair_of,
    parity_sketch,
    set_digest,
    shared_rows,
    shingle_sets,
)
from linecraft.llm.textblocks import map_texts, mix
from linecraft.session import stored

#: Least Jaccard similarity of a link, in percent.
PERCENT = 85
#: A pair at the threshold has no common band in 1 of 14 million cases.
BANDS = 28
BAND_PLACES = 5
PLACES = BANDS * BAND_PLACES
#: Bytes of a signature with one byte for each place, and the set's sketch behind them.
WIDTH = PLACES + SKETCH_BITS // 8
#: Places that are compared before a pair's posterior probability is looked at again.
BATCH = 28
#: A pair is dropped once its probability of being a link is below this.
MISS = 1e-6
#: Members of one bucket that a task compares at a time.
BLOCK = 4096
_SHINGLES = 1 << 16


def _functions() -> tuple[np.ndarray, np.ndarray]:
    """A mask and an odd factor for each place; both together permute the 32-bit numbers."""
    seeds = mix(np.arange(1, 2 * PLACES + 1, dtype=np.uint64)).astype(np.uint32)
    return seeds[:PLACES], seeds[PLACES:] | np.uint32(1)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``PLACES`` least hashes for each set; no set may be empty."""
    masks, factors = _functions()
    least = np.empty((len(sets), PLACES), dtype=np.uint32)
    first = 0
    while first < len(sets):
        # As many sets as fit in the cache together.
        last, size = first, 0
        while last < len(sets) and (last == first or size + len(sets[last]) <= _SHINGLES):
            size += len(sets[last])
            last += 1
        values = (np.concatenate(sets[first:last]) >> np.uint64(32)).astype(np.uint32)
        starts = np.cumsum([0, *map(len, sets[first : last - 1])])
        for place in range(PLACES):
            least[first:last, place] = np.minimum.reduceat((values ^ masks[place]) * factors[place], starts)
        first = last
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """The key of each signature's bucket in every band."""
    keys = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(least), 1))
    for place in range(BAND_PLACES):
        keys = mix(keys ^ least[:, place::BAND_PLACES].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return keys.view(np.int64)


def least_agreements(percent: int, miss: float = MISS) -> list[tuple[int, int]]:
    """After each batch, how many places are compared and how many of them must agree for a pair to stay.

    The similarity is taken as equally likely everywhere from 0 to 1 before the first batch. A signature keeps one
    byte of each hash, so places also agree by chance, one in 256.
    """
    similarity = (np.arange(4000) + 0.5) / 4000
    agree = similarity + (1 - similarity) / 256
    bounds = []
    for compared in range(BATCH, PLACES + 1, BATCH):
        agreed = np.arange(compared + 1)[:, None]
        logs = agreed * np.log(agree) + (compared - agreed) * np.log1p(-agree)
        likely = np.exp(logs - logs.max(axis=1, keepdims=True))
        posterior = likely[:, similarity * 100 >= percent].sum(axis=1) / likely.sum(axis=1)
        bounds.append((compared, int(np.argmax(posterior >= miss))))
    return bounds


def undecided(ones: np.ndarray, others: np.ndarray, bounds: list[tuple[int, int]]) -> np.ndarray:
    """Which pairs of signatures stay after all batches; ``ones`` may be a single signature."""
    left, agreed, start = np.arange(len(others)), np.zeros(len(others), dtype=np.int64), 0
    for compared, needed in bounds:
        one = ones[:, start:compared] if len(ones) == 1 else ones[left, start:compared]
        agreed = agreed + (one == others[left, start:compared]).sum(axis=1)
        stays = agreed >= needed
        left, agreed, start = left[stays], agreed[stays], compared
    return left


def possible_links(ones: np.ndarray, others: np.ndarray, sizes: np.ndarray, percent: int, bounds: list[tuple[int, int]]) -> np.ndarray:
    """The pairs that neither signatures nor sketches rule out; ``sizes`` are those of both sets together.

    Sketches never differ in more bits than the sets do in shingles, so they rule out no link.
    """
    left = undecided(ones, others, bounds)
    one = ones[:, PLACES:] if len(ones) == 1 else ones[left, PLACES:]
    apart = np.bitwise_count(one ^ others[left, PLACES:]).sum(axis=1, dtype=np.int64)
    return left[apart * (100 + percent) <= sizes[left] * (100 - percent)]


def _signed(docs: DataFrame, shingle: int) -> DataFrame:
    """``(doc_id, n, member, signature, bands)``; a batch gives the signature and bands of each set once."""

    def compute(column: pa.Array) -> list[pa.Array]:
        sizes, members, new, places = [], [], [], {}
        for tokens in shingle_sets(column, shingle):
            member = set_digest(tokens, len(tokens)) if len(tokens) else None
            if member is not None and member not in places:
                places[member] = len(sizes)
                new.append(tokens)
            sizes.append(len(tokens))
            members.append(member)
        kept, bands = np.full(len(sizes), None), np.full(len(sizes), None)
        least = signatures(new)
        for row, tokens, signature, keys in zip(places.values(), new, least.astype(np.uint8), band_keys(least), strict=True):
            kept[row], bands[row] = signature.tobytes() + parity_sketch(tokens, SKETCH_BITS).tobytes(), keys
        return [pa.array(sizes, pa.int64()), pa.array(members, pa.int64()), pa.array(kept, pa.binary()),
                pa.array(bands, pa.list_(pa.int64()))]

    new = [StructField(name, LongType()) for name in ("n", "member")]
    new += [StructField("signature", BinaryType()), StructField("bands", ArrayType(LongType()))]
    return map_texts(docs, ["text"], ["doc_id"], StructType(new), compute)


def _likely(pairs: DataFrame, members: DataFrame, percent: int, bounds: list[tuple[int, int]]) -> DataFrame:
    """The pairs ``(low, high)`` that signatures and sketches don't rule out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                sides = [np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8).reshape(-1, WIDTH) for i in (2, 3)]
                stays = pa.array(possible_links(*sides, batch.column(4).to_numpy(), percent, bounds))
                yield pa.RecordBatch.from_arrays([batch.column(i).take(stays) for i in (0, 1)], ["low", "high"])

    for side in ("low", "high"):
        pairs = pairs.join(members.select("member", "n", "signature").toDF(side, f"{side}_n", f"{side}_signature"), side)
    sizes = F.col("low_n") + F.col("high_n")
    return pairs.select("low", "high", "low_signature", "high_signature", sizes.alias("n")).mapInArrow(run, "low long, high long")


def _across(buckets: DataFrame, roots: DataFrame, members: DataFrame, percent: int, bounds: list[tuple[int, int]]) -> DataFrame:
    """Pairs of a bucket's members in different components that signatures and sketches don't rule out.

    One side of a pair is always outside the bucket's largest component. Both sides are cut into blocks, and each
    pair of blocks is a piece of work of its own.
    """
    rooted = buckets.join(roots, "member", "left").withColumn("root", F.coalesce("root", "member"))
    shares = rooted.groupBy("key", "root").agg(F.count("*").alias("rows"))
    mixed = shares.groupBy("key").agg(F.max(F.struct("rows", "root")).alias("main"), F.sum("rows").alias("rows")).select(
        "key", F.col("main.root").alias("main"), F.ceil(F.col("rows") / BLOCK).alias("blocks"),
        F.ceil((F.col("rows") - F.col("main.rows")) / BLOCK).alias("outside")).filter("outside > 0")
    rows = rooted.join(mixed, "key")

    def placed(side: int, own: str, other: str) -> DataFrame:
        block, opposite = F.pmod(F.xxhash64("member"), F.col(own)), F.explode(F.sequence(F.lit(0), F.col(other) - 1))
        names = ("a", "b") if side == 0 else ("b", "a")
        return rows.select("key", "member", "n", "root", "main", F.lit(side).alias("side"), block.alias(names[0]), opposite.alias(names[1]))

    both = placed(0, "blocks", "outside").unionByName(placed(1, "outside", "blocks").filter("root != main"))
    ready = both.join(members.select("member", "signature"), "member").select(
        "key", "a", "b", "side", "n", "root", "member", "signature")

    def compared(table: pa.Table) -> np.ndarray:
        side, n, root, member = (table.column(name).to_numpy() for name in ("side", "n", "root", "member"))
        signature = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8).reshape(-1, WIDTH)
        found = [np.zeros((2, 0), dtype=np.int64)]
        inside = np.flatnonzero(side == 0)
        for i in np.flatnonzero(side == 1):
            near = inside[(root[inside] != root[i]) & (np.minimum(n[inside], n[i]) * 100 >= np.maximum(n[inside], n[i]) * percent)]
            near = near[possible_links(signature[i : i + 1], signature[near], n[near] + n[i], percent, bounds)]
            found.append(np.sort(np.stack([np.full(len(near), member[i]), member[near]]), axis=0))
        return np.concatenate(found, axis=1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for last, batch in _marked(batches):
            if batch is not None:
                table = pa.Table.from_batches([batch])
                held = table if held is None else pa.concat_tables([held, table])
            if held is None or not held.num_rows:
                continue
            keys = np.stack([held.column(i).to_numpy() for i in range(3)])
            cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1), *[held.num_rows] * last]
            pairs = [compared(held.slice(start, end - start)) for start, end in zip(cuts, cuts[1:], strict=False)]
            if pairs:
                low, high = np.unique(np.concatenate(pairs, axis=1), axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(low), pa.array(high)], ["low", "high"])
            held = held.slice(cuts[-1])

    ordered = ready.repartition("key", "a", "b").sortWithinPartitions("key", "a", "b")
    return ordered.mapInArrow(run, "low long, high long")


def _marked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, pa.RecordBatch | None]]:
    """The batches, and one more entry that is marked as the last."""
    for batch in batches:
        yield False, batch
    yield True, None


def signature_duplicates(docs: DataFrame, percent: int = PERCENT, shingle: int = SHINGLE) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs``.

    ``component_id`` is the least ``doc_id`` that links lead to, the row's own included, and ``kept`` marks the rows
    with that id. Documents are linked if ``percent`` of their shingles are common ones. Words are what white space
    separates, with A-Z lowered; fewer words than a shingle has are one shingle. Null, empty and blank texts have
    none and are linked with nothing. Repeated rows keep their number.
    """
    bounds = least_agreements(percent)
    rows = stored(_signed(docs, shingle), "signatures")
    members = stored(
        rows.filter("n > 0").groupBy("member", "n").agg(
            F.min("doc_id").alias("doc_id"), F.first("signature", ignorenulls=True).alias("signature")),
        "signature-sets")
    postings = rows.select(F.explode("bands").alias("token"), F.col("member").alias("group"))
    shared = shared_rows(postings).toDF("key", "member")
    buckets = stored(shared.join(members.select("member", "n"), "member"), "signature-buckets")

    # Neighbours by size are much the same in all buckets of a set. Those by chance differ, which joins large groups.
    one = F.struct("member", "n")
    by_size = Window.partitionBy("key").orderBy("n", "member")
    by_chance = Window.partitionBy("key").orderBy(F.xxhash64("key", "member"))
    others = F.array(F.lag(one).over(by_size), F.lag(one).over(by_chance))
    near = buckets.select("member", "n", others.alias("others")).select("member", "n", F.explode("others").alias("other"))
    alike = alike_sizes(F.col("n"), F.col("other.n"), percent)
    first = stored(near.filter(alike).select(*pair_of(F.col("member"), F.col("other.member"))).distinct(), "signature-pairs")
    links = stored(confirmed_pairs(_likely(first, members, percent, bounds), members, docs, percent, shingle), "signature-links")

    rest = _across(buckets, components(links), members, percent, bounds).distinct().join(first, ["low", "high"], "left_anti")
    links = links.unionByName(stored(confirmed_pairs(rest, members, docs, percent, shingle), "signature-links"))
    named = members.join(components(links), "member", "left").withColumn("root", F.coalesce("root", "member"))
    ids = named.join(named.groupBy("root").agg(F.min("doc_id").alias("component_id")), "root").select("member", "component_id")
    found = F.coalesce("component_id", "doc_id")
    return rows.join(ids, "member", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), found.alias("component_id"), found.eqNullSafe(F.col("doc_id")).alias("kept"))

"""Alignment of two tokenizers: which tokens of one stand for which tokens of the other.

Both tokenizers cut the same bytes. Wherever their tokens end together, a group ends, and all pairs of tokens
in a group are linked. The corpus tells how many documents link each pair of ids:

1. A first pass aligns every document and gives the pairs that each block of documents links, with counts.
2. The distinct pairs get a minimal perfect hash, so the counts are dense vectors without keys. Vectors are added
   up in a tree: within tasks, then over tasks.
3. A second pass aligns the documents again and looks the counts up. The pair that a place belongs to is compared
   with the one asked for.

Pairs are spread over segments of bounded size. Only a few segments are sent to the tasks at a time, so any number
of pairs fits.

Texts are cut at single spaces between characters that are no white space. Neither tokenizer has tokens across such
a space, so a word is encoded and aligned once in a block of texts, however often it occurs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linecraft.llm.perfect_hash import PerfectHash
from linecraft.llm.textblocks import mix, row_sums, text_blocks, word_hashes
from linecraft.session import stored

#: Pairs of one hash function, on average.
SEGMENT_PAIRS = 1 << 20
#: Segments that every task holds at a time; a pair takes 16 bytes and its bits.
PASS_SEGMENTS = 4
#: Links that a task holds before it merges them, 8 bytes each.
HELD_LINKS = 1 << 22
#: Tasks that add up one segment before their sums are added.
BRANCHES = 8
#: Groups of more links than this have their repeated ids merged first.
LARGE_GROUP = 4096
#: Words that the piece model encodes as one text.
WORDS_AT_ONCE = 16
MARKER = "▁"
#: How a byte-level tokenizer cuts texts before it merges bytes.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LONG_WORD = 256


def spans(lengths: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The numbers ``first[i]`` to ``first[i] + lengths[i] - 1`` for every ``i``, end to end."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + lengths, lengths)


def byte_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters are their own byte. The other bytes have the characters from U+0100 on.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(0x100 + i): b for i, b in enumerate(others)}


def _word_bounds(text: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of words, and whether a word can stand between others without changing its tokens.

    Words start with a text, and at single spaces inside it. The characters beside the space are ASCII or have two
    bytes, so that they are no white space for sure.
    """
    plain = (text > 0x20) & (text < 0x7F)
    two_bytes = (text >= 0xC3) & (text <= 0xDF)
    before, after = np.zeros(len(text) + 1, dtype=bool), np.zeros(len(text), dtype=bool)
    before[1:] = plain
    before[2:] |= two_bytes[:-1] & (text[1:] >= 0x80)
    after[:-1] = (plain | two_bytes)[1:]
    cut = (text == 0x20) & before[:-1] & after
    cut[starts[:-1][starts[1:] > starts[:-1]]] = True
    begin = np.flatnonzero(cut)
    end = np.append(begin[1:], len(text))[: len(begin)]
    marker = np.frombuffer(MARKER.encode(), np.uint8)
    marked = np.flatnonzero((text[:-2] == marker[0]) & (text[1:-1] == marker[1]) & (text[2:] == marker[2]))
    regular = after[begin] & before[end]
    regular[np.searchsorted(begin, marked, side="right") - 1] = False
    return begin, end, regular


@dataclass
class AlignedWords:
    """The distinct words of a block of texts. What belongs to word ``i`` is at ``first[i]`` to ``first[i + 1]``."""

    #: The word at every place of the block, and where each text's words begin.
    numbers: np.ndarray
    rows: np.ndarray
    #: Per word: tokens of both kinds, groups, links, and 1 if a tokenizer changes its bytes.
    figures: np.ndarray
    #: Linked pairs, and how often each.
    pairs: np.ndarray
    links: np.ndarray
    first_pair: np.ndarray
    #: Both kinds of tokens in the order of the groups; see :meth:`Aligner.labels`.
    labels: np.ndarray
    first_label: np.ndarray


class Aligner:
    """Encodes words with both tokenizers and links their tokens.

    ``one`` is the JSON file of a byte-level tokenizer and ``other`` a piece model, both as bytes. A pair of ids
    is the number ``id of one * size + id of other``.
    """

    def __init__(self, one: bytes, other: bytes):
        characters = byte_characters()
        vocabulary = Tokenizer.from_buffer(one).get_vocab(with_added_tokens=False)
        tokens = {bytes(characters[c] for c in piece): i for piece, i in vocabulary.items() if not piece.startswith("<|")}
        # The ids of a byte-level vocabulary are in the order of its merges.
        self.one = tiktoken.Encoding("one", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=tokens, special_tokens={})
        self.one_lengths = np.zeros(max(tokens.values()) + 1, dtype=np.int64)
        self.one_lengths[list(tokens.values())] = [len(token) for token in tokens]
        self.other = sentencepiece.SentencePieceProcessor(model_proto=other)
        self.size = self.other.get_piece_size()
        pieces = [self.other.id_to_piece(i) for i in range(self.size)]
        self.other_bytes = [
            bytes([int(piece[3:5], 16)]) if self.other.is_byte(i) else piece.replace(MARKER, " ").encode()
            for i, piece in enumerate(pieces)
        ]
        self.other_lengths = np.array([len(token) for token in self.other_bytes])
        # A piece that goes on after a space could be cut by a word's end.
        self.by_words = not any(MARKER in piece.lstrip(MARKER) for piece in pieces)
        # What a token adds to a label: its id and a separator, padded to one width.
        names = [f"{i}{end}" for end in ",|" for i in range(len(self.one_lengths))]
        names += [f"{i}{end}" for end in ",;" for i in range(self.size)]
        self.name_lengths = np.array([len(name) for name in names])
        self.names = np.array(names, dtype="S").view(np.uint8).reshape(len(names), -1)

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, bool]:
        """The ids of joined words, and whether they stand for the same bytes; a text starts with a space."""
        text = b"".join(words)
        # The time of the piece model grows faster than the length of a text.
        parts = [b"".join(words[i : i + WORDS_AT_ONCE]).decode()[1:] for i in range(0, len(words), WORDS_AT_ONCE)]
        others = list(chain.from_iterable(self.other.encode(parts, num_threads=1)))
        same = b"".join([self.other_bytes[i] for i in others]) == text
        return np.array(self.one.encode_ordinary(text.decode()), dtype=np.int64), np.array(others, dtype=np.int64), same

    def align(self, text: np.ndarray, starts: np.ndarray) -> AlignedWords:
        """Align the distinct words of a block of texts, each of which is empty or starts with a space."""
        if self.by_words:
            begin, end, regular = _word_bounds(text, starts)
        else:
            begin = starts[:-1][starts[1:] > starts[:-1]]
            end, regular = np.append(begin[1:], len(text))[: len(begin)], np.zeros(len(begin), dtype=bool)
        hashes, short = np.zeros(len(begin), dtype=np.uint64), end - begin <= _LONG_WORD
        hashes[short] = word_hashes(text, begin[short], end[short])
        for i in np.flatnonzero(~short):
            digest = hashlib.blake2b(text[begin[i] : end[i]].tobytes(), digest_size=8).digest()
            hashes[i] = int.from_bytes(digest, "little")
        _, sample, numbers = np.unique(hashes, return_index=True, return_inverse=True)

        # Regular words come first and are encoded as one text.
        order = np.argsort(~regular[sample], kind="stable")
        numbers, sample = np.argsort(order)[numbers], sample[order]
        data, together = text.tobytes(), int(regular[sample].sum())
        words = [data[i:j] for i, j in zip(begin[sample].tolist(), end[sample].tolist(), strict=True)]
        broken = np.zeros(len(words), dtype=bool)
        ones, others, same = self.encode(words[:together]) if together else (*[np.zeros(0, np.int64)] * 2, True)
        sides = [(ones, others)]
        if not same:
            sides, together = [], 0
        for i in range(together, len(words)):
            one, other, same = self.encode([words[i]])
            broken[i] = not same
            if same:
                sides.append((one, other))
        one, other = (np.concatenate([side[k] for side in sides] or [np.zeros(0, np.int64)]) for k in (0, 1))
        sizes = np.where(broken, 0, (end - begin)[sample])
        return AlignedWords(numbers, np.searchsorted(begin, starts), *self.link(one, other, sizes, broken))

    def link(self, one: np.ndarray, other: np.ndarray, sizes: np.ndarray, broken: np.ndarray) -> tuple[np.ndarray, ...]:
        """The other fields of :class:`AlignedWords`, for words of ``sizes`` bytes whose tokens follow each other."""
        word_ends = np.cumsum(sizes)
        one_ends, other_ends = np.cumsum(self.one_lengths[one]), np.cumsum(self.other_lengths[other])
        at = np.zeros((2, int(sizes.sum()) + 1), dtype=np.int64)
        at[0, one_ends] = at[1, other_ends] = 1
        both = at[0] & at[1]
        # Tokens that end where the others do close their group.
        passed = np.cumsum(both)
        groups = [passed[ends] - both[ends] for ends in (one_ends, other_ends)]
        group_word = np.searchsorted(word_ends, np.flatnonzero(both))
        counts = [np.bincount(own, minlength=len(group_word)) for own in groups]

        def per_word(values: np.ndarray | None = None) -> np.ndarray:
            return np.bincount(group_word, weights=values, minlength=len(sizes)).astype(np.int64)

        figures = np.stack([per_word(counts[0]), per_word(counts[1]), per_word(), per_word(counts[0] * counts[1]), broken], axis=1)

        # A token's label ends its side of the group if the next token is in another group.
        labels = []
        for ids, own, base, size in ((one, groups[0], 0, len(self.one_lengths)), (other, groups[1], 2 * len(self.one_lengths), self.size)):
            last = np.append(own[1:] != own[:-1], True)[: len(own)]
            labels.append(base + ids + last * size)
        order = np.argsort(np.concatenate([2 * groups[0], 2 * groups[1] + 1]), kind="stable")
        labels = np.concatenate(labels)[order]

        # Long runs of one character give large groups of few distinct ids.
        links = [np.ones(len(ids), dtype=np.int64) for ids in (one, other)]
        ids = [one, other]
        if (counts[0] * counts[1] > LARGE_GROUP).any():
            width = max(len(self.one_lengths), self.size)
            for k in (0, 1):
                keys, links[k] = np.unique(groups[k] * width + ids[k], return_counts=True)
                groups[k], ids[k] = keys // width, keys % width
            counts = [np.bincount(own, minlength=len(group_word)) for own in groups]
        partners = counts[1][groups[0]]
        left, right = np.repeat(np.arange(len(ids[0])), partners), spans(partners, (np.cumsum(counts[1]) - counts[1])[groups[0]])
        first_pair = np.concatenate([[0], np.cumsum(per_word(counts[0] * counts[1]))])
        first_label = np.concatenate([[0], np.cumsum(figures[:, 0] + figures[:, 1])])
        return (figures, ids[0][left] * self.size + ids[1][right], links[0][left] * links[1][right], first_pair,
                labels, first_label)

    def labels(self, words: AlignedWords) -> list[memoryview]:
        """For each text its groups as ``a1,a2|b1;a3|b2``."""
        first = words.first_label
        lengths = (first[1:] - first[:-1])[words.numbers]
        tokens = words.labels[spans(lengths, first[words.numbers])]
        made = memoryview(self.names[tokens][np.arange(self.names.shape[1]) < self.name_lengths[tokens][:, None]].tobytes())
        ends = np.concatenate([[0], np.cumsum(self.name_lengths[tokens])])
        cuts = ends[np.concatenate([[0], np.cumsum(lengths)])[words.rows]].tolist()
        return [made[low : max(high - 1, low)] for low, high in zip(cuts, cuts[1:], strict=False)]


def linked_in_texts(words: AlignedWords) -> np.ndarray:
    """The pairs that the texts of a block link, once for each text."""
    texts = np.repeat(np.arange(len(words.rows) - 1), np.diff(words.rows))
    use = ~(row_sums(words.figures[words.numbers, 4], words.rows) > 0)[texts]
    number, first = words.numbers[use], words.first_pair
    lengths = first[number + 1] - first[number]
    keys = (np.repeat(texts[use], lengths) << 40) + words.pairs[spans(lengths, first[number])]
    keys.sort()
    return keys[np.append(keys[1:] != keys[:-1], True)[: len(keys)]] & ((1 << 40) - 1)


def _with_space(docs: DataFrame) -> DataFrame:
    """The text column behind a space; null and empty texts stay without one."""
    return docs.withColumn("spaced", F.when(F.length("text") > 0, F.concat(F.lit(" "), "text")))


def _linked_pairs(docs: DataFrame, one: bytes, other: bytes) -> DataFrame:
    """``(pairs, documents)``: arrays of distinct pairs and the number of documents that link each.

    A row stands for some blocks of one task, so a pair can be in many rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(one, other)
        held: list[np.ndarray] = []

        def merged() -> pa.RecordBatch:
            links = np.sort(np.concatenate(held))
            ends = np.flatnonzero(np.append(links[1:] != links[:-1], True)[: len(links)])
            arrays = [pa.array([links[ends]]), pa.array([np.diff(ends, prepend=-1)])]
            return pa.RecordBatch.from_arrays(arrays, ["pairs", "documents"])

        for batch in batches:
            for _, _, text, starts in text_blocks(batch.column(0)):
                held.append(linked_in_texts(aligner.align(text, starts)))
                if sum(map(len, held)) > HELD_LINKS:
                    yield merged()
                    held = []
        if held:
            yield merged()

    return _with_space(docs).select("spaced").mapInArrow(run, "pairs array<long>, documents array<long>")


def _segment(pairs: np.ndarray, segments: int) -> np.ndarray:
    return (mix(pairs.view(np.uint64)) >> np.uint64(32)).astype(np.int64) % segments


def _functions(linked: DataFrame, segments: int) -> DataFrame:
    """``(segment, words, sizes, pairs)``: the hash function of each segment, and its pairs by place."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = batch.column(0).to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(_segment(pairs, segments)), batch.column(0)], ["segment", "pair"])

    def build(group: pa.Table) -> pa.Table:
        pairs = group.column("pair").to_numpy()
        made = PerfectHash.of(pairs)
        ordered = np.empty_like(pairs)
        ordered[made.places(pairs)] = pairs
        return pa.table({
            "segment": group.column("segment")[:1], "words": [made.words.tobytes()], "sizes": [made.sizes],
            "pairs": [ordered.tobytes()],
        })

    distinct = linked.select(F.explode("pairs").alias("pair")).distinct()
    return distinct.mapInArrow(number, "segment long, pair long").groupBy("segment").applyInArrow(
        build, "segment long, words binary, sizes array<long>, pairs binary")


def _counted(linked: DataFrame, functions: DataFrame, segments: int) -> DataFrame:
    """``functions`` with ``documents``: for each place, how many documents link its pair."""

    def vectors(chosen: dict[int, PerfectHash]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = {s: np.zeros(int(f.before[-1]), dtype=np.int64) for s, f in chosen.items()}
            for batch in batches:
                pairs = batch.column(0).flatten().to_numpy()
                documents = batch.column(1).flatten().to_numpy()
                segment = _segment(pairs, segments)
                for s, total in sums.items():
                    own = segment == s
                    np.add.at(total, chosen[s].places(pairs[own]), documents[own])
            used = [s for s, total in sums.items() if total.any()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(used, pa.int64()), pa.array([sums[s].tobytes() for s in used], pa.binary())],
                ["segment", "documents"])
        return run

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for s, vector in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                counts = np.frombuffer(vector.as_buffer(), dtype=np.int64)
                sums[s] = sums[s] + counts if s in sums else counts
        for s, total in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([s]), pa.array([total.tobytes()], pa.binary())], ["segment", "documents"])

    kinds = "segment long, documents binary"
    made = []
    for first in range(0, segments, PASS_SEGMENTS):
        rows = functions.filter(F.col("segment").between(first, first + PASS_SEGMENTS - 1))
        chosen = {r.segment: PerfectHash(np.frombuffer(r.words, np.uint64), r.sizes)
                  for r in rows.select("segment", "words", "sizes").collect()}
        branch = F.pmod(F.spark_partition_id(), F.lit(BRANCHES))
        sums = linked.mapInArrow(vectors(chosen), kinds).repartition("segment", branch).mapInArrow(add, kinds)
        made.append(sums.repartition("segment").mapInArrow(add, kinds))
    return functions.join(reduce(DataFrame.unionByName, made), "segment")


def _best(counted: DataFrame, ids: int, size: int) -> np.ndarray:
    """For each id of the first tokenizer, the highest count of its pairs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros(ids, dtype=np.int64)
        for batch in batches:
            for pairs, documents in zip(batch.column(0), batch.column(1), strict=True):
                own = np.frombuffer(pairs.as_buffer(), np.int64) // size
                np.maximum.at(best, own, np.frombuffer(documents.as_buffer(), np.int64))
        used = np.flatnonzero(best)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(best[used])], ["id", "best"])

    rows = counted.select("pairs", "documents").mapInArrow(run, "id long, best long").groupBy("id").agg(F.max("best"))
    best = np.zeros(ids, dtype=np.int64)
    for i, count in rows.collect():  # no more rows than the vocabulary has
        best[i] = count
    return best


def _looked_up(docs: DataFrame, one: bytes, other: bytes, table: list, best: np.ndarray, segments: int,
               whole: bool) -> DataFrame:
    """Each document's sums over the links whose pairs are in ``table``, and its other figures if ``whole``."""
    sums = ["n_best", "count_sum"]
    figures = ["n_a", "n_b", "n_groups", "n_links"] if whole else []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(one, other)
        hashes = {s: (PerfectHash(np.frombuffer(words, np.uint64), sizes), np.frombuffer(pairs, np.int64),
                      np.frombuffer(documents, np.int64)) for s, words, sizes, pairs, documents in table}

        def counts(pairs: np.ndarray) -> np.ndarray:
            found = np.zeros(len(pairs), dtype=np.int64)
            segment = _segment(pairs, segments)
            for s, (function, own, documents) in hashes.items():
                asked = np.flatnonzero(segment == s)
                places = function.places(pairs[asked])
                # Words that only texts without tokens have may bring pairs that were never counted.
                found[asked] = np.where(own[places] == pairs[asked], documents[places], 0)
            return found

        for batch in batches:
            columns: list[list[np.ndarray]] = [[] for _ in sums + figures]
            digests: list[str] = []
            for _, _, text, starts in text_blocks(batch.column(1)):
                words = aligner.align(text, starts)
                found = counts(words.pairs)
                highest = (found > 0) & (found == best[words.pairs // aligner.size])
                values = [row_sums(words.links * chosen, words.first_pair) for chosen in (highest, found)]
                values += list(words.figures.T[: len(figures)])
                kept = row_sums(words.figures[words.numbers, 4], words.rows) == 0
                for column, value in zip(columns, values, strict=True):
                    column.append(row_sums(value[words.numbers], words.rows) * kept)
                if whole:
                    digests += [hashlib.sha256(label).hexdigest() if ok and len(label) else ""
                                for ok, label in zip(kept.tolist(), aligner.labels(words), strict=True)]
            if batch.num_rows:
                arrays = [batch.column(0), batch.column(2), *[pa.array(np.concatenate(c)) for c in columns]]
                yield pa.RecordBatch.from_arrays(arrays + [pa.array(digests, pa.string())] * whole, names)

    names = ["doc_id", "text_hash", *sums, *figures, *["groups_sha256"] * whole]
    kinds = [docs.schema["doc_id"].dataType.simpleString(), *["long"] * (1 + len(sums + figures)), *["string"] * whole]
    source = _with_space(docs).select("doc_id", "spaced", F.xxhash64("text").alias("text_hash"))
    return source.mapInArrow(run, ", ".join(f"{name} {kind}" for name, kind in zip(names, kinds, strict=True)))


def align_tokens(docs: DataFrame, one: bytes, other: bytes, segment_pairs: int = SEGMENT_PAIRS) -> DataFrame:
    """One row for every row of ``docs``: how its tokens of two tokenizers correspond.

    ``n_a`` and ``n_b`` count its tokens, ``n_groups`` the groups and ``n_links`` the links. The count of a pair is the
    number of rows that link it. ``n_best`` counts the links whose pair has the highest count of all pairs of its
    first id, ties included, and ``count_sum`` adds up the counts of all links. ``groups_sha256`` is the digest of
    the groups, written as ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts have no tokens, and neither have texts that a tokenizer changes: their figures are 0 and
    their digest is an empty string. Repeated rows count each time. Other columns of ``docs`` are left out.
    """
    linked = stored(_linked_pairs(docs, one, other), "linked-pairs")
    total = linked.select(F.explode("pairs").alias("pair")).distinct().count()
    segments = max(1, -(-total // segment_pairs))
    counted = stored(_counted(linked, stored(_functions(linked, segments), "pair-hashes"), segments), "pair-counts")
    size = sentencepiece.SentencePieceProcessor(model_proto=other).get_piece_size()
    best = _best(counted, Tokenizer.from_buffer(one).get_vocab_size(), size)

    def part(first: int, whole: bool) -> DataFrame:
        rows = counted.filter(F.col("segment").between(first, first + PASS_SEGMENTS - 1))
        table = [tuple(row) for row in rows.select("segment", "words", "sizes", "pairs", "documents").collect()]
        return _looked_up(docs, one, other, table, best, segments, whole)

    result = part(0, True)
    if segments > PASS_SEGMENTS:
        # The sums over the other segments are equal for equal rows, so one row of each is enough.
        rest = [stored(part(first, False).distinct(), "pair-sums") for first in range(PASS_SEGMENTS, segments, PASS_SEGMENTS)]
        more = reduce(DataFrame.unionAll, rest).groupBy("doc_id", "text_hash").agg(
            F.sum("n_best").alias("more_best"), F.sum("count_sum").alias("more_sum")).alias("more")
        same = result.doc_id.eqNullSafe(F.col("more.doc_id")) & (result.text_hash == F.col("more.text_hash"))
        result = result.join(more, same).select(
            result.doc_id, "n_a", "n_b", "n_groups", "n_links", (F.col("n_best") + F.col("more_best")).alias("n_best"),
            (F.col("count_sum") + F.col("more_sum")).alias("count_sum"), "groups_sha256")
    return result.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")

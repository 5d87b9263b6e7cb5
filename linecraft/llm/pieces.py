"""Subword encoding and decoding with a unigram piece model.

A text is cut into the pieces whose log scores add up to most (Viterbi search over a double-array trie
of the pieces, done by the ``sentencepiece`` library inside the tasks). Characters without a piece
fall back to their UTF-8 bytes, and a marker in the pieces stands for a space. Decoding gives back
exactly the encoded text.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from sentencepiece import sentencepiece_model_pb2

from linecraft.llm.textblocks import map_texts

MARKER = "▁"
BLOCK_IDS = 1 << 18
_NORMAL, _USER, _BYTE = 1, 4, 6


def unigram_model(model: bytes) -> bytes:
    """The same pieces as a unigram model that takes texts as they are.

    A unigram model keeps its log scores. A merge-based vocabulary has ranks instead; its pieces get
    the log of the frequency that Zipf's law gives to their rank.
    """
    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    trainer = proto.trainer_spec
    if trainer.model_type != trainer.UNIGRAM:
        ranked = [piece for piece in proto.pieces if piece.type == _NORMAL]
        total = math.log(sum(1 / (rank + 2.7) for rank in range(1, len(ranked) + 1)))
        for rank, piece in enumerate(ranked, start=1):
            piece.score = -math.log(rank + 2.7) - total
        trainer.model_type = trainer.UNIGRAM
    proto.normalizer_spec.add_dummy_prefix = False
    proto.normalizer_spec.remove_extra_whitespaces = False
    return proto.SerializeToString()


def read_model(path: str) -> bytes:
    """The unigram form of the model file at ``path``, read once by the caller."""
    with open(path, "rb") as file:
        return unigram_model(file.read())


class Coder:
    """Encodes and decodes texts with one model."""

    def __init__(self, model: bytes):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        spelled = []
        for piece in proto.pieces:
            if piece.type == _BYTE:
                spelled.append(bytes([int(piece.piece[3:-1], 16)]))
            elif piece.type in (_NORMAL, _USER):
                spelled.append(piece.piece.replace(MARKER, " ").encode())
            else:
                spelled.append(b"")
        self.lengths = np.array([len(s) for s in spelled], dtype=np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.letters = np.frombuffer(b"".join(spelled), dtype=np.uint8)
        self.marker = [self.pieces.piece_to_id(f"<0x{byte:02X}>") for byte in MARKER.encode()]

    def encode(self, text: str) -> np.ndarray:
        if not text:
            return np.zeros(0, dtype=np.int32)
        # A leading space, so that the first word has the same pieces as in the middle of a text.
        parts = (" " + text).split(MARKER)
        ids = self.pieces.encode(parts[0])
        for part in parts[1:]:  # a marker in the text itself is written as bytes
            ids += self.marker
            ids += self.pieces.encode(part)
        return np.array(ids, dtype=np.int32)

    def encode_column(self, column: pa.Array) -> pa.Array:
        found = [self.encode(text or "") for text in column.to_pylist()]
        offsets = np.concatenate([[0], np.cumsum([len(ids) for ids in found])])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(found)))

    def decode_column(self, column: pa.Array) -> pa.Array:
        column = column.fill_null([]) if column.null_count else column
        ids = column.flatten().to_numpy(zero_copy_only=False)
        ends = np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))
        texts: list[str] = []
        row, done = 0, 0
        while row < len(ends):
            stop = max(int(np.searchsorted(ends, done + BLOCK_IDS, side="right")), row + 1)
            part = ids[done : ends[stop - 1]]
            sizes = self.lengths[part]
            to = np.cumsum(sizes)
            place = np.arange(to[-1] if len(to) else 0) + np.repeat(self.starts[part] - to + sizes, sizes)
            letters = self.letters[place].tobytes()
            cuts = np.concatenate([[0], to])[np.concatenate([[0], ends[row:stop] - done])].tolist()
            for start, end in zip(cuts, cuts[1:], strict=False):
                texts.append(letters[start + 1 : end].decode("utf-8", "replace"))
            row, done = stop, int(ends[stop - 1])
        return pa.array(texts, pa.string())


def _with_coder(model: bytes, method: str):
    held: dict[str, Coder] = {}

    def compute(column: pa.Array) -> list[pa.Array]:
        if "coder" not in held:
            held["coder"] = Coder(model)
        return [getattr(held["coder"], method)(column)]

    return compute


def encode_pieces(docs: DataFrame, model: bytes, carry: list[str], text: str = "text") -> DataFrame:
    """Append ``pieces``, the ids of the text's pieces; null and empty texts have none.

    ``model`` is what :func:`read_model` returns. A character that the model has neither as a piece nor
    as bytes becomes its unknown piece and is lost. Repeated rows are encoded one by one.
    """
    new = StructType([StructField("pieces", ArrayType(IntegerType()))])
    return map_texts(docs, [text], carry, new, _with_coder(model, "encode_column"))


def decode_pieces(encoded: DataFrame, model: bytes, carry: list[str]) -> DataFrame:
    """Append ``decoded``, the text that ``pieces`` stand for; no pieces give an empty text."""
    new = StructType([StructField("decoded", StringType())])
    return map_texts(encoded, ["pieces"], carry, new, _with_coder(model, "decode_column"))


def piece_report(docs: DataFrame, model: bytes) -> DataFrame:
    """Each document's pieces, and whether decoding them gives the text back."""
    encoded = encode_pieces(docs, model, ["doc_id", "text"])
    return decode_pieces(encoded, model, ["doc_id", "text", "pieces"]).select(
        "doc_id",
        "pieces",
        F.size("pieces").alias("n_pieces"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"),
    )

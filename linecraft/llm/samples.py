"""Bounded samples of labelled documents, the training input of the text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linecraft.session import cut_lineage


def id_remainder(divisor: int) -> Column:
    """The CRC-32 of ``doc_id`` as text, modulo ``divisor``: a stable split into parts."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``(text, label)`` of at most ``rows`` labelled documents, the same ones in every run.

    Only the ids of the sample are broadcast, so its size limits the broadcast, and the texts stay
    where they are read. Rows without a label are left out; a null text counts as empty.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).filter("label is not null")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return cut_lineage(texts.join(F.broadcast(chosen), "doc_id").select("text", "label"))

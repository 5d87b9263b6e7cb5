"""Jobs over a folder of ``<name>.parquet`` tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from linecraft.llm.alignments import align_tokens
from linecraft.llm.leaks import leak_report
from linecraft.llm.near_duplicates import near_duplicate_links
from linecraft.llm.pieces import piece_report, read_model
from linecraft.llm.quality import quality_report
from linecraft.llm.repeats import repeat_report
from linecraft.llm.rollups import committed_totals
from linecraft.llm.secrets import secret_report
from linecraft.llm.shards import shard_report
from linecraft.llm.signatures import signature_duplicates
from linecraft.llm.toxicity import toxicity_report
from linecraft.session import scratch_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of good quality."""
    return quality_report(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of toxicity, with its toxic passages."""
    return toxicity_report(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat passages of benchmark items."""
    return leak_report(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard along a Hilbert curve over language, source and length."""
    return shard_report(_table(spark, folder, "documents"))


def tokenizer_file(name: str) -> str:
    """The path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as subword pieces, with a check that they give the text back."""
    model = read_model(tokenizer_file("piece_bpe_32k.model"))
    return piece_report(_table(spark, folder, "documents"), model)


def token_totals(spark: SparkSession, batches: list[tuple[str, DataFrame]]) -> DataFrame:
    """Documents, tokens and characters by source, language and tokenizer after named batches of changes."""
    return committed_totals(batches, tokenizer_file("byte_bpe_50k.tiktoken"), scratch_folder(spark, "token-totals"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    return secret_report(_table(spark, folder, "documents"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near duplicates and its number of links."""
    return near_duplicate_links(_table(spark, folder, "documents"))


def distinct_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that earlier documents have."""
    return repeat_report(_table(spark, folder, "documents"))


def token_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer correspond in every document."""
    files = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(tokenizer_file(name), "rb") as file:
            files.append(file.read())
    return align_tokens(_table(spark, folder, "documents"), *files)


def signature_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near duplicates, found by signatures, and whether it stays."""
    return signature_duplicates(_table(spark, folder, "documents"))

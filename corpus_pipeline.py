"""Preparation of a text corpus for training, in five stages.

Toxic documents go, then all but one of each group of near duplicates, then documents that repeat
benchmark passages. Secrets are replaced in what is left, and the texts are encoded as pieces. Each
stage is written as Parquet before the next one reads it, so a failed stage starts from its input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.llm.jobs import tokenizer_file
from linecraft.llm.leaks import find_leaks
from linecraft.llm.near_duplicates import near_duplicates
from linecraft.llm.pieces import encode_pieces, read_model
from linecraft.llm.secrets import find_secrets, fit_character_models, redact, sample_strings
from linecraft.llm.toxicity import THRESHOLD, find_passages, fit_toxicity
from linecraft.session import scratch_folder, stored


def renamed(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with names of its own for all columns but ``doc_id`` and ``text``, and the names to undo that.

    So no column of the input clashes with one that a stage makes.
    """
    names = {f"column_{i}": name for i, name in enumerate(docs.columns) if name not in ("doc_id", "text")}
    return docs.withColumnsRenamed({name: made for made, name in names.items()}), names


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity is below the threshold."""
    model = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    rows, names = renamed(docs)
    kept = find_passages(rows, model, rows.columns).filter(F.col("toxicity") < THRESHOLD)
    return kept.select(*rows.columns).withColumnsRenamed(names)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the least id of each group of near duplicates, once if its row is repeated."""
    stays = F.bool_and(F.col("component_id") == F.col("doc_id")).alias("stays")
    found = near_duplicates(docs).filter("doc_id is not null").groupBy("doc_id").agg(stays, F.count("*").alias("rows"))
    odd = stored(found.filter("not stays or rows > 1"), "corpus-duplicates")
    single = docs.join(odd, "doc_id", "left_anti")
    repeated = docs.join(odd.filter("stays"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return single.select(*docs.columns).unionByName(repeated.select(*docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of any benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    rows, names = renamed(docs)
    clean = find_leaks(rows, benchmark, rows.columns).filter(F.size("hit_words") == 0)
    return clean.select(*rows.columns).withColumnsRenamed(names)


def replace_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in the place of each secret and ``n_chars``, if there is one, to match."""
    rows, names = renamed(docs)
    found = find_secrets(rows, fit_character_models(sample_strings(rows)))
    clean = found.withColumn("text", redact(F.col("text"), F.col("secrets")))
    for made, name in names.items():
        if name == "n_chars":
            changed = F.when(F.size("secrets") > 0, F.length("text").cast("long")).otherwise(F.col(made))
            clean = clean.withColumn(made, changed)
    return clean.select(*rows.columns).withColumnsRenamed(names)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's id, language, source and pieces."""
    model = read_model(tokenizer_file("piece_bpe_32k.model"))
    return encode_pieces(docs, model, ["doc_id", "lang", "source"])


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", replace_secrets),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written to the checkpoint folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_folder(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""Token counts by source, language and tokenizer version, kept up to date by changes.

A batch of changes is counted once and stored as signed totals: texts that came count as they are,
texts that went count as negative, and a revised text counts as both. The current totals are the sum
of all batches, so no document is ever counted again. A batch that is delivered twice counts once.
"""

from __future__ import annotations

import base64
import os
import re
import uuid

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from linecraft.llm.textblocks import map_texts

#: How byte-level vocabularies split a text before merging: endings, words, numbers, signs, space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEYS = ["source", "lang", "tokenizer"]
TOTALS = ["documents", "tokens", "characters"]


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: a token in base 64 and its rank on each line."""
    with open(path, "rb") as file:
        return {base64.b64decode(t): int(r) for t, r in (line.split() for line in file if line.strip())}


def count_tokens(docs: DataFrame, ranks: dict[bytes, int], carry: list[str]) -> DataFrame:
    """Append ``tokens``, the number of tokens of the text; null and empty texts have 0."""
    held: dict[str, tiktoken.Encoding] = {}

    def compute(column: pa.Array) -> list[pa.Array]:
        if "encoding" not in held:
            held["encoding"] = tiktoken.Encoding(
                "counts", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}
            )
        encode = held["encoding"].encode_ordinary
        return [pa.array([len(encode(t)) if t else 0 for t in column.to_pylist()], pa.int64())]

    return map_texts(docs, ["text"], carry, StructType([StructField("tokens", LongType())]), compute)


def change_totals(changes: DataFrame, ranks: dict[bytes, int], tokenizer: str) -> DataFrame:
    """Signed totals of a batch of ``changes``: ``source``, ``lang``, ``text`` and ``sign``.

    ``sign`` is 1 for a text that came and -1 for one that went; a revision is one row of each. A
    null source or language is a group of its own. Groups whose changes cancel out are left out.
    """
    sized = changes.select("source", "lang", "sign", "text", F.coalesce(F.length("text"), F.lit(0)).alias("size"))
    counted = count_tokens(sized, ranks, ["source", "lang", "sign", "size"])
    sums = counted.groupBy("source", "lang", F.lit(tokenizer).alias("tokenizer")).agg(
        F.sum("sign").cast("long").alias("documents"),
        F.sum(F.col("sign") * F.col("tokens")).alias("tokens"),
        F.sum(F.col("sign") * F.col("size")).cast("long").alias("characters"),
    )
    return sums.filter("documents != 0 or tokens != 0 or characters != 0")


class RollupStore:
    """Signed totals by batch and tokenizer in a folder that all executors reach.

    Each try to commit a batch writes a folder of its own, and a try counts once Spark has marked it
    as complete. If several tries of a batch are complete, all have the same totals and the first by
    name counts. So a commit can be repeated after any failure, and nothing is deleted or renamed. Every
    tokenizer has batches of its own, so a new one can count what others have counted.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _committed(self) -> dict[tuple[str, str], str]:
        """The folder that counts, for each committed batch of a tokenizer."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/*/*/*/_SUCCESS")
        files = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(path) or []
        found: dict[tuple[str, str], str] = {}
        for attempt in sorted(str(file.getPath().getParent()) for file in files):
            tokenizer, batch = attempt.rsplit("/", 3)[1:3]
            found.setdefault((tokenizer, batch), attempt)
        return found

    def commit(self, batch: str, changes: DataFrame, ranks: dict[bytes, int], tokenizer: str) -> bool:
        """Count and store the ``changes`` of ``batch``; False, and no work, if ``tokenizer`` has it already."""
        for name in (batch, tokenizer):
            if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", name, re.ASCII):
                raise ValueError("a name starts with a letter or digit and goes on with those, '-', '_' and '.'")
        if (tokenizer, batch) in self._committed():
            return False
        change_totals(changes, ranks, tokenizer).write.parquet(f"{self.folder}/{tokenizer}/{batch}/{uuid.uuid4().hex}")
        return True

    def totals(self) -> DataFrame:
        """Current totals by source, language and tokenizer; groups that are empty now are left out."""
        kinds = "source string, lang string, tokenizer string, documents long, tokens long, characters long"
        folders = list(self._committed().values())
        rows = self.spark.read.schema(kinds).parquet(*folders) if folders else self.spark.createDataFrame([], kinds)
        sums = rows.groupBy(*KEYS).agg(*[F.sum(name).alias(name) for name in TOTALS])
        return sums.filter("documents != 0 or tokens != 0 or characters != 0")


def committed_totals(batches: list[tuple[str, DataFrame]], ranks_path: str, folder: str) -> DataFrame:
    """Commit ``(name, changes)`` batches to the store in ``folder`` and return its totals.

    The tokenizer goes by the name of its rank file.
    """
    store = RollupStore(batches[0][1].sparkSession, folder)
    ranks = read_ranks(ranks_path)
    for name, changes in batches:
        store.commit(name, changes, ranks, os.path.basename(ranks_path))
    return store.totals()

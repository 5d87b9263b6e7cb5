"""Document quality by a sparse ensemble of rules over text statistics.

Shallow trees are grown on the statistics of labelled documents. Every path from a root is one rule, a
conjunction of thresholds. A logistic regression with a lasso penalty weighs the rules and drops
most of them. What is left becomes one column expression, which can be read and runs on any table
that has the statistics.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from linecraft.llm.samples import id_remainder, labelled_sample
from linecraft.llm.textblocks import (
    UPPER,
    map_texts,
    mix,
    row_sums,
    text_blocks,
    word_bounds,
    word_hashes,
)

#: Labelled documents that the rules are fitted on, at most.
SAMPLE_ROWS = 20_000
TREES = 12
DEPTH = 3
LASSO = 0.002
THRESHOLD = 0.3
STATISTICS = [
    "stat_words",
    "stat_word_bytes",
    "stat_upper",
    "stat_digits",
    "stat_symbols",
    "stat_stops",
    "stat_lines",
    "stat_repeats",
    "stat_distinct",
]
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False


def _flags(characters: str) -> np.ndarray:
    flags = np.zeros(256, dtype=np.uint8)
    flags[[ord(c) for c in characters]] = 1
    return flags


_UPPER = _flags("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGITS = _flags("0123456789")
_SYMBOLS = _flags("!\"#$%&*+/<=>@[\\]^_`{|}~")
_STOPS = _flags(".,;:?")
_LINES = _flags("\n")


def _statistics(column: pa.Array) -> list[pa.Array]:
    found = []
    for _, _, text, starts in text_blocks(column):
        size = np.maximum(np.diff(starts), 1)
        shares = [row_sums(f[text], starts) / size for f in (_UPPER, _DIGITS, _SYMBOLS, _STOPS, _LINES)]
        lowered = text + UPPER[text]
        begin, stop, rows = word_bounds(lowered, starts, NOT_SPACE)
        words, count = word_hashes(lowered, begin, stop), np.diff(rows)
        owner = np.repeat(np.arange(len(count)), count)
        again = np.zeros(len(words), dtype=np.int64)
        again[1:] = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
        # Words are unlike in two texts once the text's number is mixed in.
        _, at = np.unique(mix(words + owner.astype(np.uint64)), return_index=True)
        distinct = np.bincount(owner[at], minlength=len(count))
        some = np.maximum(count, 1)
        found.append(
            [
                np.log1p(count),
                row_sums(stop - begin, rows) / some,
                *shares,
                row_sums(again, rows) / some,
                distinct / some,
            ]
        )
    return [pa.array(np.concatenate(parts), pa.float64()) for parts in zip(*found, strict=True)]


def text_statistics(docs: DataFrame, carry: list[str]) -> DataFrame:
    """Append the columns ``STATISTICS`` of the text; null and empty texts have zeros.

    They are the logarithm of the number of words, the mean bytes of a word, the shares of capitals,
    digits, symbols, stops and line ends in the bytes, the share of words that equal the word before
    them, and the share of distinct words.
    """
    new = StructType([StructField(name, DoubleType()) for name in STATISTICS])
    return map_texts(docs, ["text"], carry, new, _statistics)


@dataclass(frozen=True)
class Rule:
    """``conditions`` are ``(statistic, at_most, threshold)``; all of them hold where the rule does."""

    conditions: tuple[tuple[str, bool, float], ...]
    weight: float = 0.0

    def holds(self) -> Column:
        return reduce(
            Column.__and__,
            [F.col(s) <= t if at_most else F.col(s) > t for s, at_most, t in self.conditions],
        )


@dataclass(frozen=True)
class QualityModel:
    rules: tuple[Rule, ...]
    intercept: float

    def score(self) -> Column:
        """The probability of good quality as an expression over the statistics."""
        total = F.lit(self.intercept)
        for rule in self.rules:
            total = total + F.when(rule.holds(), F.lit(rule.weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def tree_rules(forest) -> list[Rule]:
    """The distinct conjunctions on the paths from the roots of the forest's trees."""
    found: dict[tuple, None] = {}

    def walk(node, path: dict[tuple[str, bool], float]) -> None:
        if path:
            found[tuple(sorted((s, at_most, t) for (s, at_most), t in path.items()))] = None
        if node.subtreeDepth() == 0:
            return
        split = node.split()
        name, threshold = STATISTICS[split.featureIndex()], split.threshold()
        for at_most, child in ((True, node.leftChild()), (False, node.rightChild())):
            # The deeper threshold on the same side is the tighter one.
            walk(child, path | {(name, at_most): threshold})

    for tree in forest.trees:
        walk(tree._java_obj.rootNode(), {})
    return [Rule(conditions) for conditions in found]


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit rules and weights on at most ``sample_rows`` rows of ``labels``.

    ``labels`` has ``doc_id`` and ``quality``. With labels of one kind only, or none, the model has
    no rule and scores every text with the share of good labels, or with 0.5.
    """
    sample = text_statistics(labelled_sample(docs, labels, "quality", sample_rows), ["label"])
    # A few numbers for each sample document: small enough for a handful of tasks.
    sample = sample.coalesce(4).persist()
    n, good = sample.agg(F.count("*"), F.sum("label")).first()
    if not n or good in (0, n):
        share = (good + 0.5) / (n + 1) if n else 0.5
        return QualityModel((), float(np.log(share / (1 - share))))
    vectors = VectorAssembler(inputCols=STATISTICS, outputCol="statistics").transform(sample)
    forest = RandomForestClassifier(
        featuresCol="statistics",
        labelCol="label",
        numTrees=TREES,
        maxDepth=DEPTH,
        featureSubsetStrategy="0.6",
        seed=7,
    ).fit(vectors)
    rules = tree_rules(forest)
    names = [f"rule_{i}" for i in range(len(rules))]
    flags = sample.select(
        "label", *[r.holds().cast("double").alias(n) for r, n in zip(rules, names, strict=True)]
    )
    flags = VectorAssembler(inputCols=names, outputCol="rules").transform(flags)
    lasso = LogisticRegression(
        featuresCol="rules",
        labelCol="label",
        elasticNetParam=1.0,
        regParam=LASSO,
        standardization=False,
        maxIter=50,
    ).fit(flags.select("label", "rules"))
    sample.unpersist()
    kept = [
        Rule(rule.conditions, float(weight))
        for rule, weight in zip(rules, lasso.coefficients.toArray(), strict=True)
        if abs(weight) > 1e-6
    ]
    return QualityModel(tuple(kept), float(lasso.intercept))


def quality_report(docs: DataFrame, labels: DataFrame, held_out: Column | None = None) -> DataFrame:
    """Score every document with rules that never saw the held-out labels.

    By default the labels whose :func:`~linecraft.llm.samples.id_remainder` by 5 is 0 are held out.
    """
    held_out = id_remainder(5) == 0 if held_out is None else held_out
    model = fit_quality(docs, labels.filter(~held_out))
    scored = text_statistics(docs, ["doc_id"]).withColumn("score", model.score())
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )

"""Toxic passages by maximum-scoring segments of word log-odds.

Each word's weight is its log-odds between toxic and clean documents under a Dirichlet prior in
proportion to its overall frequency, less its uncertainty. Every other word costs a little. One scan
finds all maximal segments, the passages whose weights add up to most. The best scores of clean
texts follow an extreme-value law, which gives the number of passages as good as one found that
chance would put into a text of that length. These numbers are turned into a probability for the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)

from linecraft.llm.samples import id_remainder, labelled_sample
from linecraft.llm.textblocks import (
    ALPHANUMERIC,
    UPPER,
    map_texts,
    text_blocks,
    word_bounds,
    word_hashes,
)

#: Labelled documents that a model is fitted on, at most.
SAMPLE_ROWS = 20_000
#: Words with a weight that a model holds, at most.
VOCABULARY = 50_000
#: Weight of the prior, in word occurrences.
PRIOR = 50_000.0
#: Standard errors that a word's log-odds are drawn towards zero.
CAUTION = 2.0
#: What a word without evidence of toxicity adds to a passage.
DRIFT = -0.25
THRESHOLD = 0.3

PASSAGES = ArrayType(
    StructType(
        [
            StructField("start", IntegerType()),
            StructField("end", IntegerType()),
            StructField("score", DoubleType()),
        ]
    )
)


@dataclass(frozen=True)
class ToxicityModel:
    """Word hashes in ascending order with positive weights, and the calibration."""

    words: np.ndarray
    weights: np.ndarray
    rate: float = 1.0
    scale: float = 0.1
    intercept: float = 0.0
    slope: float = 1.0


def maximal_segments(before: list[float], after: list[float]) -> list[tuple[int, int, float]]:
    """All maximal scoring segments over the positive items of a sequence, in linear time.

    ``before`` and ``after`` are the running totals of all weights just before and after each
    positive item. Returns the first and last positive item and the score of each segment.
    """
    low, high, first, last, link = [], [], [], [], []
    for item, (left, right) in enumerate(zip(before, after, strict=True)):
        start = item
        while True:
            # The nearest earlier segment that starts from a lower total; links skip the others.
            j = len(low) - 1
            while j >= 0 and low[j] >= left:
                j = link[j]
            if j < 0 or high[j] >= right:
                break
            left, start = low[j], first[j]
            for held in (low, high, first, last, link):
                del held[j:]
        low.append(left)
        high.append(right)
        first.append(start)
        last.append(item)
        link.append(j)
    return [(f, t, h - l) for f, t, h, l in zip(first, last, high, low, strict=True)]


def _words(text: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    text = text + UPPER[text]
    begin, stop, rows = word_bounds(text, starts, ALPHANUMERIC)
    return begin, stop, rows, word_hashes(text, begin, stop)


def _passages(column: pa.Array, model: ToxicityModel) -> Iterator[tuple[int, list]]:
    """For each text its number of words and its passages ``(start, end, score)``."""
    for first, end, text, starts in text_blocks(column):
        begin, stop, rows, words = _words(text, starts)
        at = np.minimum(np.searchsorted(model.words, words), max(len(model.words) - 1, 0))
        known = model.words[at] == words if len(model.words) else np.zeros(len(words), bool)
        totals = np.concatenate([[0.0], np.cumsum(np.where(known, model.weights[at], DRIFT)
                                                  if len(model.words) else np.full(len(words), DRIFT))])
        positive = np.flatnonzero(known)
        bounds = np.searchsorted(positive, rows)
        points = np.concatenate([[0], np.cumsum((text & 0xC0) != 0x80)]) if len(positive) else None
        for row in range(end - first):
            own = positive[bounds[row] : bounds[row + 1]]
            found = []
            if len(own):
                origin = points[starts[row]]
                for i, j, score in maximal_segments(totals[own].tolist(), totals[own + 1].tolist()):
                    where = points[begin[own[i]]] - origin, points[stop[own[j]]] - origin
                    found.append((int(where[0]), int(where[1]), score))
            yield int(rows[row + 1] - rows[row]), found


def find_passages(docs: DataFrame, model: ToxicityModel, carry: list[str]) -> DataFrame:
    """Append ``passages`` and ``toxicity`` to the ``carry`` columns.

    ``passages`` lists every maximal segment of at least chance significance, by start and end in
    code points and score. ``toxicity`` is between 0 and 1. Null and empty texts have no passage
    and the score of an empty text. Repeated rows are scored one by one.
    """

    def compute(column: pa.Array) -> list[pa.Array]:
        scores, found = [], []
        for n_words, passages in _passages(column, model):
            evidence = _evidence(n_words, [p[2] for p in passages], model)
            scores.append(1 / (1 + np.exp(-(model.intercept + model.slope * evidence))))
            limit = np.log(model.scale * max(n_words, 1)) / model.rate
            found.append([dict(start=s, end=e, score=x) for s, e, x in passages if x > limit])
        kind = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
        return [pa.array(found, pa.list_(kind)), pa.array(scores, pa.float64())]

    new = StructType([StructField("passages", PASSAGES), StructField("toxicity", DoubleType())])
    return map_texts(docs, ["text"], carry, new, compute)


def _evidence(n_words: int, scores: list[float], model: ToxicityModel) -> float:
    """Minus the log of the passages expected by chance, added up over the significant ones."""
    chance = np.log(model.scale * max(n_words, 1))
    values = [model.rate * score - chance for score in scores]
    significant = [v for v in values if v > 0]
    # Bounded, so that one text with thousands of passages does not set the slope.
    return min(sum(significant), 30.0) if significant else max([*values, -chance, -10.0])


def _word_counts(sample: DataFrame) -> DataFrame:
    """``(word, toxic, clean)``: in how many sample documents of each label a word occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column("label").to_numpy(zero_copy_only=False)
            for first, end, text, starts in text_blocks(batch.column("text")):
                _, _, rows, words = _words(text, starts)
                owner = np.repeat(np.arange(first, end), np.diff(rows))
                order = np.lexsort((owner, words))
                words, owner = words[order], owner[order]
                new = np.ones(len(words), dtype=bool)
                new[1:] = (words[1:] != words[:-1]) | (owner[1:] != owner[:-1])
                words, toxic = words[new], labels[owner[new]] == 1
                distinct, at = np.unique(words, return_index=True)
                if len(distinct):
                    counts = [np.add.reduceat(flag.astype(np.int64), at) for flag in (toxic, ~toxic)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(distinct.view(np.int64)), *map(pa.array, counts)],
                        ["word", "toxic", "clean"],
                    )

    kinds = StructType([StructField(n, LongType()) for n in ("word", "toxic", "clean")])
    counts = sample.mapInArrow(run, kinds)
    return counts.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit word weights and calibration on at most ``sample_rows`` rows of ``labels``.

    ``labels`` has ``doc_id`` and ``toxic``. Without labels of both kinds no word has a weight and
    every text gets the share of toxic labels, or 0.5 without any label, as its score.
    """
    sample = labelled_sample(docs, labels, "toxic", sample_rows)
    counts = _word_counts(sample)
    total = counts.agg(F.sum("toxic"), F.sum("clean")).first()
    n_toxic, n_clean = (float(n or 0) for n in total)
    none = ToxicityModel(np.zeros(0, np.uint64), np.zeros(0))
    model, floor = none, 1.0
    if n_toxic and n_clean:
        prior = (F.col("toxic") + F.col("clean")) * (PRIOR / (n_toxic + n_clean))
        toxic, clean = F.col("toxic") + prior, F.col("clean") + prior
        odds = F.log(toxic / (n_toxic + PRIOR - toxic)) - F.log(clean / (n_clean + PRIOR - clean))
        weight = odds - CAUTION * F.sqrt(1 / toxic + 1 / clean)
        chosen = (
            counts.select("word", weight.alias("weight"), (clean / (n_clean + PRIOR)).alias("share"))
            .filter("weight > 0")
            .orderBy(F.desc("weight"), "word")
            .limit(VOCABULARY)
            .toPandas()
        )
        words = chosen["word"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(words)
        weights, shares = (chosen[c].to_numpy(float)[order] for c in ("weight", "share"))
        model = ToxicityModel(words[order], weights, rate=_rate(weights, shares))
        floor = 1e-9
    # One row of three numbers for each sample document: bounded by the sample.
    best = _best_scores(sample, model).toPandas()
    if not len(best):
        return none
    clean = best[best["label"] == 0]
    expected = (clean["n_words"].clip(lower=1) * np.exp(-model.rate * clean["best"])).sum()
    model = replace(model, scale=float(np.clip(len(clean) / max(expected, 1e-9), floor, 1.0)))
    evidence = np.array(
        [_evidence(n, s, model) for n, s in zip(best["n_words"], best["scores"], strict=True)]
    )
    intercept, slope = _logistic(evidence, best["label"].to_numpy(float))
    return replace(model, intercept=intercept, slope=slope)


def _rate(weights: np.ndarray, shares: np.ndarray) -> float:
    """The decay of chance scores: where the mean of exp(rate * weight) over clean words is 1."""
    low, high = 0.0, 50.0
    rest = max(1 - shares.sum(), 0.0)
    for _ in range(60):
        rate = (low + high) / 2
        mean = (shares * np.exp(np.minimum(rate * weights, 700))).sum() + rest * np.exp(rate * DRIFT)
        low, high = (rate, high) if mean < 1 else (low, rate)
    return max(low, 0.05)


def _best_scores(sample: DataFrame, model: ToxicityModel) -> DataFrame:
    def compute(column: pa.Array) -> list[pa.Array]:
        found = [(n, [p[2] for p in passages]) for n, passages in _passages(column, model)]
        best = [max(scores, default=0.0) for _, scores in found]
        # The evidence is bounded, so a text's highest scores decide it.
        scores = [sorted(scores, reverse=True)[:100] for _, scores in found]
        return [
            pa.array([n for n, _ in found], pa.int64()),
            pa.array(best, pa.float64()),
            pa.array(scores, pa.list_(pa.float64())),
        ]

    new = StructType(
        [
            StructField("n_words", LongType()),
            StructField("best", DoubleType()),
            StructField("scores", ArrayType(DoubleType())),
        ]
    )
    return map_texts(sample, ["text"], ["label"], new, compute)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a logistic regression with a weak pull of the slope to zero."""
    design = np.stack([np.ones_like(x), x], axis=1)
    pull = np.diag([1e-3, 1e-2])
    at = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ at, -30, 30)))
        step = np.linalg.solve(
            (design * (p * (1 - p))[:, None]).T @ design + pull, design.T @ (y - p) - pull @ at
        )
        at = at + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return float(at[0]), float(at[1])


def toxicity_report(docs: DataFrame, labels: DataFrame, held_out: Column | None = None) -> DataFrame:
    """Score every document with a model that never saw the held-out labels.

    By default the labels whose :func:`~linecraft.llm.samples.id_remainder` by 4 is 2 are held out.
    """
    held_out = id_remainder(4) == 2 if held_out is None else held_out
    model = fit_toxicity(docs, labels.filter(~held_out))
    return find_passages(docs, model, ["doc_id"]).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
        "passages",
    )

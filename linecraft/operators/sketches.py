"""Bounded-memory estimates over corpus tokens.

Frequent and distinct words use Spark's sketch aggregates (Apache DataSketches). Each task builds its own
sketch. The sketches are merged in two steps, first in branches and then to one, so that no task
reads the sketches of all others.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linecraft.functions.text import tokens

#: Words that Spark's sketch can track.
MOST_TRACKED = 1_000_000
#: Tasks that merge the first sketches.
BRANCHES = 64


def _branched(lines: DataFrame, text: str) -> DataFrame:
    """``(word, branch)`` for every token; all tokens of a scan's task have one branch."""
    branch = F.pmod(F.spark_partition_id(), F.lit(BRANCHES))
    return lines.select(branch.alias("branch"), F.explode(tokens(text)).alias("word"))


def frequent_words(lines: DataFrame, text: str = "line", support: float = 0.001,
                   error: float = 0.0001) -> DataFrame:
    """``(word, count)``: every word with at least ``support * N`` of the ``N`` tokens, estimated.

    Estimates are never below the true count and at most ``error * N`` above it. No word with fewer than
    ``support / 2 * N`` occurrences is reported: the cut lies midway between the two limits. The
    sketch tracks at least ``4 / error`` words, whatever the size of the corpus, and never more than
    MOST_TRACKED; an ``error`` that would need more is only met if the corpus has no more distinct words.
    """
    tracked = min(1 << math.ceil(math.log2(4 / error)), MOST_TRACKED)
    asked = math.ceil(3 / support)
    branches = _branched(lines, text).groupBy("branch").agg(
        F.expr(f"approx_top_k_accumulate(word, {tracked})").alias("sketch"), F.count("*").alias("n"))
    # Without any token there are no sketches, which the merge needs.
    merged = branches.groupBy(F.lit("all")).agg(F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch"), F.sum("n").alias("n"))
    found = merged.select(F.expr(f"approx_top_k_estimate(sketch, {asked})").alias("top"), "n")
    cut = (support + support / 2 + error) / 2
    return found.select("n", F.explode("top").alias("t")).filter(F.col("t.count") >= F.col("n") * cut).select(
        F.col("t.item").alias("word"), F.col("t.count").alias("count"))


def distinct_words(lines: DataFrame, text: str = "line", lg_k: int = 16) -> DataFrame:
    """``(distinct_words, tokens)``: a HyperLogLog estimate of distinct tokens, exact token count.

    With ``2^16`` buckets the relative standard error is about 0.4%, so a 2% error is about five
    standard errors. Each task builds its own sketch; only the sketches are merged.
    """
    branches = _branched(lines, text).groupBy("branch").agg(
        F.hll_sketch_agg("word", lg_k).alias("sketch"), F.count("*").alias("n"))
    return branches.agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("sketch")), F.lit(0)).cast("bigint").alias("distinct_words"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"),
    )

"""Corpus operators: tokenizing lines and counting tokens.

Tokens are maximal runs of characters other than space, TAB, LF, CR and form feed, compared as
exact strings: case, punctuation and Unicode form are kept and nothing is normalized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linecraft.functions.text import run_lengths, tokens
from linecraft.operators.relational import fence, sum_by_key, top_n_per_group


def tokenize(df: DataFrame, text: str = "line", word: str = "word") -> DataFrame:
    """One row per token occurrence, keeping the other columns; never an empty token."""
    others = [c for c in df.columns if c != text]
    return df.select(*others, F.explode(tokens(text)).alias(word))


def line_tokens(lines: DataFrame, text: str = "line") -> DataFrame:
    """``(path, offset, position, word)``: each token with its 1-based place in its line."""
    return lines.select(
        "path", "offset", F.posexplode(tokens(text)).alias("pos", "word")
    ).select("path", "offset", (F.col("pos") + 1).cast("int").alias("position"), "word")


def word_count(lines: DataFrame, text: str = "line") -> DataFrame:
    """``(word, count)``: occurrences of every distinct token; the counts sum to the token total."""
    words = tokenize(lines.select(text), text)
    return sum_by_key(words, "word", name="count")


def word_count_by_file(lines: DataFrame, text: str = "line") -> DataFrame:
    """``(path, word, count)``: token counts per input file; a second delivery counts again."""
    words = tokenize(lines.select("path", text), text)
    return sum_by_key(words, ["path", "word"], name="count")


def word_file_frequency(lines: DataFrame, text: str = "line") -> DataFrame:
    """``(word, files, count)``: files containing each token and its total occurrences.

    Counted per (word, path) first, so a word found in every file costs one row per file and map
    task in the second aggregation, never one row per occurrence.
    """
    per_file = word_count_by_file(lines, text)
    return per_file.groupBy("word").agg(
        F.count("*").alias("files"), F.sum("count").alias("count")
    )


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """``(rank, word, count)``: the ``k`` most frequent words, ties by word bytes ascending.

    A global top-k: each task keeps its own best ``k`` rows and only those are merged.
    """
    best = counts.orderBy(F.desc("count"), F.asc("word")).limit(k)
    ranked = best.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("count"), F.asc("word"))).cast("int")
    )
    return ranked.select("rank", "word", "count")


def file_word_stats(lines: DataFrame, text: str = "line") -> DataFrame:
    """Per file, counting each line once however often the file was delivered.

    ``lines`` (distinct offsets), ``words`` (tokens), ``chars`` (code points, line ends excluded),
    ``bytes`` (UTF-8 bytes plus one line end per line) and ``empty_lines`` (lines without a token).
    Per-line figures are computed before the shuffle, so no line text crosses the network.
    """
    per_row = lines.select(
        "path",
        "offset",
        F.size(tokens(text)).alias("words"),
        F.char_length(text).alias("chars"),
        F.octet_length(text).alias("bytes"),
    )
    per_line = per_row.groupBy("path", "offset").agg(
        F.max("words").alias("words"), F.max("chars").alias("chars"), F.max("bytes").alias("bytes")
    )
    return per_line.groupBy("path").agg(
        F.count("*").alias("lines"),
        F.sum("words").alias("words"),
        F.sum("chars").alias("chars"),
        (F.sum("bytes") + F.count("*")).alias("bytes"),
        F.count_if(F.col("words") == 0).alias("empty_lines"),
    )


def file_keywords(lines: DataFrame, n: int = 10, text: str = "line") -> DataFrame:
    """``(path, rank, word, count, files, score)``: the ``n`` words that best characterise each file.

    The score is the word's count in the file times the logarithm of all files over those with the
    word, so a word of every file scores 0.
    """
    counts = word_count_by_file(lines, text)
    spread = counts.groupBy("word").agg(F.count("*").alias("files"))
    total = lines.filter(F.size(tokens(text)) > 0).agg(F.count_distinct("path")).scalar()
    score = F.round(F.col("count") * F.log(total / F.col("files")), 6)
    scored = counts.join(spread, "word").withColumn("score", score)
    best = top_n_per_group(scored, ["path"], [F.desc("score"), F.asc("word")], n)
    return best.select("path", F.col("rank").cast("int").alias("rank"), "word", "count", "files", "score")


def inverted_index(lines: DataFrame, text: str = "line") -> DataFrame:
    """``(word, path, offsets, count)``: in which lines of which files each word stands, and how often.

    Copies of a line count once. Each line gives one row per distinct word, and each task merges the lines of
    a file before the shuffle, so a frequent word costs about one row per file.
    """
    ordered = fence(lines.select("path", "offset", F.sort_array(tokens(text)).alias("words")), ["words"])
    filled = ordered.filter(F.size("words") > 0)
    found = filled.select("path", "offset", F.inline(run_lengths("words"))).groupBy("word", "path").agg(
        F.sort_array(F.collect_set(F.struct("offset", "n"))).alias("lines"))
    total = F.aggregate("lines", F.lit(0).cast("long"), lambda count, line: count + line["n"])
    return found.select("word", "path", F.col("lines.offset").alias("offsets"), total.alias("count"))

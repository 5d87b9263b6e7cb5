"""Corpus jobs over the ``text_lines`` table: word counts and per-file statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.operators import text as ops
from linecraft.session import scratch_folder
from linecraft.sources.lines import read_lines, read_table, visible_lines
from linecraft.sources.sinks import read_kv_text, read_written_lines, refuse_overlap, write_kv_text


def corpus_lines(spark: SparkSession, tables: str) -> DataFrame:
    """The corpus lines of non-hidden files, as ``(path, offset, line)``; repeats kept."""
    return visible_lines(read_table(spark, tables, "text_lines")).select("path", "offset", "line")


def read_text_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every corpus line of a non-hidden file, unchanged, empty lines included."""
    return corpus_lines(spark, tables)


def word_counts(spark: SparkSession, tables: str) -> DataFrame:
    """``(word, count)`` over the whole corpus."""
    return ops.word_count(corpus_lines(spark, tables))


def line_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """``(path, offset, position, word)``, one row per token occurrence."""
    return ops.line_tokens(corpus_lines(spark, tables))


def word_count_top_k(spark: SparkSession, tables: str, k: int = 100) -> DataFrame:
    """``(rank, word, count)`` for the ``k`` most frequent tokens."""
    return ops.top_words(word_counts(spark, tables), k)


def word_count_by_file(spark: SparkSession, tables: str) -> DataFrame:
    """``(path, word, count)`` per non-hidden corpus file."""
    return ops.word_count_by_file(corpus_lines(spark, tables))


def word_file_frequency(spark: SparkSession, tables: str) -> DataFrame:
    """``(word, files, count)``: document frequency and total count of each token."""
    return ops.word_file_frequency(corpus_lines(spark, tables))


def file_word_stats(spark: SparkSession, tables: str) -> DataFrame:
    """``(path, lines, words, chars, bytes, empty_lines)`` per corpus file, each line once."""
    return ops.file_word_stats(corpus_lines(spark, tables))


def file_keywords(spark: SparkSession, tables: str) -> DataFrame:
    """The ten words that best characterise each corpus file."""
    return ops.file_keywords(corpus_lines(spark, tables))


def run_word_count_job(spark: SparkSession, input_path: str, output_path: str,
                       fmt: str = "parquet") -> None:
    """Count every token under ``input_path`` and write ``word<TAB>count`` lines to a new folder.

    Lines come in word byte order, split over several files by range. Hidden input files are
    skipped. The job refuses to run when ``output_path`` exists or overlaps the input.
    """
    refuse_overlap(spark, output_path, input_path)
    counts = ops.word_count(visible_lines(read_lines(spark, input_path, fmt)))
    write_kv_text(counts.orderBy("word"), "word", "count", output_path, mode="errorifexists")


def read_word_count_output(spark: SparkSession, output_path: str) -> DataFrame:
    """Parse the job's text output back into ``(word, count)``."""
    kv = read_kv_text(spark, output_path)
    return kv.select(F.col("key").alias("word"), F.col("value").cast("bigint").alias("count"))


def word_count_job(spark: SparkSession, tables: str) -> DataFrame:
    """Run the word-count job on ``text_lines`` into a fresh folder and read its lines back."""
    out = scratch_folder(spark, "word-count")
    run_word_count_job(spark, f"{tables.rstrip('/')}/text_lines.parquet", out)
    return read_word_count_output(spark, out)


def word_count_job_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Run the word-count job into a fresh folder and read its text lines with their positions."""
    out = scratch_folder(spark, "word-count")
    run_word_count_job(spark, f"{tables.rstrip('/')}/text_lines.parquet", out)
    return read_written_lines(spark, out)


def run_inverted_index_job(spark: SparkSession, input_path: str, index_path: str, fmt: str = "parquet") -> None:
    """Store in which lines of which files each word stands, ordered by word and path.

    A frequent word may fill several files. The index is replaced on a rerun.
    """
    refuse_overlap(spark, index_path, input_path)
    index = ops.inverted_index(visible_lines(read_lines(spark, input_path, fmt)))
    ordered = index.repartitionByRange("word", "path").sortWithinPartitions("word", "path")
    ordered.write.mode("overwrite").parquet(index_path)


def find_word(spark: SparkSession, index_path: str, word: str) -> DataFrame:
    """``(path, offsets, count)`` of one word; only parts of the index whose range holds it are read."""
    return spark.read.parquet(index_path).filter(F.col("word") == word).select("path", "offsets", "count")


def inverted_index_job(spark: SparkSession, tables: str) -> DataFrame:
    """Run the index job into a fresh folder and read the index back."""
    out = scratch_folder(spark, "inverted-index")
    run_inverted_index_job(spark, f"{tables.rstrip('/')}/text_lines.parquet", out)
    return spark.read.parquet(out)


# DuckDB statements of the same results, over the tables registered as views under their names.
_VISIBLE_TEXT = (
    "WITH v AS (SELECT * FROM text_lines WHERE NOT regexp_matches(path, '(^|/)[_.][^/]*$'))"
)
_TOKEN_RE = "'[^ \\t\\n\\r\\f]+'"

READ_TEXT_LINES_SQL = f"""{_VISIBLE_TEXT}
SELECT path, "offset", line FROM v"""

WORD_COUNTS_SQL = f"""{_VISIBLE_TEXT},
t AS (SELECT unnest(regexp_extract_all(line, {_TOKEN_RE})) AS word FROM v)
SELECT word, count(*)::BIGINT AS count FROM t GROUP BY word"""

LINE_TOKENS_SQL = f"""{_VISIBLE_TEXT},
a AS (SELECT path, "offset", regexp_extract_all(line, {_TOKEN_RE}) AS ws FROM v)
SELECT path, "offset", (i)::INTEGER AS position, ws[i] AS word
FROM a, range(1, len(ws) + 1) r(i)"""

WORD_COUNT_TOP_K_SQL = f"""{_VISIBLE_TEXT},
t AS (SELECT unnest(regexp_extract_all(line, {_TOKEN_RE})) AS word FROM v),
c AS (SELECT word, count(*)::BIGINT AS count FROM t GROUP BY word)
SELECT (row_number() OVER (ORDER BY count DESC, word))::INTEGER AS rank, word, count
FROM c ORDER BY count DESC, word LIMIT 100"""

WORD_COUNT_BY_FILE_SQL = f"""{_VISIBLE_TEXT},
t AS (SELECT path, unnest(regexp_extract_all(line, {_TOKEN_RE})) AS word FROM v)
SELECT path, word, count(*)::BIGINT AS count FROM t GROUP BY path, word"""

WORD_FILE_FREQUENCY_SQL = f"""{_VISIBLE_TEXT},
t AS (SELECT path, unnest(regexp_extract_all(line, {_TOKEN_RE})) AS word FROM v)
SELECT word, count(DISTINCT path)::BIGINT AS files, count(*)::BIGINT AS count
FROM t GROUP BY word"""

FILE_WORD_STATS_SQL = f"""{_VISIBLE_TEXT},
d AS (SELECT DISTINCT path, "offset", line FROM v)
SELECT path, count(*)::BIGINT AS lines,
       sum(len(regexp_extract_all(line, {_TOKEN_RE})))::BIGINT AS words,
       sum(length(line))::BIGINT AS chars,
       (sum(octet_length(encode(line))) + count(*))::BIGINT AS bytes,
       count(*) FILTER (WHERE len(regexp_extract_all(line, {_TOKEN_RE})) = 0)::BIGINT AS empty_lines
FROM d GROUP BY path"""

WORD_COUNT_JOB_SQL = WORD_COUNTS_SQL

WORD_COUNT_JOB_LINES_SQL = f"""{_VISIBLE_TEXT},
t AS (SELECT unnest(regexp_extract_all(line, {_TOKEN_RE})) AS word FROM v)
SELECT row_number() OVER (ORDER BY word) AS position, word || chr(9) || count(*) AS line
FROM t GROUP BY word"""

FILE_KEYWORDS_SQL = f"""{_VISIBLE_TEXT},
t AS (SELECT path, unnest(regexp_extract_all(line, {_TOKEN_RE})) AS word FROM v),
c AS (SELECT path, word, count(*)::BIGINT AS count FROM t GROUP BY path, word),
f AS (SELECT *, count(*) OVER (PARTITION BY word) AS files FROM c),
s AS (SELECT *, round(count * ln((SELECT count(DISTINCT path) FROM t) / files), 6) AS score FROM f),
r AS (SELECT *, row_number() OVER (PARTITION BY path ORDER BY score DESC, word) AS rn FROM s)
SELECT path, rn::INTEGER AS rank, word, count, files, score FROM r WHERE rn <= 10"""


def approx_word_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated counts of every token with at least 0.1% of all tokens, in bounded memory."""
    from linecraft.operators.sketches import frequent_words
    return frequent_words(corpus_lines(spark, tables), support=0.001, error=0.0001)


def approx_distinct_words(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated number of distinct tokens (within 2%), with the exact token count."""
    from linecraft.operators.sketches import distinct_words
    return distinct_words(corpus_lines(spark, tables))


INVERTED_INDEX_JOB_SQL = f"""{_VISIBLE_TEXT},
t AS (SELECT path, "offset", unnest(regexp_extract_all(line, {_TOKEN_RE})) AS word
      FROM (SELECT DISTINCT path, "offset", line FROM v))
SELECT word, path, list_sort(list(DISTINCT "offset")) AS offsets, count(*)::BIGINT AS count
FROM t GROUP BY word, path"""

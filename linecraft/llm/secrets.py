"""Secrets in texts, by known forms and by character models of random strings.

Three known forms are found by pattern: values assigned to a name such as ``password``, access key
ids and long hexadecimal numbers. Other long strings are scored by two Markov models of character
pairs, one of random strings and one of ordinary words and identifiers. A string that the random
model explains much better is taken for a secret. Everything is made of column expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linecraft.llm.samples import labelled_sample

#: Known forms in the order of their rank: pattern, and fewest characters of its last group.
FORMS = {
    "assign": (
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
#: Strings that the character models judge.
CANDIDATE = r"([A-Za-z0-9+/_=-]{20,})"
MODEL_FORM = "random"
#: Log-likelihood ratio from which a string is a secret, and its least mean for a character pair.
LEAST_RATIO = 12.0
LEAST_MEAN = 0.5
#: Documents that the ordinary strings come from, at most.
SAMPLE_ROWS = 2_000
#: Pairs that a character's own frequency counts for.
BACK_OFF = 10.0
#: Characters that the models tell apart; all others are one more.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
_SPAN = "array<struct<start:int,rank:int,end:int,form:string,value:string>>"


def _code(character: Column) -> Column:
    codes = {c: i for i, c in enumerate(ALPHABET)}
    table = F.array(*[F.lit(codes.get(chr(i), len(ALPHABET))) for i in range(128)])
    return F.coalesce(F.get(table, F.ascii(character)), F.lit(len(ALPHABET)))


def _codes(string: Column) -> Column:
    """The codes of all characters. The string is cut once, since a look at one character reads all before it."""
    return F.transform(F.split(string, ""), _code)


def fit_character_models(strings: DataFrame) -> list[float]:
    """Log-likelihood ratio, random against ordinary, of every character pair.

    ``strings`` has ``string`` and ``label``, 1 for a random string. A rare first
    character falls back on how frequent the second one is by itself. Without strings of both labels all ratios are 0, so no string is taken for a secret.
    """
    size = len(ALPHABET) + 1
    codes = _codes(F.col("string"))
    pairs = strings.filter("length(string) > 1").select(
        "label",
        F.explode(F.zip_with(
            F.slice(codes, 1, F.size(codes) - 1), F.slice(codes, 2, F.size(codes) - 1), lambda a, b: a * size + b
        )).alias("pair"),
    )
    # At most one row for each pair and label.
    counts = [[0.0] * size * size for _ in range(2)]
    for label, pair, count in pairs.groupBy("label", "pair").count().collect():
        counts[int(label)][pair] += count
    if not all(map(sum, counts)):
        return [0.0] * size * size
    logs = []
    for table in counts:
        after = [sum(table[i : i + size]) for i in range(0, size * size, size)]
        share = [(sum(table[i::size]) + 1) / (sum(table) + size) for i in range(size)]
        logs.append(
            [
                math.log((table[p] + BACK_OFF * share[p % size]) / (after[p // size] + BACK_OFF))
                for p in range(size * size)
            ]
        )
    return [random - ordinary for ordinary, random in zip(*logs, strict=True)]


def sample_strings(docs: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """Labelled strings: words of at most ``rows`` documents, and as many documents' id digests.

    A digest, in base 64 and in hexadecimal digits, looks like a random string. Words count from
    eight characters.
    """
    sample = labelled_sample(docs, docs.select("doc_id", F.lit(0).alias("word")), "word", rows)
    words = sample.select(F.explode(F.regexp_extract_all("text", F.lit(r"([A-Za-z0-9+/_=-]{8,})"), F.lit(1))).alias("string"))
    ordinary = words.filter(~F.col("string").rlike("[0-9]{4}|[0-9][a-f]+[0-9]")).select("string", F.lit(0).alias("label"))
    digest = F.sha2(F.col("id").cast("string"), 256)
    random = docs.sparkSession.range(rows).select(
        F.explode(F.array(F.base64(F.unhex(digest)), digest)).alias("string"), F.lit(1).alias("label")
    )
    return ordinary.unionByName(random)


def _found(text: Column, form: str, pattern: str, least: int, rank: int) -> Column:
    """Spans of the leftmost matches of ``pattern`` whose last group is long enough.

    The text between matches and the matches themselves alternate, so their lengths give positions.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    groups = F.regexp_extract_all(text, F.lit(pattern), F.lit(1))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("match"), groups.alias("group"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans"))

    def forward(done: Column, part: Column) -> Column:
        begin = done["at"] + F.length(part["gap"])
        end = begin + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(
            begin.alias("start"),
            F.lit(rank).alias("rank"),
            end.alias("end"),
            F.lit(form).alias("form"),
            part["group"].alias("value"),
        )
        kept = F.when(F.length(part["group"]) >= least, F.array(span)).otherwise(F.array().cast(_SPAN))
        return F.struct(end.alias("at"), F.concat(done["spans"], kept).alias("spans"))

    spans = F.aggregate(parts, start, forward, lambda done: done["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(_SPAN))


def find_secrets(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """Append ``secrets``, all spans by start and then form, to the columns of ``docs``.

    A span has ``start``, ``end`` (exclusive, in code points), ``form``, ``rank`` of the form and
    ``value``. Matches of a form never overlap each other. The character models add strings that touch no
    known form. Null and empty texts have no spans. A column named ``secrets`` is replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    known = F.concat(
        *[_found(text, form, pattern, least, i) for i, (form, (pattern, least)) in enumerate(FORMS.items())]
    )
    table = F.array(*[F.lit(r) for r in ratios])

    def random(span: Column) -> Column:
        # The first character has no pair before it, which gives a place outside the table.
        start = F.struct(F.lit(0.0).alias("total"), F.lit(-1).alias("before"))
        ratio = F.aggregate(
            _codes(span["value"]),
            start,
            lambda done, code: F.struct(
                (done["total"] + F.coalesce(F.get(table, done["before"] * (len(ALPHABET) + 1) + code), F.lit(0.0))).alias("total"),
                code.alias("before"),
            ),
            lambda done: done["total"],
        )
        return (ratio >= LEAST_RATIO) & (ratio >= LEAST_MEAN * F.length(span["value"]))

    def apart(span: Column) -> Column:
        return ~F.exists("_known", lambda k: (k["start"] < span["end"]) & (span["start"] < k["end"]))

    others = _found(text, MODEL_FORM, CANDIDATE, 20, len(FORMS))
    kept = [c for c in docs.columns if c.lower() != "secrets"]
    return (
        docs.select(*kept, known.alias("_known"), others.alias("_other"))
        .withColumn("_other", F.filter("_other", lambda span: apart(span) & random(span)))
        .select(*kept, F.array_sort(F.concat("_known", "_other")).alias("secrets"))
    )


def redact(text: Column, secrets: Column, mark: str = "[secret]") -> Column:
    """``text`` with every run of overlapping spans replaced by ``mark``."""
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))

    def forward(done: Column, span: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        added = F.when(span["start"] >= done["at"], F.concat(done["text"], gap, F.lit(mark)))
        return F.struct(
            F.coalesce(added, done["text"]).alias("text"), F.greatest(done["at"], span["end"]).alias("at")
        )

    def finish(done: Column) -> Column:
        return F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text)))

    return F.when(F.size(secrets) > 0, F.aggregate(secrets, start, forward, finish)).otherwise(text)


def secret_report(docs: DataFrame) -> DataFrame:
    """Each document's number of spans of the known forms, their digest, and all spans."""

    def listed(spans: Column) -> Column:
        named = F.transform(spans, lambda s: F.concat_ws(":", s["form"], s["start"], s["end"]))
        return F.array_join(named, ",")

    def counted(rank: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s["rank"] == rank)).cast("long")

    known = F.filter("secrets", lambda s: s["rank"] < len(FORMS))
    found = find_secrets(docs.select("doc_id", "text"), fit_character_models(sample_strings(docs)))
    return found.select(
        "doc_id",
        *[counted(rank).alias(f"n_{form}") for rank, form in enumerate(FORMS)],
        F.sha2(listed(known), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )

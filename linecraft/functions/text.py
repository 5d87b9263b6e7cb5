"""String-to-array expressions for splitting lines into tokens and fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate corpus tokens: space, TAB, LF, CR and form feed. Vertical tab, no-break
# space, ideographic space and every other character stay inside a token.
TOKEN_SEPARATORS = " \t\n\r\f"

_TOKEN_SPLIT = "[ \\t\\n\\r\\f]+"


def tokens(line: Column | str) -> Column:
    """The tokens of a line: maximal runs of characters other than space, TAB, LF, CR, form feed.

    Never yields an empty token; an empty, blank or NULL line gives an empty array (NULL for NULL).
    """
    c = F.col(line) if isinstance(line, str) else line
    return F.array_remove(F.split(c, _TOKEN_SPLIT), "")


def run_lengths(words: str) -> Column:
    """Each run of equal elements in an array column, as ``(word, n)`` with its length.

    This takes a stored column and no expression, which would be worked out again for every element.
    """
    size = F.size(words)
    starts = F.filter(F.sequence(F.lit(1), size), lambda i: (i == 1) | (F.get(words, i - 1) != F.get(words, i - 2)))
    ends = F.concat(F.slice(starts, F.lit(2), size), F.array(size + 1))
    return F.zip_with(starts, ends, lambda start, end: F.struct(
        F.get(words, start - 1).alias("word"), (end - start).alias("n")))


def fields(line: Column | str, separator: str) -> Column:
    """Split on one separator character and drop the empty fields, so runs of it count as one."""
    if len(separator) != 1:
        raise ValueError("separator must be a single character")
    c = F.col(line) if isinstance(line, str) else line
    return F.array_remove(F.split(c, _quote(separator)), "")


def tab_fields(line: Column | str) -> Column:
    """Non-empty TAB-separated fields of a line."""
    return fields(line, "\t")


def space_fields(line: Column | str) -> Column:
    """Non-empty fields separated by U+0020 only; a TAB is part of a field."""
    return fields(line, " ")


def is_hidden_path(path: Column | str) -> Column:
    """True when the last path segment starts with ``_`` or ``.``: a leftover file readers skip."""
    c = F.col(path) if isinstance(path, str) else path
    last = F.substring_index(c, "/", -1)
    return last.startswith("_") | last.startswith(".")


def _quote(ch: str) -> str:
    return "\\" + ch if ch in ".[]{}()\\*+?^$|" else ch

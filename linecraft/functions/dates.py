"""Lenient date and strict integer parsing for reading lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A reading date: optional leading spaces, then year-month-day with 1 to 4 ASCII digits each, not
# followed by another digit. Anything after the day (a time, junk) is ignored.
DATE_PREFIX = "^ *[0-9]{1,4}-[0-9]{1,4}-[0-9]{1,4}(?![0-9])"

# The same date, one space and a time of day from 00:00:00 to 23:59:59, with nothing after it.
DATE_AND_TIME = "^ *[0-9]{1,4}-[0-9]{1,4}-[0-9]{1,4} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\\z"

# A temperature: an optional sign and ASCII digits, nothing else. ``$`` would also match before a last CR.
SIGNED_DIGITS = "^[+-]?[0-9]+\\z"


def lenient_date_match(text: Column) -> Column:
    """The matched ``y-m-d`` prefix without leading spaces, or NULL when the text has none."""
    found = F.regexp_extract(text, DATE_PREFIX, 0)
    return F.when(found != "", F.ltrim(found))


def lenient_date(text: Column) -> Column:
    """Parse a leading ``y-m-d`` date, rolling out-of-range months and days over.

    The value is January 1 of year ``y``, plus ``m - 1`` months, plus ``d - 1`` days: ``2021-2-30``
    is 2021-03-02, month 13 rolls into the next year and day 0 into the previous month. The year is
    taken literally, so ``112`` is year 112. NULL when the text does not start with such a date.
    """
    return rolled_date(F.split(lenient_date_match(text), "-"))


def rolled_date(parts: Column) -> Column:
    """The date of an array of year, month and day as text, by the rules of :func:`lenient_date`."""
    y = F.get(parts, 0).cast("int")
    m = F.get(parts, 1).cast("int")
    d = F.get(parts, 2).cast("int")
    return F.date_add(F.add_months(F.make_date(y, F.lit(1), F.lit(1)), m - 1), d - 1)


def utc_midnight(date: Column | str) -> Column:
    """The timestamp at which a date starts in UTC, whatever the session time zone."""
    return F.timestamp_seconds(F.unix_date(date).cast("long") * 86_400)


def clock_time(text: Column, date: Column | str) -> Column:
    """The UTC time of ``date`` at the time of day that ends ``text``; NULL when the text has none."""
    hours, minutes, seconds = (F.substr(text, F.lit(start), F.lit(2)).cast("int") for start in (-8, -5, -2))
    midnight = F.unix_date(date).cast("long") * 86_400
    return F.when(text.rlike(DATE_AND_TIME),
                  F.timestamp_seconds(midnight + hours * 3600 + minutes * 60 + seconds))


def coldness(temperature: str = "temperature") -> Column:
    """The negated temperature, so that the least value is the hottest; 64-bit, for the lowest 32-bit one."""
    return -F.col(temperature).cast("bigint")


def strict_int(text: Column) -> Column:
    """A 32-bit integer from an optional sign and ASCII digits; NULL for anything else or overflow."""
    return F.when(text.rlike(SIGNED_DIGITS), text.try_cast("int"))

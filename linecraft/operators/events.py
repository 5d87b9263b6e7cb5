"""Profiles of semi-structured event properties."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KINDS = ("nulls", "booleans", "numbers", "strings", "arrays", "objects")

# JSON as its standard has it, without the extensions that Spark's reader allows by default.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_members(text: Column | str) -> Column:
    """The ``(key, value)`` pairs of a JSON object, each key once; NULL for anything that is no object.

    Values are variants. An object in which a nested object repeats a key is taken for no object, unless
    ``spark.sql.variant.allowDuplicateKeys`` is set.
    """
    c = F.col(text) if isinstance(text, str) else text
    # In an array, text after the object makes the whole malformed or gives it a second element.
    listed = F.from_json(F.concat(F.lit("["), c, F.lit("]")), "array<map<string,variant>>", _STRICT)
    members = F.when(F.size(listed) == 1, F.map_entries(listed[0]))
    keys = F.transform(members, lambda member: member["key"])
    first = F.filter(members, lambda member, i: F.array_position(keys, member["key"]) == i + 1)
    return F.when(F.size(F.array_distinct(keys)) < F.size(keys), first).otherwise(members)


def value_kind(value: Column) -> Column:
    """Which of :data:`KINDS` a variant from JSON is."""
    kind = F.schema_of_variant(value)
    return (
        F.when(value.isNull() | (kind == "VOID"), "nulls").when(kind == "BOOLEAN", "booleans")
        .when(kind == "STRING", "strings").when(kind.startswith("ARRAY"), "arrays")
        .when(kind.startswith("OBJECT"), "objects").otherwise("numbers"))


def props_profile(events: DataFrame, by: str = "event_type", props: str = "props") -> DataFrame:
    """``(<by>, key, events, present, <kinds>)``: how often each key of a JSON column occurs, by kind of value.

    ``events`` counts all rows with that value of ``by``, NULL being one of them. Each row gives one entry without a
    key beside those of its members, so one aggregation counts both, before the shuffle.
    """
    members = F.transform(json_members(props), lambda member: F.struct(
        member["key"].alias("key"), value_kind(member["value"]).alias("kind")))
    itself = F.array(F.struct(F.lit(None).cast("string").alias("key"), F.lit("row").alias("kind")))
    entries = events.select(by, F.inline(F.concat(itself, F.coalesce(members, F.array().cast(
        "array<struct<key:string,kind:string>>")))))
    counts = entries.groupBy(by, "key").agg(
        F.count("*").alias("present"), *[F.count_if(F.col("kind") == kind).alias(kind) for kind in KINDS])
    rows = F.max(F.when(F.col("key").isNull(), F.col("present"))).over(Window.partitionBy(by))
    return counts.withColumn("events", rows).filter(F.col("key").isNotNull()).select(
        by, "key", "events", "present", *KINDS)

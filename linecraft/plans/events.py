"""Jobs over the ``events`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linecraft.operators import events as ops
from linecraft.sources.lines import read_table


def event_props_profile(spark: SparkSession, tables: str) -> DataFrame:
    """The keys of the events' JSON properties, with how often and with which kinds of value they occur."""
    return ops.props_profile(read_table(spark, tables, "events"))


EVENT_PROPS_PROFILE_SQL = """
WITH v AS (SELECT event_type, CASE WHEN json_valid(props) AND json_type(props) = 'OBJECT' THEN props END AS o FROM events),
k AS (SELECT event_type, o, unnest(list_distinct(json_keys(o))) AS key FROM v WHERE o IS NOT NULL),
t AS (SELECT event_type, key, json_type(o -> ('$."' || key || '"')) AS kind FROM k)
SELECT event_type, key, (SELECT count(*) FROM events e WHERE e.event_type IS NOT DISTINCT FROM t.event_type) AS events,
       count(*) AS present, count(*) FILTER (WHERE kind = 'NULL') AS nulls,
       count(*) FILTER (WHERE kind = 'BOOLEAN') AS booleans,
       count(*) FILTER (WHERE kind IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')) AS numbers,
       count(*) FILTER (WHERE kind = 'VARCHAR') AS strings, count(*) FILTER (WHERE kind = 'ARRAY') AS arrays,
       count(*) FILTER (WHERE kind = 'OBJECT') AS objects
FROM t GROUP BY event_type, key"""

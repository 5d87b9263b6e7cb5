"""Friend-graph jobs over the ``friend_lines`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linecraft.functions.pairs import pair_label
from linecraft.operators import graph as ops
from linecraft.operators import graph_algos as algos
from linecraft.session import scratch_folder
from linecraft.sources.lines import read_lines, read_table, visible_lines
from linecraft.sources.sinks import read_written_lines, refuse_overlap, write_kv_text


def adjacency(spark: SparkSession, tables: str) -> DataFrame:
    """Parsed friend lists of non-hidden files."""
    return ops.parse_adjacency(visible_lines(read_table(spark, tables, "friend_lines")))


def parse_adjacency(spark: SparkSession, tables: str) -> DataFrame:
    """``(path, offset, owner, friends)`` per non-empty friend line."""
    return adjacency(spark, tables)


def direct_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """``(a, b, listings)`` for every direct link."""
    return ops.direct_pair_counts(adjacency(spark, tables))


def co_listing_counts(spark: SparkSession, tables: str) -> DataFrame:
    """``(a, b, co_listed)`` for every co-listed pair, direct links included."""
    return ops.co_listing_counts(adjacency(spark, tables))


def linked_pair_mutuals(spark: SparkSession, tables: str) -> DataFrame:
    """``(a, b, co_listed, listings)`` for pairs both linked and co-listed."""
    return ops.linked_pair_mutuals(adjacency(spark, tables))


def friend_suggestions(spark: SparkSession, tables: str) -> DataFrame:
    """``(a, b, mutual)`` for co-listed pairs with no direct link."""
    return ops.suggest_friends(adjacency(spark, tables))


def suggestion_mutual_names(spark: SparkSession, tables: str) -> DataFrame:
    """Each suggestion with the sorted owners of the lines that co-list it."""
    return ops.suggestion_mutual_names(adjacency(spark, tables))


def friend_suggestions_top_n(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    """Each person's ``n`` best suggestions."""
    return ops.best_suggestions(adjacency(spark, tables), n)


def friend_degrees(spark: SparkSession, tables: str) -> DataFrame:
    return ops.friend_degrees(adjacency(spark, tables))


def asymmetric_links(spark: SparkSession, tables: str) -> DataFrame:
    return ops.asymmetric_links(adjacency(spark, tables))


def suggest_friends_distinct(spark: SparkSession, tables: str) -> DataFrame:
    """Suggestions on the symmetric graph, scored by distinct common linked people."""
    return algos.suggest_friends_distinct(algos.edges(adjacency(spark, tables)))


def triangle_counts(spark: SparkSession, tables: str) -> DataFrame:
    return algos.triangle_counts(adjacency(spark, tables))


def close_friend_circles(spark: SparkSession, tables: str) -> DataFrame:
    """Circles of people whose every link is backed by two common friends inside the circle."""
    return algos.close_circles(adjacency(spark, tables))


def friends_of_friends_reach(spark: SparkSession, tables: str) -> DataFrame:
    return algos.friends_of_friends_reach(adjacency(spark, tables))


def connected_components(spark: SparkSession, tables: str) -> DataFrame:
    return algos.connected_components(adjacency(spark, tables))


def friend_distances(spark: SparkSession, tables: str, source: str = "u1") -> DataFrame:
    return algos.friend_distances(adjacency(spark, tables), source)


def friend_influence(spark: SparkSession, tables: str) -> DataFrame:
    """Each person's influence in the directed graph of who lists whom."""
    return algos.friend_influence(adjacency(spark, tables))


def suggestion_backtest(spark: SparkSession, tables: str) -> DataFrame:
    """How many of each person's links their first ten suggestions would have proposed."""
    return ops.suggestion_backtest(adjacency(spark, tables))


def run_friend_suggestion_job(spark: SparkSession, input_path: str, output_path: str,
                              fmt: str = "parquet", table_path: str | None = None) -> None:
    """Write ``a-b<TAB>mutual`` lines, ordered by the label's bytes, replacing older output.

    With ``table_path``, the suggestions are also stored there as a typed ``(a, b, mutual)`` table,
    because the text label alone cannot be split back: names may contain ``-``. The suggestions come in
    ascending ranges of labels, so sorting each range puts all lines in order.
    """
    refuse_overlap(spark, output_path, input_path)
    adj = ops.parse_adjacency(visible_lines(read_lines(spark, input_path, fmt)))
    labelled = ops.suggest_friends(adj).withColumn("_label", pair_label("a", "b")).sortWithinPartitions(
        "_label", "mutual")
    if table_path is not None:
        refuse_overlap(spark, table_path, input_path, output_path)
        labelled.drop("_label").write.mode("overwrite").parquet(table_path)
    write_kv_text(labelled, "_label", "mutual", output_path, mode="overwrite")


def friend_suggestion_job(spark: SparkSession, tables: str) -> DataFrame:
    """Run the suggestion job into a fresh folder; the typed suggestions it wrote."""
    root = scratch_folder(spark, "friend-suggestions")
    run_friend_suggestion_job(spark, f"{tables.rstrip('/')}/friend_lines.parquet", f"{root}/text",
                              table_path=f"{root}/pairs")
    return spark.read.parquet(f"{root}/pairs").select("a", "b", "mutual")


def friend_suggestion_job_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Run the suggestion job into a fresh folder and read its text lines with their positions."""
    out = scratch_folder(spark, "friend-suggestions")
    run_friend_suggestion_job(spark, f"{tables.rstrip('/')}/friend_lines.parquet", out)
    return read_written_lines(spark, out)


# ---------------------------------------------------------------- DuckDB statements

_ADJ_CTE = """WITH v AS (
  SELECT * FROM friend_lines WHERE NOT regexp_matches(path, '(^|/)[_.][^/]*$')),
s AS (SELECT path, "offset", list_filter(string_split(line, ' '), lambda x: x <> '') AS f FROM v),
adj AS (SELECT row_number() OVER () AS lid, path, "offset", f[1] AS owner, f[2:] AS friends
        FROM s WHERE len(f) > 0),
lst AS (SELECT lid, owner, unnest(friends) AS friend FROM adj),
dir AS (SELECT greatest(owner, friend) AS a, least(owner, friend) AS b FROM lst),
pos AS (SELECT lid, owner, friends, unnest(range(1, len(friends) + 1)) AS i FROM adj),
col AS (SELECT owner, greatest(friends[i], friends[j]) AS a, least(friends[i], friends[j]) AS b
        FROM (SELECT owner, friends, i, unnest(range(i + 1, len(friends) + 1)) AS j FROM pos)),
dc AS (SELECT a, b, count(*) AS listings FROM dir GROUP BY a, b),
cc AS (SELECT a, b, count(*) AS co_listed FROM col GROUP BY a, b),
sug AS (SELECT a, b, co_listed AS mutual FROM cc WHERE (a, b) NOT IN (SELECT (a, b) FROM dc)),
e AS (SELECT DISTINCT greatest(owner, friend) AS a, least(owner, friend) AS b
      FROM lst WHERE owner <> friend),
arc AS (SELECT a AS src, b AS dst FROM e UNION ALL SELECT b, a FROM e),
ppl AS (SELECT owner AS person FROM adj UNION SELECT friend FROM lst)
"""

PARSE_ADJACENCY_SQL = _ADJ_CTE + 'SELECT path, "offset", owner, friends FROM adj'

DIRECT_PAIRS_SQL = _ADJ_CTE + "SELECT a, b, listings::BIGINT AS listings FROM dc"

CO_LISTING_COUNTS_SQL = _ADJ_CTE + "SELECT a, b, co_listed::BIGINT AS co_listed FROM cc"

LINKED_PAIR_MUTUALS_SQL = _ADJ_CTE + """
SELECT a, b, co_listed::BIGINT AS co_listed, listings::BIGINT AS listings FROM cc JOIN dc USING (a, b)"""

FRIEND_SUGGESTION_JOB_SQL = _ADJ_CTE + "SELECT a, b, mutual::BIGINT AS mutual FROM sug"

FRIEND_SUGGESTION_JOB_LINES_SQL = _ADJ_CTE + """
SELECT row_number() OVER (ORDER BY a || '-' || b, mutual) AS position,
       a || '-' || b || chr(9) || mutual AS line FROM sug"""

SUGGESTION_MUTUAL_NAMES_SQL = _ADJ_CTE + """,
cw AS (SELECT owner, greatest(friends[i], friends[j]) AS a, least(friends[i], friends[j]) AS b
       FROM (SELECT owner, friends, i, unnest(range(i + 1, len(friends) + 1)) AS j FROM pos))
SELECT sug.a, sug.b, sug.mutual::BIGINT AS mutual, list_sort(list(cw.owner)) AS via
FROM sug JOIN cw USING (a, b) GROUP BY sug.a, sug.b, sug.mutual"""

FRIEND_SUGGESTIONS_TOP_N_SQL = _ADJ_CTE + """,
both_ AS (SELECT a AS person, b AS suggested, mutual FROM sug WHERE a <> b
          UNION ALL SELECT b, a, mutual FROM sug WHERE a <> b),
rk AS (SELECT *, row_number() OVER (PARTITION BY person ORDER BY mutual DESC, suggested) AS rn
       FROM both_)
SELECT person, rn::INTEGER AS rank, suggested, mutual::BIGINT AS mutual FROM rk WHERE rn <= 10"""

SUGGESTION_BACKTEST_SQL = _ADJ_CTE + """,
open_ AS (SELECT a AS person, b AS other, mutual FROM sug WHERE a <> b
          UNION ALL SELECT b, a, mutual FROM sug WHERE a <> b),
link AS (SELECT src AS person, dst AS friend, coalesce(co_listed, 0) AS c
         FROM arc LEFT JOIN cc ON cc.a = greatest(src, dst) AND cc.b = least(src, dst)),
ahead AS (SELECT l.person, l.friend, l.c, count(o.other) AS better
          FROM link l LEFT JOIN open_ o ON o.person = l.person
            AND (o.mutual > l.c OR (o.mutual = l.c AND o.other < l.friend))
          GROUP BY ALL)
SELECT person, count(*)::BIGINT AS links, count(*) FILTER (WHERE c > 0)::BIGINT AS co_listed,
       count(*) FILTER (WHERE c > 0 AND better < 10)::BIGINT AS found
FROM ahead GROUP BY person"""

FRIEND_DEGREES_SQL = _ADJ_CTE + """,
o AS (SELECT owner, count(*) AS lines, sum(len(friends)) AS listed FROM adj GROUP BY owner),
d AS (SELECT owner, count(DISTINCT friend) AS distinct_friends FROM lst GROUP BY owner),
lb AS (SELECT friend AS owner, count(DISTINCT owner) AS listed_by FROM lst
       WHERE owner <> friend GROUP BY friend)
SELECT owner, lines::BIGINT AS lines, listed::BIGINT AS listed,
       COALESCE(distinct_friends, 0)::BIGINT AS distinct_friends,
       COALESCE(listed_by, 0)::BIGINT AS listed_by
FROM o LEFT JOIN d USING (owner) LEFT JOIN lb USING (owner)"""

ASYMMETRIC_LINKS_SQL = _ADJ_CTE + """,
l AS (SELECT DISTINCT owner, friend FROM lst WHERE owner <> friend)
SELECT owner, friend FROM l
WHERE NOT EXISTS (SELECT 1 FROM l r WHERE r.owner = l.friend AND r.friend = l.owner)"""

SUGGEST_FRIENDS_DISTINCT_SQL = _ADJ_CTE + """,
w AS (SELECT x.dst AS a, y.dst AS b, count(*) AS mutual FROM arc x JOIN arc y
      ON x.src = y.src AND x.dst > y.dst GROUP BY x.dst, y.dst)
SELECT a, b, mutual::BIGINT AS mutual FROM w WHERE (a, b) NOT IN (SELECT (a, b) FROM e)"""

TRIANGLE_COUNTS_SQL = _ADJ_CTE + """,
deg AS (SELECT src AS person, count(*) AS links FROM arc GROUP BY src),
tri AS (SELECT x.src AS person, count(*) AS t FROM arc x JOIN arc y ON x.src = y.src AND x.dst > y.dst
        JOIN e ON e.a = x.dst AND e.b = y.dst GROUP BY x.src)
SELECT person, COALESCE(links, 0)::BIGINT AS links, COALESCE(t, 0)::BIGINT AS triangles
FROM ppl LEFT JOIN deg USING (person) LEFT JOIN tri USING (person)"""

FRIENDS_OF_FRIENDS_REACH_SQL = _ADJ_CTE + """,
deg AS (SELECT src AS person, count(*) AS links FROM arc GROUP BY src),
two AS (SELECT src AS person, dst AS other FROM arc
        UNION SELECT x.dst, y.dst FROM arc x JOIN arc y ON x.src = y.src AND x.dst <> y.dst),
cnt AS (SELECT person, count(*) AS n FROM two GROUP BY person)
SELECT person, COALESCE(links, 0)::BIGINT AS direct, COALESCE(n, 0)::BIGINT AS within_two
FROM ppl LEFT JOIN deg USING (person) LEFT JOIN cnt USING (person)"""

"""Friend lists: adjacency parsing, direct and co-listed pairs, and friend suggestions.

A line ``owner friend friend ...`` is split at U+0020 only; a TAB or any other character belongs to
a name. Lines are never merged, even for one owner, and nothing is cleaned: a friend listed twice
and an owner listing itself are kept. Pairs are unordered, written ``a >= b`` in UTF-8 byte order.

* a *direct* pair is an owner with one listed friend;
* a *co-listed* pair is two friends at positions ``i < j`` of one line (``(x, x)`` for a repeat).

A suggestion is a pair co-listed at least once and direct nowhere, scored by its co-listings.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linecraft.functions.pairs import unordered_pair
from linecraft.functions.text import space_fields
from linecraft.operators.relational import top_n_per_group


#: Friends of one line that a row pairs with as many others of it.
LINE_BLOCK = 512
#: Pairs that one task counts.
PAIRS_PER_TASK = 1_000_000
#: Pairs whose names one task sends to the tasks that count them. It holds them all before it writes them.
PAIRS_PER_SENDER = 4_000_000


def parse_adjacency(lines: DataFrame, line: str = "line") -> DataFrame:
    """``(path, offset, owner, friends)``; lines without a field give no row.

    ``friends`` keeps line order, repeats and the owner itself; it is empty for a lone owner.
    """
    split = lines.withColumn("_f", space_fields(line)).filter(F.size("_f") > 0)
    return split.select(
        "path", "offset",
        F.get(F.col("_f"), 0).alias("owner"),
        F.slice(F.col("_f"), 2, F.size("_f") - 1).alias("friends"),
    )


def listings(adjacency: DataFrame) -> DataFrame:
    """``(owner, friend)``, one row per listed friend of every line."""
    return adjacency.select("owner", F.explode("friends").alias("friend"))


def direct_pairs(adjacency: DataFrame) -> DataFrame:
    """``(a, b)``, one unordered pair per owner and listed friend."""
    a, b = unordered_pair(F.col("owner"), F.col("friend"))
    return listings(adjacency).select(a.alias("a"), b.alias("b"))


def spread_lines(adjacency: DataFrame, pairs: float = 0) -> DataFrame:
    """Spread friend lines evenly over tasks, at least one for every ``PAIRS_PER_SENDER`` of their ``pairs``.

    A line of ``d`` friends expands into ``d (d - 1) / 2`` co-listed pairs, so the cost of a task
    depends on which lines it holds, not on its input bytes. Spreading the lines before the
    expansion moves only the lines (linear in the input) and balances the quadratic work. The
    spread is round-robin rather than hashed on a key: repeated copies of one line share every
    key, and a delivery repeated many times would otherwise land in a single task. Spark sorts
    each input partition before a round-robin shuffle, so a retried task sends every row to the
    same place again. There are at least ``spark.sql.shuffle.partitions`` tasks and as many as the input
    has; the count is explicit, so
    adaptive execution does not merge the small input back into a few tasks.
    """
    shuffled = int(adjacency.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = 0 if adjacency.isStreaming else adjacency.rdd.getNumPartitions()
    return adjacency.repartition(max(shuffled, tasks, math.ceil(pairs / PAIRS_PER_SENDER)))


def co_listed_groups(adjacency: DataFrame, both: bool = False, pairs: float = 0) -> DataFrame:
    """``(a, others, owner)``: each friend of a line with the friends of it that sort before them.

    Every two positions of one friend list are in one group exactly once; a repeated friend has itself among
    the others. With ``both``, the others are all friends of the line, ``a`` included.

    Every line is cut into blocks of ``LINE_BLOCK`` friends, and each pair of blocks becomes a row that
    is spread over the tasks by itself (see :func:`spread_lines`), so a long line is the work of many tasks.
    """
    last = F.floor((F.size("friends") - 1) / LINE_BLOCK).cast("int")
    cut = adjacency.filter(F.size("friends") > 1).select(
        "owner", F.sort_array("friends").alias("friends"), last.alias("_last"),
        F.explode(F.sequence(F.lit(0), last)).alias("_c"))
    cut = cut.select("owner", "friends", "_c", F.explode(F.sequence(F.lit(0), "_last" if both else "_c")).alias("_b"))

    def block(number: str) -> Column:
        return F.slice("friends", F.col(number) * LINE_BLOCK + 1, F.lit(LINE_BLOCK))

    blocks = spread_lines(cut.select(
        "owner", block("_b").alias("others"), F.when(F.col("_b") != F.col("_c"), block("_c")).alias("_names")), pairs)
    named = blocks.select("owner", "others", F.isnull("_names").alias("_own"), F.posexplode(
        F.coalesce("_names", "others")).alias("_i", "a"))
    if both:
        return named.select("a", "others", "owner")
    before = F.when(F.col("_own"), F.slice("others", F.lit(1), F.col("_i"))).otherwise(F.col("others"))
    return named.filter(~F.col("_own") | (F.col("_i") > 0)).select("a", before.alias("others"), "owner")


def direct_groups(adjacency: DataFrame, both: bool = False, pairs: float = 0) -> DataFrame:
    """``(a, others)``: the direct pairs, those of an owner in one row for each line.

    The others sort before ``a`` or are equal to it. With ``both``, each pair comes from both sides.
    """
    lines = spread_lines(adjacency.select("owner", "friends"), pairs)
    before, after = F.col("friends"), F.col("friends")
    if not both:
        before = F.filter("friends", lambda friend: friend <= F.col("owner"))
        after = F.filter("friends", lambda friend: friend > F.col("owner"))
    of_owner = F.array(F.struct(F.col("owner").alias("a"), before.alias("others")))
    of_friends = F.transform(after, lambda friend: F.struct(friend.alias("a"), F.array("owner").alias("others")))
    return lines.select(F.inline(F.concat(of_owner, of_friends)))


def gathered_pairs(adjacency: DataFrame, direct: bool = True, both: bool = False) -> DataFrame:
    """``(first, a, b, owner, listed)``: co-listed pairs and, with ``direct``, direct ones, which have ``listed = 1``.

    With ``both``, each pair of different names comes from both sides. All pairs of one ``a`` are in one task, so
    aggregations by ``first``, ``a`` and more move no rows. ``first`` is the part of ``a`` before its first ``-``.
    The tasks have ascending ranges of it, so the labels ``a-b`` ascend from task to task too.

    Only the groups of :func:`co_listed_groups` are moved, which name ``a`` once for many pairs. Those of one line
    repeat its friends and often lie side by side, where they compress well. There is a task for every
    ``PAIRS_PER_TASK`` pairs.
    """
    n = F.size("friends").cast("double")
    pairs = adjacency.agg(F.sum(n * (n + 1) / (1 if both else 2))).first()[0] or 0
    groups = co_listed_groups(adjacency, both, pairs).withColumn("listed", F.lit(0))
    if direct:
        groups = groups.unionByName(direct_groups(adjacency, both, pairs).select(
            "a", "others", F.lit(None).cast("string").alias("owner"), F.lit(1).alias("listed")))
    tasks = max(int(adjacency.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(pairs / PAIRS_PER_TASK))
    first = F.concat(F.substring_index("a", "-", 1), F.lit("-"))
    gathered = groups.withColumn("first", first).repartitionByRange(tasks, "first").select(
        "first", "a", F.explode("others").alias("b"), "owner", "listed")
    return gathered.filter(F.col("a") != F.col("b")) if both else gathered


def direct_pair_counts(adjacency: DataFrame) -> DataFrame:
    """``(a, b, listings)``: how often each direct pair is listed, by either side."""
    return direct_pairs(adjacency).groupBy("a", "b").agg(F.count("*").alias("listings"))


def co_listing_counts(adjacency: DataFrame) -> DataFrame:
    """``(a, b, co_listed)``: co-listings per pair, before direct links are removed."""
    return gathered_pairs(adjacency, direct=False).groupBy("first", "a", "b").agg(
        F.count("*").alias("co_listed")).drop("first")


def exclude_pairs(candidates: DataFrame, direct: DataFrame, by: str | None = None) -> DataFrame:
    """Candidates ``(a, b, ...)`` whose pair never occurs in ``direct`` ``(a, b)``, either side.

    With ``by``, a column of both sides that depends on the pair alone, equal candidates become one row
    ``(a, b, times)``. One aggregation counts and excludes them, and moves no rows if both sides are partitioned by it.
    """
    if by is None:
        return candidates.join(direct.select("a", "b"), on=["a", "b"], how="left_anti")
    tagged = candidates.select(by, "a", "b", F.lit(0).alias("_direct")).unionAll(
        direct.select(by, "a", "b", F.lit(1).alias("_direct")))
    counted = tagged.groupBy(by, "a", "b").agg(F.max("_direct").alias("_direct"), F.count("*").alias("times"))
    return counted.filter(F.col("_direct") == 0).select("a", "b", "times")


def pair_stats(adjacency: DataFrame, both: bool = False) -> DataFrame:
    """``(first, a, b, listings, co_listed)`` for every pair that is direct or co-listed.

    Direct and co-listed pairs are tagged and aggregated together where :func:`gathered_pairs` puts them, which
    does the count and the direct-link test that an anti join would otherwise need.
    """
    return gathered_pairs(adjacency, both=both).groupBy("first", "a", "b").agg(
        F.sum("listed").alias("listings"), F.sum(1 - F.col("listed")).alias("co_listed"))


def suggest_friends(adjacency: DataFrame) -> DataFrame:
    """``(a, b, mutual)``: pairs co-listed at least once and never directly linked.

    The tasks have ascending ranges of the labels ``a-b``.
    """
    stats = pair_stats(adjacency)
    return stats.filter((F.col("listings") == 0) & (F.col("co_listed") > 0)).select(
        "a", "b", F.col("co_listed").alias("mutual"))


def linked_pair_mutuals(adjacency: DataFrame) -> DataFrame:
    """``(a, b, co_listed, listings)`` for pairs both direct and co-listed: what suggestions drop."""
    stats = pair_stats(adjacency)
    return stats.filter((F.col("listings") > 0) & (F.col("co_listed") > 0)).select(
        "a", "b", "co_listed", "listings")


def suggestion_mutual_names(adjacency: DataFrame) -> DataFrame:
    """``(a, b, mutual, via)``: each suggestion with the owners of the lines that co-list it.

    ``via`` has one entry per co-listing, sorted by UTF-8 bytes, so its size equals ``mutual``. Direct listings
    have no owner. One aggregation does the direct-link test and the owner list, where :func:`gathered_pairs`
    puts the pairs.
    """
    per_pair = gathered_pairs(adjacency).groupBy("first", "a", "b").agg(
        F.max("listed").alias("_listed"), F.sort_array(F.collect_list("owner")).alias("via"))
    return per_pair.filter(F.col("_listed") == 0).select(
        "a", "b", F.size("via").cast("bigint").alias("mutual"), "via")


def suggestions_top_n(suggestions: DataFrame, n: int = 10, by: tuple[str, ...] = ("person",)) -> DataFrame:
    """``(person, rank, suggested, mutual)``: each person's best ``n`` suggestions.

    Ranked by mutual count descending, then suggested name ascending. ``suggestions`` has either pairs
    ``(a, b, mutual)``, which suggest each side to the other, or rows ``(person, suggested, mutual)``. ``(x, x)`` suggests nothing.
    """
    if "person" not in suggestions.columns:
        sides = F.array(F.struct(F.col("a").alias("person"), F.col("b").alias("suggested")),
                        F.struct(F.col("b").alias("person"), F.col("a").alias("suggested")))
        suggestions = suggestions.filter(F.col("a") != F.col("b")).select(F.inline(sides), "mutual")
    ranked = top_n_per_group(suggestions, by, [F.col("mutual").desc(), F.col("suggested").asc()], n)
    return ranked.select("person", F.col("rank").cast("int").alias("rank"), "suggested", "mutual")


def best_suggestions(adjacency: DataFrame, n: int = 10) -> DataFrame:
    """:func:`suggestions_top_n` of friend lists, ranked where the pairs of each person are counted."""
    stats = pair_stats(adjacency, both=True)
    found = stats.filter((F.col("listings") == 0) & (F.col("co_listed") > 0)).select(
        "first", F.col("a").alias("person"), F.col("b").alias("suggested"), F.col("co_listed").alias("mutual"))
    return suggestions_top_n(found, n, by=("first", "person"))


def suggestion_backtest(adjacency: DataFrame, n: int = 10) -> DataFrame:
    """``(person, links, co_listed, found)``: how many existing links the suggestions would have found.

    A linked person counts as found if they would rank among the first ``n`` suggestions with that one link
    unknown, which is the case when fewer than ``n`` of the present suggestions come before them.
    """
    stats = pair_stats(adjacency, both=True)
    linked = F.col("listings") > 0
    ranks = Window.partitionBy("first", "a").orderBy(F.col("co_listed").desc(), "b").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = stats.withColumn("_ahead", F.count_if(~linked).over(ranks))
    listed = F.col("co_listed") > 0
    return ranked.filter(linked).groupBy("first", F.col("a").alias("person")).agg(
        F.count("*").alias("links"), F.count_if(listed).alias("co_listed"),
        F.count_if(listed & (F.col("_ahead") < n)).alias("found")).drop("first")


def friend_degrees(adjacency: DataFrame) -> DataFrame:
    """Per owner: ``lines``, ``listed`` (friends over all lines), ``distinct_friends`` and
    ``listed_by`` (distinct other owners whose lines list this owner)."""
    owners = adjacency.groupBy("owner").agg(
        F.count("*").alias("lines"), F.sum(F.size("friends")).cast("bigint").alias("listed"))
    distinct = listings(adjacency).distinct()
    friends = distinct.groupBy("owner").agg(F.count("*").alias("distinct_friends"))
    listed_by = distinct.filter(F.col("owner") != F.col("friend")).groupBy("friend").agg(
        F.count("*").alias("listed_by")).withColumnRenamed("friend", "owner")
    joined = owners.join(friends, "owner", "left").join(listed_by, "owner", "left")
    return joined.select(
        "owner", "lines", "listed",
        F.coalesce("distinct_friends", F.lit(0)).cast("bigint").alias("distinct_friends"),
        F.coalesce("listed_by", F.lit(0)).cast("bigint").alias("listed_by"),
    )


def asymmetric_links(adjacency: DataFrame) -> DataFrame:
    """``(owner, friend)``: listings (friend other than the owner) that the friend never returns."""
    listed = listings(adjacency).filter(F.col("owner") != F.col("friend")).distinct()
    reverse = listed.select(F.col("friend").alias("owner"), F.col("owner").alias("friend"))
    return listed.join(reverse, on=["owner", "friend"], how="left_anti")

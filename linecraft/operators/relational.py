"""Generic relational building blocks: keyed sums, ordered output, per-group top-n."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def lookup_join(df: DataFrame, lookup: DataFrame, on: str, missing: str = "error") -> DataFrame:
    """Many-to-one equi-join of ``df`` to a small ``lookup`` keyed by ``on``.

    Keys compare exactly. ``missing`` says what happens to a row whose key the lookup lacks:
    ``"error"`` fails the job, ``"drop"`` removes the row and ``"keep"`` keeps it with NULL
    lookup columns. The lookup must have one row per key. Spark broadcasts it when its estimated
    size is under the broadcast threshold and shuffles both sides otherwise.
    """
    if missing not in ("error", "drop", "keep"):
        raise ValueError("missing must be 'error', 'drop' or 'keep'")
    if missing == "drop":
        return df.join(lookup, on=on, how="inner")
    marked = lookup.withColumn("_found", F.lit(True))
    joined = df.join(marked, on=on, how="left")
    if missing == "error":
        joined = joined.filter(
            F.when(F.col("_found").isNull(),
                   F.raise_error(F.concat(F.lit("no lookup entry for key "),
                                          F.coalesce(F.col(on).cast("string"), F.lit("NULL")))))
            .otherwise(F.lit(True)))
    return joined.drop("_found")


def sum_by_key(df: DataFrame, key: str | Sequence[str], value: str | None = None,
               name: str = "total") -> DataFrame:
    """Sum ``value`` per key, or count rows when ``value`` is None.

    Spark plans a partial (map-side) aggregation before the shuffle, so a hot key costs one row
    per map task, not one row per occurrence.
    """
    keys = [key] if isinstance(key, str) else list(key)
    agg = F.count("*") if value is None else F.sum(value)
    return df.groupBy(*keys).agg(agg.alias(name))


def order_by_key(df: DataFrame, *order: str | Column) -> DataFrame:
    """A total order on the given columns; strings compare by their UTF-8 bytes.

    Planned as a range shuffle, so the sort is spread over many tasks and the output files are
    ordered by range.
    """
    return df.orderBy(*order)


def sort_within_groups(df: DataFrame, group: Sequence[str], order: Sequence[str | Column],
                       partitions: int | None = None) -> DataFrame:
    """Keep each group's rows together and sorted, without a global sort.

    Rows are range-partitioned on the group and order columns, so one large group is split over
    several tasks in order instead of landing in a single task.
    """
    keys = [F.col(g) for g in group] + [F.col(o) if isinstance(o, str) else o for o in order]
    parts = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    return parts.sortWithinPartitions(*keys)


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
                    rank: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group in the given order, numbered 1..n in ``rank``.

    ``row_number() <= n`` is planned with a partial group limit before the shuffle, so at most
    ``n`` rows per group and map task cross the network.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= n)


def multiset_difference(first: DataFrame, second: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(*columns, first_count, second_count)``: rows that both inputs don't hold equally often.

    Both are counted in one aggregation, which merges repeats before the shuffle. Nulls equal nulls.
    """
    sides = [df.select(*columns, F.lit(a).alias("_first"), F.lit(1 - a).alias("_second"))
             for a, df in ((1, first), (0, second))]
    counts = sides[0].unionByName(sides[1]).groupBy(*columns).agg(
        F.sum("_first").alias("first_count"), F.sum("_second").alias("second_count"))
    return counts.filter(F.col("first_count") != F.col("second_count"))


def fence(df: DataFrame, computed: Sequence[str]) -> DataFrame:
    """Compute the ``computed`` columns once, before any later filter or aggregate uses them.

    Catalyst substitutes a computed column's expression into every filter and aggregate that
    references it, so an expensive parse referenced several times would run several times per
    row. The computed columns pass through a one-row generator, which keeps them as plain inputs
    for everything downstream; the other columns pass beside it, so unused ones are still pruned
    from the scan. The generator runs inside whole-stage code generation and costs no shuffle.
    """
    others = [c for c in df.columns if c not in computed]
    return df.select(*others, F.inline(F.array(F.struct(*[F.col(c) for c in computed]))))

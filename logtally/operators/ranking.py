"""Daily top-N rankings over per-day counts.

Within a day group (all NULL days form one group) rows are ordered by count
descending, then by the key columns ascending by code point, and the first N
are kept.  The key tie-break makes the result repeatable: ties at the cut
never add rows and the input order or partitioning never changes which row
survives.

The ranking is a ``row_number`` window over ``accessDate``.  For N up to
``spark.sql.optimizer.windowGroupLimitThreshold`` (1000 by default) Spark
plans a partial ``WindowGroupLimit`` before the shuffle, so every task sends
at most N rows per day however skewed the days are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.operators.counts import PAIR_KEYS

REPORT_COLUMNS = ("hostname", "url", "accessDate", "count")


def check_top_n(n: object) -> int:
    """Validate N before any data is read: a whole number of at least 1."""
    if isinstance(n, bool) or not isinstance(n, int):
        raise ValueError(f"N must be a whole number, got {n!r}")
    if n < 1:
        raise ValueError(f"N must be at least 1, got {n}")
    return n


def day_order(keys: Sequence[str]) -> list:
    """Rank order inside a day: count descending, then keys ascending."""
    return [F.col("count").desc(), *[F.col(k).asc() for k in keys]]


def group_limit_threshold(spark) -> int:
    """Largest N for which Spark trims each task's rows before the day shuffle."""
    return int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold", "1000"))


def rank_within_day(
    counts: DataFrame, n: int, keys: Sequence[str] = PAIR_KEYS, threshold: int | None = None
) -> DataFrame:
    """The first ``n`` rows of every day with their 1-based ``rank`` (INT).

    Up to the group-limit threshold this is a ``row_number`` window whose
    partial limit bounds what each task sends.  Above it a window would sort
    every day inside a single task, so the ranks are computed by
    ``rank_by_range`` instead, which splits heavy days over many tasks.
    """
    n = check_top_n(n)
    if threshold is None:
        threshold = group_limit_threshold(counts.sparkSession)
    if n > threshold:
        ranked = rank_by_range(counts, keys).where(F.col("rank") <= n)
        return ranked.withColumn("rank", F.col("rank").cast("int"))  # after the filter: a day may have more rows than an INT counts
    window = Window.partitionBy("accessDate").orderBy(*day_order(keys))
    return counts.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= n)


def rank_by_range(counts: DataFrame, keys: Sequence[str] = PAIR_KEYS, partitions: int | None = None) -> DataFrame:
    """Rank (BIGINT) every row within its day without gathering a day into one task.

    Rows are range-partitioned and sorted by (day, rank order), so a heavy day
    spans several partitions, each holding a contiguous run of its ranks.  A
    row's rank is its position within its partition's run of that day plus the
    number of that day's rows in earlier partitions; those offsets come from a
    small table with one row per (partition, day).  The numbered rows are
    checkpointed so both uses see the same numbering.
    """
    spark = counts.sparkSession
    order = [F.col("accessDate").asc_nulls_first(), *day_order(keys)]
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (
        counts.repartitionByRange(partitions, *order)
        .sortWithinPartitions(*order)
        .withColumn("_id", F.monotonically_increasing_id())
        .checkpoint()
        .withColumn("_part", F.shiftright("_id", 33))
        .withColumn("_pos", F.col("_id").bitwiseAND((1 << 33) - 1))
    )
    runs = numbered.groupBy("_part", "accessDate").agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy("accessDate").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).select(
        F.col("_part").alias("_rpart"), F.col("accessDate").alias("_rday"), "_first", "_before"
    )
    joined = numbered.join(
        runs, (numbered["_part"] == runs["_rpart"]) & numbered["accessDate"].eqNullSafe(runs["_rday"])
    )
    rank = (F.col("_pos") - F.col("_first") + F.col("_before") + 1)
    return joined.select(*counts.columns, rank.alias("rank"))


def top_n_per_day(counts: DataFrame, n: int, keys: Sequence[str] = PAIR_KEYS) -> DataFrame:
    """The ``n`` highest-count rows of every day, columns as in ``counts``."""
    return rank_within_day(counts, n, keys).drop("rank")


def ranked_report(counts: DataFrame, n: int, keys: Sequence[str] = PAIR_KEYS) -> DataFrame:
    """Top ``n`` rows per day as (accessDate, rank, keys..., count)."""
    return rank_within_day(counts, n, keys).select("accessDate", "rank", *keys, "count")


def nest_by_day(ranked: DataFrame, keys: Sequence[str] = PAIR_KEYS) -> DataFrame:
    """One row per day holding that day's rows as a list in rank order.

    Input is the output of ``rank_within_day``; each day holds at most N rows,
    so every collected list is bounded by N.
    """
    fields = [*keys, "accessDate", "count"]
    ordered = F.array_sort(F.collect_list(F.struct("rank", *fields)))
    return ranked.groupBy("accessDate").agg(
        F.transform(ordered, lambda e: F.struct(*[e[f].alias(f) for f in fields])).alias("top")
    )


def unnest_days(nested: DataFrame) -> DataFrame:
    """Flatten day lists back to one row per element; an empty list gives none."""
    return nested.select(F.inline("top"))


def report_row_count(report: DataFrame) -> DataFrame:
    """One row with ``n_rows``, the number of rows of a report."""
    return report.agg(F.count(F.lit(1)).alias("n_rows"))

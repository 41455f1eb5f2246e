"""Approximate daily top-N with a bounded count error.

Spark's frequent-items sketch tracks a bounded number of keys per day, so a task
sends one small sketch per day however many distinct keys it read.  An estimate
is off by at most ``error_bound`` of the day's rows, and so a key whose true count
exceeds the N-th largest by more than twice that is always returned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.operators.ranking import check_top_n, top_n_per_day

TRACKED = 10_000


def error_bound(rows_of_day: int, tracked: int = TRACKED) -> float:
    """Largest possible error of any count for a day of ``rows_of_day`` rows."""
    return 3.5 * rows_of_day / tracked


def approx_top_n_per_day(records: DataFrame, n: int, keys: Sequence[str], tracked: int = TRACKED) -> DataFrame:
    """Approximate top ``n`` per day as (keys..., accessDate, est_count).

    ``tracked`` is the number of keys that a day's sketch holds, at least ``n``.
    """
    n = check_top_n(n)
    if tracked < n:
        raise ValueError(f"the number of tracked keys ({tracked}) must be at least N ({n})")
    keyed = records.select("accessDate", F.concat_ws(" ", *keys).alias("key"))  # no token holds a space
    held = keyed.groupBy("accessDate").agg(F.expr(f"approx_top_k(key, {tracked}, {tracked})").alias("held"))
    rows = held.select("accessDate", F.inline("held")).withColumn("parts", F.split("item", " "))
    estimates = rows.select(*[F.col("parts")[i].alias(k) for i, k in enumerate(keys)], "accessDate", F.col("count").cast("bigint").alias("count"))
    return top_n_per_day(estimates, n, keys).withColumnRenamed("count", "est_count")

"""Small summaries stored per day, from which any range of days is answered.

Both kinds can be merged, so new lines change only the summaries of their own
days, and a month costs no more than reading thirty summaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Hosts are counted with 2**14 registers: a standard error of 0.8 per cent in at most 16 KB a day.
HOST_REGISTERS_LOG2 = 14
# Sizes kept per sketch: a percentile's rank is off by more than 0.01 less than once in ten million.
SIZE_ITEMS = 1000


def daily_hosts(records: DataFrame) -> DataFrame:
    """(accessDate, hosts): a mergeable summary of each day's distinct hosts; undated records are left out."""
    dated = records.where(F.col("accessDate").isNotNull())
    return dated.groupBy("accessDate").agg(F.hll_sketch_agg("hostname", F.lit(HOST_REGISTERS_LOG2)).alias("hosts"))


def merged_hosts(summaries: DataFrame) -> DataFrame:
    """One host summary per day from several."""
    return summaries.groupBy("accessDate").agg(F.hll_union_agg("hosts").alias("hosts"))


def unique_hosts(summaries: DataFrame, spans: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """(accessDate, days, est_hosts): distinct hosts of the ``days`` calendar days that end with each stored day."""
    ends = summaries.select("accessDate", F.explode(F.array(*map(F.lit, spans))).alias("days"))
    wanted = ends.select("accessDate", "days", F.explode(F.expr("transform(sequence(0, days - 1), i -> date_sub(accessDate, i))")).alias("day"))
    stored = summaries.select(F.col("accessDate").alias("day"), "hosts")
    return wanted.join(stored, "day").groupBy("accessDate", "days").agg(F.hll_sketch_estimate(F.hll_union_agg("hosts")).alias("est_hosts"))


def daily_sizes(requests: DataFrame, keys: Sequence[str] = ("url",)) -> DataFrame:
    """(keys..., accessDate, responses, total_bytes, max_bytes, sizes) of the requests whose ``bytes`` are known."""
    return requests.where(F.col("bytes").isNotNull()).groupBy(*keys, "accessDate").agg(
        F.count(F.lit(1)).alias("responses"),
        F.sum(F.col("bytes").cast("decimal(28,0)")).alias("total_bytes"),
        F.max("bytes").alias("max_bytes"),
        F.kll_sketch_agg_bigint("bytes", F.lit(SIZE_ITEMS)).alias("sizes"),
    )


def merged_sizes(summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Size summaries combined over all rows of the same ``keys``, for example over a range of days."""
    return summaries.groupBy(*keys).agg(
        F.sum("responses").alias("responses"),
        F.sum("total_bytes").alias("total_bytes"),
        F.max("max_bytes").alias("max_bytes"),
        F.kll_merge_agg_bigint("sizes").alias("sizes"),
    )


def typical_sizes(summaries: DataFrame) -> DataFrame:
    """``summaries`` with the 50th and 95th percentile of the sizes in place of the sketch."""
    percentile = lambda p: F.kll_sketch_get_quantile_bigint("sizes", F.lit(p))
    kept = [c for c in summaries.columns if c not in ("sizes", "total_bytes", "max_bytes")]
    return summaries.select(
        *kept, F.col("total_bytes").cast("decimal(38,0)").alias("total_bytes"), "max_bytes", percentile(0.5).alias("p50_bytes"), percentile(0.95).alias("p95_bytes")
    )

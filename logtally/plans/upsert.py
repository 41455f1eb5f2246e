"""A daily top-N report table kept current as batches of log lines land.

A batch's counts are added to the stored counts of the same keys, and only these
new totals are appended to the counts table; only its files of the batch's days
are read, and their rows are shuffled once, together with the batch's.  The days
a batch touches -- the NULL day included -- are re-ranked and only those day
partitions of the report table are replaced; other days keep their rows and
files.  Applying the latest batch again writes the same rows, so a retried batch
is never counted twice.
Batch ids must increase from one batch to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.operators import counts, records
from logtally.streaming.daily import DailyCountsTable, day_filter, days_of


class DailyTopPairsTable:
    """The report table at ``report_path`` with its counts at ``counts_path``."""

    def __init__(self, counts_path: str, report_path: str, n: int = 5):
        self._table = DailyCountsTable(counts_path, counts.PAIR_KEYS, report_path, n)

    def apply(self, lines: DataFrame, batch_id: int) -> None:
        """Merge one batch of raw lines (column ``line``) into the report."""
        added = counts.daily_counts(records.clean_records(lines)).withColumnRenamed("count", "added").checkpoint()
        days = days_of(added)
        if not days:
            return
        stored = self._table.counts.versions(lines.sparkSession, batch_id).where(F.col("batch_id") < int(batch_id)).where(day_filter(days))
        both = stored.drop("batch_id").withColumn("added", F.lit(0)).unionByName(added.withColumn("count", F.lit(0)))
        # Stored counts only rise: the largest is the current one.
        totals = both.groupBy(*counts.PAIR_KEYS, "accessDate").agg(F.max("count").alias("count"), F.sum("added").alias("added"))
        changed = totals.where("added > 0").withColumn("count", F.col("count") + F.col("added"))
        self._table.publish(changed, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._table.read_report(spark)

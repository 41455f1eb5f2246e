"""Daily counts and rankings kept current while log lines stream in.

Spark's streaming aggregation keeps the count of every (keys, written day), so a
late line raises its own day's count and none is dropped for being late.  Each
micro-batch appends only the counts it changed, as absolute numbers, to the
*counts table* (see ``logtally.sinks.changes``).  Counts only ever rise, so the
current count of a key is its largest, and a batch that Spark replays after a
failure rewrites its folder with the same rows.

The *report table* holds each day's top rows.  A day's new ranking can only hold
rows of its old one and rows that the batch changed, so no other count is read,
and only the days a batch touched are replaced.  As counts only rise, a row that
leads its day now also led it among the rows of the batch that last changed it:
each task passes on its few leading rows, and the others are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logtally.operators import counts, ranking, records
from logtally.sinks import tables as table_sinks
from logtally.sinks.changes import ChangeTable, read_or_empty

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
# Counts on disk; a batch uploads only its changes, and no lookup precedes a write just to keep a row total.
STATE_SETTINGS = {
    STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def day_filter(days: list) -> F.Column:
    """Predicate selecting the given days (None meaning the NULL day)."""
    dated = [d for d in days if d is not None]
    parts = []
    if dated:
        parts.append(F.col("accessDate").isin(dated))
    if len(dated) < len(days):
        parts.append(F.col("accessDate").isNull())
    return reduce(lambda a, b: a | b, parts)


def days_of(rows: DataFrame) -> list:
    """The distinct days of ``rows``, the NULL day as None."""
    return [row.accessDate for row in rows.select("accessDate").distinct().collect()]


class DailyCountsTable:
    """The counts table at ``counts_path`` and, if ``report_path`` is given, each day's top ``n``.

    Both belong to one stream, or to one series of batches with increasing ids.
    Another ``n`` needs another ``report_path``.
    """

    def __init__(self, counts_path: str, keys: Sequence[str] = counts.PAIR_KEYS, report_path: str | None = None, n: int = 5):
        self.keys = tuple(keys)
        self.report_path = report_path
        self.n = ranking.check_top_n(n)
        self.schema = ", ".join([*(f"{k} string" for k in self.keys), "count bigint", "accessDate date"])
        self.counts = ChangeTable(counts_path, self.schema, "accessDate", self._latest)

    def _latest(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys, "accessDate").agg(F.max("count").alias("count"))

    def read_counts(self, spark: SparkSession, days: list | None = None) -> DataFrame:
        """The current counts (keys, accessDate, count), of some days or all."""
        return self.counts.read(spark, day_filter(days) if days else None)

    def read_report(self, spark: SparkSession) -> DataFrame:
        """The published ranking (keys, accessDate, count)."""
        return read_or_empty(spark, self.report_path, self.schema).select(*self.keys, "accessDate", "count")

    def publish(self, changed: DataFrame, batch_id: int) -> None:
        """Append the new absolute counts of a batch (keys, accessDate, count) and re-rank their days."""
        stored = self.counts.write(changed.select(*self.keys, "count", "accessDate"), batch_id)
        if self.report_path:
            self._rank(changed.sparkSession, days_of(stored), batch_id)

    def _rank(self, spark: SparkSession, days: list, batch_id: int) -> None:
        if not days:
            return
        published = self.read_report(spark).where(day_filter(days))
        wanted = F.col("batch_id") == int(batch_id)
        # New days, and days whose replacement was interrupted, are ranked from all their counts.
        unranked = list(set(days) - set(days_of(published)))
        if unranked:
            wanted = wanted | day_filter(unranked)
        candidates = self._leading(self.counts.versions(spark, batch_id).where(wanted)).unionByName(published)
        top = ranking.top_n_per_day(self._latest(candidates), self.n, self.keys)
        table_sinks.replace_days(top.checkpoint(), self.report_path)

    def _leading(self, versions: DataFrame) -> DataFrame:
        """The ``n`` highest counts of each batch and day; all counts if ``n`` is too large for tasks to leave any out."""
        if self.n <= ranking.group_limit_threshold(versions.sparkSession):
            in_batch = Window.partitionBy("batch_id", "accessDate").orderBy(*ranking.day_order(self.keys))
            versions = versions.withColumn("rank", F.row_number().over(in_batch)).where(F.col("rank") <= self.n)
        return versions.select(*self.keys, "accessDate", "count")


def start_daily_counts_stream(
    lines: DataFrame,
    table: DailyCountsTable,
    checkpoint_path: str,
    available_now: bool = False,
    processing_time: str | None = None,
    name: str | None = None,
    line_col: str = "line",
) -> StreamingQuery:
    """Start a streaming query that keeps ``table`` current with the lines of a streaming DataFrame.

    The checkpoint keeps the source's progress and the counts, so a restarted
    query resumes where it stopped.  Counts are held in RocksDB, on disk, unless
    the session names another state store; their number of partitions is the
    ``spark.sql.shuffle.partitions`` of the first start.  ``name`` names the
    query in Spark's progress reports.
    """
    spark = lines.sparkSession
    changed = counts.daily_counts(records.clean_records(lines, line_col), table.keys)
    writer = changed.writeStream.outputMode("update").foreachBatch(table.publish).option("checkpointLocation", checkpoint_path)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    if spark.conf.get(STATE_STORE, None):
        return writer.start()
    unset = [setting for setting in STATE_SETTINGS if spark.conf.get(setting, None) is None]
    for setting in unset:  # read when the query starts
        spark.conf.set(setting, STATE_SETTINGS[setting])
    try:
        return writer.start()
    finally:
        for setting in unset:
            spark.conf.unset(setting)


def start_quarantine_stream(
    lines: DataFrame,
    quarantine_path: str,
    checkpoint_path: str,
    keep: Sequence[str] = ("file_name", "line_no"),
    available_now: bool = False,
) -> StreamingQuery:
    """Append every arriving rejected line (NULL as '') to a Parquet quarantine table.

    The file sink commits each batch's files in its metadata log, so after a
    restart no quarantined row is lost or written twice.
    """
    rejected = records.rejected_lines(lines, keep=tuple(keep))
    writer = (
        rejected.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_path)
        .option("path", quarantine_path)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()

"""Host visits kept current while log lines stream in.

The published visits are all the state there is.  A batch's requests are reduced
to the hosts' active slots, and these are merged with the published visits of the
same hosts that lie close enough: a late request may begin a visit, extend one at
either end or join several.  Only visits that a batch changed are written, so
each batch's folder is also the list of its new and corrected visits.

A visit that begins earlier than it did, or that became part of another, is
withdrawn: its old start is written again with no requests.  A start that has
been withdrawn never comes back, and a visit's end only moves forward, so the
newest version of a start is the one that counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logtally.operators.requests import typed_requests
from logtally.operators.visits import IDLE_SECONDS, active_slots, visit_slots
from logtally.sinks.changes import BATCHES_PER_SPAN, ChangeTable

_SCHEMA = "hostname string, started_at timestamp, ended_at timestamp, requests bigint, end_day int"


def _newest(versions: DataFrame) -> DataFrame:
    newest = F.max_by(F.struct("ended_at", "requests", "end_day"), "batch_id").alias("newest")
    return versions.groupBy("hostname", "started_at").agg(newest).select("hostname", "started_at", "newest.*").where("requests > 0")


def _end_day(instant) -> F.Column:
    """Days since 1970 in UTC, whatever the session's time zone."""
    return F.floor(F.unix_seconds(instant) / F.lit(86_400)).cast("int")


class HostVisitsTable:
    """The visits table at ``path``, belonging to one stream."""

    def __init__(self, path: str, idle_seconds: int = IDLE_SECONDS, batches_per_span: int = BATCHES_PER_SPAN):
        self.idle_seconds = idle_seconds
        self.changes = ChangeTable(path, _SCHEMA, "end_day", _newest, batches_per_span)

    def read(self, spark: SparkSession) -> DataFrame:
        """The published visits: (hostname, started_at, ended_at, requests)."""
        return self.changes.read(spark).select("hostname", "started_at", "ended_at", "requests")

    def publish(self, lines: DataFrame, batch_id: int) -> None:
        """Merge a batch of raw lines (column ``line``) into the visits."""
        spark = lines.sparkSession
        arrived = active_slots(typed_requests(lines), self.idle_seconds).checkpoint()
        span = arrived.agg(F.min("first_at").alias("first"), F.max("last_at").alias("last")).select(F.unix_seconds("first"), F.unix_seconds("last")).first()
        if span[0] is None:
            return
        earliest, latest = span[0] - self.idle_seconds, span[1] + self.idle_seconds
        # Later versions of a visit end no earlier, so none of them is left out.
        near = (F.col("end_day") >= earliest // 86_400) & (F.col("ended_at") >= F.timestamp_seconds(F.lit(earliest))) & (F.col("started_at") <= F.timestamp_seconds(F.lit(latest)))
        published = self.changes.before(spark, batch_id, near).join(arrived.select("hostname").distinct(), "hostname", "left_semi")
        self.changes.write(self._merged(published, arrived), batch_id)

    def _merged(self, published: DataFrame, arrived: DataFrame) -> DataFrame:
        """The visits that ``arrived`` slots change, and the old starts they withdraw."""
        old = published.select("hostname", F.lit(0).cast("bigint").alias("slot"), F.col("started_at").alias("first_at"), F.col("ended_at").alias("last_at"), "requests", F.col("started_at").alias("was"))
        both = old.unionByName(arrived.withColumn("was", F.lit(None).cast("timestamp")))
        # A published visit spans many slots: what follows in time decides, not the slot.
        numbered = visit_slots(both.withColumn("slot", F.unix_micros("first_at")), self.idle_seconds)
        visits = numbered.groupBy("hostname", "visit").agg(
            F.min("first_at").alias("started_at"), F.max("last_at").alias("ended_at"), F.sum("requests").alias("requests"),
            F.count_if(F.col("was").isNull()).alias("added"), F.collect_set("was").alias("starts"),
        ).where("added > 0")
        withdrawn = F.filter("starts", lambda start: start != F.col("started_at"))
        versions = F.concat(
            F.array(F.struct(F.col("started_at").alias("started_at"), F.col("requests").alias("requests"))),
            F.transform(withdrawn, lambda start: F.struct(start.alias("started_at"), F.lit(0).cast("bigint").alias("requests"))),
        )
        return visits.select("hostname", "ended_at", F.inline(versions)).select("hostname", "started_at", "ended_at", "requests", _end_day("ended_at").alias("end_day"))


def start_host_visits_stream(
    lines: DataFrame, table: HostVisitsTable, checkpoint_path: str, available_now: bool = False, processing_time: str | None = None
) -> StreamingQuery:
    """Start a streaming query that keeps ``table`` current with the lines of a streaming DataFrame.

    No line is dropped for being late.  The checkpoint keeps the source's progress;
    a batch that is repeated after a failure is merged with the visits as they were
    before it, so no request is counted twice.
    """
    writer = lines.select("line").writeStream.foreachBatch(table.publish).option("checkpointLocation", checkpoint_path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()

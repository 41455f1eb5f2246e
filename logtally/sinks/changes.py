"""Tables kept as changes: each batch appends the rows it changed, in a folder of its own.

A reader combines the versions of a row into the current one.  Batches are
grouped into spans; the first batch of a span also stores all current rows, so
reading the table opens the files of one span only, however long it has been
kept, and reading some days opens only those days' files:

    <path>/span=<number>/batch_id=<id, or -1 for the stored rows>/<day>=<day>/

A batch that is written again, as Spark does after a failure, replaces its own
folder.  Folders of earlier spans are no longer read and may be deleted by hand
once no reader is busy with them.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from logtally.sinks.tables import write_by_day

BATCHES_PER_SPAN = 64
_STORED = -1


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``; without rows if it does not exist yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class ChangeTable:
    """The table at ``path``, whose rows have the columns ``schema`` and belong to the day ``day``.

    ``current`` turns all versions of some rows, each with its ``batch_id``, into
    the current rows.  Batch ids must rise from one batch to the next, from 0.
    """

    def __init__(self, path: str, schema: str, day: str, current: Callable[[DataFrame], DataFrame], batches_per_span: int = BATCHES_PER_SPAN):
        self.path = path.rstrip("/")
        self.schema = schema
        self.day = day
        self.current = current
        self.batches_per_span = batches_per_span
        self._begun: int | None = None

    def _span(self, number: int) -> str:
        return f"{self.path}/span={number}"

    def _numbers(self, spark: SparkSession, folder: str, name: str) -> set[int]:
        """The numbers in the sub-folders ``<name>=<number>`` of ``folder`` that hold files."""
        files = read_or_empty(spark, folder, self.schema).inputFiles()
        return {int(found[1]) for file in files if (found := re.search(rf"/{name}=(-?\d+)/", file))}

    def _versions(self, spark: SparkSession, span: int) -> DataFrame:
        return read_or_empty(spark, self._span(span), f"{self.schema}, batch_id bigint")

    def read(self, spark: SparkSession, where=None) -> DataFrame:
        """The current rows; ``where`` picks versions, and must pick all or no versions of a row that it can change."""
        spans = self._numbers(spark, self.path, "span")
        versions = self._versions(spark, max(spans, default=0))
        return self.current(versions if where is None else versions.where(where))

    def before(self, spark: SparkSession, batch_id: int, where=None) -> DataFrame:
        """The rows as they were before a batch, also if it has been written already."""
        earlier = self.versions(spark, batch_id).where(f"batch_id < {int(batch_id)}")
        return self.current(earlier if where is None else earlier.where(where))

    def versions(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """All versions, each with its ``batch_id``, in the span of a batch: enough to know the current rows."""
        self._begin(spark, batch_id)
        return self._versions(spark, batch_id // self.batches_per_span)

    def _begin(self, spark: SparkSession, batch_id: int) -> None:
        """Store the current rows if the batch is the first of its span; once only, as others may be reading them."""
        span = batch_id // self.batches_per_span
        if span != self._begun and not any(0 <= written < batch_id for written in self._numbers(spark, self._span(span), "batch_id")):
            self._store(spark, span)
        self._begun = span

    def _store(self, spark: SparkSession, span: int) -> None:
        """Begin a span with the current rows of the one before it."""
        earlier = [number for number in self._numbers(spark, self.path, "span") if number < span]
        if earlier:
            rows = self.current(self._versions(spark, max(earlier)))
            write_by_day(rows, f"{self._span(span)}/batch_id={_STORED}", self.day)

    def write(self, changed: DataFrame, batch_id: int) -> DataFrame:
        """Append the rows that a batch changed; returns them as stored."""
        spark = changed.sparkSession
        self._begin(spark, batch_id)
        folder = f"{self._span(batch_id // self.batches_per_span)}/batch_id={int(batch_id)}"
        write_by_day(changed, folder, self.day)
        return read_or_empty(spark, folder, self.schema)

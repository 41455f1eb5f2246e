"""Incremental landing of log files that appear in a folder.

A streaming query watches the folder through Spark's file source, listing
new files only by path (file contents are not read by the source).  Each
micro-batch of new paths is fetched on the executors with
``logtally.sources.urls`` -- gzip detected by content, decoded with the
given charset, every line numbered by its position in its file -- and the
lines are written to the lines table in a partition of their own batch.
Rewriting that partition on a replay makes the write idempotent, and the
source's checkpoint makes a restarted query resume with the files it had
not finished, so every file lands exactly once however often the job stops.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logtally.sources import urls

LINES_TABLE_SCHEMA = "file_name string, line_no bigint, line string, batch_id bigint"
# Schema of Spark's binaryFile source; only ``path`` is selected, so contents are never read.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def _folder_uri(folder: str) -> str:
    """The folder as the URI Spark reports for the files under it."""
    if "://" in folder:
        return folder
    if folder.startswith("file:"):
        return "file:///" + folder[len("file:"):].lstrip("/")
    return "file://" + os.path.abspath(folder)


class FileLander:
    """foreachBatch function: fetch the batch's new files and land their lines."""

    def __init__(self, folder: str, lines_path: str, charset: str = "ISO-8859-1"):
        self.prefix = _folder_uri(folder).rstrip("/") + "/"
        self.lines_path = lines_path
        self.charset = charset

    def __call__(self, new_files: DataFrame, batch_id: int) -> None:
        path = F.regexp_replace(F.col("path"), r"^file:/+", "file:///")
        encoded = path
        for character in "% #?":  # file names are not URLs yet; the percent sign comes first
            encoded = F.replace(encoded, F.lit(character), F.lit(f"%{ord(character):02X}"))
        catalogue = new_files.select(
            encoded.alias("url"),
            F.substring(path, len(self.prefix) + 1, 1 << 30).alias("file_name"),
            F.lit(self.charset).alias("charset"),
        )
        lines = urls.fetch_lines(catalogue).withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
        (
            lines.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(self.lines_path)
        )


def start_folder_ingest(
    spark: SparkSession,
    folder: str,
    lines_path: str,
    checkpoint_path: str,
    charset: str = "ISO-8859-1",
    max_files_per_batch: int = 100,
    available_now: bool = False,
) -> StreamingQuery:
    """Start landing every file that appears under ``folder`` into ``lines_path``."""
    new_files = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", max_files_per_batch)
        .load(folder)
        .select("path")
    )
    writer = new_files.writeStream.foreachBatch(FileLander(folder, lines_path, charset)).option(
        "checkpointLocation", checkpoint_path
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_landed_lines(spark: SparkSession, lines_path: str) -> DataFrame:
    """The lines table: file_name, line_no, line."""
    return spark.read.schema(LINES_TABLE_SCHEMA).parquet(lines_path).select("file_name", "line_no", "line")

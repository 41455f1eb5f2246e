"""Table sinks partitioned by the day written in the log.

Tables are Parquet folders with one ``accessDate=...`` sub-folder per day;
rows without a valid day live in Spark's default partition for NULL values
and read back with a NULL ``accessDate``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

DAY_COLUMN = "accessDate"
# Upper bound on rows per written file, so a heavy day is split over several files.
MAX_ROWS_PER_FILE = 5_000_000


def write_by_day(records: DataFrame, path: str, day: str) -> None:
    """Replace the whole table at ``path`` with ``records``, partitioned by the column ``day``.

    Rows are first brought together by day, so the number of files follows the
    size of the table; Spark splits a heavy day over many writers.
    """
    (
        records.hint("rebalance", day)
        .write.mode("overwrite")
        .option("maxRecordsPerFile", MAX_ROWS_PER_FILE)
        .partitionBy(day)
        .parquet(path)
    )


def write_day_partitioned(records: DataFrame, path: str) -> None:
    """Replace the whole table at ``path`` with ``records``, partitioned by written day."""
    write_by_day(records, path, DAY_COLUMN)


def replace_days(rows: DataFrame, path: str) -> None:
    """Rewrite only the day partitions present in ``rows``; other days keep their files.

    The NULL day is a partition like any other.  ``rows`` must not read from
    ``path`` lazily: materialise it first (for example with ``checkpoint``).
    """
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", MAX_ROWS_PER_FILE)
        .partitionBy(DAY_COLUMN)
        .parquet(path)
    )


def read_day_partitioned(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a day-partitioned table with its declared schema (day column included)."""
    return spark.read.schema(schema).parquet(path)

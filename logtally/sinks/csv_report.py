"""CSV sink: one headerless CSV file per report, replaced on every write.

Every field is quoted and a quote inside a value is doubled, so commas,
quotes, Latin-1 letters, control characters and leading or trailing white
space inside values read back unchanged.  A NULL is written as an empty
field and reads back as NULL; report keys are never empty strings (a log
token holds at least one character), so the two cannot be confused.  Nor do
report keys hold line breaks; a value with a line break directly followed by
a NUL character would lose that NUL, which Spark's CSV reader takes for a
comment marker at the start of a physical line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

_COMMON = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
WRITE_OPTIONS = {**_COMMON, "quoteAll": "true", "lineSep": "\n"}
READ_OPTIONS = {**_COMMON, "multiLine": "true", "mode": "FAILFAST"}


def write_csv_report(report: DataFrame, path: str, order: Sequence[Column | str]) -> None:
    """Overwrite ``path`` with one headerless CSV part file sorted by ``order``.

    One file means one writing task, which sorts the report's rows and spills to
    disk if they are many.
    """
    (
        report.repartition(1)
        .sortWithinPartitions(*order)
        .write.mode("overwrite")
        .options(**WRITE_OPTIONS)
        .csv(path)
    )


def read_csv_report(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a report written by ``write_csv_report`` with its known schema."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)

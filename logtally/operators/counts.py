"""Request counts per day.

All counts are exact and every input row counts, repeated rows included.  The
grouping uses Spark's two-phase hash aggregation: each task pre-aggregates its
own rows before the shuffle, so a hot host, URL or day sends one partial row
per task rather than all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.functions.logformat import access_date
from logtally.operators.records import accepted_records

PAIR_KEYS = ("hostname", "url")
HOST_KEYS = ("hostname",)
URL_KEYS = ("url",)


def daily_counts(records: DataFrame, keys: Sequence[str] = PAIR_KEYS) -> DataFrame:
    """Requests per (keys..., accessDate); NULL days form one group.

    Output columns: the keys, ``accessDate``, ``count`` (BIGINT).
    """
    return records.groupBy(*keys, "accessDate").agg(F.count(F.lit(1)).alias("count"))


def daily_request_totals(records: DataFrame) -> DataFrame:
    """Per day: requests, distinct hosts, distinct URLs and distinct pairs.

    The pair counts are aggregated first (partial aggregation collapses the
    raw rows), then the per-day distinct counts run over those far fewer rows.
    """
    pairs = daily_counts(records, PAIR_KEYS)
    return pairs.groupBy("accessDate").agg(
        F.sum("count").cast("bigint").alias("requests"),
        F.countDistinct("hostname").alias("hosts"),
        F.countDistinct("url").alias("urls"),
        F.count(F.lit(1)).alias("pairs"),
    )


def daily_status_totals(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Per day: requests, and how many had a status of each class; ``unparseable`` counts the rest.

    The status is the three digits that follow the line's last double quote and
    one space, and that a space or the line's end follows.
    """
    line = F.col(line_col)
    status = F.regexp_extract(F.when(line.contains('"'), F.substring_index(line, '"', -1)), r"^ ([0-9])[0-9]{2}(?: |\z)", 1)
    dated = accepted_records(lines, line_col, keep=(line_col,)).select(access_date("accessTime").alias("accessDate"), status.alias("class"))
    classes = [F.count_if(F.col("class") == c).alias(f"status_{c}xx") for c in "2345"]
    unparseable = F.count_if(~F.coalesce(F.col("class").isin(*"2345"), F.lit(False))).alias("unparseable")
    return dated.groupBy("accessDate").agg(F.count(F.lit(1)).alias("requests"), *classes, unparseable)


def hourly_request_totals(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Per day and written hour: requests and distinct hosts; records without a valid day form one row."""
    day = access_date("accessTime")
    hour = F.when(day.isNotNull(), F.substring("accessTime", 13, 2).try_cast("int"))
    hosts = accepted_records(lines, line_col).select("hostname", day.alias("accessDate"), hour.alias("hour")).groupBy("hostname", "accessDate", "hour").agg(F.count(F.lit(1)).alias("n"))
    return hosts.groupBy("accessDate", "hour").agg(F.sum("n").alias("requests"), F.count(F.lit(1)).alias("hosts"))

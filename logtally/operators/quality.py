"""Data-quality summaries of parsed log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.functions.logformat import access_date, access_time_of, hostname_of, leading_tokens
from logtally.operators.records import clean_records


def _flags(lines: DataFrame, line_col: str, keep: tuple[str, ...]) -> DataFrame:
    tokens = F.col("__tokens")
    rejected = hostname_of(tokens) == ""
    return lines.select(*keep, leading_tokens(line_col).alias("__tokens")).select(
        *keep,
        rejected.alias("rejected"),
        F.when(~rejected, access_date(access_time_of(tokens))).alias("accessDate"),
    )


def parse_totals(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row: lines read, accepted, rejected and accepted without a valid day.

    A single pass with a global aggregate; every task reduces its rows to one
    partial row before the final merge.
    """
    flagged = _flags(lines, line_col, ())
    accepted = ~F.col("rejected")
    return flagged.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(accepted, 1)).alias("accepted"),
        F.count(F.when(F.col("rejected"), 1)).alias("rejected"),
        F.count(F.when(accepted & F.col("accessDate").isNull(), 1)).alias("undated"),
    )


def parse_quality_by_file(lines: DataFrame, log_files: DataFrame, line_col: str = "line") -> DataFrame:
    """Per log file: lines, rejected lines, undated records and records dated
    off the file's own ``log_day``.

    Rows are first reduced to one row per (file, written day) on the map side,
    so the join with the file catalogue works on a handful of rows per file
    and a file holding most of the lines does not skew it.
    """
    flagged = _flags(lines, line_col, ("file_name",))
    accepted = ~F.col("rejected")
    per_day = flagged.groupBy("file_name", "accessDate").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("rejected"), 1)).alias("rejected"),
        F.count(F.when(accepted & F.col("accessDate").isNull(), 1)).alias("undated"),
    )
    days = log_files.select("file_name", "log_day")
    joined = per_day.join(days, "file_name", "left")
    off_day = F.when(
        F.col("accessDate").isNotNull() & F.col("log_day").isNotNull() & (F.col("accessDate") != F.col("log_day")),
        F.col("lines"),
    ).otherwise(F.lit(0))
    return joined.groupBy("file_name").agg(
        F.first("log_day", ignorenulls=True).alias("log_day"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("rejected").cast("bigint").alias("rejected"),
        F.sum("undated").cast("bigint").alias("undated"),
        F.sum(off_day).cast("bigint").alias("off_day"),
    )


def day_completeness(lines: DataFrame, percent: int = 99) -> DataFrame:
    """When each written day's lines had arrived: (accessDate, requests, nearly_complete_at, complete_at).

    ``lines`` holds (received_at, line).  ``nearly_complete_at`` is the earliest
    arrival by which ``percent`` per cent of the day's accepted lines were there.
    Arrivals are counted by second first, which shows the second to look at;
    only the arrivals of that one are put in order.
    """
    arrived = clean_records(lines, keep=("received_at",)).select("accessDate", F.unix_micros("received_at").alias("at"), F.unix_seconds("received_at").alias("second"))
    seconds = arrived.groupBy("accessDate", "second").agg(F.count(F.lit(1)).alias("n"), F.max("at").alias("last"))
    day = Window.partitionBy("accessDate")
    so_far = F.sum("n").over(day.orderBy("second").rowsBetween(Window.unboundedPreceding, 0))
    running = seconds.withColumn("so_far", so_far).withColumn("requests", F.sum("n").over(day)).withColumn("complete", F.max("last").over(day))
    wanted = F.ceil(F.col("requests") * percent / F.lit(100))
    crossing = running.withColumn("wanted", wanted - F.col("so_far") + F.col("n")).where("wanted BETWEEN 1 AND n")
    there = arrived.alias("a").join(crossing.alias("c"), F.col("a.accessDate").eqNullSafe(F.col("c.accessDate")) & (F.col("a.second") == F.col("c.second")))
    order = F.row_number().over(Window.partitionBy("c.accessDate").orderBy("at"))
    found = there.select("c.accessDate", "requests", "complete", "wanted", "at", order.alias("place")).where("place = wanted")
    return found.select("accessDate", "requests", F.timestamp_micros("at").alias("nearly_complete_at"), F.timestamp_micros("complete").alias("complete_at"))

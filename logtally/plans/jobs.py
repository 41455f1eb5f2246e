"""Batch report jobs: from log files to a daily top-N report.

``folder_report`` reads a folder of log files; ``daily_top_pairs_job`` is the
full entry point over a catalogue of log files with mirror failover.  Both
check their arguments before reading anything, set rejected lines aside in a
quarantine table, and deliver the report to the console or as one CSV file.
"""

from __future__ import annotations

from typing import TextIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.arguments import check_arguments
from logtally.operators import counts, ranking, records
from logtally.sinks import console, csv_report
from logtally.sources import failover, files

KEYS_BY_RANKING = {
    "pairs": counts.PAIR_KEYS,
    "hosts": counts.HOST_KEYS,
    "urls": counts.URL_KEYS,
}


def report_schema(keys) -> str:
    return ", ".join([*(f"{k} string" for k in keys), "accessDate date", "count bigint"])


def report_order(keys) -> list:
    """Sink order: by day (NULL day last), then rank."""
    return [F.col("accessDate").asc_nulls_last(), *ranking.day_order(keys)]


def deliver(
    spark: SparkSession,
    report: DataFrame,
    keys,
    sink: str,
    csv_path: str | None,
    out: TextIO | None = None,
) -> DataFrame:
    """Print the report (sink 'console') or write it as one CSV file (sink 'csv').

    Returns the delivered rows: the CSV file read back, or the printed report.
    """
    order = report_order(keys)
    if sink == "console":
        report = report.checkpoint()  # printed and returned, but computed once
        console.print_report(report, order, out)
        return report
    if csv_path is None:
        raise ValueError("a CSV report needs an output path")
    csv_report.write_csv_report(report, csv_path, order)
    return csv_report.read_csv_report(spark, csv_path, report_schema(keys))


def folder_report(
    spark: SparkSession,
    folder: str,
    report_path: str,
    quarantine_path: str,
    n: int = 5,
    ranking_name: str = "pairs",
    encoding: str = files.LATIN1,
) -> DataFrame:
    """Daily top-N CSV report from a folder of (gzip) log files.

    Fails on a bad N before reading.  Rejected lines go to the quarantine table;
    the report is one headerless CSV file sorted by day, then rank, replacing any
    earlier one.  The files are read once for each: a second scan takes less time
    than writing a parsed copy of all lines, and leaves nothing behind.
    Returns the report as read back.
    """
    n = ranking.check_top_n(n)
    keys = KEYS_BY_RANKING[ranking_name]
    lines = files.read_log_lines(spark, folder, encoding)
    records.rejected_lines(lines).write.mode("overwrite").parquet(quarantine_path)
    report = ranking.top_n_per_day(counts.daily_counts(records.clean_records(lines), keys), n, keys)
    return deliver(spark, report, keys, "csv", report_path)


def daily_top_pairs_job(
    spark: SparkSession,
    env_arg: str | None,
    n_arg: str | None,
    catalogue: DataFrame,
    work_dir: str,
    report_path: str | None = None,
    out: TextIO | None = None,
) -> DataFrame:
    """The daily top-N (host, URL) pairs job over a catalogue of log files.

    ``env_arg`` and ``n_arg`` are the arguments as typed; both are checked
    before any file is opened.  Every catalogued file is loaded from its
    primary URL, or from its mirror when the primary is missing, empty or
    unreadable; if some file has neither the job fails naming both causes.
    Each file is read once into a working table; the quarantine under ``work_dir``
    (file, line number and text of every rejected line) and the report are
    computed from it.  Environment exactly
    'local' prints every row whole; any other writes one CSV report to
    ``report_path`` (default ``work_dir/report``).
    """
    sink, n, ranking_name = check_arguments(env_arg, n_arg)
    keys = KEYS_BY_RANKING[ranking_name]
    lines = failover.load_with_failover(catalogue)
    records.rejected_lines(lines, keep=("file_name", "line_no")).write.mode("overwrite").parquet(f"{work_dir}/quarantine")
    report = ranking.top_n_per_day(counts.daily_counts(records.clean_records(lines), keys), n, keys)
    return deliver(spark, report, keys, sink, report_path or f"{work_dir}/report", out)

"""Reports over a warehouse directory of landed tables.

Every function takes ``(spark, tables_dir)``, reads ``access_log`` (and
``log_files`` where needed) from that directory and returns a lazy DataFrame.
They are thin compositions of the operators in ``logtally.operators``; the
whole chain from Parquet scan to ranked report is one Catalyst plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtally import tables
from logtally.functions.arguments import run_decisions
from logtally.operators import approx, counts, quality, ranking, records
from logtally.plans import jobs, runs
from logtally.session import new_work_dir
from logtally.sinks import tables as table_sinks

DEFAULT_TOP_N = 5


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.access_log(spark, tables_dir)


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.clean_records(_lines(spark, tables_dir))


# -- parsing ------------------------------------------------------------------


def parse_access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line with its hostname, time text and URL ('' for rejected lines)."""
    return records.parse_lines(_lines(spark, tables_dir))


def rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that are not in the access log format."""
    return records.rejected_lines(_lines(spark, tables_dir))


def clean_access_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted records: hostname, url and the day written in the log."""
    return _clean(spark, tables_dir)


def undated_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted records whose time text gives no valid day."""
    return records.undated_records(_lines(spark, tables_dir))


def parse_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row summary: lines, accepted, rejected, undated."""
    return quality.parse_totals(_lines(spark, tables_dir))


def parse_quality_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log file: lines, rejected, undated and off-day records."""
    lines = tables.access_log(spark, tables_dir, ("file_name", "line"))
    return quality.parse_quality_by_file(lines, tables.log_files(spark, tables_dir))


# -- counts ------------------------------------------------------------------


def daily_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per (hostname, url, day), every accepted row counting."""
    return counts.daily_counts(_clean(spark, tables_dir), counts.PAIR_KEYS)


def daily_host_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per (hostname, day), every accepted row counting."""
    return counts.daily_counts(_clean(spark, tables_dir), counts.HOST_KEYS)


def daily_url_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per (url, day), every accepted row counting."""
    return counts.daily_counts(_clean(spark, tables_dir), counts.URL_KEYS)


def daily_request_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: requests and distinct hosts, URLs and (host, URL) pairs."""
    return counts.daily_request_totals(_clean(spark, tables_dir))


def daily_status_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: requests by class of HTTP status, to watch error rates."""
    return counts.daily_status_totals(_lines(spark, tables_dir))


def hourly_request_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and hour: requests and distinct hosts, to see the peaks of a day."""
    return counts.hourly_request_totals(_lines(spark, tables_dir))


# -- rankings ----------------------------------------------------------------


def top_pairs_per_day(spark: SparkSession, tables_dir: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The flagship report: each day's N most requested (host, URL) pairs."""
    ranking.check_top_n(n)
    return ranking.top_n_per_day(daily_pair_counts(spark, tables_dir), n, counts.PAIR_KEYS)


def top_pairs_per_utc_day(spark: SparkSession, tables_dir: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Each UTC day's N most requested (host, URL) pairs, for servers that log in several zones."""
    ranking.check_top_n(n)
    daily = counts.daily_counts(records.utc_records(_lines(spark, tables_dir)), counts.PAIR_KEYS)
    return ranking.top_n_per_day(daily, n, counts.PAIR_KEYS).withColumnRenamed("accessDate", "utcDate").select("hostname", "url", "utcDate", "count")


def top_hosts_per_day(spark: SparkSession, tables_dir: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Each day's N client hosts with the most requests."""
    ranking.check_top_n(n)
    return ranking.top_n_per_day(daily_host_counts(spark, tables_dir), n, counts.HOST_KEYS)


def top_urls_per_day(spark: SparkSession, tables_dir: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Each day's N most requested URLs."""
    ranking.check_top_n(n)
    return ranking.top_n_per_day(daily_url_counts(spark, tables_dir), n, counts.URL_KEYS)


def top_pairs_ranked(spark: SparkSession, tables_dir: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The pair report with each row's 1-based rank within its day."""
    ranking.check_top_n(n)
    return ranking.ranked_report(daily_pair_counts(spark, tables_dir), n, counts.PAIR_KEYS)


def top_pairs_nested(spark: SparkSession, tables_dir: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The pair report as one list per day, in rank order."""
    ranking.check_top_n(n)
    ranked = ranking.rank_within_day(daily_pair_counts(spark, tables_dir), n, counts.PAIR_KEYS)
    return ranking.nest_by_day(ranked, counts.PAIR_KEYS)


def top_pairs_unnested(spark: SparkSession, tables_dir: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The nested pair report flattened back to one row per element."""
    return ranking.unnest_days(top_pairs_nested(spark, tables_dir, n))


def report_row_count(spark: SparkSession, tables_dir: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """One row: the number of rows of the pair report."""
    return ranking.report_row_count(top_pairs_per_day(spark, tables_dir, n))


# -- approximate rankings -------------------------------------------------------


def approx_top_pairs_per_day(
    spark: SparkSession, tables_dir: str, n: int = DEFAULT_TOP_N, tracked: int = approx.TRACKED
) -> DataFrame:
    """Approximate daily top-N pairs; estimates within ``approx.error_bound`` of the true count."""
    return approx.approx_top_n_per_day(_clean(spark, tables_dir), n, counts.PAIR_KEYS, tracked)


def approx_top_hosts_per_day(
    spark: SparkSession, tables_dir: str, n: int = DEFAULT_TOP_N, tracked: int = approx.TRACKED
) -> DataFrame:
    """Approximate daily top-N hosts; estimates within ``approx.error_bound`` of the true count."""
    return approx.approx_top_n_per_day(_clean(spark, tables_dir), n, counts.HOST_KEYS, tracked)


def approx_top_urls_per_day(
    spark: SparkSession, tables_dir: str, n: int = DEFAULT_TOP_N, tracked: int = approx.TRACKED
) -> DataFrame:
    """Approximate daily top-N URLs; estimates within ``approx.error_bound`` of the true count."""
    return approx.approx_top_n_per_day(_clean(spark, tables_dir), n, counts.URL_KEYS, tracked)


# -- deliveries ----------------------------------------------------------------


def console_report(spark: SparkSession, tables_dir: str, n: int = DEFAULT_TOP_N, out=None) -> DataFrame:
    """Print the whole daily top-N pair report (every row, values whole); return its rows."""
    return jobs.deliver(spark, top_pairs_per_day(spark, tables_dir, n), counts.PAIR_KEYS, "console", None, out)


def csv_report_roundtrip(spark: SparkSession, tables_dir: str, n: int = DEFAULT_TOP_N, path: str | None = None) -> DataFrame:
    """Write the daily top-N pair report as one headerless CSV file and read it back."""
    path = path or new_work_dir(spark, "csv-report")
    return jobs.deliver(spark, top_pairs_per_day(spark, tables_dir, n), counts.PAIR_KEYS, "csv", path)


CLEAN_RECORDS_SCHEMA = "hostname string, url string, accessDate date"


def land_clean_records(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the accepted records as a table partitioned by day (NULL day included)
    and return the table as read back.  A rerun replaces the table."""
    path = path or new_work_dir(spark, "clean-records")
    table_sinks.write_day_partitioned(_clean(spark, tables_dir), path)
    return table_sinks.read_day_partitioned(spark, path, CLEAN_RECORDS_SCHEMA)


# -- submitted runs ------------------------------------------------------------


def validate_run_arguments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per submitted run: valid, top_n, ranking_used, sink and the reason if invalid."""
    return run_decisions(tables.job_runs(spark, tables_dir))


def run_requested_reports(spark: SparkSession, tables_dir: str, work_dir: str | None = None, out=None) -> DataFrame:
    """Serve every valid submitted run with the report it asks for; return all rows.

    Console runs are printed to ``out`` (default: the console), CSV runs are
    written under the work folder.
    """
    work_dir = work_dir or new_work_dir(spark, "runs")
    return runs.serve_runs(spark, tables.job_runs(spark, tables_dir), _lines(spark, tables_dir), work_dir, out)

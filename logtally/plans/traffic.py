"""Traffic reports over a warehouse folder: typed requests, visits, trends, audience and load.

Every function takes ``(spark, tables_dir)``.  Jobs that write tables also take the
folder to write them to, a new working folder by default, and replace what an
earlier run left there.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally import tables
from logtally.operators import paths, quality, records, requests, sections, summaries, trends, visits
from logtally.plans.warehouse import DEFAULT_TOP_N, clean_access_records, daily_host_counts, daily_url_counts
from logtally.session import new_work_dir
from logtally.sinks.tables import read_day_partitioned, write_day_partitioned

REQUEST_SCHEMA = (
    "file_name string, line_no bigint, hostname string, ident string, user string, requested_at timestamp, "
    "method string, url string, status int, bytes bigint, accessDate date"
)
HOST_SUMMARY_SCHEMA = "hosts binary, accessDate date"
SIZE_SUMMARY_SCHEMA = "url string, responses bigint, total_bytes decimal(38,0), max_bytes bigint, sizes binary, accessDate date"


def _delivered(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.access_log(spark, tables_dir, (*requests.POSITION, "line"))


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every accepted line as often as it was delivered."""
    return requests.typed_requests(tables.access_log(spark, tables_dir))


def write_request_table(lines: DataFrame, path: str) -> DataFrame:
    """Write the folders ``requests``, by written day, and ``quarantine``; return the requests as read back.

    ``lines`` holds (file_name, line_no, line).  Each position is written once, to
    one of the two.
    """
    accepted = requests.typed_requests(requests.once_per_position(lines), keep=requests.POSITION)
    accepted.write.mode("overwrite").partitionBy("accessDate").parquet(posixpath.join(path, "requests"))
    rejected = records.rejected_lines(lines, keep=requests.POSITION).distinct()
    rejected.write.mode("overwrite").parquet(posixpath.join(path, "quarantine"))
    return lines.sparkSession.read.schema(REQUEST_SCHEMA).parquet(posixpath.join(path, "requests"))


def build_request_table(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Every request with all its fields, each re-delivered line once; rejected lines are set aside."""
    return write_request_table(_delivered(spark, tables_dir), path or new_work_dir(spark, "request-table")).drop("accessDate")


def host_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visits of each host; 30 minutes without a request end one."""
    return visits.host_visits(visits.active_slots(_requests(spark, tables_dir)))


def host_peak_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each host's busiest 60 seconds, to spot bursts and see whom a rate limit would hit."""
    once = requests.typed_requests(_delivered(spark, tables_dir), keep=requests.POSITION).select(*requests.POSITION, "hostname", "requested_at")
    return visits.host_peaks(once.distinct())


def frequent_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sequences of pages that at least one visit in a thousand follows."""
    return paths.frequent_paths(paths.page_steps(requests.typed_requests(_delivered(spark, tables_dir), keep=requests.POSITION)))


def failing_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every URL that was answered with an error, with its errors and the hosts affected."""
    return requests.failing_urls(_requests(spark, tables_dir))


def rising_urls_per_day(spark: SparkSession, tables_dir: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Each day's ``n`` URLs whose requests rose most against the day before."""
    return trends.rising_per_day(daily_url_counts(spark, tables_dir), n, "url")


def host_return_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of the hosts first seen on a day came back on each later day."""
    return trends.return_cohorts(daily_host_counts(spark, tables_dir))


def unique_hosts_over_days(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Distinct hosts of the 1, 7 and 30 days up to each day, from one stored summary per day."""
    path = path or new_work_dir(spark, "host-summaries")
    write_day_partitioned(summaries.daily_hosts(clean_access_records(spark, tables_dir)), path)
    return summaries.unique_hosts(read_day_partitioned(spark, path, HOST_SUMMARY_SCHEMA))


def url_response_sizes(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Per URL and day the bytes sent and the typical and large sizes, from summaries stored by day."""
    path = path or new_work_dir(spark, "size-summaries")
    once = requests.typed_requests(requests.once_per_position(_delivered(spark, tables_dir)))
    write_day_partitioned(summaries.daily_sizes(once.select("url", "accessDate", "bytes")), path)
    return summaries.typical_sizes(read_day_partitioned(spark, path, SIZE_SUMMARY_SCHEMA)).select(
        "url", "accessDate", "responses", "total_bytes", "max_bytes", "p50_bytes", "p95_bytes"
    )


def busiest_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sections of the site that draw at least a hundredth of the requests beyond their busy subsections."""
    return sections.busiest_sections(clean_access_records(spark, tables_dir))


def day_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When 99 per cent and when all of each day's lines had arrived."""
    return quality.day_completeness(tables.access_log(spark, tables_dir, ("received_at", "line")))


def daily_site_overview(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """The nightly job: rebuild the request, quarantine and visit tables and publish one row per day.

    A visit counts on every day that has one of its requests; a host is new on the
    first day it is seen.
    """
    path = path or new_work_dir(spark, "site")
    stored = write_request_table(_delivered(spark, tables_dir), path)
    slots = visits.active_slots(stored, by=("accessDate",)).checkpoint()
    visits.host_visits(slots).write.mode("overwrite").parquet(posixpath.join(path, "visits"))
    visits_of_day = visits.visit_slots(slots).select("hostname", "visit", "accessDate").distinct().groupBy("accessDate").agg(F.count(F.lit(1)).alias("visits"))
    known_bytes = F.coalesce(F.sum(F.col("bytes").cast("decimal(28,0)")), F.lit(0)).cast("decimal(38,0)")
    by_host = stored.groupBy("accessDate", "hostname").agg(F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status").between(400, 599)).alias("errors"), known_bytes.alias("bytes"))
    first_seen = F.min("accessDate").over(Window.partitionBy("hostname"))
    traffic = by_host.withColumn("is_new", F.col("accessDate") == first_seen).groupBy("accessDate").agg(
        F.sum("requests").alias("requests"), F.count(F.lit(1)).alias("hosts"), F.count_if("is_new").alias("new_hosts"), F.sum("errors").alias("errors"), F.sum("bytes").alias("bytes")
    )
    # Both sides have one row per day; NULL days are joined with each other.
    both = traffic.alias("t").join(visits_of_day.alias("v"), F.col("t.accessDate").eqNullSafe(F.col("v.accessDate")), "left")
    overview = both.select("t.accessDate", "requests", "hosts", "new_hosts", F.coalesce("visits", F.lit(0)).alias("visits"), "errors", F.col("bytes").cast("decimal(38,0)").alias("bytes"))
    overview.write.mode("overwrite").parquet(posixpath.join(path, "overview"))
    return spark.read.parquet(posixpath.join(path, "overview"))

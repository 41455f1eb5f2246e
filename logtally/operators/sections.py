"""The sections of a site that draw its traffic, each counting what busier subsections leave.

A URL up to its first ``?`` lies in every beginning of it that ends in ``/``, and
in the section that is the whole of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUSY_PERCENT = 1


def sections_of(page: Column) -> Column:
    """The sections a page lies in, shortest first."""
    parts = F.split(page, "/")
    folders = F.transform(F.sequence(F.lit(1), F.size(parts) - 1), lambda i: F.concat(F.array_join(F.slice(parts, 1, i), "/"), F.lit("/")))
    return F.array_distinct(F.concat(F.when(F.size(parts) > 1, folders).otherwise(F.array().cast("array<string>")), F.array(page)))


def _shares(direct: dict[str, int], requests: dict[str, int], least: float) -> list[tuple[str, int, int]]:
    """(section, requests, own requests) of the busy ones, decided from the longest to the shortest."""
    own, busy = dict(direct), []
    for section in sorted(requests, key=len, reverse=True):
        if own.get(section, 0) >= least:
            busy.append((section, requests[section], own[section]))
            continue
        around = [s for s in requests if s != section and s.endswith("/") and section.startswith(s)]
        if around:
            parent = max(around, key=len)
            own[parent] = own.get(parent, 0) + own.get(section, 0)
    return busy


def busiest_sections(records: DataFrame, percent: float = BUSY_PERCENT) -> DataFrame:
    """(section, requests, own_requests) of every section that is busy.

    From the longest section to the shortest, one is busy if the requests in it
    but in no longer busy one are at least ``percent`` per cent of all.  Only
    sections with that many requests in total can be busy.  There are at most
    100 / ``percent`` of them at each depth, so these few are settled on the driver;
    counting them, and what each holds besides the others, is Spark's work.
    """
    spark = records.sparkSession
    pages = records.groupBy(F.substring_index("url", "?", 1).alias("page")).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    least = (pages.agg(F.sum("n")).first()[0] or 0) * percent / 100
    large = pages.select(F.explode(sections_of(F.col("page"))).alias("section"), "n").groupBy("section").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    requests = {r.section: r.n for r in large.collect()}
    schema = "section string, requests bigint, own_requests bigint"
    if not requests:
        return spark.createDataFrame([], schema)
    longest = F.try_element_at(F.filter(sections_of(F.col("page")), lambda s: s.isin(list(requests))), F.lit(-1))
    direct = pages.groupBy(longest.alias("section")).agg(F.sum("n").alias("n"))
    return spark.createDataFrame(_shares({r.section: r.n for r in direct.collect() if r.section is not None}, requests, least), schema)

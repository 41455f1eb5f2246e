"""Typed requests: every field of an access log line, and each line counted once.

A log collector may deliver a line more than once.  A line's position, its file
and line number, tells such copies from equal requests at different positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.functions.logformat import access_date, access_instant, access_time_of, hostname_of, line_text, url_of
from logtally.operators.records import TOKENS, accepted_tokens

POSITION = ("file_name", "line_no")
# Lines of a file that are looked at together when copies are dropped.
_BLOCK_LINES = 1_000_000


def once_per_position(lines: DataFrame, together: tuple[str, ...] = ()) -> DataFrame:
    """``lines`` with one row for each (file_name, line_no); rows of one position must be equal.

    Lines are brought together in long runs of a file, which mostly cover one
    day: a table partitioned by day can then be written without another shuffle,
    and a file with most of the lines is spread over many tasks.  Columns named in
    ``together`` bring them together instead, for a caller that goes on to group by
    these.
    """
    if together:
        return lines.repartition(*together).distinct()
    run = F.floor(F.col("line_no") / _BLOCK_LINES)
    return lines.withColumn("__run", run).repartition("file_name", "__run").distinct().drop("__run")


def _after_request(line: Column) -> Column:
    """What follows the line's last double quote, split at single spaces; NULL without a quote."""
    return F.split(F.when(line.contains('"'), F.substring_index(line, '"', -1)), " ")


def typed_requests(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """(keep..., hostname, ident, user, requested_at, method, url, status, bytes, accessDate) of every accepted line.

    ``requested_at`` is the written time with its zone applied, NULL unless both
    are valid; ``accessDate`` is the written day.  ``status`` is the three digits
    that follow the last double quote and one space; ``bytes`` is the number after
    it, 0 for ``-``.  A field that the line lacks or garbles is NULL.
    """
    tokens, after = F.col(TOKENS), F.col("__after")
    code, size = F.get(after, 1), F.get(after, 2)
    status = F.when((F.get(after, 0) == "") & code.rlike(r"^[0-9]{3}\z"), code.try_cast("int"))
    sent = F.when(status.isNull(), None).when(size == "-", F.lit(0).cast("bigint")).when(size.rlike(r"^[0-9]+\z"), size.try_cast("bigint"))
    split = accepted_tokens(lines.withColumn("__after", _after_request(line_text(line_col))), line_col, (*keep, "__after"))
    return split.select(
        *keep,
        hostname_of(tokens).alias("hostname"),
        F.get(tokens, 1).alias("ident"),
        F.get(tokens, 2).alias("user"),
        access_instant(access_time_of(tokens), F.get(tokens, 4)).alias("requested_at"),
        F.replace(F.get(tokens, 5), F.lit('"'), F.lit("")).alias("method"),
        url_of(tokens).alias("url"),
        status.alias("status"),
        sent.alias("bytes"),
        access_date(access_time_of(tokens)).alias("accessDate"),
    )


def failing_urls(requests: DataFrame) -> DataFrame:
    """(url, requests, client_errors, server_errors, hosts) of every URL answered with an error at least once.

    ``requests`` holds (hostname, url, status).  ``hosts`` counts the hosts that
    got an error.  Rows are summed per URL and host first, so a page that
    everyone asks for costs one row a host, and no distinct count is needed.
    """
    client, server = F.col("status").between(400, 499), F.col("status").between(500, 599)
    by_host = requests.groupBy("url", "hostname").agg(F.count(F.lit(1)).alias("n"), F.count_if(client).alias("client"), F.count_if(server).alias("server"))
    urls = by_host.groupBy("url").agg(
        F.sum("n").alias("requests"),
        F.sum("client").alias("client_errors"),
        F.sum("server").alias("server_errors"),
        F.count_if(F.col("client") + F.col("server") > 0).alias("hosts"),
    )
    return urls.where("hosts > 0")

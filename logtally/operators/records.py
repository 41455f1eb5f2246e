"""From raw log lines to typed access records.

Each function takes and returns a DataFrame, so callers can chain them with
``DataFrame.transform`` and let Catalyst fuse them into one scan-side stage:

    lines --parse_lines--> (hostname, accessTime, url)      every line kept
          --clean_records--> (hostname, url, accessDate)    rejected lines dropped

No step shuffles; filters and projections are pushed to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.functions.logformat import (
    access_date,
    access_time_of,
    hostname_of,
    is_access_line,
    leading_tokens,
    line_text,
    url_of,
)

TOKENS = "__tokens"


def parse_lines(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Give every line a hostname, a time text and a URL.

    Rejected lines (see ``logtally.functions.logformat``) become three empty
    strings rather than disappearing, so the row count is preserved.  Extra
    columns named in ``keep`` are carried through ahead of the parsed ones.
    """
    tokens = F.col(TOKENS)
    return (
        lines.select(*keep, leading_tokens(line_col).alias(TOKENS))
        .select(
            *keep,
            hostname_of(tokens).alias("hostname"),
            access_time_of(tokens).alias("accessTime"),
            url_of(tokens).alias("url"),
        )
    )


def rejected_lines(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Lines that do not match the access log format, NULL reported as ''."""
    return lines.where(~is_access_line(line_col)).select(
        *keep, line_text(line_col).alias("line")
    )


def accepted_tokens(lines: DataFrame, line_col: str, keep: tuple[str, ...]) -> DataFrame:
    """The seven leading tokens of every matching line, as the array column ``TOKENS``.

    Exploding an array of one or no element drops rejected lines while the line
    pattern is evaluated once; a filter would have it evaluated a second time.
    """
    tokens = lines.select(*keep, leading_tokens(line_col).alias(TOKENS))
    return tokens.select(*keep, F.explode(F.when(F.size(TOKENS) == 7, F.array(TOKENS))).alias(TOKENS))


def accepted_records(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Matching lines as (hostname, accessTime, url); rejected lines dropped."""
    tokens = F.col(TOKENS)
    return accepted_tokens(lines, line_col, keep).select(
        *keep, hostname_of(tokens).alias("hostname"), access_time_of(tokens).alias("accessTime"), url_of(tokens).alias("url")
    )


def clean_records(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Accepted records with the day written in the log: (hostname, url, accessDate).

    A time text that gives no valid day keeps its row with a NULL accessDate;
    all such rows later rank together as one NULL day.
    """
    return accepted_records(lines, line_col, keep).select(
        *keep, "hostname", "url", access_date("accessTime").alias("accessDate")
    )


def utc_records(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Accepted records with the UTC day of their time: (hostname, url, accessDate).

    The zone, token 5, must be a sign, hours 00-23, minutes 00-59 and ``]``;
    without it or a valid time the day is NULL.
    """
    tokens = F.col(TOKENS)
    time, zone = access_time_of(tokens), F.get(tokens, 4)
    minutes = lambda text, hour_at, minute_at: 60 * F.substring(text, hour_at, 2).try_cast("int") + F.substring(text, minute_at, 2).try_cast("int")
    offset = F.when(zone.startswith("-"), -1).otherwise(1) * minutes(zone, 2, 4)
    day = F.date_add(access_date(time), F.floor((minutes(time, 13, 16) - offset) / 1440).cast("int"))
    valid = zone.rlike(r"^[+-](?:[01][0-9]|2[0-3])[0-5][0-9]\]\z")
    return accepted_tokens(lines, line_col, keep).select(*keep, hostname_of(tokens).alias("hostname"), url_of(tokens).alias("url"), F.when(valid, day).alias("accessDate"))


def undated_records(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Accepted records whose time text gives no valid calendar day."""
    return accepted_records(lines, line_col, keep).where(access_date("accessTime").isNull())

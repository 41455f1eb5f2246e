"""Column expressions for Common Log Format lines.

A line is accepted when it begins with seven tokens separated by single
spaces, where a token is a run of characters other than space, tab, LF, VT,
FF and CR (Java's ``\\S``), and the fourth token is ``[`` followed by at least
one more character.  Token 1 is the client host, token 4 without its bracket
is the time text, token 7 is the requested URL.  Whatever follows token 7 is
not looked at, so truncated requests, missing protocols and odd status fields
still count.

Everything here is a built-in Spark expression, so parsing stays inside
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The seven leading tokens of an access log line.  Possessive quantifiers stop
# the matcher from backtracking into long junk tokens.
LEADING_TOKENS_PATTERN = r"^\S++ \S++ \S++ \[\S++ \S++ \S++ \S++"

# Layout of the time text written between the brackets, e.g. 05/Jul/2025:13:04:59.
ACCESS_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss"
# Its length: the parser alone would also take signed years and letters like the long s in month names.
ACCESS_TIME_BYTES = 20


def line_text(line: Column | str) -> Column:
    """The raw line with NULL read as the empty string."""
    return F.coalesce(F.col(line) if isinstance(line, str) else line, F.lit(""))


def is_access_line(line: Column | str) -> Column:
    """True when the line is in the access log format (a NULL line is not)."""
    return line_text(line).rlike(LEADING_TOKENS_PATTERN)


def leading_tokens(line: Column | str) -> Column:
    """Array of the seven leading tokens, or ``['']`` for a rejected line.

    One regular-expression evaluation extracts the matched prefix ('' when
    there is none); since a token holds no space, splitting that prefix on
    single spaces yields exactly the seven tokens.  Read the elements with
    ``F.get`` so that the single empty element of a rejected line reads as
    NULL instead of failing under ANSI mode.
    """
    matched = F.regexp_extract(line_text(line), LEADING_TOKENS_PATTERN, 0)
    return F.split(matched, " ")


def hostname_of(tokens: Column) -> Column:
    """Client host: token 1, or '' for a rejected line."""
    return F.coalesce(F.get(tokens, 0), F.lit(""))


def access_time_of(tokens: Column) -> Column:
    """Time text: token 4 without its leading '[', or '' for a rejected line."""
    return F.coalesce(F.substring(F.get(tokens, 3), 2, 1 << 30), F.lit(""))


def url_of(tokens: Column) -> Column:
    """Requested URL: token 7 exactly as written, or '' for a rejected line."""
    return F.coalesce(F.get(tokens, 6), F.lit(""))


def access_date(access_time: Column | str) -> Column:
    """Calendar day written in the time text, ignoring its zone.

    The day must be two digits, the month an English three-letter abbreviation
    in any letter case, the year four digits (0001 or later), the time a valid 24-hour time and
    the date must exist; anything else (one-digit days, full month names,
    ``31/Jun``, trailing text) gives NULL instead of failing the query.
    """
    col = F.col(access_time) if isinstance(access_time, str) else access_time
    written = (F.octet_length(col) == ACCESS_TIME_BYTES) & (F.substring(col, 8, 4) != "0000")
    return F.when(written, F.try_to_date(col, ACCESS_TIME_FORMAT))


def access_instant(access_time: Column, zone: Column) -> Column:
    """The moment named by the time text and its zone, whatever the session's own time zone.

    The zone, token 5 of the line, must be a sign, hours 00-23, minutes 00-59 and
    ``]``; without it or a valid time text the instant is NULL.
    """
    part = lambda text, at: F.substring(text, at, 2).try_cast("bigint")
    offset = F.when(zone.startswith("-"), -60).otherwise(60) * (60 * part(zone, 2) + part(zone, 4))
    seconds = F.unix_date(access_date(access_time)) * F.lit(86400).cast("bigint") + 3600 * part(access_time, 13) + 60 * part(access_time, 16) + part(access_time, 19)
    return F.when(zone.rlike(r"^[+-](?:[01][0-9]|2[0-3])[0-5][0-9]\]\z"), F.timestamp_seconds(seconds - offset))

"""Line matching and day derivation on hand-written edge cases."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from logtally.functions.logformat import access_date
from logtally.operators import records

# Made-up log lines covering the matching and dating rules.
CASES = [
    ('a - - [05/Mar/2024:10:00:00 -0400] "GET /x HTTP/1.0" 200 10', "a", "/x", "2024-03-05"),
    ('a - - [05/Mar/2024:23:59:59 -0400] "GET /late HTTP/1.0" 200 10', "a", "/late", "2024-03-05"),
    ('A id kim [05/Mar/2024:10:00:00 +0900] "POST /X?q=1,2 HTTP/1.1" 404 -', "A", "/X?q=1,2", "2024-03-05"),
    ('a - - [05/Mar/2024:10:00:00 -0400] "GET /x" 200 10', "a", '/x"', "2024-03-05"),
    ('a - - [05/Mar/2024:10:00:00 -0400] "GET /two words HTTP/1.0" 200 10', "a", "/two", "2024-03-05"),
    ('a - - [05/Mar/2024:10:00:00 -0400] "-" 400 0', "a", "400", "2024-03-05"),
    ('a - - [05/Mar/2024:10:00:00 -0400] "GET /cut', "a", "/cut", "2024-03-05"),
    ('a - - [05/mar/2024:10:00:00 -0400] "GET /x HTTP/1.0" 200 10', "a", "/x", "2024-03-05"),
    ('a - - [05/MAR/2024:10:00:00 -0400] "GET /x HTTP/1.0" 200 10', "a", "/x", "2024-03-05"),
    ('a - - [31/Feb/2024:10:00:00 -0400] "GET /x HTTP/1.0" 200 10', "a", "/x", None),
    ('a - - [5/Mar/2024:10:00:00 -0400] "GET /x HTTP/1.0" 200 10', "a", "/x", None),
    ('a - - [05/March/2024:10:00:00 -0400] "GET /x HTTP/1.0" 200 10', "a", "/x", None),
    ('a - - [05/Mar/24:10:00:00 -0400] "GET /x HTTP/1.0" 200 10', "a", "/x", None),
    ('a - - [00/Jul/2025:10:00:00 -0400] "GET /x HTTP/1.0" 200 10', "a", "/x", None),
    ('a - - [05/Jul/2025:24:00:00 -0400] "GET /x HTTP/1.0" 200 10', "a", "/x", None),
    ('a - - [05/Jul/2025:10:00:00x -0400] "GET /x HTTP/1.0" 200 10', "a", "/x", None),
    ('a - - [05/Jul/2025:23:59:59 +0900] "GET /caf\xe9\x85 HTTP/1.0" 200 1', "a", "/caf\xe9\x85", "2025-07-05"),
    ('a - - [05/Mar/2024:10:00:00 -0400] "GET  /x HTTP/1.0" 200 10', "", "", None),
    (' a - - [05/Mar/2024:10:00:00 -0400] "GET /x HTTP/1.0" 200 10', "", "", None),
    ('a\t- - [05/Mar/2024:10:00:00 -0400] "GET /x HTTP/1.0" 200 10', "", "", None),
    ('a - - [05/Mar/2024:10:00:00 -0400] "GET /x\x0bHTTP/1.0" 200 10', "a", "/x", "2024-03-05"),
    ('a - - 05/Mar/2024:10:00:00 -0400 "GET /x HTTP/1.0" 200 10', "", "", None),
    ('a - - [ -0400] "GET /x HTTP/1.0" 200 10', "", "", None),
    ("fragment", "", "", None),
    ("", "", "", None),
    (None, "", "", None),
]


def _day(text):
    return dt.date.fromisoformat(text) if text else None


def test_parse_and_clean_edge_cases(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, line string")
    parsed = {r.i: r for r in records.parse_lines(df, keep=("i",)).collect()}
    clean = {r.i: r for r in records.clean_records(df, keep=("i",)).collect()}
    rejected = {r.i: r.line for r in records.rejected_lines(df, keep=("i",)).collect()}
    for i, (line, host, url, day) in enumerate(CASES):
        assert (parsed[i].hostname, parsed[i].url) == (host, url), line
        if host:
            assert clean[i].accessDate == _day(day), line
            assert i not in rejected
        else:
            assert i not in clean
            assert rejected[i] == (line or "")
    assert len(parsed) == len(CASES)


TOKEN = re.compile(r"^([^ \t\n\x0b\f\r]+) [^ \t\n\x0b\f\r]+ [^ \t\n\x0b\f\r]+ \[([^ \t\n\x0b\f\r]+) [^ \t\n\x0b\f\r]+ [^ \t\n\x0b\f\r]+ ([^ \t\n\x0b\f\r]+)")


@settings(max_examples=3, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("ab[] \t\x0b/-\"\x85\xe9")), max_size=30), min_size=200, max_size=200))
def test_matching_agrees_with_a_plain_regex(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = {r.i: (r.hostname, r.accessTime, r.url) for r in records.parse_lines(df, keep=("i",)).collect()}
    for i, s in enumerate(lines):
        m = TOKEN.match(s)
        assert got[i] == (m.groups() if m else ("", "", "")), repr(s)


MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def expected_day(text: str):
    """The day rule written out plainly: dd/Mon/yyyy:HH:mm:ss, strict, zone-free."""
    m = re.fullmatch(r"([0-9]{2})/([A-Za-z]{3})/([0-9]{4}):([0-9]{2}):([0-9]{2}):([0-9]{2})", text)
    if not m or m.group(2).lower() not in MONTHS:
        return None
    day, year = int(m.group(1)), int(m.group(3))
    hh, mm, ss = int(m.group(4)), int(m.group(5)), int(m.group(6))
    if hh > 23 or mm > 59 or ss > 59 or year == 0:
        return None
    try:
        return dt.date(year, MONTHS.index(m.group(2).lower()) + 1, day)
    except ValueError:
        return None


TIME_TEXTS = st.builds(
    lambda d, mon, y, h, mi, s, tail: f"{d}/{mon}/{y}:{h}:{mi}:{s}{tail}",
    st.sampled_from(["00", "01", "5", "09", "28", "29", "30", "31", "32"]),
    st.sampled_from(["Jul", "jul", "JUL", "jUl", "Feb", "Jun", "July", "Jly", "Sep", "dec", "\u017fep"]),
    st.sampled_from(["2024", "2025", "1900", "25", "20250", "0000", "+12025", "-2025", "+2025"]),
    st.sampled_from(["00", "23", "24", "7"]),
    st.sampled_from(["00", "59", "60"]),
    st.sampled_from(["00", "59", "60"]),
    st.sampled_from(["", "x", " "]),
)


@settings(max_examples=3, deadline=None)
@given(st.lists(TIME_TEXTS, min_size=100, max_size=100))
def test_day_rule_agrees_with_a_plain_statement(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.d for r in df.select("i", access_date("t").alias("d")).collect()}
    for i, text in enumerate(texts):
        assert got[i] == expected_day(text), text

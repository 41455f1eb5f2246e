"""CSV, console and partitioned-table sinks."""

from __future__ import annotations

import datetime as dt
import glob
import io
import os

from hypothesis import given, settings
from hypothesis import strategies as st

from logtally.plans import jobs
from logtally.sinks import console, csv_report, tables
from logtally.operators import counts

SCHEMA = "hostname string, url string, accessDate date, count bigint"
# Made-up report rows with awkward values.
ROWS = [
    ("h1", '/q?a="x",b', dt.date(2025, 7, 1), 9),
    ("h2", "/caf\xe9 \x01", dt.date(2025, 7, 1), 4),
    (" lead", "trail ", None, 3),
    ("h3", "back\\slash\"", dt.date(2025, 7, 2), 1),
    ("\x00h4", "#/x\ty", dt.date(2025, 7, 2), 1),
]


def test_csv_roundtrip_and_overwrite(spark, scratch):
    path = os.path.join(scratch, "report")
    df = spark.createDataFrame(ROWS, SCHEMA)
    order = jobs.report_order(counts.PAIR_KEYS)
    csv_report.write_csv_report(df, path, order)
    csv_report.write_csv_report(df, path, order)
    parts = glob.glob(os.path.join(path, "part-*"))
    assert len(parts) == 1
    back = csv_report.read_csv_report(spark, path, SCHEMA).collect()
    assert sorted(map(tuple, back), key=str) == sorted(ROWS, key=str)
    days = [r.accessDate for r in back]
    assert days == sorted([d for d in days if d]) + [None]
    with open(parts[0], encoding="utf-8") as f:
        text = f.read()
    assert not text.startswith("hostname")


def test_console_prints_everything_whole(spark):
    long_url = "/" + "x" * 3000
    rows = [("h%02d" % i, long_url if i == 7 else "/u%d" % i, dt.date(2025, 7, 1), 100 - i) for i in range(25)]
    df = spark.createDataFrame(rows, SCHEMA)
    buf = io.StringIO()
    printed = console.print_report(df, jobs.report_order(counts.PAIR_KEYS), buf)
    lines = buf.getvalue().split("\n")[:-1]
    assert printed == 25 and len(lines) == 26
    assert any(long_url in line for line in lines)
    assert lines[1].startswith("h00\t")


def test_day_partitioned_table_replaces(spark, scratch):
    path = os.path.join(scratch, "clean")
    df = spark.createDataFrame([(h, u, d) for h, u, d, _ in ROWS], "hostname string, url string, accessDate date")
    tables.write_day_partitioned(df, path)
    tables.write_day_partitioned(df, path)
    back = tables.read_day_partitioned(spark, path, "hostname string, url string, accessDate date").collect()
    assert sorted(map(tuple, back), key=str) == sorted([(h, u, d) for h, u, d, _ in ROWS], key=str)
    assert any(p.endswith("__HIVE_DEFAULT_PARTITION__") for p in os.listdir(path))


def test_replace_days_keeps_other_days(spark, scratch):
    path = os.path.join(scratch, "t")
    schema = "hostname string, count bigint, accessDate date"
    d1, d2 = dt.date(2025, 7, 1), dt.date(2025, 7, 2)
    tables.replace_days(spark.createDataFrame([("a", 1, d1), ("b", 2, d2), ("c", 3, None)], schema), path)
    tables.replace_days(spark.createDataFrame([("z", 9, d2), ("n", 7, None)], schema), path)
    back = sorted(map(tuple, tables.read_day_partitioned(spark, path, schema).collect()), key=str)
    assert back == sorted([("a", 1, d1), ("z", 9, d2), ("n", 7, None)], key=str)


# Report keys are log tokens and never hold a line break; every other Latin-1 character may appear.
LATIN1_TEXT = st.text(
    alphabet=st.characters(min_codepoint=0, max_codepoint=0xFF, blacklist_characters="\r\n"), min_size=1, max_size=40
)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(LATIN1_TEXT, LATIN1_TEXT, st.integers(1, 10**12)), min_size=1, max_size=30))
def test_csv_roundtrip_of_any_latin1_values(spark, tmp_path_factory, values):
    # Made-up report rows: arbitrary non-empty Latin-1 keys, including control characters.
    rows = [(h, u, dt.date(2025, 7, 1 + i % 3) if i % 4 else None, c) for i, (h, u, c) in enumerate(values)]
    path = str(tmp_path_factory.mktemp("csv"))
    df = spark.createDataFrame(rows, SCHEMA)
    csv_report.write_csv_report(df, path, jobs.report_order(counts.PAIR_KEYS))
    back = csv_report.read_csv_report(spark, path, SCHEMA).collect()
    assert sorted(map(tuple, back), key=repr) == sorted(rows, key=repr)

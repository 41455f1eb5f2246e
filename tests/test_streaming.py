"""Streaming counts and quarantine over made-up arrivals, stopped and restarted."""

from __future__ import annotations

import datetime as dt
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq

from logtally.operators import counts, ranking, records
from logtally.sinks import tables as table_sinks
from logtally.streaming import daily

SCHEMA = "file_name string, line_no bigint, line string"


def line(host, url, day, month="Jul"):
    return f'{host} - - [{day:02d}/{month}/2025:10:00:00 -0400] "GET {url} HTTP/1.0" 200 1'


# Made-up arrivals: the third batch holds a late line for the first day and junk.
BATCHES = [
    [line("a", "/x", 1), line("a", "/x", 1), line("b", "/y", 1), "junk"],
    [line("a", "/x", 2), line("c", "/z", 2), None, line("d", "/x", 31, "Jun"),
     line("e", "/y", 5).replace("2025", "+12025"), line("e", "/y", 5).replace("2025", "0000")],
    [line("b", "/y", 1), line("b", "/y", 1), line("b", "/y", 1), " leading space"],
]


def land(folder, k, lines):
    os.makedirs(folder, exist_ok=True)
    table = pa.table({"file_name": [f"f{k}"] * len(lines), "line_no": list(range(1, len(lines) + 1)), "line": lines})
    path = os.path.join(folder, f"batch-{k}.parquet")
    pq.write_table(table, path)
    t = time.time() - 100 + k
    os.utime(path, (t, t))


def run(spark, root, start):
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(os.path.join(root, "landing"))
    query = start(stream)
    query.awaitTermination()
    assert query.exception() is None


def test_counts_and_report_survive_a_restart(spark, scratch):
    table = daily.DailyCountsTable(os.path.join(scratch, "counts"), counts.PAIR_KEYS, os.path.join(scratch, "report"), n=1)
    start = lambda s: daily.start_daily_counts_stream(s, table, os.path.join(scratch, "ckpt"), available_now=True)
    land(os.path.join(scratch, "landing"), 0, BATCHES[0])
    land(os.path.join(scratch, "landing"), 1, BATCHES[1])
    run(spark, scratch, start)
    land(os.path.join(scratch, "landing"), 2, BATCHES[2])
    run(spark, scratch, start)
    run(spark, scratch, start)  # nothing new: nothing recounted
    schema = "hostname string, url string, count bigint, accessDate date"
    got = sorted(map(tuple, table.read_counts(spark).collect()), key=str)
    all_lines = spark.createDataFrame([(l,) for b in BATCHES for l in b], "line string")
    want = sorted(map(tuple, counts.daily_counts(records.clean_records(all_lines)).collect()), key=str)
    assert got == want
    d1 = dt.date(2025, 7, 1)
    assert ("b", "/y", d1, 4) in got
    # The last batch changed one count, and wrote no other.
    last = spark.read.parquet(os.path.join(scratch, "counts", "span=0", "batch_id=2")).collect()
    assert [(r.hostname, r.url, r["count"], r.accessDate) for r in last] == [("b", "/y", 4, d1)]
    report = table_sinks.read_day_partitioned(spark, os.path.join(scratch, "report"), schema).collect()
    assert sorted((r.accessDate is None, str(r.accessDate), r.hostname, r["count"]) for r in report) == sorted(
        (r.accessDate is None, str(r.accessDate), r.hostname, r["count"])
        for r in ranking.top_n_per_day(counts.daily_counts(records.clean_records(all_lines)), 1).collect()
    )


def test_a_batch_uploads_only_changes_of_the_counts(spark, scratch):
    table = daily.DailyCountsTable(os.path.join(scratch, "counts"))
    checkpoint = os.path.join(scratch, "ckpt")
    land(os.path.join(scratch, "landing"), 0, BATCHES[0])
    run(spark, scratch, lambda s: daily.start_daily_counts_stream(s, table, checkpoint, available_now=True))
    stored = [name for _, _, names in os.walk(os.path.join(checkpoint, "state")) for name in names]
    assert any(name.endswith(".changelog") for name in stored)
    assert all(spark.conf.get(setting, None) is None for setting in daily.STATE_SETTINGS)


def test_quarantine_stream_once_per_row(spark, scratch):
    start = lambda s: daily.start_quarantine_stream(
        s, os.path.join(scratch, "quarantine"), os.path.join(scratch, "ckpt"), available_now=True
    )
    land(os.path.join(scratch, "landing"), 0, BATCHES[0])
    run(spark, scratch, start)
    land(os.path.join(scratch, "landing"), 1, BATCHES[1])
    land(os.path.join(scratch, "landing"), 2, BATCHES[2])
    run(spark, scratch, start)
    got = sorted(map(tuple, spark.read.parquet(os.path.join(scratch, "quarantine")).collect()))
    assert got == [("f0", 4, "junk"), ("f1", 3, ""), ("f2", 4, " leading space")]

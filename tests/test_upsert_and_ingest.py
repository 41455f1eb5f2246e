"""The batch-by-batch report table and the folder ingest, on made-up inputs."""

from __future__ import annotations

import gzip
import os
import time

from logtally.operators import counts, ranking, records
from logtally.plans.upsert import DailyTopPairsTable
from logtally.streaming import ingest


def line(host, url, day):
    return f'{host} - - [{day:02d}/Jul/2025:10:00:00 -0400] "GET {url} HTTP/1.0" 200 1'


# Made-up batches; the second reaches back to day 1 and holds an undated line.
BATCHES = [
    [line("a", "/x", 1), line("b", "/y", 1), line("c", "/z", 2), "junk"],
    [line("b", "/y", 1), line("b", "/y", 1), line("d", "/w", 3), line("e", "/v", 32)],
    [line("f", "/u", 3)],
]


def test_upsert_replaces_only_touched_days_and_ignores_replays(spark, scratch):
    table = DailyTopPairsTable(os.path.join(scratch, "counts"), os.path.join(scratch, "report"), n=1)
    frames = [spark.createDataFrame([(l,) for l in b], "line string") for b in BATCHES]
    table.apply(frames[0], 0)
    table.apply(frames[1], 1)
    day2 = os.path.join(scratch, "report", "accessDate=2025-07-02")
    before = sorted(os.listdir(day2))
    table.apply(frames[1], 1)  # a replayed batch
    table.apply(frames[2], 2)
    assert sorted(os.listdir(day2)) == before
    everything = spark.createDataFrame([(l,) for b in BATCHES for l in b], "line string")
    want = ranking.top_n_per_day(counts.daily_counts(records.clean_records(everything)), 1).collect()
    assert sorted(map(tuple, table.read(spark).collect()), key=str) == sorted(map(tuple, want), key=str)


def test_folder_ingest_lands_every_file_once_across_restarts(spark, scratch):
    watched = os.path.join(scratch, "watched")
    lines_path = os.path.join(scratch, "lines")
    checkpoint = os.path.join(scratch, "ckpt")
    files = {
        "s1/a.log.gz": b"caf\xe9\nx\ry\n",
        "s1/b": b"one\r\ntwo\n\nthree",
        "s2/c.log.gz": b"\x85mid\x85\n",
    }
    names = list(files)
    stamp = time.time() - 100
    for phase, part in enumerate((names[:2], names[2:])):
        for i, name in enumerate(part):
            path = os.path.join(watched, name)
            os.makedirs(os.path.dirname(path), exist_ok=True)
            with open(path, "wb") as f:
                f.write(gzip.compress(files[name]) if name != "s1/b" or phase == 0 else files[name])
            os.utime(path, (stamp + phase * 10 + i, stamp + phase * 10 + i))
        query = ingest.start_folder_ingest(spark, watched, lines_path, checkpoint, max_files_per_batch=1, available_now=True)
        query.awaitTermination()
        assert query.exception() is None
    got = sorted(map(tuple, ingest.read_landed_lines(spark, lines_path).collect()))
    assert got == [
        ("s1/a.log.gz", 1, "caf\xe9"), ("s1/a.log.gz", 2, "x"), ("s1/a.log.gz", 3, "y"),
        ("s1/b", 1, "one"), ("s1/b", 2, "two"), ("s1/b", 3, ""), ("s1/b", 4, "three"),
        ("s2/c.log.gz", 1, "\x85mid\x85"),
    ]


def test_a_day_missing_from_the_report_is_ranked_from_all_its_counts(spark, scratch):
    frames = [spark.createDataFrame([(l,) for l in b], "line string") for b in BATCHES]
    counts_path = os.path.join(scratch, "counts")
    first = DailyTopPairsTable(counts_path, os.path.join(scratch, "report-a"))
    first.apply(frames[0], 0)
    first.apply(frames[1], 1)
    # A report without any day (as after an interrupted replacement) next to the same counts.
    second = DailyTopPairsTable(counts_path, os.path.join(scratch, "report-b"))
    second.apply(frames[2], 2)
    assert sorted((r.hostname, r["count"]) for r in second.read(spark).collect()) == [("d", 1), ("f", 1)]


def test_a_batch_writes_only_changed_counts(spark, scratch):
    table = DailyTopPairsTable(os.path.join(scratch, "counts"), os.path.join(scratch, "report"))
    for batch_id, batch in enumerate(BATCHES):
        table.apply(spark.createDataFrame([(l,) for l in batch], "line string"), batch_id)
    written = spark.read.parquet(os.path.join(scratch, "counts")).collect()
    assert sorted((r.batch_id, r.hostname, r["count"]) for r in written) == [
        (0, "a", 1), (0, "b", 1), (0, "c", 1), (1, "b", 3), (1, "d", 1), (1, "e", 1), (2, "f", 1),
    ]


def test_a_day_is_ranked_from_each_batch_s_leading_counts(spark, scratch):
    # Made-up requests of one day: "b" overtakes "a" in the second batch, among many hosts with one request.
    batches = [["a"] * 3 + ["b"] * 2, ["b"] * 2 + [f"h{k}" for k in range(50)], ["d"]]
    frames = [spark.createDataFrame([(line(host, "/x", 1),) for host in batch], "line string") for batch in batches]
    counts_path = os.path.join(scratch, "counts")
    first = DailyTopPairsTable(counts_path, os.path.join(scratch, "report-a"), n=1)
    first.apply(frames[0], 0)
    first.apply(frames[1], 1)
    # A report that lacks the day, as after an interrupted replacement.
    second = DailyTopPairsTable(counts_path, os.path.join(scratch, "report-b"), n=1)
    latest, ranked = second._table._latest, []
    second._table._latest = lambda rows: (ranked.append(rows.count()), latest(rows))[1]
    second.apply(frames[2], 2)
    assert [(r.hostname, r["count"]) for r in second.read(spark).collect()] == [("b", 4)]
    assert ranked == [3]  # one of each batch

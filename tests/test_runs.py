"""Serving submitted runs, checked against a brute-force computation."""

from __future__ import annotations

import collections
import io
import os

from log_tables import tables_dir
from logtally import tables
from logtally.functions.arguments import RANKINGS, parse_top_n
from logtally.operators import records
from logtally.plans import runs


def brute_force(clean_rows, keys_index, n):
    per_day = collections.defaultdict(collections.Counter)
    for r in clean_rows:
        per_day[r[2]][tuple(r[i] for i in keys_index)] += 1
    out = []
    for day, c in per_day.items():
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:n]
        out += [(key, day, count) for key, count in ranked]
    return out


def test_serve_runs(spark, scratch):
    folder = tables_dir("sf0.001")
    job_runs = tables.job_runs(spark, folder)
    lines = tables.access_log(spark, folder).select("line")
    buf = io.StringIO()
    got = runs.serve_runs(spark, job_runs, lines, scratch, buf).collect()
    clean = records.clean_records(lines).collect()
    wanted = []
    console_rows = 0
    for run in job_runs.collect():
        n = parse_top_n(run.n_arg)
        if run.env_arg is None or n is None or (run.ranking is not None and run.ranking not in RANKINGS):
            continue
        ranking = run.ranking or "pairs"
        idx = {"pairs": (0, 1), "hosts": (0,), "urls": (1,)}[ranking]
        for key, day, count in brute_force(clean, idx, n):
            host = key[0] if ranking != "urls" else None
            url = key[-1] if ranking != "hosts" else None
            wanted.append((run.run_id, ranking, host, url, day, count))
            console_rows += run.env_arg == "local"
    assert collections.Counter(map(tuple, got)) == collections.Counter(wanted)
    assert buf.getvalue().count("\n") == console_rows + 1
    invalid = spark.read.parquet(os.path.join(scratch, "invalid_runs")).collect()
    assert invalid and all(r.reason for r in invalid)
    assert os.path.isdir(os.path.join(scratch, "reports"))


def test_many_runs_get_the_same_rows_as_few(spark, scratch, monkeypatch):
    folder = tables_dir("sf0.001")
    job_runs = tables.job_runs(spark, folder)
    lines = tables.access_log(spark, folder).select("line")
    few = collections.Counter(map(tuple, runs.requested_reports(job_runs, lines)[0].collect()))
    monkeypatch.setattr(runs, "BROADCAST_RUNS", 0)
    many = collections.Counter(map(tuple, runs.requested_reports(job_runs, lines)[0].collect()))
    assert many == few


def test_rows_that_console_runs_share_are_fetched_once(spark, scratch, monkeypatch):
    # Made-up requests and runs.
    lines = spark.createDataFrame([(f'h{i} - - [0{1 + i % 3}/Jul/2025:00:00:00 +0000] "GET /{i} HTTP/1.0" 200 1',) for i in range(30)], "line string")
    job_runs = spark.createDataFrame([(i, "local", str(4 + i), "pairs") for i in range(20)], "run_id bigint, env_arg string, n_arg string, ranking string")
    fetched = []
    fetch = type(lines).toLocalIterator

    def counted(df, *args):
        for row in fetch(df, *args):
            fetched.append(row)
            yield row

    monkeypatch.setattr(type(lines), "toLocalIterator", counted)
    buf = io.StringIO()
    rows = runs.serve_runs(spark, job_runs, lines, scratch, buf).collect()
    printed = buf.getvalue().splitlines()[1:]
    assert sorted(printed) == sorted("\t".join("NULL" if v is None else str(v) for v in row) for row in rows)
    order = [(int(run), day) for run, _, _, _, day, _ in (line.split("\t") for line in printed)]
    assert order == sorted(order)
    assert len(printed) == sum(3 * min(4 + i, 10) for i in range(20))
    assert len(fetched) <= 30 + 20  # the ranked rows and the runs


def test_no_valid_run_gives_no_rows(spark, scratch):
    job_runs = spark.createDataFrame([(1, "local", "0", "pairs")], "run_id bigint, env_arg string, n_arg string, ranking string")
    lines = spark.createDataFrame([("made up",)], "line string")
    assert runs.serve_runs(spark, job_runs, lines, scratch, io.StringIO()).collect() == []

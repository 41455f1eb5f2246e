"""The folder report and the catalogue job on made-up log files."""

from __future__ import annotations

import datetime as dt
import glob
import gzip
import io
import os

import pytest

from logtally.plans import jobs


def line(host, url, day):
    return f'{host} - - [{day:02d}/Jul/2025:10:00:00 -0400] "GET {url} HTTP/1.0" 200 1'


# Made-up log content with rejects, a NULL day and a Latin-1 URL.
LINES = [line("a", "/x", 1), line("a", "/x", 1), line("b", "/caf\xe9", 1), "junk \xe9", "",
         line("c", "/y", 2), 'd - - [31/Jun/2025:10:00:00 -0400] "GET /z HTTP/1.0" 200 1']


def write_gz(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "wb") as f:
        f.write(gzip.compress("\n".join(lines).encode("latin-1") + b"\n"))
    return path


def test_folder_report_and_quarantine(spark, scratch):
    logs = os.path.join(scratch, "logs")
    write_gz(logs, "one.log.gz", LINES[:4])
    write_gz(logs, "two.log.gz", LINES[4:])
    report = os.path.join(scratch, "report")
    quarantine = os.path.join(scratch, "quarantine")
    rows = jobs.folder_report(spark, logs, report, quarantine, 1, "pairs")
    got = sorted(map(tuple, rows.collect()), key=str)
    assert got == sorted([("a", "/x", dt.date(2025, 7, 1), 2), ("c", "/y", dt.date(2025, 7, 2), 1),
                          ("d", "/z", None, 1)], key=str)
    assert len(glob.glob(os.path.join(report, "part-*"))) == 1
    assert sorted(r.line for r in spark.read.parquet(quarantine).collect()) == ["", "junk \xe9"]


def test_folder_report_checks_n_before_reading(spark, scratch):
    with pytest.raises(ValueError):
        jobs.folder_report(spark, os.path.join(scratch, "missing"), scratch, scratch, 0)


def test_catalogue_job_prints_for_local(spark, scratch):
    path = write_gz(os.path.join(scratch, "primary"), "f.log", LINES)
    catalogue = spark.createDataFrame(
        [(1, "f.log", "ISO-8859-1", "file://" + path, None)],
        "file_id bigint, file_name string, charset string, primary_url string, mirror_url string",
    )
    out = io.StringIO()
    rows = jobs.daily_top_pairs_job(spark, "local", "+02", catalogue, os.path.join(scratch, "work"), out=out)
    assert rows.count() == 4
    printed = out.getvalue().split("\n")
    assert printed[0] == "hostname\turl\taccessDate\tcount" and len(printed) == 6
    quarantined = spark.read.parquet(os.path.join(scratch, "work", "quarantine")).collect()
    assert sorted((r.line_no, r.line) for r in quarantined) == [(4, "junk \xe9"), (5, "")]


@pytest.mark.parametrize("env,n", [(None, "5"), ("prod", "0"), ("prod", "5.0"), ("prod", " 5")])
def test_catalogue_job_checks_arguments_before_reading(spark, scratch, env, n):
    catalogue = spark.createDataFrame(
        [(1, "f", "ISO-8859-1", "file:///nonexistent", None)],
        "file_id bigint, file_name string, charset string, primary_url string, mirror_url string",
    )
    with pytest.raises(ValueError):
        jobs.daily_top_pairs_job(spark, env, n, catalogue, scratch)


def test_command_line_checks_arguments_first(capsys):
    from logtally import cli

    assert cli.main(["prod", "five", "--catalogue", "/nonexistent", "--work-dir", "/nonexistent"]) == 2
    assert "N must be a whole number" in capsys.readouterr().err


def test_command_line_runs_the_job(spark, scratch):
    from logtally import cli

    path = write_gz(os.path.join(scratch, "primary"), "f.log", LINES)
    catalogue = os.path.join(scratch, "catalogue")
    spark.createDataFrame(
        [(1, "f.log", "ISO-8859-1", "file://" + path, None)],
        "file_id bigint, file_name string, charset string, primary_url string, mirror_url string",
    ).write.parquet(catalogue)
    work = os.path.join(scratch, "work")
    assert cli.main(["prod", "5", "--catalogue", catalogue, "--work-dir", work]) == 0
    assert len(glob.glob(os.path.join(work, "report", "part-*"))) == 1

"""File scans, URL fetching and mirror failover on files written by the tests."""

from __future__ import annotations

import gzip
import os

import pytest

from logtally.sources import  urls

RAW = b"caf\xe9\ncaf\xe8\r\n\nx\ry\x85z\nlast"
EXPECTED = ["caf\xe9", "caf\xe8", "", "x", "y\x85z", "last"]


def write(path: str, data: bytes) -> str:
    with open(path, "wb") as f:
        f.write(data)
    return path


def catalogue(spark, rows):
    return spark.createDataFrame(rows, "file_id bigint, file_name string, charset string, primary_url string, mirror_url string")


def test_url_reader_detects_gzip_by_content(spark, scratch):
    plain = write(os.path.join(scratch, "plain.log.gz"), RAW)  # misleading name, no compression
    zipped = write(os.path.join(scratch, "noext"), gzip.compress(RAW))
    utf8 = write(os.path.join(scratch, "u.log"), "caf\xe9\nlast".encode("utf-8"))
    cat = spark.createDataFrame(
        [("p", "file://" + plain, "ISO-8859-1"), ("z", "file://" + zipped, "ISO-8859-1"), ("u", "file://" + utf8, "UTF-8")],
        "file_name string, url string, charset string",
    )
    rows = sorted(urls.fetch_lines(cat).collect())
    by_file = {}
    for r in rows:
        by_file.setdefault(r.file_name, []).append((r.line_no, r.line))
    expected = list(enumerate(EXPECTED, start=1))
    assert by_file["p"] == expected
    assert by_file["z"] == expected
    assert by_file["u"] == [(1, "caf\xe9"), (2, "last")]


def test_fetch_fails_when_a_file_changed_since_it_was_counted(spark, scratch):
    path = write(os.path.join(scratch, "f.log"), b"a\nb\n")
    cat = spark.createDataFrame([("f", "file://" + path, "ISO-8859-1", 3)], "file_name string, url string, charset string, n bigint")
    with pytest.raises(Exception, match="expected 3"):
        urls.fetch_lines(cat, expected_col="n").collect()

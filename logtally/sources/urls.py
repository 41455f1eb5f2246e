"""Fetching log files by URL on the executors.

A catalogue of files (one row per file with its URL and charset) is spread
over tasks, and each task streams its files: it opens the URL, recognises
gzip by its first two bytes whatever the file is called, decodes the text
with the file's charset, splits lines at LF, CR and CRLF only and hands the
lines to Spark in bounded Arrow batches.  No file passes whole through the
memory of any machine, and nothing travels through the Spark driver.

Supported URLs: ``http``, ``https`` and ``ftp`` (standard library), and any
file system Arrow can open (``file``, ``hdfs``, ``s3`` ...).
"""

from __future__ import annotations

import gzip
import io
import urllib.request
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlparse

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtally.session import python_workers_import_logtally

GZIP_MAGIC = b"\x1f\x8b"
BATCH_LINES = 8192
# Files are spread one per task up to this many tasks; beyond it each task streams several files.
MAX_TASKS = 100_000
TIMEOUT_SECONDS = 60.0

LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


@contextmanager
def open_url(url: str, timeout: float = TIMEOUT_SECONDS):
    """Open ``url`` for binary reading as a stream."""
    scheme = urlparse(url).scheme.lower()
    if scheme in ("http", "https", "ftp"):
        stream = urllib.request.urlopen(url, timeout=timeout)
    else:
        import pyarrow.fs as pafs

        fs, path = pafs.FileSystem.from_uri(url if scheme else "file://" + url)
        stream = fs.open_input_stream(path, compression=None)
    try:
        yield stream
    finally:
        stream.close()


def iter_lines(raw, charset: str) -> Iterator[str]:
    """Decoded lines of a binary stream, gzip detected by content.

    Universal-newline decoding ends lines at LF, CR and CRLF only, keeps
    empty lines and adds no row for a final line end.
    """
    buffered = io.BufferedReader(raw) if not hasattr(raw, "peek") else raw
    body = gzip.GzipFile(fileobj=buffered, mode="rb") if buffered.peek(2)[:2] == GZIP_MAGIC else buffered
    text = io.TextIOWrapper(body, encoding=charset, errors="strict", newline=None)
    for line in text:
        yield line[:-1] if line.endswith("\n") else line


class _Raw(io.RawIOBase):
    """Adapts any object with ``read`` to ``io.BufferedReader``."""

    def __init__(self, stream):
        self._stream = stream

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data = self._stream.read(len(buffer))
        n = len(data)
        buffer[:n] = data
        return n


def file_lines(url: str, charset: str, timeout: float = TIMEOUT_SECONDS) -> Iterator[str]:
    """Stream the decoded lines of the file at ``url``."""
    with open_url(url, timeout) as stream:
        yield from iter_lines(io.BufferedReader(_Raw(stream), buffer_size=1 << 20), charset)


def _batch(names: list, numbers: list, lines: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(names, pa.string()), pa.array(numbers, pa.int64()), pa.array(lines, pa.string())],
        schema=pa.schema([("file_name", pa.string()), ("line_no", pa.int64()), ("line", pa.string())]),
    )


def _line_batches(files: Iterator[tuple], batch_lines: int, timeout: float) -> Iterator[pa.RecordBatch]:
    names: list = []
    numbers: list = []
    lines: list = []
    for name, url, charset, expected in files:
        n = 0
        for n, line in enumerate(file_lines(url, charset, timeout), start=1):
            names.append(name)
            numbers.append(n)
            lines.append(line)
            if len(lines) >= batch_lines:
                yield _batch(names, numbers, lines)
                names, numbers, lines = [], [], []
        if expected is not None and n != expected:
            raise OSError(f"{url}: read {n} lines, expected {expected}; the file changed while loading")
    if lines:
        yield _batch(names, numbers, lines)


def fetch_lines(
    files: DataFrame,
    url_col: str = "url",
    charset_col: str = "charset",
    name_col: str = "file_name",
    expected_col: str | None = None,
    tasks: int | None = None,
    batch_lines: int = BATCH_LINES,
    timeout: float = TIMEOUT_SECONDS,
) -> DataFrame:
    """Lines of every file in ``files`` as (file_name, line_no, line).

    ``line_no`` is the 1-based position of the line in its file.  When
    ``expected_col`` names a column of line counts, a file that yields a
    different number of lines fails its task instead of landing partially.
    ``tasks`` sets how many tasks share the files (default: one per file).
    """
    expected = F.col(expected_col).cast("bigint") if expected_col else F.lit(None).cast("bigint")
    catalogue = files.select(
        F.col(name_col).alias("name"),
        F.col(url_col).alias("url"),
        F.coalesce(F.col(charset_col), F.lit("ISO-8859-1")).alias("charset"),
        expected.alias("expected"),
    )
    python_workers_import_logtally(files.sparkSession)
    if tasks is None:
        tasks = max(1, min(catalogue.count(), MAX_TASKS))
    spread = catalogue.repartition(tasks)

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in batches:
                cols = batch.to_pydict()
                yield from zip(cols["name"], cols["url"], cols["charset"], cols["expected"])

        yield from _line_batches(rows(), batch_lines, timeout)

    return spread.mapInArrow(fetch, LINES_SCHEMA)

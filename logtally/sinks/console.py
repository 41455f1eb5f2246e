"""Console sink: print a whole report, every value in full.

Rows reach the driver one partition at a time through ``toLocalIterator``,
so printing a long report never holds all of it in driver memory.
"""

from __future__ import annotations

import sys
import tempfile
import zlib
from collections.abc import Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter
from typing import TextIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.session import python_workers_import_logtally

DAY = "__day"
_PACKED = pa.schema([("day", pa.date32()), ("rows", pa.int64()), ("lines", pa.binary())])


def _text(value: object) -> str:
    return "NULL" if value is None else str(value)


def print_report(report: DataFrame, order: Sequence[Column | str] = (), out: TextIO | None = None) -> int:
    """Print a header and then every row of ``report``; returns the rows printed.

    Values are never shortened: a URL of thousands of characters is printed
    whole.  Columns are separated by tabs, which no token of a log line holds.
    """
    out = out if out is not None else sys.stdout
    ordered = report.orderBy(*order) if order else report
    out.write("\t".join(report.columns) + "\n")
    printed = 0
    for row in ordered.toLocalIterator():
        out.write("\t".join(_text(v) for v in row) + "\n")
        printed += 1
    out.flush()
    return printed


def _packed_days(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of (``DAY``, columns...), sorted by day, as compressed printed lines of one day each."""
    for batch in batches:
        for day, rows in groupby(batch.to_pylist(), itemgetter(DAY)):
            lines = ["\t".join(_text(value) for name, value in row.items() if name != DAY) + "\n" for row in rows]
            yield pa.RecordBatch.from_pylist([{"day": day, "rows": len(lines), "lines": zlib.compress("".join(lines).encode())}], _PACKED)


class RankedLines:
    """The rows of a daily ranking as printed lines, kept to be printed up to several N.

    ``ranked`` is sorted by the day column ``day``, then rank.  Its rows are fetched
    once, compressed and one partition at a time, and wait in a temporary file
    rather than in memory.
    """

    def __init__(self, ranked: DataFrame, day: str):
        python_workers_import_logtally(ranked.sparkSession)
        self._file = tempfile.TemporaryFile()
        self._days: list[list[int]] = []  # where each day begins in the file, and its number of rows
        at, latest = 0, object()
        packed = ranked.select(F.col(day).alias(DAY), *ranked.columns).mapInArrow(_packed_days, "day date, rows bigint, lines binary")
        for of_day, rows, lines in packed.toLocalIterator():
            if of_day != latest:
                latest = of_day
                self._days.append([at, 0])
            at += self._file.write(zlib.decompress(lines))
            self._days[-1][1] += rows

    def top(self, n: int) -> Iterator[str]:
        """The lines of the first ``n`` rows of every day."""
        for begin, rows in self._days:
            self._file.seek(begin)
            for line in islice(self._file, min(n, rows)):
                yield line.decode()

    def close(self) -> None:
        self._file.close()

"""Web archives (WARC 1.1) in which each payload is stored once and repeated as a revisit.

Only headers (page, URL, digest, length) are shuffled to find the first page of
each payload.  Payloads are written where they are read, unless there are too many
revisits to broadcast: then pages meet them by a join on page id and digest.
Every record is a gzip member of its own, as the standard recommends, so a tool
that knows a record's offset reads it alone.  Files are written by Spark's own
text writer, so any file system works and a task that is lost or repeated leaves
no partial archive behind.
"""

from __future__ import annotations

import io
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm.work import saved
from logtally.session import python_workers_import_logtally

_END = "\r\n"
# Digits of base 32 as the JVM writes them, and as RFC 4648 does.
_DIGITS, _BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_RECORD = "urn:x-page:"
# An archive is closed once it holds so many bytes.
FILE_BYTES = 64_000_000
_GZIP = 16 + zlib.MAX_WBITS


def sha1_base32(payload: Column) -> Column:
    """SHA-1 of a text's UTF-8 bytes in upper-case base 32."""
    digest = F.sha1(payload)
    digits = [F.lpad(F.conv(F.substring(digest, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*digits), _DIGITS, _BASE32)


def resolve_revisits(headers: DataFrame, min_bytes: int = 0) -> DataFrame:
    """(page_id, digest, refers_to, refers_to_url) of each page whose payload an earlier page id has.

    ``headers`` are (page_id, url, digest, bytes); payloads of fewer than
    ``min_bytes`` bytes and those of pages without an id are never revisits, nor
    revisited.
    """
    long = headers.filter((F.col("bytes") >= min_bytes) & F.col("page_id").isNotNull())
    first = long.groupBy("digest").agg(F.min(F.struct("page_id", "url")).alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    repeats = long.select("page_id", "digest").join(first, "digest").filter("page_id <> first.page_id")
    return repeats.select("page_id", "digest", F.col("first.page_id").alias("refers_to"), F.col("first.url").alias("refers_to_url")).distinct()


def _member(data: bytes) -> bytes:
    packer = zlib.compressobj(wbits=_GZIP)
    return packer.compress(data) + packer.flush()


def _archives(file_bytes: int):
    """Packs records (binary) into whole archives, one row each."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def archive() -> pa.RecordBatch:
            # A member ends in the highest byte of its length.  The writer's separator stands in for that byte, which is 0 in an empty member.
            if held[-1]:
                held.extend(_member(b""))
            return pa.RecordBatch.from_arrays([pa.array([memoryview(held)[:-1]], pa.binary())], names=["value"])

        held = bytearray()
        for record in (record for batch in batches for record in batch.column(0)):
            held += _member(record.as_buffer())
            if len(held) >= file_bytes:
                yield archive()
                held = bytearray()
        if held:
            yield archive()

    return pack


def _rename_archives(spark: SparkSession, path: str) -> None:
    """Give the files that Spark wrote the ending by which other tools know archives."""
    jvm = spark._jvm.org.apache.hadoop.fs
    files = jvm.Path(path).getFileSystem(spark._jsc.hadoopConfiguration())
    for file in files.globStatus(jvm.Path(path, "part-*.txt")):
        files.rename(file.getPath(), jvm.Path(path, file.getPath().getName().removesuffix(".txt") + ".warc.gz"))


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", file_bytes: int = FILE_BYTES) -> None:
    """Write one WARC record per row of ``pages`` into ``.warc.gz`` files in the new folder ``path``.

    The payload is the HTML in UTF-8, empty for null.  Rows that repeat a page id
    are archived as often as they occur, each with its own payload.  Control characters and spaces in a URL
    are percent-encoded; a null URL is named after its page.  A file is closed once
    it holds ``file_bytes``, so none exceeds that by more than one record.
    """
    python_workers_import_logtally(pages.sparkSession)
    unsafe = [*map(chr, range(0x21)), "\x7f"]
    url = F.col(url_col)
    for character in unsafe:
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    page = F.concat(F.lit(_RECORD), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.coalesce(F.nullif(url, F.lit("")), page).alias("url"), F.coalesce(html_col, F.lit("")).alias("html"))
    rows = rows.withColumn("digest", sha1_base32(F.col("html")))
    headers = saved(rows.select("page_id", "url", "digest", F.octet_length("html").alias("bytes")), "headers")
    revisits = saved(resolve_revisits(headers, min_bytes), "revisits")
    revisit = F.col("refers_to").isNotNull()
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(_END))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}"), line("Content-Length", F.octet_length("html").cast("string")), F.lit(_END))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    record = F.concat(
        F.lit(f"WARC/1.1{_END}"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit(f"<{_RECORD}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        line("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", F.col("url")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, F.concat(
            line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            line("WARC-Refers-To", F.concat(F.lit(f"<{_RECORD}"), F.col("refers_to").cast("string"), F.lit(">"))),
            line("WARC-Refers-To-Target-URI", F.col("refers_to_url")),
        )).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length("block").cast("string")),
        F.lit(_END),
        F.col("block"),
        F.lit(_END * 2),
    )
    archived = rows.join(revisits, ["page_id", "digest"], "left").withColumn("block", block).select(record.cast("binary").alias("value"))
    packed = archived.mapInArrow(_archives(file_bytes), "value binary").select(F.col("value").cast("string"))
    packed.write.option("lineSep", "\0").option("maxRecordsPerFile", 1).text(path)
    _rename_archives(pages.sparkSession, path)


def _members(archive: memoryview) -> Iterator[tuple[int, bytes]]:
    """(offset, content) of every gzip member."""
    at = 0
    while at < len(archive):
        start, member, parts = at, zlib.decompressobj(wbits=_GZIP), []
        while not member.eof:
            if at >= len(archive):
                raise ValueError(f"the record at byte {start} is cut off")
            parts.append(member.decompress(archive[at : at + 65_536]))
            at += 65_536
        at = min(at, len(archive)) - len(member.unused_data)
        yield start, b"".join(parts)


def _records(archive: memoryview) -> Iterator[dict]:
    """The records of one archive, one at a time: headers in lower case, the block, and the offset of the gzip member."""
    for offset, content in _members(archive):
        file = io.BytesIO(content)
        while first := file.readline():
            if not first.strip():
                continue
            if not first.startswith(b"WARC/1."):
                raise ValueError(f"not a WARC record: {first[:80]!r}")
            record = {}
            while line := file.readline().strip():
                name, _, value = line.decode().partition(":")
                record[name.lower()] = value.strip()
            yield record | {"block": file.read(int(record["content-length"])), "offset": offset}


def _page_id(record_id: str | None) -> int | None:
    digits = (record_id or "").strip("<>").removeprefix(_RECORD)
    return int(digits) if digits else None


_READ = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.string()), ("archive", pa.string()), ("offset", pa.int64())])


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for name, archive in ((name.as_py(), file.as_buffer()) for batch in batches for name, file in zip(*batch.columns)):
        rows, held = [], 0
        for r in _records(memoryview(archive)):
            http, _, payload = r["block"].partition(b"\r\n\r\n")
            length = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
            kept = r["warc-type"] == "response"
            if kept and length != len(payload):
                raise ValueError(f"record {r['warc-record-id']} holds {len(payload)} of {length} bytes")
            rows.append((_page_id(r["warc-record-id"]), r.get("warc-target-uri"), length, r["warc-payload-digest"].removeprefix("sha1:"), r["warc-type"], _page_id(r.get("warc-refers-to")), payload.decode() if kept else None, name, r["offset"]))
            held += len(payload)
            if held > 8_000_000:
                yield pa.RecordBatch.from_pylist([dict(zip(_READ.names, row)) for row in rows], _READ)
                rows, held = [], 0
        yield pa.RecordBatch.from_pylist([dict(zip(_READ.names, row)) for row in rows], _READ)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives in ``path``; revisits have no payload of their own.

    ``payload_bytes`` and ``payload_digest`` describe the full payload: a revisit
    keeps the length and digest of what it repeats.  ``archive`` and ``offset`` (in
    bytes) say where a record can be read alone.
    """
    python_workers_import_logtally(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select(F.element_at(F.split("path", "/"), -1), "content")
    return files.mapInArrow(_read_files, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload string, archive string, offset long")

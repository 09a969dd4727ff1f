"""Write web pages as WARC archives and read archives back, record by record in chunks."""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probelens.llm.storage import send_package, shared_folder

#: A longer payload is written as a first record and continuation records.
CHUNK_BYTES = 1 << 20
#: Ends the header of a record and the record itself.
BREAK = b"\r\n\r\n"
#: Rows of chunks are handed on after so many bytes.
BATCH_BYTES = 8 << 20

CHUNKS = ("record_id string, chunk int, is_last boolean, record_type string, refers_to string, "
          "target_uri string, http_header string, payload_bytes long, payload_digest string, data binary")


def base32_sha1(digest: "hashlib._Hash") -> str:
    return base64.b32encode(digest.digest()).decode()


def _chunks(payload: memoryview, size: int) -> Iterator[memoryview]:
    """Parts of at most ``size`` bytes that end between characters; one if empty."""
    start = 0
    while len(payload) - start > size:
        end = start + size
        while payload[end] & 0xC0 == 0x80:
            end -= 1
        yield payload[start:end]
        start = end
    yield payload[start:]


def _header(fields: dict[str, object]) -> bytes:
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in fields.items() if v is not None)]
    return "\r\n".join(lines).encode() + BREAK


def _records(record_id: str, uri: str | None, payload: memoryview, refers_to: str | None,
             date: str, chunk_bytes: int) -> Iterator[bytes]:
    """The archive records of one page: a revisit, or a response and its continuations."""
    uri = "".join(c if c > " " else f"%{ord(c):02X}" for c in uri) if uri else None
    common = {"WARC-Record-ID": f"<{record_id}>", "WARC-Date": date, "WARC-Target-URI": uri}
    if refers_to is not None:
        digest = hashlib.sha1(payload)
        yield _header({"WARC-Type": "revisit", **common, "WARC-Refers-To": f"<{refers_to}>",
                       "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                       "WARC-Payload-Digest": f"sha1:{base32_sha1(digest)}",
                       "X-Payload-Length": len(payload), "Content-Length": 0})
        return
    digest, parts = hashlib.sha1(), _chunks(payload, chunk_bytes)
    part, number, written = next(parts), 1, 0
    while part is not None:
        following = next(parts, None)
        digest.update(part)
        written += len(part)
        fields: dict[str, object] = {"WARC-Type": "response", **common}
        if number > 1:
            fields |= {"WARC-Type": "continuation", "WARC-Record-ID": f"<{record_id}:{number}>",
                       "WARC-Segment-Origin-ID": f"<{record_id}>"}
        if number > 1 or following is not None:
            fields["WARC-Segment-Number"] = number
        if following is None:
            fields["WARC-Payload-Digest"] = f"sha1:{base32_sha1(digest)}"
            if number > 1:
                fields["WARC-Segment-Total-Length"] = written
        fields |= {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(part)}
        yield _header(fields) + part
        part, number = following, number + 1


def write_archives(pages: DataFrame, folder: str, chunk_bytes: int = CHUNK_BYTES) -> None:
    """Write ``record_id``, ``uri``, ``payload`` and ``refers_to`` as gzipped WARC files in ``folder``.

    Each partition becomes one file. A row with ``refers_to`` is a revisit
    record without content. Payloads are cut into records of at most
    ``chunk_bytes``, each with the part's own header, and the digest is carried
    from part to part; a null payload is empty. Records end with an empty
    line twice, which serves Spark's text writer as line separator.
    """
    send_package(pages.sparkSession)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, size = [], 0
            for record_id, uri, payload, refers_to in zip(*batch.columns, strict=True):
                data = memoryview(payload.as_buffer() or b"")
                for record in _records(record_id.as_py(), uri.as_py(), data, refers_to.as_py(),
                                       date, chunk_bytes):
                    rows.append(record)
                    size += len(record)
                    if size >= BATCH_BYTES:
                        yield pa.record_batch([pa.array(rows, pa.binary()).cast(pa.string())], ["value"])
                        rows, size = [], 0
            if rows:
                yield pa.record_batch([pa.array(rows, pa.binary()).cast(pa.string())], ["value"])

    (pages.select("record_id", "uri", "payload", "refers_to").mapInArrow(records, "value string")
     .write.option("lineSep", BREAK.decode()).option("compression", "gzip").text(folder))


class _Reader:
    """Puts the payloads of an archive together from what lies between its breaks."""

    def __init__(self, chunk_bytes: int, with_data: bool):
        self.chunk_bytes, self.with_data = chunk_bytes, with_data
        self.fields: dict[str, str] | None = None
        self.record = {"record_id": ""}
        self.is_open = False  # whether a continuation of the record is due

    def feed(self, part: memoryview) -> Iterator[dict]:
        """Take the next part; give the chunk rows that it completes."""
        if self.fields is None:
            header = bytes(part).lstrip(b"\r\n")  # left from a payload that ended with a line break
            if header:
                self._start(header.decode("utf-8", "replace"))
            return
        if len(part) > self.missing:
            raise ValueError(f"record {self.record['record_id']} is longer than stated")
        self.missing -= len(part)
        gap = memoryview(BREAK)[:self.missing]  # the break belongs to the payload, at least its start
        self.missing -= len(BREAK)
        if self.in_http_header:
            self.in_http_header = False
            end = bytes(part).find(b"\n\n")  # some servers end lines without a carriage return
            self.record["http_header"] = bytes(part if end < 0 else part[:end]).decode("utf-8", "replace")
            part, gap = (part[:0], gap[:0]) if end < 0 else (part[end + 2:], gap)
        yield from self._take(part)
        yield from self._take(gap)
        if self.missing <= 0:
            yield self._end()

    def _start(self, header: str) -> None:
        first, *lines = header.split("\r\n")
        if not first.startswith("WARC/"):
            raise ValueError(f"no WARC record starts with {first[:40]!r}")
        fields = {key.strip().lower(): value.strip() for key, _, value in (x.partition(":") for x in lines)}
        name = lambda key: fields[key].strip("<>") if key in fields else None
        self.fields, self.missing = fields, int(fields["content-length"])
        self.held, self.data = 0, []
        self.in_http_header = False
        if fields["warc-type"] == "continuation":
            if not self.is_open or name("warc-segment-origin-id") != self.record["record_id"]:
                raise ValueError(f"record {name('warc-segment-origin-id')} goes on without its start")
            return
        self.record = {"record_id": name("warc-record-id"), "record_type": fields["warc-type"],
                       "refers_to": name("warc-refers-to"), "target_uri": fields.get("warc-target-uri")}
        self.digest, self.size, self.number = hashlib.sha1(), 0, 0
        self.in_http_header = self.missing > 0 and fields.get("content-type", "").startswith("application/http")

    def _take(self, part: memoryview) -> Iterator[dict]:
        while len(part):
            if self.held == self.chunk_bytes:
                yield self._row(False)
            piece = part[:self.chunk_bytes - self.held]
            part = part[len(piece):]
            self.digest.update(piece)
            self.held += len(piece)
            self.size += len(piece)
            if self.with_data:
                self.data.append(piece)

    def _row(self, is_last: bool) -> dict:
        data = b"".join(self.data) if self.with_data else None
        self.held, self.data = 0, []
        self.number += 1
        return self.record | {"chunk": self.number, "is_last": is_last, "payload_bytes": self.size,
                              "payload_digest": base32_sha1(self.digest), "data": data}

    def _end(self) -> dict:
        """The row of the chunk that ends with the record."""
        fields, self.fields = self.fields, None
        self.is_open = "warc-segment-number" in fields and "warc-segment-total-length" not in fields
        row = self._row(not self.is_open)
        stated = fields.get("warc-payload-digest", "")
        if row["record_type"] == "revisit":
            size = fields.get("x-payload-length")
            return row | {"payload_bytes": size and int(size), "data": None,
                          "payload_digest": stated.removeprefix("sha1:") or None}
        if stated.startswith("sha1:") and len(stated) == 37 and stated[5:] != row["payload_digest"]:
            raise ValueError(f"record {row['record_id']} has digest {row['payload_digest']}, not {stated}")
        return row

    def close(self) -> None:
        if self.fields is not None or self.is_open:
            raise ValueError(f"record {self.record['record_id']} is cut off")


def read_archives(spark: SparkSession, folder: str, with_data: bool = True,
                  chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The chunked record table of gzipped WARC files, also of those that crawlers write.

    One row per record and chunk, in order: ``record_id``, ``chunk`` from 1,
    ``is_last``, ``record_type`` (response, revisit, request, warcinfo and so on),
    ``refers_to``, ``target_uri``, ``http_header`` (null if the record has none),
    ``data`` of at most ``chunk_bytes`` (null without ``with_data`` and for
    revisits), and the length and SHA-1 digest of the payload up to the chunk's
    end. The payload starts after the HTTP header. The last row of a record thus
    describes its whole payload. Revisits carry the length and digest that they
    state, null if they don't.

    Spark hands on a payload in the parts between its empty lines, and the
    reader cuts longer parts into chunks, so the record is never put together. A
    payload that doesn't match its stated SHA-1 digest is an error, and so is a
    record that is cut off.
    """
    send_package(spark)
    schema = pa.schema([("record_id", pa.string()), ("chunk", pa.int32()), ("is_last", pa.bool_()),
                        ("record_type", pa.string()), ("refers_to", pa.string()),
                        ("target_uri", pa.string()), ("http_header", pa.string()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("data", pa.binary())])

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _Reader(chunk_bytes, with_data)
        for batch in batches:
            rows, size = [], 0
            for part in batch.column(0):
                for row in reader.feed(memoryview(part.as_buffer())):
                    rows.append(row)
                    size += len(row["data"] or b"")
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)
        reader.close()

    return (spark.read.option("lineSep", BREAK.decode()).text(folder)
            .mapInArrow(chunks, CHUNKS))


def archive_pages(pages: DataFrame, folder: str, chunk_bytes: int = CHUNK_BYTES) -> None:
    """Write pages (``page_id``, ``url``, ``html``) to ``folder``, equal payloads once.

    Of pages with equal html, null counting as empty, the one with the largest
    id becomes a response record and the others revisits of it. Repeats are
    found on digests alone; only if there are any does the html meet them.
    Rows that repeat both id and html are written as often as they occur.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"))
    originals = (pages.groupBy("digest").agg(F.max("page_id").alias("original"),
                                             F.min("page_id").alias("other"))
                 .where(F.col("original") != F.col("other")).drop("other"))
    repeats = (pages.select("page_id", "digest").join(originals, "digest")
               .where(F.col("page_id") != F.col("original")).distinct())
    name = lambda column: F.concat(F.lit("urn:page:"), column.cast("string"))
    write_archives(pages.join(repeats, ["page_id", "digest"], "left").select(
        F.coalesce(name(F.col("page_id")), F.lit("urn:page:")).alias("record_id"),
        F.col("url").alias("uri"), F.col("html").alias("payload"),
        name(F.col("original")).alias("refers_to")), folder, chunk_bytes)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What archives of all pages say about each page when they are read back."""
    folder = f"{shared_folder(spark)}/archives-{uuid.uuid4().hex}"
    archive_pages(spark.read.parquet(f"{tables_dir}/pages.parquet"), folder)
    page = lambda column: F.regexp_extract(column, r"(\d+)$|(-\d+)$", 0).try_cast("long")
    return read_archives(spark, folder, with_data=False).where("is_last").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"))

"""Write web pages as WARC archives, and read archives back even where they are damaged.

A payload that several pages share is written once; the others are revisit
records that refer to it. Every record is a gzip member of its own, so a reader
can start anew after a damaged one.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attackscope.llm.storage import stored

#: Page bytes in one archive file, on average; a reading task holds one file in memory.
ARCHIVE_BYTES = 64 << 20
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_EMPTY_MEMBER = bytes.fromhex("1f8b08000000000000ff0300" + "00" * 8)
_READ_BYTES = 1 << 16


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``page_id, digest, refers_to`` of pages whose payload a page with a smaller id has as well.

    ``pages`` has ``page_id, digest, size``. Payloads under ``min_bytes`` and
    rows without an id are left out. A payload that more than a thousandth of all
    pages share is looked up in a broadcast table, which so has fewer than a
    thousand rows; the rest are joined by payload.
    """
    known = pages.where((F.col("size") >= min_bytes) & F.col("page_id").isNotNull())
    groups = stored(known.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1"), "shared-payloads")
    many = known.count() / 1000
    common, rare = (groups.where(size).drop("n") for size in (F.col("n") > many, F.col("n") <= many))
    found = known.join(F.broadcast(common), "digest")
    found = found.unionByName(known.join(F.broadcast(common), "digest", "left_anti").join(rare, "digest"))
    return found.where("page_id > refers_to").select("page_id", "digest", "refers_to").distinct()


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Block-Digest": f"sha1:{payload_digest(block)}",
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if url is not None:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url)
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": _SAME_PAYLOAD}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def _member(record: bytes) -> bytes:
    """``record`` as a gzip member without its last byte, which is a zero.

    The text writer, which stores any bytes on any file system, puts that zero
    back as its line end. It is the highest byte of the record's length, so from
    16 MiB on an empty member follows, which always ends in one.
    """
    packer = zlib.compressobj(wbits=31)
    member = packer.compress(record) + packer.flush()
    return (member if member[-1] == 0 else member + _EMPTY_MEMBER)[:-1]


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write every row of ``pages`` (``page_id, url, html``) as a record of the gzipped archives in ``folder``.

    Of pages with the same payload of at least ``min_revisit_bytes``, the one with
    the smallest id is a ``response``; the others are ``revisit`` records without
    the payload. Null html is empty. Rows without an id are all responses, and so
    are repeated rows of the id that the others refer to. An empty table gives a
    folder without records.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    digest = F.unhex(F.sha1(payload))
    sizes = stored(pages.select("page_id", digest.alias("digest"), F.octet_length(payload).alias("size")), "payload-digests")
    mean = sizes.agg(F.avg("size")).first()[0] or 0
    records = pages.select("page_id", "url", payload.alias("payload"), digest.alias("digest"))
    records = records.join(revisits(sizes, min_revisit_bytes), ["page_id", "digest"], "left")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = batch.slice(start, 500)
                digests = [base64.b32encode(d).decode() for d in rows.column("digest").to_pylist()]
                columns = (rows.column(name).to_pylist() for name in ("page_id", "url", "payload", "refers_to"))
                members = [_member(_record(i, url, body, sha, first, date)) for i, url, body, first, sha in zip(*columns, digests, strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["member"])

    members = records.mapInArrow(packed, "member binary").select(F.col("member").cast("string"))
    members.write.option("lineSep", "\0").option("maxRecordsPerFile", max(1, int(archive_bytes // (mean + 1)))).text(folder)


class Found(NamedTuple):
    """A record, or a gap of ``length`` bytes at ``offset`` where no record could be read."""

    offset: int
    length: int
    fields: dict[str, str] | None = None
    http_length: int | None = None
    payload: bytes | None = None


_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
_LINES = rb"((?:(?:[^\s:]+:|[ \t])[^\r\n]*\r\n)*)\r\n"
_HEAD = re.compile(rb"WARC/1\.[01]\r\n" + _LINES)
_HTTP_HEAD = re.compile(rb"HTTP/[^\r\n]*\r\n" + _LINES)


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n") if line)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _plain_record(data: bytes, at: int) -> Found | None:
    """The record whose version line is at ``at``, if its length, its end and its digests are right."""
    head = _HEAD.match(data, at)
    fields = _fields(head[1]) if head else {}
    if not re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
        return None
    end = head.end() + int(fields["content-length"])
    if data[end : end + 4] != b"\r\n\r\n":
        return None
    payload, http_length = data[head.end() : end], None
    given = {name: value.removeprefix("sha1:") for name, value in fields.items() if name.endswith("-digest") and value.startswith("sha1:")}
    if given.get("warc-block-digest", digest := payload_digest(payload)) != digest:
        return None
    if "application/http" in fields.get("content-type", "") and (http := _HTTP_HEAD.match(payload)):
        payload = payload[http.end() :]
        length = _fields(http[1]).get("content-length", "")
        http_length = int(length) if re.fullmatch("[0-9]{1,18}", length) else None
    whole = fields.get("warc-type") != "revisit" and "warc-truncated" not in fields and "warc-segment-number" not in fields
    if whole and given.get("warc-payload-digest", digest := payload_digest(payload)) != digest:
        return None
    return Found(at, end + 4 - at, fields, http_length, payload)


def _unpacked(data: bytes, at: int) -> tuple[bytes, int] | None:
    """The content and end of the gzip member at ``at``, if it is whole and its checksum right."""
    member, parts, view = zlib.decompressobj(31), [], memoryview(data)
    try:
        for start in range(at, len(data), _READ_BYTES):
            parts.append(member.decompress(view[start : start + _READ_BYTES]))
            if member.eof:
                return b"".join(parts), min(start + _READ_BYTES, len(data)) - len(member.unused_data)
    except zlib.error:
        pass
    return None


def salvage(data: bytes) -> Iterator[Found]:
    """All records of an archive that can be read, and the gaps between them.

    Records may be plain text or gzip members, mixed. After one that fails a check,
    reading goes on at the next place that looks like a start and holds a sound
    record. Damage inside a sound member is reported at the member's place.
    """
    at = gap = 0
    while at < len(data):
        found, end = [], at
        if data.startswith(b"\x1f\x8b", at):
            if member := _unpacked(data, at):
                end = member[1]
                found = [f._replace(offset=at, length=end - at) for f in salvage(member[0])]
        elif record := _plain_record(data, at):
            found, end = [record], at + record.length
        if end > at:
            if gap < at:
                yield Found(gap, at - gap)
            yield from found
            at = gap = end
        else:
            start = _START.search(data, at + 1)
            at = start.start() if start else len(data)
    if gap < len(data):
        yield Found(gap, len(data) - gap)


_COLUMNS = {
    "offset": pa.int64(), "length": pa.int64(), "is_gap": pa.bool_(), "record_type": pa.string(), "record_id": pa.string(), "target_uri": pa.string(),
    "refers_to": pa.string(), "payload_digest": pa.string(), "payload_bytes": pa.int64(), "payload": pa.binary(),
}


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """Every record of the archives in ``folder``, and a row with ``is_gap`` for every stretch that is lost.

    ``path, offset, length, is_gap, record_type, record_id, target_uri, refers_to,
    payload_digest, payload_bytes[, payload]``. ``payload_bytes`` of a revisit is
    the length that its HTTP header gives. A file is read by one task and must be
    smaller than 2 GiB.
    """
    names = [n for n in _COLUMNS if with_payload or n != "payload"]

    def row(f: Found) -> tuple:
        if f.fields is None:
            return (f.offset, f.length, True, *[None] * 7)
        get = f.fields.get
        digest = (get("warc-payload-digest") or "").removeprefix("sha1:") or payload_digest(f.payload)
        size = f.http_length if get("warc-type") == "revisit" else len(f.payload)
        return f.offset, f.length, False, get("warc-type"), get("warc-record-id"), get("warc-target-uri"), get("warc-refers-to"), digest, size, f.payload

    def table(path: str, rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True))[: len(names)]
        arrays = [pa.array(column, _COLUMNS[name]) for name, column in zip(names, columns, strict=True)]
        return pa.RecordBatch.from_arrays([pa.array([path] * len(rows)), *arrays], ["path", *names])

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
                rows, held = [], 0
                for found in salvage(content.as_py()):
                    rows.append(row(found))
                    held += found.length if with_payload else 0
                    if len(rows) >= 5_000 or held > 16 << 20:
                        yield table(path, rows)
                        rows, held = [], 0
                if rows:
                    yield table(path, rows)

    types = {pa.int64(): "long", pa.bool_(): "boolean", pa.string(): "string", pa.binary(): "binary"}
    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInArrow(parsed, "path string, " + ", ".join(f"`{n}` {types[_COLUMNS[n]]}" for n in names))

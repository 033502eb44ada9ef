"""Write pages to WARC 1.1 archives and read archives into a DataFrame of records."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import sys
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    make_valid_utf8,
    min_by,
    octet_length,
    sha2,
    struct,
    unhex,
)

from lakeferry.llm.arrays import byte_lengths, split_by_budget
from lakeferry.llm.frames import map_batches
from lakeferry.operators.joins import lookup_join
from lakeferry.runtime import materialize, repartition_work
from lakeferry.sources.folder import CHUNK_BYTES, Folder, Location
from lakeferry.sources.listing import list_files

PAGE_ID_FIELD = "page-id"

RECORD_FIELDS = {
    "archive": "string",
    "position": "long",
    "record_id": "string",
    "record_type": "string",
    "target_uri": "string",
    "date": "string",
    "concurrent_to": "array<string>",
    "refers_to": "string",
    "declared_digest": "string",
    "head": "string",
    "payload_bytes": "long",
    "payload_digest": "string",
    "payload": "binary",
    "error": "string",
}

# Standard WARC profile for a revisit whose payload digest matches an earlier record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_HOST_AND_PATH = re.compile(r"(?:[^:/?#]+:)?(?://(?:[^/?#]*@)?([^/?#]*))?([^#]*)")
_VERSION_LINE_BYTES = 1 << 10
_BATCH_BYTES = 1 << 23
_LARGE_FIELDS = ("target_uri", "head", "payload")


def write_archives(
    pages: DataFrame,
    destination: Location,
    date: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Write rows of ``page_id``, ``url`` and ``html`` into an empty folder, one archive per task.

    Each page produces a request, a response and a metadata record holding the page id, each as a
    separate gzip member. Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the
    page with the smallest id (nulls last, ties broken by url) gets the response, and the others
    get a revisit record that refers to it.

    Null html becomes an empty payload and a null url becomes ``about:blank``. Characters not allowed
    in a URI are percent-encoded. Record ids are derived from the page, so a retried task writes the
    same records and duplicate rows form a single capture. Empty input writes nothing, and extra
    columns are ignored. Very long pages and urls are not truncated and use a few times their size
    in memory.

    Returns one row per ``archive`` with its ``size_bytes`` and ``checksum``.
    """
    folder = Folder.of(destination)
    if any(folder.entries()):
        raise FileExistsError(f"{folder!r} is not empty")
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    url = make_valid_utf8(coalesce(col("url").cast("string"), lit("about:blank")))
    page = struct(col("page_id").cast("long").alias("id"), url.alias("url"))
    # Payloads are compared by SHA-256, since pages with colliding SHA-1 digests exist.
    hashed_pages = pages.select(
        page.alias("page"), payload.alias("payload")
    ).withColumn("content", unhex(sha2("payload", 256)))
    first_page = min_by("page", struct(isnull("page.id"), "page"))
    originals = (
        hashed_pages.where(octet_length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(first_page.alias("original"), count("*").alias("pages"))
        .where("pages > 1")
        .drop("pages")
    )
    pages_with_originals = lookup_join(hashed_pages, materialize(originals), "content")
    schema = "archive string, size_bytes long, checksum string"
    return materialize(
        map_batches(pages_with_originals, partial(_write, folder, date), schema)
    )


def read_records(
    spark: SparkSession,
    source: Location,
    with_payloads: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` files under a folder into ``RECORD_FIELDS`` rows.

    ``head`` holds the HTTP header or the text of a warc-fields record, and the payload is the rest
    of the block. The payload's length and base32 SHA-1 are computed while streaming, and its bytes
    are kept only if ``with_payloads`` is set. A truncated or malformed archive produces a final row
    with the ``error``, or fails the read if ``strict`` is set. Header length is unlimited.
    """
    folder = Folder.of(source)
    archives = list_files(spark, folder).where(
        col("rel_path").rlike(r"\.warc(\.gz)?\z")
    )
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in RECORD_FIELDS.items()
    )
    return map_batches(
        repartition_work(archives),
        partial(_read, folder, with_payloads, strict),
        schema,
    )


def _write(
    folder: Folder, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    gzip_members = (
        zlib.compress(record, 1, wbits=31)
        for batch in batches
        for batch_slice in split_by_budget(byte_lengths(batch["payload"]), _BATCH_BYTES)
        for row in batch[batch_slice].to_pylist()
        for record in _serialize_capture(date, **row)
    )
    if first_member := next(gzip_members, None):
        name = f"part-{TaskContext.get().partitionId():05d}.warc.gz"
        size, checksum = folder.write_atomically(
            name, _iter_chunks(chain([first_member], gzip_members))
        )
        yield {"archive": [name], "size_bytes": [size], "checksum": [checksum]}


def _iter_chunks(fragments: Iterable[bytes]) -> Iterator[bytearray]:
    chunk = bytearray()
    for fragment in fragments:
        chunk += fragment
        if len(chunk) >= CHUNK_BYTES:
            yield chunk
            chunk = bytearray()
    yield chunk


def _serialize_capture(
    date: str, page: dict, payload: bytes, content: bytes, original: dict | None
) -> Iterator[bytes]:
    uri = quote(page["url"], _URI_SAFE_CHARS)
    response_id = _make_record_id("answer", page, content)

    def serialize_record(
        record_type: str, record_id: str, fields: Mapping[str, str], block: bytes
    ) -> bytes:
        fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Target-URI": uri,
            **fields,
            "Content-Length": len(block),
        }
        warc_header = "".join(
            [f"{name}: {value}\r\n" for name, value in fields.items()]
        )
        return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (warc_header.encode(), block)

    def serialize_auxiliary_record(
        record_type: str, content_type: str, block: str
    ) -> bytes:
        fields = {"WARC-Concurrent-To": response_id, "Content-Type": content_type}
        return serialize_record(
            record_type,
            _make_record_id(record_type, page, content),
            fields,
            block.encode(),
        )

    host, path = _HOST_AND_PATH.match(uri).groups("")
    request = f"GET {path or '/'} HTTP/1.1\r\nHost: {host}\r\n\r\n"
    yield serialize_auxiliary_record(
        "request", "application/http;msgtype=request", request
    )

    http_header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    http_header += b"Content-Length: %d\r\n\r\n" % len(payload)
    fields = {
        "WARC-Payload-Digest": f"sha1:{_encode_base32(hashlib.sha1(payload).digest())}",
        "Content-Type": "application/http;msgtype=response",
    }
    if original in (None, page):
        yield serialize_record("response", response_id, fields, http_header + payload)
    else:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _make_record_id("answer", original, content),
            "WARC-Refers-To-Target-URI": quote(original["url"], _URI_SAFE_CHARS),
            "WARC-Refers-To-Date": date,
        }
        yield serialize_record("revisit", response_id, fields, http_header)

    metadata = "" if page["id"] is None else f"{PAGE_ID_FIELD}: {page['id']}\r\n"
    yield serialize_auxiliary_record("metadata", "application/warc-fields", metadata)


def _make_record_id(role: str, page: dict, content: bytes) -> str:
    name = content + f"{role} {page['id']} {page['url']}".encode()
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _encode_base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _read(
    folder: Folder, with_payloads: bool, strict: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    def to_columns(records: list[dict]) -> dict:
        return {
            name: [record.get(name) for record in records] for name in RECORD_FIELDS
        }

    records, estimated_bytes = [], 0
    for archive in (
        name for batch in batches for name in batch["rel_path"].to_pylist()
    ):
        for record in _iter_archive_records(folder, archive, with_payloads):
            if strict and "error" in record:
                raise ValueError(f"{archive} is damaged: {record['error']}")
            records.append(record)
            estimated_bytes += 1024 + sum(
                len(record.get(name) or "") for name in _LARGE_FIELDS
            )
            if estimated_bytes >= _BATCH_BYTES:
                yield to_columns(records)
                records, estimated_bytes = [], 0
    yield to_columns(records)


def _iter_archive_records(
    folder: Folder, archive: str, with_payloads: bool
) -> Iterator[dict]:
    with io.BufferedReader(folder.open(archive), CHUNK_BYTES) as file:
        stream = (
            io.BufferedReader(_MultiMemberGzipReader(file))
            if archive.endswith(".gz")
            else file
        )
        location = {"archive": archive, "position": 0}
        try:
            while line := stream.readline(_VERSION_LINE_BYTES):
                if line.startswith(b"WARC/"):
                    yield location | _parse_record(stream, with_payloads)
                    location["position"] += 1
                elif line.strip():
                    raise ValueError("A record does not begin with a WARC version")
        except (ValueError, EOFError, zlib.error) as error:
            yield location | {"error": str(error)}


def _parse_record(stream: io.BufferedReader, with_payload: bool) -> dict:
    warc_header = re.sub(
        r"\r?\n[ \t]+", " ", _head(stream, sys.maxsize).decode(errors="replace")
    )
    split_lines = [line.partition(":") for line in warc_header.split("\n")]
    pairs = [
        (name.lower(), value.strip().strip("<>")) for name, _, value in split_lines
    ]
    fields = dict(pairs)
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("A record has no valid Content-Length")
    length = int(fields["content-length"])
    content_type = fields.get("content-type", "").lower()

    block_header = b""
    if content_type.startswith(("application/http", "application/warc-fields")):
        block_header = _head(stream, min(length, sys.maxsize))
    sha1 = hashlib.sha1()
    chunks = []
    remaining_bytes = length - len(block_header)
    while remaining_bytes:
        if not (chunk := stream.read(min(remaining_bytes, CHUNK_BYTES))):
            raise EOFError("The archive ends within a record")
        sha1.update(chunk)
        remaining_bytes -= len(chunk)
        if with_payload:
            chunks.append(chunk)
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "target_uri": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "concurrent_to": [
            value for name, value in pairs if name == "warc-concurrent-to"
        ],
        "refers_to": fields.get("warc-refers-to"),
        "declared_digest": fields.get("warc-payload-digest"),
        "head": block_header.decode(errors="replace"),
        "payload_bytes": length - len(block_header),
        "payload_digest": _encode_base32(sha1.digest()),
        "payload": b"".join(chunks) if with_payload else None,
    }


def _head(stream: io.BufferedReader, limit: int) -> bytes:
    """Read up to and including the first blank line, consuming at most ``limit`` bytes."""
    lines = []
    while line := stream.readline(limit):
        lines.append(line)
        limit -= len(line)
        if line in (b"\r\n", b"\n"):
            break
    return b"".join(lines)


class _MultiMemberGzipReader(io.RawIOBase):
    """Reader for concatenated gzip members.

    Unlike ``gzip``, it does not report corrupt data as an ``OSError``.
    """

    _READ_BYTES = 1 << 14

    def __init__(self, file: io.BufferedReader):
        self._file = file
        self._member = None
        self._unread = b""

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while (
            compressed := self._unread or self._file.read(self._READ_BYTES)
        ) or self._member:
            decompressor = self._member or zlib.decompressobj(31)
            decompressed = decompressor.decompress(compressed, len(buffer))
            self._member = None if decompressor.eof else decompressor
            self._unread = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
            if decompressed:
                buffer[: len(decompressed)] = decompressed
                return len(decompressed)
            if not compressed and self._member:
                raise EOFError("The archive ends within a gzip member")
        return 0

"""An object store for S3 and S3-compatible services, backed by boto3.

A filesystem abstraction over a bucket has three limitations: it lists an entire directory in one
call, it completes an upload even if the source fails, and it cannot address keys such as ``a//b``.
Calling the S3 API directly avoids all three.
"""

from __future__ import annotations

import base64
import hashlib
import io
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing, contextmanager, suppress
from functools import cache, partial
from threading import Lock
from typing import Any
from urllib.parse import parse_qsl, unquote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from lakeferry.sources.folder import (
    CALLS_IN_FLIGHT,
    CHUNK_BYTES,
    Digest,
    NotOwned,
    call_side_by_side,
    digest_of,
)
from lakeferry.sources.key_ranges import list_key_ranges
from lakeferry.sources.store import ObjectInfo, Store

# S3's minimum size for every part of a multipart upload except the last.
MIN_PART_BYTES = 5 << 20
PART_BYTES = 8 << 20

# S3 allows 10,000 parts per upload. Doubling the part size at this interval supports 5 TB objects.
_PARTS_PER_SIZE = 1_000

# S3 error codes for missing objects and denied requests.
_NOT_FOUND_CODES = ("404", "NoSuchKey", "NotFound")
_ACCESS_DENIED_CODES = ("403", "AccessDenied", "Forbidden")

_client_lock = Lock()


class S3Store(Store):
    """A store rooted at a URI such as ``s3://bucket/raw?endpoint_override=storage.example:9000``.

    The query string also accepts ``region`` and the endpoint's ``scheme``. For other settings, pass
    a ``client_factory``, which is called in every task that needs a client. The current run does
    not own the store, so it never deletes objects from it.
    """

    def __init__(
        self,
        uri: str,
        client_factory: Callable[[], Any] | None = None,
        part_bytes: int = PART_BYTES,
    ):
        if part_bytes < MIN_PART_BYTES:
            raise ValueError(f"A part must have at least {MIN_PART_BYTES} bytes")
        parsed_uri = urlsplit(uri)
        self.bucket = parsed_uri.netloc.rpartition("@")[2]
        self.lead = f"{parsed_uri.path.strip('/')}/".lstrip("/")
        self.part_bytes = part_bytes
        self._connect = client_factory or partial(_get_client, uri)
        self._client = None

    def __getstate__(self) -> dict:
        return vars(self) | {"_client": None}

    def listing(self, spark: SparkSession, prefixes: Sequence[str]) -> DataFrame:
        return list_key_ranges(spark, self, prefixes)

    def keys(
        self, prefix: str, start_after: str | None, page_keys: int
    ) -> Iterator[tuple[str, int]]:
        """Yield ``(key, size)`` under ``prefix`` after ``start_after``, fetching pages lazily."""
        request = {"Prefix": self.lead + prefix, "MaxKeys": page_keys}
        pagination_args = (
            {} if start_after is None else {"StartAfter": self.lead + start_after}
        )
        while True:
            page = self._call("list_objects_v2", **request, **pagination_args)
            for entry in page.get("Contents", ()):
                yield entry["Key"].removeprefix(self.lead), entry["Size"]
            if not page["IsTruncated"]:
                return
            pagination_args = {"ContinuationToken": page["NextContinuationToken"]}

    def put(
        self, key: str, chunks: Iterable[bytes], content_type: str | None
    ) -> Digest:
        """Stream ``chunks`` to ``key``, buffering one part at a time and aborting on any error.

        If a task is killed, its uploaded parts remain in the bucket, invisible to readers, until a
        lifecycle rule for incomplete multipart uploads removes them.
        """
        upload = _Upload(self._calls_on(key), content_type, self.part_bytes)
        try:
            digest = digest_of(chunks, upload.write)
            upload.complete()
        except BaseException:
            upload.abort()
            raise
        return digest

    def chunks(self, key: str) -> Iterator[bytes]:
        with (
            closing(self._calls_on(key)("get_object")["Body"]) as body,
            _translate_client_errors(),
        ):
            yield from iter(partial(body.read, CHUNK_BYTES), b"")

    def open(self, key: str) -> pa.NativeFile:
        return pa.PythonFile(_ObjectReader(self._calls_on(key)), "r")

    def uri_of(self, key: str) -> None:
        """Return None, as Spark's readers have their own config and may not reach this bucket."""

    def file_infos(self, keys: Sequence[str]) -> list[fs.FileInfo | None]:
        def to_file_info(key: str, head: dict) -> fs.FileInfo:
            path = f"{self.bucket}/{self.lead}{key}"
            size = head["ContentLength"]
            return fs.FileInfo(
                path, fs.FileType.File, mtime=head["LastModified"], size=size
            )

        head_responses = self.call_each(self._head, keys)
        return [
            head and to_file_info(key, head) for key, head in zip(keys, head_responses)
        ]

    def heads(self, keys: Sequence[str]) -> list[ObjectInfo | None]:
        return [
            head and ObjectInfo(head["ContentLength"], head.get("ContentType"))
            for head in self.call_each(self._head, keys)
        ]

    def content_type(self, key: str) -> str | None:
        return self._calls_on(key)("head_object").get("ContentType")

    def digest(self, key: str) -> Digest | None:
        with suppress(FileNotFoundError):
            return digest_of(self.chunks(key))

    def delete(self, key: str) -> None:
        raise NotOwned(f"{key!r} in {self.bucket} was not made by this run")

    def call_each[T, R](self, func: Callable[[T], R], items: Sequence[T]) -> list[R]:
        return call_side_by_side(func, items)

    def _head(self, key: str) -> dict | None:
        with suppress(FileNotFoundError):
            return self._calls_on(key)("head_object")

    def _calls_on(self, key: str) -> Callable[..., dict]:
        return partial(self._call, Key=self.lead + key)

    def _call(self, operation: str, **kwargs: Any) -> dict:
        with _client_lock:
            self._client = self._client or self._connect()
        with _translate_client_errors():
            return getattr(self._client, operation)(Bucket=self.bucket, **kwargs)


class _Upload:
    """A buffered multipart upload that uses a single PUT if the body is smaller than one part."""

    def __init__(
        self, call_api: Callable[..., dict], content_type: str | None, part_bytes: int
    ):
        self._call = call_api
        self._part_bytes = part_bytes
        self._headers = {"ContentType": content_type} if content_type else {}
        self._id = None
        self._parts = []
        self._held = bytearray()

    def write(self, chunk: bytes) -> None:
        remaining = memoryview(chunk)
        while (free_bytes := self._room()) <= len(remaining):
            self._held += remaining[:free_bytes]
            remaining = remaining[free_bytes:]
            self._send_part()
        self._held += remaining

    def complete(self) -> None:
        if self._id is None:
            self._call("put_object", **self._headers, **self._take_body())
            return
        if self._held:
            self._send_part()
        parts = {"Parts": self._parts}
        self._call(
            "complete_multipart_upload", UploadId=self._id, MultipartUpload=parts
        )

    def abort(self) -> None:
        """Abort the multipart upload. Even if this fails, the parts never become an object."""
        if self._id is not None:
            with suppress(OSError):
                self._call("abort_multipart_upload", UploadId=self._id)

    def _room(self) -> int:
        return (self._part_bytes << len(self._parts) // _PARTS_PER_SIZE) - len(
            self._held
        )

    def _send_part(self) -> None:
        self._id = (
            self._id
            or self._call("create_multipart_upload", **self._headers)["UploadId"]
        )
        part_number = len(self._parts) + 1
        response = self._call(
            "upload_part",
            UploadId=self._id,
            PartNumber=part_number,
            **self._take_body(),
        )
        self._parts.append({"PartNumber": part_number, "ETag": response["ETag"]})

    def _take_body(self) -> dict:
        """Drain the buffer into a request body, with an MD5 checksum so S3 rejects corrupt data."""
        body, self._held = bytes(self._held), bytearray()
        md5 = hashlib.md5(body, usedforsecurity=False).digest()
        return {"Body": body, "ContentMD5": base64.b64encode(md5).decode()}


class _ObjectReader(io.RawIOBase):
    """A seekable reader using range requests, which fail if the object changes after opening."""

    def __init__(self, call_api: Callable[..., dict]):
        head = call_api("head_object")
        self._get = partial(call_api, "get_object", IfMatch=head["ETag"])
        self._size = head["ContentLength"]
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        base_offsets = {
            io.SEEK_SET: 0,
            io.SEEK_CUR: self._position,
            io.SEEK_END: self._size,
        }
        self._position = base_offsets[whence] + offset
        return self._position

    def read(self, size: int = -1) -> bytes:
        end = self._size if size < 0 else min(self._position + size, self._size)
        if end <= self._position:
            return b""
        response = self._get(Range=f"bytes={self._position}-{end - 1}")
        with closing(response["Body"]) as body, _translate_client_errors():
            content, self._position = body.read(), end
        return content


@contextmanager
def _translate_client_errors() -> Iterator[None]:
    """Convert client errors to ``OSError`` or a subclass, which the jobs report per object."""
    try:
        yield
    except (OSError, MemoryError):
        raise
    except Exception as error:
        code = (getattr(error, "response", None) or {}).get("Error", {}).get("Code")
        error_types = dict.fromkeys(
            _NOT_FOUND_CODES, FileNotFoundError
        ) | dict.fromkeys(_ACCESS_DENIED_CODES, PermissionError)
        raise error_types.get(code, OSError)(
            f"{type(error).__name__}: {error}"
        ) from error


@cache
def _get_client(uri: str) -> Any:
    """Return a client cached per process, using URI credentials or else boto3's default chain."""
    import boto3
    from botocore.config import Config

    parsed_uri = urlsplit(uri)
    options = dict(parse_qsl(parsed_uri.query))
    if (endpoint := options.get("endpoint_override")) and "://" not in endpoint:
        endpoint = f"{options.get('scheme', 'https')}://{endpoint}"
    return boto3.client(
        "s3",
        region_name=options.get("region"),
        endpoint_url=endpoint,
        aws_access_key_id=parsed_uri.username and unquote(parsed_uri.username),
        aws_secret_access_key=parsed_uri.password and unquote(parsed_uri.password),
        config=Config(
            max_pool_connections=CALLS_IN_FLIGHT,
            request_checksum_calculation="when_required",
        ),
    )

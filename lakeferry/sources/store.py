"""Object stores: flat key namespaces with atomic writes and per-object content types."""

from __future__ import annotations

import ctypes
import io
import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain
from tempfile import SpooledTemporaryFile
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, replace

from lakeferry.functions.paths import (
    BINARY_CONTENT_TYPE,
    PARQUET_SUFFIX,
    PARQUET_CONTENT_TYPE,
    starts_with_any,
)
from lakeferry.runtime import call_udf_per_batch, repartition_work
from lakeferry.sources.folder import Digest, Folder, chunks_of, digest_of, peek_small
from lakeferry.sources.listing import list_files

MAX_BUFFERED_BYTES = 64 << 20


class ObjectInfo(NamedTuple):
    size_bytes: int
    content_type: str | None


class Store(ABC):
    """Object store interface. Instances are pickled for tasks; failed calls raise ``OSError``."""

    @abstractmethod
    def listing(self, spark: SparkSession, prefixes: Sequence[str]) -> DataFrame:
        """Return ``object_key`` and ``size_bytes`` for objects matching any of the key prefixes."""

    @abstractmethod
    def put(
        self, key: str, chunks: Iterable[bytes], content_type: str | None
    ) -> Digest:
        """Write an object. On failure, the existing object and all other keys are unchanged."""

    @abstractmethod
    def open(self, key: str) -> pa.NativeFile:
        """Open an object for random access."""

    @abstractmethod
    def chunks(self, key: str) -> Iterator[bytes]:
        """Stream an object in chunks using bounded memory."""

    @abstractmethod
    def digest(self, key: str) -> Digest | None:
        """Download and hash an object. Return None if it does not exist."""

    @abstractmethod
    def uri_of(self, key: str) -> str | None:
        """Return the object's URI, or None if Spark cannot read it directly."""

    @abstractmethod
    def file_infos(self, keys: Sequence[str]) -> list[fs.FileInfo | None]:
        """Return the size and modification time for each key, or None for missing keys."""

    @abstractmethod
    def heads(self, keys: Sequence[str]) -> list[ObjectInfo | None]:
        """Return the size and content type for each key, or None for missing keys.

        Raises if any key is inaccessible or invalid.
        """

    @abstractmethod
    def content_type(self, key: str) -> str | None:
        """Return the content type of an existing object."""

    @abstractmethod
    def delete(self, key: str) -> None:
        """Delete an object if it exists. Raises ``NotOwned`` unless this run created the store."""

    @abstractmethod
    def call_each[T, R](self, func: Callable[[T], R], items: Sequence[T]) -> list[R]:
        """Apply ``func`` to each item, with a concurrency level suited to the store."""

    def listed_keys(self, spark: SparkSession, prefixes: Sequence[str]) -> DataFrame:
        """Like ``listing``, but leave the size null if fetching it requires an extra request."""
        return self.listing(spark, prefixes)

    def head(self, key: str) -> ObjectInfo | None:
        return self.heads([key])[0]

    def size(self, key: str) -> int | None:
        return self.sizes([key])[0]

    def sizes(self, keys: Sequence[str]) -> list[int | None]:
        return [info and info.size for info in self.file_infos(keys)]

    def existing(self, keys_df: DataFrame) -> DataFrame:
        """Look up null ``size_bytes`` values by ``object_key``, dropping keys that are not found."""
        key_to_look_up = expr("if(size_bytes IS NULL, object_key, NULL)")
        size = coalesce(
            "size_bytes", call_udf_per_batch(self.sizes, "bigint", key_to_look_up)
        )
        sizes_df = repartition_work(keys_df, "object_key").select(
            "object_key", size.alias("size_bytes")
        )
        return sizes_df.where("size_bytes IS NOT NULL")


class ObjectStore(Store):
    """A bucket accessed through an Arrow filesystem, using object keys as paths.

    Arrow lists all keys directly under a directory prefix in a single call, and cannot address keys
    with an empty, ``.`` or ``..`` segment. ``S3Store`` has neither limitation.
    """

    def __init__(self, root: Folder):
        self.root = root
        self.objects = root

    def path_of(self, key: str) -> str:
        """Return the path of a key relative to ``objects``."""
        return key

    def lead_of(self, prefix: str) -> str:
        """Return a path prefix shared by all keys that start with ``prefix``."""
        return prefix

    def key_of(self, path: Column) -> Column:
        """Convert a path column to object keys (the inverse of ``path_of``)."""
        return path

    def listing(self, spark: SparkSession, prefixes: Sequence[str]) -> DataFrame:
        return self.existing(self.listed_keys(spark, prefixes))

    def listed_keys(self, spark: SparkSession, prefixes: Sequence[str]) -> DataFrame:
        files_df = list_files(spark, self.objects, list(map(self.lead_of, prefixes)))
        objects_df = files_df.withColumn("object_key", self.key_of(col("rel_path")))
        return objects_df["object_key", "size_bytes"].where(
            starts_with_any(objects_df.object_key, prefixes)
        )

    def put(
        self, key: str, chunks: Iterable[bytes], content_type: str | None
    ) -> Digest:
        """Upload directly to the key, requiring no permission to copy, delete or write elsewhere.

        An upload becomes visible only on completion, so a killed task leaves no partial object.
        Arrow has no abort API, so failed uploads are also left incomplete. To make this rare, the
        start of the source is prefetched before the upload is opened. On backends where opening an
        upload may truncate the existing object (e.g. Azure), the entire source is first spooled to
        memory or an anonymous task-local temporary file.
        """
        metadata = {"Content-Type": content_type} if content_type else None
        body = (
            _prefetch_chunks(chunks)
            if self.objects.replaces_on_close
            else _spool_chunks(chunks)
        )
        upload = self.objects.create_file(key, metadata)
        try:
            digest = digest_of(body, upload.write)
        except BaseException:
            _abandon_upload(upload)
            raise
        upload.close()
        return digest

    def uri_of(self, key: str) -> str | None:
        return self.objects.uri_of(self.path_of(key))

    def open(self, key: str) -> pa.NativeFile:
        return self.objects.open(self.path_of(key))

    def chunks(self, key: str) -> Iterator[bytes]:
        return chunks_of(self.open(key))

    def file_infos(self, keys: Sequence[str]) -> list[fs.FileInfo | None]:
        return self.objects.file_infos(list(map(self.path_of, keys)))

    def digest(self, key: str) -> Digest | None:
        return self.objects.digest(self.path_of(key))

    def content_type(self, key: str) -> str | None:
        with self.objects.filesystem.open_input_stream(
            (self.objects / key).path, None
        ) as stream:
            value = stream.metadata().get("Content-Type")
        return value.decode() if value else None

    def heads(self, keys: Sequence[str]) -> list[ObjectInfo | None]:
        sizes = {
            key: info.size for key, info in zip(keys, self.file_infos(keys)) if info
        }
        mime_types = self.call_each(self.content_type, list(sizes))
        info_by_key = {
            key: ObjectInfo(size, mime_type)
            for (key, size), mime_type in zip(sizes.items(), mime_types)
        }
        return list(map(info_by_key.get, keys))

    def delete(self, key: str) -> None:
        self.objects.remove(self.path_of(key))

    def call_each[T, R](self, func: Callable[[T], R], items: Sequence[T]) -> list[R]:
        return self.objects.call_each(func, items)


class FolderStore(ObjectStore):
    """An object store on a shared filesystem, with simple keys stored at ``objects/<key>``.

    Not every key maps directly to a path: ``a`` and ``a/b`` may both exist, and a segment may be
    empty, ``..`` or too long. Keys are therefore encoded with ``%`` escapes so that folder names
    never contain a dot and file names always do. Uploads are staged outside the key namespace.

    The content type is stored in an extended attribute of the file. If that attribute is missing,
    a type that differs from the default for the key's suffix is stored at ``types/<key>``.
    """

    _ESCAPES = {"%": "%25", "\0": "%00"}
    _FOLDER_ESCAPES = _ESCAPES | {".": "%2E"}
    _EMPTY, _ADDED_DOT, _CONTINUED = "%_", "%.", "%~"
    _NAME_BYTES, _PIECE_CHARS = 250, 60
    _TYPE_ATTRIBUTE, _NO_TYPE = "user.lakeferry.type", "\0"
    _ORDINARY_KEY = re.compile(r"(?:[^/%.\0]++/)*+[^/%.\0]++\.[^/%\0]*+")

    def __init__(self, root: Folder):
        super().__init__(root)
        self.objects = root / "objects"
        self._types = root / "types"
        self._incoming = root / "incoming"

    def path_of(self, key: str) -> str:
        escaped_size = len(key.encode()) + 2 * key.count(".")
        if escaped_size <= self._NAME_BYTES and self._ORDINARY_KEY.fullmatch(key):
            return key
        *parts, name = self._pieces(key.rpartition("/")[2])
        name = _escape(name, self._ESCAPES)
        if "." not in name or name in (".", ".."):
            name += self._ADDED_DOT
        return "/".join(filter(None, [self._folder_of(key), *parts, name]))

    def lead_of(self, prefix: str) -> str:
        # File and folder names are encoded identically up to the first escape or length split.
        literal_prefix = re.match(
            rf"[^%.\0]{{0,{self._PIECE_CHARS}}}", prefix.rpartition("/")[2]
        )[0]
        return f"{self._folder_of(prefix)}/{literal_prefix}".removeprefix("/")

    def key_of(self, path: Column) -> Column:
        markers = dict.fromkeys(
            [self._EMPTY, self._ADDED_DOT, f"{self._CONTINUED}/"], ""
        )
        escapes = {code: char for char, code in reversed(self._FOLDER_ESCAPES.items())}
        for code, replacement in (markers | escapes).items():
            path = replace(path, lit(code), lit(replacement))
        return path

    def put(
        self, key: str, chunks: Iterable[bytes], content_type: str | None
    ) -> Digest:
        path = self.path_of(key)
        encoded_type = (
            self._NO_TYPE if content_type is None else content_type
        ).encode()
        attributes = {self._TYPE_ATTRIBUTE: encoded_type}
        small_payload, chunks = peek_small(chunks)
        if small_payload is not None and self.objects.add(
            path, small_payload, attributes
        ):
            digest = digest_of(chunks)
        else:
            with self._incoming.temporary_file() as temp_path:
                digest = self._incoming.write_unseen(temp_path, chunks)
                self._incoming.set_attributes(temp_path, attributes)
                self._incoming.move(temp_path, self.objects, path)
        if content_type != self.content_type(key):
            self._types.write(path, [encoded_type])
        return digest

    def content_type(self, key: str) -> str | None:
        path = self.path_of(key)
        attribute = self.objects.attribute(path, self._TYPE_ATTRIBUTE)
        stored_type = (
            self._types.read_text(path) if attribute is None else attribute.decode()
        )
        if stored_type is None:
            return (
                PARQUET_CONTENT_TYPE
                if key.endswith(PARQUET_SUFFIX)
                else BINARY_CONTENT_TYPE
            )
        return None if stored_type == self._NO_TYPE else stored_type

    def _folder_of(self, key: str) -> str:
        names = []
        for segment in key.split("/")[:-1]:
            *parts, name = self._pieces(segment)
            names += [*parts, _escape(name, self._FOLDER_ESCAPES) or self._EMPTY]
        return "/".join(names)

    def _pieces(self, segment: str) -> list[str]:
        """Split an overlong key segment into escaped folder names and an unescaped remainder."""
        if len(_escape(segment, self._FOLDER_ESCAPES).encode()) <= self._NAME_BYTES:
            return [segment]
        head = segment[: self._PIECE_CHARS]
        rest = segment[self._PIECE_CHARS :]
        return [
            _escape(head, self._FOLDER_ESCAPES) + self._CONTINUED,
            *self._pieces(rest),
        ]


def _prefetch_chunks(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Buffer the first ``MAX_BUFFERED_BYTES`` and return an iterator over the full content."""
    buffer, remaining = io.BytesIO(), iter(chunks)
    for chunk in remaining:
        buffer.write(chunk)
        if buffer.tell() >= MAX_BUFFERED_BYTES:
            break
    buffer.seek(0)
    return chain(chunks_of(buffer), remaining)


def _spool_chunks(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Spool all chunks to memory or a temporary file and return an iterator over the content."""
    body = SpooledTemporaryFile(MAX_BUFFERED_BYTES)
    try:
        for chunk in chunks:
            body.write(chunk)
    except BaseException:
        body.close()
        raise
    body.seek(0)
    return chunks_of(body)


def _abandon_upload(upload: pa.NativeFile) -> None:
    """Prevent garbage collection of a stream, even at exit, as Arrow would complete the upload.

    This leaks the stream's buffer (at most one upload part) for the lifetime of the process.
    """
    ctypes.pythonapi.Py_IncRef(ctypes.py_object(upload))


def _escape(name: str, escapes: dict[str, str]) -> str:
    for char, code in escapes.items():
        name = name.replace(char, code)
    return name

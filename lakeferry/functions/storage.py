"""Column expressions that access storage. A null path or key returns null without a storage call.

Each row costs a storage call, so apply ``runtime.repartition_work`` first. The calls run every time
the column is evaluated, so materialize the result before modifying the underlying files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyarrow import fs
from pyspark.sql import Column

from lakeferry.runtime import call_udf_per_row, call_udf_per_batch
from lakeferry.sources.folder import Folder
from lakeferry.sources.store import Store

DIGEST_FIELDS = "size_bytes bigint, checksum string"

# Sentinel checksum for a file that exists but cannot be read.
UNREADABLE = "unreadable"

type Place = Folder | Store


def get_file_size(storage: Place, path: Column | str) -> Column:
    """Return the size of the file or object in bytes, or null if it does not exist."""

    def get_sizes(paths: Sequence[str]) -> list[int | None]:
        return [info and info.size for info in storage.file_infos(paths)]

    return call_udf_per_batch(get_sizes, "bigint", path)


def get_file_stamp(storage: Place, path: Column | str) -> Column:
    """Return the metadata fingerprint (``stamp_of``) of each file or object without opening it."""

    def get_stamps(paths: Sequence[str]) -> list[str | None]:
        return list(map(stamp_of, storage.file_infos(paths)))

    return call_udf_per_batch(get_stamps, "string", path)


def stamp_of(info: fs.FileInfo | None) -> str | None:
    """Return a fingerprint of path, size and mtime for change detection, or None if unavailable."""
    return (
        f"{info.path} {info.size} {info.mtime_ns}" if info and info.mtime_ns else None
    )


def file_exists(storage: Place, path: Column | str) -> Column:
    return get_file_size(storage, path).isNotNull()


def compute_file_digest(storage: Place, path: Column | str) -> Column:
    """Stream a file to compute a struct of ``size_bytes`` and ``checksum``, or null if missing."""
    return call_udf_per_row(storage.digest, DIGEST_FIELDS, path)


def read_file_text(storage: Place, path: Column | str) -> Column:
    """Read the full contents of an existing file or object as UTF-8 text."""

    def read_text(file_path: str) -> str:
        return b"".join(storage.chunks(file_path)).decode()

    return call_udf_per_row(read_text, "string", path)


def compute_file_checksum(storage: Place, path: Column | str) -> Column:
    return compute_file_digest(storage, path).getField("checksum")


def try_compute_file_checksum(storage: Place, path: Column | str) -> Column:
    """Like ``compute_file_checksum``, but return ``UNREADABLE`` instead of raising I/O errors."""

    def try_checksum(file_path: str) -> str | None:
        try:
            digest = storage.digest(file_path)
        except OSError:
            return UNREADABLE
        return digest and digest.checksum

    return call_udf_per_row(try_checksum, "string", path)

"""Derive object keys, content types and sort keys from relative file paths."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    exists,
    left,
    length,
    lit,
    replace,
    substr,
    when,
)

# Suffixes for data files, backups of replaced files and partial downloads.
PARQUET_SUFFIX = ".parquet"
BACKUP_SUFFIX = ".old"
TEMPORARY_SUFFIX = ".download.tmp"

# Content types for Parquet files and all other files.
PARQUET_CONTENT_TYPE = "application/x-parquet"
BINARY_CONTENT_TYPE = "application/octet-stream"

DEFAULT_PREFIX = "data"


def key_lead(prefix: str | None = DEFAULT_PREFIX) -> str:
    """Normalize an object key prefix to end in a single slash. An empty prefix stays empty."""
    prefix = (DEFAULT_PREFIX if prefix is None else prefix).rstrip("/")
    return f"{prefix}/" if prefix else ""


def object_key(prefix: str | None = DEFAULT_PREFIX) -> Column:
    """Return the object key under which the file at ``rel_path`` is published."""
    return concat(lit(key_lead(prefix)), "rel_path")


def object_key_to_path(prefix: str | None = DEFAULT_PREFIX) -> Column:
    """Return the relative path for ``object_key``, or null if the key is outside the prefix."""
    key = col("object_key")
    key_prefix = key_lead(prefix)
    return when(key.startswith(key_prefix), substr(key, lit(len(key_prefix) + 1)))


def starts_with_any(text: Column, prefixes: Sequence[str]) -> Column:
    return exists(lit(list(prefixes)), lambda prefix: text.startswith(prefix))


def content_type(path: Column) -> Column:
    """Return the Parquet or binary content type based on the file suffix (case-insensitive)."""
    is_parquet = path.rlike(rf"(?i)[^/]\Q{PARQUET_SUFFIX}\E\z")
    return when(is_parquet, PARQUET_CONTENT_TYPE).otherwise(BINARY_CONTENT_TYPE)


def backup_path(path: Column) -> Column:
    return concat(path, lit(BACKUP_SUFFIX))


def strip_suffix(path: Column, suffix: str) -> Column:
    """Remove ``suffix`` from ``path``, which must end with it."""
    return left(path, length(path) - len(suffix))


def is_backup_or_temp_path(path: Column) -> Column:
    """Return whether a path refers to a backup or a partial download."""
    return path.endswith(BACKUP_SUFFIX) | path.endswith(TEMPORARY_SUFFIX)


def path_order(path: Column) -> Column:
    """Build a sort key that compares paths segment by segment, so ``a/x`` precedes ``a-b/x``.

    Separators are replaced with a sequence that sorts first. The key is a string rather than an
    array of segments so that Spark can sort it by binary prefix.
    """
    escaped = replace(path, lit("\0"), lit("\0\1"))
    return replace(escaped, lit("/"), lit("\0\0"))

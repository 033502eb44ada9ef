"""List, probe, write and delete objects using DataFrames of object keys."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lakeferry.functions.paths import BINARY_CONTENT_TYPE, content_type, starts_with_any
from lakeferry.functions.storage import DIGEST_FIELDS, file_exists
from lakeferry.functions.times import TIMING_FIELDS, timed
from lakeferry.operators.files import attempt_removal
from lakeferry.runtime import (
    materialize,
    call_udf_per_row,
    call_udf_per_batch,
    repartition_work,
)
from lakeferry.sources.folder import Folder, UnsafePath, digest_of
from lakeferry.sources.lease import FencingToken
from lakeferry.sources.store import Store


class SourceReadError(Exception):
    """An upload's source file could not be read, as opposed to an object store failure."""


def list_objects(
    spark: SparkSession,
    store: Store,
    prefix: str | Sequence[str] = "",
    inventory: DataFrame | None = None,
) -> DataFrame:
    """Return ``object_key`` and ``size_bytes`` for every object whose key starts with a ``prefix``.

    Prefixes match as plain text, not as folders. Only the parts of the store that can match are
    listed: S3 buckets are paginated by key range, and other stores are walked folder by folder.

    If the service's ``inventory`` report is given as a DataFrame with an ``object_key`` column,
    its keys are checked against the store instead of listing it.
    """
    prefixes = [prefix] if isinstance(prefix, str) else prefix
    if inventory is None:
        return store.listing(spark, prefixes)
    keys = inventory.where(starts_with_any(col("object_key"), prefixes))
    return store.existing(
        keys.selectExpr("object_key", "bigint(NULL) AS size_bytes").distinct()
    )


def probe_objects(keys: DataFrame, store: Store) -> DataFrame:
    """Look up each ``object_key`` and add ``probe_result``, ``size_bytes`` and ``content_type``.

    The result is present, absent or error. A denied request or an invalid key is never reported
    as absent. Keys are looked up in batches, falling back to one at a time if a batch fails.
    """

    def probe(keys: Sequence[str]) -> list[tuple]:
        try:
            infos = store.heads(keys)
        except OSError:
            if len(keys) == 1:
                return [("error", None, None)]
            return store.call_each(lambda key: probe([key])[0], keys)
        return [
            ("present", *info) if info else ("absent", None, None) for info in infos
        ]

    schema = "probe_result string, size_bytes bigint, content_type string"
    result = call_udf_per_batch(probe, schema, "object_key")
    return (
        repartition_work(keys, "object_key")
        .withColumn("answer", result)
        .select(*keys.columns, "answer.*")
    )


def describe_object(store: Store, key: Column | str) -> Column:
    """Return a struct of an object's ``size_bytes``, ``checksum`` and ``content_type``, or null."""

    def read_metadata(key: str) -> tuple | None:
        digest = store.digest(key)
        return digest and (*digest, store.content_type(key))

    return call_udf_per_row(read_metadata, f"{DIGEST_FIELDS}, content_type string", key)


def put_object(
    store: Store, key: Column | str, body: Column | str, mime_type: Column
) -> Column:
    """Return a column that writes an in-memory body to the store and is true on success."""

    def put(key: str, body: bytes | None, mime_type: str | None) -> bool:
        try:
            store.put(key, [body or b""], mime_type)
        except OSError:
            return False
        return True

    return call_udf_per_row(put, "boolean", key, body, mime_type)


def put_payloads(payloads: DataFrame, store: Store) -> DataFrame:
    """Store each ``content`` at its unique ``object_key``, with an optional ``content_type``.

    Returns one row per key: ``put_result`` (created, replaced or failed) and the size, checksum
    and content type of the object read back after the write.
    """
    # Materialize first, or a retried task would mistake its own writes for pre-existing objects.
    keys = repartition_work(payloads.select("object_key"), "object_key")
    prior_state = materialize(
        keys.withColumn("existed", file_exists(store, "object_key"))
    )

    mime_type = (
        col("content_type")
        if "content_type" in payloads.columns
        else lit(BINARY_CONTENT_TYPE)
    )
    accepted = put_object(store, "object_key", "content", mime_type).alias("accepted")
    put_results = materialize(
        repartition_work(payloads, "object_key").select("object_key", accepted)
    )

    return (
        repartition_work(put_results.join(prior_state, "object_key"), "object_key")
        .withColumn("found", describe_object(store, "object_key"))
        .selectExpr(
            "object_key",
            "if(accepted, if(existed, 'replaced', 'created'), 'failed') AS put_result",
            "found.*",
        )
    )


def upload(
    folder: Folder,
    store: Store,
    rel_path: str,
    key: str,
    skip_if_checksum: Column | str,
    fence: FencingToken = FencingToken(),
) -> Column:
    """Return a column that streams a file to its key, unmodified and with its content type.

    A file whose checksum equals ``skip_if_checksum`` is skipped. If that is null, the file is read
    only once and hashed while streaming. The result is a struct of the ``failure`` (unreadable or
    store_error) and its ``error``, if any, the file's digest and the timing. Uploads are
    idempotent. An upload is aborted if the ``fence`` token is no longer valid at end of file.
    """

    def read_chunks(rel_path: str) -> Iterator[bytes]:
        try:
            yield from folder.chunks(rel_path)
        except Exception as error:
            raise SourceReadError(f"{type(error).__name__}: {error}") from error

    def with_fence_check(first: bytes, rest: Iterator[bytes]) -> Iterator[bytes]:
        yield first
        yield from rest
        fence.check()

    @timed
    def upload_file(
        rel_path: str, key: str, mime_type: str, skip_if_checksum: str | None
    ) -> tuple:
        try:
            if skip_if_checksum is not None:
                digest = digest_of(read_chunks(rel_path))
                if digest.checksum == skip_if_checksum:
                    return None, None, *digest
            # Open the file first to avoid calling the store if it is unreadable.
            body = read_chunks(rel_path)
            return (
                None,
                None,
                *store.put(key, with_fence_check(next(body, b""), body), mime_type),
            )
        except SourceReadError as error:
            return "unreadable", str(error), None, None
        except Exception as error:
            return "store_error", f"{type(error).__name__}: {error}", None, None

    schema = f"failure string, error string, {DIGEST_FIELDS}, {TIMING_FIELDS}"
    mime_type = content_type(col(rel_path))
    return call_udf_per_row(
        upload_file, schema, rel_path, key, mime_type, skip_if_checksum
    )


def copy_object(store: Store, source: Column, target: str, checksum: str) -> Column:
    """Return a column that copies an object with its content type and verifies the copy.

    The column is true if the copy matches ``checksum``.
    """

    def copy(source: str, target: str, checksum: str) -> bool:
        try:
            store.put(target, store.chunks(source), store.content_type(source))
            return digest_of(store.chunks(target)).checksum == checksum
        except OSError:
            return False

    return call_udf_per_row(copy, "boolean", source, target, checksum)


def delete_objects(keys: DataFrame, store: Store) -> DataFrame:
    """Delete each distinct ``object_key``, returning its ``delete_result`` and ``freed_bytes``.

    The result is deleted, absent (not an error) or failed. If this run did not create the store,
    nothing is deleted and existing objects are reported as retained. Sizes are fetched in
    batches, and each task runs several deletions concurrently.
    """

    def get_sizes(keys: Sequence[str]) -> list[int | None]:
        try:
            return store.sizes(keys)
        except UnsafePath:
            # Bisect the batch to isolate the invalid key. Its deletion also fails and is reported.
            mid = len(keys) // 2
            return get_sizes(keys[:mid]) + get_sizes(keys[mid:]) if mid else [None]

    def delete(keys: Sequence[str]) -> list[str]:
        removals = [partial(store.delete, key) for key in keys]
        return store.call_each(attempt_removal, removals)

    # Materialize first, or a retried task would report objects it already deleted as absent.
    distinct_keys = repartition_work(keys.select("object_key").distinct(), "object_key")
    size = call_udf_per_batch(get_sizes, "bigint", "object_key")
    prior_state = materialize(distinct_keys.withColumn("size_bytes", size))

    removal = call_udf_per_batch(delete, "string", "object_key")
    return materialize(
        repartition_work(prior_state, "object_key").withColumn("removal", removal)
    ).selectExpr(
        "object_key",
        """CASE WHEN removal = 'failed' THEN 'failed'
                WHEN size_bytes IS NULL THEN 'absent'
                WHEN removal = 'retained' THEN 'retained'
                ELSE 'deleted' END AS delete_result""",
        "if(removal = 'removed', coalesce(size_bytes, 0), 0) AS freed_bytes",
    )

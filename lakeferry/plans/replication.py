"""Replicate a store, since it holds the only copy of files purged from the landing folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from lakeferry.functions.storage import stamp_of
from lakeferry.operators.objects import list_objects
from lakeferry.runtime import (
    materialize,
    call_udf_per_row,
    run_concurrently,
    repartition_work,
)
from lakeferry.sources.destinations import open_store
from lakeferry.sources.folder import Location
from lakeferry.sources.store import Store
from lakeferry.sources.table import Table


def replicate(
    spark: SparkSession,
    source: Store | Location,
    replica: Store | Location,
    prefix: str = "",
    state: Location | None = None,
) -> DataFrame:
    """Copy the objects under ``prefix`` that are missing or different in the replica.

    Returns each ``object_key`` in either store, its ``bytes_copied`` and the ``action``: extra
    (only in the replica, not deleted), in_sync (identical bytes, ignoring content type), copied,
    replaced or failed. Each object is streamed between stores with its content type and verified
    by reading it back. A failed copy does not block the others and is retried on the next run.

    Objects of equal size are compared by content. With a ``state`` folder, verified pairs are
    cached and not re-read until the size or modification time of either object changes.
    """
    source, replica = open_store(source), open_store(replica)
    source_objects, replica_objects = run_concurrently(
        spark,
        lambda: list_objects(spark, source, prefix).toDF("object_key", "source_bytes"),
        lambda: list_objects(spark, replica, prefix).toDF(
            "object_key", "replica_bytes"
        ),
    )
    pairs = source_objects.join(replica_objects, "object_key", "full")
    if state is None:
        pairs = pairs.withColumn("proven", lit(None).cast("string"))
    else:
        verification_cache = Table(
            spark, state, "object_key string, proven string", ["object_key"]
        )
        pairs = pairs.join(verification_cache.read(), "object_key", "left")

    # Materialize first, or a retried task would report the objects it copied as already in sync.
    key_to_compare = expr("if(source_bytes = replica_bytes, object_key, NULL)")
    compared = materialize(
        repartition_work(pairs, "object_key").withColumn(
            "equal", _compare_objects(source, replica, key_to_compare)
        )
    )
    key_to_copy = expr(
        "if(source_bytes IS NOT NULL AND equal IS NULL, object_key, NULL)"
    )
    results = materialize(
        repartition_work(compared, "object_key").withColumn(
            "sent", _copy_and_verify(source, replica, key_to_copy)
        )
    )
    if state is not None:
        with_stamps = results.selectExpr(
            "*", "coalesce(equal.stamps, sent.stamps) AS stamps"
        )
        changed = with_stamps.where("stamps IS DISTINCT FROM proven")
        verification_cache.upsert(changed.withColumn("proven", col("stamps")))
    return results.selectExpr(
        "object_key",
        """CASE WHEN source_bytes IS NULL THEN 'extra'
                WHEN equal IS NOT NULL THEN 'in_sync'
                WHEN sent IS NULL THEN 'failed'
                WHEN replica_bytes IS NULL THEN 'copied'
                ELSE 'replaced' END AS action""",
        "coalesce(sent.size_bytes, 0) AS bytes_copied",
    )


def _compare_objects(source: Store, replica: Store, key: Column) -> Column:
    """Return a struct column with both objects' ``stamps`` if their contents match, else null."""

    def compare(key: str, verified_stamps: str | None) -> tuple | None:
        try:
            stamps = _combine_stamps(
                _get_object_stamp(source, key), _get_object_stamp(replica, key)
            )
            if stamps and stamps == verified_stamps:
                return (stamps,)
            digest = source.digest(key)
            return (stamps,) if digest and digest == replica.digest(key) else None
        except OSError:
            return None

    return call_udf_per_row(compare, "stamps string", key, "proven")


def _copy_and_verify(source: Store, replica: Store, key: Column) -> Column:
    """Return a column that copies an object to the replica and verifies it.

    Evaluates to a struct of ``size_bytes`` and ``stamps``, or null if skipped or unsuccessful.
    """

    def copy(key: str) -> tuple | None:
        try:
            # Take each stamp before reading its object, so a later change is never marked verified.
            source_stamp = _get_object_stamp(source, key)
            digest = replica.put(key, source.chunks(key), source.content_type(key))
            stamps = _combine_stamps(source_stamp, _get_object_stamp(replica, key))
            return (
                (digest.size_bytes, stamps) if replica.digest(key) == digest else None
            )
        except OSError:
            return None

    return call_udf_per_row(copy, "size_bytes bigint, stamps string", key)


def _get_object_stamp(store: Store, key: str) -> str | None:
    return stamp_of(*store.file_infos([key]))


def _combine_stamps(source_stamp: str | None, replica_stamp: str | None) -> str | None:
    return source_stamp and replica_stamp and f"{source_stamp}\n{replica_stamp}"

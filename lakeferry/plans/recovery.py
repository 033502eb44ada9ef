"""Recover a mirror's lost files or ledgers from its remaining data, without calling the origin."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lower, when

from lakeferry.functions.partitions import (
    DEFAULT_BASE_URL,
    is_partition_path,
    path_to_url,
)
from lakeferry.functions.paths import DEFAULT_PREFIX, key_lead, object_key_to_path
from lakeferry.functions.storage import (
    DIGEST_FIELDS,
    UNREADABLE,
    Place,
    try_compute_file_checksum,
    file_exists,
)
from lakeferry.operators.ledgers import with_write_seq, resolve_object_key, record
from lakeferry.operators.objects import list_objects
from lakeferry.operators.trip_files import inspection
from lakeferry.plans.mirror import Mirror, exclusive
from lakeferry.runtime import (
    materialize,
    call_udf_per_row,
    run_concurrently,
    repartition_work,
)
from lakeferry.sources.destinations import open_store
from lakeferry.sources.folder import Folder, Location
from lakeferry.sources.listing import list_files
from lakeferry.sources.store import Store


@exclusive
def restore_landing(
    mirror: Mirror,
    source: Store | Location,
    partitions: DataFrame | None = None,
    prefix: str = DEFAULT_PREFIX,
    base_url: str = DEFAULT_BASE_URL,
) -> DataFrame:
    """Restore published monthly files from the store, optionally limited to ``partitions``.

    Returns each ``rel_path``, its ``object_key``, ``bytes_restored`` and the ``result``: present
    (an existing file is left unchanged), lost (the object is missing), damaged (checksum mismatch),
    failed or restored. A file becomes visible only once it is complete and verified, and is then
    recorded in the landing ledger. The store and the publish ledger are not modified.
    """
    uploads = mirror.publish_ledger.read(near=partitions)
    if partitions is not None:
        uploads = uploads.join(partitions, "rel_path", "left_semi")
    # Materialize first, or a retried task would report the files it restored as already present.
    candidates = materialize(
        repartition_work(
            uploads.where(is_partition_path(col("rel_path"))), "rel_path"
        ).select(
            "rel_path",
            resolve_object_key(prefix).alias("object_key"),
            lower("checksum").alias("expected"),
            file_exists(mirror.landing, "rel_path").alias("present"),
        )
    )
    with mirror.staging_area("restore") as staging:
        fetched = _restore_file(mirror, open_store(source), staging)
        results = materialize(
            repartition_work(candidates, "rel_path").withColumn("fetched", fetched)
        )

    restored = results.where("fetched.result = 'restored'").select(
        "rel_path", "fetched.checksum"
    )
    url = path_to_url(col("rel_path"), base_url)
    record(mirror.landing_ledger, restored.withColumn("url", url))
    return results.selectExpr(
        "rel_path",
        "object_key",
        "coalesce(fetched.result, 'present') AS result",
        "coalesce(fetched.size_bytes, 0) AS bytes_restored",
    )


@exclusive
def rebuild_ledgers(
    mirror: Mirror,
    source: Store | Location,
    prefix: str = DEFAULT_PREFIX,
    base_url: str = DEFAULT_BASE_URL,
) -> DataFrame:
    """Overwrite both ledgers based on a read-only scan of the landing folder and the store.

    Returns the ``rel_path`` of each monthly file in either location, with its ``local_state`` and
    ``store_state``: absent, unreadable, corrupt or adopted. Only files that fully decode as Parquet
    are recorded (adopted), so the next run downloads or uploads the rest again.
    """
    spark = mirror.spark
    store = open_store(source)
    path = col("rel_path")

    def rebuild_landing_ledger() -> DataFrame:
        files = _classify_files(
            list_files(spark, mirror.landing), mirror.landing, "rel_path"
        )
        valid_files = files.where("state = 'adopted'").withColumn(
            "url", path_to_url(path, base_url)
        )
        mirror.landing_ledger.overwrite(with_write_seq(valid_files))
        return files.selectExpr("rel_path", "state AS local_state")

    def rebuild_publish_ledger() -> DataFrame:
        listing = list_objects(spark, store, key_lead(prefix))
        objects = _classify_files(
            listing.withColumn("rel_path", object_key_to_path(prefix)),
            store,
            "object_key",
        )
        mirror.publish_ledger.overwrite(
            with_write_seq(objects.where("state = 'adopted'"))
        )
        return objects.selectExpr("rel_path", "state AS store_state")

    local_df, store_df = run_concurrently(
        spark, rebuild_landing_ledger, rebuild_publish_ledger
    )
    return local_df.join(store_df, "rel_path", "full").fillna("absent")


def _restore_file(mirror: Mirror, store: Store, staging: Folder) -> Column:
    landing = mirror.landing
    fence = mirror.lease.fence

    def restore(key: str, rel_path: str, expected_checksum: str | None) -> tuple:
        try:
            if store.size(key) is None:
                return "lost", None, None
            with staging.temporary_file() as staged_path:
                digest = staging.write(staged_path, store.chunks(key))
                if expected_checksum not in (None, digest.checksum):
                    return "damaged", None, None
                # An identical file is from an earlier attempt; any other is a concurrent write.
                if landing.digest(rel_path) not in (None, digest):
                    return "present", None, None
                fence.check()
                staging.move(staged_path, landing, rel_path)
        except OSError:
            return "failed", None, None
        return "restored", *digest

    key = expr("if(present, NULL, object_key)")
    return call_udf_per_row(
        restore, f"result string, {DIGEST_FIELDS}", key, "rel_path", "expected"
    )


def _classify_files(files: DataFrame, storage: Place, path_col: str) -> DataFrame:
    """Filter to monthly files by ``rel_path`` and add ``checksum``, ``verdict`` and ``state``."""
    readable_path = when(col("checksum") != UNREADABLE, col(path_col))
    # A file whose values do not fit the trip schema is still valid Parquet.
    state = expr(f"""CASE WHEN checksum = '{UNREADABLE}' THEN checksum
                 WHEN checksum IS NULL OR verdict = 'absent' THEN 'absent'
                 WHEN verdict IN ('ok', 'bad_values') THEN 'adopted'
                 ELSE 'corrupt' END""")
    return materialize(
        repartition_work(files.where(is_partition_path(col("rel_path"))), path_col)
        .withColumn("checksum", try_compute_file_checksum(storage, path_col))
        .withColumn(
            "verdict", inspection(storage, readable_path, thorough=True)["verdict"]
        )
        .withColumn("state", state)
    )

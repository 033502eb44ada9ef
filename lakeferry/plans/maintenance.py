"""Maintenance jobs between runs. Each determines its changes first and is safe to rerun.

Cleanup jobs delete only from folders and stores created by this run. Elsewhere they report
deletion candidates as ``retained`` and leave the deletion to the owner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, lower, when

from lakeferry.functions.partitions import (
    DEFAULT_BASE_URL,
    is_partition_path,
    path_to_url,
)
from lakeferry.functions.paths import (
    BACKUP_SUFFIX,
    DEFAULT_PREFIX,
    TEMPORARY_SUFFIX,
    is_backup_or_temp_path,
    object_key,
    strip_suffix,
)
from lakeferry.functions.storage import (
    UNREADABLE,
    compute_file_checksum,
    try_compute_file_checksum,
    compute_file_digest,
)
from lakeferry.operators.error_records import get_valid_error_records
from lakeferry.operators.files import move_files, remove_files
from lakeferry.operators.joins import add_membership_flags, lookup_join
from lakeferry.operators.landing import probe_urls
from lakeferry.operators.ledgers import resolve_object_key, record, find_vanished_urls
from lakeferry.operators.objects import (
    copy_object,
    delete_objects,
    list_objects,
    upload,
)
from lakeferry.operators.trip_files import inspection
from lakeferry.plans.mirror import Mirror, exclusive, next_run_id
from lakeferry.runtime import materialize, run_concurrently, repartition_work
from lakeferry.sources.folder import Folder, Location, unique_name
from lakeferry.sources.listing import list_files
from lakeferry.sources.origin import Origin
from lakeferry.sources.store import Store

_FINISHED_VALIDATIONS = "finished_validations"


@exclusive
def invalidate_vanished(
    mirror: Mirror, partitions: DataFrame, files: DataFrame | None = None
) -> DataFrame:
    """Clear the recorded checksums of partitions whose file no longer exists and return their URLs.

    ``files`` is an inventory of the landing folder. If omitted, the folder is listed.
    """
    ledger = mirror.landing_ledger
    files = list_files(mirror.spark, mirror.landing) if files is None else files
    ledger_df = ledger.read()
    vanished_df = materialize(
        find_vanished_urls(partitions, ledger_df, mirror.missing_list.read(), files)
    )
    stale_df = ledger_df.where("checksum <> ''").join(vanished_df, "url", "left_semi")
    record(ledger, stale_df.withColumn("checksum", lit("")))
    return vanished_df


@exclusive
def refresh_missing_list(
    mirror: Mirror, origin: Origin, log_lines: DataFrame | None = None
) -> DataFrame:
    """Add URLs logged as 404 to the missing list and remove those the origin now serves.

    Without this, a month requested before its release would be skipped permanently.
    Returns ``url``, ``was_listed``, ``logged_404s`` and ``action``: forgotten, kept or added.
    """
    log_lines = mirror.error_log.lines() if log_lines is None else log_lines
    logged_404s_df = get_valid_error_records(log_lines).where(
        "error_type = 'missing_file'"
    )
    candidates_df = (
        mirror.missing_list.read()
        .selectExpr("url", "true AS listed")
        .unionByName(logged_404s_df.selectExpr("url", "false AS listed"))
        .groupBy("url")
        .agg(
            expr("any(listed) AS was_listed"),
            expr("count_if(NOT listed) AS logged_404s"),
        )
    )
    report_df = probe_urls(
        candidates_df, origin, next_run_id(mirror.ingest_log)
    ).selectExpr(
        *candidates_df.columns,
        "if(error_type IS NULL, 'forgotten', if(was_listed, 'kept', 'added')) AS action",
    )
    mirror.missing_list.overwrite(report_df.where("action <> 'forgotten'"))
    return report_df


@exclusive
def forget_missing(mirror: Mirror, urls: DataFrame | None = None) -> None:
    """Remove ``urls`` (all by default) from the missing list so they can be downloaded again."""
    missing_list = mirror.missing_list
    if urls is None:
        missing_list.overwrite(missing_list.read().limit(0))
    else:
        missing_list.delete(urls)


@exclusive
def recover_landing(mirror: Mirror) -> DataFrame:
    """Delete partial downloads and restore backups whose replacement was never written.

    Backups of published partitions are left in place, since those files were purged
    intentionally. Returns every file's ``rel_path``, ``action`` and ``final_path``.
    """
    path, landing = col("rel_path"), mirror.landing
    files_df = list_files(mirror.spark, landing).select("rel_path")
    known_paths_df = files_df.unionByName(
        mirror.publish_ledger.read().select("rel_path")
    ).toDF("target_path")
    orphaned_backups_df = (
        files_df.where(is_partition_path(path, BACKUP_SUFFIX))
        .withColumn("target_path", strip_suffix(path, BACKUP_SUFFIX))
        .join(known_paths_df, "target_path", "left_anti")
    )
    removals_df, _ = run_concurrently(
        mirror.spark,
        lambda: remove_files(files_df.where(path.endswith(TEMPORARY_SUFFIX)), landing),
        lambda: move_files(orphaned_backups_df, landing, landing),
    )
    changes_df = removals_df.unionByName(orphaned_backups_df, allowMissingColumns=True)
    return files_df.join(changes_df, "rel_path", "left").selectExpr(
        "rel_path",
        """CASE WHEN target_path IS NOT NULL THEN 'restored'
                WHEN removal = 'removed' THEN 'deleted'
                ELSE coalesce(removal, 'kept') END AS action""",
        "if(removal = 'removed', NULL, coalesce(target_path, rel_path)) AS final_path",
    )


@exclusive
def quarantine_corrupt_files(
    mirror: Mirror, quarantine: Location | None = None, base_url: str = DEFAULT_BASE_URL
) -> DataFrame:
    """Inspect the landed monthly files, then log and quarantine those that are not valid Parquet.

    ``quarantine`` must be on the landing folder's filesystem. Each call uses a new subfolder, so
    nothing in it is ever overwritten. A rerun after an interruption reuses the validation ID and
    does not log the same errors twice. Returns each ``rel_path`` with its inspection result.
    """
    validation_id = int(mirror.state.read_text(_FINISHED_VALIDATIONS) or 0) + 1
    path = col("rel_path")
    landing = mirror.landing
    label = f"validation-{validation_id:08d}"
    files_df = list_files(mirror.spark, landing).where(is_partition_path(path))
    inspected_df = repartition_work(files_df, "rel_path").withColumn(
        "found", inspection(landing, path)
    )
    report_df = materialize(inspected_df.select("rel_path", "found.*"))

    corrupt_df = report_df.where("verdict <> 'ok'").withColumns(
        {
            "error_type": lit("corrupt_file"),
            "url": path_to_url(path, base_url),
            "detail": col("verdict"),
            "target_path": path,
        }
    )
    logged_df = get_valid_error_records(mirror.error_log.lines(label)).select("url")
    mirror.error_log.append(
        corrupt_df.join(logged_df, "url", "left_anti"), f"{label}/{unique_name()}"
    )
    quarantine_dir = (
        Folder.of(quarantine or landing.sibling(".quarantine"))
        / f"{label}-{unique_name()}"
    )
    move_files(corrupt_df, landing, quarantine_dir)
    mirror.state.write_atomically(_FINISHED_VALIDATIONS, [str(validation_id).encode()])
    return report_df


@exclusive
def repair_store(
    mirror: Mirror, store: Store, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Re-upload missing or corrupt objects from local files that match the recorded checksum.

    Paths without such a file are deleted from the ledger so later runs stop skipping them. Returns
    ``rel_path``, ``object_key``, ``problem`` and ``action``: reuploaded, failed or withdrawn. An
    inaccessible or unaddressable object is ``unreadable``; it is reported as failed and left as is.
    """
    ledger = mirror.publish_ledger
    landing = mirror.landing
    problem = expr(f"""CASE WHEN stored IS NULL THEN 'lost'
                 WHEN stored = '{UNREADABLE}' THEN stored
                 WHEN stored <> lower(checksum) THEN 'checksum_mismatch' END""")
    needs_repair = col("problem") != UNREADABLE
    local_checksum = compute_file_checksum(landing, when(needs_repair, col("rel_path")))
    problems_df = materialize(
        repartition_work(ledger.read(), "rel_path")
        .withColumn("object_key", resolve_object_key(prefix))
        .withColumn("stored", try_compute_file_checksum(store, "object_key"))
        .withColumn("problem", problem)
        .where("problem IS NOT NULL")
        .withColumn("good_copy", local_checksum == lower("checksum"))
        .withColumn("withdrawn", needs_repair & expr("good_copy IS NOT TRUE"))
    )
    latest_copies_df = (
        problems_df.where("good_copy")
        .groupBy("object_key")
        .agg(expr("max_by(rel_path, seq) AS source"))
    )
    upload_result = upload(
        landing, store, "source", "object_key", lit(None), mirror.lease.fence
    )
    error = upload_result["error"].alias("error")
    uploads_df, _ = run_concurrently(
        mirror.spark,
        lambda: materialize(
            repartition_work(latest_copies_df, "object_key").select("object_key", error)
        ),
        lambda: ledger.delete(problems_df.where("withdrawn")),
    )
    return lookup_join(problems_df, uploads_df, "object_key").selectExpr(
        "rel_path",
        "object_key",
        "problem",
        """CASE WHEN withdrawn THEN 'withdrawn'
                WHEN good_copy AND error IS NULL THEN 'reuploaded'
                ELSE 'failed' END AS action""",
    )


@exclusive
def migrate_prefix(
    mirror: Mirror, store: Store, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Move objects from the keys recorded in the ledger to their keys under ``prefix``.

    Returns each ``rel_path``, its ``old_key`` and the ``result``: in_place, lost, damaged, conflict
    (the target's content differs), failed or moved. Copies are verified and the ledger saved before
    old objects are deleted; ``delete_result`` is null if the ledger still references the old object.
    """
    ledger = mirror.publish_ledger
    needs_move = expr("old_key <> target")
    checks_df = materialize(
        repartition_work(ledger.read(), "rel_path")
        .withColumns(
            {"old_key": resolve_object_key(prefix), "target": object_key(prefix)}
        )
        .withColumn(
            "at_old", try_compute_file_checksum(store, when(needs_move, col("old_key")))
        )
        .withColumn(
            "at_target",
            try_compute_file_checksum(store, when(needs_move, col("target"))),
        )
        .selectExpr(
            "*",
            f"""CASE WHEN old_key = target THEN 'in_place'
                     WHEN at_old IS NULL THEN 'lost'
                     WHEN '{UNREADABLE}' IN (at_old, at_target) THEN 'failed'
                     WHEN at_old <> lower(checksum) THEN 'damaged'
                     WHEN at_old <> at_target THEN 'conflict'
                     WHEN at_old = at_target THEN 'moved' END AS result""",
        )
    )
    key_to_copy = expr("if(result IS NULL, old_key, NULL)")
    results_df = materialize(
        repartition_work(checks_df, "rel_path")
        .withColumn("copied", copy_object(store, key_to_copy, "target", "at_old"))
        .withColumn("result", expr("coalesce(result, if(copied, 'moved', 'failed'))"))
    )
    moved_df = results_df.where("result = 'moved'")
    record(ledger, moved_df.withColumn("object_key", col("target")))

    referenced_df = ledger.read().select(resolve_object_key(prefix).alias("old_key"))
    unreferenced_df = add_membership_flags(
        moved_df, "old_key", named=referenced_df
    ).where("NOT named")
    deletions_df = delete_objects(
        unreferenced_df.selectExpr("old_key AS object_key"), store
    )
    return lookup_join(
        results_df, deletions_df.withColumnRenamed("object_key", "old_key"), "old_key"
    ).select("rel_path", "old_key", "result", "delete_result")


@exclusive
def purge_verified(
    mirror: Mirror, store: Store, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Delete published local files whose checksum matches both the ledger and the stored object.

    Returns ``rel_path``, ``verdict`` and ``freed_bytes`` for every published file found locally.
    """
    landing = mirror.landing
    key_to_verify = when(expr("checksum = file.checksum"), resolve_object_key(prefix))
    checks_df = materialize(
        repartition_work(mirror.publish_ledger.read(), "rel_path")
        .withColumn("file", compute_file_digest(landing, "rel_path"))
        .where("file IS NOT NULL")
        .withColumn("stored", try_compute_file_checksum(store, key_to_verify))
        .selectExpr(
            "rel_path",
            "file.size_bytes",
            f"""CASE WHEN checksum IS DISTINCT FROM file.checksum THEN 'ledger_differs'
                     WHEN stored IS NULL THEN 'object_lost'
                     WHEN stored = '{UNREADABLE}' THEN 'object_unreadable'
                     WHEN stored <> checksum THEN 'object_differs' END AS objection""",
        )
    )
    removals_df = remove_files(checks_df.where("objection IS NULL"), landing)
    unverified_df = checks_df.where("objection IS NOT NULL")
    return removals_df.unionByName(unverified_df, allowMissingColumns=True).selectExpr(
        "rel_path",
        "if(removal = 'removed', 'purged', coalesce(objection, removal)) AS verdict",
        "if(removal = 'removed', size_bytes, 0) AS freed_bytes",
    )


def delete_leftover_objects(
    store: Store, files: DataFrame, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Delete backups and partial downloads that were uploaded by mistake.

    Candidate keys come from the store listing and from the paths of the landed ``files``.
    """
    stored_keys_df = list_objects(files.sparkSession, store).select("object_key")
    keys_df = stored_keys_df.unionByName(
        files.select(object_key(prefix).alias("object_key"))
    )
    return delete_objects(
        keys_df.where(is_backup_or_temp_path(col("object_key"))), store
    )

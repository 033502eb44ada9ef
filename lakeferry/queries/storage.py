"""Inventory, audit and maintenance queries for the landing folder and the object store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakeferry.functions.partitions import path_to_url
from lakeferry.functions.paths import object_key
from lakeferry.functions.storage import compute_file_checksum, file_exists
from lakeferry.operators import objects
from lakeferry.operators.files import (
    classify_files,
    digest_contents,
    build_file_inventory,
)
from lakeferry.operators.ledgers import resolve_object_key, get_latest_records
from lakeferry.operators.selection import listing_prefix, match_objects_to_configs
from lakeferry.plans import maintenance
from lakeferry.plans.recovery import restore_landing
from lakeferry.plans.sandbox import PUBLISH_STATE, Sandbox
from lakeferry.queries.common import (
    get_current_uploads,
    get_successful_responses,
    select_with_probes,
    with_ledger_checksum,
)
from lakeferry.reports import storage
from lakeferry.reports.audits import audit_landing, audit_store
from lakeferry.sources.snapshot import Snapshot


def file_inventory(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """List, hash and classify landed files as partition, backup, temporary or unrecognized."""
    sandbox = Sandbox(spark, snapshot_dir, "landing_files")
    return classify_files(build_file_inventory(spark, sandbox.landing))


def content_checksum(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the size and SHA-256 checksum of every landed file and stored object."""
    snapshot = Snapshot(spark, snapshot_dir)
    return storage.union_inventories(
        digest_contents(snapshot["landing_files"]),
        digest_contents(snapshot["store_objects"]),
    )


def object_inventory(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """List the objects under all configured prefixes once and match them to each configuration."""
    sandbox = Sandbox(spark, snapshot_dir, "store_objects")
    configs = sandbox.snapshot["publish_configs"]
    prefixes = sorted(set(map(listing_prefix, configs.collect())))
    return match_objects_to_configs(
        objects.list_objects(spark, sandbox.store, prefixes), configs
    )


def object_probe(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Check whether each requested partition's object key exists in the store."""
    sandbox = Sandbox(spark, snapshot_dir, "store_objects", "store_faults")
    return objects.probe_objects(
        sandbox.partitions.select(object_key().alias("object_key")), sandbox.store
    )


def put_payloads(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Upload origin response bodies directly to the store and return one result per payload."""
    sandbox = Sandbox(spark, snapshot_dir, "store_objects", "store_faults")
    responses = get_successful_responses(sandbox.origin.answers(run_id=1))
    payloads = responses.select(object_key().alias("object_key"), "content")
    return objects.put_payloads(payloads, sandbox.store)


def delete_objects(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Delete the backups and temporary files that were uploaded by mistake."""
    sandbox = Sandbox(spark, snapshot_dir, "store_objects", "store_faults")
    results = maintenance.delete_leftover_objects(
        sandbox.store, sandbox.snapshot["landing_files"]
    )
    exists = file_exists(sandbox.store, "object_key")
    return select_with_probes(
        results, "object_key", *results.columns, exists_after=exists
    )


def store_reconcile(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Reconcile the publish ledger and store to find missing, corrupt and untracked objects."""
    snapshot = Snapshot(spark, snapshot_dir)
    return audit_store(
        get_current_uploads(snapshot), digest_contents(snapshot["store_objects"])
    )


def store_repair(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Re-upload missing or corrupt objects from valid local copies, or retract their records."""
    sandbox = Sandbox(spark, snapshot_dir, *PUBLISH_STATE)
    repairs = maintenance.repair_store(sandbox.mirror, sandbox.store)
    stored_checksum = compute_file_checksum(sandbox.store, "object_key")
    return select_with_probes(
        repairs, "rel_path", *repairs.columns, stored_checksum=stored_checksum
    )


def store_prefix_migrate(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Migrate objects from legacy prefixes to the current one and return their final locations."""
    sandbox = Sandbox(
        spark, snapshot_dir, "publish_ledger", "store_objects", "store_faults"
    )
    results = maintenance.migrate_prefix(sandbox.mirror, sandbox.store).drop(
        "delete_result"
    )
    ledger_keys = sandbox.mirror.publish_ledger.read().select(
        "rel_path", resolve_object_key().alias("ledger_key")
    )
    return select_with_probes(
        results.join(ledger_keys, "rel_path"),
        "rel_path",
        *results.columns,
        "ledger_key",
        stored_checksum=compute_file_checksum(sandbox.store, object_key()),
        old_exists=file_exists(sandbox.store, "old_key"),
    )


def verified_purge(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Delete landed files whose stored copies are verified to be identical."""
    sandbox = Sandbox(
        spark, snapshot_dir, "landing_files", "publish_ledger", "store_objects"
    )
    results = maintenance.purge_verified(sandbox.mirror, sandbox.store)
    still_local = file_exists(sandbox.landing, "rel_path")
    return select_with_probes(
        results, "rel_path", *results.columns, still_local=still_local
    )


def landing_recover(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Delete stale temporary files, restore orphaned backups and return each file's final path."""
    sandbox = Sandbox(spark, snapshot_dir, "landing_files", "publish_ledger")
    files = maintenance.recover_landing(sandbox.mirror)
    checksum = compute_file_checksum(sandbox.landing, "final_path")
    return select_with_probes(files, "rel_path", *files.columns, checksum=checksum)


def landing_restore(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Restore purged monthly files from the store.

    Return each restore result with its file and ledger checksums.
    """
    sandbox = Sandbox(
        spark,
        snapshot_dir,
        "landing_files",
        "landing_ledger",
        "publish_ledger",
        "store_objects",
    )
    results = restore_landing(sandbox.mirror, sandbox.store)
    results_with_url = results.withColumn("url", path_to_url(col("rel_path")))
    results_with_ledger = with_ledger_checksum(
        results_with_url, sandbox.mirror.landing_ledger
    )
    checksum = compute_file_checksum(sandbox.landing, "rel_path")
    probed_results = select_with_probes(
        results_with_ledger, "rel_path", *results_with_ledger.columns, checksum=checksum
    )
    return probed_results.select(*results.columns, "checksum", "ledger_checksum")


def landing_integrity_audit(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Verify landed files against their recorded checksums and find missing or untracked files."""
    snapshot = Snapshot(spark, snapshot_dir)
    return audit_landing(
        get_latest_records(snapshot["landing_ledger"].drop("recorded_at"), "url"),
        digest_contents(snapshot["landing_files"]),
        snapshot["publish_ledger"],
    )


def storage_usage(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return file counts and bytes for every landing and store folder.

    Include the share taken up by backups and temporary files.
    """
    return storage.compute_folder_usage(content_checksum(spark, snapshot_dir))


def duplicate_files(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Find identical content stored under multiple paths in the landing folder or the store."""
    return storage.find_duplicate_files(content_checksum(spark, snapshot_dir))


def file_size_outliers(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Find published monthly files below half or above twice their dataset's median size."""
    return storage.find_size_outliers(
        digest_contents(Snapshot(spark, snapshot_dir)["store_objects"])
    )


def storage_growth_forecast(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Forecast each dataset's bytes for the next month and next twelve months from its trend."""
    return storage.forecast_growth(
        digest_contents(Snapshot(spark, snapshot_dir)["store_objects"])
    )

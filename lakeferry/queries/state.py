"""Maintenance, import and export of the ledgers, the missing URL list and the error log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col

from lakeferry.functions.partitions import (
    PARTITION_KEY,
    parse_partition_path,
    path_to_url,
)
from lakeferry.functions.storage import compute_file_checksum, read_file_text
from lakeferry.functions.times import timestamp_ntz_literal
from lakeferry.operators import ledgers
from lakeferry.operators.joins import add_membership_flags
from lakeferry.operators.state_documents import validate_documents
from lakeferry.plans.ingest import ingest_partitions, plan_run
from lakeferry.plans.loads import ErrorTable, UploadTable
from lakeferry.plans.maintenance import invalidate_vanished, refresh_missing_list
from lakeferry.plans.migration import ImportedLedgers, export_manifests, find_manifests
from lakeferry.plans.mirror import Mirror
from lakeferry.plans.recovery import rebuild_ledgers
from lakeferry.plans.sandbox import Sandbox
from lakeferry.queries.common import (
    CUTOFF,
    get_current_uploads,
    select_with_probes,
    requested,
)
from lakeferry.runtime import create_scratch_folder, union_all
from lakeferry.sources.snapshot import Snapshot


def checksum_lookup(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Look up each requested partition's checksum, distinguishing unrecorded from invalidated."""
    snapshot = Snapshot(spark, snapshot_dir)
    partitions = requested(snapshot).select(*PARTITION_KEY, "url")
    ledger = ledgers.get_latest_records(
        snapshot["landing_ledger"].drop("recorded_at"), "url"
    )
    return ledgers.with_recorded_checksum(partitions, ledger)


def landing_ledger_upsert(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Write the ledger as of ``CUTOFF``, upsert the remaining records and return the diff."""
    updates = Snapshot(spark, snapshot_dir)["landing_ledger"]
    is_before_cutoff = (col("recorded_at") < timestamp_ntz_literal(CUTOFF)).eqNullSafe(
        True
    )
    ledger = ledgers.landing_ledger(spark, create_scratch_folder(spark, "ledger"))
    ledgers.upsert_ledger(ledger, updates.where(is_before_cutoff))
    ledger_at_cutoff = ledger.read()
    ledgers.upsert_ledger(ledger, updates.where(~is_before_cutoff))
    return ledgers.diff_ledgers(ledger_at_cutoff, ledger.read(), "url")


def publish_ledger_upsert(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Upsert the recorded uploads in monthly batches and flag paths that still exist locally."""
    snapshot = Snapshot(spark, snapshot_dir)
    updates = snapshot["publish_ledger"].selectExpr(
        "*", "trunc(date(recorded_at), 'MM') AS month"
    )
    upload_table = UploadTable(spark, create_scratch_folder(spark, "uploads"))
    months = (
        updates.select("month").distinct().orderBy(asc_nulls_last("month")).collect()
    )
    for (month,) in months:
        upload_table.apply(updates.where(col("month").eqNullSafe(month)))
    return add_membership_flags(
        upload_table.current.read(), "rel_path", still_local=snapshot["landing_files"]
    )


def ledger_invalidate(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Invalidate the ledger checksums of requested files that no longer exist locally.

    Return each URL's checksum before and after invalidation.
    """
    sandbox = Sandbox(spark, snapshot_dir, "landing_ledger", "missing_urls")
    ledger = sandbox.mirror.landing_ledger
    checksums_before = ledger.read().selectExpr("url", "checksum AS checksum_before")
    missing_files = invalidate_vanished(
        sandbox.mirror, sandbox.partitions, sandbox.snapshot["landing_files"]
    )
    checksums_after = ledger.read().selectExpr("url", "checksum AS checksum_after")
    return add_membership_flags(checksums_before, "url", vanished=missing_files).join(
        checksums_after, "url"
    )


def ledger_rebuild(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Rebuild both ledgers from landed files and stored objects, then plan the next ingest."""
    sandbox = Sandbox(spark, snapshot_dir, "landing_files", "store_objects")
    mirror = sandbox.mirror
    path_col = col("rel_path")
    states = rebuild_ledgers(mirror, sandbox.store)
    partitions = states.withColumns(parse_partition_path(path_col)).withColumn(
        "url", path_to_url(path_col)
    )
    landing_checksums = mirror.landing_ledger.read().selectExpr(
        "url", "checksum AS landing_checksum"
    )
    publish_checksums = mirror.publish_ledger.read().selectExpr(
        "rel_path", "checksum AS publish_checksum"
    )
    plan = plan_run(mirror, partitions).selectExpr(
        "rel_path", "decision AS next_ingest"
    )
    return (
        partitions.join(landing_checksums, "url", "left")
        .join(publish_checksums, "rel_path", "left")
        .join(plan, "rel_path")
        .select(*states.columns, "landing_checksum", "publish_checksum", "next_ingest")
    )


def missing_ledger_merge(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Add logged 404s to the missing URL list and remove URLs that the origin now serves."""
    sandbox = Sandbox(spark, snapshot_dir, "missing_urls")
    return refresh_missing_list(
        sandbox.mirror, sandbox.origin, sandbox.snapshot["error_log"]
    )


def state_document_validate(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Report whether each raw state file loads, is treated as empty or must abort the run."""
    return validate_documents(Snapshot(spark, snapshot_dir)["state_documents"])


def ledger_import(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Migrate the raw state files into one table per ledger type and return their union."""
    imported_ledgers = ImportedLedgers(spark, create_scratch_folder(spark, "imported"))
    imported_ledgers.add(Snapshot(spark, snapshot_dir)["state_documents"])
    return union_all(table.read() for table in imported_ledgers.tables.values())


def manifest_export(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Export each folder's JSON manifest from the publish ledger and return its contents."""
    sandbox = Sandbox(spark, snapshot_dir)
    manifests = export_manifests(get_current_uploads(sandbox.snapshot), sandbox.store)
    body = read_file_text(sandbox.store, "manifest_key")
    return select_with_probes(manifests, "folder", "folder", "entries", body=body)


def manifest_handover(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Export manifests to a new landing folder and run an initial ingest that discovers them."""
    sandbox = Sandbox(spark, snapshot_dir)
    export_manifests(get_current_uploads(sandbox.snapshot), sandbox.landing)
    run = ingest_partitions(
        Mirror(spark, sandbox.landing), sandbox.origin, sandbox.partitions
    )
    manifest_entries = find_manifests(sandbox.landing, run.outcomes).selectExpr(
        "rel_path", "object_key AS manifest_key", "checksum AS manifest_checksum"
    )
    outcomes = run.outcomes.select("rel_path", "reason").join(
        manifest_entries, "rel_path", "left"
    )
    checksum = compute_file_checksum(sandbox.landing, "rel_path")
    return select_with_probes(
        outcomes, "rel_path", *outcomes.columns, checksum=checksum
    )


def error_log_load(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Load the raw error log into typed and quarantine tables.

    Return the union of both tables, with one row per loaded line.
    """
    error_table = ErrorTable(spark, create_scratch_folder(spark, "errors"))
    error_table.load(Snapshot(spark, snapshot_dir)["error_log"])
    rejected_records = error_table.quarantine.read().drop("line")
    return rejected_records.unionByName(
        error_table.records.read(), allowMissingColumns=True
    )

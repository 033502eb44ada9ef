"""File selection, dry runs and sandboxed runs of the publish stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakeferry.functions.globs import is_excluded, is_included
from lakeferry.functions.paths import content_type, object_key, object_key_to_path
from lakeferry.functions.storage import compute_file_checksum, file_exists
from lakeferry.operators.files import digest_contents
from lakeferry.operators.objects import list_objects
from lakeferry.operators.selection import match_configs, plan_publish, build_work_lists
from lakeferry.plans import publish as stage
from lakeferry.plans.drills import interrupt_publish
from lakeferry.plans.sandbox import PUBLISH_STATE, Sandbox
from lakeferry.queries.common import (
    get_current_uploads,
    select_with_probes,
    get_stage_counters,
    with_ledger_checksum,
)
from lakeferry.sources.snapshot import Snapshot


def glob_include(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the files matching each configuration's include globs, before exclusions."""
    snapshot = Snapshot(spark, snapshot_dir)
    return match_configs(
        snapshot["landing_files"],
        snapshot["publish_configs"],
        lambda config: is_included(col("rel_path"), config.include_globs),
    ).select("config_id", "rel_path")


def glob_exclude(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """For each configuration, return the files that match none of its exclude globs."""
    snapshot = Snapshot(spark, snapshot_dir)
    return match_configs(
        snapshot["landing_files"],
        snapshot["publish_configs"],
        lambda config: ~is_excluded(col("rel_path"), config.exclude_globs),
    ).select("config_id", "rel_path")


def file_select(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the ordered list of files selected by each configuration."""
    snapshot = Snapshot(spark, snapshot_dir)
    return build_work_lists(snapshot["landing_files"], snapshot["publish_configs"])


def object_address(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each landed file's object key under the default prefix and its content type."""
    return Snapshot(spark, snapshot_dir)["landing_files"].select(
        "rel_path",
        object_key().alias("object_key"),
        content_type(col("rel_path")).alias("content_type"),
    )


def publish_plan(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Dry-run each configuration and return planned uploads with reason, key and content type."""
    snapshot = Snapshot(spark, snapshot_dir)
    files = digest_contents(snapshot["landing_files"])
    return plan_publish(
        files, get_current_uploads(snapshot), snapshot["publish_configs"]
    )


def publish(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Publish with default settings and return the run's counters."""
    sandbox = Sandbox(spark, snapshot_dir, *PUBLISH_STATE)
    return get_stage_counters(stage.publish(sandbox.mirror, sandbox.store))


def publish_incremental(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Run an incremental publish with default settings.

    Return each file's status with its local, stored and ledger checksums.
    """
    sandbox = Sandbox(spark, snapshot_dir, *PUBLISH_STATE)
    run = stage.publish(sandbox.mirror, sandbox.store)
    return select_with_probes(
        with_ledger_checksum(run.outcomes, sandbox.mirror.publish_ledger),
        "rel_path",
        "rel_path",
        "object_key",
        checksum=compute_file_checksum(sandbox.landing, "rel_path"),
        status=col("status"),
        stored_checksum=compute_file_checksum(sandbox.store, "object_key"),
        ledger_checksum=col("ledger_checksum"),
    )


def publish_objects(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Publish landed files to an empty store and return each file's status and stored checksum."""
    sandbox = Sandbox(spark, snapshot_dir, "landing_files", "store_faults")
    return select_with_probes(
        stage.publish(sandbox.mirror, sandbox.store).outcomes,
        "rel_path",
        "rel_path",
        "object_key",
        "status",
        "size_bytes",
        stored_checksum=compute_file_checksum(sandbox.store, "object_key"),
    )


def publish_overwrite(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Re-upload all files except temporary files and backups, regardless of ledger state."""
    sandbox = Sandbox(spark, snapshot_dir, *PUBLISH_STATE)
    run = stage.publish(
        sandbox.mirror,
        sandbox.store,
        "data/",
        ["*"],
        ["*.tmp", "*.old", "*/tmp/*"],
        overwrite=True,
    )
    return select_with_probes(
        run.outcomes,
        "rel_path",
        "rel_path",
        "object_key",
        content_type=content_type(col("rel_path")),
        status=col("status"),
        stored_checksum=compute_file_checksum(sandbox.store, "object_key"),
    )


def publish_and_purge(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Publish with ``delete_after_upload`` and return each landed file's local and stored state."""
    sandbox = Sandbox(spark, snapshot_dir, *PUBLISH_STATE)
    run = stage.publish(sandbox.mirror, sandbox.store, delete_after_upload=True)
    return select_with_probes(
        sandbox.snapshot["landing_files"].join(run.outcomes, "rel_path", "left"),
        "rel_path",
        "rel_path",
        "coalesce(status, 'not_selected') AS status",
        still_local=file_exists(sandbox.landing, "rel_path"),
        stored_checksum=compute_file_checksum(sandbox.store, object_key()),
    )


def purge_published(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Publish with ``delete_after_upload`` and return local deletion results and bytes freed."""
    sandbox = Sandbox(spark, snapshot_dir, *PUBLISH_STATE)
    run = stage.publish(sandbox.mirror, sandbox.store, delete_after_upload=True)
    return run.removals.join(run.outcomes, "rel_path").selectExpr(
        "rel_path", "removal", "if(removal = 'removed', size_bytes, 0) AS freed_bytes"
    )


def publish_restart(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Interrupt and restart a ``delete_after_upload`` run, then return the store inventory."""
    sandbox = Sandbox(spark, snapshot_dir, *PUBLISH_STATE)
    interrupt_publish(sandbox.mirror, sandbox.store)
    stage.publish(sandbox.mirror, sandbox.store, delete_after_upload=True)
    objects = list_objects(spark, sandbox.store).select(
        "object_key",
        compute_file_checksum(sandbox.store, "object_key").alias("checksum"),
        file_exists(sandbox.landing, object_key_to_path()).alias("still_local"),
    )
    ledger = sandbox.mirror.publish_ledger.read()
    records = ledger.selectExpr("object_key", "checksum", "true AS recorded").distinct()
    return objects.join(records, ["object_key", "checksum"], "left").selectExpr(
        "object_key", "checksum", "recorded IS TRUE AS recorded", "still_local"
    )

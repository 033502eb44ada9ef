"""Queries that replay snapshot tables through streaming jobs, stopping after each input batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakeferry.functions.paths import backup_path, object_key
from lakeferry.functions.storage import compute_file_checksum
from lakeferry.plans.sandbox import INGEST_STATE, Sandbox
from lakeferry.queries.common import get_successful_responses, select_with_probes
from lakeferry.runtime import create_scratch_folder
from lakeferry.sources.origin import RecordedOrigin
from lakeferry.sources.snapshot import LATEST_YEAR, Snapshot
from lakeferry.streaming.alerts import OutageTracker, OverdueFileMonitor
from lakeferry.streaming.counters import ErrorWindowCounter, TransferTotals
from lakeferry.streaming.job import replay
from lakeferry.streaming.transfers import (
    ContinuousIngest,
    ContinuousPublish,
    StreamingLedger,
)


def stream_ingest(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Stream ingest requests against a static origin and return each partition's final state."""
    sandbox = Sandbox(spark, snapshot_dir, *INGEST_STATE)
    origin = RecordedOrigin(sandbox.snapshot["origin_responses"].where("from_run <= 1"))
    job = ContinuousIngest(sandbox.mirror, origin, sandbox.root / "stream", LATEST_YEAR)
    states = replay(job, sandbox.snapshot["ingest_requests"])
    return select_with_probes(
        states,
        "rel_path",
        *states.columns,
        checksum=compute_file_checksum(sandbox.landing, "rel_path"),
        backup_checksum=compute_file_checksum(
            sandbox.landing, backup_path(col("rel_path"))
        ),
    )


def stream_publish(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Publish all origin file versions to an empty store, allowing out-of-order arrival."""
    sandbox = Sandbox(spark, snapshot_dir, "store_faults")
    file_versions = get_successful_responses(
        sandbox.snapshot["origin_responses"]
    ).selectExpr("rel_path", "from_run AS version", "content")
    return select_with_probes(
        replay(
            ContinuousPublish(sandbox.mirror, sandbox.store, sandbox.root / "stream"),
            file_versions,
        ),
        "rel_path",
        "rel_path",
        "arrivals",
        "version AS latest_run",
        "status",
        stored_checksum=compute_file_checksum(sandbox.store, object_key()),
        ledger_checksum=col("recorded_checksum"),
    )


def stream_ledger_upsert(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Build the current landing ledger from a stream with duplicate and out-of-order updates."""
    job = StreamingLedger(spark, create_scratch_folder(spark, "stream"))
    return replay(job, Snapshot(spark, snapshot_dir)["landing_ledger"])


def stream_error_windows(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Count errors in the raw log by type over one-hour windows sliding every 15 minutes."""
    job = ErrorWindowCounter(spark, create_scratch_folder(spark, "stream"))
    return replay(
        job, Snapshot(spark, snapshot_dir)["error_log"].select("line"), "text"
    )


def stream_transfer_totals(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Deduplicate events and aggregate daily outcomes and bytes by stage and dataset."""
    job = TransferTotals(spark, create_scratch_folder(spark, "stream"))
    return replay(job, _events(spark, snapshot_dir, "data_type", "size_bytes"))


def stream_outage_sessions(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Sessionize each dataset's failures into incidents, splitting on gaps over 30 minutes."""
    job = OutageTracker(spark, create_scratch_folder(spark, "stream"))
    return replay(job, _events(spark, snapshot_dir, "data_type", "rel_path"))


def stream_publish_overdue(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return active alerts for downloads that were not published within a day."""
    job = OverdueFileMonitor(spark, create_scratch_folder(spark, "stream"))
    return replay(job, _events(spark, snapshot_dir, "rel_path"))


def _events(spark: SparkSession, snapshot_dir: str, *extra_columns: str) -> DataFrame:
    transfer_log = Snapshot(spark, snapshot_dir)["transfer_log"]
    return transfer_log.select(
        "event_id", "event_at", "stage", "status", *extra_columns
    )

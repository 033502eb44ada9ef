"""Sandboxed runs of the ingest stage over all requested partitions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit

from lakeferry.functions.failures import error_detail, error_type
from lakeferry.functions.partitions import PARTITION_KEY, url_to_path
from lakeferry.functions.paths import backup_path
from lakeferry.functions.storage import compute_file_checksum, get_file_size
from lakeferry.operators import landing
from lakeferry.operators.catalog import FULL, INCREMENTAL
from lakeferry.operators.error_records import get_valid_error_records
from lakeferry.operators.files import build_file_inventory, with_digest
from lakeferry.operators.planning import classify_content_change
from lakeferry.plans.drills import interrupt_ingest
from lakeferry.plans.ingest import IS_RETRYABLE, ingest_partitions, ingest_until_settled
from lakeferry.plans.sandbox import INGEST_STATE, Sandbox
from lakeferry.plans.watch import OriginWatch
from lakeferry.queries.common import (
    select_with_probes,
    get_recorded_urls,
    get_stage_counters,
    with_ledger_checksum,
)
from lakeferry.runtime import materialize, run_concurrently, union_all
from lakeferry.sources.snapshot import Snapshot


def ingest(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Run an incremental ingest and return its counters."""
    sandbox = Sandbox(spark, snapshot_dir, *INGEST_STATE)
    return get_stage_counters(
        ingest_partitions(sandbox.mirror, sandbox.origin, sandbox.partitions)
    )


def ingest_incremental(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Run an incremental ingest.

    Return each partition's outcome with its file, backup and ledger checksums.
    """
    return _run_and_inspect(Sandbox(spark, snapshot_dir, *INGEST_STATE), INCREMENTAL)


def ingest_full_refresh(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Run a full refresh, which re-downloads landed files to detect changes.

    Return each partition's outcome with its file, backup and ledger checksums.
    """
    return _run_and_inspect(Sandbox(spark, snapshot_dir, *INGEST_STATE), FULL)


def full_refresh(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each URL's landing ledger checksum before and after a full refresh, null if absent."""
    sandbox = Sandbox(spark, snapshot_dir, *INGEST_STATE)
    ledger = sandbox.mirror.landing_ledger
    checksums_before = ledger.read().selectExpr("url", "checksum AS checksum_before")
    ingest_partitions(sandbox.mirror, sandbox.origin, sandbox.partitions, FULL)
    return checksums_before.join(
        ledger.read().selectExpr("url", "checksum AS checksum_after"), "url", "full"
    )


def conditional_refresh(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Load a new mirror, run a full refresh with stored ETags and report bytes per partition.

    Partitions unchanged at the origin transfer no bytes but are still recorded in the new ledger.
    """
    sandbox = Sandbox(spark, snapshot_dir)
    initial_run = ingest_partitions(sandbox.mirror, sandbox.origin, sandbox.partitions)
    refresh_run = ingest_partitions(
        sandbox.mirror, sandbox.origin, initial_run.outcomes, FULL, conditional=True
    )
    return select_with_probes(
        with_ledger_checksum(refresh_run.outcomes, sandbox.mirror.landing_ledger),
        "url",
        "rel_path",
        "reason",
        "coalesce(size_bytes, 0) AS body_bytes",
        checksum=compute_file_checksum(sandbox.landing, "rel_path"),
        backup_checksum=compute_file_checksum(
            sandbox.landing, backup_path(col("rel_path"))
        ),
        ledger_checksum=col("ledger_checksum"),
    )


def ingest_rerun(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Run ingest twice and compare the outcomes per partition.

    The second run skips landed files and 404s, and retries other failures.
    """
    sandbox = Sandbox(spark, snapshot_dir, *INGEST_STATE)
    first_run, second_run = (
        ingest_partitions(sandbox.mirror, sandbox.origin, sandbox.partitions)
        for _ in range(2)
    )
    error_counts = (
        get_valid_error_records(sandbox.mirror.error_log.lines()).groupBy("url").count()
    )
    joined_outcomes = (
        first_run.outcomes.selectExpr(
            *PARTITION_KEY, "rel_path", "url", "reason AS first_reason"
        )
        .join(second_run.outcomes.selectExpr("url", "reason AS second_reason"), "url")
        .join(error_counts, "url", "left")
    )
    return select_with_probes(
        joined_outcomes,
        "url",
        *PARTITION_KEY,
        "first_reason",
        "second_reason",
        checksum=compute_file_checksum(sandbox.landing, "rel_path"),
        error_records=expr("coalesce(count, 0)"),
    )


def ingest_restart(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Interrupt and restart an ingest run, then return the landing folder inventory."""
    sandbox = Sandbox(spark, snapshot_dir, *INGEST_STATE)
    interrupt_ingest(sandbox.mirror, sandbox.origin, sandbox.partitions)
    ingest_partitions(sandbox.mirror, sandbox.origin, sandbox.partitions)
    return build_file_inventory(spark, sandbox.landing)


def ingest_retry_until_settled(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Run ingest up to five times and return attempts and final outcome per pending partition."""
    sandbox = Sandbox(spark, snapshot_dir, *INGEST_STATE)
    ingest_until_settled(sandbox.mirror, sandbox.origin, sandbox.partitions)
    attempts = sandbox.mirror.ingest_log.read().where(
        "status = 'failed' OR checksum IS NOT NULL"
    )
    final_outcomes = attempts.groupBy("rel_path").agg(
        expr("int(count(*)) AS attempts"),
        expr("max_by(reason, run_id) AS final_reason"),
        expr(f"NOT max_by({IS_RETRYABLE}, run_id) AS settled"),
    )
    checksum = compute_file_checksum(sandbox.landing, "rel_path")
    return select_with_probes(
        final_outcomes, "rel_path", *final_outcomes.columns, checksum=checksum
    )


def origin_watch(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Poll the origin three times and return the findings, saved ETags and staged bytes per poll."""
    sandbox = Sandbox(spark, snapshot_dir, "landing_ledger")
    watcher = OriginWatch(sandbox.mirror, sandbox.origin)
    partitions = materialize(sandbox.partitions)

    def poll() -> DataFrame:
        findings = watcher.poll(partitions)
        return findings.join(
            watcher.tags.read().selectExpr("url", "tag AS held_tag"), "url", "left"
        )

    staged_bytes = coalesce(get_file_size(watcher.bodies, "staged_path"), lit(0))
    columns = ("poll AS run_no", "rel_path", "finding", "held_tag")
    return select_with_probes(
        union_all(poll() for _ in range(3)),
        "rel_path",
        *columns,
        body_bytes=staged_bytes,
    )


def fetch_objects(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Download every recorded URL to a staging folder and return its status, size and checksum."""
    sandbox = Sandbox(spark, snapshot_dir)
    staging_dir = sandbox.root / "staging"
    fetch_results = landing.fetch_objects(
        get_recorded_urls(sandbox.snapshot), sandbox.origin, staging_dir
    ).selectExpr(
        "url",
        "http_status",
        "error_class",
        "error_type IS NULL AS fetched",
        "staged_path",
    )
    return with_digest(fetch_results, staging_dir, "staged_path").drop("staged_path")


def land_objects(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Download every partition the origin serves to the landing folder, without skip filters.

    Return each file's change type, checksum and backup checksum.
    """
    sandbox = Sandbox(spark, snapshot_dir, "landing_files")
    origin_urls = get_recorded_urls(sandbox.snapshot).withColumn(
        "rel_path", url_to_path(col("url"))
    )
    partitions = select_with_probes(
        origin_urls.where("rel_path IS NOT NULL"),
        "url",
        *origin_urls.columns,
        prior_checksum=compute_file_checksum(sandbox.landing, "rel_path"),
    )
    results = landing.land_partitions(
        materialize(partitions),
        sandbox.origin,
        sandbox.landing,
        sandbox.root / "staging",
        run_id=1,
    )
    landed_files = materialize(results).where("error_type IS NULL")
    return select_with_probes(
        landed_files,
        "rel_path",
        "rel_path",
        change=classify_content_change(col("checksum"), col("prior_checksum")),
        checksum=compute_file_checksum(sandbox.landing, "rel_path"),
        backup_checksum=compute_file_checksum(
            sandbox.landing, backup_path(col("rel_path"))
        ),
    )


def error_classify(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the error type and log detail of each failed origin response."""
    return (
        Snapshot(spark, snapshot_dir)["origin_responses"]
        .select(
            "url",
            "from_run",
            error_type().alias("error_type"),
            error_detail().alias("detail"),
        )
        .where("error_type IS NOT NULL")
    )


def error_log_append(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Probe every recorded URL in two concurrent runs and return the errors each run logged."""
    sandbox = Sandbox(spark, snapshot_dir, "error_log")
    error_log = sandbox.mirror.error_log
    urls = get_recorded_urls(sandbox.snapshot)
    origin = sandbox.origin

    def probe_and_log_errors(run_id: int) -> DataFrame:
        label = f"check-{run_id}"
        error_log.append(
            landing.probe_urls(urls, origin, run_id).where("error_type IS NOT NULL"),
            label,
        )
        records = get_valid_error_records(error_log.lines(label))
        return records.selectExpr(f"{run_id} AS run_no", "url", "error_type", "detail")

    return union_all(
        run_concurrently(
            spark, partial(probe_and_log_errors, 1), partial(probe_and_log_errors, 2)
        )
    )


def _run_and_inspect(sandbox: Sandbox, mode: str) -> DataFrame:
    run = ingest_partitions(sandbox.mirror, sandbox.origin, sandbox.partitions, mode)
    return select_with_probes(
        with_ledger_checksum(run.outcomes, sandbox.mirror.landing_ledger),
        "url",
        *PARTITION_KEY,
        "status",
        "reason",
        checksum=compute_file_checksum(sandbox.landing, "rel_path"),
        backup_checksum=compute_file_checksum(
            sandbox.landing, backup_path(col("rel_path"))
        ),
        ledger_checksum=col("ledger_checksum"),
    )

"""Read-only queries that expand ingest requests and plan ingest runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from lakeferry.functions.partitions import PARTITION_KEY
from lakeferry.functions.paths import object_key_to_path
from lakeferry.operators import planning
from lakeferry.operators.catalog import expand_requests, count_request_partitions
from lakeferry.operators.files import digest_contents, filter_partition_files
from lakeferry.queries.common import (
    get_current_uploads,
    get_successful_responses,
    known_missing,
    requested,
)
from lakeferry.reports import models
from lakeferry.reports.coverage import (
    summarize_coverage,
    find_coverage_gaps,
    classify_partitions,
)
from lakeferry.sources.origin import RecordedOrigin
from lakeferry.sources.snapshot import LATEST_YEAR, Snapshot


def catalog_generate(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Expand each request into an ordered list of partitions with filename, path and URL."""
    requests = Snapshot(spark, snapshot_dir)["ingest_requests"]
    return expand_requests(requests, LATEST_YEAR).drop("effective_mode")


def catalog_count(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each request's limited and unlimited partition counts, rejection status and mode."""
    requests = Snapshot(spark, snapshot_dir)["ingest_requests"]
    return count_request_partitions(requests, LATEST_YEAR).drop(
        "names", "first_year", "years"
    )


def catalog_limit(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the last path and omitted partition count for each request truncated by its limit.

    The limit is applied before the skip filters, so a rerun never reaches the omitted partitions.
    """
    requests = Snapshot(spark, snapshot_dir)["ingest_requests"].where("max_entries > 0")
    last_paths = (
        expand_requests(requests, LATEST_YEAR)
        .groupBy("request_id")
        .agg(expr("max_by(rel_path, position) AS last_path"))
    )
    return (
        count_request_partitions(requests, LATEST_YEAR)
        .selectExpr("request_id", "entries", "unlimited_entries - entries AS left_out")
        .where("left_out > 0")
        .join(last_paths, "request_id")
    )


def partition_locate(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the filename, path and URL of each distinct requested partition."""
    return requested(Snapshot(spark, snapshot_dir))


def skip_known_missing(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the requested partitions, excluding URLs known to return 404."""
    snapshot = Snapshot(spark, snapshot_dir)
    remaining = planning.skip_known_missing(
        requested(snapshot), known_missing(snapshot)
    )
    return remaining.select(*PARTITION_KEY, "url")


def skip_landed(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the requested partitions, excluding those both recorded and in the landing folder."""
    snapshot = Snapshot(spark, snapshot_dir)
    remaining = planning.skip_landed(
        requested(snapshot), snapshot["landing_ledger"], snapshot["landing_files"]
    )
    return remaining.select(*PARTITION_KEY, "url")


def skip_published(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the requested partitions that have not been published."""
    snapshot = Snapshot(spark, snapshot_dir)
    remaining = planning.skip_published(requested(snapshot), snapshot["publish_ledger"])
    return remaining.select(*PARTITION_KEY, "url")


def ingest_plan(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Dry-run each request and return the fetch decision or skip reason per partition."""
    snapshot = Snapshot(spark, snapshot_dir)
    return planning.plan_requests(
        expand_requests(snapshot["ingest_requests"], LATEST_YEAR),
        known_missing(snapshot),
        snapshot["landing_ledger"],
        snapshot["landing_files"],
        snapshot["publish_ledger"],
    ).select("request_id", *PARTITION_KEY, "decision")


def ingest_estimate(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Estimate each request's download size and duration from historical transfers."""
    snapshot = Snapshot(spark, snapshot_dir)
    published_files = filter_partition_files(
        digest_contents(snapshot["store_objects"]), object_key_to_path()
    )
    model = models.fit_transfer_times(
        models.get_transfers_with_size(snapshot["transfer_log"])
    )
    requests = snapshot["ingest_requests"].select("request_id")
    plan = ingest_plan(spark, snapshot_dir).unionByName(
        requests, allowMissingColumns=True
    )
    return models.estimate_requests(plan, published_files, model)


def change_detect(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Detect whether the origin's current content differs from the landed and published copies."""
    snapshot = Snapshot(spark, snapshot_dir)
    responses = get_successful_responses(
        RecordedOrigin(snapshot["origin_responses"]).answers(run_id=1)
    )
    return planning.detect_changes(
        digest_contents(responses),
        digest_contents(snapshot["landing_files"]),
        get_current_uploads(snapshot),
    )


def coverage_report(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Summarize mirror completeness and freshness by dataset and year, with subtotals."""
    return summarize_coverage(_states(Snapshot(spark, snapshot_dir)))


def coverage_gaps(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Find ranges of consecutive missing months for each dataset."""
    return find_coverage_gaps(_states(Snapshot(spark, snapshot_dir)))


def _states(snapshot: Snapshot) -> DataFrame:
    return classify_partitions(
        requested(snapshot),
        snapshot["publish_ledger"],
        snapshot["landing_files"],
        known_missing(snapshot),
    )

"""Reports, estimates and models built from a snapshot's ledger and log history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakeferry.functions.times import timestamp_ntz_literal
from lakeferry.operators.error_records import get_valid_error_records
from lakeferry.queries.common import CUTOFF
from lakeferry.reports import history, models, runs
from lakeferry.reports.activity import ActiveFileSketches, transfer_time_quantiles
from lakeferry.reports.errors import summarize_daily_errors, find_frequent_urls
from lakeferry.runtime import materialize, create_scratch_folder
from lakeferry.sources.snapshot import Snapshot


def ingest_summary(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the counters for each past ingest run."""
    return runs.summarize_ingest_runs(Snapshot(spark, snapshot_dir)["transfer_log"])


def publish_summary(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the counters and ordered list of uploaded files for each past publish run."""
    transfer_log = Snapshot(spark, snapshot_dir)["transfer_log"]
    return runs.with_file_lists(
        runs.summarize_publish_runs(transfer_log), runs.uploaded_files(transfer_log)
    )


def revision_history(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each URL's content version history with validity intervals."""
    return history.build_version_history(
        Snapshot(spark, snapshot_dir)["landing_ledger"]
    )


def manifest_changes(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return published files added or changed since ``CUTOFF``, for an incremental load."""
    return history.find_changes_since(
        Snapshot(spark, snapshot_dir)["publish_ledger"], CUTOFF
    )


def publish_lag(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Compute the lag between each download and the upload of the same content."""
    return history.compute_upload_lags(Snapshot(spark, snapshot_dir)["transfer_log"])


def failure_streaks(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Find each file's streaks of consecutive failures and how they ended."""
    return history.find_failure_streaks(Snapshot(spark, snapshot_dir)["transfer_log"])


def error_daily_report(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Summarize errors by day, dataset and type, distinguishing new from recurring errors."""
    return summarize_daily_errors(
        get_valid_error_records(Snapshot(spark, snapshot_dir)["error_log"])
    )


def approx_frequent_failures(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Find URLs that account for at least 0.2% of the records for an error type."""
    return find_frequent_urls(
        get_valid_error_records(Snapshot(spark, snapshot_dir)["error_log"])
    )


def approx_active_files(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return approximate daily and weekly distinct file counts for each stage."""
    sketches = ActiveFileSketches(spark, create_scratch_folder(spark, "active-files"))
    sketches.add(Snapshot(spark, snapshot_dir)["transfer_log"])
    return sketches.daily()


def approx_transfer_quantiles(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Estimate the daily median and tail quantiles of download and upload durations."""
    return transfer_time_quantiles(Snapshot(spark, snapshot_dir)["transfer_log"])


def repeat_failure_model(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Train on examples with labels known before ``CUTOFF`` and predict later repeat failures."""
    examples = materialize(
        models.build_failure_examples(Snapshot(spark, snapshot_dir)["transfer_log"])
    )
    train_examples = examples.where(col("next_at") < timestamp_ntz_literal(CUTOFF))
    test_examples = examples.where(col("event_at") >= timestamp_ntz_literal(CUTOFF))
    predictions = models.predict_repeat_failures(
        models.fit_repeat_failures(train_examples), test_examples
    )
    return predictions.select("event_id", "rel_path", "failed_again", "probability")


def transfer_time_model(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Train on transfers before ``CUTOFF`` and predict the durations of later transfers."""
    transfers = models.get_transfers_with_size(
        Snapshot(spark, snapshot_dir)["transfer_log"]
    )
    is_before_cutoff = col("event_at") < timestamp_ntz_literal(CUTOFF)
    model = models.fit_transfer_times(transfers.where(is_before_cutoff))
    return models.predict_transfer_times(
        model, transfers.where(~is_before_cutoff).drop("event_at")
    )

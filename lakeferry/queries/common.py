"""Shared query helpers for reading snapshots and inspecting sandbox state."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from lakeferry.functions.failures import error_type
from lakeferry.functions.partitions import url_to_path
from lakeferry.operators.catalog import get_requested_partitions
from lakeferry.operators.ledgers import get_latest_records
from lakeferry.plans.mirror import Run
from lakeferry.reports.runs import (
    TRANSFER_STATUS_BY_STAGE,
    sum_transferred_bytes,
    count_outcomes,
)
from lakeferry.runtime import repartition_work
from lakeferry.sources.snapshot import LATEST_YEAR, Snapshot
from lakeferry.sources.table import Table

# Timestamp that divides a snapshot's history for before/after comparisons and train/test splits.
CUTOFF = datetime(2025, 11, 1)


def requested(snapshot: Snapshot) -> DataFrame:
    return get_requested_partitions(snapshot["ingest_requests"], LATEST_YEAR)


def known_missing(snapshot: Snapshot) -> DataFrame:
    return snapshot["missing_urls"].toDF("url")


def get_current_uploads(snapshot: Snapshot) -> DataFrame:
    return get_latest_records(snapshot["publish_ledger"], "rel_path")


def get_recorded_urls(snapshot: Snapshot) -> DataFrame:
    """Return the distinct URLs that have a recorded origin response."""
    return snapshot["origin_responses"].select("url").distinct()


def get_successful_responses(responses: DataFrame) -> DataFrame:
    """Return successful partition URL responses with ``rel_path`` and non-null ``content``."""
    return (
        responses.where(error_type().isNull())
        .withColumn("rel_path", url_to_path(col("url")))
        .where("rel_path IS NOT NULL")
        .withColumn("content", expr("coalesce(content, binary(''))"))
    )


def select_with_probes(
    df: DataFrame, repartition_key: str, *columns: str, **probes: Column
) -> DataFrame:
    """Select ``columns`` and named storage ``probes``, repartitioning to distribute the calls."""
    probe_columns = (probe.alias(name) for name, probe in probes.items())
    return repartition_work(df, repartition_key).select(
        *map(expr, columns), *probe_columns
    )


def with_ledger_checksum(df: DataFrame, ledger: Table) -> DataFrame:
    ledger_checksums = ledger.read().selectExpr(
        *ledger.key, "checksum AS ledger_checksum"
    )
    return df.join(ledger_checksums, ledger.key, "left")


def get_stage_counters(run: Run) -> DataFrame:
    """Return one row with the run number, stage and counters, using one schema for both stages."""
    status = TRANSFER_STATUS_BY_STAGE[run.stage]
    return run.outcomes.agg(
        *count_outcomes(run.stage), sum_transferred_bytes(run.stage)
    ).selectExpr(
        f"{run.run_id} AS run_no",
        f"'{run.stage}' AS stage",
        f"{status} AS transferred",
        "skipped",
        "failed",
        "total",
        f"bytes_{status} AS bytes_transferred",
    )

"""Metrics for ingest and publish runs, aggregated from per-item outcomes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from lakeferry.functions.paths import path_order

TRANSFER_STATUS_BY_STAGE = {"ingest": "downloaded", "publish": "uploaded"}
IS_TRANSFER = "status IN ('downloaded', 'uploaded')"


def count_outcomes(stage: str) -> list[Column]:
    """Return aggregate columns counting a stage's transferred, skipped, failed and total items."""
    statuses = (TRANSFER_STATUS_BY_STAGE[stage], "skipped", "failed")
    return [
        *(expr(f"count_if(status = '{status}') AS {status}") for status in statuses),
        expr(f"count_if(status IN {statuses}) AS total"),
    ]


def sum_transferred_bytes(stage: str) -> Column:
    total = (
        f"sum(size_bytes) FILTER (WHERE status = '{TRANSFER_STATUS_BY_STAGE[stage]}')"
    )
    return expr(f"coalesce({total}, 0) AS bytes_{TRANSFER_STATUS_BY_STAGE[stage]}")


def summarize_ingest_runs(transfer_log: DataFrame) -> DataFrame:
    """Return outcome counts, bytes downloaded and first and last event times per ingest run."""
    events = (
        transfer_log.where("stage = 'ingest'")
        .select("event_id", "run_id", "status", "size_bytes", "event_at")
        .distinct()
    )
    return events.groupBy("run_id").agg(
        *count_outcomes("ingest"),
        sum_transferred_bytes("ingest"),
        expr("min(event_at) AS first_event_at"),
        expr("max(event_at) AS last_event_at"),
    )


def summarize_publish_runs(transfer_log: DataFrame) -> DataFrame:
    """Return outcome counts per publish run."""
    events = transfer_log.where("stage = 'publish'").select(
        "event_id", "run_id", "status"
    )
    return events.distinct().groupBy("run_id").agg(*count_outcomes("publish"))


def uploaded_files(transfer_log: DataFrame) -> DataFrame:
    """Return one row per publish run and uploaded path."""
    uploads = transfer_log.where("stage = 'publish' AND status = 'uploaded'")
    return uploads.select("run_id", "rel_path").distinct()


def with_file_lists(summaries: DataFrame, uploads: DataFrame) -> DataFrame:
    """Add each run's ``uploaded_files`` as a newline-delimited string sorted by path.

    A run's list must fit in a single value; for larger runs, call ``uploaded_files()`` directly.
    Paths are first sorted and concatenated per top-level folder, which spreads a large run across
    many tasks and leaves only the partial results for the final aggregation.
    """

    def concat_sorted(value_col: str, sort_col: str) -> Column:
        sorted_values = (
            f"sort_array(collect_list(struct({sort_col}, {value_col}))).{value_col}"
        )
        return expr(f"array_join({sorted_values}, chr(10)) AS uploaded_files")

    file_lists = (
        uploads.withColumn("position", path_order(col("rel_path")))
        .groupBy("run_id", expr("substring_index(rel_path, '/', 1) AS folder"))
        .agg(concat_sorted("rel_path", "position"))
        .groupBy("run_id")
        .agg(concat_sorted("uploaded_files", "folder"))
    )
    return summaries.join(file_lists, "run_id", "left").fillna("", ["uploaded_files"])

"""Per-file history reports built from ledger writes and the transfer log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, max_by, struct, when

from lakeferry.functions.times import timestamp_ntz_literal, seconds_between
from lakeferry.operators.ordering import OrderedGroups


def build_version_history(writes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per URL by grouping consecutive writes with the same checksum.

    Invalidations are ignored, so a file that is removed and restored unchanged keeps its version.
    """
    is_new_version = "checksum IS DISTINCT FROM previous"
    versioned = (
        OrderedGroups.of(writes.where("checksum <> ''"), ["url"], ["seq"])
        .with_previous("previous", "checksum")
        .with_running_count("version_no", is_new_version)
        .with_next("successor", f"if({is_new_version}, struct(recorded_at), NULL)")
    )
    return versioned.rows.groupBy("url", "version_no", "checksum").agg(
        expr("min(seq) AS first_seq"),
        expr("count(*) AS writes"),
        expr("min_by(recorded_at, seq) AS valid_from"),
        expr("max(successor.recorded_at) AS valid_to"),
        expr("every(successor IS NULL) AS is_latest"),
    )


def find_changes_since(writes: DataFrame, last_read: datetime) -> DataFrame:
    """Return the paths whose publish ledger entry is new or differs from that at ``last_read``."""
    entry = struct("object_key", "checksum")
    prior_seq = when(col("recorded_at") < timestamp_ntz_literal(last_read), col("seq"))
    return (
        writes.groupBy("rel_path")
        .agg(max_by(entry, prior_seq).alias("old"), max_by(entry, "seq").alias("new"))
        .selectExpr(
            "rel_path",
            """CASE WHEN old IS NULL THEN 'added'
                    WHEN NOT lower(old.checksum) <=> lower(new.checksum) THEN 'content_changed'
                    WHEN NOT old.object_key <=> new.object_key THEN 'key_changed' END AS change""",
            "new.object_key",
            "old.checksum AS old_checksum",
            "new.checksum AS new_checksum",
        )
        .where("change IS NOT NULL")
    )


def compute_upload_lags(transfer_log: DataFrame) -> DataFrame:
    """Compute the lag from each download to the first upload of the same content at or after it.

    Downloads and uploads are ordered together per path and checksum to avoid a many-to-many join.
    """
    events = transfer_log.where("status IN ('downloaded', 'uploaded')").selectExpr(
        "event_id",
        "struct(rel_path, checksum) AS file",
        "event_at",
        "status = 'uploaded' AS is_upload",
    )
    upload_event = (
        "if(is_upload AND file.checksum IS NOT NULL, struct(event_id, event_at), NULL)"
    )
    ordered_events = OrderedGroups.of(
        events, ["file"], ["event_at", "is_upload", "event_id"]
    )
    return (
        ordered_events.with_next("upload", upload_event)
        .rows.where("NOT is_upload")
        .select(
            "event_id",
            "file.rel_path",
            expr("event_at AS downloaded_at"),
            expr("upload.event_id AS upload_event_id"),
            seconds_between(col("event_at"), col("upload.event_at")).alias(
                "lag_seconds"
            ),
        )
    )


def find_failure_streaks(transfer_log: DataFrame) -> DataFrame:
    """Return each streak of consecutive failures per file and stage, and the event that ended it.

    Failures are grouped into streaks by their next non-failure event.
    """
    events = transfer_log.select(
        "stage", "rel_path", "event_at", "event_id", "status", "reason"
    )
    end_event = "if(status <> 'failed', struct(event_id, event_at, status), NULL)"
    return (
        OrderedGroups.of(events, ["rel_path", "stage"], ["event_at", "event_id"])
        .with_next("ending", end_event)
        .rows.where("status = 'failed'")
        .groupBy("stage", "rel_path", "ending")
        .agg(
            expr("count(*) AS failures"),
            expr("min(struct(event_at, event_id)) AS earliest"),
            expr("max(struct(event_at, event_id, reason)) AS latest"),
        )
        .selectExpr(
            "earliest.event_id AS first_event_id",
            "stage",
            "rel_path",
            "failures",
            "earliest.event_at AS started_at",
            "latest.event_at AS last_failed_at",
            "latest.reason AS last_reason",
            "ending.event_at AS ended_at",
            "ending.status AS ended_by",
        )
    )

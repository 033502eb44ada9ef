"""Reconciliation of ledgers against stored file contents, which the jobs never check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from lakeferry.functions.partitions import (
    DEFAULT_BASE_URL,
    is_partition_path,
    url_to_path,
)
from lakeferry.functions.paths import DEFAULT_PREFIX
from lakeferry.operators.joins import add_membership_flags
from lakeferry.operators.ledgers import resolve_object_key, get_latest_records


def audit_store(
    ledger: DataFrame, objects: DataFrame, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Return a ``verdict`` for each object key in the current publish ledger or the store."""
    recorded = get_latest_records(
        ledger.select(
            resolve_object_key(prefix).alias("object_key"),
            "seq",
            "rel_path",
            expr("checksum AS recorded_checksum"),
        ),
        "object_key",
    )
    stored = objects.selectExpr("object_key", "checksum AS stored_checksum")
    return recorded.join(stored, "object_key", "full").selectExpr(
        "object_key",
        "rel_path",
        "recorded_checksum",
        "stored_checksum",
        """CASE WHEN rel_path IS NULL THEN 'unrecorded'
                WHEN stored_checksum IS NULL THEN 'lost'
                WHEN recorded_checksum IS NULL THEN 'unverifiable'
                WHEN lower(recorded_checksum) = stored_checksum THEN 'ok'
                ELSE 'checksum_mismatch' END AS verdict""",
    )


def audit_landing(
    ledger: DataFrame,
    files: DataFrame,
    manifest: DataFrame,
    base_url: str = DEFAULT_BASE_URL,
) -> DataFrame:
    """Return a ``verdict`` for each partition in the current landing ledger or landing folder."""
    recorded = ledger.select(
        url_to_path(col("url"), base_url).alias("rel_path"),
        expr("checksum AS recorded_checksum"),
    ).where("rel_path IS NOT NULL")
    landed = files.where(is_partition_path(col("rel_path"))).selectExpr(
        "rel_path", "checksum AS actual_checksum"
    )
    joined = recorded.join(landed, "rel_path", "full")
    return add_membership_flags(joined, "rel_path", published=manifest).selectExpr(
        *joined.columns,
        """CASE WHEN actual_checksum IS NULL THEN if(published, 'purged', 'vanished')
                WHEN recorded_checksum IS NULL THEN 'untracked'
                WHEN recorded_checksum = '' THEN 'invalidated'
                WHEN lower(recorded_checksum) = actual_checksum THEN 'ok'
                ELSE 'checksum_mismatch' END AS verdict""",
    )

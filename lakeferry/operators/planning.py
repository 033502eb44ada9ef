"""Determine which partitions to fetch and why the others are skipped.

Partitions have ``url`` and ``rel_path`` columns. The missing list and the landing ledger join on
``url``; the landed files and the manifest join on ``rel_path``. Only key existence is checked,
and duplicate keys are allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from lakeferry.operators.catalog import FULL
from lakeferry.operators.joins import add_membership_flags


def skip_known_missing(partitions: DataFrame, missing: DataFrame) -> DataFrame:
    """Filter out partitions whose URL is on the missing list."""
    return (
        add_membership_flags(partitions, "url", listed=missing)
        .where("NOT listed")
        .drop("listed")
    )


def skip_landed(
    partitions: DataFrame, landing_ledger: DataFrame, files: DataFrame
) -> DataFrame:
    """Filter out partitions that are both recorded in the ledger and present as a file."""
    flagged_by_url = add_membership_flags(partitions, "url", recorded=landing_ledger)
    flagged = add_membership_flags(flagged_by_url, "rel_path", present=files)
    return flagged.where("NOT (recorded AND present)").drop("recorded", "present")


def skip_published(partitions: DataFrame, manifest: DataFrame) -> DataFrame:
    """Filter out partitions whose path is in the manifest."""
    flagged = add_membership_flags(partitions, "rel_path", published=manifest)
    return flagged.where("NOT published").drop("published")


def ingest_decision() -> Column:
    """Return the first skip reason matching a partition's four flags, or ``fetch`` if none does."""
    return expr("""CASE WHEN known_missing THEN 'known_missing'
                WHEN recorded AND present THEN 'already_landed'
                WHEN published THEN 'already_published'
                ELSE 'fetch' END""")


def plan_requests(
    catalog: DataFrame,
    missing: DataFrame,
    landing_ledger: DataFrame,
    files: DataFrame,
    manifest: DataFrame,
) -> DataFrame:
    """Add a ``decision`` to expanded requests. Requests in full mode ignore the landing ledger."""
    flagged_by_url = add_membership_flags(
        catalog, "url", known_missing=missing, recorded=landing_ledger
    )
    return (
        add_membership_flags(
            flagged_by_url, "rel_path", present=files, published=manifest
        )
        .withColumn("recorded", expr(f"recorded AND effective_mode <> '{FULL}'"))
        .select(*catalog.columns, ingest_decision().alias("decision"))
    )


def classify_content_change(fetched: Column, landed: Column) -> Column:
    """Classify a download as new, unchanged or replaced by comparing checksums.

    ``landed`` is the existing file's checksum, or null if there is no file.
    """
    return (
        when(landed.isNull(), "new")
        .when(fetched == landed, "unchanged")
        .otherwise("replaced")
    )


def detect_changes(
    origin_files: DataFrame, landed: DataFrame, published: DataFrame
) -> DataFrame:
    """Compare the origin's files with the landed files and the current publish ledger.

    Each input has one ``checksum`` per ``rel_path``.
    """
    return (
        origin_files.selectExpr("rel_path", "checksum AS origin_checksum")
        .join(
            landed.selectExpr("rel_path", "checksum AS landed_checksum"),
            "rel_path",
            "left",
        )
        .join(
            published.selectExpr("rel_path", "checksum", "true AS published"),
            "rel_path",
            "left",
        )
        .select(
            "rel_path",
            "origin_checksum",
            "landed_checksum",
            classify_content_change(
                col("origin_checksum"), col("landed_checksum")
            ).alias("change"),
            expr("""CASE WHEN published IS NULL THEN 'unpublished'
                        WHEN checksum = origin_checksum THEN 'up_to_date'
                        ELSE 'outdated' END AS published_state"""),
        )
    )

"""Ledger tables that keep the latest record (highest ``seq``) for each URL or path."""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit

from lakeferry.functions.paths import DEFAULT_PREFIX, object_key
from lakeferry.operators.joins import add_membership_flags
from lakeferry.sources.folder import Location
from lakeferry.sources.lease import Lease
from lakeferry.sources.table import Table

PUBLISH_FIELDS = "rel_path string, seq bigint, object_key string, checksum string"


def landing_ledger(
    spark: SparkSession, location: Location, lease: Lease | None = None
) -> Table:
    """Return the table of each URL's last fetched checksum, which is empty if the file is gone."""
    return Table(
        spark, location, "url string, seq bigint, checksum string", ["url"], lease
    )


def publish_ledger(
    spark: SparkSession, location: Location, lease: Lease | None = None
) -> Table:
    """Return the table of each path's last uploaded object key and checksum.

    Rows are retained after their local files are deleted.
    """
    return Table(spark, location, PUBLISH_FIELDS, ["rel_path"], lease)


def missing_list(
    spark: SparkSession, location: Location, lease: Lease | None = None
) -> Table:
    """Return the table of URLs that returned 404 and are no longer retried."""
    return Table(spark, location, "url string", ["url"], lease)


def get_latest_records(df: DataFrame, *keys: str) -> DataFrame:
    """Return the record with the highest ``seq`` for each key.

    Partial aggregation reduces hot keys before the shuffle.
    """
    value_columns = ", ".join(name for name in df.columns if name not in keys)
    latest = expr(f"max_by(struct({value_columns}), seq) AS newest")
    return df.groupBy(*keys).agg(latest).select(*keys, "newest.*")


def upsert_ledger(ledger: Table, updates: DataFrame) -> None:
    """Upsert the latest update per key by ``seq``, ignoring duplicate and stale updates.

    Only the stored rows affected by the updates are shuffled, and only newer records are written.
    """
    stored = ledger.read(near=updates).selectExpr(*ledger.key, "seq AS stored_seq")
    latest = get_latest_records(updates.select(*ledger.columns), *ledger.key)
    joined = latest.join(stored, ledger.key, "left")
    ledger.upsert(joined.where("stored_seq IS NULL OR stored_seq < seq"))


def with_write_seq(entries: DataFrame) -> DataFrame:
    """Set ``seq`` on a job's own entries to the current time in microseconds."""
    return entries.withColumn("seq", lit(time.time_ns() // 1_000))


def record(ledger: Table, entries: DataFrame) -> None:
    """Upsert a job's own entries, one per key, overwriting any existing rows for those keys."""
    ledger.upsert(with_write_seq(entries))


def diff_ledgers(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``after`` with a ``change`` column: inserted, updated or kept."""
    change = """CASE WHEN seq_before IS NULL THEN 'inserted'
                     WHEN seq_before < seq THEN 'updated'
                     ELSE 'kept' END AS change"""
    previous = before.selectExpr(key, "seq AS seq_before")
    return after.join(previous, key, "left").selectExpr(*after.columns, change)


def with_recorded_checksum(urls: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add each URL's ``checksum`` from the current landing ledger, and its ``ledger_state``."""
    return urls.join(ledger, "url", "left").selectExpr(
        *urls.columns,
        "checksum",
        """CASE WHEN checksum IS NULL THEN 'never_recorded'
                WHEN checksum = '' THEN 'invalidated'
                ELSE 'recorded' END AS ledger_state""",
    )


def find_vanished_urls(
    partitions: DataFrame, ledger: DataFrame, missing: DataFrame, files: DataFrame
) -> DataFrame:
    """Return the recorded URLs in ``partitions`` that have no file and are not known missing."""
    flagged = add_membership_flags(
        partitions, "url", recorded=ledger, known_missing=missing
    )
    expected = flagged.where("recorded AND NOT known_missing")
    return (
        add_membership_flags(expected, "rel_path", present=files)
        .where("NOT present")
        .select("url")
    )


def resolve_object_key(prefix: str = DEFAULT_PREFIX) -> Column:
    """Return a publish ledger row's ``object_key``, deriving it from the path if it is null."""
    return coalesce("object_key", object_key(prefix))

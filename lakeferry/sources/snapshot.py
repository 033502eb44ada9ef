"""Snapshots of a mirror's files, ledgers and logs, stored as a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Default end year for snapshot requests, pinned to keep results reproducible.
LATEST_YEAR = 2025

SCHEMAS = {
    "ingest_requests": (
        "request_id bigint, data_types array<string>, from_year int, to_year int,"
        " max_entries int, run_mode string"
    ),
    "origin_responses": (
        "url string, from_run int, http_status int, error_class string, content binary"
    ),
    "landing_files": "rel_path string, content binary",
    "store_objects": "object_key string, content binary, content_type string",
    "store_faults": "object_key string, refused string",
    "landing_ledger": "seq bigint, url string, checksum string, recorded_at timestamp_ntz",
    "publish_ledger": (
        "seq bigint, rel_path string, object_key string, checksum string,"
        " recorded_at timestamp_ntz"
    ),
    "missing_urls": "line string",
    "error_log": "line_id bigint, line string",
    "state_documents": "state_id bigint, data_dir string, file_name string, body string",
    "transfer_log": (
        "event_id bigint, run_id bigint, stage string, data_type string, rel_path string,"
        " status string, reason string, detail string, checksum string, size_bytes bigint,"
        " duration_ms bigint, event_at timestamp_ntz"
    ),
    "publish_configs": (
        "config_id bigint, key_prefix string, include_globs array<string>,"
        " exclude_globs array<string>, overwrite_all boolean, list_prefix string"
    ),
}


class Snapshot:
    """Reads a directory containing one ``<name>.parquet`` per table in ``SCHEMAS``."""

    def __init__(self, spark: SparkSession, snapshot_dir: str):
        self.spark = spark
        self.snapshot_dir = snapshot_dir

    def __getitem__(self, table_name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table_name]).parquet(
            f"{self.snapshot_dir}/{table_name}.parquet"
        )

"""Streaming aggregations over the error log and the transfer log.

Log events can arrive arbitrarily late, so no watermark could safely evict Spark's streaming state.
These jobs store their history in tables instead, where it uses no executor memory.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, unix_date, window

from lakeferry.operators.error_records import parse_error_lines
from lakeferry.reports.runs import IS_TRANSFER
from lakeferry.runtime import materialize, run_concurrently
from lakeferry.sources.folder import Location, literal_path
from lakeferry.sources.table import Table
from lakeferry.streaming.job import StreamJob


class ErrorWindowCounter(StreamJob):
    """Counts error records by type and sliding window from a stream of raw log ``line`` values.

    Invalid lines are written to ``quarantine``.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: Location,
        length: str = "1 hour",
        slide: str = "15 minutes",
    ):
        super().__init__(spark, location)
        self.length = length
        self.slide = slide
        self.windows = Table(
            spark,
            self.folder / "windows",
            "window_start timestamp_ntz, error_type string, records bigint,"
            " last_error_at timestamp_ntz",
            ["window_start", "error_type"],
        )
        self.quarantine = Table(
            spark, self.folder / "quarantine", "line string, problem string"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return parse_error_lines(stream).selectExpr(
            "if(problem IS NOT NULL, line, NULL) AS line",
            "problem",
            "logged_at",
            "error_type",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = materialize(batch_df)
        increments_df = parsed_df.where("problem IS NULL").select(
            window("logged_at", self.length, self.slide)["start"].alias("window_start"),
            "error_type",
            expr("1L AS records"),
            expr("logged_at AS last_error_at"),
        )
        updates_df = _apply_increments(
            self.result(), increments_df, self.windows.key, last_error_at="max"
        )
        run_concurrently(
            self.spark,
            lambda: self.windows.upsert(updates_df, batch_id),
            lambda: self.quarantine.append(
                parsed_df.where("problem IS NOT NULL"), batch_id
            ),
        )

    def result(self) -> DataFrame:
        return self.windows.read()


class TransferTotals(StreamJob):
    """Deduplicates transfer events and totals outcomes and bytes per day, stage and dataset.

    Duplicates share an event date, so processed event IDs (``counted``) are partitioned by date
    and each batch is deduplicated against only the partitions for its own dates.
    """

    def __init__(self, spark: SparkSession, location: Location):
        super().__init__(spark, location)
        schema = (
            "event_date date, stage string, data_type string, transferred bigint, skipped bigint,"
            " failed bigint, bytes_transferred bigint"
        )
        key_cols = ["event_date", "stage", "data_type"]
        self.totals = Table(spark, self.folder / "totals", schema, key_cols)
        self._counted = self.folder / "counted"

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.selectExpr(
            "event_id",
            "date(event_at) AS event_date",
            "stage",
            "coalesce(data_type, '') AS data_type",
            f"bigint({IS_TRANSFER}) AS transferred",
            "bigint(status = 'skipped') AS skipped",
            "bigint(status = 'failed') AS failed",
            f"if({IS_TRANSFER}, coalesce(size_bytes, 0), 0) AS bytes_transferred",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.totals.has_batch(batch_id):
            return
        day_col = unix_date("event_date").alias("day")
        days = [row.day for row in batch_df.select(day_col).distinct().collect()]
        # Force a sort-merge join: sorted IDs compress so well that Spark might broadcast them.
        seen_ids_df = self.counted(days).where(col("batch") < batch_id).hint("merge")
        # Spark would push an anti-join below the deduplication and shuffle every duplicate.
        events_df = batch_df.dropDuplicates(["event_id"]).join(
            seen_ids_df, "event_id", "left"
        )
        new_events_df = materialize(events_df.where("batch IS NULL"))
        new_ids_df = new_events_df.select(
            "event_id", lit(batch_id).cast("long").alias("batch"), day_col
        )
        existing_df = self.totals.read().where(day_col.isin(days))
        # A retry appends its IDs again, which is harmless. The totals commit completes the batch.
        staged_totals, _ = run_concurrently(
            self.spark,
            lambda: self.totals.stage(
                _apply_increments(existing_df, new_events_df, self.totals.key)
            ),
            lambda: new_ids_df.hint("rebalance", "day").write.parquet(
                self._counted.uri, "append", "day"
            ),
        )
        self.totals.commit(staged_totals, batch_id)

    def counted(self, days: Iterable[int]) -> DataFrame:
        """Return ``event_id`` and ``batch`` of processed events for the given Unix epoch days."""
        folders = (self._counted / f"day={day}" for day in days)
        paths = [
            literal_path(folder.uri) for folder in folders if any(folder.entries())
        ]
        return self.spark.read.schema("event_id bigint, batch bigint").parquet(*paths)

    def result(self) -> DataFrame:
        return self.totals.read()


def _apply_increments(
    existing_df: DataFrame,
    increments_df: DataFrame,
    key_cols: list[str],
    **agg_overrides: str,
) -> DataFrame:
    """Merge increments into the existing aggregates and return only new or updated rows.

    Non-key columns are summed unless ``agg_overrides`` specifies another aggregate function.
    """
    agg_exprs = [
        expr(f"{agg_overrides.get(name, 'sum')}({name}) AS {name}")
        for name in existing_df.columns
        if name not in key_cols
    ]
    return (
        increments_df.selectExpr(*existing_df.columns, "true AS changed")
        .unionByName(existing_df, allowMissingColumns=True)
        .groupBy(*key_cols)
        .agg(expr("any(changed) AS changed"), *agg_exprs)
        .where("changed")
    )

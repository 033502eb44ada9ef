"""Alerts computed from a stream of transfer events and updated when late events arrive.

Spark's session windows and stream-stream joins need a watermark, which would drop late events.
These jobs store their state in tables instead, and reprocess only the time range a batch affects.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, when

from lakeferry.functions.times import timestamp_ntz_literal, period_number
from lakeferry.operators.joins import lookup_join
from lakeferry.runtime import materialize, run_concurrently
from lakeferry.sources.folder import Location
from lakeferry.sources.table import Table
from lakeferry.streaming.job import StreamJob

INCIDENT_GAP = timedelta(minutes=30)

_INCIDENT_GROUP_KEY = ["stage", "data_type"]
_DOWNLOAD_FIELDS = "event_id bigint, rel_path string, downloaded_at timestamp_ntz, due_at timestamp_ntz"


def find_incidents(failures_df: DataFrame, gap: timedelta = INCIDENT_GAP) -> DataFrame:
    """Sessionize failures into incidents per stage and dataset, splitting on gaps over ``gap``.

    Events are bucketed into periods of length ``gap``, within which no split can occur. The window
    runs over these periods rather than individual events, so its size is bounded by the time range
    even for a skewed dataset.
    """
    failures_df = failures_df.withColumn("period", period_number(col("event_at"), gap))
    period_window = Window.partitionBy(*_INCIDENT_GROUP_KEY).orderBy("period")
    is_same_incident = col("first_at") <= lag("last_at").over(period_window) + gap
    incident_start = when(is_same_incident, None).otherwise(col("first_at"))
    periods_df = (
        failures_df.groupBy(*_INCIDENT_GROUP_KEY, "period")
        .agg(expr("min(event_at) AS first_at"), expr("max(event_at) AS last_at"))
        .select(
            *_INCIDENT_GROUP_KEY,
            "period",
            F.max(incident_start).over(period_window).alias("started_at"),
        )
    )
    return (
        lookup_join(failures_df.distinct(), periods_df, *_INCIDENT_GROUP_KEY, "period")
        .groupBy(*_INCIDENT_GROUP_KEY, "started_at")
        .agg(
            expr("max(event_at) AS ended_at"),
            expr("count(*) AS failures"),
            expr("count(DISTINCT rel_path) AS files"),
        )
    )


class OutageTracker(StreamJob):
    """Tracks incidents per stage and dataset. A late failure event can merge two incidents."""

    def __init__(
        self, spark: SparkSession, location: Location, gap: timedelta = INCIDENT_GAP
    ):
        super().__init__(spark, location)
        self.gap = gap
        self.failures = Table(
            spark,
            self.folder / "failures",
            "event_id bigint, stage string, data_type string, rel_path string,"
            " event_at timestamp_ntz",
        )
        self.incidents = Table(
            spark,
            self.folder / "incidents",
            "stage string, data_type string, started_at timestamp_ntz, ended_at timestamp_ntz,"
            " failures bigint, files bigint",
            [*_INCIDENT_GROUP_KEY, "started_at"],
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        failures_df = stream.where("status = 'failed'").fillna("", ["data_type"])
        return failures_df.select(*self.failures.columns)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.incidents.has_batch(batch_id):
            return
        existing_df = self.incidents.read()
        cutoffs_df, _ = run_concurrently(
            self.spark,
            lambda: materialize(self._reach(batch_df, existing_df)),
            lambda: self.failures.append(batch_df, batch_id),
        )
        min_cutoff = cutoffs_df.selectExpr("min(since)").first()[0]
        if min_cutoff is None:
            return

        def filter_affected(df: DataFrame, time_col: str) -> DataFrame:
            recent_df = df.where(col(time_col) >= timestamp_ntz_literal(min_cutoff))
            return (
                lookup_join(recent_df, cutoffs_df, *_INCIDENT_GROUP_KEY)
                .where(f"{time_col} >= since")
                .drop("since")
            )

        recomputed_df = find_incidents(
            filter_affected(self.failures.read(), "event_at"), self.gap
        )
        self.incidents.replace(
            filter_affected(existing_df, "started_at"), recomputed_df, batch_id
        )

    def result(self) -> DataFrame:
        return self.incidents.read()

    def _reach(self, batch_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        """Return the time to recompute from (``since``) for each stage and dataset in the batch."""
        first_failures_df = batch_df.groupBy(*_INCIDENT_GROUP_KEY).agg(
            expr("min(event_at) AS since")
        )
        affected_df = lookup_join(
            existing_df, first_failures_df, *_INCIDENT_GROUP_KEY
        ).where(col("ended_at") + self.gap >= col("since"))
        return (
            first_failures_df.unionByName(
                affected_df.selectExpr(*_INCIDENT_GROUP_KEY, "started_at AS since")
            )
            .groupBy(*_INCIDENT_GROUP_KEY)
            .agg(expr("min(since) AS since"))
        )


class OverdueFileMonitor(StreamJob):
    """Maintains an alert for each download that was not published within 24 hours.

    The current time is the latest ``event_at`` seen. A download stays in ``unmet`` until its path
    has a publish event within its 24-hour window. That event also retracts the alert, however late
    it arrives.
    """

    _CLOCK = "clock.txt"

    def __init__(self, spark: SparkSession, location: Location):
        super().__init__(spark, location)
        self.publications = Table(
            spark,
            self.folder / "publications",
            "rel_path string, day date, first_at timestamp_ntz, last_at timestamp_ntz",
        )
        self.unmet = Table(spark, self.folder / "unmet", _DOWNLOAD_FIELDS, ["event_id"])
        self.alerts = Table(
            spark, self.folder / "alerts", _DOWNLOAD_FIELDS, ["event_id"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.selectExpr(
            "event_id",
            "rel_path",
            "event_at",
            "status = 'downloaded' AS is_download",
            "stage = 'publish' AND status IN ('uploaded', 'skipped') AS is_publication",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        publications_df = (
            batch_df.where("is_publication")
            .groupBy("rel_path", expr("date(event_at) AS day"))
            .agg(expr("min(event_at) AS first_at"), expr("max(event_at) AS last_at"))
        )
        (min_event_time, max_event_time), _ = run_concurrently(
            self.spark,
            lambda: batch_df.selectExpr("min(event_at)", "max(event_at)").first(),
            lambda: self.publications.append(publications_df, batch_id),
        )
        if max_event_time is None:
            return
        saved_time = self.folder.read_text(self._CLOCK)
        previous_time = (
            datetime.fromisoformat(saved_time) if saved_time else min_event_time
        )
        now = max(previous_time, max_event_time)
        self._review(
            batch_df.where("is_download"),
            min(previous_time, min_event_time),
            now,
            batch_id,
        )
        # Save the clock last so that a retry still finds downloads due since the previous batch.
        self.folder.write_atomically(self._CLOCK, [now.isoformat().encode()])

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _review(
        self, events_df: DataFrame, since: datetime, now: datetime, batch_id: int
    ) -> None:
        """Update ``unmet`` and ``alerts`` for new downloads and those due at or after ``since``."""
        is_affected = col("due_at") >= timestamp_ntz_literal(since)
        downloads_df = events_df.selectExpr(
            "event_id",
            "rel_path",
            "event_at AS downloaded_at",
            "event_at + INTERVAL 24 HOURS AS due_at",
        )
        pending_df = (
            self.unmet.read().where(is_affected).unionByName(downloads_df).distinct()
        )
        # Older publications cannot match new downloads and already failed to match pending ones.
        publications_df = self.publications.read().where(col("day") >= since.date())
        unpublished_df = materialize(_filter_unpublished(pending_df, publications_df))

        def sync_table(table: Table, desired_df: DataFrame) -> None:
            existing_df = table.read().where(is_affected)
            stale_df = existing_df.join(desired_df, "event_id", "left_anti")
            table.replace(
                stale_df,
                desired_df.join(existing_df, "event_id", "left_anti"),
                batch_id,
            )

        run_concurrently(
            self.spark,
            lambda: sync_table(self.unmet, unpublished_df),
            lambda: sync_table(
                self.alerts,
                unpublished_df.where(col("due_at") < timestamp_ntz_literal(now)),
            ),
        )


def _filter_unpublished(
    downloads_df: DataFrame, publications_df: DataFrame
) -> DataFrame:
    """Return downloads whose path was not published between ``downloaded_at`` and ``due_at``.

    That interval spans two consecutive days, so it is enough to check the last publication on the
    download day and the first on the next day. This avoids a many-to-many join between events.
    """
    bounds_df = (
        publications_df.selectExpr(
            "rel_path",
            "stack(2, day, last_at, NULL, day - 1, NULL, first_at) AS (day, last_at, next_at)",
        )
        .groupBy("rel_path", "day")
        .agg(expr("max(last_at) AS last_at"), expr("min(next_at) AS next_at"))
    )
    return (
        lookup_join(
            downloads_df.selectExpr("*", "date(downloaded_at) AS day"),
            bounds_df,
            "rel_path",
            "day",
        )
        .where("(last_at >= downloaded_at OR next_at <= due_at) IS NOT TRUE")
        .select(*downloads_df.columns)
    )

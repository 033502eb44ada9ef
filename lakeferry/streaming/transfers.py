"""Streaming jobs for continuous ingestion, publishing and ledger updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, sha2

from lakeferry.functions.partitions import PARTITION_KEY, build_partition_paths
from lakeferry.functions.paths import DEFAULT_PREFIX, content_type, object_key
from lakeferry.operators.catalog import expand_requests
from lakeferry.operators.ledgers import record
from lakeferry.operators.objects import put_object
from lakeferry.operators.selection import with_publish_record
from lakeferry.plans.ingest import ingest_partitions, plan_run
from lakeferry.plans.mirror import Mirror
from lakeferry.runtime import materialize, run_concurrently, repartition_work
from lakeferry.sources.destinations import open_store
from lakeferry.sources.folder import Location
from lakeferry.sources.origin import Origin
from lakeferry.sources.store import Store
from lakeferry.sources.table import Table
from lakeferry.streaming.job import StatefulJob, StreamJob


class ContinuousIngest(StreamJob):
    """Runs one incremental ingest per batch of requests, using the state saved by earlier runs."""

    def __init__(
        self,
        mirror: Mirror,
        origin: Origin,
        location: Location,
        latest_year: int | None = None,
    ):
        super().__init__(mirror.spark, location)
        self.mirror = mirror
        self.origin = origin
        self.latest_year = latest_year
        schema = "data_type string, year int, month int, requests bigint"
        self.demand = Table(self.spark, self.folder / "demand", schema)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.demand.has_batch(batch_id):
            return
        grouped_requests = expand_requests(batch_df, self.latest_year).groupBy(
            *PARTITION_KEY
        )
        staged_counts = self.demand.stage(
            grouped_requests.agg(expr("count(*) AS requests"))
        )
        ingest_partitions(self.mirror, self.origin, self._named(staged_counts.rows))
        self.demand.commit(staged_counts, batch_id)

    def result(self) -> DataFrame:
        """Return the ``requests`` count and ``final_state`` for each requested ``rel_path``."""
        partitions_df = self._named(
            self.demand.read()
            .groupBy(*PARTITION_KEY)
            .agg(expr("sum(requests) AS requests"))
        )
        states_df = plan_run(self.mirror, partitions_df).selectExpr(
            "rel_path",
            """CASE decision WHEN 'known_missing' THEN 'missing'
                             WHEN 'already_landed' THEN 'landed'
                             WHEN 'already_published' THEN 'published'
                             ELSE 'failing' END AS final_state""",
        )
        return partitions_df.select("rel_path", "requests").join(states_df, "rel_path")

    def _named(self, partitions_df: DataFrame) -> DataFrame:
        return partitions_df.withColumns(build_partition_paths(self.origin.base_url))


class ContinuousPublish(StreamJob):
    """Publishes a stream of files (``rel_path``, ``version``, ``content``) arriving in any order.

    A file is uploaded unless a higher version has been seen or its checksum matches the ledger.
    """

    def __init__(
        self,
        mirror: Mirror,
        destination: Store | Location,
        location: Location,
        prefix: str = DEFAULT_PREFIX,
    ):
        super().__init__(mirror.spark, location)
        self.mirror = mirror
        self.ledger = mirror.publish_ledger
        self.store = open_store(destination)
        self.prefix = prefix
        schema = "rel_path string, arrivals bigint, version int, checksum string"
        self.arrived = Table(self.spark, self.folder / "arrived", schema, ["rel_path"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.arrived.has_batch(batch_id):
            with self.mirror.claimed():
                self._publish(batch_df, batch_id)

    def _publish(self, batch_df: DataFrame, batch_id: int) -> None:
        latest_df = batch_df.groupBy("rel_path").agg(
            expr("count(*) AS arrivals"),
            expr("max(version) AS version"),
            expr("max_by(content, version) AS content"),
        )
        previous_df = self.arrived.read().selectExpr("rel_path", "struct(*) AS earlier")
        enriched_df = with_publish_record(
            latest_df.join(previous_df, "rel_path", "left"), self.ledger.read()
        )
        key_to_upload = expr(
            "if(outdated OR checksum = recorded_checksum, NULL, object_key)"
        )
        uploaded = put_object(
            self.store, key_to_upload, "content", content_type(col("rel_path"))
        )
        results_df = materialize(
            repartition_work(enriched_df, "rel_path")
            .withColumns(
                {
                    "checksum": sha2("content", 256),
                    "outdated": expr("earlier.version > version"),
                    "object_key": object_key(self.prefix),
                }
            )
            .withColumn("uploaded", uploaded)
            .selectExpr(
                "rel_path",
                "object_key",
                "uploaded",
                "arrivals + coalesce(earlier.arrivals, 0) AS arrivals",
                "greatest(version, earlier.version) AS version",
                "if(outdated, earlier.checksum, checksum) AS checksum",
            )
        )
        # Commit the batch only after the ledger has been written.
        staged_arrivals, _ = run_concurrently(
            self.spark,
            lambda: self.arrived.stage(results_df),
            lambda: record(self.ledger, results_df.where("uploaded")),
        )
        self.arrived.commit(staged_arrivals, batch_id)

    def result(self) -> DataFrame:
        """Return ``arrivals``, max ``version``, ``status`` and ``recorded_checksum`` per path."""
        return with_publish_record(self.arrived.read(), self.ledger.read()).selectExpr(
            "rel_path",
            "arrivals",
            "version",
            "if(checksum = recorded_checksum, 'published', 'failed') AS status",
            "recorded_checksum",
        )


class StreamingLedger(StatefulJob):
    """Tracks the latest ledger entry and the latest non-empty checksum for each URL.

    The state store holds one entry per URL, and each batch upserts only the URLs it contains.
    """

    def __init__(self, spark: SparkSession, location: Location):
        super().__init__(spark, location)
        schema = "url string, seq bigint, checksum string, last_good_checksum string"
        self.table = Table(spark, self.folder / "ledger", schema, ["url"])

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.groupBy("url").agg(
            expr("max(seq) AS seq"),
            expr("max_by(checksum, seq) AS checksum"),
            expr(
                "max_by(checksum, if(checksum <> '', seq, NULL)) AS last_good_checksum"
            ),
        )

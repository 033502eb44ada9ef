"""Error and upload tables, loaded from the mirror's logs and ledgers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from lakeferry.bloom import bloom_filter_candidates
from lakeferry.functions.partitions import DEFAULT_BASE_URL, PARTITION_FIELDS
from lakeferry.operators.error_records import parse_error_lines
from lakeferry.operators.ledgers import PUBLISH_FIELDS
from lakeferry.runtime import materialize, run_concurrently
from lakeferry.sources.folder import Folder, Location
from lakeferry.sources.table import Table


class ErrorTable:
    """The error log parsed into typed ``records``, with malformed lines in ``quarantine``."""

    def __init__(self, spark: SparkSession, location: Location):
        folder = Folder.of(location)
        self.spark = spark
        self.records = Table(
            spark,
            folder / "records",
            "line_id bigint, logged_at timestamp_ntz, error_type string, url string,"
            f" detail string, {PARTITION_FIELDS}",
        )
        self.quarantine = Table(
            spark, folder / "quarantine", "line_id bigint, problem string, line string"
        )

    def load(self, lines_df: DataFrame, base_url: str = DEFAULT_BASE_URL) -> None:
        """Append each ``line`` with a new ``line_id`` to exactly one of the two tables."""
        records = self.records
        quarantine = self.quarantine
        loaded_ids_df = (
            records.read().select("line_id").union(quarantine.read().select("line_id"))
        )
        parsed_df = materialize(
            parse_error_lines(
                lines_df.join(loaded_ids_df, "line_id", "left_anti"), base_url
            ).withColumn("line", expr("if(problem IS NOT NULL, line, NULL)"))
        )
        run_concurrently(
            self.spark,
            lambda: records.append(parsed_df.where("problem IS NULL")),
            lambda: quarantine.append(parsed_df.where("problem IS NOT NULL")),
        )


class UploadTable:
    """Each path's ``current`` upload and its ``uploads`` count, maintained incrementally."""

    def __init__(self, spark: SparkSession, location: Location):
        folder = Folder.of(location)
        self.spark = spark
        self.history = Table(spark, folder / "history", f"{PUBLISH_FIELDS}, batch int")
        self.current = Table(
            spark, folder / "current", f"{PUBLISH_FIELDS}, uploads bigint", ["rel_path"]
        )

    def apply(self, writes_df: DataFrame) -> None:
        """Commit a batch of ledger writes, which may be duplicated, overlapping or out of order.

        The history is used only for deduplication, so the number of stored rows shuffled is roughly
        the batch size, regardless of how often its paths were uploaded before.
        """
        self._catch_up()
        history = self.history
        join_keys = ["rel_path", "seq"]
        batch_id = (history.last_batch or 0) + 1
        writes_df = writes_df.withColumn("batch", lit(batch_id)).select(history.columns)
        candidates_df = bloom_filter_candidates(history.read(), writes_df, join_keys)
        staged = history.stage(
            writes_df.distinct().join(candidates_df, join_keys, "left_anti")
        )
        history.commit(staged, batch_id)
        self._count(staged.rows, batch_id)

    def _catch_up(self) -> None:
        """Apply the last batch to ``current`` if its job failed after committing to ``history``."""
        if (batch_id := self.history.last_batch) and not self.current.has_batch(
            batch_id
        ):
            self._count(self.history.read().where(col("batch") == batch_id), batch_id)

    def _count(self, new_writes_df: DataFrame, batch_id: int) -> None:
        existing_df = self.current.read(near=new_writes_df).withColumn(
            "touched", lit(False)
        )
        updated_df = (
            new_writes_df.selectExpr(
                "* EXCEPT (batch)", "1L AS uploads", "true AS touched"
            )
            .unionByName(existing_df)
            .groupBy("rel_path")
            .agg(
                expr("max_by(struct(seq, object_key, checksum), seq) AS newest"),
                expr("sum(uploads) AS uploads"),
                expr("any(touched) AS touched"),
            )
        )
        self.current.upsert(
            updated_df.where("touched").select("*", "newest.*"), batch_id
        )

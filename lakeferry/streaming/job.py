"""Shared support for streaming jobs: checkpointing, result tables and replay from a table."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import floor, rand
from pyspark.sql.streaming import StreamingQuery

from lakeferry.runtime import (
    is_local_mode,
    create_scratch_folder,
    scratch_scope,
    settings,
    get_transfer_task_count,
)
from lakeferry.sources.folder import Folder, Location, literal_path
from lakeferry.sources.table import Table

REPLAY_BATCHES = 3

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_CONF = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_start_lock = threading.Lock()


class StreamJob(ABC):
    """Base class for jobs that incrementally update tables in ``location`` from a stream.

    The checkpoint is stored in the same location, so a restarted job resumes where it stopped.
    Spark retries the in-flight micro-batch on restart, so ``apply`` must be idempotent.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, location: Location):
        self.spark = spark
        self.folder = Folder.of(location)

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including any stateful operators."""
        return stream

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch of the transformed stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the result from the job's tables as of the last micro-batch."""

    def start(self, stream: DataFrame, **trigger_options) -> StreamingQuery:
        """Start the streaming query. Keyword arguments go to ``DataStreamWriter.trigger``."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                self.apply(batch_df, batch_id)

        return (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
            .trigger(**trigger_options or {"processingTime": "0 seconds"})
            .start(checkpointLocation=(self.folder / "checkpoint").uri)
        )

    def drain(self, stream: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(stream, availableNow=True).awaitTermination()


class StatefulJob(StreamJob):
    """A job that aggregates in Spark's state store and upserts the changed rows into ``table``.

    Without a watermark, state is never evicted, so it is stored off-heap in RocksDB unless the
    session already configures a state store provider.
    """

    output_mode = "update"
    table: Table

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # A retried batch yields the same totals, and must be consumed for its state to be committed.
        self.table.upsert(batch_df)

    def result(self) -> DataFrame:
        return self.table.read()

    def start(self, stream: DataFrame, **trigger_options) -> StreamingQuery:
        spark = stream.sparkSession
        with _start_lock:
            conf_overrides = (
                {}
                if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None)
                else dict(_ROCKSDB_CONF)
            )
            if is_local_mode(spark):
                # AQE cannot coalesce state partitions, and each one adds per-batch overhead.
                conf_overrides["spark.sql.shuffle.partitions"] = str(
                    get_transfer_task_count(spark)
                )
            # A query copies the session configuration when it starts.
            with settings(spark, conf_overrides):
                return super().start(stream, **trigger_options)


def replay(
    job: StreamJob,
    df: DataFrame,
    file_format: str = "parquet",
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay a DataFrame through a streaming job as batches of files and return the job's result.

    Rows are randomly assigned to batches to simulate late and out-of-order events and duplicates
    across batches. The job stops after each batch and resumes from its checkpoint.
    """
    spark = df.sparkSession
    replay_dir = create_scratch_folder(spark, "feed")
    staging_dir = replay_dir / "pending"
    input_dir = replay_dir / "inbox"
    batched_df = df.withColumn("delivery", floor(rand(seed=0) * num_batches))
    batched_df.write.save(staging_dir.uri, file_format, partitionBy="delivery")

    input_dir.create()
    stream = spark.readStream.load(literal_path(input_dir.uri), file_format, df.schema)
    for batch_index in range(num_batches):
        batch_dir = staging_dir / f"delivery={batch_index}"
        for file in list(batch_dir.entries()):
            if not file.rel_path.startswith("."):
                batch_dir.move(
                    file.rel_path, input_dir, f"{batch_index}-{file.rel_path}"
                )
        job.drain(stream)
    return job.result()

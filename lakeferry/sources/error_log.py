"""The append-only JSON Lines log of failed downloads."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, to_json

from lakeferry.sources.folder import Folder, Location, literal_path, unique_name
from lakeferry.sources.lease import Lease


class ErrorLog:
    """A log stored under ``lines/``, with one subfolder of JSON Lines files per append.

    Each append has a label, such as its run ID. Files are staged, committed with a marker, and
    only then moved to where readers can see them. Appends are idempotent: retrying with the same
    label only completes that move, so no lines are duplicated.
    """

    def __init__(
        self, spark: SparkSession, location: Location, lease: Lease | None = None
    ):
        self.spark, self.lease = spark, lease
        self.folder = Folder.of(location)
        self._lines = self.folder / "lines"

    def append(self, failures: DataFrame, label: str) -> None:
        """Log each row's ``error_type``, ``url`` and ``detail`` with the current timestamp."""
        now = datetime.now(UTC).isoformat(timespec="microseconds")
        record = struct(
            lit(now).alias("timestamp"),
            col("error_type").alias("type"),
            "url",
            "detail",
        )
        self.append_lines(failures.select(to_json(record).alias("line")), label)

    def append_lines(self, lines: DataFrame, label: str) -> None:
        """Append each ``line`` verbatim, for example to migrate an older log."""
        attempts_dir = self.folder / "attempts"
        commit_marker = f"committed/{label}"
        if (attempt_id := self.folder.read_text(commit_marker)) is None:
            attempt_id = unique_name()
            lines.select("line").hint("rebalance").write.text(
                (attempts_dir / attempt_id).uri
            )
            if self.lease:
                self.lease.fence.check()
            self.folder.write_atomically(commit_marker, [attempt_id.encode()])
        staging_dir = attempts_dir / attempt_id
        files = [name for name, *_ in staging_dir.entries() if name.startswith("part-")]
        staging_dir.call_each(
            lambda name: staging_dir.move(name, self._lines / label, name), files
        )

    def lines(self, *labels: str) -> DataFrame:
        """Read every ``line`` in the log, or only those appended under the given labels."""
        folders = [self._lines / label for label in labels] or [self._lines]
        paths = [
            literal_path(folder.uri) for folder in folders if any(folder.entries())
        ]
        reader = self.spark.read.schema("line string")
        return reader.text(paths, lineSep="\n", recursiveFileLookup=True)

    def follow(self) -> DataFrame:
        """Read the log as a streaming DataFrame with a single ``line`` column."""
        self._lines.create()
        path = literal_path(self._lines.uri)
        return self.spark.readStream.text(
            path, lineSep="\n", recursiveFileLookup=True
        ).toDF("line")

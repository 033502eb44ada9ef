"""Poll the origin for new, revised and withdrawn months, which incremental runs do not detect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from lakeferry.operators.landing import fetch_changed
from lakeferry.plans.mirror import Mirror
from lakeferry.runtime import run_concurrently
from lakeferry.sources.folder import Folder, Location
from lakeferry.sources.lease import Lease
from lakeferry.sources.origin import Origin
from lakeferry.sources.table import Table

_FEED_FIELDS = (
    "poll int, rel_path string, url string, finding string, checksum string, size_bytes bigint,"
    " staged_path string, event_at timestamp_ntz"
)


class OriginWatch:
    """Polls the origin with each month's last known ETag, so only changed files are downloaded.

    ``tags`` stores each URL's ``tag`` and the ``checksum`` of the corresponding response body.
    ``feed`` is a change feed with a row for every month that a poll finds new, revised or
    withdrawn. Downloaded bodies are stored at their ``staged_path`` in ``bodies``. All of this
    lives under ``location``, by default in the mirror's state folder. The mirror itself is not
    modified, so polls can run concurrently with its jobs, but not with each other.
    """

    def __init__(
        self, mirror: Mirror, origin: Origin, location: Location | None = None
    ):
        self.mirror, self.origin = mirror, origin
        folder = Folder.of(location or mirror.state / "watch")
        self.lease = Lease(folder / "lease", mirror.lease.seconds)
        self.bodies = folder / "bodies"

        def open_table(name: str, schema: str, *key_columns: str) -> Table:
            return Table(mirror.spark, folder / name, schema, key_columns, self.lease)

        self.tags = open_table("tags", "url string, tag string, checksum string", "url")
        self.feed = open_table("feed", _FEED_FIELDS)
        self.findings = open_table(
            "findings", f"{_FEED_FIELDS}, tag string, retagged boolean"
        )

    def poll(self, partitions: DataFrame, poll_id: int | None = None) -> DataFrame:
        """Request each of the distinct ``partitions`` once, respecting the origin's rate limit.

        Returns each partition's ``finding`` and its ``tag`` after the poll. The finding is new,
        not_modified, revised, withdrawn (404 for a previously known month) or the error type of any
        other failure. A failed request leaves the tag unchanged.

        Poll IDs start at 1. Passing an earlier ``poll_id`` returns its findings without adding
        rows. A poll interrupted while saving its findings is completed by the next call.
        """
        with self.lease.held():
            poll_id = (
                poll_id
                or min(table.last_batch or 0 for table in (self.tags, self.feed)) + 1
            )
            if not self.findings.has_batch(poll_id):
                self.findings.append(self._ask(partitions, poll_id), poll_id)
            findings = self.findings.read().where(col("poll") == poll_id)
            changes = findings.where("finding IN ('new', 'revised', 'withdrawn')")
            run_concurrently(
                self.mirror.spark,
                lambda: self.feed.append(changes, poll_id),
                lambda: self.tags.upsert(findings.where("retagged"), poll_id),
            )
            return findings.drop("retagged")

    def _ask(self, partitions: DataFrame, poll_id: int) -> DataFrame:
        """Send a conditional request for each partition and classify the response.

        A URL with no saved tag falls back to its landing ledger checksum. If the origin's ETags are
        not those checksums, the body is downloaded once and compared by checksum.
        """
        saved = self.tags.read(near=partitions).selectExpr(
            "url", "struct(tag, checksum) AS saved"
        )
        landed = self.mirror.landing_ledger.read(near=partitions).where(
            "checksum <> ''"
        )
        fallback_tags = landed.selectExpr(
            "url", "struct(checksum AS tag, checksum) AS first"
        )
        requests = (
            partitions.select("rel_path", "url")
            .join(saved, "url", "left")
            .join(fallback_tags, "url", "left")
            .selectExpr(
                "rel_path",
                "url",
                "saved",
                "coalesce(saved, first).tag AS held_tag",
                "coalesce(saved, first).checksum AS held_checksum",
            )
        )
        responses = fetch_changed(
            requests, self.origin, self.bodies, poll_id
        ).withColumns(
            {
                "poll": lit(poll_id),
                "finding": expr(
                    """CASE WHEN http_status = 404 AND held_checksum IS NOT NULL THEN 'withdrawn'
                            WHEN error_type IS NOT NULL THEN error_type
                            WHEN held_checksum IS NULL THEN 'new'
                            WHEN held_checksum = checksum THEN 'not_modified'
                            ELSE 'revised' END"""
                ),
                "tag": expr("if(error_type IS NULL, tag, held_tag)"),
                "checksum": coalesce("checksum", "held_checksum"),
            }
        )
        matches_saved = expr("tag <=> saved.tag AND checksum <=> saved.checksum")
        return responses.withColumn("retagged", ~matches_saved)

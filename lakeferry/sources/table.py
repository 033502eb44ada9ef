"""Parquet tables with atomic commits."""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakeferry.bloom import is_broadcastable, bloom_filter_candidates, bloom_anti_join
from lakeferry.sources.folder import Folder, Location, literal_path, unique_name
from lakeferry.sources.lease import FencedFile, Lease

COMPACTION_INTERVAL = 32


class StagedWrite(NamedTuple):
    """A segment that has been written to a table's folder but not yet committed."""

    name: str
    rows: DataFrame


class Table:
    """A merge-on-read table of Parquet segments, with a ``head`` manifest listing the active ones.

    Each write stores only the changed rows and then atomically replaces the manifest, so a job that
    fails midway leaves the table unchanged. Reads exclude rows superseded by the same ``key`` in a
    later segment. Segments are never deleted, so a DataFrame stays valid after later commits.

    A write may include an increasing ``batch`` ID, and is skipped if that batch has already been
    committed. Only one writer is allowed at a time, which a ``lease`` enforces.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: Location,
        schema: str,
        key: Sequence[str] = (),
        lease: Lease | None = None,
        compaction_interval: int = COMPACTION_INTERVAL,
    ):
        self.spark = spark
        self.schema = schema
        self.key = list(key)
        self.merge_every = compaction_interval
        self.folder = Folder.of(location)
        self.head = FencedFile(self.folder, lease)
        self._row_type = StructType.fromDDL(schema)
        self.columns = self._row_type.names

    @property
    def last_batch(self) -> int | None:
        return self._state()["batch"]

    def has_batch(self, batch: int | None) -> bool:
        return (
            batch is not None
            and (last_batch := self.last_batch) is not None
            and batch <= last_batch
        )

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Return the latest snapshot, or an empty DataFrame if nothing has been committed.

        Pass the keys of a downstream join as ``near`` to apply a Bloom filter when scanning a large
        table. This drops most non-matching rows before the join shuffles them.
        """
        return self._resolve(list(self._state()["segments"]), near).where("kept")[
            self.columns
        ]

    def overwrite(self, df: DataFrame, batch: int | None = None) -> None:
        """Overwrite the table with ``df``, even if ``batch`` has already been committed."""
        self._swap({self.stage(df).name: 0}, batch)

    def upsert(self, df: DataFrame, batch: int | None = None) -> None:
        """Insert the rows of ``df``, replacing existing rows with matching keys."""
        if not self.has_batch(batch):
            self.commit(self.stage(df), batch)

    append = upsert

    def replace(
        self, keys_df: DataFrame, df: DataFrame, batch: int | None = None
    ) -> None:
        """Delete all rows matching ``keys_df`` and insert ``df`` in a single commit."""
        if not self.has_batch(batch):
            self.commit(self.stage(df, keys_df), batch)

    def delete(self, keys_df: DataFrame) -> None:
        self.replace(keys_df, self._scan([]))

    def stage(
        self, df: DataFrame, delete_keys_df: DataFrame | None = None
    ) -> StagedWrite:
        """Write a segment that can be read immediately and committed later."""
        changes_df = df[self.columns].to(self._row_type)
        changes_df = changes_df.selectExpr(
            "*", "true AS kept", f"{delete_keys_df is None} AS hides"
        )
        if delete_keys_df is not None:
            tombstones_df = delete_keys_df.selectExpr(
                *self.key, "false AS kept", "true AS hides"
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        name = self._write(changes_df)
        return StagedWrite(name, self._scan([name]).where("kept")[self.columns])

    def commit(self, staged: StagedWrite, batch: int | None = None) -> None:
        """Commit a staged segment, using tiered compaction to limit write amplification."""
        if self.has_batch(batch):
            return
        segments, tier = self._state()["segments"] | {staged.name: 0}, 0
        while (
            len(tier_segments := [n for n in segments if segments[n] == tier])
            >= self.merge_every
        ):
            compacted_df, tier = self._resolve(tier_segments).drop("segment"), tier + 1
            segments = {
                name: segments[name] for name in segments if name not in tier_segments
            }
            segments[
                self._write(compacted_df if segments else compacted_df.where("kept"))
            ] = tier
        self._swap(segments, batch)

    def compact(self) -> None:
        """Rewrite the table as a single segment so that reads need no join."""
        self.overwrite(self.read())

    def unused_segments(self) -> list[str]:
        """Return the URIs of folders not referenced by the latest commit, for manual cleanup."""
        active_folders = {f"segment={name}" for name in self._state()["segments"]}
        all_folders = {
            entry.rel_path for entry in self.folder.entries() if entry.is_folder
        }
        return sorted((self.folder / name).uri for name in all_folders - active_folders)

    def _resolve(
        self, segment_names: list[str], near: DataFrame | None = None
    ) -> DataFrame:
        df = self._scan(segment_names)
        should_prefilter = near is not None and not is_broadcastable(df)
        df = bloom_filter_candidates(df, near, self.key) if should_prefilter else df
        if len(segment_names) < 2 or not self.key:
            return df
        newer_keys_df = (
            self._scan(segment_names[1:]).where("hides").select(*self.key, "segment")
        )
        newer_keys_df = (
            bloom_filter_candidates(newer_keys_df, near, self.key)
            if should_prefilter
            else newer_keys_df
        )
        return bloom_anti_join(
            df, newer_keys_df, self.key, "rows.segment < keys.segment"
        )

    def _scan(self, segment_names: list[str]) -> DataFrame:
        schema = f"{self.schema}, kept boolean, hides boolean, segment string"
        if not segment_names:
            return self.spark.sql(
                f"SELECT inline(CAST(NULL AS array<struct<{schema}>>)) LIMIT 0"
            )
        reader = self.spark.read.schema(schema).option("basePath", self.folder.uri)
        return reader.parquet(
            *(literal_path(f"{self.folder.uri}/segment={n}") for n in segment_names)
        )

    def _write(self, changes_df: DataFrame) -> str:
        """Write a segment and return its name, which sorts after all committed segment names."""
        name = f"v{self._state()['version'] + 1:012d}-{unique_name()}"
        changes_df.write.parquet(f"{self.folder.uri}/segment={name}")
        return name

    def _state(self) -> dict:
        if (
            not (manifest_json := self.head.read())
            and self.folder.size("head.json") is not None
        ):
            raise ValueError(
                f"{self.folder!r} has an older layout; start from a new folder"
            )
        return json.loads(
            manifest_json or '{"version": 0, "batch": null, "segments": {}}'
        )

    def _swap(self, segments: dict[str, int], batch: int | None) -> None:
        state = self._state() | ({} if batch is None else {"batch": batch})
        self.head.write(
            json.dumps(state | {"version": state["version"] + 1, "segments": segments})
        )

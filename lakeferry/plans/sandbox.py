"""Run jobs in isolation on a temporary mirror restored from a snapshot."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Sequence
from functools import cached_property, partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array

from lakeferry.functions.storage import DIGEST_FIELDS, get_file_stamp, stamp_of
from lakeferry.operators.catalog import get_requested_partitions
from lakeferry.operators.files import write_files
from lakeferry.operators.ledgers import get_latest_records
from lakeferry.operators.state_documents import parse_missing_urls
from lakeferry.plans.mirror import Mirror
from lakeferry.runtime import (
    execute,
    call_udf_per_row,
    run_concurrently,
    create_scratch_folder,
    repartition_work,
)
from lakeferry.sources.folder import Digest, Folder
from lakeferry.sources.origin import RecordedOrigin
from lakeferry.sources.snapshot import LATEST_YEAR, Snapshot
from lakeferry.sources.store import FolderStore, ObjectInfo

INGEST_STATE = ("landing_files", "landing_ledger", "missing_urls", "publish_ledger")
PUBLISH_STATE = ("landing_files", "publish_ledger", "store_objects", "store_faults")


class RestrictedStore(FolderStore):
    """A folder store that denies operations that have a marker file in its ``refusals`` folder.

    If ``confined_to`` is set, it also denies all deletes and any operation outside that prefix.
    """

    def __init__(self, root: Folder):
        super().__init__(root)
        self.refusals = root / "refusals"
        self.confined_to: str | None = None

    def path_of(self, key: str) -> str:
        if not key.startswith(self.confined_to or ""):
            raise PermissionError(f"{key} is outside {self.confined_to}")
        return super().path_of(key)

    def fill(self, objects: DataFrame) -> None:
        """Store rows of ``object_key``, ``content`` and ``content_type``, ignoring restrictions."""
        put = FolderStore(self.root).put
        digest = call_udf_per_row(
            put, DIGEST_FIELDS, "object_key", array("content"), "content_type"
        )
        execute(repartition_work(objects, "object_key").select(digest))

    def refuse(self, faults: DataFrame) -> None:
        """Deny each row's ``refused`` operation (put, head or delete) on its ``object_key``."""
        marker = (
            "overlay(sha2(refused || ' ' || object_key, 256) PLACING '/' FROM 2 FOR 0)"
        )
        markers = faults.selectExpr(
            f"{marker} AS rel_path", "binary('') AS content"
        ).distinct()
        write_files(markers, self.refusals)

    def put(
        self, key: str, chunks: Iterable[bytes], content_type: str | None
    ) -> Digest:
        self._check("put", key)
        return super().put(key, chunks, content_type)

    def heads(self, keys: Sequence[str]) -> list[ObjectInfo | None]:
        for key in keys:
            self._check("head", key)
        return super().heads(keys)

    def delete(self, key: str) -> None:
        self._check("delete", key)
        super().delete(key)

    def _check(self, operation: str, key: str) -> None:
        marker = hashlib.sha256(f"{operation} {key}".encode()).hexdigest()
        has_marker = self.refusals.size(f"{marker[0]}/{marker[1:]}") is not None
        if has_marker or (operation == "delete" and self.confined_to is not None):
            raise PermissionError(f"{operation} is refused on {key}")


class RestrictedFolder(Folder):
    """A folder that denies read access to selected files until they are replaced.

    File permissions are not enough, since they do not apply to superusers or object stores.
    """

    def __init__(self, folder: Folder, denials: Folder):
        vars(self).update(vars(folder))
        self.denials = denials

    def deny(self, files: DataFrame) -> None:
        paths = repartition_work(files.select("rel_path"), "rel_path")
        stamp = get_file_stamp(self, "rel_path").cast("binary")
        write_files(paths.withColumn("content", stamp), self.denials)

    def open(self, rel_path: str) -> pa.NativeFile:
        denied_stamp = self.denials.read_text(rel_path)
        if denied_stamp and denied_stamp == stamp_of(*self.file_infos([rel_path])):
            raise PermissionError(f"Reading is refused on {rel_path}")
        return super().open(rel_path)


class Sandbox:
    """A real mirror and store in shared scratch space, with the snapshot's recorded origin.

    The given ``tables`` are restored unchanged; everything else starts empty. State comes only from
    the ledgers, so manifests in the landing folder are treated as ordinary files.
    """

    def __init__(self, spark: SparkSession, snapshot_dir: str, *tables: str):
        self.snapshot = Snapshot(spark, snapshot_dir)
        self.root = create_scratch_folder(spark, "sandbox")
        self.landing = self.root / "landing"
        self.mirror = Mirror(spark, self.landing, find_manifests=False)
        self.store = RestrictedStore(self.root / "store")
        if tables:
            run_concurrently(
                spark, *(partial(self._restore, name) for name in dict.fromkeys(tables))
            )

    @cached_property
    def origin(self) -> RecordedOrigin:
        return RecordedOrigin(self.snapshot["origin_responses"])

    @cached_property
    def partitions(self) -> DataFrame:
        """The partitions covered by the snapshot's ingest requests."""
        return get_requested_partitions(self.snapshot["ingest_requests"], LATEST_YEAR)

    def _restore(self, table_name: str) -> None:
        df = self.snapshot[table_name]
        mirror = self.mirror
        match table_name:
            case "landing_files":
                write_files(df, self.landing)
            case "landing_ledger":
                mirror.landing_ledger.overwrite(get_latest_records(df, "url"))
            case "publish_ledger":
                mirror.publish_ledger.overwrite(get_latest_records(df, "rel_path"))
            case "missing_urls":
                mirror.missing_list.overwrite(parse_missing_urls(df))
            case "error_log":
                mirror.error_log.append_lines(df, "earlier")
            case "store_objects":
                self.store.fill(df)
            case "store_faults":
                self.store.refuse(df)
            case _:
                raise ValueError(f"{table_name} is not part of a mirror's state")

"""Import and export the JSON and text state files used by single-machine installations."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit, octet_length, when

from lakeferry.functions.storage import Place
from lakeferry.operators.ledgers import record
from lakeferry.operators.state_documents import (
    LEDGER_KINDS,
    MANIFEST,
    extract_document_entries,
    classify_documents,
)
from lakeferry.operators.state_files import split_long_bodies, read_state_files
from lakeferry.plans.mirror import Mirror, exclusive
from lakeferry.runtime import (
    materialize,
    run_concurrently,
    ship_package,
    repartition_work,
)
from lakeferry.sources.folder import MAX_NAME_BYTES, Folder, Location
from lakeferry.sources.table import Table

_ENTRY_FIELDS = "state_id bigint, ledger string, entry_key string, object_key string, checksum string"
_ERROR_FIELDS = "state_id bigint, data_dir string, file_name string, verdict string"


class InvalidStateError(ValueError):
    """Raised when a state file is invalid and continuing would re-download published files."""


class ImportedLedgers:
    """Entries imported from many installations: one table per ledger kind, plus an error table."""

    def __init__(self, spark: SparkSession, location: Location):
        folder = Folder.of(location)
        self.spark = spark
        self.errors = Table(spark, folder / "errors", _ERROR_FIELDS, ["state_id"])
        self.tables = {
            kind: Table(spark, folder / kind, _ENTRY_FIELDS, ["state_id", "entry_key"])
            for kind in LEDGER_KINDS.values()
        }

    def add(self, documents: DataFrame) -> None:
        """Import state documents idempotently. An invalid document does not block the others."""
        parts = (
            documents if "part" in documents.columns else split_long_bodies(documents)
        )
        entries, _ = run_concurrently(
            self.spark,
            lambda: materialize(extract_document_entries(parts)),
            lambda: self.errors.replace(documents, _filter_fatal_documents(parts)),
        )
        upserts = (
            partial(table.upsert, entries.where(col("ledger") == kind))
            for kind, table in self.tables.items()
        )
        run_concurrently(self.spark, *upserts)


def read_documents(installations: DataFrame) -> DataFrame:
    """Read the state documents in each distinct ``data_dir``. Missing files produce no rows."""
    file_name = explode(lit(list(LEDGER_KINDS))).alias("file_name")
    candidate_files = (
        installations.select("data_dir").distinct().select("data_dir", file_name)
    )
    return read_state_files(candidate_files.withColumn("stored_as", col("file_name")))


@exclusive
def adopt_installation(mirror: Mirror, data_dir: str) -> None:
    """Import the state files in ``data_dir`` into a mirror to avoid repeating transfers.

    ``data_dir`` must exactly match the path the installation used, as its upload state embeds it.
    """
    installation = mirror.spark.createDataFrame([(data_dir,)], "data_dir string")
    entries = materialize(_extract_entries_or_raise(read_documents(installation)))
    urls = entries.selectExpr(
        "ledger", "entry_key AS url", "coalesce(checksum, '') AS checksum"
    )
    uploads = (
        entries.where("ledger IN ('publish', 'manifest')")
        .groupBy(col("entry_key").alias("rel_path"))
        .agg(expr("max_by(struct(object_key, checksum), ledger = 'publish') AS upload"))
        .select("rel_path", "upload.*")
    )
    run_concurrently(
        mirror.spark,
        lambda: record(mirror.landing_ledger, urls.where("ledger = 'landing'")),
        lambda: record(mirror.publish_ledger, uploads),
        lambda: mirror.missing_list.upsert(urls.where("ledger = 'missing'")),
    )


def load_manifest(spark: SparkSession, location: str | os.PathLike) -> DataFrame:
    """Load a JSON manifest of any size. Returns no rows if it is missing and raises if invalid."""
    folder, file_name = os.path.split(location)
    manifest_file = spark.createDataFrame(
        [(folder or ".", MANIFEST, file_name)],
        "data_dir string, file_name string, stored_as string",
    )
    return _extract_manifest_rows(read_state_files(manifest_file))


def find_manifests(landing: Folder, datasets: DataFrame) -> DataFrame:
    """Load the manifests in the landing folder's root and in each ``data_type`` subfolder.

    Missing manifests are treated as empty and invalid ones raise ``InvalidStateError``. A path may
    appear in more than one manifest.
    """
    root = datasets.sparkSession.sql("SELECT '' AS data_dir")
    folders = datasets.selectExpr("data_type || '/' AS data_dir").union(root).distinct()
    candidate_files = folders.selectExpr(
        "data_dir",
        f"'{MANIFEST}' AS file_name",
        f"data_dir || '{MANIFEST}' AS stored_as",
    )
    return _extract_manifest_rows(read_state_files(candidate_files, landing))


def export_manifests(ledger: DataFrame, target: Place) -> DataFrame:
    """Write one JSON manifest per top-level folder from a publish ledger's latest records.

    ``target`` is a store, or the landing folder of the installation that will read the manifests.
    In a landing folder, paths whose first segment is not a valid folder name go to the root
    manifest.

    Returns ``folder``, ``entries`` and the manifest's ``manifest_key`` in ``target``. JSON members
    are serialized in parallel, so the single task writing each folder's manifest only has to stream
    them to the file in batches. A manifest becomes visible only once it is complete.
    """
    ship_package(ledger.sparkSession)
    as_json = """to_json(map(rel_path, struct(object_key AS s3_key, checksum)),
                         map('ignoreNullFields', 'false'))"""
    folder = expr("if(contains(rel_path, '/'), substring_index(rel_path, '/', 1), '')")
    if isinstance(target, Folder):
        is_invalid = folder.isin(".", "..", MANIFEST) | (
            octet_length(folder) > MAX_NAME_BYTES
        )
        folder = when(is_invalid | folder.contains("\0"), "").otherwise(folder)
    members = ledger.select(
        folder.alias("folder"), expr(f"{as_json} AS json")
    ).selectExpr("folder", "binary(substr(json, 2, length(json) - 2)) AS member")
    sorted_members = repartition_work(members, "folder").sortWithinPartitions("folder")
    result_schema = "folder string, entries bigint, manifest_key string"
    return materialize(
        sorted_members.mapInArrow(partial(_write_manifests, target), result_schema)
    )


def _write_manifests(
    target: Place, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def split_batches_by_folder() -> Iterator[tuple[str, pa.Array]]:
        for batch in batches:
            folders = pc.run_end_encode(batch["folder"])
            bounds = pairwise([0, *folders.run_ends.to_pylist()])
            yield from zip(
                folders.values.to_pylist(), (batch["member"][a:b] for a, b in bounds)
            )

    results = (
        _write_manifest(target, folder, map(itemgetter(1), group))
        for folder, group in groupby(split_batches_by_folder(), itemgetter(0))
    )
    return map(pa.RecordBatch.from_pylist, batched(results, 1_000))


def _write_manifest(
    target: Place, folder: str, member_batches: Iterable[pa.Array]
) -> dict:
    key, entry_count = f"{folder}/{MANIFEST}" if folder else MANIFEST, 0

    def iter_json_chunks() -> Iterator[bytes]:
        nonlocal entry_count
        for members in member_batches:
            yield b"," if entry_count else b"{"
            yield b",".join(members.to_numpy(zero_copy_only=False))
            entry_count += len(members)
        yield b"}"

    if isinstance(target, Folder):
        target.write_atomically(key, iter_json_chunks())
    else:
        target.put(key, iter_json_chunks(), "application/json")
    return {"folder": folder, "entries": entry_count, "manifest_key": key}


def _filter_fatal_documents(documents: DataFrame) -> DataFrame:
    return classify_documents(documents).where("action = 'abort'")


def _extract_entries_or_raise(documents: DataFrame) -> DataFrame:
    if (
        invalid := _filter_fatal_documents(documents)
        .select("file_name", "data_dir", "verdict")
        .first()
    ):
        raise InvalidStateError(
            f"{invalid.file_name} of {invalid.data_dir}: {invalid.verdict}"
        )
    return extract_document_entries(documents)


def _extract_manifest_rows(documents: DataFrame) -> DataFrame:
    entries = _extract_entries_or_raise(documents)
    return entries.selectExpr("entry_key AS rel_path", "object_key", "checksum")

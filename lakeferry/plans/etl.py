"""End-to-end ETL: fetch monthly files, store raw and cleaned copies, and load the cleaned trips."""

from __future__ import annotations

import io
from collections import deque
from collections.abc import Generator, Iterable, Iterator
from contextlib import suppress
from functools import partial
from itertools import accumulate, chain, groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, concat, lit, struct

from lakeferry.functions.partitions import (
    PARTITION_FIELDS,
    PARTITION_KEY,
    build_partition_paths,
)
from lakeferry.functions.paths import DEFAULT_PREFIX, PARQUET_CONTENT_TYPE, key_lead
from lakeferry.operators.ledgers import resolve_object_key
from lakeferry.operators.trip_files import (
    FEW_TRIPS,
    TRIP_COLUMNS,
    TRIP_FIELDS,
    TRIP_SCHEMA,
    fill_batches,
    inspect_again,
    inspection,
    read_trips,
)
from lakeferry.plans.mirror import Mirror, exclusive
from lakeferry.plans.sync import sync_partitions
from lakeferry.plans.trip_table import TripTable
from lakeferry.reports.trips import judge_trips
from lakeferry.runtime import materialize, run_concurrently, repartition_work
from lakeferry.sources.destinations import open_store
from lakeferry.sources.folder import Location, literal_path, unique_name
from lakeferry.sources.origin import Origin
from lakeferry.sources.store import Store

CLEAN_PREFIX = "clean"

_FILE_FIELDS = (
    f"{PARTITION_FIELDS}, raw_checksum string, verdict string, object_key string, checksum string,"
    " cleaning string"
)
_REJECTED_FIELDS = f"{PARTITION_FIELDS}, {TRIP_FIELDS}, copies bigint, rejection string"
_RECEIPTS_PER_BATCH = 10_000
# This many trips plus the footer fit in one 4 KB storage block, so compression saves no space.
_MAX_UNCOMPRESSED_TRIPS = 64


@exclusive
def run_etl(
    mirror: Mirror,
    origin: Origin,
    destination: Store | Location,
    partitions: DataFrame,
    table_dir: Location,
    prefix: str = DEFAULT_PREFIX,
    clean_prefix: str = CLEAN_PREFIX,
) -> DataFrame:
    """Sync the partitions, publish a cleaned copy of each and load those into a trips table.

    Returns each partition's ``rel_path`` and ``outcome``: loaded, upload_failed, corrupt_file or
    the download's error type. A failed partition does not block the others. Every step is
    idempotent, so a rerun skips completed work and retries failures.
    """
    if key_lead(prefix) == key_lead(clean_prefix):
        raise ValueError("Cleaned copies need a prefix of their own")
    store = open_store(destination)
    ingest_run, _ = sync_partitions(mirror, origin, store, partitions, prefix)
    outcomes_df = ingest_run.outcomes.select(
        *PARTITION_KEY, "rel_path", "status", "reason"
    )
    raw_files_df = mirror.publish_ledger.read().select(
        "rel_path",
        resolve_object_key(prefix).alias("source"),
        col("checksum").alias("raw_checksum"),
    )

    cleaned_tables = CleanedFileTables(mirror)
    cleaned_tables.refresh(
        outcomes_df.join(raw_files_df, "rel_path"), store, clean_prefix
    )
    status_df = outcomes_df.join(cleaned_tables.files.read(), PARTITION_KEY, "left")
    mirror.lease.fence.check()
    actions_df = TripTable(mirror.spark, table_dir, mirror.lease.seconds).load(
        status_df.where("checksum IS NOT NULL"), store, col("object_key")
    )
    return status_df.join(actions_df, PARTITION_KEY, "left").selectExpr(
        *PARTITION_KEY,
        "rel_path",
        """CASE WHEN verdict <> 'ok' OR action = 'rejected' THEN 'corrupt_file'
                WHEN action IS NOT NULL THEN 'loaded'
                WHEN reason = 'known_missing' THEN 'missing_file'
                WHEN status = 'failed' THEN reason
                ELSE 'upload_failed' END AS outcome""",
    )


class CleanedFileTables:
    """Cleaning results and rejected trips, stored with the mirror's state.

    ``files`` holds each raw file's ``verdict`` and the key and ``checksum`` of its cleaned copy
    (null if there is none). Its ``cleaning`` column identifies the plain Parquet folder of rejected
    trips. These folders are immutable, so a single commit to ``files`` atomically switches both the
    cleaned copy and its rejected trips.
    """

    def __init__(self, mirror: Mirror):
        self.spark = mirror.spark
        self.files = mirror.table("cleaned", _FILE_FIELDS, *PARTITION_KEY)
        self._folder = mirror.state / "rejected_trips"

    def rejected(self, partitions: Column | str = "true") -> DataFrame:
        """Return distinct rejected trips from each file's latest cleaning, with their ``rejection``.

        ``partitions`` is a predicate on the partition key that prunes the folders to scan.
        """
        latest_df = self.files.read().where(partitions).where("cleaning IS NOT NULL")
        # Safe to collect: one row per folder, fewer than the files Spark lists to plan the scan.
        folders = latest_df.select("cleaning").distinct().collect()
        reader = self.spark.read.schema(f"{_REJECTED_FIELDS}, cleaning string")
        if folders:
            reader = reader.option("basePath", self._folder.uri)
        stored_df = reader.parquet(
            *(literal_path(self._uri_of(*row)) for row in folders)
        )
        trips_df = stored_df.where(partitions).where("copies > 0")
        return trips_df.join(latest_df, [*PARTITION_KEY, "cleaning"], "left_semi").drop(
            "cleaning"
        )

    def refresh(
        self, raw_files_df: DataFrame, store: Store, prefix: str = CLEAN_PREFIX
    ) -> None:
        """Clean each partition's ``source`` object unless its ``raw_checksum`` is already processed.

        Each file is decoded once and its trips are shuffled once. If a file yields fewer trips than
        expected, its upload is aborted and only that file is inspected again.
        """
        processed_df = self.files.read().where(
            "checksum IS NOT NULL OR verdict NOT IN ('ok', 'absent')"
        )
        version = struct(*PARTITION_KEY, "raw_checksum").alias("version")
        pending_df = raw_files_df.select("*", version).join(
            processed_df.select(version), "version", "left_anti"
        )
        clean_key = concat(
            lit(key_lead(prefix)), build_partition_paths()["rel_path"]
        ).alias("object_key")
        files_df = materialize(
            repartition_work(pending_df, "source")
            .withColumn("found", inspection(store, "source"))
            .select(*PARTITION_KEY, "source", "raw_checksum", clean_key, "found.*")
        )
        while not files_df.isEmpty():
            receipts_df = self._write(
                _clean_and_upload(files_df.where("verdict = 'ok'"), store)
            )
            files_df = materialize(files_df.join(receipts_df, PARTITION_KEY, "left"))
            incomplete_df = files_df.where("missing <> 0").drop(
                "checksum", "missing", "cleaning"
            )
            staged, is_finished = run_concurrently(
                self.spark,
                partial(
                    self.files.stage, files_df.where("missing IS NULL OR missing = 0")
                ),
                incomplete_df.isEmpty,
            )
            self.files.commit(staged)
            if is_finished:
                return
            files_df = inspect_again(incomplete_df, store, is_short="true")

    def _write(self, results_df: DataFrame) -> DataFrame:
        """Write cleaning results to a new folder and read back each file's upload receipt."""
        cleaning_id = f"x{unique_name()}"
        uri = self._uri_of(cleaning_id)
        results_df.write.parquet(uri)
        stored_df = self.spark.read.schema(results_df.schema).parquet(literal_path(uri))
        receipts_df = stored_df.where("copies = 0").select(
            *PARTITION_KEY, "checksum", "missing"
        )
        return receipts_df.withColumn("cleaning", lit(cleaning_id))

    def _uri_of(self, cleaning_id: str) -> str:
        return (self._folder / f"cleaning={cleaning_id}").uri


class _IncompleteReadError(Exception):
    """Raised when a file yields fewer trips than the row count in its footer."""


class _FileChunk(NamedTuple):
    """One file's rows within a record batch. ``copies`` is the trip count before deduplication.

    If the chunk covers an entire small file, ``encoded`` holds its cleaned copy as Parquet bytes.
    """

    file: int
    header: dict | None
    copies: int
    rejected: pa.RecordBatch
    clean: pa.RecordBatch
    encoded: list[bytes] | None = None


def _clean_and_upload(valid_files_df: DataFrame, store: Store) -> DataFrame:
    """Upload clean trips and return rejected trips plus one receipt (``copies = 0``) per file."""
    headers_df = valid_files_df.select(
        *PARTITION_KEY, "verdict", "object_key", col("trips").alias("missing")
    )
    combined_df = read_trips(valid_files_df, store).unionByName(
        headers_df, allowMissingColumns=True
    )
    validated_df = judge_trips(
        repartition_work(combined_df, *PARTITION_KEY), "object_key", "missing"
    )
    # Sort each file's header first and its clean trips last, deterministically across task retries.
    row_type_order = map(asc_nulls_last, ("verdict", "rejection"))
    sorted_df = validated_df.sortWithinPartitions(
        *PARTITION_KEY, *row_type_order, *TRIP_COLUMNS
    )
    sorted_df = sorted_df.selectExpr("*", "string(NULL) AS checksum")

    def upload_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _coalesce_batches(_upload_cleaned_files(store, batches))

    return sorted_df.mapInArrow(upload_partition, sorted_df.schema)


def _upload_cleaned_files(
    store: Store, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Upload each file's cleaned copy, yielding the rejected trips and one receipt per file."""
    if (first_batch := next(batches, None)) is None:
        return
    receipts = []
    for _, chunks in groupby(
        _stretches(chain([first_batch], batches)), attrgetter("file")
    ):
        receipts.append((yield from _upload_cleaned_file(store, chunks)))
        if len(receipts) == _RECEIPTS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(receipts, first_batch.schema)
            receipts = []
    if receipts:
        yield pa.RecordBatch.from_pylist(receipts, first_batch.schema)


def _stretches(batches: Iterable[pa.RecordBatch]) -> Iterator[_FileChunk]:
    """Split batches into per-file chunks at the header rows.

    Counting, filtering and casting run once per batch, because per-call overhead would dominate
    for small files. All small files in a batch are also encoded in a single pass.
    """
    file_index = 0
    for batch in filter(len, batches):
        is_header, is_rejected = (
            np.asarray(batch[c].is_valid()) for c in ("verdict", "rejection")
        )
        is_clean = ~(is_header | is_rejected)
        headers = iter(batch.filter(is_header).to_pylist())
        rejected = batch.filter(is_rejected)
        clean = batch.select(TRIP_COLUMNS).filter(is_clean).cast(TRIP_SCHEMA)
        offsets = np.union1d(0, np.flatnonzero(is_header))
        raw_counts = np.add.reduceat(np.asarray(batch["copies"]), offsets).tolist()
        slices = _split_filtered_batch(
            rejected, is_rejected, offsets
        ), _split_filtered_batch(clean, is_clean, offsets)
        chunks = []
        for is_new_file, *fields in zip(
            is_header[offsets].tolist(), raw_counts, *slices
        ):
            file_index += is_new_file
            chunks.append(
                _FileChunk(file_index, next(headers) if is_new_file else None, *fields)
            )
        yield from list(map(_encode_chunk, chunks))


def _encode_chunk(stretch: _FileChunk) -> _FileChunk:
    if stretch.header and stretch.copies == stretch.header["missing"] < FEW_TRIPS:
        return stretch._replace(
            encoded=list(_encode_plain_parquet(filter(len, [stretch.clean])))
        )
    return stretch


def _split_filtered_batch(
    batch: pa.RecordBatch, mask: np.ndarray, offsets: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Split a ``batch`` already filtered by ``mask``, given ``offsets`` into the unfiltered batch."""
    counts = np.add.reduceat(mask, offsets, dtype=np.int64).tolist()
    return map(batch.slice, accumulate(counts, initial=0), counts)


def _upload_cleaned_file(
    store: Store, chunks: Iterator[_FileChunk]
) -> Generator[pa.RecordBatch, None, dict]:
    """Yield the rejected trips, stream the clean trips to the store, and return a receipt."""
    first_chunk = next(chunks)
    receipt = first_chunk.header
    encode = (
        _encode_plain_parquet if receipt["missing"] < FEW_TRIPS else _encode_parquet
    )

    def update_missing_count(stretch: _FileChunk) -> _FileChunk:
        receipt["missing"] -= stretch.copies
        return stretch

    def iter_clean_batches() -> Iterator[pa.RecordBatch]:
        yield from _coalesce_batches(
            c.clean for c in chain([chunk], counted_chunks) if c.clean.num_rows
        )
        if receipt["missing"]:
            raise _IncompleteReadError

    counted_chunks = map(update_missing_count, chain([first_chunk], chunks))
    for chunk in counted_chunks:
        if chunk.rejected.num_rows:
            yield chunk.rejected
        if chunk.clean.num_rows:
            break
    with suppress(OSError, _IncompleteReadError):
        payload = first_chunk.encoded or encode(iter_clean_batches())
        receipt["checksum"] = store.put(
            receipt["object_key"], payload, PARQUET_CONTENT_TYPE
        ).checksum
    deque(counted_chunks, 0)
    return receipt


def _encode_parquet(batches: Iterable[pa.RecordBatch]) -> Iterator[bytes]:
    """Encode batches as a Parquet file, yielding its bytes one row group at a time."""
    sink = io.BytesIO()
    with pq.ParquetWriter(sink, TRIP_SCHEMA) as writer:
        for batch in batches:
            writer.write_batch(batch)
            yield sink.getvalue()
            sink.seek(0)
            sink.truncate()
    yield sink.getvalue()


def _encode_plain_parquet(batches: Iterable[pa.RecordBatch]) -> Iterator[bytes]:
    """Encode a small Parquet file in one buffer, avoiding dictionary and statistics overhead."""
    sink = pa.BufferOutputStream()
    batches = list(batches)
    with pq.ParquetWriter(
        sink,
        TRIP_SCHEMA,
        compression=(
            "snappy" if sum(map(len, batches)) > _MAX_UNCOMPRESSED_TRIPS else "none"
        ),
        use_dictionary=False,
        write_statistics=False,
        store_schema=False,
    ) as writer:
        for batch in batches:
            writer.write_batch(batch)
    yield sink.getvalue().to_pybytes()


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in fill_batches(enumerate(batches)):
        yield (
            pa.concat_batches([batch for _, batch in group])
            if group[1:]
            else group[0][1]
        )

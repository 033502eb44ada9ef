"""Distributed listing of a directory tree.

Spark's built-in file sources are unsuitable: they collect the listing in a single process and skip
empty files and names that start with ``.`` or ``_``.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.pandas.types import from_arrow_type

from lakeferry.runtime import materialize, ship_package, repartition_work, union_all
from lakeferry.sources.folder import Entry, Folder

DESCENT_BUDGET = 2_000
BATCH_ROWS = 10_000

_ROW_TYPE = pa.struct(
    {"rel_path": pa.string(), "size_bytes": pa.int64(), "rest": pa.string()}
)


def list_files(
    spark: SparkSession,
    root: Folder,
    prefixes: Sequence[str] = ("",),
    descent_budget: int = DESCENT_BUDGET,
) -> DataFrame:
    """Eagerly list the regular files under ``root`` whose paths start with any of ``prefixes``.

    Returns ``rel_path`` and ``size_bytes``. The size is null if it would require a call per file.
    Prefixes are matched literally, and directories that cannot contain a match are pruned. A
    missing root returns no rows. Non-UTF-8 bytes in file names are backslash-escaped, so such files
    are listed but cannot be opened.

    Each pass distributes the pending directories across the cluster. A task lists its assigned
    directories, recurses for up to ``descent_budget`` more entries and defers the remaining
    directories to the next pass. Wide trees therefore fan out, while deep, narrow trees do not
    need one pass per level.
    """

    def to_row(entry: Entry) -> tuple:
        path = as_text(entry.rel_path)
        return (
            (None, None, f"{path}/")
            if entry.is_folder
            else (path, entry.size_bytes, None)
        )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        assigned_prefixes = (
            prefix for batch in batches for prefix in batch["rest"].to_pylist()
        )
        for rows in batched(
            map(to_row, _walk(root, assigned_prefixes, descent_budget)), BATCH_ROWS
        ):
            yield pa.RecordBatch.from_struct_array(pa.array(rows, _ROW_TYPE))

    return traverse_in_passes(
        spark,
        pa.array(remove_nested_prefixes(prefixes), pa.string()),
        scan_partition,
        _ROW_TYPE,
    )


def traverse_in_passes(
    spark: SparkSession,
    initial_items: pa.Array,
    scan_partition: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    row_type: pa.StructType,
) -> DataFrame:
    """Traverse from ``initial_items``, materializing each pass, and return the combined results.

    ``scan_partition`` receives work items in the ``rest`` column. Output rows with a non-null
    ``rest`` are work items for the next pass, and all other rows are results.
    """
    ship_package(spark)
    pass_dfs = []
    pending_df = spark.createDataFrame(pa.table({"rest": initial_items}))
    pending_df = repartition_work(pending_df) if len(initial_items) > 1 else pending_df
    while True:
        observation = Observation()
        scanned_df = pending_df.mapInArrow(scan_partition, from_arrow_type(row_type))
        pass_dfs.append(
            materialize(
                scanned_df.observe(observation, count("rest").alias("unvisited"))
            )
        )
        if not observation.get["unvisited"]:
            return union_all(pass_dfs).where("rest IS NULL").drop("rest")
        pending_df = repartition_work(
            pass_dfs[-1].where("rest IS NOT NULL").select("rest")
        )


def remove_nested_prefixes(prefixes: Iterable[str]) -> list[str]:
    """Deduplicate prefixes and drop any that are covered by a shorter prefix."""
    root_prefixes: list[str] = []
    for prefix in sorted(prefixes):
        if not (root_prefixes and prefix.startswith(root_prefixes[-1])):
            root_prefixes.append(prefix)
    return root_prefixes


def as_text(rel_path: str) -> str:
    return os.fsencode(rel_path).decode(errors="backslashreplace")


def _walk(root: Folder, prefixes: Iterable[str], budget: int) -> Iterator[Entry]:
    """Yield the matching files and any directories deferred to the next pass."""
    pending_folders: deque[Entry] = deque()

    def scan_prefix(prefix: str) -> Iterator[Entry]:
        for entry in root.entries(prefix.rpartition("/")[0]):
            if not entry.rel_path.startswith(prefix):
                continue
            if entry.is_folder and as_text(entry.rel_path) != entry.rel_path:
                yield from scan_prefix(f"{entry.rel_path}/")
            elif entry.is_folder and len(pending_folders) < budget:
                pending_folders.append(entry)
            else:
                yield entry

    for prefix in prefixes:
        yield from scan_prefix(prefix)
    while pending_folders and budget > 0:
        budget -= 1
        for entry in scan_prefix(f"{pending_folders.popleft().rel_path}/"):
            budget -= 1
            yield entry
    yield from pending_folders

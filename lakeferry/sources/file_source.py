"""A Spark data source that lists the files under a directory, with filter pushdown.

Unlike ``binaryFile``, it does not read file contents and it includes empty and hidden files.

Spark 4.1 reuses a reader, along with its pushed filters, for all later queries on the same loaded
DataFrame, which would make those queries miss files. Directory pruning is therefore only enabled
with the ``single_query`` option, which ``find_files`` sets.
"""

from __future__ import annotations

import os
import pickle
import zlib
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    EqualNullSafe,
    EqualTo,
    Filter,
    GreaterThan,
    GreaterThanOrEqual,
    In,
    InputPartition,
    LessThan,
    LessThanOrEqual,
    Not,
    StringStartsWith,
)

from lakeferry.runtime import materialize, ship_package, get_transfer_task_count
from lakeferry.sources.folder import Entry, Folder
from lakeferry.sources.listing import BATCH_ROWS, as_text

FORMAT = "lakeferry_files"

# Maximum number of entries to list during planning to find enough directories for the tasks.
PLANNING_BUDGET = 5_000

_FOLDERS_PER_TASK = 8


def register_file_source(spark: SparkSession) -> None:
    """Register the data source and enable filter pushdown for Python data sources."""
    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(FileSource)


def find_files(spark: SparkSession, root: Folder, condition: Column | str) -> DataFrame:
    """Return a materialized listing of the files under ``root``, filtered on ``rel_path``."""
    register_file_source(spark)
    options = {
        "folder": cloudpickle.dumps(root).hex(),
        "tasks": get_transfer_task_count(spark),
    }
    return materialize(
        spark.read.load(format=FORMAT, single_query=True, **options).where(condition)
    )


class FileSource(DataSource):
    """Lists the ``rel_path`` of every regular file under ``path``. ``tasks`` sets parallelism."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return "rel_path string"

    def reader(self, schema: object) -> FileReader:
        pickled_root = self.options.get("folder")
        root = (
            pickle.loads(bytes.fromhex(pickled_root))
            if pickled_root
            else Folder(self.options["path"])
        )
        pruning_enabled = self.options.get("single_query", "false").lower() == "true"
        return FileReader(root, int(self.options.get("tasks", 64)), pruning_enabled)


@dataclass
class ListingPartition(InputPartition):
    """The listing work for the partition with index ``nth``.

    ``entries`` are assigned to this partition only. ``wide`` holds the directories that hit the
    planning limit, whose entries are hash-partitioned across all tasks.
    """

    nth: int
    entries: list[Entry]
    wide: list[str]


class FileReader(DataSourceReader):
    def __init__(self, root: Folder, tasks: int, pruning_enabled: bool = False):
        self.root = root
        self.tasks = tasks
        self.may_skip = pruning_enabled
        self.filters = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Use filters for directory pruning only, and return them all for Spark to evaluate."""
        self.filters = list(filters) if self.may_skip else []
        return filters

    def partitions(self) -> list[ListingPartition]:
        """Expand directories breadth-first until there are enough to distribute across tasks."""
        files = []
        folders = deque([Entry("", True, None)])
        shared_folders = []
        budget = PLANNING_BUDGET
        while 0 < len(folders) < _FOLDERS_PER_TASK * self.tasks:
            folder = folders.popleft().rel_path
            entries = list(islice(self.root.entries(folder), budget))
            if (budget := budget - len(entries)) == 0:
                shared_folders.append(folder)
                continue
            for entry in filter(self._may_match, entries):
                (folders if entry.is_folder else files).append(entry)
        all_entries = [*folders, *files]
        num_partitions = (
            self.tasks if shared_folders else min(self.tasks, len(folders) + 1)
        )
        return [
            ListingPartition(i, all_entries[i::num_partitions], shared_folders)
            for i in range(num_partitions)
        ]

    def read(self, partition: ListingPartition) -> Iterator[pa.RecordBatch]:
        def iter_paths() -> Iterator[str]:
            yield from self._files(partition.entries)
            for entry in (
                entry
                for folder in partition.wide
                for entry in self.root.entries(folder)
            ):
                if (
                    zlib.crc32(os.fsencode(entry.rel_path)) % self.tasks
                    == partition.nth
                ):
                    yield from self._files([entry])

        for batch in batched(map(as_text, iter_paths()), BATCH_ROWS):
            yield pa.record_batch({"rel_path": batch})

    def _files(self, entries: Iterable[Entry]) -> Iterator[str]:
        for entry in filter(self._may_match, entries):
            if entry.is_folder:
                yield from self._files(self.root.entries(entry.rel_path))
            else:
                yield entry.rel_path

    def _may_match(self, entry: Entry) -> bool:
        folder_prefix = entry.is_folder and f"{as_text(entry.rel_path)}/"
        return not folder_prefix or all(
            prefix_may_match(folder_prefix, condition) for condition in self.filters
        )


def prefix_may_match(path_prefix: str, condition: Filter) -> bool:
    """Return False if no path starting with ``path_prefix`` can satisfy the filter."""
    match condition:
        case StringStartsWith(value=str(filter_prefix)):
            return filter_prefix.startswith(path_prefix) or path_prefix.startswith(
                filter_prefix
            )
        case Not(child=StringStartsWith(value=str(filter_prefix))):
            return not path_prefix.startswith(filter_prefix)
        case EqualTo(value=str(path)) | EqualNullSafe(value=str(path)):
            return path.startswith(path_prefix)
        case In(value=paths):
            return any(path and path.startswith(path_prefix) for path in paths)
        case GreaterThan(value=str(bound)) | GreaterThanOrEqual(value=str(bound)):
            return path_prefix >= bound[: len(path_prefix)]
        case LessThan(value=str(bound)) | LessThanOrEqual(value=str(bound)):
            return path_prefix < bound
    return True

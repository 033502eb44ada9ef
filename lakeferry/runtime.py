"""How jobs use the cluster: shared scratch space, task counts and calls made on executors."""

from __future__ import annotations

import atexit
import tempfile
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import reduce, wraps
from importlib import resources
from importlib.resources.abc import Traversable
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import SparkFiles, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from lakeferry.sources.folder import Folder, literal_path, unique_name

CHECKPOINT_DIR = "spark.checkpoint.dir"
TRANSFER_TASKS = "spark.lakeferry.transferTasks"

_lock = threading.RLock()
_scratch_roots: dict[tuple[str, str | None], Folder] = {}
_shipped_app_ids: set[str] = set()
_scoped_scratch: ContextVar[Folder | None] = ContextVar("scoped_scratch", default=None)


def create_scratch_folder(spark: SparkSession, label: str) -> Folder:
    """A new folder below ``spark.checkpoint.dir``. It is removed when the program exits."""
    return _get_scratch_root(spark).make_scratch(label)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Remove the scratch data made within the block at its end, for programs that run for long."""
    folder = create_scratch_folder(spark, "scope")
    outer = _scoped_scratch.set(folder)
    try:
        yield
    finally:
        _scoped_scratch.reset(outer)
        folder.discard()


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Evaluate ``rows`` once into a table in shared scratch space and read it back.

    The result outlives any executor, does not repeat side effects when it is used again, and has
    a measured size from which Spark chooses how to join it.
    """
    spark = rows.sparkSession
    uri = (_get_scratch_root(spark) / f"table-{unique_name()}").uri
    rows.write.parquet(uri, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(literal_path(uri))


def execute(rows: DataFrame) -> None:
    """Evaluate every column of ``rows`` for its side effects."""
    rows.write.format("noop").mode("append").save()


def get_transfer_task_count(spark: SparkSession) -> int:
    """How many tasks share a stage of file work; ``spark.lakeferry.transferTasks`` overrides it.

    A cluster gets several tasks per core, so that uneven files and late executors even out.
    """
    if configured := spark.conf.get(TRANSFER_TASKS, None):
        return int(configured)
    cores = spark.sparkContext.defaultParallelism
    if is_local_mode(spark):
        return cores
    return max(4 * cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def repartition_work(
    rows: DataFrame, *keys: str, tasks: int | None = None
) -> DataFrame:
    """Distribute a work list over the cluster.

    Its rows are tiny and the files behind them are not, so Spark's own sizing by bytes would
    leave nearly all of the work to one task.
    """
    # Spark drops a repartition that equals the shuffle before it, and then sizes that one by
    # bytes after all. Naming the keys twice makes it differ and still groups the rows by them.
    return rows.repartition(
        tasks or get_transfer_task_count(rows.sparkSession), *keys, *keys
    )


def call_udf_per_row(
    function: Callable, returns: str, *arguments: Column | str
) -> Column:
    """A column that makes one storage or network call per row, fed in Arrow batches.

    Rows whose first argument is null give null without a call. The column is marked
    non-deterministic so that the optimizer neither repeats nor moves it.
    """

    @wraps(function, ["__name__"], [])
    def row_by_row(*columns: Sequence) -> Iterable:
        return map(function, *columns)

    return call_udf_per_batch(row_by_row, returns, *arguments)


def call_udf_per_batch(
    function: Callable, returns: str, *arguments: Column | str
) -> Column:
    """Like ``on_executors``, for a function that takes whole columns and gives a result per row."""
    ship_package(SparkSession.active())
    result_type = DataType.fromDDL(returns)
    arrow_type = to_arrow_type(result_type)

    def call(*columns: pa.Array) -> pa.Array:
        is_due = columns[0].is_valid()
        results = iter(
            function(*(column.filter(is_due).to_pylist() for column in columns))
        )
        return pa.array(
            [next(results) if due else None for due in is_due.to_pylist()], arrow_type
        )

    call.__name__ = function.__name__
    return arrow_udf(call, result_type).asNondeterministic()(*arguments)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions side by side and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        running = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [action.result() for action in running]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Change settings for the length of the block. All threads that use the session see this."""
    before = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per application.

    The archive goes among Spark's own files, from where Spark serves it to every executor.
    """
    context = spark.sparkContext
    with _lock:
        if context.applicationId in _shipped_app_ids:
            return
        archive = SparkFiles.get(f"{__package__}-{unique_name()}.zip")
        with zipfile.ZipFile(archive, "w") as bundle:
            for name, source in _iter_module_sources(
                resources.files(__package__), __package__
            ):
                bundle.writestr(name, source)
        context.addPyFile(archive)
        _shipped_app_ids.add(context.applicationId)


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def _iter_module_sources(item: Traversable, name: str) -> Iterator[tuple[str, bytes]]:
    if item.is_dir():
        for child in item.iterdir():
            yield from _iter_module_sources(child, f"{name}/{child.name}")
    elif name.endswith(".py"):
        yield name, item.read_bytes()


def _get_scratch_root(spark: SparkSession) -> Folder:
    return _scoped_scratch.get() or _get_application_scratch(spark)


def _get_application_scratch(spark: SparkSession) -> Folder:
    configured = spark.conf.get(CHECKPOINT_DIR, None)
    key = (spark.sparkContext.applicationId, configured)
    with _lock:
        if key not in _scratch_roots:
            _scratch_roots[key] = _resolve_checkpoint_folder(
                spark, configured
            ).make_scratch(__package__)
            atexit.register(_scratch_roots[key].discard)
        return _scratch_roots[key]


def _resolve_checkpoint_folder(spark: SparkSession, configured: str | None) -> Folder:
    """The shared folder as Spark resolves it, so that a bare path means the default filesystem."""
    context = spark.sparkContext
    current = context.getCheckpointDir()
    if configured and not (current and urlsplit(configured).path in current):
        context.setCheckpointDir(configured)
    elif not current:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        local = tempfile.TemporaryDirectory(
            prefix=f"{__package__}-", ignore_cleanup_errors=True
        )
        atexit.register(local.cleanup)
        context.setCheckpointDir(local.name)
    return Folder(context.getCheckpointDir())

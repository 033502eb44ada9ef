"""Test helpers for building small mirrors and snapshots and comparing results."""

import hashlib
import math
import tracemalloc
import uuid
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from lakeferry.sources.origin import RecordedOrigin
from lakeferry.sources.snapshot import SCHEMAS


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def path(month: int, dataset: str = "yellow", year: int = 2024) -> str:
    return f"{dataset}/{dataset}_tripdata_{year}-{month:02d}.parquet"


def url(month: int, dataset: str = "yellow", year: int = 2024) -> str:
    return f"https://origin.example/trip-data/{dataset}_tripdata_{year}-{month:02d}.parquet"


def arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts, treating missing dict keys as null.

    ``schema`` is either a DDL string or the name of a snapshot table.
    """
    fields = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_struct_array(pa.array(rows, pa.struct(fields)))


def table(spark, schema: str, rows):
    return spark.createDataFrame(arrow_table(schema, rows), SCHEMAS.get(schema, schema))


def answer(
    month: int, content=None, status=200, error=None, run=1, **partition
) -> dict:
    return {
        "url": url(month, **partition),
        "from_run": run,
        "http_status": status,
        "error_class": error,
        "content": content,
    }


def make_recorded_origin(spark, *responses: dict) -> RecordedOrigin:
    return RecordedOrigin(table(spark, "origin_responses", list(responses)))


def write_tree(folder, files: dict[str, bytes]) -> None:
    for rel_path, content in files.items():
        target = Path(folder.path, rel_path)
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(content)


def read_tree(folder) -> dict[str, bytes]:
    root = Path(folder.path)
    return {
        str(p.relative_to(root)): p.read_bytes() for p in root.rglob("*") if p.is_file()
    }


def as_dict(df, key_col: str, *value_cols: str) -> dict:
    """Collect rows into a dict keyed by the unique ``key_col``.

    Multiple value columns are returned as a tuple.
    """
    rows = df.select(key_col, *value_cols).collect()
    result = {
        row[0]: row[1] if len(value_cols) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(result) == len(rows), f"{key_col} repeats"
    return result


def column(df, name: str) -> list:
    return sorted(row[0] for row in df.select(name).collect())


def connect_snapshot(snapshot_dir):
    """Return a DuckDB connection with a view for each snapshot table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{snapshot_dir}/{name}.parquet'"
        )
    return connection


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, with a small tolerance for floats."""

    def sort_rows(rows):
        def sort_key(row):
            return [
                repr(round(value, 4) if isinstance(value, float) else value)
                for value in row
            ]

        return sorted(map(tuple, rows), key=sort_key)

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-6)
        return left == right

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(expected)


def measure_peak_memory(func) -> int:
    """Return the peak memory, in bytes, used by Python objects and arrays while ``func`` runs."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@contextmanager
def shuffled_rows(spark):
    """Yield a list that is filled on exit with the shuffle write record count of each stage."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    counts = []
    sc.setJobGroup(job_group, "measured")
    try:
        yield counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stages = {}
    for job in map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group)):
        retained = dict(_retained_stages(status_store, job.stageIds))
        completed = sum(
            stage.status().name() == "COMPLETE" for stage in retained.values()
        )
        assert (
            completed >= status_store.job(job.jobId).numCompletedStages()
        ), "A stage that ran is lost"
        stages |= retained
    counts.extend(stage.shuffleWriteRecords() for stage in stages.values())


def _retained_stages(status_store, stage_ids):
    """Yield the ID and last attempt of each stage still in the status store.

    In a long session Spark evicts stages, starting with skipped ones regardless of their age.
    """
    for stage_id in stage_ids:
        try:
            yield stage_id, status_store.lastStageAttempt(stage_id)
        except Py4JJavaError as error:
            if "No stage with id" not in str(error):
                raise

"""Predefined jobs and reports over a snapshot. Each takes ``(spark, snapshot_dir)``.

Reports read the snapshot's tables directly. Jobs that transfer files run in a sandbox restored
from those tables and return its resulting state.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

_TOPICS = ("catalog", "ingest", "publish", "state", "storage", "logs", "streams")


def get_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries (the public functions of this package's topic modules), keyed by name."""
    return {
        name: function
        for module in (import_module(f"{__package__}.{topic}") for topic in _TOPICS)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_equivalent_sql(name: str) -> str | None:
    """Return a query's equivalent DuckDB SQL over the snapshot's tables, or None if it has none."""
    sql_dir = resources.files(__package__) / "sql"
    query_file = sql_dir / f"{name}.sql"
    if not query_file.is_file():
        return None
    shared_sql = (sql_dir / "shared_terms.sql").read_text("utf-8")
    return f"{shared_sql}SELECT * FROM (\n{query_file.read_text('utf-8')})"

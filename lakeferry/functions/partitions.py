"""Build and parse the paths and URLs of monthly partitions.

A partition is keyed by ``data_type`` (its dataset), ``year`` and ``month``. Its file is named
``<data_type>_tripdata_<year>-<MM>.parquet``, stored in the ``<data_type>`` directory and served
directly under the origin's base URL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    floor,
    left,
    length,
    lit,
    make_date,
    pmod,
    substring,
    substring_index,
    when,
)

DEFAULT_BASE_URL = "https://origin.example/trip-data"
PARTITION_KEY = ["data_type", "year", "month"]
PARTITION_FIELDS = "data_type string, year int, month int"

_FILENAME_SUFFIX_PATTERN = r"_tripdata_[0-9]{4}-(?:0[1-9]|1[0-2])\.parquet"
_FILENAME_SUFFIX_LENGTH = len("_tripdata_YYYY-MM.parquet")


def build_partition_paths(base_url: str = DEFAULT_BASE_URL) -> dict[str, Column]:
    """Build ``filename``, ``rel_path`` and ``url`` from the partition key columns."""
    filename = expr(
        "concat(data_type, '_tripdata_', year, '-', lpad(month, 2, '0'), '.parquet')"
    )
    return {
        "filename": filename,
        "rel_path": concat("data_type", lit("/"), filename),
        "url": concat(lit(f"{base_url}/"), filename),
    }


def is_partition_path(path: Column, suffix: str = "") -> Column:
    """Return whether ``path`` is exactly a partition's relative path followed by ``suffix``."""
    return path.rlike(rf"\A([^/]++)/\1{_FILENAME_SUFFIX_PATTERN}\Q{suffix}\E\z")


def parse_partition_path(rel_path: Column) -> dict[str, Column]:
    """Extract the partition key columns. ``rel_path`` must be a partition path or null."""
    return {
        "data_type": substring_index(rel_path, "/", 1),
        "year": substring(rel_path, -len("YYYY-MM.parquet"), 4).try_cast("int"),
        "month": substring(rel_path, -len("MM.parquet"), 2).try_cast("int"),
    }


def url_to_path(url: Column, base_url: str = DEFAULT_BASE_URL) -> Column:
    """Return the relative path for a partition URL, or null for any other URL."""
    filename = substring_index(url, "/", -1)
    data_type = left(filename, length(filename) - _FILENAME_SUFFIX_LENGTH)
    is_partition = url.rlike(rf"\A\Q{base_url}\E/[^/]+{_FILENAME_SUFFIX_PATTERN}\z")
    return when(is_partition, concat(data_type, lit("/"), filename))


def path_to_url(rel_path: Column, base_url: str = DEFAULT_BASE_URL) -> Column:
    """Return the URL of the partition at ``rel_path``."""
    return concat(lit(f"{base_url}/"), substring_index(rel_path, "/", -1))


def month_number() -> Column:
    """Combine ``year`` and ``month`` into a month index that is consecutive across years."""
    return expr("12L * year + month - 1")


def month_start_date(month_index: Column) -> Column:
    """Return the first day of the month for an index produced by ``month_number``."""
    return make_date(floor(month_index / 12), pmod(month_index, 12) + 1, lit(1))

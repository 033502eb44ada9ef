"""Expand ingest requests into monthly partitions.

A request has ``request_id``, ``data_types``, ``from_year``, ``to_year``, ``max_entries`` and
``run_mode``. It covers all twelve months of each dataset and year; the year range is inclusive.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from lakeferry.functions.partitions import DEFAULT_BASE_URL, build_partition_paths
from lakeferry.functions.times import utc_now
from lakeferry.runtime import repartition_work

# Defaults for requests that omit the datasets or the start year.
DEFAULT_DATASETS = ("fhv", "fhvhv", "green", "yellow")
FIRST_YEAR = 2009

INCREMENTAL, FULL = "incremental", "full"


def create_request_df(
    spark: SparkSession,
    datasets: Iterable[str] | None = None,
    from_year: int | None = None,
    to_year: int | None = None,
    max_entries: int | None = None,
    mode: str = INCREMENTAL,
) -> DataFrame:
    """Build a single-row request DataFrame from the arguments."""
    if (max_entries or 0) < 0:
        raise ValueError(f"max_entries must not be negative, got {max_entries}")
    dataset_names = [datasets] if isinstance(datasets, str) else list(datasets or ())
    return spark.range(0, 1, numPartitions=1).select(
        col("id").alias("request_id"),
        lit(dataset_names).cast("array<string>").alias("data_types"),
        lit(from_year).cast("int").alias("from_year"),
        lit(to_year).cast("int").alias("to_year"),
        lit(max_entries).cast("int").alias("max_entries"),
        lit(mode).cast("string").alias("run_mode"),
    )


def count_request_partitions(
    requests: DataFrame, latest_year: int | None = None
) -> DataFrame:
    """Fill in each request's defaults and count its partitions without generating them.

    Null, empty and duplicate dataset names are dropped. If null or 0, ``from_year`` defaults to
    ``FIRST_YEAR`` and ``to_year`` to ``latest_year`` (the current year if not given). A reversed
    year range has no partitions, a negative limit is flagged as ``rejected``, and any mode other
    than exactly "full" is treated as incremental.
    """
    default_datasets_sql = ", ".join(f"'{name}'" for name in DEFAULT_DATASETS)
    return (
        requests.selectExpr(
            "request_id",
            "sort_array(array_except(data_types, array('', NULL))) AS given",
            f"if(from_year <> 0, from_year, {FIRST_YEAR}) AS first_year",
            f"if(to_year <> 0, to_year, {latest_year or utc_now().year}) AS last_year",
            "coalesce(max_entries, 0) AS max_entries",
            f"if(run_mode = '{FULL}', '{FULL}', '{INCREMENTAL}') AS effective_mode",
        )
        .selectExpr(
            "*",
            f"if(size(given) > 0, given, array({default_datasets_sql})) AS names",
            "greatest(bigint(last_year) - first_year + 1, 0) AS years",
        )
        .selectExpr("*", "12 * years * size(names) AS unlimited_entries")
        .selectExpr(
            "request_id",
            "names",
            "first_year",
            "years",
            "bigint(size(names)) AS datasets",
            "unlimited_entries",
            "max_entries < 0 AS rejected",
            """if(max_entries = 0, unlimited_entries,
                  least(greatest(max_entries, 0), unlimited_entries)) AS entries""",
            "effective_mode",
        )
    )


def expand_requests(
    requests: DataFrame,
    latest_year: int | None = None,
    base_url: str = DEFAULT_BASE_URL,
) -> DataFrame:
    """Return one row per request and partition, with the partition's path columns.

    ``position`` numbers a request's partitions by dataset, year and month. It is computed
    arithmetically, which avoids sorting and generating rows beyond the request's limit.
    """
    datasets = repartition_work(
        _explode_datasets(requests, latest_year), "request_id", "data_type"
    )
    return (
        _explode_months(_explode_years(datasets))
        .selectExpr(
            "request_id",
            "effective_mode",
            "earlier + 12 * (year - first_year) + month AS position",
            "data_type",
            "year",
            "month",
        )
        .withColumns(build_partition_paths(base_url))
    )


def get_requested_partitions(
    requests: DataFrame,
    latest_year: int | None = None,
    base_url: str = DEFAULT_BASE_URL,
) -> DataFrame:
    """Return the distinct partitions across all requests, with their path columns.

    A request always covers the first N months of a year, so overlaps are deduplicated per year,
    before exploding into months multiplies the row count by twelve.
    """
    years = _explode_years(_explode_datasets(requests, latest_year))
    distinct_years = years.groupBy("data_type", "year").agg(
        expr("max(months) AS months")
    )
    return (
        _explode_months(distinct_years)
        .drop("months")
        .withColumns(build_partition_paths(base_url))
    )


def _explode_datasets(requests: DataFrame, latest_year: int | None) -> DataFrame:
    """Explode requests by dataset, with a partition offset (``earlier``) and count (``wanted``)."""
    return (
        count_request_partitions(requests, latest_year)
        .selectExpr("*", "posexplode(names) AS (rank, data_type)")
        .selectExpr(
            "request_id",
            "effective_mode",
            "data_type",
            "first_year",
            "12 * years * rank AS earlier",
            "least(12 * years, entries - 12 * years * rank) AS wanted",
        )
        .where("wanted > 0")
    )


def _explode_years(datasets: DataFrame) -> DataFrame:
    return datasets.selectExpr(
        "*",
        "explode(sequence(first_year, int(first_year + (wanted - 1) div 12))) AS year",
    ).selectExpr("*", "int(least(12, wanted - 12 * (year - first_year))) AS months")


def _explode_months(years: DataFrame) -> DataFrame:
    return years.selectExpr("*", "explode(sequence(1, months)) AS month")

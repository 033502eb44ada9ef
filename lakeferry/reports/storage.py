"""Storage reports: folder usage, duplicate files, size outliers and growth forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from lakeferry.functions.partitions import month_start_date, month_number
from lakeferry.functions.paths import (
    DEFAULT_PREFIX,
    is_backup_or_temp_path,
    object_key_to_path,
)
from lakeferry.operators.files import filter_partition_files

OUTLIER_FACTOR = 2


def union_inventories(files: DataFrame, objects: DataFrame) -> DataFrame:
    """Union the landing folder and store inventories, keyed by ``place`` and ``path``."""
    common_cols = ("size_bytes", "checksum")
    return files.selectExpr(
        "'landing' AS place", "rel_path AS path", *common_cols
    ).unionByName(
        objects.selectExpr("'store' AS place", "object_key AS path", *common_cols)
    )


def compute_folder_usage(inventory: DataFrame) -> DataFrame:
    """Compute recursive file counts and sizes per ``place`` and folder. The root is ``""``.

    Files are pre-aggregated by parent folder, so only those totals fan out to the ancestors.
    """
    leftover_bytes = when(
        is_backup_or_temp_path(col("path")), col("size_bytes")
    ).otherwise(0)
    parent = (
        "left(path, length(path) - length(substring_index(path, '/', -1))) AS parent"
    )
    parent_totals = inventory.groupBy("place", expr(parent)).agg(
        expr("count(*) AS files"),
        expr("sum(size_bytes) AS total_bytes"),
        expr("max(size_bytes) AS largest_bytes"),
        F.sum(leftover_bytes).alias("leftover_bytes"),
    )
    folder = "if(depth = 0, '', substring_index(parent, '/', depth) || '/') AS folder"
    return (
        parent_totals.selectExpr(
            "*", "explode(sequence(0, regexp_count(parent, '/'))) AS depth"
        )
        .groupBy("place", expr(folder))
        .agg(
            expr("sum(files) AS files"),
            expr("sum(total_bytes) AS total_bytes"),
            expr("max(largest_bytes) AS largest_bytes"),
            expr("sum(leftover_bytes) AS leftover_bytes"),
        )
    )


def find_duplicate_files(inventory: DataFrame) -> DataFrame:
    """Find files with identical content within each ``place`` and report the wasted bytes."""
    return (
        inventory.groupBy("place", "checksum", "size_bytes")
        .agg(
            expr("count(*) AS copies"),
            expr("size_bytes * (count(*) - 1) AS wasted_bytes"),
            expr("min(path) AS first_path"),
            expr("max(path) AS last_path"),
        )
        .where("copies > 1")
    )


def find_size_outliers(
    objects: DataFrame, prefix: str = DEFAULT_PREFIX, factor: float = OUTLIER_FACTOR
) -> DataFrame:
    """Find published monthly files over ``factor`` times larger or smaller than the dataset median.

    An exact median is cheap here because a dataset has one file per month.
    """
    size = col("size_bytes")
    median = col("median_bytes")
    flag = when(size * factor < median, "too_small").when(
        size > median * factor, "too_large"
    )
    return (
        filter_partition_files(objects, object_key_to_path(prefix))
        .selectExpr(
            "object_key",
            "data_type",
            "size_bytes",
            "median(size_bytes) OVER (PARTITION BY data_type) AS median_bytes",
        )
        .withColumn("flag", flag)
        .where("flag IS NOT NULL")
    )


def forecast_growth(objects: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Forecast the bytes each dataset adds over the next month and year by linear regression."""
    trends = (
        filter_partition_files(
            objects.where("size_bytes > 0"), object_key_to_path(prefix)
        )
        .withColumn("x", month_number())
        .groupBy("data_type")
        .agg(
            expr("count(*) AS files"),
            month_start_date(F.max("x")).alias("last_month"),
            expr("coalesce(regr_slope(size_bytes, x), 0) AS slope"),
            expr("avg(size_bytes) AS mean_bytes"),
            expr("max(x) - avg(x) AS past_mean"),
        )
    )
    forecasts = "transform(sequence(1, 12), n -> greatest(mean_bytes + slope * (past_mean + n), 0))"
    return trends.withColumn("forecasts", expr(forecasts)).selectExpr(
        "data_type",
        "files",
        "last_month",
        "forecasts[0] AS next_month_bytes",
        "aggregate(forecasts, 0D, (total, bytes) -> total + bytes) AS next_year_bytes",
    )

"""Summary reports over the error log."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

FREQUENT_URL_THRESHOLD = 0.002


def summarize_daily_errors(records: DataFrame) -> DataFrame:
    """Count records, distinct URLs and first-seen URLs per day, dataset and error type.

    Also adds a rolling 7-day record count. Both windows run over rows pre-aggregated by day, so
    a hot URL cannot skew them.
    """
    daily_urls = records.groupBy(
        expr("date(logged_at) AS log_date"),
        expr("coalesce(data_type, '') AS data_type"),
        "error_type",
        "url",
    ).agg(expr("count(*) AS records"))
    window_7d = """PARTITION BY data_type, error_type ORDER BY unix_date(log_date)
              RANGE BETWEEN 6 PRECEDING AND CURRENT ROW"""
    return (
        daily_urls.selectExpr(
            "*", "min(log_date) OVER (PARTITION BY error_type, url) AS first_date"
        )
        .groupBy("log_date", "data_type", "error_type")
        .agg(
            expr("sum(records) AS records"),
            expr("count(*) AS urls"),
            expr("count_if(log_date = first_date) AS first_time_urls"),
        )
        .selectExpr("*", f"sum(records) OVER ({window_7d}) AS records_7d")
    )


def find_frequent_urls(
    records: DataFrame, threshold: float = FREQUENT_URL_THRESHOLD
) -> DataFrame:
    """Estimate which URLs account for at least a ``threshold`` fraction of each error type.

    Each task emits one frequent-items sketch per type, so the shuffle does not grow with the
    number of URLs. No URL below half of ``threshold`` is returned, and the count error is less
    than a quarter of ``threshold`` times the type's record count.
    """
    top_k = math.ceil(2 / threshold)
    # With n counters, the sketch's error is at most 3.5 / n of the input size.
    num_counters = math.ceil(16 / threshold)
    return (
        records.groupBy("error_type")
        .agg(
            expr(f"approx_top_k(url, {top_k}, {num_counters}) AS top"),
            expr("count(*) AS type_records"),
        )
        .selectExpr("error_type", "inline(top) AS (url, records)", "type_records")
        .where(col("records") >= 0.75 * threshold * col("type_records"))
    )

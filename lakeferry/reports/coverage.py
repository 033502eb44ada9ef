"""Mirror coverage reports. Window partitions stay small, as a dataset has one row per month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from lakeferry.functions.partitions import month_start_date, month_number
from lakeferry.operators.joins import add_membership_flags

PARTITION_STATES = ("published", "landed", "known_missing", "pending")


def classify_partitions(
    partitions: DataFrame, manifest: DataFrame, files: DataFrame, missing: DataFrame
) -> DataFrame:
    """Assign each distinct partition the first matching state in ``PARTITION_STATES``.

    The ``held`` flag is true if the partition is published or landed.
    """
    flagged = add_membership_flags(
        partitions, "rel_path", published=manifest, landed=files
    )
    return add_membership_flags(flagged, "url", known_missing=missing).select(
        "data_type",
        "year",
        month_number().alias("month_number"),
        expr("published OR landed AS held"),
        expr("""CASE WHEN published THEN 'published'
                    WHEN landed THEN 'landed'
                    WHEN known_missing THEN 'known_missing'
                    ELSE 'pending' END AS state"""),
    )


def summarize_coverage(states: DataFrame) -> DataFrame:
    """Return state counts and the latest available month per dataset-year, dataset and overall."""
    stacked = states.selectExpr(
        """stack(3, 'year', data_type, year, 'dataset', data_type, NULL, 'all', NULL, NULL)
           AS (level, data_type, year)""",
        "state",
        "if(held, month_number, NULL) AS held_month",
    )
    # Unlike a rollup, this keeps the overall row when there are no partitions.
    overall = states.sparkSession.sql("SELECT 'all' AS level")
    return (
        stacked.unionByName(overall, allowMissingColumns=True)
        .groupBy("level", "data_type", "year")
        .agg(
            expr("count(state) AS expected"),
            *(
                expr(f"count_if(state = '{state}') AS {state}")
                for state in PARTITION_STATES
            ),
            month_start_date(F.max("held_month")).alias("latest_month"),
        )
    )


def find_coverage_gaps(states: DataFrame) -> DataFrame:
    """Return one row per range of consecutive missing months in each dataset.

    A gap is ``interior`` if the dataset has an available month both before and after it.
    """
    available_month = "if(held, month_number, NULL)"
    missing_months = states.selectExpr(
        "*",
        f"min({available_month}) OVER (PARTITION BY data_type) AS first_held",
        f"max({available_month}) OVER (PARTITION BY data_type) AS last_held",
    ).where("NOT held")
    # Gaps and islands: month number minus row number is constant across consecutive months.
    gap = "month_number - row_number() OVER (PARTITION BY data_type ORDER BY month_number) AS gap"
    return (
        missing_months.selectExpr("*", gap)
        .groupBy("data_type", "gap")
        .agg(
            month_start_date(F.min("month_number")).alias("first_month"),
            month_start_date(F.max("month_number")).alias("last_month"),
            expr("count(*) AS months"),
            expr("count_if(state = 'known_missing') AS known_missing_months"),
            expr(
                "any(month_number BETWEEN first_held AND last_held) IS TRUE AS interior"
            ),
        )
        .drop("gap")
    )

"""Approximate daily metrics over the transfer log, computed with fixed-size sketches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from lakeferry.reports.runs import IS_TRANSFER
from lakeferry.sources.folder import Location
from lakeferry.sources.table import Table

# 2**14 registers take at most 16 KiB and give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


class ActiveFileSketches:
    """HyperLogLog sketches of file paths per stage and day, mergeable over any date range."""

    def __init__(self, spark: SparkSession, location: Location):
        schema = "stage string, event_date date, sketch binary"
        self.sketches = Table(spark, location, schema, ["stage", "event_date"])

    def add(self, transfer_log: DataFrame) -> None:
        """Merge events into the sketches. Safe for late-arriving and duplicate events."""
        new_sketches = transfer_log.groupBy(
            "stage", expr("date(event_at) AS event_date")
        ).agg(expr(f"hll_sketch_agg(xxhash64(rel_path), {_HLL_LG_CONFIG_K}) AS sketch"))
        grouped = new_sketches.unionByName(self.sketches.read()).groupBy(
            *self.sketches.key
        )
        self.sketches.overwrite(grouped.agg(expr("hll_union_agg(sketch) AS sketch")))

    def daily(self) -> DataFrame:
        """Estimate daily and rolling 7-day distinct files per stage, for each day with events."""
        estimate_template = "hll_sketch_estimate(hll_union_agg(sketch) {})"
        return (
            self.sketches.read()
            .selectExpr("*", "explode(sequence(0, 6)) AS age")
            .groupBy("stage", expr("date_add(event_date, age) AS event_date"))
            .agg(
                expr(estimate_template.format("FILTER (WHERE age = 0)")).alias("files"),
                expr(estimate_template.format("")).alias("files_7d"),
            )
            .where("files > 0")
        )

    def between(self, start_date: date, end_date: date) -> DataFrame:
        """Estimate distinct ``files`` per stage over an inclusive date range."""
        sketches = self.sketches.read().where(
            col("event_date").between(start_date, end_date)
        )
        file_count = expr("hll_sketch_estimate(hll_union_agg(sketch)) AS files")
        return sketches.groupBy("stage").agg(file_count)


def transfer_time_quantiles(transfer_log: DataFrame) -> DataFrame:
    """Return the count, approximate p50/p90/p99 and max of transfer times per stage and day."""
    transfers = (
        transfer_log.where(f"{IS_TRANSFER} AND duration_ms IS NOT NULL")
        .selectExpr("event_id", "stage", "date(event_at) AS event_date", "duration_ms")
        .distinct()
    )
    quantiles = (
        f"percentile_approx(duration_ms, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})"
    )
    return transfers.groupBy("stage", "event_date").agg(
        expr("count(*) AS transfers"),
        *(
            expr(f"{quantiles}[{index}] AS p{q}_ms")
            for index, q in enumerate((50, 90, 99))
        ),
        expr("max(duration_ms) AS max_ms"),
    )

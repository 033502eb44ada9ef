"""Simple predictive models for transfers. Each is a DataFrame fitted with one aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from lakeferry.operators.joins import lookup_join
from lakeferry.operators.ordering import OrderedGroups
from lakeferry.reports.runs import IS_TRANSFER

# Order matters: each feature uses the previous estimate as a prior, weighted by this pseudo-count.
_FEATURE_PRIORS = {"reason": 0, "failed_before": 20, "detail": 20}


def build_failure_examples(transfer_log: DataFrame) -> DataFrame:
    """Build one training example, with features and a label, per failed download.

    The label ``failed_again`` and its observation time ``next_at`` are null until the file has a
    later ingest event.
    """
    events = transfer_log.where("stage = 'ingest'").selectExpr(
        "event_id",
        "rel_path",
        "event_at",
        "status = 'failed' AS failed",
        "reason",
        "detail",
    )
    return (
        OrderedGroups.of(events, ["rel_path"], ["event_at", "event_id"])
        .with_previous("failed_before", "failed")
        .with_next("next", "struct(failed, event_at)")
        .rows.where("failed")
        .selectExpr(
            "event_id",
            "rel_path",
            "event_at",
            "reason",
            "failed_before IS TRUE AS failed_before",
            "detail",
            "next.failed AS failed_again",
            "next.event_at AS next_at",
        )
    )


def fit_repeat_failures(examples: DataFrame) -> DataFrame:
    """Count labelled examples (``cases``) and repeat failures for each feature combination."""
    return (
        examples.where("failed_again IS NOT NULL")
        .groupBy(*_FEATURE_PRIORS)
        .agg(expr("count(*) AS cases"), expr("count_if(failed_again) AS repeats"))
    )


def predict_repeat_failures(model: DataFrame, examples: DataFrame) -> DataFrame:
    """Add the ``probability`` that the next attempt also fails.

    Uses hierarchical smoothing: starts from the global repeat rate and blends in the rates of
    increasingly specific feature groups, weighted by sample size. An empty model predicts 0.5.
    """
    global_rate = model.selectExpr("coalesce(sum(repeats) / sum(cases), 0.5D)").scalar()
    scored = examples.withColumn("probability", global_rate)
    features = []
    for feature, weight in _FEATURE_PRIORS.items():
        features.append(feature)
        group_counts = model.groupBy(*features).agg(
            expr("sum(cases) AS cases"), expr("sum(repeats) AS repeats")
        )
        smoothed = f"coalesce((repeats + {weight} * probability) / (cases + {weight}), probability)"
        scored = lookup_join(scored, group_counts, *features).selectExpr(
            *examples.columns, f"{smoothed} AS probability"
        )
    return scored


def get_transfers_with_size(transfer_log: DataFrame) -> DataFrame:
    """Return deduplicated transfers with a known size."""
    transfers = transfer_log.where(f"{IS_TRANSFER} AND size_bytes IS NOT NULL")
    return transfers.select(
        "event_id", "stage", "size_bytes", "duration_ms", "event_at"
    ).distinct()


def fit_transfer_times(transfers: DataFrame) -> DataFrame:
    """Fit ``latency_ms`` and ``ms_per_byte`` for each stage by least-squares regression.

    Least squares estimates the mean, so predictions can be summed to estimate a run's duration.
    """
    slope = "coalesce(regr_slope(duration_ms, size_bytes), 0)"
    return (
        transfers.where("duration_ms IS NOT NULL")
        .groupBy("stage")
        .agg(
            expr(f"avg(duration_ms) - {slope} * avg(size_bytes) AS latency_ms"),
            expr(f"{slope} AS ms_per_byte"),
        )
    )


def predict_transfer_times(model: DataFrame, transfers: DataFrame) -> DataFrame:
    """Add ``predicted_ms`` based on ``stage`` and ``size_bytes``, or 0 for an unseen stage."""
    return lookup_join(transfers, model, "stage").selectExpr(
        *transfers.columns,
        "greatest(latency_ms + ms_per_byte * size_bytes, 0D) AS predicted_ms",
    )


def estimate_requests(
    plan: DataFrame, published: DataFrame, model: DataFrame
) -> DataFrame:
    """Estimate the file count, bytes and total download time of each planned request.

    File sizes are imputed with the mean ``size_bytes`` of the dataset's ``published`` files,
    falling back to the global mean if the dataset has none yet.
    """
    nonempty_files = published.where("size_bytes > 0")
    mean_sizes = nonempty_files.groupBy("data_type").agg(
        expr("avg(size_bytes) AS size_bytes")
    )
    global_mean_size = nonempty_files.selectExpr(
        "coalesce(avg(size_bytes), 0D)"
    ).scalar()
    fetch_counts = plan.groupBy("request_id", "data_type").agg(
        expr("count_if(decision = 'fetch') AS count")
    )
    totals = (
        lookup_join(fetch_counts, mean_sizes, "data_type")
        .withColumn("size_bytes", coalesce("size_bytes", global_mean_size))
        .groupBy("request_id")
        .agg(
            expr("sum(count) AS files"),
            expr("sum(count * size_bytes) AS expected_bytes"),
        )
    )
    coeffs = (
        model.where("stage = 'ingest'")
        .selectExpr("struct(latency_ms, ms_per_byte)")
        .scalar()
    )
    return totals.withColumn("fit", coeffs).selectExpr(
        *totals.columns,
        "greatest(files * fit.latency_ms + expected_bytes * fit.ms_per_byte, 0D) AS expected_ms",
    )

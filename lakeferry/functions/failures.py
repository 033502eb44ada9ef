"""Classify download failures from the ``http_status`` and ``error_class`` columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

# Valid error types for error log records.
ERROR_TYPES = (
    "missing_file",
    "network_error",
    "http_error",
    "checksum_mismatch",
    "corrupt_file",
    "unknown",
)

# Exception classes that indicate a network failure rather than a server or application error.
NETWORK_ERRORS = ("ConnectionError", "ReadTimeout", "SSLError", "ChunkedEncodingError")

ERROR_STATUSES = range(400, 600)


def error_type(network_errors: Sequence[str] = NETWORK_ERRORS) -> Column:
    """Return the error type of a download, or null if it succeeded."""
    error_class = col("error_class")
    return (
        when(expr("http_status = 404"), "missing_file")
        .when(_has_error_status(), "http_error")
        .when(error_class.isin(*network_errors), "network_error")
        .when(error_class.isNotNull(), "unknown")
    )


def error_detail(network_errors: Sequence[str] = NETWORK_ERRORS) -> Column:
    """Return the error message to log, or null if the download succeeded."""
    error_class = col("error_class")
    return (
        when(_has_error_status(), expr("concat('HTTP ', http_status)"))
        .when(error_class.isin(*network_errors), error_class)
        .otherwise(expr("concat('Unexpected error: ', error_class)"))
    )


def _has_error_status() -> Column:
    return expr(f"http_status BETWEEN {ERROR_STATUSES[0]} AND {ERROR_STATUSES[-1]}")

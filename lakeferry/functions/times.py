"""Helpers for timezone-naive UTC timestamps, independent of the session time zone."""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from functools import wraps
from time import monotonic

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor

TIMING_FIELDS = "duration_ms bigint, event_at timestamp_ntz"

_PERIOD_EPOCH = datetime(1, 1, 1)


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def timed(transfer: Callable[..., tuple]) -> Callable[..., tuple]:
    """Wrap a transfer to append its duration and end time (``TIMING_FIELDS``) to the result."""

    @wraps(transfer)
    def wrapper(*args) -> tuple:
        start_time = monotonic()
        return *transfer(*args), int(1000 * (monotonic() - start_time)), utc_now()

    return wrapper


def timestamp_ntz_literal(value: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. ``lit`` would apply the system time zone."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds elapsed from ``start`` to a later ``end``, rounded down."""
    return (end - start).cast("bigint")


def period_number(timestamp: Column, duration: timedelta) -> Column:
    """Return the index of the tumbling window of length ``duration`` containing ``timestamp``."""
    return floor(
        seconds_between(timestamp_ntz_literal(_PERIOD_EPOCH), timestamp)
        / int(duration.total_seconds())
    )

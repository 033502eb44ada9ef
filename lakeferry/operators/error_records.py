"""Parse and validate raw error log lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, when

from lakeferry.functions.failures import ERROR_TYPES
from lakeferry.functions.partitions import (
    DEFAULT_BASE_URL,
    parse_partition_path,
    url_to_path,
)
from lakeferry.functions.strict_json import extract_string_members

_RECORD_FIELDS = ("timestamp", "type", "url", "detail")

_HOUR_MINUTE_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_TIMESTAMP_PATTERN = (
    rf"\A(?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T{_HOUR_MINUTE_PATTERN}:[0-5][0-9](?:\.[0-9]{{1,6}})?"
    rf"(?:Z|[+-]{_HOUR_MINUTE_PATTERN})\z"
)


def parse_error_lines(lines: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Parse each ``line`` into record fields, or set ``problem`` if invalid. Supports streaming.

    A valid line is exactly one strict JSON object with an ISO 8601 ``timestamp`` including an
    offset, a known ``type`` and a ``url``. The parsed columns are ``logged_at`` in UTC,
    ``error_type``, ``url``, ``detail`` and the partition key, if the url points to a partition.
    """
    source_columns = {
        "logged_at": "logged_at",
        "error_type": "type",
        "url": "url",
        "detail": "detail",
    }
    # Filters cannot be pushed into a generator, so each line is parsed only once.
    parsed = explode(array(extract_string_members(col("line"), _RECORD_FIELDS)))
    validation_error = expr(f"""CASE WHEN json IS NULL THEN 'not_an_object'
                 WHEN logged_at IS NULL THEN 'bad_timestamp'
                 WHEN type IS NULL OR type NOT IN {ERROR_TYPES} THEN 'bad_type'
                 WHEN url IS NULL THEN 'bad_url' END""")
    return (
        lines.withColumn("json", parsed)
        .selectExpr(
            "*",
            *(f"json[{index}] AS {name}" for index, name in enumerate(_RECORD_FIELDS)),
        )
        .withColumn("logged_at", explode(array(_parse_utc_timestamp())))
        .withColumn("problem", validation_error)
        .selectExpr(
            *lines.columns,
            "problem",
            *(
                f"if(problem IS NULL, {source}, NULL) AS {name}"
                for name, source in source_columns.items()
            ),
        )
        .withColumn("rel_path", url_to_path(col("url"), base_url))
        .withColumns(parse_partition_path(col("rel_path")))
        .drop("rel_path")
    )


def get_valid_error_records(
    lines: DataFrame, base_url: str = DEFAULT_BASE_URL
) -> DataFrame:
    """Return the parsed record fields, dropping invalid lines."""
    parsed = parse_error_lines(lines.select("line"), base_url)
    return parsed.where("problem IS NULL").drop("line", "problem")


def _parse_utc_timestamp() -> Column:
    """Parse the ``timestamp`` string to UTC; return null for an invalid format or date."""
    utc_expr = """
        if(endswith(timestamp, 'Z'),
           try_cast(timestamp AS timestamp_ntz),
           try_cast(left(timestamp, length(timestamp) - 6) AS timestamp_ntz)
           - if(substr(timestamp, -6, 1) = '-', INTERVAL -1 MINUTE, INTERVAL 1 MINUTE)
             * (60 * int(substr(timestamp, -5, 2)) + int(substr(timestamp, -2))))"""
    return when(col("timestamp").rlike(_TIMESTAMP_PATTERN), expr(utc_expr))

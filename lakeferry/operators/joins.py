"""Lookup joins that preserve the row count and tolerate key skew."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from lakeferry.runtime import union_all


def lookup_join(df: DataFrame, lookup: DataFrame, *keys: str) -> DataFrame:
    """Left-join ``df`` to ``lookup`` on null-safe keys. ``lookup`` must have one row per key.

    Adaptive query execution splits a skewed key in ``df`` across tasks only if both sides come
    directly from a shuffle. Joining on a struct of the keys forces that shuffle, even when
    ``lookup`` was just aggregated by the same keys.
    """
    return (
        df.withColumn("_key", struct(*keys))
        .join(lookup.withColumn("_key", struct(*keys)).drop(*keys), "_key", "left")
        .drop("_key")
    )


def add_membership_flags(df: DataFrame, key: str, **tables: DataFrame) -> DataFrame:
    """Add a boolean column per named table indicating whether it contains the row's ``key``.

    The tables may contain duplicate keys. They are aggregated to one row per key and joined once.
    """
    tagged_keys = union_all(
        table.selectExpr(key, f"'{name}' AS name") for name, table in tables.items()
    )
    flags = tagged_keys.groupBy(key).agg(
        *(expr(f"any(name = '{name}') AS {name}") for name in tables)
    )
    return lookup_join(df, flags, key).fillna(False, list(tables))

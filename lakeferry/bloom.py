"""Runtime Bloom filters that prefilter a large table before a join with a smaller key set.

Spark cannot broadcast the outer side of a join or keys that exceed the broadcast threshold. In
those cases it shuffles the entire large table, even if few rows match. The filter is a table of at
most ``NUM_WORDS`` 64-bit words, so it is safe to broadcast for any number of keys. It has no false
negatives. The false positive rate is about 1 in 10,000 for one million keys and 1 in 15 for ten
million.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

NUM_WORDS = 1 << 20

# Offsets of the five bit indices within a key's hash. The lowest 20 bits select the word.
_HASH_SHIFTS = range(20, 50, 6)


def bloom_filter_candidates(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return rows that match ``keys_df``, plus false positives, without shuffling ``df``."""
    return _probe_bloom_filter(df, keys_df, on, "left_semi")


def bloom_anti_join(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str], condition: str = "true"
) -> DataFrame:
    """Return rows with no match in ``keys_df``, anti-joining only the Bloom filter candidates.

    The join is null-safe. An extra ``condition`` may use the table aliases ``rows`` and ``keys``.
    Both inputs may be evaluated twice, so they must be deterministic.
    """
    join_condition = expr(
        " AND ".join([*(f"rows.{name} <=> keys.{name}" for name in on), condition])
    )
    if is_broadcastable(keys_df):
        return df.alias("rows").join(keys_df.alias("keys"), join_condition, "left_anti")
    unmatched_df = (
        bloom_filter_candidates(df, keys_df, on)
        .alias("rows")
        .join(keys_df.alias("keys"), join_condition, "left_anti")
    )
    return _probe_bloom_filter(df, keys_df, on, "left_anti").union(unmatched_df)


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the auto-broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def _probe_bloom_filter(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    hash_expr = f"xxhash64({', '.join(on)})"
    word_index = expr(f"{hash_expr} & {NUM_WORDS - 1}")
    bit_masks = (
        expr(f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))")
        for shift in _HASH_SHIFTS
    )
    mask = reduce(Column.bitwiseOR, bit_masks)
    # Cast the join keys because equal values must have the same type to produce the same hash.
    dtypes = dict(df.dtypes)
    cast_keys_df = keys_df.select(*(col(name).cast(dtypes[name]) for name in on))
    filter_df = cast_keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    is_candidate = (word_index == col("_word")) & (
        mask.bitwiseOR(col("_bits")) == col("_bits")
    )
    return df.join(broadcast(filter_df), is_candidate, how)

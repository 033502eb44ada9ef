"""Mix sources to target weights by upsampling and downsampling, using built-in Spark functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    concat,
    expr,
    floor,
    greatest,
    least,
    lit,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from lakeferry.llm.frames import flatten_row_struct
from lakeferry.llm.texts import word_count
from lakeferry.operators.joins import lookup_join
from lakeferry.operators.ordering import OrderedGroups
from lakeferry.runtime import materialize


def compute_word_counts(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``source`` and ``size`` in words, materialized so texts are scanned once.

    Long texts are not truncated, and duplicate rows are counted separately.
    """
    return materialize(docs.select("doc_id", "source", word_count().alias("size")))


def assign_cyclic_weights(df: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``pattern``.

    Sources are ordered by code point, with null last.
    """
    sort_key = coalesce(concat(lit("0"), "source"), lit("1"))
    sources = (
        df.select("source")
        .distinct()
        .withColumns({"corpus": lit(0), "place": sort_key})
    )
    ranked = OrderedGroups.of(
        materialize(sources), ["corpus"], ["place"]
    ).with_running_count("nth")
    weight = lit([float(weight) for weight in pattern])[(col("nth") - 1) % len(pattern)]
    return ranked.rows.select("source", weight.alias("weight"))


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    volume: float = 1.5,
    max_rate: float = 2.0,
    seeds: Sequence[int] = (0,),
) -> DataFrame:
    """Return each source's ``source_size``, ``target`` size, sampling ``rate`` and ``seed``.

    ``sizes`` has ``doc_id``, ``source`` and ``size`` in words or tokens. A budget of ``volume``
    times the total size is allocated in proportion to ``weights``. Each target is capped at
    ``max_rate`` times its source's size, and the excess is redistributed to the other sources up
    to their caps.

    In a small source, a few long documents determine how close the sample gets to the target. With
    multiple ``seeds``, each source uses the one that gets closest. This biases the sample: for a
    single-document source it amounts to rounding the rate.

    Null is treated as a regular source, and a null size as 0. A source with no words or no positive
    weight gets a target and rate of 0. Multiple weights for the same source are summed.
    """
    sizes = sizes.select("doc_id", "source", coalesce("size", lit(0)).alias("size"))
    source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy("source").agg(F.sum("weight").alias("weight"))
    sources = materialize(
        lookup_join(source_sizes, source_weights, "source").withColumns(
            {
                "weight": greatest("weight", lit(0.0)),
                "cap": col("source_size") * max_rate,
            }
        )
    )
    target = least("cap", col("weight") * _solve_size_per_weight(sources, volume))
    rate = coalesce(try_divide(target, "source_size"), lit(0.0))
    rates = sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )
    if len(seeds) == 1:
        return rates.withColumn("seed", lit(seeds[0]).cast("long"))

    def evaluate_seed(seed: int) -> Column:
        seed = lit(seed).cast("long")
        abs_error = F.abs(F.sum(col("size") * _num_copies(seed)) - col("target"))
        return struct(abs_error.alias("miss"), seed.alias("seed"))

    best_seed = array_min(array(*map(evaluate_seed, seeds)))["seed"].alias("seed")
    return materialize(
        lookup_join(sizes, rates, "source").groupBy(*rates.columns).agg(best_seed)
    )


def mix_sources(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Emit each row floor(rate) times, plus once more with probability rate - floor(rate).

    All columns are preserved, and ``copy`` numbers a row's copies from 0. Sampling uses a hash of
    the seed and ``doc_id``, so it is deterministic regardless of partitioning, and rows with the
    same id (including null) get the same random value. Rows whose source is not in the plan are
    dropped. The plan is materialized, so Spark broadcasts it if it is small and otherwise splits
    skewed sources in the join.
    """
    copies_df = count_copies(
        docs.select("doc_id", "source", struct("*").alias("row")), plan
    )
    copy_idx = expr("explode(if(copies > 0, sequence(0, copies - 1), NULL)) AS nth")
    return flatten_row_struct(copies_df.select("row", copy_idx), copy=col("nth"))


def count_copies(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the number of ``copies`` that ``mix_sources`` emits per row, without deduplicating."""
    nested_df = docs.select("doc_id", "source", struct("*").alias("row"))
    joined_df = lookup_join(nested_df, plan.select("source", "rate", "seed"), "source")
    return flatten_row_struct(
        joined_df, copies=coalesce(_num_copies(col("seed")), lit(0))
    )


def _num_copies(seed: Column) -> Column:
    uniform = shiftrightunsigned(xxhash64(seed, "doc_id"), 11) / float(1 << 53)
    base_copies = floor("rate")
    return (base_copies + (uniform < col("rate") - base_copies).cast("int")).cast("int")


def _solve_size_per_weight(sources: DataFrame, volume: float) -> float:
    """Increase the target size per unit of weight until the set of capped sources converges."""
    size_per_weight = 0.0
    while True:
        is_capped = (col("weight") > 0) & (
            col("cap") <= col("weight") * size_per_weight
        )
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, col("cap")).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (estimate := (volume * total_size - capped_size) / uncapped_weight)
            <= size_per_weight
        ):
            return size_per_weight
        size_per_weight = estimate

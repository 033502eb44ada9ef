"""Find collocations: phrases whose parts co-occur far more often than expected by chance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lit,
    pmod,
    row_number,
    split,
    xxhash64,
)

from lakeferry.llm.phrase_counts import PhraseCounts
from lakeferry.operators.joins import lookup_join

_NUM_SALT_BUCKETS = 256


def score_collocations(counts: PhraseCounts, absorbing_percent: int = 100) -> DataFrame:
    """Score each counted multi-word phrase by the minimum score over its two-way splits.

    A split scores ``1000 * occurrences * words / (first_occurrences * rest_occurrences)``, computed
    exactly and rounded down, where ``words`` is the language's total word count. Ties go to the
    earliest split, and ``first_words`` gives its position.

    ``absorbed`` flags a phrase contained in a longer counted phrase that accounts for at least
    ``absorbing_percent`` of its occurrences. Empty counts produce no rows.
    """
    counts_df = counts.phrases
    phrases_df = counts_df.withColumn("parts", split("phrase", " ")).where(
        "size(parts) > 1"
    )
    splits_df = phrases_df.selectExpr(
        "*", "explode(sequence(1, size(parts) - 1)) AS first_words"
    )
    splits_df = splits_df.selectExpr(
        *counts_df.columns,
        "first_words",
        "substring_index(phrase, ' ', first_words) AS first",
        "substring_index(phrase, ' ', first_words - size(parts)) AS rest",
    )
    for side in ("first", "rest"):
        side_counts_df = counts_df.selectExpr(
            "lang", f"phrase AS {side}", f"occurrences AS {side}_occurrences"
        )
        splits_df = lookup_join(splits_df, side_counts_df, "lang", side)
    score_expr = """1000 * CAST(occurrences AS decimal(19)) * words
               DIV (CAST(first_occurrences AS decimal(19)) * rest_occurrences)"""
    split_expr = f"struct({score_expr} AS score, first_words, first_occurrences, rest_occurrences)"
    scored_df = (
        lookup_join(splits_df, counts.totals, "lang")
        .groupBy(*counts_df.columns, "words")
        .agg(expr(f"min({split_expr}) AS weakest"))
    )
    # The most frequent containing phrase is only one word longer, so check only those.
    subphrases_expr = """explode(array(substring_index(phrase, ' ', size(parts) - 1),
                             substring_index(phrase, ' ', 1 - size(parts)))) AS phrase"""
    containing_counts_df = (
        phrases_df.where("size(parts) > 2")
        .selectExpr("lang", subphrases_expr, "occurrences")
        .groupBy("lang", "phrase")
        .agg(F.max("occurrences").alias("around"))
    )
    is_absorbed = 100 * col("around") >= absorbing_percent * col("occurrences")
    return lookup_join(scored_df, containing_counts_df, "lang", "phrase").select(
        *counts_df.columns,
        "words",
        "weakest.*",
        coalesce(is_absorbed, lit(False)).alias("absorbed"),
    )


def top_collocations(scored_df: DataFrame, per_lang: int = 2000) -> DataFrame:
    """Return the top-scoring non-absorbed phrases per language, with a 1-based ``rank``.

    Ties are broken by descending frequency, then by byte order. Phrases are first ranked within
    salted buckets so that no single task has to rank an entire language.
    """
    order_cols = (desc("score"), desc("occurrences"), "phrase")
    top_df = scored_df.where("NOT absorbed")
    for partition_cols in (
        ["lang", pmod(xxhash64("phrase"), _NUM_SALT_BUCKETS)],
        ["lang"],
    ):
        rank = row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_cols)
        )
        top_df = top_df.withColumn("rank", rank).where(col("rank") <= per_lang)
    return top_df

"""Build packed training sequences from raw documents: filter, deduplicate, mix and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of corpus tables, and
processes the full output of the previous stage. All stages but the last preserve the schema of
``docs``, including extra columns. Null text is treated as empty, null ids and sources are ordinary
values, and every stage accepts empty input. Long texts are never truncated: each stage processes
the full text, using at most about 20 times its size in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import row_number, struct

from lakeferry.llm import recipe
from lakeferry.llm.mixing import mix_sources, compute_word_counts
from lakeferry.llm.packing import build_training_sequences
from lakeferry.llm.quality_classifier import co_train
from lakeferry.llm.quality_rules import filter_by_policy, evaluate_rules
from lakeferry.llm.sharding import assign_shards, write_shards
from lakeferry.llm.simhash import drop_near_duplicates
from lakeferry.runtime import materialize


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the co-trained classifier. Keep all if there are no negative labels."""
    model = co_train(docs, recipe.read_table(spark, sf_dir, "labels"))
    return model.keep_of_pool(docs, recipe.MIN_QUALITY)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the default quality policy, including empty texts."""
    return filter_by_policy(docs, evaluate_rules(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs, recipe.SHINGLE_WORDS, recipe.MAX_HAMMING_DISTANCE)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights. Copies keep their id."""
    nested_df = docs.select("doc_id", "source", struct("*").alias("document"))
    return mix_sources(
        nested_df, recipe.build_mix_plan(compute_word_counts(docs))
    ).select("document.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows and return each piece's position. ``copy`` distinguishes repeated pieces."""
    copy_window = Window.partitionBy("doc_id", "start", "ids_crc32").orderBy(
        "sequence_id", "offset"
    )
    return recipe.build_piece_index(docs).withColumn(
        "copy", row_number().over(copy_window) - 1
    )


STAGES = [
    ("quality_classifier", classify_quality),
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", deduplicate),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared storage."""
    return _apply_stages(STAGES, spark, sf_dir)


def write_training_shards(spark: SparkSession, sf_dir: str, destination: str) -> None:
    """Run the pipeline and write the padded training sequences in equally sized shards."""
    pieces = recipe.pack_corpus(_apply_stages(STAGES[:-1], spark, sf_dir))
    sequences = materialize(
        build_training_sequences(pieces, recipe.SEQUENCE_LIMITS.tokens)
    )
    write_shards(
        assign_shards(sequences, recipe.NUM_SHARDS, key="sequence_id"), destination
    )


def _apply_stages(
    stages: Sequence[tuple[str, Callable]], spark: SparkSession, sf_dir: str
) -> DataFrame:
    docs = recipe.read_table(spark, sf_dir, "documents")
    for _, stage in stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

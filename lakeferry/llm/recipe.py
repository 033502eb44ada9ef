"""Table schemas and production settings shared by the built-in queries and the corpus pipeline."""

from __future__ import annotations

import os
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from lakeferry.llm.mixing import assign_cyclic_weights, plan_mix
from lakeferry.llm.packing import SequenceLimits, pack_documents

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

MIN_QUALITY = 0.5

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2

SOURCE_WEIGHTS = (5, 2, 1)
MIX_VOLUME = 1.5
MAX_REPEATS = 2

COUNTING_TOKENIZER = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
SEQUENCE_LIMITS = SequenceLimits(tokens=4096, segments=256, loss_tokens=4096)
CONVERSATION_LIMITS = SequenceLimits(tokens=4096, segments=8, loss_tokens=3328)

NUM_SHARDS = 16


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{corpus_dir}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer's path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def build_mix_plan(sizes: DataFrame) -> DataFrame:
    return plan_mix(
        sizes, assign_cyclic_weights(sizes, SOURCE_WEIGHTS), MIX_VOLUME, MAX_REPEATS
    )


def pack_corpus(docs: DataFrame, in_place: bool = False) -> DataFrame:
    tokenizer_path = get_tokenizer_path(PACKING_TOKENIZER)
    return pack_documents(docs, tokenizer_path, EOS_TOKEN_ID, SEQUENCE_LIMITS, in_place)


def build_piece_index(docs: DataFrame, in_place: bool = False) -> DataFrame:
    """Pack documents and return each chunk's position, with a checksum instead of its token IDs."""
    return pack_corpus(docs, in_place).select(
        "doc_id",
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        col("example_tokens").alias("doc_tokens"),
        "sequence_id",
        "offset",
    )


def get_reference_sql(name: str) -> str:
    """Load the DuckDB SQL that defines a built-in query's expected result on the corpus tables."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text("utf-8")

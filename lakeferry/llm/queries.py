"""Queries that run each corpus operator with production settings on ``<table>.parquet`` inputs.

All functions take ``(spark, corpus_dir)`` and process the full input table. Tokenizer files are
loaded from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    expr,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
)

from lakeferry.llm import recipe
from lakeferry.llm.collocations import score_collocations, top_collocations
from lakeferry.llm.fill_in_middle import fill_in_middle, restored
from lakeferry.llm.hamming_search import find_nearest_neighbors, sign_code
from lakeferry.llm.language_id import fit_language_identifier
from lakeferry.llm.mixing import count_copies, compute_word_counts
from lakeferry.llm.packing import pack_conversations
from lakeferry.llm.phrase_counts import count_phrases
from lakeferry.llm.quality_classifier import co_train
from lakeferry.llm.quality_rules import (
    BASE_POLICY,
    compute_rule_ablations,
    apply_policy,
    evaluate_rules,
)
from lakeferry.llm.recipe import read_table
from lakeferry.llm.sharding import assign_shards
from lakeferry.llm.simhash import find_near_duplicates
from lakeferry.llm.token_counts import count_tokens
from lakeferry.llm.toxicity import fit_toxicity_model
from lakeferry.llm.warc_captures import (
    assemble_captures,
    metadata_field,
    resolve_revisits,
)
from lakeferry.llm.warc_files import PAGE_ID_FIELD, read_records, write_archives
from lakeferry.operators.joins import lookup_join
from lakeferry.runtime import create_scratch_folder


def token_counts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents over the sequence token limit."""
    docs = read_table(spark, corpus_dir, "documents")
    counts = count_tokens(docs, recipe.get_tokenizer_path(recipe.COUNTING_TOKENIZER))
    return counts.withColumn(
        "over_limit", col("n_tokens") > recipe.SEQUENCE_LIMITS.tokens
    )


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's per-view and combined quality probabilities and its ``kept`` flag."""
    docs = read_table(spark, corpus_dir, "documents")
    model = co_train(docs, read_table(spark, corpus_dir, "labels"))
    meets_threshold = (col("score") >= recipe.MIN_QUALITY).alias("kept")
    return model.pool_scores().select(
        "doc_id", "score", meets_threshold, "content_score", "metadata_score"
    )


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the word count each row contributes to the mix, with its source's size and target."""
    word_counts = compute_word_counts(read_table(spark, corpus_dir, "documents"))
    plan = recipe.build_mix_plan(word_counts)
    return lookup_join(count_copies(word_counts, plan), plan, "source").selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def rule_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's metrics, failed rules and whether it passes the standard policy."""
    rule_results = evaluate_rules(read_table(spark, corpus_dir, "documents"))
    return apply_policy(rule_results).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~BASE_POLICY.keeps()).alias("base_failed"),
        "kept",
        "failure_bits",
        "policy_version",
    )


def rule_ablations(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count the documents that fail each rule and those rejected by that rule alone."""
    return compute_rule_ablations(
        evaluate_rules(read_table(spark, corpus_dir, "documents"))
    )


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return recipe.build_piece_index(
        read_table(spark, corpus_dir, "documents"), in_place=True
    )


def packed_conversations(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pack conversations with loss on assistant turns and return the position of each chunk."""
    turns = read_table(spark, corpus_dir, "conversations")
    tokenizer_path = recipe.get_tokenizer_path(recipe.PACKING_TOKENIZER)
    chunks = pack_conversations(
        turns, tokenizer_path, recipe.EOS_TOKEN_ID, recipe.CONVERSATION_LIMITS
    )
    return chunks.selectExpr(
        "* EXCEPT (token_ids, loss_mask)",
        "crc32(token_ids) AS ids_crc32",
        "crc32(loss_mask) AS mask_crc32",
    )


def simhash_components(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate component."""
    docs = read_table(spark, corpus_dir, "documents")
    fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    components = find_near_duplicates(
        docs, recipe.SHINGLE_WORDS, recipe.MAX_HAMMING_DISTANCE
    )
    return components.select("doc_id", fingerprint, "component_id")


def hamming_neighbors(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find the 10 nearest neighbors of every 100th embedding by Hamming distance on sign bits."""
    codes = read_table(spark, corpus_dir, "embeddings").select(
        col("vec_id").alias("id"), sign_code("embedding").alias("code")
    )
    return find_nearest_neighbors(codes, codes.where("id % 100 = 0"), k=10)


def warc_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back and summarize each capture."""
    archive_dir = create_scratch_folder(spark, "archives")
    write_archives(read_table(spark, corpus_dir, "pages"), archive_dir)
    captures = assemble_captures(
        read_records(spark, archive_dir, strict=True)
    ).withColumn("page_id", metadata_field(PAGE_ID_FIELD).cast("long"))
    lookup_columns = ("page_id", "answer.payload_bytes", "answer.payload_digest")
    return resolve_revisits(captures, *lookup_columns).selectExpr(
        "page_id",
        "coalesce(original.payload_bytes, answer.payload_bytes) AS payload_bytes",
        "coalesce(original.payload_digest, answer.payload_digest) AS payload_digest",
        "answer.record_type",
        "original.page_id AS refers_to",
        "size(requests) AS n_requests",
        "size(metadata) AS n_metadata",
    )


def ring_shards(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's shard and slot.

    ``law`` names the balance guarantee: shard row counts differ by at most one. ``grown_shard`` is
    null because bounded-load hashing makes a row's shard depend on the other rows too.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    docs = read_table(spark, corpus_dir, "documents").select(
        "doc_id",
        (octet_length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    return assign_shards(docs, recipe.NUM_SHARDS).selectExpr(
        *docs.columns, "'rows' AS law", "shard", "slot", "int(NULL) AS grown_shard"
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out 20% of the labels from training."""
    is_holdout = crc32(col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, corpus_dir, "documents")
    model = fit_toxicity_model(
        docs, read_table(spark, corpus_dir, "labels").where(~is_holdout)
    )
    return model.score(docs).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "score",
        expr("int(score >= 0.5) AS predicted"),
    )


def phrase_collocations(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of 2 to 5 words with at least 100 occurrences.

    ``a`` is the phrase count, ``l`` and ``r`` are the counts of the left and right sides of its
    weakest split, and ``n`` is the total word count.
    """
    counts = count_phrases(
        read_table(spark, corpus_dir, "documents"), min_count=100, max_words=5
    )
    return top_collocations(score_collocations(counts), per_lang=2000).selectExpr(
        "lang",
        "bigint(rank) AS rank",
        "phrase",
        "occurrences AS a",
        "first_occurrences AS l",
        "rest_occurrences AS r",
        "words AS n",
        "score",
    )


def infilling_examples(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle layout and hashes of its output and restored text."""
    return fill_in_middle(read_table(spark, corpus_dir, "documents")).select(
        "doc_id",
        col("units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("output", 256).alias("output_sha256"),
        sha2(restored(col("output"), col("form")), 256).alias("restored_sha256"),
    )


def language_predictions(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    is_holdout = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_table(spark, corpus_dir, "documents")
    predictions = fit_language_identifier(docs.where(~is_holdout)).identify(docs)
    return predictions.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score", "confident"
    )

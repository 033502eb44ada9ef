"""Token counting with a finite-state transducer, run on chunks and combined by a prefix scan.

Texts are split into fixed-size chunks, regardless of token boundaries. Each chunk becomes a
*state map* from every possible entry state to the exit state and the number of tokens emitted. Maps
compose associatively, so a blocked scan finds each chunk's actual entry state and token offset
without processing the chunks sequentially.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    element_at,
    expr,
    get,
    inline_outer,
    lit,
    octet_length,
    regexp_extract_all,
    right,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from lakeferry.llm.arrays import sizes_to_offsets, byte_lengths, split_by_budget
from lakeferry.llm.frames import map_batches, row_key
from lakeferry.llm.texts import sanitized_text
from lakeferry.llm.transducer import compiled
from lakeferry.operators.joins import lookup_join
from lakeferry.runtime import materialize

_CHUNKS_PER_BLOCK = 512
_SLICE_BYTES = 1 << 22

# If a text has more chunks than this, they are rebalanced across tasks.
_MAX_LOCAL_CHUNKS = 32

_STATE_MAP_SCHEMA = (
    "key struct<doc_id: long, hash: long>, n_bytes long, chunk int, chars_before long,"
    " is_last boolean, moves array<struct<state: int, tokens: long>>"
)


def count_tokens(
    docs: DataFrame, model_path: str, chunk_chars: int = 2048, context_chars: int = 64
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes`` and ``n_tokens``, matching SentencePiece's count.

    Null and empty texts have 0 bytes and 0 tokens. Duplicate rows and null ids each produce a row,
    empty input returns no rows, and other columns are ignored. ``chunk_chars`` and
    ``context_chars`` never change the result.
    """
    chunks_df = compute_token_offsets(docs, model_path, chunk_chars, context_chars)
    return chunks_df.where("is_last").select(
        "doc_id", "n_bytes", (col("tokens_before") + col("tokens")).alias("n_tokens")
    )


def compute_token_offsets(
    docs: DataFrame, model_path: str, chunk_chars: int = 2048, context_chars: int = 64
) -> DataFrame:
    """Return the number of tokens finalized before each chunk and the number that it adds.

    Use this to find where to split a long text for a token budget. Empty text has one empty chunk.
    Columns: ``doc_id, n_bytes, chunk, chars_before, is_last, tokens_before, tokens``.
    """
    if not 0 < context_chars <= chunk_chars:
        raise ValueError("context_chars must be positive and at most chunk_chars")
    texts_df = docs.select(row_key().alias("key"), sanitized_text().alias("text"))
    state_maps_df = _compute_state_maps(
        texts_df, Path(model_path).read_bytes(), chunk_chars, context_chars
    )
    return lookup_join(
        state_maps_df.drop("moves"), _scan(state_maps_df), "key", "chunk"
    ).select(
        "key.doc_id",
        "n_bytes",
        "chunk",
        "chars_before",
        "is_last",
        "tokens_before",
        "tokens",
    )


def _compute_state_maps(
    texts_df: DataFrame, model: bytes, chunk_chars: int, context_chars: int
) -> DataFrame:
    """Compute each chunk's state map, retrying a text with more context if a state exceeds it."""
    is_long = octet_length("text") > _MAX_LOCAL_CHUNKS * chunk_chars
    short_text_chunks_df = _split_into_chunks(
        texts_df.where(~is_long), chunk_chars, context_chars
    )
    long_text_chunks_df = _split_into_chunks(
        texts_df.where(is_long), chunk_chars, context_chars
    )
    chunks_df = short_text_chunks_df.unionByName(
        long_text_chunks_df.hint("rebalance", "key", "chunk")
    )
    state_maps_df = materialize(
        map_batches(chunks_df, partial(_run_transducer, model), _STATE_MAP_SCHEMA)
    )

    retry_keys_df = state_maps_df.where(
        array_max("moves.state") > context_chars
    ).select("key")
    if retry_keys_df.isEmpty():
        return state_maps_df
    retry_context_chars = 4 * context_chars
    retry_df = texts_df.join(retry_keys_df, "key", "left_semi")
    return state_maps_df.join(retry_keys_df, "key", "left_anti").unionByName(
        _compute_state_maps(
            retry_df, model, max(chunk_chars, retry_context_chars), retry_context_chars
        )
    )


def _split_into_chunks(
    texts_df: DataFrame, chunk_chars: int, context_chars: int
) -> DataFrame:
    """Split texts into chunks, each with the end of the previous chunk as context.

    The first chunk is prefixed with the leading space that the model adds.
    """
    text, bodies = col("text"), col("bodies")
    split_text = when(octet_length(text) <= chunk_chars, array(text)).otherwise(
        regexp_extract_all(text, lit(f"(?s).{{1,{chunk_chars}}}+"), 0)
    )

    def build_chunk(body: Column, index: Column) -> Column:
        prefix = when((index == 0) & (body != ""), " ").otherwise("")
        context = right(get(bodies, index - 1), lit(context_chars))
        return struct(
            index.alias("chunk"),
            (index.cast("long") * chunk_chars).alias("chars_before"),
            (index == size(bodies) - 1).alias("is_last"),
            coalesce(context, lit("")).alias("context"),
            concat(prefix, body).alias("body"),
        )

    return texts_df.select(
        "key",
        octet_length(text).cast("long").alias("n_bytes"),
        split_text.alias("bodies"),
    ).select("key", "n_bytes", inline_outer(transform(bodies, build_chunk)))


def _run_transducer(model: bytes, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row_slice in split_by_budget(byte_lengths(batch["body"]), _SLICE_BYTES):
            columns = dict(zip(batch.column_names, batch[row_slice].columns))
            entry_counts, states, tokens = compiled(model).state_maps(
                columns.pop("context").to_pylist(),
                columns.pop("body").to_pylist(),
                columns["is_last"].to_numpy(zero_copy_only=False),
            )
            transitions = pa.StructArray.from_arrays(
                [states, tokens], ["state", "tokens"]
            )
            yield columns | {
                "moves": pa.ListArray.from_arrays(
                    sizes_to_offsets(entry_counts), transitions
                )
            }


def _scan(state_maps_df: DataFrame) -> DataFrame:
    """Compose each block's state maps, prefix-scan a text's blocks, then scan within each block.

    A block has at most 512 chunks, and the longest text that Spark can hold has 2,048 blocks at
    the default chunk size.
    """
    blocks_df = (
        state_maps_df.groupBy(
            "key", expr(f"chunk div {_CHUNKS_PER_BLOCK}").alias("block")
        )
        .agg(sort_array(collect_set(struct("chunk", "moves")))["moves"].alias("maps"))
        .withColumn(
            "composed",
            transform(
                col("maps")[0],
                lambda _, state: aggregate(
                    "maps", _make_position(state), _apply_transition
                ),
            ),
        )
    )
    preceding_blocks = (
        Window.partitionBy("key")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    entry_position = aggregate(
        collect_list("composed").over(preceding_blocks),
        _make_position(lit(0)),
        _apply_transition,
    )
    positions = aggregate(
        "maps",
        array("entry").cast("array<struct<state: int, tokens: long>>"),
        lambda acc, moves: array_append(
            acc, _apply_transition(element_at(acc, -1), moves)
        ),
    )
    totals = col("totals")
    chunks = transform(
        F.slice(totals, 2, _CHUNKS_PER_BLOCK),
        lambda total, index: struct(
            (col("block") * _CHUNKS_PER_BLOCK + index).cast("int").alias("chunk"),
            totals[index].alias("tokens_before"),
            (total - totals[index]).alias("tokens"),
        ),
    )
    return (
        blocks_df.withColumn("entry", entry_position)
        .withColumn("totals", positions["tokens"])
        .select("key", inline_outer(chunks))
    )


def _make_position(state: Column, tokens: Column | int = 0) -> Column:
    return struct(state.alias("state"), lit(tokens).cast("long").alias("tokens"))


def _apply_transition(position: Column, moves: Column) -> Column:
    transition = get(moves, position["state"])
    return _make_position(
        transition["state"], position["tokens"] + transition["tokens"]
    )

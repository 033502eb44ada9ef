"""Pack examples into training sequences using vector bin packing (Panigrahy et al., 2011).

Each sequence has three limits: tokens, segments and loss tokens. It is filled using the dot-product
heuristic: among the pieces that still fit, pick the one whose demand has the largest dot product
with the remaining capacity, both normalized by the limits. A sequence that is low on one resource
therefore favours pieces that need little of it.

Each task tokenizes and packs a few megabytes of examples at a time, so tokens are never shuffled.
A stored table can be packed within its input splits, which also avoids shuffling the texts.
"""

from __future__ import annotations

import math
from collections import defaultdict, deque
from collections.abc import Iterator
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    collect_set,
    concat,
    expr,
    floor,
    get,
    lit,
    rpad,
    sort_array,
    struct,
    transform,
)

from lakeferry.llm.arrays import to_binary_array, sizes_to_offsets, split_by_budget
from lakeferry.llm.encoding import encoder
from lakeferry.llm.frames import map_batches, add_salted_part
from lakeferry.llm.texts import sanitized_text

_POOL_BYTES = 1 << 22
_POOLS_PER_TASK = 64

_PIECE_SCHEMA = (
    "id long, start long, length long, loss_tokens long, example_tokens long, sequence_id long,"
    " offset long, token_ids binary, loss_mask binary"
)


class SequenceLimits(NamedTuple):
    """Capacity limits for a single sequence."""

    tokens: int = 4096
    segments: int = 64
    loss_tokens: int = 4096


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    in_place: bool = False,
) -> DataFrame:
    """Pack each text, followed by ``end_id``, with loss on every token; see ``pack_examples``.

    The id column is ``doc_id``. A null or empty text produces only the end token.
    """
    examples = docs.select(
        col("doc_id").alias("id"),
        array(sanitized_text()).alias("texts"),
        array(lit(True)).alias("bears_loss"),
    )
    pieces = pack_examples(examples, tokenizer_path, end_id, limits, in_place)
    return pieces.withColumnRenamed("id", "doc_id")


def pack_conversations(
    turns: DataFrame,
    tokenizer_path: str,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(loss_tokens=3072),
    loss_role: str = "assistant",
    turns_per_example: int = 256,
) -> DataFrame:
    """Pack rows of ``conv_id, turn, role, text`` with loss on one role; see ``pack_examples``.

    The id column is ``conv_id``. A new example starts every ``turns_per_example`` turn numbers, so
    a very long conversation is not collected into a single row. Turns with a null number form a
    separate example. If duplicate or null numbers push an example above ``turns_per_example``
    turns, it is split by hash into examples of about that size. Rows are deduplicated, and turns
    with the same number are ordered by role and text.
    """
    keyed_df = turns.select(
        col("conv_id").alias("id"),
        floor(col("turn") / turns_per_example).alias("span"),
        struct("turn", "role", sanitized_text().alias("text")).alias("turn"),
    )
    examples = (
        add_salted_part(
            keyed_df, ["id", "span"], col("turn"), turns_per_example, distinct=True
        )
        .groupBy("id", "span", "part")
        .agg(sort_array(collect_set("turn")).alias("turns"))
        .select(
            "id",
            col("turns.text").alias("texts"),
            transform("turns.role", lambda role: role == loss_role).alias("bears_loss"),
        )
    )
    pieces = pack_examples(examples, tokenizer_path, end_id, limits)
    return pieces.withColumnRenamed("id", "conv_id")


def pack_examples(
    examples: DataFrame,
    tokenizer_path: str,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    in_place: bool = False,
) -> DataFrame:
    """Pack rows of ``id``, ``texts`` and ``bears_loss`` (one flag per text) into sequences.

    Each text of an example is tokenized and followed by ``end_id``. An example is split into pieces
    only if it does not fit in one sequence. The output has one row per piece: ``start`` and
    ``length`` within the ``example_tokens``, ``loss_tokens``, ``sequence_id``, ``offset`` within
    the sequence, ``token_ids`` as little-endian 32-bit integers and ``loss_mask`` with one byte per
    token.

    Duplicate rows and rows with a null id are packed too. Null texts are treated as empty and
    missing flags as false. An example with no texts produces no pieces. Ties between demands go to
    the one that appears first in id order, and ties within a demand to the smaller id. Empty input
    gives no rows, and other columns are ignored. Sequence ids are unique but not consecutive.

    Examples are first repartitioned evenly, which also spreads out the adjacent copies produced by
    mixing. For a stored table, ``in_place`` skips that shuffle and the scan that sizes it, unless
    there are fewer splits than cores. This only affects which pieces are packed together, not the
    pieces themselves.
    """
    if min(limits) < 1:
        raise ValueError("All limits must be positive")
    size_bytes = expr(
        "aggregate(texts, 0L, (size, text) -> size + nvl(octet_length(text), 0) + 1)"
    )
    loss_flags = transform("texts", lambda _, i: get("bears_loss", i)).alias(
        "bears_loss"
    )
    df = examples.select(
        col("id").cast("long"), "texts", loss_flags, size_bytes.alias("size")
    )
    num_cores = examples.sparkSession.sparkContext.defaultParallelism
    if not in_place or examples.rdd.getNumPartitions() < num_cores:
        num_pools = math.ceil((df.agg(F.sum("size")).first()[0] or 1) / _POOL_BYTES)
        df = df.repartition(
            max(math.ceil(num_pools / _POOLS_PER_TASK), min(num_pools, 4 * num_cores))
        )
    # Sort so that a retried task produces the same sequences with the same ids.
    return map_batches(
        df.where("size > 0").sortWithinPartitions("id", "texts", "bears_loss"),
        partial(_pack_batches, Path(tokenizer_path).read_text("utf-8"), end_id, limits),
        _PIECE_SCHEMA,
    )


def build_training_sequences(
    pieces: DataFrame, length: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return each sequence's ``segment_lengths``, with its tokens and mask padded to ``length``."""
    segment = struct("offset", "length", "token_ids", "loss_mask")
    sequences = pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(segment)).alias("segments")
    )
    pad_values = {"token_ids": pad_id.to_bytes(4, "little"), "loss_mask": b"\0"}
    padded_columns = (
        rpad(
            aggregate(f"segments.{name}", lit(b""), lambda acc, x: concat(acc, x)),
            length * len(pad_value),
            lit(pad_value),
        ).alias(name)
        for name, pad_value in pad_values.items()
    )
    return sequences.select(
        "sequence_id", col("segments.length").alias("segment_lengths"), *padded_columns
    )


def place(demands: np.ndarray, limits: SequenceLimits) -> tuple[np.ndarray, np.ndarray]:
    """Assign each piece a sequence and a token offset. ``demands`` has one row per limit.

    Pieces with identical demands share a queue, so many short pieces need only a few comparisons.
    """
    by_demand = defaultdict(deque)
    for piece, demand in enumerate(zip(*demands.tolist())):
        by_demand[demand].append(piece)
    queues = list(by_demand.values())
    pending = np.array(list(zip(*by_demand)), np.float64)
    capacity = np.array(limits, np.float64)
    scaled_demands = pending / capacity[:, None] ** 2
    sequences, offsets = np.zeros((2, demands.shape[1]), np.int64)
    sequence, remaining = 0, capacity.copy()
    for _ in range(demands.shape[1]):
        fits = (pending <= remaining[:, None]).all(axis=0)
        if not fits.any():
            sequence = sequence + 1
            remaining = capacity.copy()
            fits = pending[0] < np.inf
        best_idx = (remaining @ scaled_demands * fits).argmax()
        piece = queues[best_idx].popleft()
        sequences[piece], offsets[piece] = sequence, limits.tokens - remaining[0]
        remaining -= pending[:, best_idx]
        if not queues[best_idx]:
            pending[0, best_idx] = np.inf
    return sequences, offsets


def _pack_batches(
    definition: str,
    end_id: int,
    limits: SequenceLimits,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[dict]:
    next_id = TaskContext.get().partitionId() << 32
    for batch in batches:
        for chunk in split_by_budget(batch["size"].to_numpy(), _POOL_BYTES):
            tokens, loss_mask, example_offsets = _tokenize(
                definition, end_id, batch[chunk]
            )
            loss_cumsum = sizes_to_offsets(loss_mask)
            piece_offsets = _compute_piece_offsets(example_offsets, loss_cumsum, limits)
            example_idx = (
                np.searchsorted(example_offsets, piece_offsets[:-1], side="right") - 1
            )
            lengths = np.diff(piece_offsets)
            loss_counts = np.diff(loss_cumsum[piece_offsets])
            sequences, offsets = place(
                np.array([lengths, np.ones_like(lengths), loss_counts]), limits
            )
            yield {
                "id": batch["id"][chunk].take(example_idx),
                "start": piece_offsets[:-1] - example_offsets[example_idx],
                "length": lengths,
                "loss_tokens": loss_counts,
                "example_tokens": np.diff(example_offsets)[example_idx],
                "sequence_id": next_id + sequences,
                "offset": offsets,
                "token_ids": to_binary_array(tokens, piece_offsets),
                "loss_mask": to_binary_array(loss_mask, piece_offsets),
            }
            next_id += int(sequences.max()) + 1
            pa.default_memory_pool().release_unused()


def _tokenize(
    definition: str, end_id: int, examples: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated tokens of all examples, their loss mask and the example offsets."""
    tokens, text_offsets = encoder(definition).encode(
        examples["texts"].flatten().fill_null("")
    )
    tokens = np.insert(tokens, text_offsets[1:], end_id).astype("<u4", copy=False)
    text_offsets = text_offsets + np.arange(len(text_offsets))
    loss_flags = (
        examples["bears_loss"].flatten().fill_null(False).cast(pa.uint8()).to_numpy()
    )
    first_text_idx = sizes_to_offsets(
        pc.list_value_length(examples["texts"]).to_numpy()
    )
    return (
        tokens,
        np.repeat(loss_flags, np.diff(text_offsets)),
        text_offsets[first_text_idx],
    )


def _compute_piece_offsets(
    example_offsets: np.ndarray, loss_cumsum: np.ndarray, limits: SequenceLimits
) -> np.ndarray:
    """Return piece offsets, splitting at example boundaries and wherever a limit is reached."""
    piece_offsets = [example_offsets]
    starts = example_offsets[:-1]
    ends = example_offsets[1:]
    while len(starts):
        loss_limit_idx = np.searchsorted(
            loss_cumsum, loss_cumsum[starts] + limits.loss_tokens, "right"
        )
        max_ends = np.minimum(starts + limits.tokens, loss_limit_idx - 1)
        starts = max_ends[max_ends < ends]
        ends = ends[max_ends < ends]
        piece_offsets.append(starts)
    return np.sort(np.concatenate(piece_offsets))

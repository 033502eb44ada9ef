"""Consistent-hash sharding with virtual nodes and bounded loads, using built-in Spark functions.

Each shard owns many virtual nodes on a hash ring, and a key maps to the next node clockwise from
its hash. Once a shard is full, its keys overflow clockwise to the next shard with spare capacity.
All keys in one *arc*, the hash range preceding a node, follow the same overflow path. Assignments
are therefore computed from per-arc row counts, and rows look up their shard by rank on the ring.
"""

from __future__ import annotations

import hashlib
import json
import math
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    count,
    from_json,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from lakeferry.runtime import materialize

_RUNS_SCHEMA = "array<struct<slice: int, arc: int, first: long, rows: long, shard: int, slot: long>>"


class VirtualNode(NamedTuple):
    """One virtual node of a shard. Its position does not depend on the number of shards."""

    position: int
    shard: int
    replica: int


def build_hash_ring(shards: int, virtual_nodes: int) -> list[VirtualNode]:
    """Return all virtual nodes in clockwise order, sorted by signed 64-bit position."""

    def make_node(shard: int, replica: int) -> VirtualNode:
        digest = hashlib.blake2b(f"{shard}/{replica}".encode(), digest_size=8).digest()
        return VirtualNode(int.from_bytes(digest, signed=True), shard, replica)

    return sorted(
        make_node(shard, i) for shard in range(shards) for i in range(virtual_nodes)
    )


def assign_shards(
    df: DataFrame,
    shards: int,
    key: str = "doc_id",
    virtual_nodes: int = 256,
    slack: float = 0.0,
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based row index within the shard.

    Without ``slack``, shard row counts differ by at most one. With it, no shard exceeds
    (1 + slack) times the mean, rounded up, and fewer keys move when shards or rows are added.

    Rows are placed by key only, so duplicate texts do not cause skew. Null is a valid key.
    Rows that share a key each get their own slot and overflow to other shards as usual.
    Empty input returns no rows. Existing ``shard`` and ``slot`` columns are overwritten.

    Collected and broadcast data has one row per virtual node, shard and task at any input size.
    """
    if shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "shards and virtual_nodes must be positive, and slack not negative"
        )
    ring = build_hash_ring(shards, virtual_nodes)
    ranked_df = materialize(
        _rank_by_ring_position(df, key).withColumn("arc", _find_arc_index(ring))
    )
    rank_ranges = (
        ranked_df.groupBy("slice", "arc")
        .agg(F.min("rank").alias("first"), count("*").alias("rows"))
        .collect()
    )
    assignments_df = df.sparkSession.range(1, numPartitions=1).select(
        inline(
            _array_literal(
                list(_assign_rank_ranges(rank_ranges, ring, shards, slack)),
                _RUNS_SCHEMA,
            )
        )
    )
    offset = col("rank") - col("first")
    assigned_row = (
        col("row")
        .withField("shard", col("shard"))
        .withField("slot", col("slot") + offset)
    )
    return (
        ranked_df.join(broadcast(assignments_df), ["slice", "arc"])
        .where((offset >= 0) & (offset < col("rows")))
        .select(assigned_row.alias("row"))
        .select("row.*")
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet directory per shard, where file name order matches slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _rank_by_ring_position(df: DataFrame, key: str) -> DataFrame:
    """Range-partition by ring position and add a consecutive ``rank`` per partition (``slice``).

    The serial number lets a partition boundary fall between identical rows. It is generated after
    a sort so that a retried task partitions its rows the same way.
    """
    sort_cols = ["position", "content"]
    return (
        df.select(xxhash64(key).alias("position"), struct("*").alias("row"))
        .withColumn("content", xxhash64(col("row").cast("string")))
        .sortWithinPartitions(*sort_cols)
        .withColumn("serial", monotonically_increasing_id())
        .repartitionByRange(*sort_cols, "serial")
        .sortWithinPartitions(*sort_cols)
        .select(
            "row",
            "position",
            spark_partition_id().alias("slice"),
            monotonically_increasing_id().alias("rank"),
        )
    )


def _find_arc_index(ring: list[VirtualNode]) -> Column:
    """Count the virtual nodes before ``position`` by binary search. The last arc wraps around."""
    positions = _array_literal([node.position for node in ring], "array<long>")
    strides = lit([1 << bit for bit in reversed(range(len(ring).bit_length()))])

    def advance(index: Column, stride: Column) -> Column:
        is_before = get(positions, index + stride - 1) < col("position")
        return when(is_before, index + stride).otherwise(index)

    return aggregate(strides, lit(0), advance)


def _assign_rank_ranges(
    rank_ranges: list[Row], ring: list[VirtualNode], shards: int, slack: float
) -> Iterator[dict]:
    """Yield shard assignments for rank ranges, moving overflow clockwise one node at a time.

    Each shard is filled from its own arcs first, in a fixed order, so that the same few arcs
    overflow on every run.
    """
    total_rows = sum(rank_range.rows for rank_range in rank_ranges)
    if slack:
        capacity = [math.ceil((1 + slack) * total_rows / shards)] * shards
    else:
        capacity = [
            total_rows // shards + (shard < total_rows % shards)
            for shard in range(shards)
        ]
    load = [0] * shards

    sorted_ranges = sorted(
        rank_ranges, key=lambda r: (ring[r.arc % len(ring)].replica, r.first)
    )
    pending = deque(
        (rank_range.arc, rank_range.asDict()) for rank_range in sorted_ranges
    )
    while pending:
        node_index, current = pending.popleft()
        shard = ring[node_index % len(ring)].shard
        assigned = min(current["rows"], capacity[shard] - load[shard])
        if assigned:
            yield current | {"rows": assigned, "shard": shard, "slot": load[shard]}
            load[shard] += assigned
        if remaining := current["rows"] - assigned:
            pending.append(
                (
                    node_index + 1,
                    current | {"first": current["first"] + assigned, "rows": remaining},
                )
            )


def _array_literal(values: list, data_type: str) -> Column:
    """Encode a large list as one constant, since ``lit`` would build an expression per element."""
    return from_json(lit(json.dumps(values)), data_type)

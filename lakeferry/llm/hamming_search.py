"""Exact nearest neighbour search over 64-bit codes by multi-index hashing (Norouzi et al., 2012).

Codes are split into m segments and indexed by each. A code that differs from the query in at most
m(r + 1) - 1 bits differs in at most r bits of some segment. The search therefore probes the
segments at increasing radii, verifies candidates against the full code, and stops processing a
query once its k-th distance is within that bound.

The upper bits of a segment identify a *cell* of the index. Spark routes each query to the cells
within its radius, and the task that holds a cell probes the lower bits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    explode,
    from_json,
    get,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    posexplode,
    row_number,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    when,
)

from lakeferry.bloom import bloom_filter_candidates
from lakeferry.llm.arrays import sizes_to_offsets, expand_indices, split_by_budget
from lakeferry.llm.frames import map_batches, add_salted_part
from lakeferry.operators.joins import lookup_join
from lakeferry.runtime import materialize, ship_package, repartition_work, union_all

CODE_BITS = 64

_CANDIDATE_BATCH_SIZE = 1 << 21

# Routing a query to a cell costs about as much as verifying this many candidates.
_CELL_PROBE_COST = 100


class _Segment(NamedTuple):
    """A range of ``width`` bits starting at ``shift``. Tasks probe its lowest ``low`` bits."""

    shift: int
    width: int
    low: int

    def cell(self) -> Column:
        upper = shiftrightunsigned("code", self.shift + self.low)
        return upper.bitwiseAND((1 << self.width - self.low) - 1)

    def cells_within(self, radius: int) -> Column:
        bits = [1 << bit for bit in range(self.width - self.low)]
        flip_masks = [
            sum(subset)
            for count in range(radius + 1)
            for subset in combinations(bits, count)
        ]
        return transform(
            from_json(lit(str(flip_masks)), "array<long>"),
            lambda mask: self.cell().bitwiseXOR(mask),
        )

    def lower(self, codes: np.ndarray) -> np.ndarray:
        return codes >> self.shift & (1 << self.low) - 1

    def set_bits(self, codes: np.ndarray) -> np.ndarray:
        return np.bitwise_count(codes >> self.shift & (1 << self.width) - 1)


def sign_code(vector: Column | str) -> Column:
    """Encode a vector in 64 bits, setting bit i if components i, i + 64, ... have a positive sum.

    Null and NaN components are treated as 0. Returns null for a null or empty vector.
    """
    ship_package(SparkSession.active())
    return arrow_udf(_compute_sign_codes, "long").asNondeterministic()(vector)


def find_nearest_neighbors(
    corpus: DataFrame,
    queries: DataFrame,
    k: int = 10,
    cell_bits: int = 12,
    cell_rows: int = 65_536,
) -> DataFrame:
    """Return the ``k`` nearest rows to each query as ``query_id, rank, neighbor_id, distance``.

    Both inputs need integer ``id`` and ``code`` columns; other columns are ignored. Ranks start at
    1 and ties go to the smaller id. A query that is in the corpus matches itself. Both inputs are
    deduplicated, and rows with a null id or code are dropped. If the corpus has fewer than ``k``
    rows, all are returned for each query. An empty input gives an empty result.

    A cell spans ``cell_bits`` bits and is split if it exceeds ``cell_rows``; neither affects the
    result. Each distinct query code is searched once, and only the k smallest ids per code are
    indexed, since no others can appear in the result.
    """
    if k < 1:
        raise ValueError("k must be positive")
    row_num = row_number().over(Window.partitionBy("code").orderBy("id"))
    corpus = materialize(
        _select_distinct_codes(corpus)
        .withColumn("copy", row_num)
        .where(col("copy") <= k)
    )
    queries = materialize(_select_distinct_codes(queries))
    num_rows = corpus.count()
    k = min(k, num_rows)
    segments = _choose_segments(num_rows, k, cell_bits)
    index = _build_index(corpus, segments, cell_rows)
    cells = materialize(index.drop("members"))

    empty_neighbors = array().cast("array<struct<distance: int, id: long>>")
    pending = queries.select("code").distinct().withColumn("best", empty_neighbors)
    results, radius = [pending.limit(0)], 0
    while num_rows and not pending.isEmpty():
        candidates = _probe_index(pending, index, cells, segments, radius, k)
        top_k = materialize(_merge(pending, candidates, k))
        is_complete = _kth_distance(k) < len(segments) * (radius + 1)
        results.append(top_k.where(is_complete))
        pending = top_k.where(~is_complete)
        radius = radius + 1

    return (
        lookup_join(queries, union_all(results), "code")
        .select(col("id").alias("query_id"), posexplode("best"))
        .selectExpr(
            "query_id", "pos + 1 AS rank", "col.id AS neighbor_id", "col.distance"
        )
    )


def _compute_sign_codes(vectors: pa.Array) -> pa.Array:
    lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
    values = np.nan_to_num(vectors.flatten().fill_null(0).to_numpy())
    vector_idx, positions = expand_indices(lengths)
    sums = np.bincount(
        CODE_BITS * vector_idx + positions % CODE_BITS, values, CODE_BITS * len(vectors)
    )
    return pa.array(
        np.packbits(sums > 0, bitorder="little").view("<i8"), mask=lengths == 0
    )


def _select_distinct_codes(df: DataFrame) -> DataFrame:
    return df.selectExpr("bigint(id) AS id", "bigint(code) AS code").dropna().distinct()


def _choose_segments(num_rows: int, k: int, cell_bits: int) -> list[_Segment]:
    """Choose the segments that minimize the estimated query cost over ``num_rows`` random codes.

    A few wide segments need a large radius and so probe many cells. Many narrow segments produce
    many candidates to verify.
    """
    expected_distance = next(
        d
        for d in range(CODE_BITS + 1)
        if num_rows * _hamming_ball_size(CODE_BITS, d) >= k << CODE_BITS
    )

    def build_segments(count: int) -> list[_Segment]:
        boundaries = [CODE_BITS * i // count for i in range(count + 1)]
        return [
            _Segment(a, b - a, min(b - a, cell_bits)) for a, b in pairwise(boundaries)
        ]

    def estimate_cost(segments: list[_Segment]) -> float:
        radius = expected_distance // len(segments)
        return sum(
            _CELL_PROBE_COST
            * sum(_hamming_ball_size(width - low, step) for step in range(radius + 1))
            + _hamming_ball_size(width, radius) * (1 + num_rows / 2**width)
            for _, width, low in segments
        )

    return min(map(build_segments, range(2, 9)), key=estimate_cost)


def _hamming_ball_size(bits: int, radius: int) -> int:
    return sum(math.comb(bits, distance) for distance in range(radius + 1))


def _build_index(
    corpus: DataFrame, segments: list[_Segment], cell_rows: int
) -> DataFrame:
    """Build the index, with one row of ``members`` per salted part of each cell."""
    cells = posexplode(array(*(segment.cell() for segment in segments)))
    entries = corpus.select(
        struct("id", "code").alias("member"), cells.alias("segment", "cell")
    )
    return materialize(
        add_salted_part(entries, ["segment", "cell"], col("member"), cell_rows)
        .groupBy("segment", "cell", "part")
        .agg(collect_list("member").alias("members"))
    )


def _kth_distance(k: int) -> Column:
    return coalesce(get("best", k - 1)["distance"], lit(CODE_BITS))


def _probe_index(
    queries: DataFrame,
    index: DataFrame,
    cells: DataFrame,
    segments: list[_Segment],
    radius: int,
    k: int,
) -> DataFrame:
    """Search the cells within ``radius`` of each query for candidate neighbours.

    Each cell is sorted ahead of its queries so that they can be streamed. A Bloom filter avoids
    shuffling cells that no query probes.
    """
    nearby_cells = posexplode(
        array(*(segment.cells_within(radius) for segment in segments))
    )
    join_keys = ["segment", "cell"]
    routes = queries.select(
        "code", _kth_distance(k).alias("bound"), nearby_cells.alias(*join_keys)
    )
    routes = routes.withColumn("cell", explode("cell"))
    probes = routes.join(cells, join_keys)
    probed_cells = bloom_filter_candidates(index, routes, join_keys)
    combined_df = repartition_work(
        probed_cells.unionByName(probes, allowMissingColumns=True), *cells.columns
    )
    return map_batches(
        combined_df.sortWithinPartitions(*cells.columns, isnull("members")),
        partial(_search_cells, segments, radius, k),
        "code long, distance int, id long",
    )


def _merge(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    distance_window = Window.partitionBy("code").orderBy(
        asc_nulls_last("distance"), "id"
    )
    neighbor = when(isnotnull("id"), struct("distance", "id"))
    return (
        candidates.unionByName(queries.select("code", inline_outer("best")))
        .withColumn("rank", row_number().over(distance_window))
        .where(col("rank") <= k)
        .groupBy("code")
        .agg(sort_array(collect_list(neighbor)).alias("best"))
    )


def _search_cells(
    segments: list[_Segment], radius: int, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    for batch in batches:
        cell_starts = pc.indices_nonzero(batch["members"].is_valid()).to_pylist()
        for start, end in pairwise(sorted({0, *cell_starts, len(batch)})):
            if (members := batch["members"][start]).is_valid:
                cell = _Cell(segments, batch["segment"][start].as_py(), members.values)
                start += 1
            codes, max_distances = (
                batch[name][start:end].to_numpy() for name in ("code", "bound")
            )
            for chunk in split_by_budget(
                np.full(len(codes), cell.worst_case), _CANDIDATE_BATCH_SIZE
            ):
                yield cell.search(codes[chunk], max_distances[chunk], radius, k)


class _Cell:
    """A lookup table of a cell's members, bucketed by the lower bits of its segment."""

    def __init__(
        self, segments: list[_Segment], segment_idx: int, members: pa.StructArray
    ):
        self.segments = segments
        self.number = segment_idx
        self.segment = segments[segment_idx]
        ids, codes = (values.to_numpy() for values in members.flatten())
        buckets = self.segment.lower(codes)
        num_buckets = 1 << self.segment.low
        bucket_order = np.argsort(buckets)
        self.ids = ids[bucket_order]
        self.codes = codes[bucket_order]
        self.starts = sizes_to_offsets(np.bincount(buckets, minlength=num_buckets))
        self.flipped_bits = np.bitwise_count(np.arange(num_buckets))
        self.worst_case = max(num_buckets, len(ids))

    def search(
        self, codes: np.ndarray, max_distances: np.ndarray, radius: int, k: int
    ) -> dict:
        """Return each query's top k members not found at a smaller radius or earlier segment."""
        query_idx, member_idx = self._candidates(codes, radius)
        diff_bits = codes[query_idx] ^ self.codes[member_idx]
        distances = np.bitwise_count(diff_bits.view(np.uint64))
        matches = np.flatnonzero(distances <= max_distances[query_idx])
        segment_distances = np.array(
            [segment.set_bits(diff_bits[matches]) for segment in self.segments]
        )
        matches = matches[segment_distances.argmin(axis=0) == self.number]
        matches = matches[
            np.lexsort(
                (self.ids[member_idx[matches]], distances[matches], query_idx[matches])
            )
        ]
        matches = matches[expand_indices(np.bincount(query_idx[matches]))[1] < k]
        return {
            "code": codes[query_idx[matches]],
            "distance": distances[matches].astype(np.int32),
            "id": self.ids[member_idx[matches]],
        }

    def _candidates(
        self, codes: np.ndarray, radius: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return indices of query/member pairs exactly ``radius`` bits apart in this segment."""
        diff_bits = codes ^ self.codes[0]
        upper_distances = self.segment.set_bits(diff_bits) - np.bitwise_count(
            self.segment.lower(diff_bits)
        )
        queries, buckets = [], []
        for upper_distance in np.unique(upper_distances).tolist():
            query_idx = np.flatnonzero(upper_distances == upper_distance)
            flip_masks = np.flatnonzero(self.flipped_bits == radius - upper_distance)
            queries.append(np.repeat(query_idx, len(flip_masks)))
            buckets.append(
                (self.segment.lower(codes[query_idx])[:, None] ^ flip_masks).ravel()
            )
        queries = np.concatenate(queries)
        buckets = np.concatenate(buckets)
        probe_idx, offsets = expand_indices(
            self.starts[buckets + 1] - self.starts[buckets]
        )
        return queries[probe_idx], self.starts[buckets[probe_idx]] + offsets

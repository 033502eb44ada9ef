"""Near-duplicate detection with SimHash and covering locality-sensitive hashing (Pagh, 2016).

A covering family for radius r has 2^(r+1) - 1 bit masks, built so that any r bits are all excluded
by at least one mask. Fingerprints within the radius therefore collide under some mask, so there are
no false negatives. Members of a bucket can differ only in the bits that its mask excludes, so an
oversized bucket is split by covering those bits again, with the same guarantee.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    isnull,
    lit,
    min_by,
    struct,
)
from xxhash import xxh64_intdigest

from lakeferry.llm.arrays import (
    sizes_to_offsets,
    to_byte_buffer,
    expand_indices,
    split_by_budget,
)
from lakeferry.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    compute_star_edges,
)
from lakeferry.llm.frames import filter_by_keys, map_batches, row_key
from lakeferry.llm.texts import Words, apply_text_udf
from lakeferry.operators.joins import lookup_join
from lakeferry.runtime import materialize, union_all

HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 1 << 18
_COMPARISON_BATCH_SIZE = 1 << 22
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def simhash(shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of ``text`` after ASCII lowercasing.

    A bit is set if it is set in the XXH64 of more than half of the shingles, including duplicates.
    A text shorter than a shingle counts as one shingle, and a text with no words has fingerprint 0.
    """
    return apply_text_udf(partial(_compute_fingerprints, shingle_words), "long")


def build_covering_masks(radius: int, fixed_mask: int = 0) -> list[int]:
    """Build a covering family of signed 64-bit masks that all include ``fixed_mask``.

    Any ``radius`` free bits are excluded by at least one mask. Each free bit is assigned a non-zero
    vector of radius + 1 bits, and mask v includes the bits whose vector has an odd dot product with
    v. For any ``radius`` vectors, some v is orthogonal to all of them.
    """
    vectors = sorted(range(1, 2 << radius), key=int.bit_count)
    free_bits = [bit for bit in range(64) if not fixed_mask >> bit & 1]
    return sorted(
        {
            fixed_mask
            + sum(
                -(1 << bit) if bit == 63 else 1 << bit
                for i, bit in enumerate(free_bits)
                if (vectors[i % len(vectors)] & selector).bit_count() % 2
            )
            for selector in vectors
        }
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket: int = 256,
) -> DataFrame:
    """Return each row's ``fingerprint`` and ``component_id``, its component's smallest ``doc_id``.

    Fingerprints within Hamming distance ``max_distance`` are linked into connected components.
    ``root`` is the component's smallest fingerprint, and ``key`` is the id plus a hash of the text.
    ``max_bucket`` only controls when a bucket is split and never changes the result.

    Null and blank texts have fingerprint 0 and are matched as usual. Duplicate rows and null ids
    each produce a row; a component with only null ids has a null id. Empty input returns no rows,
    and other columns are ignored. A very long text is fingerprinted in full by the task reading it.
    """
    if shingle_words < 1 or max_distance < 0 or max_bucket < 1 << max_distance:
        raise ValueError(
            "Need shingle_words >= 1 and max_bucket >= 2 ** max_distance >= 1"
        )
    fingerprints_df = materialize(
        docs.select(
            "doc_id",
            row_key().alias("key"),
            simhash(shingle_words).alias("fingerprint"),
        )
    )
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    roots_df = connected_components(
        find_near_duplicate_edges(distinct_df, max_distance, max_bucket)
    )
    components_df = materialize(
        distinct_df.join(roots_df, col("fingerprint") == col("node"), "left").select(
            "fingerprint", "first_id", coalesce("root", "fingerprint").alias("root")
        )
    )
    component_ids_df = components_df.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    return lookup_join(
        fingerprints_df,
        lookup_join(components_df.drop("first_id"), component_ids_df, "root"),
        "fingerprint",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one unchanged row per component: the one with the smallest id, nulls last."""
    members_df = materialize(
        find_near_duplicates(docs, shingle_words, max_distance)
        .groupBy("root", "key")
        .count()
    )
    first_key = min_by("key", struct(isnull("key.doc_id"), "key")).alias("first")
    members_df = lookup_join(
        members_df, members_df.groupBy("root").agg(first_key), "root"
    )
    unique_df = filter_by_keys(
        docs, members_df.where("key <> first OR count > 1"), keep=False
    )
    duplicate_keys_df = members_df.where("key = first AND count > 1")
    if duplicate_keys_df.isEmpty():
        return unique_df
    # Rows with the same id and text can only be distinguished by their other columns.
    deduplicated_df = (
        filter_by_keys(docs, duplicate_keys_df, keep=True)
        .select(row_key().alias("key"), struct("*").alias("row"))
        .groupBy("key")
        .agg(min_by("row", col("row").cast("string")).alias("row"))
    )
    return unique_df.union(deduplicated_df.select("row.*"))


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words = Words.of(pc.ascii_lower(texts))
    buffer, byte_offsets = to_byte_buffer(
        pc.binary_join_element_wise(words.values.cast(pa.string()), "", " ")
    )
    buffer, word_offsets = buffer.tobytes(), sizes_to_offsets(words.counts)
    shingle_lengths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(shingle_lengths, words.counts - shingle_lengths + 1, 0)
    all_text_indices, positions = expand_indices(shingle_counts)

    bit_counts = np.zeros((len(texts), 8, 8))
    for start in range(0, len(positions), _SHINGLE_BATCH_SIZE):
        text_indices = all_text_indices[start : start + _SHINGLE_BATCH_SIZE]
        first_words = (
            word_offsets[text_indices] + positions[start : start + _SHINGLE_BATCH_SIZE]
        )
        byte_ranges = zip(
            byte_offsets[first_words].tolist(),
            (byte_offsets[first_words + shingle_lengths[text_indices]] - 1).tolist(),
        )
        hashes = np.array(
            [xxh64_intdigest(buffer[a:b], HASH_SEED) for a, b in byte_ranges], "<u8"
        )
        for byte_index, byte_values in enumerate(
            hashes.view(np.uint8).reshape(-1, 8).T
        ):
            histogram = np.bincount(
                256 * text_indices + byte_values, minlength=256 * len(texts)
            )
            bit_counts[:, byte_index] += histogram.reshape(-1, 256) @ _BYTE_TO_BITS
    majority_bits = 2 * bit_counts.reshape(-1, 64) > shingle_counts[:, None]
    return pa.array(
        np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
    )


def find_near_duplicate_edges(
    fingerprints_df: DataFrame, radius: int, max_bucket: int
) -> DataFrame:
    """Return edges that connect distinct fingerprints exactly as all pairs within ``radius`` do."""
    masks = lit(build_covering_masks(radius)).cast("array<long>")
    entries_df = fingerprints_df.select("fingerprint", explode(masks).alias("mask"))
    bucket_dfs = []
    while entries_df is not None:
        entries_df = entries_df.withColumn("bucket", expr("fingerprint & mask"))
        sizes_df = entries_df.groupBy("mask", "bucket").count().where("count > 1")
        candidates_df = materialize(
            lookup_join(entries_df, sizes_df, "mask", "bucket").where("count > 1")
        )
        bucket_dfs.append(candidates_df.where(col("count") <= max_bucket))
        entries_df = _split_oversized_buckets(
            candidates_df.where(col("count") > max_bucket), radius
        )
    members_df = (
        union_all(bucket_dfs).groupBy("mask", "bucket").agg(collect_set("fingerprint"))
    )
    return map_batches(
        members_df.drop("mask", "bucket"),
        partial(_find_bucket_edges, radius),
        EDGE_SCHEMA,
    )


def _split_oversized_buckets(oversized_df: DataFrame, radius: int) -> DataFrame | None:
    """Pair each fingerprint with finer masks covering its excluded bits. Return None if empty."""
    masks = [row.mask for row in oversized_df.select("mask").distinct().collect()]
    if not masks:
        return None
    mask_pairs = [
        (mask, cover) for mask in masks for cover in build_covering_masks(radius, mask)
    ]
    covers_df = oversized_df.sparkSession.createDataFrame(
        pa.table(list(zip(*mask_pairs)), ["mask", "cover"])
    )
    entries_df = oversized_df.join(broadcast(covers_df), "mask").selectExpr(
        "fingerprint", "cover AS mask"
    )
    # Different masks can share a finer mask, so deduplicate to avoid overcounting its members.
    return entries_df.distinct()


def _find_bucket_edges(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    """Verify Hamming distances within each bucket and keep at most one edge per member."""
    for batch in batches:
        buckets = batch.column(0)
        sizes = pc.list_value_length(buckets).to_numpy().astype(np.int64)
        for row_slice in split_by_budget(sizes**2, _COMPARISON_BATCH_SIZE):
            fingerprints = buckets[row_slice].flatten().to_numpy()
            bucket_indices, positions = expand_indices(sizes[row_slice])
            remaining = sizes[row_slice][bucket_indices] - positions - 1
            indices = np.arange(len(fingerprints))
            pairs = []
            for offset in range(1, sizes[row_slice].max()):
                indices = indices[remaining[indices] >= offset]
                distances = np.bitwise_count(
                    (fingerprints[indices] ^ fingerprints[indices + offset]).view(
                        np.uint64
                    )
                )
                pairs.append(indices[distances <= radius] + [[0], [offset]])
            yield compute_star_edges(*fingerprints[np.hstack(pairs)])

"""Exact counts of all frequent phrases, computed with a vertically partitioned suffix tree.

Every word in the corpus starts a suffix, which is truncated to a few words. As in ERA (Mansour et
al., 2011), the suffix tree is partitioned by variable-length prefixes: a heavy prefix, whose
subtree is too large for the memory budget, is extended one word at a time until all subtrees fit.
Prefixes are then grouped up to the budget, and each group's subtrees are built independently.

The first scan finds the heavy prefixes. The second pre-aggregates identical suffixes and routes
each to its prefix's bucket (the ``lane`` column), in the only large shuffle. No global list of
words or prefixes is collected. A hot phrase reaches its bucket once per text batch, so duplicate
leaves within a bucket are merged incrementally.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, make_valid_utf8
from xxhash import xxh64_intdigest

from lakeferry.llm.arrays import (
    to_binary_array,
    byte_lengths,
    to_byte_buffer,
    split_by_budget,
)
from lakeferry.llm.frames import map_batches
from lakeferry.llm.suffix_subtrees import PHRASE_FIELDS, Leaves, Subtrees
from lakeferry.llm.texts import UNDETERMINED_LANG, Words, sanitized_text
from lakeferry.runtime import materialize

# Characters that end a text segment. Phrases never span segments.
_PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"
_NORMALIZATION_TABLE = np.frombuffer(
    bytes.maketrans(_PHRASE_DELIMITERS, b"\n" * len(_PHRASE_DELIMITERS)).lower(),
    np.uint8,
)

_TEXT_BATCH_BYTES = 5 << 20
_SUFFIX_BATCH_SIZE = 1 << 20
_EMPTY_WORD = 0

_SAMPLES_PER_BUDGET = 64
_MAX_BITMAP_WORDS = 1 << 22
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_MIN_BUCKETS = 1024
_GROUPS_PER_TASK = 8

# A typical group is one budget plus at most one half-budget bucket, and is built in a single pass.
_MAX_BUFFERED_BUDGETS = 1.5


class PhraseCounts(NamedTuple):
    """The ``occurrences`` of each ``phrase`` and the total number of ``words``, per ``lang``."""

    phrases: DataFrame
    totals: DataFrame


def count_phrases(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    budget_bytes: int = 128 << 20,
) -> PhraseCounts:
    """Count phrases of 1 to ``max_words`` words seen at least ``min_count`` times, per ``lang``.

    ASCII letters are lowercased. Texts are split into segments on ``.,;:!?`` and line breaks, and
    segments into words on spaces and tabs. All occurrences within a segment are counted, including
    overlapping ones. The words of a phrase are joined with single spaces.

    A task uses about ``budget_bytes`` to build subtrees, and rarely twice that, regardless of skew
    toward one word or passage. The budget never affects the result; a larger one improves shuffle
    compression on a large corpus. A very long text needs about ten times its size in memory in the
    task that reads it.

    Null text is treated as empty and a null ``lang`` as ``und``. Duplicate rows are each counted,
    empty input produces empty DataFrames, and other columns are ignored.
    """
    if min(min_count, budget_bytes) < 1 or not 0 < max_words < 256:
        raise ValueError(
            "min_count and budget_bytes must be positive, and max_words 1 to 255"
        )
    lang = make_valid_utf8(coalesce(col("lang").cast("string"), lit(UNDETERMINED_LANG)))
    texts = docs.select(lang.alias("lang"), sanitized_text().alias("text"))
    partitioner = VerticalPartition.of(texts, max_words, budget_bytes)

    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, partitioner.size // max(_GROUPS_PER_TASK * budget_bytes, 1 << 26)
    )
    blocks = map_batches(
        texts, partitioner.parcels, "lane long, size long, parcel binary"
    )
    sorted_blocks = blocks.repartition(num_partitions, "lane").sortWithinPartitions(
        "lane"
    )
    count_partition = partial(_count_group_phrases, budget_bytes, min_count)
    counts = materialize(map_batches(sorted_blocks, count_partition, PHRASE_FIELDS))
    totals = counts.where("phrase = ''").selectExpr("lang", "occurrences AS words")
    return PhraseCounts(counts.where("phrase <> ''"), totals)


class VerticalPartition(NamedTuple):
    """Partitioner that maps each suffix to a prefix, and each prefix to one of ``lanes`` buckets.

    ``crowded`` is a bounded-size bitmap over the hashes of the heavy prefixes, which are extended.
    False positives are extended too, which does not affect the counts. ``size`` is the estimated
    memory footprint of the full tree, in bytes.
    """

    max_words: int
    crowded: np.ndarray
    lanes: int
    size: int

    @classmethod
    def of(
        cls, texts: DataFrame, max_words: int, budget_bytes: int
    ) -> VerticalPartition:
        """Build a partitioner by sampling subtree sizes for all prefix lengths in one corpus scan.

        A prefix is heavy if it exceeds half the budget, which leaves headroom for sampling error.
        """
        sample_partition = partial(
            _sample_prefixes, max_words, budget_bytes / _SAMPLES_PER_BUDGET
        )
        prefix_sizes = materialize(
            map_batches(texts, sample_partition, "depth int, prefix long, size double")
            .groupBy("depth", "prefix")
            .agg(F.sum("size").alias("size"))
            .where(f"depth = 0 OR size > {budget_bytes / 2}")
        )
        tree_bytes, num_prefixes = prefix_sizes.selectExpr(
            "sum(if(depth = 0, size, 0))", "count(*)"
        ).first()
        bitmap = np.zeros(min(16 * num_prefixes + 1, _MAX_BITMAP_WORDS), np.int64)
        bitmap_words = (
            prefix_sizes.groupBy(expr(f"prefix DIV 64 % {len(bitmap)} AS place"))
            .agg(expr("bit_or(shiftleft(1L, int(prefix % 64))) AS bits"))
            .toArrow()
        )
        bitmap[bitmap_words["place"].to_numpy()] = bitmap_words["bits"].to_numpy()
        tree_bytes = math.ceil(tree_bytes or 0)
        return cls(
            max_words,
            bitmap,
            max(2 * tree_bytes // budget_bytes, _MIN_BUCKETS),
            tree_bytes,
        )

    def parcels(self, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        """Pre-aggregate identical suffixes in each batch and serialize one block per bucket."""
        for suffixes in _iter_suffixes(self.max_words, batches):
            leaves, buckets = self._assign(Subtrees.build(suffixes))
            order = np.argsort(
                buckets.astype(np.min_scalar_type(self.lanes)), kind="stable"
            )
            leaves = leaves.take(order)
            buckets = buckets[order]
            starts = np.flatnonzero(np.diff(buckets, prepend=-1))
            yield {
                "lane": buckets[starts],
                "size": np.add.reduceat(leaves.sizes(), starts),
                "parcel": leaves.to_parcels(np.append(starts, len(buckets))),
            }

    def _assign(self, tree: Subtrees) -> tuple[Leaves, np.ndarray]:
        """Assign each leaf to the subtree and bucket of its shortest non-heavy prefix.

        A heavy prefix sits above the subtree roots, so it is emitted as a leaf of its own with the
        total count of its descendants.
        """
        leaves = tree.leaves
        hashes = _hash_prefixes(tree.leaves)
        root_depths = np.zeros(len(leaves.totals), np.uint8)
        parts = []
        is_heavy = np.ones(len(root_depths), bool)
        for depth in range(self.max_words):
            if depth:
                candidates = np.flatnonzero(is_heavy)
                is_word = leaves.paths[depth, candidates] != _EMPTY_WORD
                is_heavy[candidates] = is_word & self._is_marked(
                    hashes[depth, candidates]
                )
            root_depths += is_heavy
            starts, totals = tree.nodes(depth)
            starts, totals = starts[is_heavy[starts]], totals[is_heavy[starts]]
            paths = leaves.paths[:, starts]
            paths[depth + 1 :] = _EMPTY_WORD
            parts.append(
                (paths, totals, root_depths[starts] - 1, hashes[depth, starts])
            )
        root_indices = root_depths, np.arange(len(root_depths))
        # A suffix that ends at a heavy prefix is already included in that prefix's total.
        remaining_indices = np.flatnonzero(leaves.paths[root_indices] != _EMPTY_WORD)
        subtree_leaves = leaves._replace(root_depths=root_depths).take(
            remaining_indices
        )
        parts.append((*subtree_leaves[1:], hashes[root_indices][remaining_indices]))
        *columns, prefix_hashes = (
            np.concatenate(column, axis=-1) for column in zip(*parts)
        )
        return Leaves(leaves.words, *columns), prefix_hashes % self.lanes

    def _is_marked(self, hashes: np.ndarray) -> np.ndarray:
        return self.crowded[hashes // 64 % len(self.crowded)] >> hashes % 64 & 1 == 1


def iter_bucket_groups(
    blocks: Iterable[dict], budget_bytes: int
) -> Iterator[Iterator[dict]]:
    """Lazily group bucket-sorted blocks, splitting between buckets once the budget is reached."""
    group_id, group_bytes, current_bucket = 0, 0, None

    def assign_group(block: dict) -> int:
        nonlocal group_id, group_bytes, current_bucket
        if group_bytes >= budget_bytes and block["lane"] != current_bucket:
            group_id, group_bytes = group_id + 1, 0
        group_bytes, current_bucket = group_bytes + block["size"], block["lane"]
        return group_id

    return (group for _, group in groupby(blocks, assign_group))


def build_subtrees(blocks: Iterable[dict], budget_bytes: int) -> Subtrees:
    """Build subtrees from one or more blocks. Memory grows only with the distinct leaf count."""

    def merge_blocks(subtrees: Subtrees | None, buffer: list[bytes]) -> Subtrees:
        leaves = Leaves.from_parcels(buffer)
        return Subtrees.build(subtrees.leaves.joined(leaves) if subtrees else leaves)

    subtrees, buffer, buffered_bytes = None, [], 0
    for block in blocks:
        if buffered_bytes >= _MAX_BUFFERED_BUDGETS * budget_bytes:
            subtrees, buffer, buffered_bytes = merge_blocks(subtrees, buffer), [], 0
        buffer.append(block["parcel"])
        buffered_bytes += block["size"]
    return merge_blocks(subtrees, buffer)


def _count_group_phrases(
    budget_bytes: int, min_count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    for group in iter_bucket_groups(
        (row for batch in batches for row in batch.to_pylist()), budget_bytes
    ):
        yield from build_subtrees(group, budget_bytes).frequent_phrases(min_count)


def _sample_prefixes(
    max_words: int, spacing: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    """Sample about one suffix per ``spacing`` bytes and yield its prefixes and weight in bytes."""
    rng = np.random.default_rng(TaskContext.get().partitionId())
    for suffixes in _iter_suffixes(max_words, batches):
        sizes = suffixes.sizes()
        sample_indices = np.flatnonzero(rng.uniform(0, spacing, len(sizes)) < sizes)
        yield {
            "depth": np.repeat(np.arange(max_words), len(sample_indices)),
            "prefix": _hash_prefixes(suffixes.take(sample_indices))[:-1].ravel(),
            "size": np.tile(np.maximum(sizes[sample_indices], spacing), max_words),
        }


def _hash_prefixes(leaves: Leaves) -> np.ndarray:
    """Return a non-negative prefix hash for each depth and leaf, deterministic across tasks."""
    is_used = np.zeros(len(leaves.words), bool)
    word_hashes = np.zeros(len(leaves.words), np.uint64)
    is_used[leaves.paths] = True
    used_words = leaves.words.filter(is_used).to_numpy(zero_copy_only=False)
    word_hashes[is_used] = np.fromiter(map(xxh64_intdigest, used_words), np.uint64)
    hashes = word_hashes.take(leaves.paths)
    for depth in range(1, len(hashes)):
        hashes[depth] += hashes[depth - 1] * _HASH_MULTIPLIER
    hashes >>= 16
    return hashes.view(np.int64)


def _iter_suffixes(
    max_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Leaves]:
    """Yield the suffix starting at each word of the texts, in bounded-size batches."""
    for batch in batches:
        for chunk in split_by_budget(byte_lengths(batch["text"]), _TEXT_BATCH_BYTES):
            vocabulary, lang_ids, word_ids, segment_ids = _tokenize(batch[chunk])
            for start in range(0, len(word_ids), _SUFFIX_BATCH_SIZE):
                batch_lang_ids = lang_ids[start : start + _SUFFIX_BATCH_SIZE]
                paths = np.full(
                    (max_words + 1, len(batch_lang_ids)), _EMPTY_WORD, np.int32
                )
                paths[0] = batch_lang_ids
                for offset, row in enumerate(paths[1:]):
                    lookahead = slice(start + offset, start + offset + len(row))
                    length = len(word_ids[lookahead])
                    in_segment = (
                        segment_ids[lookahead] == segment_ids[start : start + length]
                    )
                    np.copyto(row[:length], word_ids[lookahead], where=in_segment)
                ones = np.ones(len(batch_lang_ids), np.uint8)
                yield Leaves(vocabulary, paths, totals=ones, root_depths=ones - 1)


def _tokenize(
    texts: pa.RecordBatch,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the word and language vocabulary, plus each token's language, word and segment IDs."""
    data, offsets = to_byte_buffer(texts["text"])
    segments = pc.split_pattern(
        to_binary_array(_NORMALIZATION_TABLE[data], offsets), "\n"
    )
    words = Words.of(segments.flatten().view(pa.string()))
    terms = pa.concat_arrays(
        [pa.array([""]), texts["lang"].cast(pa.string()), words.values]
    )
    encoded = terms.view(pa.binary()).dictionary_encode()
    lang_ids, word_ids = np.split(encoded.indices.to_numpy()[1:], [len(texts)])
    text_indices = pc.list_parent_indices(segments).to_numpy()[words.owners]
    return encoded.dictionary, lang_ids[text_indices], word_ids, words.owners

"""Depth-truncated suffix subtrees over words, in the array form of ERA (Mansour et al., 2011).

A subtree contains the suffixes that share a prefix. It is stored as its sorted leaves, with the
depth at which each branches from the previous one. A node is then a contiguous range of leaves, and
the frequency of its phrase is the sum of their counts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from lakeferry.llm.arrays import sizes_to_offsets, byte_lengths, to_byte_buffer

PHRASE_FIELDS = "lang string, phrase string, occurrences long"

# Serialization delimiters that never occur in UTF-8: one ends each word, the other the word list.
_WORD_END, _WORDS_END = b"\xff", b"\xfe"
_LEAF_DTYPE = np.dtype([("total", "<u4"), ("root_depth", "u1")])

# Memory needed to build a subtree, per element of a leaf's path and per byte of its words.
_BYTES_PER_STEP = 28
_BYTES_PER_BYTE = 3


class Leaves(NamedTuple):
    """Truncated suffixes and their occurrence counts.

    ``paths`` has one column per leaf, holding indices into the binary vocabulary ``words``. Each
    path starts with its language at depth 0, and short paths are padded with the empty word.
    ``root_depths`` holds the prefix length of each leaf's subtree.
    """

    words: pa.Array
    paths: np.ndarray
    totals: np.ndarray
    root_depths: np.ndarray

    def take(self, indices: np.ndarray) -> Leaves:
        return Leaves(
            self.words, *(values.take(indices, axis=-1) for values in self[1:])
        )

    def joined(self, other: Leaves) -> Leaves:
        """Concatenate these leaves with ``other`` and re-encode the combined vocabulary."""
        encoded = pa.concat_arrays([self.words, other.words]).dictionary_encode()
        paths = np.concatenate([self.paths, other.paths + len(self.words)], axis=1)
        metadata = map(np.append, self[2:], other[2:])
        return Leaves(
            encoded.dictionary, encoded.indices.to_numpy().take(paths), *metadata
        )

    def sizes(self) -> np.ndarray:
        """Estimate the memory, in bytes, that each leaf needs while its subtree is built."""
        bytes_per_word = _BYTES_PER_STEP + _BYTES_PER_BYTE * byte_lengths(
            self.words
        ).astype(np.int64)
        return sum(map(bytes_per_word.take, self.paths))

    def to_parcels(self, offsets: np.ndarray) -> list[bytes]:
        """Serialize and compress the leaves between consecutive offsets for the shuffle."""
        delimited = pc.binary_join_element_wise(self.words, b"", _WORD_END).cast(
            pa.large_binary()
        )
        word_bytes, byte_offsets = to_byte_buffer(delimited.take(self.paths.T.ravel()))
        metadata = np.rec.fromarrays([self.totals, self.root_depths], _LEAF_DTYPE).view(
            np.ndarray
        )
        compress = zstandard.ZstdCompressor(level=1).compress
        ranges = zip(
            pairwise(offsets), pairwise(byte_offsets[len(self.paths) * offsets])
        )
        return [
            compress(
                word_bytes[slice(*byte_range)].tobytes()
                + _WORDS_END
                + metadata[slice(*leaf_range)].tobytes()
            )
            for leaf_range, byte_range in ranges
        ]

    @classmethod
    def from_parcels(cls, payloads: Sequence[bytes]) -> Leaves:
        decompressed = map(zstandard.ZstdDecompressor().decompress, payloads)
        word_bytes, metadata = map(
            b"".join, zip(*(payload.split(_WORDS_END, 1) for payload in decompressed))
        )
        metadata = np.frombuffer(metadata, _LEAF_DTYPE)
        encoded = (
            pc.split_pattern(pa.array([word_bytes]), _WORD_END)
            .flatten()[:-1]
            .dictionary_encode()
        )
        paths = np.ascontiguousarray(
            encoded.indices.to_numpy().reshape(len(metadata), -1).T
        )
        return cls(encoded.dictionary, paths, metadata["total"], metadata["root_depth"])


class Subtrees(NamedTuple):
    """Sorted, distinct ``leaves``. ``forks`` is the depth where each diverges from the previous."""

    leaves: Leaves
    forks: np.ndarray

    @classmethod
    def build(cls, suffixes: Leaves) -> Subtrees:
        """Sort the suffixes and merge duplicates into one leaf. Requires at least one suffix."""
        suffixes = suffixes.take(_argsort_paths(suffixes.paths, len(suffixes.words)))
        paths = suffixes.paths
        height = len(suffixes.paths)
        branch_depths = np.full(len(suffixes.totals), height, np.int16)
        for depth in reversed(range(height)):
            np.copyto(
                branch_depths[1:], depth, where=paths[depth, 1:] != paths[depth, :-1]
            )
        branch_depths[0] = 0
        starts = np.flatnonzero(branch_depths < height)
        totals = np.add.reduceat(suffixes.totals, starts, dtype=np.int64)
        return cls(suffixes.take(starts)._replace(totals=totals), branch_depths[starts])

    def nodes(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first leaf index and total occurrence count of each node at ``depth``.

        A leaf only counts within its own subtree, since nodes above it also span other subtrees.
        """
        starts = np.flatnonzero(self.forks <= depth)
        leaves = self.leaves
        prefix_sums = sizes_to_offsets(leaves.totals * (leaves.root_depths <= depth))
        return starts, np.diff(prefix_sums[starts], append=prefix_sums[-1])

    def frequent_phrases(self, min_count: int) -> Iterator[dict]:
        """Yield phrases seen at least ``min_count`` times, and language totals as empty phrases."""
        words = self.leaves.words.cast(pa.string())
        paths = self.leaves.paths
        for depth in range(len(paths)):
            starts, counts = self.nodes(depth)
            is_frequent = counts >= (min_count if depth else 1)
            langs, *phrase_words = map(
                words.take, paths[: depth + 1, starts[is_frequent]]
            )
            phrases = pc.binary_join_element_wise(
                pa.repeat("", len(langs)), *phrase_words, " "
            )
            columns = [
                langs,
                pc.utf8_slice_codeunits(phrases, 1),
                pa.array(counts[is_frequent]),
            ]
            if phrase_words:
                columns = [
                    column.filter(pc.not_equal(phrase_words[-1], ""))
                    for column in columns
                ]
            yield dict(zip(("lang", "phrase", "occurrences"), columns))


def _argsort_paths(paths: np.ndarray, vocab_size: int) -> np.ndarray:
    """Argsort the columns by packing each into one key, dense-ranking keys to avoid overflow."""
    keys = paths[0].astype(np.int64)
    for row in paths[1:]:
        if (int(keys.max()) + 1) * vocab_size >= 1 << 63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * vocab_size + row
    return np.argsort(keys)

"""Helpers for ragged arrays in Arrow batches."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_COUNTED_AT_ONCE = 1 << 20


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def expand_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each flattened element's item index and its position within that item."""
    item_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        item_indices,
        np.arange(len(item_indices)) - sizes_to_offsets(sizes)[item_indices],
    )


def split_by_budget(sizes: np.ndarray, budget: int) -> list[slice]:
    """Split items into balanced chunks. A chunk may exceed ``budget`` by less than one item."""
    offsets = sizes_to_offsets(np.maximum(sizes, 1))
    num_chunks = -(-offsets[-1] // budget)
    split_points = np.searchsorted(offsets, np.linspace(0, offsets[-1], num_chunks + 1))
    return [
        slice(start, end)
        for start, end in pairwise(split_points.tolist())
        if start < end
    ]


def compute_histograms(
    values: np.ndarray, offsets: np.ndarray, num_bins: int
) -> np.ndarray:
    """Compute per-item histograms of values below ``num_bins``, counting long items in chunks."""
    counts = np.zeros((len(offsets) - 1, num_bins), np.int64)
    for start in range(0, len(values), _COUNTED_AT_ONCE):
        end = start + _COUNTED_AT_ONCE
        row_offsets = np.repeat(
            num_bins * np.arange(len(counts)), np.diff(offsets.clip(start, end))
        )
        counts += np.bincount(
            row_offsets + values[start:end], minlength=counts.size
        ).reshape(-1, num_bins)
    return counts


def byte_lengths(values: pa.Array) -> np.ndarray:
    return pc.binary_length(values).to_numpy()


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array with no nulls."""
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of ``values`` between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )

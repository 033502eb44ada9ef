"""Fixed-width content and metadata features, the two views used by the quality classifiers."""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    floor,
    lit,
    log2,
    octet_length,
    pmod,
    replace,
)
from xxhash import xxh32_intdigest

from lakeferry.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    to_byte_buffer,
    compute_histograms,
)
from lakeferry.llm.linear import SparseMatrix
from lakeferry.llm.texts import Words, apply_text_udf, sanitized_text

# Byte classes, numbered from 1. Other bytes, such as lowercase letters and non-ASCII, are class 0.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n\r\v\f",
    ".,;:'\"()-",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_BYTE_TO_CLASS = np.array(
    [
        sum(n for n, chars in enumerate(_BYTE_CLASSES, 1) if chr(byte) in chars)
        for byte in range(256)
    ],
    np.uint8,
)

_WORD_BUCKETS = 127
_CONTENT_WIDTH = _NUM_BYTE_CLASSES**2 + _WORD_BUCKETS + 1
_METADATA_BUCKETS = 1 << 14


def content_view() -> Column:
    """Return length-normalized features describing the text's vocabulary and style.

    These are hashed word frequencies, the distinct word ratio and byte-class bigram frequencies.
    """
    return apply_text_udf(content_features, "binary")


def content_matrix(view: pa.Array) -> np.ndarray:
    return (
        to_byte_buffer(view)[0]
        .view(np.float16)
        .reshape(-1, _CONTENT_WIDTH)
        .astype(np.float64)
    )


def metadata_view(columns: Sequence[str]) -> Column:
    """Return hashed metadata features: ``columns``, text size, and mean line and word lengths."""
    text = sanitized_text()
    size = octet_length(text) + 1

    def mean_segment_size(separator: str) -> Column:
        return size / (size - octet_length(replace(text, lit(separator))))

    features = [
        *(col(name).cast("string") for name in columns),
        floor(log2(size)),
        floor(2 * log2(mean_segment_size("\n"))),
        floor(12 * log2(mean_segment_size(" "))),
    ]
    return array(
        *(
            pmod(F.hash(lit(i), feature), _METADATA_BUCKETS)
            for i, feature in enumerate(features)
        )
    )


def metadata_matrix(view: pa.Array) -> SparseMatrix:
    rows = pc.list_parent_indices(view).to_numpy()
    buckets = view.flatten().to_numpy()
    return SparseMatrix(
        rows, buckets, np.ones(len(rows)), (len(view), _METADATA_BUCKETS)
    )


def content_features(texts: pa.Array) -> pa.Array:
    """Compute the ``content_view`` features for a batch of texts."""

    def normalize_rows(counts: np.ndarray) -> np.ndarray:
        return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    data, offsets = to_byte_buffer(texts)
    byte_classes = _BYTE_TO_CLASS[data]
    end_sentinel = _NUM_BYTE_CLASSES**2
    bigrams = _NUM_BYTE_CLASSES * byte_classes + np.roll(byte_classes, -1)
    bigrams[offsets[offsets > 0] - 1] = end_sentinel
    bigram_freqs = normalize_rows(
        compute_histograms(bigrams, offsets, end_sentinel + 1)[:, :end_sentinel]
    )

    words = Words.of(pc.ascii_lower(texts))
    encoded = words.values.cast(pa.binary()).dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    vocabulary = encoded.dictionary.to_numpy(False)
    buckets = np.fromiter(map(xxh32_intdigest, vocabulary), np.int64) % _WORD_BUCKETS
    word_freqs = normalize_rows(
        compute_histograms(
            buckets[word_ids], sizes_to_offsets(words.counts), _WORD_BUCKETS
        )
    )
    is_first = np.diff(np.sort(words.owners << 32 | word_ids), prepend=-1) != 0
    distinct_ratio = np.bincount(words.owners, is_first, len(texts)) / np.maximum(
        words.counts, 1
    )

    features = np.sqrt(
        np.column_stack([bigram_freqs, word_freqs, distinct_ratio])
    ).astype(np.float16)
    return to_binary_array(features.ravel(), _CONTENT_WIDTH * np.arange(len(texts) + 1))

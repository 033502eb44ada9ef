"""A linear toxicity classifier on character n-grams with naive Bayes scaling.

Each text is represented as a set of hashed n-grams. Spark computes each n-gram's document frequency
in the toxic and non-toxic training texts, which gives its log-count ratio. A logistic regression is
then fitted on features scaled by these ratios, so that informative n-grams are penalized less than
those common to both classes (Wang and Manning, 2012).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    lit,
    log,
    monotonically_increasing_id,
)

from lakeferry.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    byte_lengths,
    to_byte_buffer,
    split_by_budget,
)
from lakeferry.llm.frames import hash_sample, get_valid_labels, map_batches
from lakeferry.llm.linear import LinearModel, SparseMatrix, fit_logistic, sigmoid
from lakeferry.llm.texts import SLICE_BYTES, apply_text_udf, sanitized_text
from lakeferry.runtime import materialize, union_all

_HASH_BITS = 22
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CHARS_AT_ONCE = 1 << 20

# An n-gram is a feature if its G statistic is significant at 0.001 and its ratio is not negligible.
_MIN_G_STATISTIC = 10.83
_MIN_LOG_RATIO = 0.7


@dataclass(frozen=True)
class NgramHasher:
    """Hashes character n-grams of the given lengths, keeping only ``selected`` buckets if set."""

    lengths: Sequence[int]
    selected: np.ndarray | None = None

    def in_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (text index, feature index) pairs as two arrays."""
        padded = [f" {text.casefold()} " for text in texts.to_pylist()]
        code_points = np.maximum(
            np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32), ord(" ")
        )
        text_indices = np.repeat(
            np.arange(len(padded), dtype=np.uint32), list(map(len, padded))
        )
        pairs = np.empty(0, np.int64)
        for start in range(0, len(code_points), _CHARS_AT_ONCE):
            window = slice(start, start + _CHARS_AT_ONCE + max(self.lengths) - 1)
            pairs = np.sort(
                np.concatenate(
                    [pairs, *self._pairs(code_points[window], text_indices[window])]
                )
            )
            pairs = pairs[np.diff(pairs, prepend=-1) != 0]
        return pairs >> _HASH_BITS, pairs & (1 << _HASH_BITS) - 1

    def _pairs(
        self, code_points: np.ndarray, text_indices: np.ndarray
    ) -> Iterator[np.ndarray]:
        hashes = np.zeros(len(code_points) + 1, np.uint64)
        for length in range(1, min(max(self.lengths), len(code_points)) + 1):
            hashes = (hashes[:-1] + code_points[length - 1 :]) * _HASH_MULTIPLIER
            if length in self.lengths:
                features = (hashes >> 64 - _HASH_BITS).view(np.int64)
                rows = text_indices[: len(hashes)]
                if self.selected is not None:
                    features = self._feature_of[features]
                is_valid = (rows == text_indices[length - 1 :]) & (features >= 0)
                yield rows[is_valid].astype(np.int64) << _HASH_BITS | features[is_valid]

    @cached_property
    def _feature_of(self) -> np.ndarray:
        features = np.full(1 << _HASH_BITS, -1, np.int32)
        features[self.selected] = np.arange(len(self.selected))
        return features


@dataclass(frozen=True)
class ToxicityModel:
    """The selected hash ``buckets``, their log-count ``ratios`` and the fitted classifier."""

    lengths: Sequence[int]
    buckets: np.ndarray
    ratios: np.ndarray
    classifier: LinearModel

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability from 0 to 1 that the whole text is toxic.

        The score depends only on the text, so identical texts tie. Null and empty texts score like
        any text with no informative n-grams. All rows and columns are preserved, with no shuffle.
        """
        ngrams = NgramHasher(self.lengths, self.buckets)
        ratios = self.ratios
        margins = self.classifier.margins

        def predict_proba(texts: pa.Array) -> pa.Array:
            rows, features = ngrams.in_texts(texts)
            shape = (len(texts), len(ratios))
            return pa.array(
                sigmoid(margins(SparseMatrix(rows, features, ratios[features], shape)))
            )

        return docs.withColumn("score", apply_text_udf(predict_proba, "double"))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    lengths: Sequence[int] = (3, 4, 5, 6),
    max_examples: int = 20_000,
    max_sample_bytes: int = 64 << 20,
    penalty: float = 1.0,
) -> ToxicityModel:
    """Fit a model on the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    Ratios are computed from all labeled documents, and every informative n-gram becomes a feature;
    the hash space bounds the feature count. The regression is fitted on a hash sample of at most
    ``max_examples`` full texts, with features capped at about ``max_sample_bytes`` regardless of
    text length. Each class may use half of both limits, so the minority class is represented, and
    the bias is corrected for the sampling rates.

    Null and conflicting labels are dropped, and duplicate labels count once. If either class is
    missing, the model is constant: it scores 1 if there are only toxic examples, and 0 otherwise.
    """
    examples_df = materialize(
        docs.select("doc_id", sanitized_text().alias("text")).join(
            get_valid_labels(labels, "toxic"), "doc_id"
        )
    )
    total_count, toxic_count = examples_df.agg(
        F.count("*"), count_if(col("label") == 1)
    ).first()
    if toxic_count in (0, total_count):
        constant_model = LinearModel(np.empty(0), np.inf if toxic_count else -np.inf)
        return ToxicityModel(
            lengths, np.empty(0, np.int32), np.empty(0), constant_model
        )

    ratios_df = _compute_log_count_ratios(
        examples_df, NgramHasher(lengths), toxic_count / total_count
    )
    ratios_table = ratios_df.toArrow().sort_by("bucket")
    buckets = ratios_table["bucket"].to_numpy()
    ratios = ratios_table["ratio"].to_numpy()
    class_counts = np.array([total_count - toxic_count, toxic_count])
    quotas = np.maximum(
        max_examples - class_counts[::-1], max(max_examples // 2, 1)
    ).tolist()
    sample = _sample_examples(
        examples_df, NgramHasher(lengths, buckets), quotas, max_sample_bytes // 2
    )
    targets = sample["label"].to_numpy()
    weights, bias = fit_logistic(
        _build_design_matrix(sample, ratios), targets.astype(np.float64), penalty
    )
    non_toxic_sample_rate, toxic_sample_rate = (
        np.bincount(targets, minlength=2).clip(1) / class_counts
    )
    classifier = LinearModel(
        weights, bias + float(np.log(non_toxic_sample_rate / toxic_sample_rate))
    )
    return ToxicityModel(lengths, buckets, ratios, classifier)


def _compute_log_count_ratios(
    examples_df: DataFrame, ngrams: NgramHasher, prior: float
) -> DataFrame:
    """Return ``bucket`` and ``ratio`` for informative n-grams, with ratios smoothed towards 0."""
    counts_df = (
        map_batches(
            examples_df, partial(_count, ngrams), "bucket int, other int, toxic int"
        )
        .groupBy("bucket")
        .agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic"))
    )
    non_toxic, toxic = col("other"), col("toxic")
    ratio = log(toxic / prior + 2) - log(non_toxic / (1 - prior) + 2)
    g_statistic = 2 * sum(
        coalesce(count * log(count / (class_prior * (non_toxic + toxic))), lit(0.0))
        for count, class_prior in ((non_toxic, 1 - prior), (toxic, prior))
    )
    return counts_df.where(
        (g_statistic >= _MIN_G_STATISTIC) & (F.abs(ratio) >= _MIN_LOG_RATIO)
    ).select("bucket", ratio.cast("float").alias("ratio"))


def _count(ngrams: NgramHasher, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Count a partition's texts per bucket and class, using a fixed-size array."""
    counts = np.zeros((2, 1 << _HASH_BITS), np.int32)
    for batch in batches:
        for row_slice in split_by_budget(byte_lengths(batch["text"]), SLICE_BYTES):
            rows, buckets = ngrams.in_texts(batch["text"][row_slice])
            labels = batch["label"][row_slice].to_numpy()[rows]
            np.add.at(counts.ravel(), labels << _HASH_BITS | buckets, np.int32(1))
    seen_buckets = np.flatnonzero(counts[0] | counts[1])
    yield {
        "bucket": seen_buckets,
        "other": counts[0, seen_buckets],
        "toxic": counts[1, seen_buckets],
    }


def _sample_examples(
    examples_df: DataFrame,
    ngrams: NgramHasher,
    quotas: Sequence[int],
    bytes_per_class: int,
) -> pa.Table:
    """Sample ``label`` and ``features`` in hash order, up to each class's row and byte limits."""

    def extract_features(texts: pa.Array) -> pa.Array:
        rows, features = ngrams.in_texts(texts)
        offsets = sizes_to_offsets(np.bincount(rows, minlength=len(texts)))
        return to_binary_array(features.astype(np.int32), offsets)

    sampled_ids_df = union_all(
        hash_sample(examples_df.where(col("label") == label).select("doc_id"), quota)
        for label, quota in enumerate(quotas)
    )
    features_df = materialize(
        examples_df.join(broadcast(sampled_ids_df), "doc_id", "left_semi")
        .select(
            "doc_id",
            "label",
            apply_text_udf(extract_features, "binary").alias("features"),
        )
        .withColumn("row", monotonically_increasing_id())
    )
    window_sql = (
        "OVER (PARTITION BY label ORDER BY draw, digest ROWS UNBOUNDED PRECEDING)"
    )
    within_budget_df = (
        features_df.selectExpr(
            "row",
            "label",
            "xxhash64(doc_id) AS draw",
            "xxhash64(features) AS digest",
            "length(features) AS size",
        )
        .selectExpr(
            "*",
            f"count(*) {window_sql} AS nth",
            f"sum(size) {window_sql} - size AS before",
        )
        .where(f"nth <= array{tuple(quotas)}[label] AND before < {bytes_per_class}")
    )
    sample = features_df.join(
        broadcast(within_budget_df.select("row", "nth")), "row"
    ).toArrow()
    return sample.sort_by([("label", "ascending"), ("nth", "ascending")])


def _build_design_matrix(sample: pa.Table, ratios: np.ndarray) -> SparseMatrix:
    """Build a sparse matrix of the sample's features, scaled by their log-count ratios."""
    buffer, offsets = to_byte_buffer(sample["features"].combine_chunks())
    features = buffer.view(np.int32)
    rows = np.repeat(
        np.arange(len(sample), dtype=np.int32), np.diff(offsets) // features.itemsize
    )
    return SparseMatrix(rows, features, ratios[features], (len(sample), len(ratios)))

"""A document quality classifier trained with co-training (Blum and Mitchell, 1998).

One classifier uses only a document's text content and the other only its page metadata. In each
round, both score all unlabelled documents and pass their most confident predictions to each other
as pseudo-labels. Both are calibrated on a holdout set of true labels. The same holdout set decides
whether a retrained classifier is accepted, and how each view is weighted in the final score.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, exp, struct, xxhash64

from lakeferry.llm.frames import (
    filter_by_keys,
    hash_sample,
    get_valid_labels,
    row_key,
    flatten_row_struct,
)
from lakeferry.llm.linear import LinearModel, fit_logistic, sigmoid
from lakeferry.llm.quality_views import (
    content_features,
    content_matrix,
    content_view,
    metadata_matrix,
    metadata_view,
)
from lakeferry.llm.texts import apply_text_udf
from lakeferry.runtime import materialize, union_all

_MATRIX_BUILDER_BY_VIEW = {"content": content_matrix, "metadata": metadata_matrix}
_PENALTY_BY_VIEW = {"content": 0.01, "metadata": 1.0}
_OPPOSITE_VIEW = {"content": "metadata", "metadata": "content"}

_CALIBRATION_STRIDE = 4
_PSEUDO_LABEL_WEIGHT = 0.1
_SCORE_COLUMNS = ("content_score", "metadata_score", "score")
_SCORE_FIELDS = ", ".join(f"{name} double" for name in _SCORE_COLUMNS)


@dataclass(frozen=True)
class ViewClassifier:
    """A single-view classifier with its Platt scaling and the number of pseudo-labels it used."""

    view: str
    model: LinearModel
    calibration: LinearModel
    pseudo_labels: int

    @classmethod
    def fit(
        cls, view: str, train: pa.Table, pseudo_labelled: pa.Table, holdout: pa.Table
    ) -> ViewClassifier:
        examples = pa.concat_tables(
            [train, pseudo_labelled], promote_options="permissive"
        )
        build_matrix = _MATRIX_BUILDER_BY_VIEW[view]
        source_weights = [1.0, _PSEUDO_LABEL_WEIGHT]
        sample_weights = np.repeat(source_weights, [len(train), len(pseudo_labelled)])
        features = build_matrix(examples[view].combine_chunks())
        model = fit_logistic(
            features, _extract_labels(examples), _PENALTY_BY_VIEW[view], sample_weights
        )
        margins = model.margins(build_matrix(holdout[view].combine_chunks()))
        return cls(
            view,
            model,
            _fit_platt_scaling(margins[:, None], holdout),
            len(pseudo_labelled),
        )

    def log_odds(self, features: pa.Array) -> np.ndarray:
        margins = self.model.margins(_MATRIX_BUILDER_BY_VIEW[self.view](features))
        return self.calibration.margins(margins[:, None])

    def is_no_worse_than(self, other: ViewClassifier, holdout: pa.Table) -> bool:
        """Check for no more holdout errors than ``other`` and no significantly higher log loss."""
        features = holdout[self.view].combine_chunks()
        signs = 2 * _extract_labels(holdout) - 1
        margins, other_margins = (
            signs * classifier.log_odds(features) for classifier in (self, other)
        )
        loss_diff = np.logaddexp(0, -margins) - np.logaddexp(0, -other_margins)
        return (margins < 0).sum() <= (
            other_margins < 0
        ).sum() and loss_diff.sum() <= np.linalg.norm(loss_diff)

    def belief(self) -> Column:
        """Return the calibrated log-odds of good quality from the column named after the view."""

        def predict_batch(features: pa.Array) -> pa.Array:
            return pa.array(self.log_odds(features))

        return arrow_udf(predict_batch, "double")(self.view)


@dataclass(frozen=True)
class QualityModel:
    """One classifier per view, and the ``blend`` model that combines their calibrated log-odds.

    ``pool`` holds the materialized features of the training corpus.
    """

    metadata_columns: Sequence[str]
    views: Mapping[str, ViewClassifier]
    blend: LinearModel
    pool: DataFrame

    def score(self, docs: DataFrame) -> DataFrame:
        """Add the probability of good quality: ``content_score``, ``metadata_score`` and ``score``.

        Null text is treated as empty and null metadata as its own category. Identical rows get
        identical scores. All rows and columns are preserved, with no shuffle. A very long text is
        not truncated, and needs about twelve times its size in task memory.
        """
        predict = partial(_predict_probabilities, self.views, self.blend)

        def score_batch(texts: pa.Array, metadata: pa.Array) -> pa.Array:
            return predict(content_features(texts), metadata)

        scores = apply_text_udf(
            score_batch, _SCORE_FIELDS, metadata_view(self.metadata_columns)
        )
        scored_df = docs.select(struct("*").alias("row"), scores.alias("scores"))
        return flatten_row_struct(
            scored_df, **{name: col("scores")[name] for name in _SCORE_COLUMNS}
        )

    def pool_scores(self) -> DataFrame:
        """Return ``doc_id``, ``key`` and the scores for each ``pool`` row, without reading text."""
        predict = partial(_predict_probabilities, self.views, self.blend)

        def score_batch(content: pa.Array, metadata: pa.Array) -> pa.Array:
            return predict(content, metadata)

        scores = arrow_udf(score_batch, _SCORE_FIELDS).asNondeterministic()(
            *_MATRIX_BUILDER_BY_VIEW
        )
        return self.pool.withColumn("scores", scores).select(
            "doc_id", "key", "scores.*"
        )

    def keep_of_pool(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter like ``keep``, using stored features. ``docs`` must be the training corpus."""
        rejected_df = self.pool_scores().where(col("score") < threshold)
        return filter_by_keys(docs, rejected_df.select("key").distinct(), keep=False)

    def keep(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the original rows whose ``score`` is at least ``threshold``."""
        input_df = docs.select(
            "text", *self.metadata_columns, struct("*").alias("original")
        )
        return (
            self.score(input_df).where(col("score") >= threshold).select("original.*")
        )


def co_train(
    docs: DataFrame,
    labels: DataFrame,
    metadata_columns: Sequence[str] = ("source", "lang"),
    exchanges: int = 3,
    per_exchange: int = 1_000,
    min_confidence: float = 0.8,
    max_examples: int = 20_000,
) -> QualityModel:
    """Train on ``labels`` (``quality`` is 1 for good, 0 for bad) and on the unlabelled documents.

    Uses a hash sample of at most ``max_examples`` labelled documents, with a quarter held out for
    calibration. Training runs for ``exchanges`` rounds. In round n, each view pseudo-labels up to
    n times ``per_exchange`` documents whose calibrated confidence is at least ``min_confidence``,
    following the class ratio of the true labels. Pseudo-labels are reselected every round, so
    earlier mistakes can be corrected. They have a sample weight of 0.1, and a retrained classifier
    is accepted only if it performs no worse on the holdout set.

    Documents with null or conflicting labels are treated as unlabelled. Pseudo-label candidates
    with identical features in both views are deduplicated. Every document scores 1 if there are no
    negative examples, and 0 if there are only negative examples.
    """
    pool = materialize(
        docs.select(
            "doc_id",
            row_key().alias("key"),
            content_view().alias("content"),
            metadata_view(metadata_columns).alias("metadata"),
        )
        .join(get_valid_labels(labels, "quality"), "doc_id", "left")
        .withColumn("likeness", xxhash64(*_MATRIX_BUILDER_BY_VIEW))
    )
    labelled_df = hash_sample(pool.where("label IS NOT NULL"), max_examples, "likeness")
    sample = labelled_df.select(*_MATRIX_BUILDER_BY_VIEW, "label").toArrow()
    true_labels = _extract_labels(sample)
    if true_labels.all() or not true_labels.any():
        return QualityModel(
            metadata_columns,
            *_build_constant_model(sample, is_good=true_labels.all()),
            pool,
        )

    train, holdout = _split_holdout(sample)
    views = {
        view: ViewClassifier.fit(view, train, train[:0], holdout)
        for view in _MATRIX_BUILDER_BY_VIEW
    }
    for round_num in range(1, exchanges + 1):
        positive_quota = round(round_num * per_exchange * true_labels.mean())
        quotas = {0: round_num * per_exchange - positive_quota, 1: positive_quota}
        pseudo_labelled = _select_pseudo_labels(
            pool.where("label IS NULL"), views, quotas, min_confidence
        )
        for view in views:
            candidate = ViewClassifier.fit(view, train, pseudo_labelled[view], holdout)
            views[view] = (
                candidate
                if candidate.is_no_worse_than(views[view], holdout)
                else views[view]
            )
    view_log_odds = _predict_log_odds(
        views, {view: holdout[view].combine_chunks() for view in views}
    )
    return QualityModel(
        metadata_columns, views, _fit_platt_scaling(view_log_odds, holdout), pool
    )


def _select_pseudo_labels(
    unlabelled_df: DataFrame,
    views: Mapping[str, ViewClassifier],
    quotas: Mapping[int, int],
    min_confidence: float,
) -> dict[str, pa.Table]:
    """Select pseudo-labelled examples for each view from the other's most confident predictions."""
    log_odds_columns = (
        classifier.belief().alias(view) for view, classifier in views.items()
    )
    scores = materialize(
        unlabelled_df.select("likeness", *log_odds_columns).dropDuplicates(["likeness"])
    )

    def select_most_confident(source_view: str, label: int) -> DataFrame:
        label_log_odds = col(source_view) if label else -col(source_view)
        return (
            scores.where(1 / (1 + exp(-label_log_odds)) >= min_confidence)
            .orderBy(label_log_odds.desc(), "likeness")
            .limit(quotas[label])
            .selectExpr(
                "likeness",
                f"{label} AS label",
                f"'{_OPPOSITE_VIEW[source_view]}' AS pupil",
            )
        )

    selected_df = union_all(
        select_most_confident(source_view, label)
        for source_view in views
        for label in quotas
    )
    examples = (
        unlabelled_df.drop("doc_id", "label")
        .join(broadcast(selected_df), "likeness")
        .dropDuplicates(["likeness", "pupil"])
        .toArrow()
        .sort_by("likeness")
    )
    target_views = examples["pupil"].to_numpy()
    return {
        view: examples.filter(target_views == view).select([*views, "label"])
        for view in views
    }


def _split_holdout(sample: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Hold out every fourth row of each class. A single-row class appears in both splits."""
    labels = _extract_labels(sample)
    is_holdout = np.zeros(len(labels), bool)
    is_train = np.ones(len(labels), bool)
    for label in (0, 1):
        class_indices = np.flatnonzero(labels == label)
        is_holdout[class_indices[::_CALIBRATION_STRIDE]] = True
        is_train[class_indices[::_CALIBRATION_STRIDE]] = len(class_indices) == 1
    return sample.filter(is_train), sample.filter(is_holdout)


def _fit_platt_scaling(margins: np.ndarray, holdout: pa.Table) -> LinearModel:
    """Fit Platt scaling, smoothing the targets away from 0 and 1 based on the class counts."""
    labels = _extract_labels(holdout)
    n_pos = labels.sum()
    n_neg = len(labels) - labels.sum()
    return fit_logistic(
        margins, np.where(labels, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2)), 0.1
    )


def _build_constant_model(
    sample: pa.Table, is_good: bool
) -> tuple[dict[str, ViewClassifier], LinearModel]:
    # Large enough in magnitude to saturate the sigmoid at exactly 0 or 1.
    log_odds = 1000.0 if is_good else -1000.0

    def build_classifier(view: str) -> ViewClassifier:
        num_features = _MATRIX_BUILDER_BY_VIEW[view](
            sample[view].combine_chunks()
        ).shape[1]
        zero_model = LinearModel(np.zeros(num_features), 0.0)
        return ViewClassifier(view, zero_model, LinearModel(np.zeros(1), log_odds), 0)

    views = {view: build_classifier(view) for view in _MATRIX_BUILDER_BY_VIEW}
    return views, LinearModel(np.zeros(len(views)), log_odds)


def _predict_probabilities(
    views: Mapping[str, ViewClassifier],
    blend: LinearModel,
    content: pa.Array,
    metadata: pa.Array,
) -> pa.Array:
    log_odds = _predict_log_odds(views, {"content": content, "metadata": metadata})
    return pa.StructArray.from_arrays(
        list(map(sigmoid, [*log_odds.T, blend.margins(log_odds)])), _SCORE_COLUMNS
    )


def _predict_log_odds(
    views: Mapping[str, ViewClassifier], features: Mapping[str, pa.Array]
) -> np.ndarray:
    return np.column_stack(
        [views[view].log_odds(features[view]) for view in _MATRIX_BUILDER_BY_VIEW]
    )


def _extract_labels(examples: pa.Table) -> np.ndarray:
    return examples["label"].to_numpy().astype(np.float64)

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, xxhash64

from lakeferry.llm import quality_views
from lakeferry.llm.linear import fit_logistic, sigmoid
from lakeferry.llm.quality_classifier import co_train
from lakeferry.llm.recipe import SCHEMAS, read_table
from tests.helpers import as_dict, assert_same_rows, column, table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    junk,
    generate_text,
    with_conflicting_columns,
)


def make_quality_labels(spark, labels):
    return table(
        spark,
        SCHEMAS["labels"],
        [(doc_id, quality, None) for doc_id, quality in labels],
    )


@pytest.fixture(scope="module")
def corpus(spark):
    """Return good documents and single-source junk, with labels that omit all-caps junk."""
    rows = [(i, generate_text(i, 80), "en", "library", None) for i in range(300)]
    rows += [(i, junk(i, 80), "en", "spam", None) for i in range(300, 500)]
    labels = [*((i, 1) for i in range(60)), *((i, 0) for i in range(301, 381, 2))]
    return table(spark, SCHEMAS["documents"], rows), make_quality_labels(spark, labels)


@pytest.fixture(scope="module")
def model(corpus):
    return co_train(
        with_conflicting_columns(corpus[0]), with_conflicting_columns(corpus[1])
    )


def test_content_view_learns_unlabelled_junk_from_metadata_pseudo_labels(
    spark, corpus, model
):
    all_caps_docs = documents(spark, [junk(seed, 80) for seed in range(1000, 1040, 2)])
    baseline = co_train(*corpus, exchanges=0)

    assert all(view.pseudo_labels for view in model.views.values())
    co_trained_scores = column(model.score(all_caps_docs), "content_score")
    assert max(co_trained_scores) < min(
        0.2, *column(baseline.score(all_caps_docs), "content_score")
    )


def test_unlabelled_documents_are_classified_and_kept_unchanged(corpus, model):
    docs = with_conflicting_columns(corpus[0])
    assert_same_rows(model.keep(docs).collect(), docs.where("doc_id < 300").collect())


def test_scoring_and_filtering_match_between_pool_and_raw_documents(corpus, model):
    docs = corpus[0]
    columns = ["doc_id", "content_score", "metadata_score", "score"]
    assert_same_rows(
        model.pool_scores()[columns].collect(), model.score(docs)[columns].collect()
    )
    assert_same_rows(model.keep_of_pool(docs).collect(), model.keep(docs).collect())


def test_scores_match_reference_co_training_loop(corpus, model):
    views = [
        quality_views.content_view(),
        quality_views.metadata_view(["source", "lang"]),
    ]
    features = corpus[0].orderBy(xxhash64("doc_id")).select("doc_id", *views).toArrow()
    ids, content, metadata = (values.combine_chunks() for values in features.columns)
    matrix_builders = [
        lambda indices: quality_views.content_matrix(content.take(indices)),
        lambda indices: quality_views.metadata_matrix(metadata.take(indices)),
    ]
    labels_by_id = as_dict(corpus[1], "doc_id", "quality")
    labels = np.array([labels_by_id.get(i, -1) for i in ids.to_pylist()])
    all_idx = np.arange(len(ids))
    val_idx = np.concatenate([np.flatnonzero(labels == label)[::4] for label in (0, 1)])
    train_idx, (n_neg, n_pos) = np.setdiff1d(
        np.flatnonzero(labels >= 0), val_idx
    ), np.bincount(labels[val_idx])

    def calibrate(margins):
        targets = np.where(labels[val_idx], (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
        return fit_logistic(margins[val_idx], targets, 0.1).margins(margins)

    def train_view(view, teacher_logits):
        # The quotas exceed the corpus size, so every confident prediction becomes a pseudo-label.
        fit_idx = np.append(
            train_idx,
            np.flatnonzero((labels < 0) & (sigmoid(abs(teacher_logits)) >= 0.8)),
        )
        targets = np.where(labels < 0, teacher_logits > 0, labels)
        weights = np.where(labels < 0, 0.1, 1)
        fit = fit_logistic(
            matrix_builders[view](fit_idx),
            targets[fit_idx],
            (0.01, 1)[view],
            weights[fit_idx],
        )
        return calibrate(fit.margins(matrix_builders[view](all_idx))[:, None])

    def accept_unless_worse(new, old):
        new_margins, old_margins = (
            (2 * labels - 1)[val_idx] * log_odds[val_idx] for log_odds in (new, old)
        )
        loss_delta = np.log(sigmoid(old_margins) / sigmoid(new_margins))
        return (
            new
            if sum(new_margins < 0) <= sum(old_margins < 0)
            and sum(loss_delta) <= sum(loss_delta**2) ** 0.5
            else old
        )

    logits = [train_view(view, np.zeros(len(ids))) for view in (0, 1)]
    for _ in range(3):
        logits = [
            accept_unless_worse(train_view(view, logits[1 - view]), logits[view])
            for view in (0, 1)
        ]
    expected = dict(zip(ids.to_pylist(), sigmoid(calibrate(np.column_stack(logits)))))
    assert as_dict(model.pool_scores(), "doc_id", "score") == pytest.approx(
        expected, abs=0.005
    )


def test_co_training_does_not_increase_held_out_error(spark, data_dir):
    docs, labels = (
        read_table(spark, data_dir / "sf0.1", name) for name in ("documents", "labels")
    )
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0

    def count_errors(exchanges):
        scores = co_train(
            docs, labels.where(~is_held_out), exchanges=exchanges
        ).pool_scores()
        return (
            scores.join(labels.where(is_held_out), "doc_id")
            .where("round(score) <> quality")
            .count()
        )

    assert (
        count_errors(3) <= count_errors(0) <= 0.01 * labels.where(is_held_out).count()
    )


def test_edge_case_rows_are_scored_and_duplicates_score_equally(spark, model):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(0, 200_000)]),
        (None, "no id"),
        (100, "one"),
    ]
    scored = model.score(with_conflicting_columns(documents(spark, rows)))
    scores = as_dict(scored, "doc_id", "score")
    assert len(scores) == len(rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert (scores[0], scores[4]) == pytest.approx((scores[1], scores[100]))
    assert scored.columns.count("score") == 1


def test_training_does_not_depend_on_partitioning(corpus, model):
    retrained = co_train(corpus[0].repartition(5), corpus[1].union(corpus[1]))
    assert retrained.blend.weights == pytest.approx(model.blend.weights)


@pytest.mark.parametrize(
    ("qualities", "score"),
    [([], 1.0), ([(0, 1), (1, None), (None, 0), (2, 0), (2, 1)], 1.0), ([(0, 0)], 0.0)],
)
def test_single_class_produces_constant_score(spark, qualities, score):
    docs = documents(spark, ["a", "b", None, (None, "c")])
    scored = co_train(docs, make_quality_labels(spark, qualities)).score(docs)
    assert column(scored, "score") == [score] * 4


def test_trains_with_one_example_per_class(spark):
    docs = documents(spark, [generate_text(0, 50), junk(1, 50)])
    assert column(
        co_train(docs, make_quality_labels(spark, [(0, 1), (1, 0)])).keep(docs),
        "doc_id",
    ) == [0]

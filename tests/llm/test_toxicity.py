"""Tests for the toxicity classifier, using nonsense words in place of real insults."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lakeferry.llm import queries, toxicity
from lakeferry.llm.linear import SparseMatrix, fit_logistic, sigmoid
from lakeferry.llm.recipe import SCHEMAS
from lakeferry.llm.toxicity import NgramHasher, fit_toxicity_model
from tests.helpers import as_dict, assert_same_rows, column, table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_tables,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)

TOXIC_WORDS = ["grumblewug", "blorfing", "yazzock"]


def made_up(seed):
    words = generate_text(seed, 20 + seed % 150).split()
    if seed % 5 == 0:
        words.insert(seed % len(words), random.Random(seed).choice(TOXIC_WORDS))
    return " ".join(words)


def make_toxicity_labels(spark, labels):
    return table(
        spark, SCHEMAS["labels"], [(doc_id, None, toxic) for doc_id, toxic in labels]
    )


@pytest.fixture(scope="module")
def model(spark):
    docs = with_conflicting_columns(documents(spark, map(made_up, range(600))))
    labels = make_toxicity_labels(
        spark, [(seed, int(seed % 5 == 0)) for seed in range(600)] * 2
    )
    return fit_toxicity_model(docs, with_conflicting_columns(labels), max_examples=400)


def test_classifies_held_out_texts(spark, model):
    held_out_docs = documents(
        spark, [(seed, made_up(seed)) for seed in range(1000, 1300)]
    )
    toxic_ids = column(model.score(held_out_docs).where("score >= 0.5"), "doc_id")
    assert toxic_ids == list(range(1000, 1300, 5))


def test_ratios_use_all_labelled_texts_regardless_of_sampling(model):
    doc_freq = sum("grumblewug" in made_up(seed) for seed in range(600))
    _, [bucket] = NgramHasher([6]).in_texts(pa.array(["grum"]))
    _, buckets = NgramHasher([6]).in_texts(pa.array(["grumblewug"]))
    ratios = dict(zip(model.buckets.tolist(), model.ratios.tolist()))
    assert bucket not in ratios
    assert [ratios[b] for b in buckets] == pytest.approx(
        [math.log((doc_freq / 0.2 + 2) / 2)] * 7
    )


def test_scores_match_reference_ratios_and_newtons_method(spark):
    def hash_ngrams(text):
        padded, buckets = f" {text.lower()} ", set()
        for start in range(len(padded) - 3):
            hashed = 0
            for char in padded[start : start + 4]:
                hashed = (hashed + ord(char)) * 0x9E3779B97F4A7C15 % 2**64
            buckets.add(hashed >> 42)
        return buckets

    texts = [made_up(n) for n in range(300)]
    labels = [int(n % 5 == 0) ^ (n < 9) for n in range(200)]
    doc_buckets = list(map(hash_ngrams, texts))
    prior = np.mean(labels)
    ratios = {}
    counts = Counter(
        (bucket, label)
        for buckets, label in zip(doc_buckets, labels)
        for bucket in buckets
    )
    for bucket in {bucket for bucket, _ in counts}:
        class_stats = [(counts[bucket, 0], 1 - prior), (counts[bucket, 1], prior)]
        total = counts[bucket, 0] + counts[bucket, 1]
        g_stat = 2 * sum(
            count * math.log(count / class_prior / total)
            for count, class_prior in class_stats
            if count
        )
        log_neg, log_pos = (
            math.log(count / class_prior + 2) for count, class_prior in class_stats
        )
        if g_stat >= 10.83 and abs(log_pos - log_neg) >= 0.7:
            ratios[bucket] = log_pos - log_neg
    x_all = np.array(
        [[*(ratios[b] * (b in buckets) for b in ratios), 1] for buckets in doc_buckets]
    )
    penalty = np.diag([1] * len(ratios) + [0])
    weights = 0 * x_all[0]
    x_train = x_all[:200]
    for _ in range(30):
        probs = sigmoid(x_train @ weights)
        hessian = x_train.T * (probs * (1 - probs)) @ x_train + penalty
        weights -= np.linalg.solve(
            hessian, x_train.T @ (probs - labels) + penalty @ weights
        )

    docs = documents(spark, texts)
    fitted = fit_toxicity_model(
        docs, make_toxicity_labels(spark, enumerate(labels)), lengths=[4]
    )

    assert fitted.buckets.tolist() == sorted(ratios)
    expected = dict(enumerate(sigmoid(x_all @ weights)))
    assert as_dict(fitted.score(docs), "doc_id", "score") == pytest.approx(
        expected, abs=0.002
    )


def test_sampling_preserves_minority_class_within_byte_limit(spark, monkeypatch):
    def fit_logistic_spy(features, targets, penalty):
        sample_stats.extend(
            [features.columns.nbytes, np.bincount(targets.astype(int)).tolist()]
        )
        return fit_logistic(features, targets, penalty)

    texts = ["kind words"] * 5_000 + [" ".join(TOXIC_WORDS)] * 6
    sample_stats = []
    labels = make_toxicity_labels(
        spark, [(i, int(i >= 5_000)) for i in range(len(texts))]
    )
    monkeypatch.setattr(toxicity, "fit_logistic", fit_logistic_spy)

    fit_toxicity_model(
        documents(spark, texts), labels, max_examples=100, max_sample_bytes=10_000
    )

    sample_bytes, (n_neg, n_pos) = sample_stats
    assert sample_bytes <= 10_000 and 0 < n_neg < 94 and n_pos == 6


def test_scores_edge_case_and_long_texts_without_truncation(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "mi " * 500_000 + "BLORFING\nyazzock")]
    scores = as_dict(
        model.score(with_conflicting_columns(documents(spark, rows))), "doc_id", "score"
    )
    assert scores.pop(None) > 0.5 and scores[0] == scores[1]
    assert len(scores) == len(EDGE_CASE_TEXTS) and all(
        0 <= score < 0.5 for score in scores.values()
    )


def test_ngrams_cross_chunk_boundaries_but_not_document_boundaries(monkeypatch):
    monkeypatch.setattr(toxicity, "_CHARS_AT_ONCE", 7)
    texts = ["", "a", "Abab abab", "é日🙂\tx", generate_text(0, 20)]
    row_indices, _ = NgramHasher([2, 4]).in_texts(pa.array(texts))
    padded = [
        f" {text.lower()} ".replace("\t", " ").replace("\n", " ") for text in texts
    ]
    ngram_sets = [
        {t[i : i + n] for n in (2, 4) for i in range(len(t) - n + 1)} for t in padded
    ]
    assert np.bincount(row_indices).tolist() == list(map(len, ngram_sets))


@pytest.mark.parametrize(
    ("verdicts", "score"),
    [
        ([], 0.0),
        ([(0, 0), (1, None), (None, 1), (2, 0), (2, 1)], 0.0),
        ([(0, 1)], 1.0),
        ([(0, 1), (1, 0)], 0.5),
    ],
)
def test_uninformative_labels_produce_constant_score(spark, verdicts, score):
    docs = documents(spark, ["a", "b", None, (None, "c")])
    scored = fit_toxicity_model(docs, make_toxicity_labels(spark, verdicts)).score(docs)
    assert column(scored, "score") == [score] * 4


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory):
    tables = make_edge_case_tables()
    scores = queries.toxicity_scores(
        spark, write_corpus(tmp_path_factory.mktemp("true"), tables)
    )
    held_out = set(column(scores.where("held_out"), "doc_id"))
    tables["labels"] = [
        (doc_id, quality, quality if doc_id in held_out else toxic)
        for doc_id, quality, toxic in tables["labels"]
    ]
    rescored = queries.toxicity_scores(
        spark, write_corpus(tmp_path_factory.mktemp("flipped"), tables)
    )
    assert_same_rows(rescored.collect(), scores.collect())


def test_sparse_and_dense_fits_converge():
    rng = np.random.default_rng(0)
    dense = rng.normal(size=(300, 20)) * (rng.random((300, 20)) < 0.3)
    targets = (dense[:, 0] + rng.normal(size=300) > 0.5).astype(float)
    for features in (
        dense,
        SparseMatrix(*dense.nonzero(), dense[dense.nonzero()], dense.shape),
    ):
        fit = fit_logistic(features, targets, penalty=2.0)
        residuals = sigmoid(fit.margins(features)) - targets
        assert (
            np.abs([*(dense.T @ residuals + 2.0 * fit.weights), residuals.sum()]).max()
            < 0.05
        )

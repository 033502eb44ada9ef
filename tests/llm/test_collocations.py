import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeferry.llm.collocations import score_collocations, top_collocations
from lakeferry.llm.phrase_counts import (
    PhraseCounts,
    VerticalPartition,
    build_subtrees,
    count_phrases,
    iter_bucket_groups,
)
from lakeferry.llm.suffix_subtrees import Leaves, Subtrees
from tests.helpers import as_dict, assert_same_rows, measure_peak_memory, table
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns

RANKED_COLUMNS = "lang rank phrase occurrences first_occurrences rest_occurrences words score".split()


def corpus(spark, pairs):
    return table(spark, "lang string, text string", pairs)


def generate_repetitive_text(seed, num_words):
    """Generate small-vocabulary text with varied separators, so long phrases repeat and scores tie."""
    rng = random.Random(seed)
    vocabulary = ["a", "B", "b", "Öl", "öl", "a\0", "\xa0", "🙂"]
    words = rng.choices(vocabulary, [9, 3, 3, 2, 2, 1, 1, 1], k=num_words)
    separators = rng.choices(
        [" ", "\t ", ". ", "\x0b", "!?", "\r\n"], [40, 4, 1, 1, 1, 1], k=num_words
    )
    return "".join(map(str.__add__, words, separators))


EDGE_CASE_PAIRS = [
    *((None, text) for text in EDGE_CASE_TEXTS * 3),
    *(
        (lang, generate_repetitive_text(seed, 400))
        for seed, lang in enumerate(["und", "a", "A b", "", None] * 4)
    ),
    ("en", generate_text(0, 30_000)),
]


@pytest.mark.parametrize("budget_bytes", [2_000, 1 << 26])
def test_counts_and_ranks_match_reference_regardless_of_memory_budget(
    spark, budget_bytes
):
    counts = count_phrases(
        with_conflicting_columns(corpus(spark, EDGE_CASE_PAIRS)), 3, 5, budget_bytes
    )

    expected = brute_force.phrase_counts(EDGE_CASE_PAIRS)
    assert_same_rows(
        counts.phrases.collect(), [(*k, n) for k, n in expected.items() if n >= 3]
    )
    for percent in (100, 60):
        top_df = top_collocations(
            score_collocations(counts, percent), per_lang=150
        ).select(RANKED_COLUMNS)
        assert_same_rows(
            top_df.collect(), brute_force.collocations(EDGE_CASE_PAIRS, 3, percent, 150)
        )


def test_skewed_prefix_is_extended_until_subtrees_fit_budget(spark):
    pairs = [("en", f"one two three four w{i // 2}") for i in range(6_000)]
    budget = 20_000
    docs = corpus(spark, pairs)

    chunks = VerticalPartition.of(docs, 5, budget).parcels(
        docs.toArrow().to_batches(500)
    )
    counts = count_phrases(docs, 2, 5, budget)

    buckets = (
        pa.concat_tables(map(pa.table, chunks))
        .group_by("lane")
        .aggregate([("size", "sum")])
    )
    sizes = buckets["size_sum"].to_numpy()
    assert sizes.max() < budget < sizes.sum() / 100
    expected = brute_force.phrase_counts(pairs)
    assert_same_rows(
        counts.phrases.collect(), [(*key, n) for key, n in expected.items()]
    )


def test_counts_phrases_in_segment_exceeding_suffix_batch_size(spark):
    counts = count_phrases(corpus(spark, [("en", "la di " * 600_000)]), max_words=3)
    assert as_dict(counts.phrases, "phrase", "occurrences") == {
        **dict.fromkeys(["la", "di", "la di"], 600_000),
        **dict.fromkeys(["di la", "la di la", "di la di"], 599_999),
    }


@pytest.mark.parametrize("pairs", [[], [(None, None), ("en", ""), ("en", ". ,")]])
def test_input_without_words_returns_no_collocations(spark, pairs):
    assert top_collocations(
        score_collocations(count_phrases(corpus(spark, pairs), 1))
    ).isEmpty()


def test_scores_are_exact_when_products_exceed_64_bits(spark):
    n = 9 * 10**15 + 7
    x_count = 3 * 10**15 + 1
    y_count = 3 * 10**15 + 2
    xy_count = 10**15
    rows = [("en", "x", x_count), ("en", "y", y_count), ("en", "x y", xy_count)]
    counts = PhraseCounts(
        table(spark, "lang string, phrase string, occurrences long", rows),
        table(spark, "lang string, words long", [("en", n)]),
    )
    assert (
        score_collocations(counts).first().score
        == 1000 * xy_count * n // (x_count * y_count)
        == 999
    )


def test_leaves_are_sorted_when_paths_overflow_single_sort_key():
    words = pa.array([b"w%d" % i for i in range(100_000)])
    paths = np.random.default_rng(0).choice([0, 7, 99_999], (6, 5_000))
    ones = np.ones(5_000, int)
    leaves = Subtrees.build(Leaves(words, paths, ones, ones)).leaves
    unique_paths, totals = np.unique(paths, axis=1, return_counts=True)
    assert np.array_equal(leaves.paths, unique_paths) and np.array_equal(
        leaves.totals, totals
    )


@settings(max_examples=200, deadline=None)
@given(
    sizes=st.lists(st.tuples(st.integers(0, 12), st.integers(1, 9))).map(sorted),
    budget=st.integers(1, 40),
)
def test_groups_keep_buckets_intact_and_end_once_budget_is_reached(sizes, budget):
    chunks = [{"lane": bucket, "size": size} for bucket, size in sizes]

    groups = list(map(list, iter_bucket_groups(chunks, budget)))

    assert [row for group in groups for row in group] == chunks
    assert sum(len({row["lane"] for row in group}) for group in groups) == len(
        dict(sizes)
    )
    assert all(sum(row["size"] for row in group) >= budget for group in groups[:-1])
    for group in groups:
        assert (
            sum(row["size"] for row in group if row["lane"] != group[-1]["lane"])
            < budget
        )


def test_aggregates_phrase_across_many_batches_in_bounded_memory():
    def make_chunk(*words):
        leaf = Leaves(
            pa.array(words), np.arange(3)[:, None], np.array([1 << 20]), np.array([2])
        )
        return {
            "size": int(leaf.sizes()[0]),
            "parcel": leaf.to_parcels(np.arange(2))[0],
        }

    chunks = [make_chunk(b"en", b"of", b"the"), make_chunk(b"en", b"the", b"end")]
    counts = {}

    def aggregate(num_batches):
        subtrees = build_subtrees(
            (chunks[3 * i >= num_batches] for i in range(num_batches)), 50_000
        )
        for columns in subtrees.frequent_phrases(1):
            counts.update(
                zip(columns["phrase"].to_pylist(), columns["occurrences"].to_pylist())
            )

    small_peak = measure_peak_memory(lambda: aggregate(3_000))
    large_peak = measure_peak_memory(lambda: aggregate(60_000))

    assert counts == {"of the": 20_000 << 20, "the end": 40_000 << 20}
    assert large_peak < 2 * small_peak

from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakeferry.llm import queries
from lakeferry.llm.mixing import (
    assign_cyclic_weights,
    mix_sources,
    plan_mix,
    compute_word_counts,
)
from lakeferry.operators.ordering import MAX_GROUP_ROWS
from lakeferry.runtime import settings
from tests.helpers import as_dict, assert_same_rows, column, table
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)

SIZES_SCHEMA = "doc_id long, source string, size long"
WEIGHTS_SCHEMA = "source string, weight double"


def test_word_counts_handle_edge_case_and_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 200_000)]
    sizes = as_dict(
        compute_word_counts(with_conflicting_columns(documents(spark, texts))),
        "doc_id",
        "size",
    )
    assert sizes == {i: len(brute_force.words(text)) for i, text in enumerate(texts)}


@pytest.mark.parametrize("max_group_rows", ["2", "100"])
def test_weights_cycle_by_code_point_with_null_last(spark, max_group_rows):
    sorted_sources = ["", "B", "a", "a10", "a2", "￿", "🙂", None]
    sizes = table(
        spark, SIZES_SCHEMA, [(0, source, 1) for source in reversed(sorted_sources * 2)]
    )
    with settings(spark, {MAX_GROUP_ROWS: max_group_rows}):
        weights = as_dict(assign_cyclic_weights(sizes, (5, 2, 1)), "source", "weight")
    assert [weights[source] for source in sorted_sources] == [5, 2, 1, 5, 2, 1, 5, 2]


def test_plan_mix_redistributes_excess_from_capped_sources(spark):
    totals = {"small": 10, "middle": 50, None: 140, "wordless": None, "unweighted": 40}
    weights = [
        ("small", 5.0),
        ("middle", 2.0),
        (None, 0.5),
        (None, 0.5),
        ("wordless", 9.0),
    ]
    sizes = table(
        spark, SIZES_SCHEMA, [(0, source, size) for source, size in totals.items()]
    )

    plan = plan_mix(sizes, table(spark, WEIGHTS_SCHEMA, weights))

    targets = {"small": 20, "middle": 100, None: 240, "wordless": 0, "unweighted": 0}
    assert as_dict(plan, "source", "target") == pytest.approx(targets)


def test_copy_count_is_floor_of_rate_plus_deterministic_sample(spark, capsys):
    sizes = spark.range(20_000).selectExpr(
        "id AS doc_id", "'hot' AS source", "7L AS size"
    )
    plan = plan_mix(
        sizes, table(spark, WEIGHTS_SCHEMA, [("hot", 1.0)]), 2.25, max_rate=3, seeds=[7]
    )

    mixed = mix_sources(sizes, plan)

    copy_histogram = Counter(Counter(column(mixed, "doc_id")).values())
    assert copy_histogram.total() == 20_000 and set(copy_histogram) == {2, 3}
    assert copy_histogram[3] == pytest.approx(5_000, abs=250)
    assert column(mix_sources(sizes.repartition(7), plan), "doc_id") == column(
        mixed, "doc_id"
    )
    mixed.explain()
    assert "Python" not in capsys.readouterr().out


def test_single_document_sources_are_upsampled_proportionally(spark):
    sizes = spark.range(400).selectExpr(
        "id AS doc_id", "string(id) AS source", "9L AS size"
    )
    mixed = mix_sources(
        sizes, plan_mix(sizes, assign_cyclic_weights(sizes, [1]), volume=1.3)
    )
    copies = Counter(column(mixed, "doc_id"))
    assert copies == {doc_id: brute_force.copies(doc_id, 1.3) for doc_id in range(400)}
    assert copies.total() - 400 == pytest.approx(120, abs=20)


def test_source_mix_query_preserves_duplicate_rows(spark, tmp_path):
    corpus = write_corpus(tmp_path, {"documents": [(1, "a b c", None, None, None)] * 2})
    sampled_words = column(queries.source_mix(spark, corpus), "taken")
    assert sampled_words == [3 * brute_force.copies(1, 1.5)] * 2


def test_plan_mix_selects_seed_with_lowest_target_error(spark):
    sizes = table(spark, SIZES_SCHEMA, [(i, "few", i**3) for i in range(30)])
    weights = table(spark, WEIGHTS_SCHEMA, [("few", 1.0)])

    def compute_error(seeds):
        plan = plan_mix(sizes, weights, seeds=seeds)
        return abs(
            mix_sources(sizes, plan).agg(F.sum("size")).first()[0] - plan.first().target
        )

    assert compute_error([0, 1, 2]) == min(compute_error([seed]) for seed in range(3))


def test_mix_preserves_columns_of_null_and_duplicate_rows(spark):
    docs = with_conflicting_columns(
        table(spark, SIZES_SCHEMA, [(None, None, 1), (1, None, None)] * 2)
    )
    mixed = mix_sources(
        docs, plan_mix(docs, assign_cyclic_weights(docs, [1]), volume=2)
    )
    expected = [row.asDict() | {"copy": i} for row in docs.collect() for i in (0, 1)]
    assert_same_rows(mixed.collect(), [row.values() for row in expected])

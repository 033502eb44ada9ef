import random
from itertools import combinations, pairwise

import pytest

from lakeferry.llm import simhash
from lakeferry.llm.components import EDGE_SCHEMA, connected_components
from lakeferry.runtime import settings
from tests.helpers import as_dict, assert_same_rows, table
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def to_signed_int64(value):
    return (value + (1 << 63)) % (1 << 64) - (1 << 63)


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
@pytest.mark.parametrize("fixed", [0, to_signed_int64(0xF0F0_FFFF_0F0F_0FF0), ~0b1011])
def test_any_bit_difference_within_radius_is_excluded_by_some_mask(radius, fixed):
    masks = simhash.build_covering_masks(radius, fixed)
    free_bits = [1 << bit for bit in range(64) if not fixed >> bit & 1]
    assert len(masks) < 2 << radius and all(mask & fixed == fixed for mask in masks)
    for flipped_bits in combinations(free_bits, radius):
        assert not all(mask & sum(flipped_bits) for mask in masks)


@pytest.mark.parametrize("shingle_words", [1, 3, 5])
def test_fingerprints_match_brute_force(spark, shingle_words):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(seed, seed) for seed in range(12))]
    docs = documents(spark, texts).withColumn("value", simhash.simhash(shingle_words))
    expected = [
        to_signed_int64(brute_force.fingerprint(text, shingle_words)) for text in texts
    ]
    assert as_dict(docs, "doc_id", "value") == dict(enumerate(expected))


def test_simhash_does_not_truncate_long_text(spark):
    docs = documents(spark, ["early " * 300_000 + "late " * 300_010])
    assert docs.select(simhash.simhash()).first()[0] == to_signed_int64(
        brute_force.fingerprint("late " * 3)
    )


@pytest.mark.parametrize(("radius", "max_bucket"), [(2, 256), (2, 4), (3, 64)])
def test_bucket_splitting_preserves_dense_cluster_connectivity(
    spark, radius, max_bucket
):
    rng = random.Random(radius)
    bits = [1 << bit for bit in (*range(0, 64, 4), 63)]
    centers = [0, rng.getrandbits(64), rng.getrandbits(64)]
    fingerprints = {
        to_signed_int64(rng.choice(centers) ^ sum(rng.sample(bits, rng.randrange(9))))
        for _ in range(400)
    }
    df = table(spark, "fingerprint long", [(value,) for value in fingerprints])

    roots = connected_components(
        simhash.find_near_duplicate_edges(df, radius, max_bucket)
    )

    expected = brute_force.near_duplicate_components(
        {value: value for value in fingerprints}, radius
    )
    assert as_dict(roots, "node", "root") == {
        v: root for v, root in expected.items() if v != root
    }


def test_connected_components_resolves_long_chains_and_hubs_across_partitions(spark):
    nodes = random.Random(0).sample(range(-5000, 5000), 1500)
    edges = [*pairwise(nodes[:800]), *((nodes[800], leaf) for leaf in nodes[801:])]
    df = table(spark, EDGE_SCHEMA, [(max(edge), min(edge)) for edge in edges * 2])
    with settings(spark, NO_COALESCE_CONF):
        roots = as_dict(connected_components(df), "node", "root")
    expected = brute_force.components(nodes, edges)
    assert roots == {node: root for node, root in expected.items() if node != root}


def test_near_dedup_keeps_one_row_per_component_with_duplicate_rows(spark):
    text = generate_text(0, 3000)
    other_text = generate_text(1, 50)
    rows = [
        (5, text),
        (3, text + " end"),
        (3, text + " end"),
        (None, text),
        (9, None),
        (8, " "),
    ]
    rows += [
        (3, other_text),
        (None, "alone"),
        *((i, other_text) for i in range(10, 500)),
    ]
    docs = with_conflicting_columns(documents(spark, rows))

    components = simhash.find_near_duplicates(docs).select("doc_id", "component_id")
    deduplicated = simhash.drop_near_duplicates(docs)

    component_ids = [3, 3, 3, 3, 8, 8, 3, None, *[3] * 490]
    assert_same_rows(
        components.collect(), zip((doc_id for doc_id, _ in rows), component_ids)
    )
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.select("doc_id", "text").collect(), [rows[i] for i in (1, 5, 6, 7)]
    )

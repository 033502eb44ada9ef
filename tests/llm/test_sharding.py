from bisect import bisect_left
from collections import Counter
from itertools import takewhile

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import xxhash64

from lakeferry.llm.sharding import assign_shards, build_hash_ring, write_shards
from lakeferry.runtime import settings
from tests.helpers import as_dict, assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def keys(spark):
    return spark.range(10_007).toDF("doc_id")


def assert_contiguous_and_get_loads(rows):
    loads = Counter(row.shard for row in rows)
    expected_slots = [
        (shard, slot) for shard, load in loads.items() for slot in range(load)
    ]
    assert sorted((row.shard, row.slot) for row in rows) == sorted(expected_slots)
    return loads


@pytest.mark.parametrize(("slack", "capacities"), [(0, {1250, 1251}), (0.1, {1376})])
def test_assigns_keys_to_first_clockwise_shard_with_capacity(keys, slack, capacities):
    hashed = keys.withColumn("hash", xxhash64("doc_id"))
    rows = assign_shards(hashed, 8, virtual_nodes=4, slack=slack).collect()
    loads = assert_contiguous_and_get_loads(rows)
    ring = build_hash_ring(8, 4)
    overflow_count = 0
    for row in rows:
        start = bisect_left(ring, (row.hash,))
        clockwise_shards = (node.shard for node in ring[start:] + ring[:start])
        skipped_shards = list(
            takewhile(lambda shard: shard != row.shard, clockwise_shards)
        )
        assert all(loads[shard] in capacities for shard in skipped_shards)
        overflow_count += bool(skipped_shards)
    assert overflow_count and max(loads.values()) == max(capacities)


def test_adding_shard_reassigns_bounded_fraction_of_keys(keys):
    before, after = (
        as_dict(assign_shards(keys, count), "doc_id", "shard") for count in (16, 17)
    )
    assert sum(before[key] != after[key] for key in before) < 2 * len(before) / 17


def test_shard_assignment_does_not_depend_on_partitioning(spark, keys):
    expected = assign_shards(keys, 16, virtual_nodes=2).collect()
    with settings(spark, NO_COALESCE_CONF):
        sharded = assign_shards(keys.repartition(3), 16, virtual_nodes=2)
    assert_same_rows(sharded.collect(), expected)


def test_balances_edge_case_rows_and_hot_key_preserving_columns(spark, capsys):
    rows = [*enumerate([*EDGE_CASE_TEXTS, generate_text(0, 100_000)])]
    rows += [(None, "no id")] * 3 + [(7, "hot")] * 500
    docs = with_conflicting_columns(documents(spark, rows))
    with settings(spark, NO_COALESCE_CONF):
        sharded = assign_shards(docs, 16)

    assert set(assert_contiguous_and_get_loads(sharded.collect()).values()) == {32, 33}
    assert_same_rows(
        sharded.drop("shard", "slot").collect(), docs.drop("shard", "slot").collect()
    )
    sharded.explain()
    assert "Python" not in capsys.readouterr().out


def test_write_shards_orders_rows_by_slot(spark, keys, tmp_path):
    with settings(spark, NO_COALESCE_CONF):
        write_shards(assign_shards(keys, 2), f"{tmp_path}/shards")
    files = sorted(tmp_path.glob("shards/shard=0/*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert len(files) > 1 and slots == list(range(5004))

"""Tests for small batches against large tables. Auto-broadcast is disabled to simulate scale."""

import re

import pytest
from lakeferry.bloom import bloom_filter_candidates, bloom_anti_join
from lakeferry.operators.ledgers import landing_ledger, upsert_ledger
from lakeferry.plans.loads import UploadTable
from lakeferry.runtime import materialize
from tests.helpers import (
    as_dict,
    assert_same_rows,
    connect_snapshot,
    shuffled_rows,
    table,
)

pytestmark = pytest.mark.usefixtures("large_tables")

STORED_KEY_COUNT = 200_000


def make_writes(spark, key_col, count, seq, step=1):
    return spark.range(0, count * step, step).selectExpr(
        f"'k' || id AS {key_col}",
        f"{seq}L AS seq",
        "'o' AS object_key",
        f"'c{seq}' AS checksum",
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(2_000_000)
    keys_df = spark.range(1_000_000).selectExpr("int(id) AS id")
    counts_df = bloom_filter_candidates(df, keys_df, ["id"]).selectExpr(
        "count_if(id < 1e6)", "count_if(id >= 1e6)"
    )
    true_positives, false_positives = counts_df.first()
    assert true_positives == 1_000_000 and false_positives < 300


def test_anti_join_only_joins_bloom_filter_candidates(spark, capsys):
    schema = "a string, b int, c int"
    unmatched_rows = [("x", None, 0), (None, 1, 0), ("y", 1, 9)]
    df = table(
        spark, schema, [*unmatched_rows, *unmatched_rows, (None, None, 0), ("y", 1, 0)]
    )
    keys_df = table(spark, schema, [(None, None, 5), ("y", 1, 5), ("y", 1, 5)])

    result_df = bloom_anti_join(df, keys_df, ["a", "b"], "rows.c < keys.c")

    result_df.explain()
    assert (
        len(re.findall("BroadcastHashJoin.*Left(?:Anti|Semi)", capsys.readouterr().out))
        >= 2
    )
    assert_same_rows(result_df.collect(), unmatched_rows * 2)
    assert bloom_anti_join(df, keys_df.limit(0), ["a"]).count() == 8


def test_small_batch_does_not_shuffle_ledger(spark, scratch):
    ledger = landing_ledger(spark, scratch)
    upsert_ledger(ledger, make_writes(spark, "url", STORED_KEY_COUNT, seq=5))
    batch_df = make_writes(spark, "url", 100, 7, step=3_000).union(
        make_writes(spark, "url", 50, seq=3)
    )

    with shuffled_rows(spark) as shuffle_counts:
        upsert_ledger(ledger, batch_df)
        upsert_ledger(ledger, batch_df)
        merged_df = materialize(ledger.read())

    assert 0 < sum(shuffle_counts) < 2_000
    counts = as_dict(merged_df.groupBy("checksum").count(), "checksum", "count")
    assert counts == {"c5": STORED_KEY_COUNT - 67, "c7": 100}


def test_small_batch_does_not_shuffle_uploads_or_hot_key_history(spark, scratch):
    uploads = UploadTable(spark, scratch)
    hot_key_df = make_writes(spark, "rel_path", 1, 0).selectExpr(
        "rel_path",
        f"explode(sequence(-{STORED_KEY_COUNT}L, -1L)) AS seq",
        "object_key",
        "checksum",
    )
    uploads.apply(
        make_writes(spark, "rel_path", STORED_KEY_COUNT, seq=5).union(hot_key_df)
    )

    with shuffled_rows(spark) as shuffle_counts:
        uploads.apply(make_writes(spark, "rel_path", 2, seq=7))

    assert 0 < sum(shuffle_counts) < 100
    updated_counts = as_dict(
        uploads.current.read().where("seq = 7"), "rel_path", "uploads"
    )
    assert updated_counts == {"k0": STORED_KEY_COUNT + 2, "k1": 2}


def test_batch_interrupted_between_commits_is_counted_once(spark, scratch):
    def simulate_crash(*_):
        raise KeyboardInterrupt

    failing_uploads = UploadTable(spark, scratch)
    failing_uploads.current.upsert = simulate_crash
    with pytest.raises(KeyboardInterrupt):
        failing_uploads.apply(make_writes(spark, "rel_path", 1, seq=2))

    uploads = UploadTable(spark, scratch)
    uploads.apply(
        make_writes(spark, "rel_path", 1, seq=1).union(
            make_writes(spark, "rel_path", 1, seq=2)
        )
    )
    assert uploads.current.read().collect() == [("k0", 2, "o", "c2", 2)]

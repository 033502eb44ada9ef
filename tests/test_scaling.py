"""Tests for cluster scalability: data skew, scan pruning and shared scratch space."""

import random
import re
from itertools import groupby
from operator import itemgetter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id
from lakeferry.operators.joins import add_membership_flags
from lakeferry.operators.ordering import MAX_GROUP_ROWS, OrderedGroups
from lakeferry.runtime import (
    CHECKPOINT_DIR,
    TRANSFER_TASKS,
    materialize,
    run_concurrently,
    create_scratch_folder,
    scratch_scope,
    settings,
    repartition_work,
    get_transfer_task_count,
)


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture
def many_slices(spark):
    conf = {
        MAX_GROUP_ROWS: "20",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, conf):
        yield


@pytest.mark.usefixtures("many_slices")
def test_sliced_groups_match_single_window_results(spark):
    rng = random.Random(5)
    rows = sorted(
        (
            rng.choice(["hot", "hot", "warm", str(position)]),
            position,
            rng.choice([None] * 60 + [position]),
        )
        for position in range(600)
    )
    df = spark.createDataFrame(rows + rows[::3], "key string, place int, value int")

    groups = (
        OrderedGroups.of(df, ["key"], ["place"])
        .with_previous("previous", "value")
        .with_next("next", "value")
        .with_running_count("seen", "value IS NOT NULL")
    )

    expected = []
    for _, group in groupby(rows, itemgetter(0)):
        group = list(group)
        for index, row in enumerate(group):
            preceding = [value for *_, value in group[:index] if value is not None]
            following = [value for *_, value in group[index + 1 :] if value is not None]
            running_count = len(preceding) + (row[2] is not None)
            expected.append(
                (*row, [None, *preceding][-1], [*following, None][0], running_count)
            )
    assert sorted(groups.rows.collect()) == expected
    assert groups.sliced.groupBy("_slice").count().agg(F.max("count")).first()[0] < 100


def test_skew_join_splits_hot_key_when_broadcast_is_unavailable(spark, capsys):
    skewed_df = spark.range(0, 60_000, 1, 6).selectExpr(
        "id", "if(id % 2 = 0, 0, id) AS key"
    )
    members_df = spark.range(0, 60_000, 3).toDF("key")
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with settings(spark, skew_conf):
        flagged_df = add_membership_flags(skewed_df, "key", member=members_df)
        assert sum(row.member for row in flagged_df.collect()) == 40_000
        assert "skew=true" in get_query_plan(flagged_df, capsys)


def test_repartition_work_keeps_partition_count_after_shuffle_on_same_key(spark):
    with settings(spark, {TRANSFER_TASKS: "8", "spark.sql.shuffle.partitions": "8"}):
        paths_df = spark.range(1000).selectExpr("string(id) AS rel_path").distinct()
        partition_ids = (
            repartition_work(paths_df, "rel_path")
            .select(spark_partition_id())
            .collect()
        )
        partition_sizes = (
            repartition_work(paths_df, "rel_path")
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
    assert len(set(partition_ids)) == len(partition_sizes) == 8


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        [materialized_df] = run_concurrently(
            spark, lambda: materialize(spark.range(0, 1, 1, 1))
        )
        file = Path(materialized_df.inputFiles()[0].removeprefix("file://"))
        assert file.is_file() and file.is_relative_to(spark.conf.get(CHECKPOINT_DIR))
    assert not file.exists()


def make_stub_cluster_session(conf: dict):
    """Return a stub SparkSession for a 100-core cluster."""
    context = SimpleNamespace(
        master="yarn",
        applicationId="test",
        defaultParallelism=100,
        getCheckpointDir=lambda: None,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        create_scratch_folder(make_stub_cluster_session({}), "test")


@pytest.mark.parametrize(
    ("shuffle_partitions", "tasks"), [("200", 400), ("2000", 2000)]
)
def test_transfer_task_count_scales_with_cluster(shuffle_partitions, tasks):
    session = make_stub_cluster_session(
        {"spark.sql.shuffle.partitions": shuffle_partitions}
    )
    assert get_transfer_task_count(session) == tasks

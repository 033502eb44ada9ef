import errno
import os
import pickle
from unittest.mock import Mock

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from lakeferry import open_store, publish
from lakeferry.operators.objects import (
    delete_objects,
    list_objects,
    probe_objects,
    put_payloads,
)
from lakeferry.sources import destinations
from lakeferry.sources.listing import list_files
from lakeferry.sources.store import FolderStore, ObjectStore
from tests.helpers import as_dict, column, read_tree, sha256, write_tree
from tests.odd_snapshot import UNEXPECTED_FILES, UNEXPECTED_KEYS

KEYS = st.lists(
    st.sampled_from([*"ab/.%_~\0é", "%2E", "%25", "x" * 130]), max_size=6
).map("".join)


def raise_connection_reset():
    yield b"first half"
    raise ConnectionResetError


def test_content_types_are_preserved_with_and_without_extended_attributes(
    scratch, monkeypatch
):
    store = FolderStore(scratch)
    xattr_error = OSError(errno.ENOTSUP, "No extended attributes")
    for content_type in ("text/csv", None, "", "x" * 70_000, "application/x-parquet"):
        with monkeypatch.context() as patch:
            patch.setattr(os, "setxattr", Mock(side_effect=xattr_error), raising=False)
            store.put("a/x.parquet", [b"first"], content_type)
        assert store.head("a/x.parquet") == (5, content_type)
        for new_content_type in ("text/plain", content_type):
            store.put("a/x.parquet", [b"second"], new_content_type)
            assert store.head("a/x.parquet") == (6, new_content_type)


def test_put_payloads_handles_null_keys_duplicates_and_empty_input(spark, store):
    schema = "object_key string, content binary"
    content_type = "application/octet-stream"
    rows = [
        (None, b"lost"),
        ("twice.parquet", b"x"),
        ("twice.parquet", b"x"),
        ("", None),
    ]
    assert set(put_payloads(spark.createDataFrame(rows, schema), store).collect()) == {
        ("twice.parquet", "created", 1, sha256(b"x"), content_type),
        ("", "created", 0, sha256(b""), content_type),
    }
    assert put_payloads(spark.createDataFrame([], schema), store).isEmpty()


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(keys=st.sets(KEYS, min_size=40))
def test_folder_store_round_trips_arbitrary_keys_without_collisions(
    spark, scratch, keys
):
    store = FolderStore(scratch.make_scratch("store"))
    for key in keys:
        store.put(key, [key.encode()], None)
    files_df = spark.createDataFrame(
        read_tree(store.objects).items(), "path string, content binary"
    )
    decoded_df = files_df.withColumn("key", store.key_of(col("path")))
    assert as_dict(decoded_df, "key", "content") == {key: key.encode() for key in keys}


@pytest.mark.parametrize("prefix", ["data/", "data/.", "data//", "%_/%", "absent/"])
def test_listing_prefix_is_matched_literally(spark, store, prefix):
    for key in UNEXPECTED_KEYS:
        store.put(key, [b"xy"], None)
    sizes_by_key = as_dict(
        list_objects(spark, store, prefix), "object_key", "size_bytes"
    )
    assert sizes_by_key == {key: 2 for key in UNEXPECTED_KEYS if key.startswith(prefix)}


def test_put_and_delete_are_idempotent(spark, store):
    schema = "object_key string, content binary, content_type string"
    payloads_df = spark.createDataFrame(
        [("k", b"abc", "text/csv"), ("k2", None, None)], schema
    )
    for expected in ("created", "replaced"):
        assert sorted(put_payloads(payloads_df, store).collect()) == [
            ("k", expected, 3, sha256(b"abc"), "text/csv"),
            ("k2", expected, 0, sha256(b""), None),
        ]
    for expected in (("k", "deleted", 3), ("k", "absent", 0)):
        assert delete_objects(
            payloads_df.where("object_key = 'k'"), store
        ).collect() == [expected]
    assert store.head("k2")


@pytest.mark.parametrize("descent_budget", [0, 3, 1000])
def test_listing_finds_all_files_regardless_of_descent_budget(
    spark, scratch, descent_budget
):
    write_tree(scratch, dict.fromkeys(UNEXPECTED_FILES, b""))
    os.mkdir(f"{scratch.path}/empty")
    os.symlink(scratch.path, f"{scratch.path}/loop")
    files_df = list_files(spark, scratch, descent_budget=descent_budget)
    assert column(files_df, "rel_path") == sorted(UNEXPECTED_FILES)


def test_open_store_falls_back_to_pyarrow_filesystem_without_boto3(monkeypatch):
    monkeypatch.setattr(destinations, "find_spec", lambda name: None)
    store = open_store(
        "s3a://bucket/raw/?region=us-east-1&endpoint_override=storage.example"
    )
    assert type(store) is ObjectStore
    assert (store.objects.path, store.objects.uri) == ("bucket/raw", "s3a://bucket/raw")
    assert pickle.loads(pickle.dumps(store)).root.filesystem == store.root.filesystem


def test_overlapping_prefixes_list_each_object_once(spark, store):
    for key in ("a/x", "a/b/x", "a-b/x", "c/x"):
        store.put(key, [b""], None)
    objects_df = list_objects(spark, store, ["a/", "a-b/", "a/b/"])
    assert column(objects_df, "object_key") == ["a-b/x", "a/b/x", "a/x"]
    assert list_objects(spark, store, []).isEmpty()


def test_list_objects_uses_inventory_when_provided(spark, store):
    for key in ("a/x", "b/x"):
        store.put(key, [b"abc"], None)
    inventory_df = spark.createDataFrame(
        [("a/x",), ("a/x",), ("a/gone",), ("b/x",)], "object_key string"
    )
    assert list_objects(spark, store, "a/", inventory_df).collect() == [("a/x", 3)]

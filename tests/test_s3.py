"""Tests for paginated listing, aborted uploads and replication, using a stub S3 client."""

import io
import os
import pickle
import sys
import tempfile
from bisect import bisect_right
from collections import Counter, deque
from itertools import repeat
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeferry import open_store, publish, replicate
from lakeferry.operators.objects import list_objects, probe_objects, put_payloads
from lakeferry.plans.maintenance import migrate_prefix, repair_store
from lakeferry.sources import destinations, s3
from lakeferry.sources.key_ranges import MAX_KEYS_PER_SCAN, KeyRange, scan_key_range
from lakeferry.sources.s3 import MIN_PART_BYTES
from tests.helpers import (
    as_dict,
    column,
    measure_peak_memory,
    sha256,
    table,
    write_tree,
)
from tests.odd_snapshot import parquet_bytes
from tests.stub_s3 import LazyKeySequence, StubClient

EDGE_CASE_KEYS = [
    "a",
    "a/",
    "a/b",
    "a//b",
    "/a",
    "a/../b",
    ".",
    "data-old",
    "data/é %2F+",
    "\U0010ffff",
]


@pytest.fixture
def client(tmp_path):
    return StubClient(tmp_path / "bucket")


class SortedKeyStore:
    def __init__(self, keys):
        self.sorted, self.requests = sorted(keys), 0

    def keys(self, prefix, after, page_keys):
        self.requests += 1
        start = 0 if after is None else bisect_right(self.sorted, after)
        remaining_keys = map(self.sorted.__getitem__, range(start, len(self.sorted)))
        return ((key, 0) for key in remaining_keys if key.startswith(prefix))


def list_in_passes(store, prefix, budget):
    passes, ranges = [], [KeyRange(prefix)]
    while ranges:
        rows = [
            row
            for key_range in ranges
            for row in scan_key_range(store, key_range, budget)
        ]
        passes.append(
            [key for key, _, remaining_range in rows if remaining_range is None]
        )
        ranges = [
            remaining_range
            for *_, remaining_range in rows
            if remaining_range is not None
        ]
    return passes


@settings(max_examples=300, deadline=None)
@given(
    keys=st.sets(st.text("\0/ab\uffff\U0010ffff", max_size=5), max_size=80),
    prefix=st.sampled_from(["", "a", "\U0010ffff"]),
    budget=st.integers(1, 6),
)
def test_range_scans_return_each_key_exactly_once(keys, prefix, budget):
    listed_keys = sum(list_in_passes(SortedKeyStore(keys), prefix, budget), [])
    assert sorted(listed_keys) == sorted(key for key in keys if key.startswith(prefix))


@pytest.mark.parametrize(
    "name",
    [
        "data/part-{:09d}.parquet".format,
        lambda i: sha256(b"%d" % i),
        lambda i: f"{'hot' if i % 3 else i % 999}/{'long' * 50}/{i**2}",
        lambda i: chr(0x4E00 + i % 5_000) + str(i),
    ],
)
def test_listing_passes_and_requests_are_bounded_across_key_distributions(name):
    store = SortedKeyStore(["data/0", *map(name, range(100_000))])
    passes = list_in_passes(store, "", budget=2_000)
    assert sum(map(len, passes)) == 100_001
    assert len(passes) <= 6 and store.requests <= 1_000


def test_listing_large_prefix_is_distributed_across_tasks(spark, tmp_path):
    client = StubClient(
        tmp_path, listed=LazyKeySequence("raw/data/part-{:07d}", 1_000_000)
    )
    store = client.store("s3://bucket/raw/")

    objects_df = list_objects(spark, store, "data/p")

    stats_df = objects_df.selectExpr(
        "count(*)", "count(DISTINCT object_key)", "max(object_key)"
    )
    assert stats_df.first() == (1_000_000, 1_000_000, "data/part-0999999")
    assert len(client.calls()) == len(client.calls("list_objects_v2")) < 1_300
    pages_per_task = Counter(
        call["task"] for call in client.calls() if call["MaxKeys"] > 1
    )
    assert (
        len(pages_per_task) >= 6
        and max(pages_per_task.values()) < 0.3 * pages_per_task.total()
    )
    assert (
        measure_peak_memory(
            lambda: deque(scan_key_range(store, KeyRange(""), MAX_KEYS_PER_SCAN), 0)
        )
        < 1 << 20
    )


def test_edge_case_keys_can_be_put_probed_and_listed_by_literal_prefix(spark, client):
    store = client.store("s3://bucket/raw")
    payloads_df = table(
        spark,
        "store_objects",
        [(key, key.encode(), "text/csv") for key in EDGE_CASE_KEYS],
    )

    put_results = as_dict(
        put_payloads(payloads_df, store), "object_key", "checksum", "content_type"
    )

    assert put_results == {
        key: (sha256(key.encode()), "text/csv") for key in EDGE_CASE_KEYS
    }
    assert client.contents() == {f"raw/{key}": key.encode() for key in EDGE_CASE_KEYS}
    listed_keys = column(
        list_objects(spark, store, ["a/", "a//", "data"]), "object_key"
    )
    assert listed_keys == sorted(
        key for key in EDGE_CASE_KEYS if key.startswith(("a/", "data"))
    )
    prefixes = [call["Prefix"] for call in client.calls("list_objects_v2")]
    assert sorted(prefixes) == ["raw/a/", "raw/data"]

    client.refuses = lambda _, params: params["Key"] == "raw/a"
    keys_df = table(spark, "object_key string", [("a",), ("a//b",), ("b",)])
    probe_results = as_dict(probe_objects(keys_df, store), "object_key", "probe_result")
    assert probe_results == {"a": "error", "a//b": "present", "b": "absent"}


@pytest.mark.parametrize(
    "size", [0, MIN_PART_BYTES - 1, MIN_PART_BYTES, 2 * MIN_PART_BYTES + 1]
)
def test_put_uses_multipart_upload_at_or_above_min_part_size(client, size):
    body = os.urandom(size)
    assert client.store().put("k", [body[:7], body[7:]], "a/b") == (size, sha256(body))
    assert client.contents() == {"k": body} and client.store().head("k") == (
        size,
        "a/b",
    )
    assert len(client.calls("put_object")) == (size < MIN_PART_BYTES)


@pytest.mark.parametrize(
    "refused",
    [
        ["create_multipart_upload"],
        ["upload_part"],
        ["upload_part", "abort_multipart_upload"],
        ["complete_multipart_upload"],
    ],
)
def test_denied_multipart_step_preserves_existing_object_and_touches_no_other_key(
    client, refused
):
    client.store().put("data/a/k", [b"earlier"], None)
    client.refuses = (
        lambda operation, params: operation in refused and params.get("PartNumber") != 1
    )

    with pytest.raises(PermissionError):
        client.store().put("data/a/k", [bytes(MIN_PART_BYTES + 1)], None)

    assert client.contents() == {"data/a/k": b"earlier"}
    assert {call["Key"] for call in client.calls()} == {"data/a/k"}
    assert bool(client.uploads) == ("abort_multipart_upload" in refused)


@pytest.mark.parametrize("error", [ConnectionResetError, KeyboardInterrupt])
@pytest.mark.parametrize("sent", [5, MIN_PART_BYTES + 5])
def test_source_stream_failure_aborts_upload(client, sent, error):
    def yield_chunk_then_raise():
        yield bytes(sent)
        raise error

    client.store().put("k", [b"earlier"], None)
    with pytest.raises(error):
        client.store().put("k", yield_chunk_then_raise(), None)
    assert client.contents() == {"k": b"earlier"} and not client.uploads


def test_range_reads_are_pinned_to_one_object_version(client):
    content = parquet_bytes({"fare": [1.0, 2.0]})
    client.store().put("k", [content], None)
    with client.store().open("k") as source:
        assert pq.ParquetFile(source).read(use_threads=False) == pq.read_table(
            io.BytesIO(content)
        )
        client.store().put("k", [b"replaced"], None)
        with pytest.raises(OSError, match="PreconditionFailed"):
            source.read_at(4, 0)
    with pytest.raises(FileNotFoundError):
        client.store().open("absent")


def test_uri_configures_one_client_per_process(monkeypatch):
    boto3 = Mock()
    boto3.client.return_value.head_object.return_value = {"ContentLength": 3}
    for name in ("boto3", "botocore", "botocore.config"):
        monkeypatch.setitem(sys.modules, name, boto3)
    monkeypatch.setattr(destinations, "find_spec", lambda name: True)

    store = open_store(
        "s3a://bucket/raw/?region=north&scheme=http&endpoint_override=s.example:90"
    )

    assert store.head("k") == pickle.loads(pickle.dumps(store)).head("k") == (3, None)
    [(_, options)] = boto3.client.call_args_list
    assert (options["endpoint_url"], options["region_name"]) == (
        "http://s.example:90",
        "north",
    )
    boto3.client.return_value.head_object.assert_called_with(
        Bucket="bucket", Key="raw/k"
    )


def test_publish_requires_only_upload_permissions(mirror, client):
    large_body = os.urandom(MIN_PART_BYTES + 1)
    write_tree(
        mirror.landing,
        {"a/x.parquet": large_body, "b/x.parquet": large_body, "c.parquet": b""},
    )
    client.refuses = (
        lambda _, params: "/b/" in params["Key"] and params.get("PartNumber") == 2
    )

    reasons = as_dict(publish(mirror, client.store()).outcomes, "rel_path", "reason")

    assert reasons == {
        "a/x.parquet": "new",
        "b/x.parquet": "store_error",
        "c.parquet": "new",
    }
    assert client.contents() == {"data/a/x.parquet": large_body, "data/c.parquet": b""}
    assert [call["Key"] for call in client.calls("abort_multipart_upload")] == [
        "data/b/x.parquet"
    ]
    assert not client.calls("head_object", "get_object", "list_objects_v2")


def test_replication_copies_differences_without_rereading_synced_objects(
    spark, store, client, scratch
):
    source_objects = {
        "a": b"same",
        "a/b": b"new!",
        "a//b": b"",
        "a-refused": b"new",
        "other": b"x",
    }
    for key, body in source_objects.items():
        store.put(key, [body], "text/csv")
    replica = client.store()
    replica_objects = {"a": b"same", "a/b": b"old!", "a-refused": b"", "a+": b"+"}
    for key, body in replica_objects.items():
        replica.put(key, [body], None)
    client.refuses = (
        lambda operation, params: operation == "put_object"
        and params["Key"] == "a-refused"
    )

    def run_replication():
        results_df = replicate(spark, store, replica, "a", scratch / "state")
        return as_dict(results_df, "object_key", "action", "bytes_copied")

    common_results = {
        "a": ("in_sync", 0),
        "a-refused": ("failed", 0),
        "a+": ("extra", 0),
    }
    assert run_replication() == common_results | {
        "a/b": ("replaced", 4),
        "a//b": ("copied", 0),
    }
    assert client.contents() == replica_objects | {"a/b": b"new!", "a//b": b""}
    assert replica.head("a/b") == (4, "text/csv")
    read_count = len(client.calls("get_object"))
    assert run_replication() == common_results | {
        "a/b": ("in_sync", 0),
        "a//b": ("in_sync", 0),
    }
    assert len(client.calls("get_object")) == read_count

    replica.put("a", [b"rot!"], None)
    assert run_replication()["a"] == ("replaced", 4)


def test_replication_reports_failure_on_read_back_mismatch(spark, store, scratch):
    class CorruptingStore(type(store)):
        def put(self, key, chunks, content_type):
            put_result = super().put(key, chunks, content_type)
            super().put(key, [b"garbled"], content_type)
            return put_result

    store.put("k", [b"content"], None)
    assert replicate(spark, store, CorruptingStore(scratch / "replica")).collect() == [
        ("k", "failed", 0)
    ]

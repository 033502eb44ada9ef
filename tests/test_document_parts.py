"""Tests for splitting large state files. All malformed documents are synthetic."""

import json
import re
from collections import deque
from itertools import chain

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeferry import runtime
from lakeferry.operators.state_documents import (
    LEDGER_KINDS,
    extract_document_entries,
    classify_documents,
)
from lakeferry.operators.state_files import DOCUMENT_PART_CHARS, split_long_bodies
from lakeferry.plans.migration import (
    InvalidStateError,
    export_manifests,
    find_manifests,
    load_manifest,
)
from lakeferry.sources.document_parts import (
    PART_CHARS,
    JsonMemberSplitter,
    cut_lines,
    split_stream,
)
from tests.helpers import assert_same_rows, measure_peak_memory, table
from tests.odd_snapshot import EDGE_CASE_BODIES

NAMES = st.sampled_from(["checksums", "a", "", '",:{', "\\", "é🙂"])
SCALARS = NAMES.map(json.dumps) | st.sampled_from(["-1.5e3", "null", "true", '"é,"'])


def nests_of(values):
    return st.lists(values).map(lambda items: f"[{','.join(items)}]") | json_objects(
        values
    )


def json_objects(values):
    members = st.tuples(NAMES.map(json.dumps), values).map(": ".join)
    return st.lists(members, max_size=5).map(lambda items: f" {{{' ,'.join(items)}}}\n")


@st.composite
def damaged(draw, texts):
    text = draw(texts)
    pos = draw(st.integers(0, len(text)))
    replacement = draw(st.sampled_from([*'{}[],:"\\', "", ',"a":1']))
    return draw(
        st.sampled_from(
            [text, text, text[:pos] + replacement + text[pos + 1 :], text + text]
        )
    )


VALUES = st.recursive(SCALARS, nests_of, max_leaves=8)
DOCUMENTS = damaged(json_objects(json_objects(VALUES) | VALUES) | VALUES)


def entries(bodies, nested_key):
    """Return the JSON members in order, or an error string if any body is not a valid object."""
    try:
        values = [json.loads(body, object_pairs_hook=tuple) for body in bodies]
    except ValueError:
        return "invalid"
    if not all(isinstance(value, tuple) for value in values):
        return "no object"
    values = [dict(value).get(nested_key) for value in values] if nested_key else values
    return [member for value in values if isinstance(value, tuple) for member in value]


@settings(max_examples=600, deadline=None)
@given(
    text=DOCUMENTS, size=st.integers(1, 30), nested=st.sampled_from([None, "checksums"])
)
def test_json_splitting_preserves_validity_and_members(text, size, nested):
    bodies, restarts = zip(
        *split_stream([text[:9], text[9:]], JsonMemberSplitter(nested), size)
    )
    actual = entries(bodies, nested)
    if isinstance(actual, list):
        last_restart = max(
            (i for i, restart in enumerate(restarts) if restart), default=0
        )
        actual = entries(bodies[last_restart:], nested)
    assert actual == entries([text], nested)


@given(
    text=st.lists(st.sampled_from(["http", *" \n\rx"])).map("".join),
    size=st.integers(1, 9),
)
def test_line_splitting_preserves_urls(text, size):
    def parse_urls(body):
        return [
            line
            for line in re.split("\r\n|\r|\n", body.strip())
            if line.startswith("http")
        ]

    assert sum(
        (parse_urls(body) for body, _ in split_stream([text], cut_lines, size)), []
    ) == parse_urls(text)


@pytest.mark.parametrize(
    "opening", ["{", '{"checksums": {', '{"one quote too few: 1, ']
)
def test_memory_usage_is_bounded_for_large_documents(opening):
    block = (
        '"a/b.parquet": {"s3_key": "data/a/b.parquet", "checksum": "0123456789"}, '
        * 14_000
    )
    splitter = JsonMemberSplitter("checksums" if "checksums" in opening else None)
    parts = split_stream(chain([opening], [block] * 100, ['"z": 0}']), splitter)
    assert measure_peak_memory(lambda: deque(parts, 0)) < 25 * PART_CHARS


def test_splitting_preserves_document_entries_and_classification(spark):
    bodies = [
        *EDGE_CASE_BODIES,
        '{"checksums": {"a": "1", "b": "2", "c": 3}, "x": [], "checksums": {"d": "4", "a": "5"}}',
        '{"checksums": {"a": "1", "b": "2"}, "p": {"s3_key": "first"}, "p": {}, "checksums": null}',
        '{"p": {"s3_key": "k"}, "q": {"s3_key": "l"}, "r": 1,}',
    ]
    pairs = [(name, body) for name in LEDGER_KINDS for body in bodies]
    documents_df = table(
        spark, "state_documents", [(i, "/d", *pair) for i, pair in enumerate(pairs)]
    )

    with runtime.settings(spark, {DOCUMENT_PART_CHARS: "7"}):
        parts_df = runtime.materialize(split_long_bodies(documents_df))

    assert parts_df.count() > documents_df.count()
    assert_same_rows(
        extract_document_entries(parts_df).collect(),
        extract_document_entries(documents_df).collect(),
    )
    verdicts = [
        classify_documents(df)["state_id", "verdict"].collect()
        for df in (parts_df, documents_df)
    ]
    assert set(verdicts[0]) == set(verdicts[1])


def test_large_manifest_round_trips_and_is_rejected_when_corrupt(spark, scratch):
    ledger_df = spark.range(100_000).selectExpr(
        "'hot/é' || id AS rel_path",
        "'k,' || id AS object_key",
        "sha2(string(id), 256) AS checksum",
    )
    [exported] = export_manifests(ledger_df, scratch).collect()

    loaded_df = find_manifests(scratch, spark.sql("SELECT 'hot' AS data_type"))

    assert scratch.size(exported.manifest_key) > 10 * PART_CHARS
    digests = [
        df.selectExpr("count(*)", "sum(hash(*))").first()
        for df in (loaded_df, ledger_df)
    ]
    assert digests[0] == digests[1]
    with open(
        manifest_path := f"{scratch.path}/{exported.manifest_key}", "ab"
    ) as manifest:
        manifest.write(b"\xff")
    with pytest.raises(InvalidStateError, match="unreadable"):
        load_manifest(spark, manifest_path)

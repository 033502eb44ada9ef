"""Tests for WARC handling, using synthetic pages and archives, some deliberately corrupted."""

import gzip
import random
from pathlib import Path

import pytest

from lakeferry.llm import queries
from lakeferry.llm.recipe import SCHEMAS
from lakeferry.llm.warc_captures import (
    assemble_captures,
    extract_capture_fields,
    metadata_field,
    resolve_revisits,
)
from lakeferry.llm.warc_files import read_records, write_archives
from tests.helpers import as_dict, assert_same_rows, column, read_tree, table
from tests.llm import brute_force
from tests.llm.corpus import generate_text, with_conflicting_columns, write_corpus


def record(
    record_type,
    record_id,
    *concurrent_to,
    block=b"",
    content_type="application/warc-fields",
):
    fields = [f"WARC-Type: {record_type}", f"content-type:\r\n {content_type}"]
    fields += [f"WARC-Record-ID: <{record_id}>"] if record_id else []
    fields += [f"WARC-Concurrent-To: <{target_id}>" for target_id in concurrent_to]
    header = "\r\n".join(["WARC/1.0", *fields, f"Content-Length: {len(block)}"])
    return b"%b\r\n\r\n%b\r\n\r\n" % (header.encode(), block)


def members(captures):
    exprs = (
        "answer.record_id",
        "sort_array(requests.record_id)",
        "sort_array(metadata.record_id)",
    )
    return captures.selectExpr(*exprs).collect()


def test_links_records_across_archives_in_either_direction(spark, scratch):
    plain_records = [
        record("warcinfo", "info"),
        record("request", "q1", "a1"),
        record("response", "a2", "q2"),
        record("metadata", "m2", "q2"),
        record("metadata", "shared", "a2", "a1"),
        record("request", "orphan", "absent"),
        record("resource", None),
    ]
    gzip_records = [
        record("metadata", "m1", "q1"),
        record("revisit", "a1"),
        record("request", "q2"),
    ]
    scratch.write("_plain.warc", [*plain_records, plain_records[1]])
    scratch.write("deep/packed.warc.gz", map(gzip.compress, gzip_records))
    scratch.write("notes.txt", [b"not an archive"])

    captures = assemble_captures(with_conflicting_columns(read_records(spark, scratch)))

    assert_same_rows(
        members(captures),
        [
            ("a1", ["q1"], ["m1", "shared"]),
            ("a2", ["q2"], ["m2"]),
            (None, ["orphan"], []),
            (None, [], []),
        ],
    )


def test_oversized_capture_is_split_across_rows(spark, scratch):
    metadata_ids = [f"m{i:03d}" for i in range(200)]
    scratch.write(
        "a.warc",
        [record("response", "a"), *(record("metadata", m, "a") for m in metadata_ids)],
    )
    rows = members(
        assemble_captures(read_records(spark, scratch), max_nested=50).orderBy("part")
    )
    assert [row[0] for row in rows] == ["a", None, None, None, None]
    assert sorted(record_id for row in rows for record_id in row[2]) == metadata_ids


def test_extracts_fields_from_all_capture_parts(spark, scratch):
    metadata_records = [
        record("metadata", f"m{n}", "a", block=b"f%d: %d" % (n, n)) for n in range(8)
    ]
    scratch.write("a.warc", [record("response", "a"), *metadata_records])
    captures = assemble_captures(read_records(spark, scratch), max_nested=2)
    actual = extract_capture_fields(captures, *(f"f{n}" for n in range(9))).collect()
    assert actual == [("a", *"01234567", None)]


def test_captures_match_reference_graph_traversal(spark, scratch):
    rng = random.Random(0)
    nodes = [f"r{n:03d}" for n in range(500)]
    rng.shuffle(nodes)
    responses = {nodes[0], *nodes[-25:]}
    chain = [rng.sample(nodes[n : n + 2], 2) for n in range(200)]
    edges = chain + [rng.choices(nodes[201:], k=2) for _ in range(200)]
    record_types = {
        node: "response" if node in responses else "metadata" for node in nodes
    }
    adjacency = {node: [dst for src, dst in edges if src == node] for node in nodes}
    scratch.write(
        "a.warc",
        [
            record(record_types[node], node, "absent", *adjacency[node])
            for node in nodes
        ],
    )

    captures = assemble_captures(read_records(spark, scratch))

    edges, expected = edges + [edge[::-1] for edge in edges], {}
    for src, dst in sorted(edges, reverse=True):
        if src not in responses and dst in responses:
            expected[src] = dst
    unmatched = set(nodes) - responses - set(expected)
    roots = brute_force.components(
        unmatched, [edge for edge in edges if unmatched.issuperset(edge)]
    )
    candidates = [
        (roots.get(src), expected[dst]) for src, dst in edges if dst in expected
    ]
    for node, root in roots.items():
        expected[node] = min(
            (response for component, response in candidates if component == root),
            default=root,
        )
    actual = captures.selectExpr("explode(metadata.record_id) AS name", "capture_id")
    assert as_dict(actual, "name", "capture_id") == expected
    assert {expected[node] for node in nodes[1:201]} == {nodes[0]}


def test_round_trip_handles_long_url_and_fails_on_truncated_archive(
    spark, tmp_path, monkeypatch
):
    urls = ["https://a.example/", "https://a.example/" + "x" * 17_000_000, None]
    corpus = write_corpus(
        tmp_path, {"pages": [(n, url, "ab"[:n]) for n, url in enumerate(urls)]}
    )
    sizes = as_dict(queries.warc_round_trip(spark, corpus), "page_id", "payload_bytes")
    assert sizes == {0: 0, 1: 1, 2: 2}

    def write_truncated_archive(pages, folder):
        archive = Path(
            folder.path, write_archives(pages.limit(1), folder).first().archive
        )
        archive.write_bytes(archive.read_bytes()[:-20])

    monkeypatch.setattr(queries, "write_archives", write_truncated_archive)
    with pytest.raises(Exception, match="is damaged"):
        queries.warc_round_trip(spark, corpus)


def test_corruption_is_reported_and_isolated_per_archive(spark, scratch):
    valid_record = record("resource", "a", block=b"body", content_type="text/plain")
    archives = {
        "cut.warc": valid_record + valid_record[:-7],
        "cut.warc.gz": gzip.compress(valid_record) + gzip.compress(valid_record)[:30],
        "garbled.warc.gz": gzip.compress(valid_record) + b"not gzip",
        "junk.warc": valid_record + b"junk\r\n",
        "unsized.warc": valid_record + b"WARC/1.0\r\n\r\n",
    }
    for name, content in (archives | {"empty.warc.gz": b""}).items():
        scratch.write(name, [content])

    records = read_records(spark, scratch)

    sizes = as_dict(records.where("error IS NULL"), "archive", "payload_bytes")
    assert sizes == dict.fromkeys(archives, 4)
    errors = records.where("error IS NOT NULL AND position = 1")
    assert column(errors, "archive") == sorted(archives)


def test_round_trip_preserves_edge_case_pages_and_payloads(spark, scratch):
    large_payload = generate_text(0, 300_000)
    rows = [
        (3, "https://a.example/ü x\r\nWARC-Type: fake", large_payload),
        (2, None, large_payload),
        (2, None, large_payload),
        (None, "https://b.example/", large_payload),
        (4, "https://c.example/", None),
        (5, "https://c.example/", ""),
    ]
    pages = with_conflicting_columns(table(spark, SCHEMAS["pages"], rows))

    manifest = write_archives(pages, scratch, min_revisit_bytes=1)
    captures = assemble_captures(read_records(spark, scratch, with_payloads=True))
    with_page_ids = captures.withColumn("page", metadata_field("Page-ID").cast("long"))
    actual = resolve_revisits(with_page_ids, "page").selectExpr(
        "page",
        "answer.target_uri",
        "string(answer.payload)",
        "original.page",
        "size(requests)",
    )

    assert_same_rows(
        actual.collect(),
        [
            (3, "https://a.example/%C3%BC%20x%0D%0AWARC-Type:%20fake", "", 2, 1),
            (2, "about:blank", large_payload, None, 1),
            (None, "https://b.example/", "", 2, 1),
            (4, "https://c.example/", "", None, 1),
            (5, "https://c.example/", "", None, 1),
        ],
    )
    files = read_tree(scratch)
    assert as_dict(manifest, "archive", "size_bytes") == {
        name: len(files[name]) for name in files
    }
    assert all(
        gzip.decompress(content).startswith(b"WARC/1.1\r\n")
        for content in files.values()
    )
    with pytest.raises(FileExistsError):
        write_archives(pages, scratch)

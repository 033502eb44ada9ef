"""A small snapshot of edge-case rows. All data, including the malformed text, is synthetic."""

import io
import json
import random
from datetime import datetime, timedelta
from pathlib import Path
from unicodedata import normalize

import pyarrow as pa
import pyarrow.parquet as pq

from lakeferry.functions.failures import ERROR_TYPES
from lakeferry.sources.snapshot import SCHEMAS
from tests.helpers import arrow_table, path, sha256, url

DATASETS = [
    "yellow",
    "Yellow",
    "_hidden",
    ".a b%20+'x' ",
    "東:😀",
    "～",
    "x_tripdata_2024-01",
]
PARTITIONS = [
    (m, name, year) for name in DATASETS for year in (2024, 2025) for m in range(1, 13)
]
UNEXPECTED_FILES = [
    "a/x.parquet",
    "a-b/x.parquet",
    "a/tmp/x.parquet",
    "a/b/c/d/e/f.PARQUET",
    "a/line\nbreak.parquet",
    "a/archive.gz",
    "a/.parquet",
    "a/.upload_state.json",
    "a/[open",
    normalize("NFC", "é/x.parquet"),
    normalize("NFD", "é/x.parquet"),
    "top.parquet",
    "no_suffix",
    "%" * 200 + ".parquet",
    "stray.download.tmp",
    "yellow/yellow_tripdata_2024-13.parquet",
    "yellow/green_tripdata_2024-01.parquet",
    path(1) + "\n",
]
UNEXPECTED_KEYS = [
    "",
    "/",
    "data",
    "data/",
    "data/a",
    "data//x",
    "data/../up.old",
    "data/./x",
    "data/yellow",
    "data-old/x.old",
    "%_/%./%~/%2E",
    "long/" + "東." * 300,
    f"data/{path(1)}/below",
]
EDGE_CASE_LINES = [
    "",
    " ",
    "null",
    "[]",
    "{}",
    "{} {}",
    '{"timestamp": "2025-09-01T00:00:00Z", "type": "unknown", "url": "u"} trailing',
    '{"timestamp": "2025-09-01T00:00:00Z", "type": "unknown", "url": "u"},{"end":1}]}',
    '[{"timestamp": "2025-09-01T00:00:00Z", "type": "unknown", "url": "u"}]',
    '{"timestamp": "2025-09-01T00:00:00Z", "type": "unknown", "url": "u",}',
    '{"timestamp": "2025-09-01T00:00:00Z", "type": "unknown", "url": "u", "x": NaN}',
    '{"timestamp": "2025-09-01T00:00:00Z", "type": "unknown", "url": "u", "x": 01}',
    '{"timestamp": "2025-09-01T00:00:00Z", "type": "unknown", "url": "u", "detail": "a\tb"}',
    "{'timestamp': '2025-09-01T00:00:00Z', 'type': 'unknown', 'url': 'u'}",
    ' {"url": "", "type": "unknown", "timestamp": "2025-09-01T00:00:00.5-00:30"} ',
    '{"timestamp": "2025-09-01T00:00:00Z", "type": "unknown", "url": 7}',
    '{"timestamp": "2025-09-01T00:00:00Z", "type": "unknown", "url": 7, "url": "7", "detail": 7}',
    '{"timestamp": "2025-09-01T00:00:00Z", "type": "unknown", "url": "u", "url": null}',
    '{"timestamp": "2025-09-01T00:00:00Z", "type": "Unknown", "url": "u"}',
    '{"timestamp": "2025-09-01T00:00:00Z", "Type": "unknown", "url": "u"}',
    '{"timestamp":"2025-09-01T00:00:00Z","type":"unknown","url":"u","detail":{"a":1,"a":"s"}}',
    r'{"timestamp":"2025-09-01T00:00:00Z","type":"unknown","url":"😀\\\"\/"}',
    '{"timestamp": "2025-03-09T02:30:00+00:00", "type": "unknown", "url": "u", "detail": ""}',
    '{"timestamp": "2025-09-01T00:00:00+23:59", "type": "unknown", "url": "u", "detail": "é"}',
    '{"timestamp": "2025-02-30T00:00:00Z", "type": "unknown", "url": "u"}',
    '{"timestamp": "2025-09-01T24:00:00Z", "type": "unknown", "url": "u"}',
    '{"timestamp": "2025-09-01T00:00:00", "type": "unknown", "url": "u"}',
    '{"timestamp": "2025-09-01T00:00:00.1234567Z", "type": "unknown", "url": "u"}',
    '{"timestamp": "2025-09-01T00:00:00Z\\n", "type": "unknown", "url": "u"}',
    '{"timestamp": 1756684800, "type": "unknown", "url": "u"}',
]
EDGE_CASE_BODIES = [
    None,
    "",
    "null",
    '"{}"',
    "[{}]",
    "17",
    " {}\r\n",
    "{} x",
    '{},"end"]}',
    "{'a': 1}",
    '{"a": Infinity}',
    '{"checksums": "{}"}',
    json.dumps({"checksums": {"東😀": "é"}, "😀": {"s3_key": "\0"}}, ensure_ascii=True),
    '{"checksums": {"lost": "1"}, "checksums": {"u": "1", "v": 2, "u": "", "w": {"x": "y"}}}',
    '{"checksums": {"lost": "1"}, "checksums": null}',
    '{"a": {"s3_key": "first", "checksum": "1"}, "DIR/a": {"checksum": "2", "checksum": "3"}}',
    '{"DIR-not/a": {"s3_key": 5, "Checksum": "1"}, "": true, "DIR/": {"s3_key": ""}}',
    r'{"é\n\"": {"s3_key": "s\\", "checksum": ["1"]}, "b": "{\"checksum\": \"1\"}"}',
    " \n http://a \r\nhttp://b\rhttp://b\n http://c\nHTTP://d\n# note\nhttps://e \t\n",
]
STATE_FILES = [
    ".download_state.json",
    ".upload_state.json",
    ".push_manifest.json",
    "known_missing.txt",
    ".PUSH_MANIFEST.json",
]
CONFIGS = [
    (None, None, None, None, None),
    ("", ["*"], [], True, ""),
    ("data//", ["a/**/*", "[open", None, ""], ["*/tmp/*", None], False, "yellow"),
    ("/", ["**/?.[!x]*", "*[0-9]-1[0-2].parquet"], ["_*", "Y*"], None, "%_"),
    ("data", [], ["*"], False, "."),
]


def write_snapshot(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write the tables as a Parquet snapshot. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def parquet_bytes(columns: dict, **options) -> bytes:
    buffer = io.BytesIO()
    pq.write_table(pa.table(columns), buffer, **options)
    return buffer.getvalue()


def make_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    bodies = {
        partition: [_body(rng, partition), _body(rng, partition)]
        for partition in PARTITIONS
    }

    def sample(items, fraction):
        return [item for item in items if rng.random() < fraction]

    def add_duplicates(rows):
        rows = rows + sample(rows, 0.2)
        return rng.sample(rows, len(rows))

    files = {name: rng.choice([b"", b"x", b"y"]) for name in UNEXPECTED_FILES}
    objects = {key: rng.choice([b"", b"x"]) for key in UNEXPECTED_KEYS}
    for suffix, fraction in {"": 0.5, ".old": 0.3, ".download.tmp": 0.15}.items():
        for target, prefix in ((files, ""), (objects, "data/")):
            for p in sample(PARTITIONS, fraction):
                target[prefix + path(*p) + suffix] = rng.choice(bodies[p])
    paths = [*files, *(path(*p) for p in PARTITIONS)]
    keys = sorted({*objects, *(f"data/{name}" for name in paths)})

    def pick_checksum(partition):
        digest = sha256(rng.choice(bodies[partition]))
        return rng.choice([digest, digest, digest, digest.upper()])

    def pick_object_key(partition):
        return rng.choice([f"data/{path(*partition)}"] * 3 + [None, "shared", "data/a"])

    downloaded = rng.choices(PARTITIONS, k=90) + [PARTITIONS[0]] * 45
    uploaded = rng.choices(PARTITIONS, k=60) + [PARTITIONS[1]] * 20
    return {
        "ingest_requests": [
            (1, DATASETS + DATASETS[:2], 2024, None, None, None),
            (2, [None, "", *DATASETS], 2024, 0, 140, "full"),
            (3, [], 2025, 2025, 14, "FULL"),
            (4, None, 0, 2009, 0, "incremental"),
            (5, ["yellow"], 2025, 2024, 5, "full"),
            (6, ["green"], None, None, -1, "full"),
            (7, ["..", "a/b", "z" * 300], 2025, 2025, 1000, None),
        ],
        "origin_responses": [
            (url(*p), run, *_answer(rng), rng.choice([*bodies[p], *bodies[p], None]))
            for p in PARTITIONS
            for run in sample([0, 1, 1 + rng.randint(1, 2), 5], 0.6)
        ]
        + [("ftp://elsewhere/x", 1, 200, None, b"x"), (url(13), 1, 200, None, b"x")],
        "landing_files": list(files.items()),
        "store_objects": [
            (key, body, rng.choice([None, "", "text/plain", "application/x-parquet"]))
            for key, body in objects.items()
        ],
        "store_faults": add_duplicates(
            [
                (key, operation)
                for operation in ("put", "head", "delete")
                for key in sample(keys, 0.15)
            ]
        ),
        "landing_ledger": add_duplicates(
            [
                (
                    seq,
                    url(*p),
                    rng.choice([pick_checksum(p)] * 4 + [""]),
                    rng.choice([_random_timestamp(rng), None]),
                )
                for seq, p in zip(
                    rng.sample(range(-(2**61), 2**61), len(downloaded)), downloaded
                )
            ]
        ),
        "publish_ledger": add_duplicates(
            [
                (
                    seq,
                    path(*p),
                    pick_object_key(p),
                    rng.choice([pick_checksum(p)] * 5 + [None]),
                    timestamp,
                )
                for seq, p in enumerate(rng.sample(uploaded, len(uploaded)))
                for timestamp in [rng.choice([_random_timestamp(rng)] * 4 + [None])]
            ]
            + [
                (1000, "top.parquet", None, None, None),
                (1001, '../"x"\\', "k", "", None),
            ]
        ),
        "missing_urls": add_duplicates(
            [(rng.choice(["", "", " "]) + url(*p),) for p in sample(PARTITIONS, 0.15)]
            + [("",), ("# note",), ("httpx",), (url(2) + " ",)]
        ),
        "error_log": list(
            enumerate(
                add_duplicates(
                    EDGE_CASE_LINES + [_random_log_line(rng) for _ in range(200)]
                )
            )
        ),
        "state_documents": [
            (
                10 * dir_index + file_index,
                f"/m/{dir_index}",
                name,
                body and body.replace("DIR", f"/m/{dir_index}"),
            )
            for dir_index in range(len(EDGE_CASE_BODIES))
            for file_index, name in enumerate(STATE_FILES)
            for body in [
                EDGE_CASE_BODIES[(dir_index + 3 * file_index) % len(EDGE_CASE_BODIES)]
            ]
        ],
        "transfer_log": add_duplicates(
            [_random_event(rng, event_id) for event_id in range(600)]
        ),
        "publish_configs": [
            (config_id, *config) for config_id, config in enumerate(CONFIGS)
        ],
    }


def _random_timestamp(rng) -> datetime:
    """Return a timestamp within a microsecond of a half hour, to produce ties and boundary cases."""
    hours = 12 * rng.randrange(10) + rng.randrange(5) / 2
    return datetime(2025, 10, 30) + timedelta(
        hours=hours, microseconds=rng.choice([0, 0, 1, -1])
    )


def _answer(rng) -> tuple:
    failures = [
        (404, None),
        (404, "SSLError"),
        (503, None),
        (None, "ReadTimeout"),
        (200, ""),
    ]
    return rng.choice(
        [(200, None)] * 5 + [(None, None), (600, None), (200, "OSError"), *failures]
    )


def _random_log_line(rng) -> str:
    record = {
        "timestamp": _random_timestamp(rng).isoformat()
        + rng.choice(["Z", "+00:00", "-03:00", "+05:45"]),
        "type": rng.choice(ERROR_TYPES[:3]),
        "url": url(*rng.choice([PARTITIONS[0], rng.choice(PARTITIONS)])),
        "detail": "HTTP 404",
    }
    return json.dumps(record, ensure_ascii=rng.random() < 0.5)


def _random_event(rng, event_id: int) -> tuple:
    return (
        event_id,
        rng.randrange(6),
        rng.choice(["ingest", "ingest", "publish", "publish", "Ingest"]),
        rng.choice(["yellow", "yellow", "", None]),
        rng.choice(
            [path(1), rng.choice(UNEXPECTED_FILES), path(*rng.choice(PARTITIONS[:30]))]
        ),
        rng.choice(["downloaded", "uploaded", "skipped", "failed", "failed", "Failed"]),
        rng.choice(["http_error", "network_error", None]),
        rng.choice(["HTTP 503", None]),
        rng.choice(["aa", "AA", None]),
        rng.choice([0, 100, 2**40, None]),
        rng.choice([rng.randrange(50), rng.randrange(5000), None]),
        _random_timestamp(rng),
    )


def _body(rng, partition) -> bytes:
    month, _, year = partition
    start = datetime(year, month, 9, 2, 30)
    num_trips = rng.choice([0, 3, 8, 40])

    def make_array(dtype, *choices):
        return pa.array(rng.choices([*choices, None], k=num_trips), dtype)

    def make_timestamps(*minute_offsets):
        return make_array(
            pa.timestamp("us"), *(start + timedelta(minutes=m) for m in minute_offsets)
        )

    columns = {
        "pickup_at": make_timestamps(0, 0, 0, 0, 5, 60_000),
        "dropoff_at": make_timestamps(20, 20, 20, 20, 2, 2_000),
        "pickup_zone": make_array(rng.choice([pa.int32(), pa.int64()]), 7, 7, 0),
        "distance": make_array(pa.float64(), 1.5, 1.5, 0.0, -0.0, -1.0, float("inf")),
        "fare": make_array(pa.float64(), 10.0, 10.0, 10.0, 7.25, -3.0),
        "surcharge": make_array(pa.float64(), 0.5),
        "extra": make_array(pa.string(), "x"),
    }
    names = rng.sample(list(columns), rng.randint(5, 7))
    valid_body = parquet_bytes(
        {rng.choice([name, name.title()]): columns[name] for name in names},
        row_group_size=16,
    )
    corrupt_bodies = [
        b"",
        b"PAR",
        b"PAR1PAR1",
        b"<html>",
        valid_body[:-5],
        b"PAR1" + b"\xff" * 20 + b"PAR1",
    ]
    corrupt_bodies.append(valid_body[:4] + b"\xff" * 300 + valid_body[304:])
    return valid_body if rng.random() < 0.75 else rng.choice(corrupt_bodies)

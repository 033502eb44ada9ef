"""Tests for conditional HTTP requests and rate limiting, using a stub transport adapter."""

import io
import json
import random
import time
import uuid
from bisect import bisect_left
from pathlib import Path

import pytest
import requests
from urllib3 import HTTPResponse

from lakeferry import HttpOrigin, OriginWatch, ingest_partitions
from lakeferry.operators.catalog import (
    FULL,
    get_requested_partitions,
    create_request_df,
)
from lakeferry.operators.landing import probe_urls
from lakeferry.operators.ledgers import record
from lakeferry.runtime import TRANSFER_TASKS, settings
from lakeferry.sources.pacing import RateLimiter
from tests.helpers import as_dict, path, read_tree, sha256, table, url, write_tree


class StubSite:
    """Serves ``files``, a map of URL to (body, headers), and logs all requests and bytes read."""

    def __init__(self, folder: Path):
        self.folder, self.files = folder, {}

    def origin(self, honors_conditions=True, **options) -> HttpOrigin:
        files, self.log = dict(self.files), self.folder / uuid.uuid4().hex
        log_path = str(self.log)

        def log_event(**fields):
            with open(log_path, "a") as log_file:
                log_file.write(json.dumps(fields) + "\n")

        class LoggingBody(io.BytesIO):
            def read(self, size=-1):
                log_event(sent=len(chunk := super().read(size)))
                return chunk

        class StubAdapter(requests.adapters.HTTPAdapter):
            def send(self, request, **_):
                log_event(url=request.url, at=time.time())
                body, headers = files.get(request.url, (b"", {}))
                header_pairs = (
                    ("If-None-Match", "ETag"),
                    ("If-Modified-Since", "Last-Modified"),
                )
                status = 200 if request.url in files else 404
                not_modified = any(
                    request.headers.get(a, 0) == headers.get(b) for a, b in header_pairs
                )
                if honors_conditions and not_modified:
                    status, body = 304, b""
                raw = HTTPResponse(
                    LoggingBody(body), headers, status, preload_content=False
                )
                return self.build_response(request, raw)

        origin = HttpOrigin("https://origin.example/trip-data", **options)
        origin.session.mount("https://", StubAdapter())
        return origin

    def noted(self, field: str) -> list[dict]:
        return [entry for entry in map(json.loads, self.log.open()) if field in entry]

    @property
    def bytes_sent(self) -> int:
        return sum(entry["sent"] for entry in self.noted("sent"))


@pytest.fixture
def site(tmp_path):
    stub_site = StubSite(tmp_path)
    stub_site.files = {
        url(1): (b"a" * 1, {"ETag": 'W/"one"'}),
        url(2): (b"b" * 20, {"Last-Modified": "Mon, 04 Mar 2024 10:00:00 GMT"}),
        url(3): (b"c" * 300, {"ETag": '"three"'}),
        url(4): (b"d" * 4_000, {}),
    }
    return stub_site


@pytest.fixture
def months(spark):
    return get_requested_partitions(create_request_df(spark, "yellow", 2024, 2024, 5))


def test_conditional_refresh_skips_intact_files_with_matching_validators(
    mirror, site, months
):
    ingest_partitions(mirror, site.origin(), months)
    write_tree(mirror.landing, {path(3): b"rotten"})

    run = ingest_partitions(mirror, site.origin(), months, FULL, conditional=True)

    assert as_dict(run.outcomes.where("month < 5"), "month", "status", "reason") == {
        1: ("skipped", "not_modified"),
        2: ("skipped", "not_modified"),
        3: ("downloaded", "replaced"),
        4: ("skipped", "unchanged"),
    }
    assert site.bytes_sent == 4_300
    ledger_checksums = as_dict(mirror.landing_ledger.read(), "url", "checksum")
    assert ledger_checksums == {
        file_url: sha256(body) for file_url, (body, _) in site.files.items()
    }


def test_origin_watch_emits_each_change_once(spark, mirror, site, months):
    ledger_rows = [(url(1), sha256(b"a")), (url(2), sha256(b"earlier")), (url(3), "")]
    record(
        mirror.landing_ledger, table(spark, "url string, checksum string", ledger_rows)
    )

    def poll(poll_number=None, **options):
        findings_df = OriginWatch(mirror, site.origin(**options)).poll(
            months, poll_number
        )
        return [
            finding
            for _, finding in sorted(as_dict(findings_df, "url", "finding").items())
        ]

    expected_first = ["not_modified", "revised", "new", "new", "missing_file"]
    assert poll() == expected_first
    del site.files[url(2)]
    # Simulate a truncated response: the body is shorter than Content-Length.
    site.files[url(5)] = (b"", {"ETag": '"five"', "Content-Length": "9"})
    expected_second = [
        "not_modified",
        "withdrawn",
        "not_modified",
        "not_modified",
        "network_error",
    ]
    assert poll(honors_conditions=False) == expected_second and site.bytes_sent == 4_000
    assert poll(1) == expected_first and not site.log.exists()

    watch = OriginWatch(mirror, site.origin())
    bodies = read_tree(watch.bodies)
    feed = watch.feed.read().orderBy("poll", "url").collect()
    expected_feed = [(1, b"b" * 20), (1, b"c" * 300), (1, b"d" * 4_000), (2, None)]
    assert [
        (row.poll, bodies.pop(row.staged_path, None)) for row in feed
    ] == expected_feed
    assert not bodies and as_dict(watch.tags.read(), "url", "tag")[url(1)] == 'W/"one"'
    assert as_dict(mirror.landing_ledger.read(), "url", "checksum") == dict(ledger_rows)


def assert_within_rate_limit(timestamps, requests_per_second, slack):
    timestamps = sorted(timestamps)
    for window in (0.1, 0.5, 5):
        peak_requests = max(
            bisect_left(timestamps, start + window) - i
            for i, start in enumerate(timestamps)
        )
        assert peak_requests <= window * requests_per_second + slack


@pytest.mark.parametrize("tasks", [1, 2, 7, 200])
def test_rate_limiter_enforces_limit_and_sustains_throughput_for_any_task_count(tasks):
    rng = random.Random(tasks)
    timestamps_by_host = {"a": [], "b": []}
    for task in range(tasks):
        clock_increments = [1_000 + rng.random()]
        for _ in range(2):
            limiter = RateLimiter(
                50, tasks, lambda: sum(clock_increments), clock_increments.append
            )
            for host in "ab" * (400 // tasks):
                limiter.wait(f"https://{host}.example/file", task)
                timestamps_by_host[host].append(sum(clock_increments))
                clock_increments.append(rng.expovariate(500))
    for timestamps in timestamps_by_host.values():
        assert_within_rate_limit(timestamps, 50, slack=1)
        assert len(timestamps) / (max(timestamps) - min(timestamps)) > 20


@pytest.mark.parametrize("tasks", ["1", "16"])
def test_job_respects_rate_limit_and_requests_each_url_once(spark, site, tasks):
    urls = [f"https://{host}.example/{i}" for host in "ab" for i in range(30)]
    with settings(spark, {TRANSFER_TASKS: tasks}):
        probe_urls(
            table(spark, "url string", list(zip(urls))),
            site.origin(requests_per_second=20),
        )

    assert sorted(entry["url"] for entry in site.noted("url")) == sorted(urls)
    for host in ("//a.", "//b."):
        timestamps = [
            entry["at"] for entry in site.noted("url") if host in entry["url"]
        ]
        assert_within_rate_limit(timestamps, 20, slack=3)

import json
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark import TaskContext

from lakeferry import (
    Mirror,
    RecordedOrigin,
    ingest,
    ingest_partitions,
    ingest_until_settled,
)
from lakeferry.operators.catalog import get_requested_partitions, create_request_df
from lakeferry.operators.landing import land_file
from lakeferry.plans.drills import StoppedOnPurpose, interrupt_ingest
from lakeferry.plans.maintenance import forget_missing, recover_landing
from lakeferry.plans.migration import InvalidStateError
from lakeferry.plans.sandbox import RestrictedFolder
from lakeferry.sources.lease import FencingToken
from tests.helpers import (
    answer,
    as_dict,
    column,
    make_recorded_origin,
    path,
    read_tree,
    sha256,
    url,
    write_tree,
)


def request_first_months(spark, num_months):
    return get_requested_partitions(
        create_request_df(spark, "yellow", 2024, 2024, num_months)
    )


def record_download(mirror, urls, checksum="stale"):
    rows = [(file_url, 1, checksum) for file_url in urls]
    ledger = mirror.landing_ledger
    ledger.upsert(mirror.spark.createDataFrame(rows, ledger.schema))


def read_saved_state(mirror):
    error_records = [
        json.loads(line) for line in column(mirror.error_log.lines(), "line")
    ]
    return {
        "files": read_tree(mirror.landing),
        "ledger": as_dict(mirror.landing_ledger.read(), "url", "checksum"),
        "missing": column(mirror.missing_list.read(), "url"),
        "errors": sorted(
            (record["url"], record["type"], record["detail"])
            for record in error_records
        ),
    }


@pytest.fixture
def mixed_origin(spark, mirror):
    """Seed the mirror with existing state and return an origin with one month per fetch outcome."""
    write_tree(
        mirror.landing,
        {
            path(2): b"same",
            path(3): b"before",
            path(3) + ".old": b"long before",
            path(5): b"kept",
            path(5) + ".download.tmp": b"half",
        },
    )
    record_download(mirror, [url(1), url(6)])
    return make_recorded_origin(
        spark,
        answer(1, b"one"),
        answer(2, b"same"),
        answer(3, b"after"),
        answer(5, b"error page", status=500),
        answer(6, b"cut o", error="ChunkedEncodingError"),
        answer(7, status=None, error="MemoryError"),
        answer(8),
    )


EXPECTED_MIXED_RUN_STATE = {
    "files": {
        path(1): b"one",
        path(2): b"same",
        path(3): b"after",
        path(3) + ".old": b"before",
        path(5): b"kept",
        path(8): b"",
    },
    "ledger": {
        url(1): sha256(b"one"),
        url(2): sha256(b"same"),
        url(3): sha256(b"after"),
        url(6): "",
        url(8): sha256(b""),
    },
    "missing": [url(4)],
    "errors": [
        (url(4), "missing_file", "HTTP 404"),
        (url(5), "http_error", "HTTP 500"),
        (url(6), "network_error", "ChunkedEncodingError"),
        (url(7), "unknown", "Unexpected error: MemoryError"),
    ],
}
EXPECTED_MIXED_RUN_SUMMARY = {
    "downloaded": 3,
    "skipped": 1,
    "failed": 4,
    "total": 8,
    "bytes_downloaded": 8,
}


def test_ingest_lands_files_updates_ledger_and_logs_errors(mirror, mixed_origin):
    unchanged_file = Path(mirror.landing.path, path(2))
    original_inode = unchanged_file.stat().st_ino

    run = ingest(mirror, mixed_origin, ["yellow"], 2024, 2024, max_entries=8)

    assert run.summary == EXPECTED_MIXED_RUN_SUMMARY
    assert read_saved_state(mirror) == EXPECTED_MIXED_RUN_STATE
    assert unchanged_file.stat().st_ino == original_inode
    assert read_tree(mirror.staging) == {}
    timestamp = json.loads(mirror.error_log.lines().first().line)["timestamp"]
    assert (
        abs((datetime.now(UTC) - datetime.fromisoformat(timestamp)).total_seconds())
        < 600
    )


@pytest.mark.parametrize("stop_after", [1, 100])
def test_restarted_run_matches_uninterrupted_run(
    spark, mirror, mixed_origin, stop_after
):
    interrupt_ingest(mirror, mixed_origin, request_first_months(spark, 8), stop_after)
    assert read_saved_state(mirror)["ledger"] == {url(1): "stale", url(6): "stale"}

    run = ingest_partitions(
        Mirror(spark, mirror.landing), mixed_origin, request_first_months(spark, 8)
    )

    assert (run.run_id, run.summary) == (1, EXPECTED_MIXED_RUN_SUMMARY)
    assert read_saved_state(mirror) == EXPECTED_MIXED_RUN_STATE


def test_restart_with_fewer_partitions_completes_interrupted_run(
    spark, mirror, mixed_origin
):
    interrupt_ingest(mirror, mixed_origin, request_first_months(spark, 8), after=100)
    ingest_partitions(mirror, mixed_origin, request_first_months(spark, 1))
    assert read_saved_state(mirror) == EXPECTED_MIXED_RUN_STATE


def test_task_retry_after_landing_files_is_idempotent(spark, mirror):
    class FlakyOrigin(RecordedOrigin):
        calls = 0

        def open(self, request):
            self.calls += 1
            if self.calls == 3 and TaskContext.get().attemptNumber() == 0:
                raise StoppedOnPurpose
            return super().open(request)

    months = range(1, 13)
    write_tree(mirror.landing, {path(month): b"old" for month in months[::2]})
    origin = FlakyOrigin(
        make_recorded_origin(
            spark, *(answer(month, b"new") for month in months)
        ).responses
    )

    run = ingest_partitions(mirror, origin, request_first_months(spark, 12))

    expected_reasons = {month: "replaced" if month % 2 else "new" for month in months}
    assert as_dict(run.outcomes, "month", "reason") == expected_reasons
    backups = {path(month) + ".old": b"old" for month in months[::2]}
    assert (
        read_tree(mirror.landing) == {path(month): b"new" for month in months} | backups
    )


def test_existing_file_is_not_treated_as_successful_download(spark, scratch):
    landing = scratch / "landing"
    failing_request = {"http_status": 500, "error_class": None}
    write_tree(landing, {path(1): b"stray"})
    result = land_file(
        make_recorded_origin(spark),
        failing_request,
        landing,
        scratch / "staging",
        path(1),
        None,
    )
    assert (result.http_status, result.checksum) == (500, None)
    assert read_tree(landing) == {path(1): b"stray"}


def test_revoked_lease_prevents_landing_new_file(spark, scratch):
    write_tree(scratch, {"lease/revoked-0": b""})
    landing = scratch / "landing"
    fence = FencingToken(scratch / "lease", 0)
    request = {"http_status": 200, "error_class": None, "content": b"stale"}
    result = land_file(
        make_recorded_origin(spark),
        request,
        landing,
        scratch,
        path(1),
        None,
        fence=fence,
    )
    assert (result.error_class, read_tree(landing)) == ("LeaseLost", {})


def test_download_replaces_backup_restored_after_interruption(spark, mirror):
    origin = make_recorded_origin(spark, answer(1, b"fresh"))
    write_tree(mirror.landing, {path(1) + ".old": b"stale"})
    interrupt_ingest(mirror, origin, request_first_months(spark, 1), after=0)
    assert column(recover_landing(mirror), "action") == ["restored"]

    ingest_partitions(mirror, origin, request_first_months(spark, 1))

    assert read_tree(mirror.landing) == {path(1): b"fresh", path(1) + ".old": b"stale"}
    assert read_saved_state(mirror)["ledger"] == {url(1): sha256(b"fresh")}


def test_content_change_between_attempts_preserves_original_backup(spark, scratch):
    landing = scratch / "landing"
    staging = scratch / "staging"
    write_tree(landing, {path(1): b"before"})
    for content in (b"first attempt", b"second attempt"):
        request = {"http_status": 200, "error_class": None, "content": content}
        land_file(
            make_recorded_origin(spark),
            request,
            landing,
            staging,
            path(1),
            sha256(b"before"),
        )
    assert read_tree(landing) == {
        path(1): b"second attempt",
        path(1) + ".old": b"before",
    }


def test_unreadable_file_fails_in_isolation_and_keeps_content_and_backup(
    spark, scratch
):
    landing = RestrictedFolder(scratch / "landing", scratch / "denials")
    existing_files = {path(1): b"locked", path(1) + ".old": b"backup"}
    write_tree(landing, existing_files)
    landing.deny(request_first_months(spark, 1))
    mirror = Mirror(spark, landing)
    origin = make_recorded_origin(spark, answer(1, b"a"), answer(2, b"b"))

    run = ingest_partitions(mirror, origin, request_first_months(spark, 2))

    assert as_dict(run.outcomes, "month", "reason") == {1: "unknown", 2: "new"}
    assert read_tree(landing) == existing_files | {path(2): b"b"}
    assert read_saved_state(mirror)["ledger"] == {url(2): sha256(b"b")}


def test_relative_landing_path_is_rejected_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "local-cluster[2,1,1024]")
    with pytest.raises(ValueError, match="all executors share"):
        Mirror(spark, "data")
    assert Mirror(spark, "/mnt/shared/data").state.path == "/mnt/shared/data.state"


def test_path_traversal_in_dataset_name_is_rejected(spark, scratch, mirror):
    origin = make_recorded_origin(spark, answer(1, b"x", dataset=".."))
    run = ingest(mirror, origin, [".."], 2024, 2024, max_entries=1)
    assert column(run.outcomes, "detail") == ["Unexpected error: UnsafePath"]
    assert b"x" not in read_tree(scratch).values()


def test_full_mode_drops_unrequested_urls_from_ledger(spark, mirror):
    write_tree(mirror.landing, {path(1): b"old"})
    record_download(mirror, [url(1), url(1, "green")])
    ingest(
        mirror,
        make_recorded_origin(spark, answer(1, b"new")),
        ["yellow"],
        2024,
        2024,
        "full",
        1,
    )
    assert read_saved_state(mirror)["ledger"] == {url(1): sha256(b"new")}


def test_404_is_retried_after_removal_from_missing_list(spark, mirror):
    origin = make_recorded_origin(
        spark, answer(1, b"late", run=2), answer(2, b"late", run=2)
    )
    ingest_partitions(mirror, origin, request_first_months(spark, 2))
    forget_missing(mirror, spark.createDataFrame([(url(1),)], "url string"))

    second_run = ingest_partitions(mirror, origin, request_first_months(spark, 2))

    assert as_dict(second_run.outcomes, "month", "reason") == {
        1: "new",
        2: "known_missing",
    }
    forget_missing(mirror)
    assert mirror.missing_list.read().isEmpty()


def test_retries_stop_when_no_retryable_failures_remain(spark, mirror):
    origin = make_recorded_origin(
        spark, answer(1, status=503), answer(1, b"x", run=2), answer(3, b"x")
    )
    runs = ingest_until_settled(mirror, origin, request_first_months(spark, 3))
    assert [run.summary["total"] for run in runs] == [3, 1]
    assert [error[:2] for error in read_saved_state(mirror)["errors"]] == [
        (url(1), "http_error"),
        (url(2), "missing_file"),
    ]


def test_files_in_json_manifest_are_skipped(spark, mirror, tmp_path):
    manifest = tmp_path / "manifest.json"
    manifest.write_text(json.dumps({path(1): {"s3_key": "k", "checksum": "c"}}))
    run = ingest(
        mirror,
        make_recorded_origin(spark),
        ["yellow"],
        2024,
        2024,
        "full",
        2,
        str(manifest),
    )
    assert as_dict(run.outcomes, "month", "reason") == {
        1: "already_published",
        2: "missing_file",
    }


def test_invalid_manifest_aborts_run(spark, mirror, tmp_path):
    manifest = tmp_path / ".push_manifest.json"
    manifest.write_text("[]")
    with pytest.raises(InvalidStateError, match="not_object"):
        ingest(
            mirror, make_recorded_origin(spark, answer(1, b"x")), manifest=str(manifest)
        )
    assert read_tree(mirror.landing) == {}


def test_reversed_year_range_returns_zero_counts(spark, mirror):
    assert set(
        ingest(mirror, make_recorded_origin(spark), None, 2024, 2023).summary.values()
    ) == {0}


def test_default_request_extends_through_current_year(spark):
    num_years = datetime.now(UTC).year - 2008
    assert (
        get_requested_partitions(create_request_df(spark)).count() == 4 * 12 * num_years
    )


def test_negative_max_entries_is_rejected(spark):
    with pytest.raises(ValueError, match="negative"):
        create_request_df(spark, max_entries=-1)

import json
from unittest.mock import patch

import pytest

from lakeferry import Mirror, open_store, publish
from lakeferry.plans import maintenance
from tests.helpers import (
    answer,
    as_dict,
    column,
    make_recorded_origin,
    path,
    read_tree,
    url,
    write_tree,
)


@pytest.fixture
def published(mirror, store):
    write_tree(mirror.landing, {path(month): bytes([month]) for month in (1, 2, 3)})
    publish(mirror, store)
    return mirror


def test_repair_reuploads_valid_copies_and_drops_unrecoverable_ledger_entries(
    published, store
):
    store.put(f"data/{path(1)}", [b"damaged"], None)
    store.delete(f"data/{path(2)}")
    published.landing.remove(path(2))

    repairs_df = maintenance.repair_store(published, store)

    assert as_dict(repairs_df, "rel_path", "problem", "action") == {
        path(1): ("checksum_mismatch", "reuploaded"),
        path(2): ("lost", "withdrawn"),
    }
    assert column(published.publish_ledger.read(), "rel_path") == [path(1), path(3)]
    assert maintenance.repair_store(published, store).isEmpty()


def test_file_is_purged_only_if_stored_object_matches(published, store):
    store.put(f"data/{path(1)}", [b"damaged"], None)
    write_tree(published.landing, {path(2): b"edited"})

    assert column(maintenance.purge_verified(published, store), "freed_bytes") == [
        0,
        0,
        1,
    ]
    assert column(maintenance.purge_verified(published, store), "freed_bytes") == [0, 0]
    assert set(read_tree(published.landing)) == {path(1), path(2)}


def test_recover_landing_is_idempotent(mirror):
    write_tree(
        mirror.landing, {path(1) + ".old": b"good", path(1) + ".download.tmp": b"half"}
    )
    assert column(maintenance.recover_landing(mirror), "action") == [
        "deleted",
        "restored",
    ]
    assert column(maintenance.recover_landing(mirror), "action") == ["kept"]
    assert read_tree(mirror.landing) == {path(1): b"good"}


def test_nothing_is_deleted_from_user_supplied_folder_or_store(spark, tmp_path):
    mirror = Mirror(spark, tmp_path / "landing")
    store = open_store(tmp_path / "store")
    temp_file = path(2) + ".download.tmp"
    files = {path(1): b"a", temp_file: b"b"}
    write_tree(mirror.landing, files)

    run = publish(mirror, store, include="*", delete_after_upload=True)
    deletions_df = maintenance.delete_leftover_objects(store, run.outcomes)

    assert column(run.removals, "removal") == ["retained"] * 2
    assert (
        column(maintenance.purge_verified(mirror, store), "verdict") == ["retained"] * 2
    )
    assert column(maintenance.recover_landing(mirror), "action") == ["kept", "retained"]
    assert deletions_df.collect() == [(f"data/{temp_file}", "retained", 0)]
    assert read_tree(mirror.landing) == files
    assert len(read_tree(store.objects)) == 2


def test_refresh_missing_list_is_idempotent(spark, mirror):
    failures = [("missing_file", url(month), "HTTP 404") for month in (1, 2, 3)]
    schema = "error_type string, url string, detail string"
    mirror.error_log.append(spark.createDataFrame(failures, schema), "earlier")
    origin = make_recorded_origin(spark, answer(1, b"released"), answer(2, status=503))

    for expected_actions in (
        ["added", "added", "forgotten"],
        ["forgotten", "kept", "kept"],
    ):
        assert (
            column(maintenance.refresh_missing_list(mirror, origin), "action")
            == expected_actions
        )
        assert column(mirror.missing_list.read(), "url") == [url(2), url(3)]
    assert read_tree(mirror.landing) == {}


def test_quarantine_rerun_after_failed_move_logs_each_file_once(mirror):
    write_tree(mirror.landing, {path(1): b""})
    with patch.object(maintenance, "move_files", side_effect=OSError), pytest.raises(
        OSError
    ):
        maintenance.quarantine_corrupt_files(mirror)
    write_tree(mirror.landing, {path(2): b""})

    maintenance.quarantine_corrupt_files(mirror)

    logged_urls = [
        json.loads(line)["url"] for line in column(mirror.error_log.lines(), "line")
    ]
    assert (sorted(logged_urls), read_tree(mirror.landing)) == ([url(1), url(2)], {})


@pytest.mark.parametrize("is_own_store", [True, False])
def test_migrate_prefix_is_idempotent(mirror, store, tmp_path, is_own_store):
    store = store if is_own_store else open_store(tmp_path)
    write_tree(mirror.landing, {path(1): b"a"})
    publish(mirror, store, prefix="old", delete_after_upload=True)

    first_result, second_result = (
        maintenance.migrate_prefix(mirror, store).collect() for _ in range(2)
    )

    old_key = f"old/{path(1)}"
    new_key = f"data/{path(1)}"
    assert first_result == [
        (path(1), old_key, "moved", "deleted" if is_own_store else "retained")
    ]
    assert second_result == [(path(1), new_key, "in_place", None)]
    assert read_tree(store.objects) == dict.fromkeys(
        [new_key] if is_own_store else [new_key, old_key], b"a"
    )

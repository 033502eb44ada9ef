import os
import signal

import pytest
from pyspark import TaskContext

from lakeferry import publish
from lakeferry.plans.drills import interrupt_publish
from lakeferry.sources.store import FolderStore
from tests.helpers import as_dict, path, read_tree, sha256, table, write_tree

FILES = {path(1): b"same", path(2): b"other", path(1, "green"): b"same"}
OBJECTS = {f"data/{name}": content for name, content in FILES.items()}
RECORDS = {name: (f"data/{name}", sha256(content)) for name, content in FILES.items()}


@pytest.fixture
def landed(mirror):
    write_tree(mirror.landing, FILES)
    return mirror


def records(mirror):
    return as_dict(mirror.publish_ledger.read(), "rel_path", "object_key", "checksum")


def counts(run):
    return [run.summary[name] for name in ("uploaded", "skipped", "failed", "total")]


def test_only_new_and_changed_files_are_uploaded(landed, store):
    assert counts(publish(landed, store)) == [3, 0, 0, 3]
    assert (read_tree(store.objects), records(landed)) == (OBJECTS, RECORDS)

    write_tree(landed.landing, {path(2): b"revised"})
    assert counts(publish(landed, store)) == [1, 2, 0, 3]
    assert records(landed) == RECORDS | {
        path(2): (f"data/{path(2)}", sha256(b"revised"))
    }

    assert counts(publish(landed, store, overwrite=True)) == [3, 0, 0, 3]


def test_rejected_upload_is_not_recorded_and_keeps_local_file(spark, landed, store):
    store.refuse(table(spark, "store_faults", [(f"data/{path(2)}", "put")]))

    run = publish(landed, store, delete_after_upload=True)

    assert counts(run) == [2, 0, 1, 3]
    assert set(records(landed)) == {path(1), path(1, "green")}
    assert read_tree(landed.landing) == {path(2): b"other"}


def test_publish_preserves_bytes_sets_content_type_and_lists_files_in_order(
    mirror, store
):
    files = {"a/x.PARQUET": b"", "a-b/_x.gz": b"not compressed", "a/skip.tmp": b""}
    write_tree(mirror.landing, files)

    run = publish(mirror, store, prefix="", include="*", exclude="*.tmp")

    assert [row.rel_path for row in run.uploaded_files.collect()] == [
        "a/x.PARQUET",
        "a-b/_x.gz",
    ]
    assert store.head("a/x.PARQUET") == (0, "application/x-parquet")
    assert store.head("a-b/_x.gz") == (14, "application/octet-stream")


def test_missing_landing_folder_returns_zero_counts(mirror, store):
    assert counts(publish(mirror, store)) == [0, 0, 0, 0]


def test_destination_is_required(mirror):
    with pytest.raises(ValueError, match="destination"):
        publish(mirror, "")


def test_nothing_is_deleted_if_ledger_upsert_fails(landed, store, monkeypatch):
    def fail_upsert(*_):
        raise OSError("no space left for the ledger")

    monkeypatch.setattr(landed.publish_ledger, "upsert", fail_upsert)
    with pytest.raises(OSError, match="ledger"):
        publish(landed, store, delete_after_upload=True)
    assert read_tree(landed.landing) == FILES


def test_restart_publishes_all_files_without_partial_objects(mirror, store):
    files = {path(month): bytes([month]) for month in range(1, 13)}
    write_tree(mirror.landing, files)

    interrupt_publish(mirror, store, after=1)
    assert 0 < len(read_tree(store.objects)) < len(files)
    assert (read_tree(mirror.landing), records(mirror)) == (files, {})

    publish(mirror, store, delete_after_upload=True)
    assert read_tree(store.root) == {
        f"objects/data/{name}": body for name, body in files.items()
    }
    assert (read_tree(mirror.landing), set(records(mirror))) == ({}, set(files))


def test_interrupted_upload_task_is_not_retried(spark, mirror, scratch):
    class AttemptRecordingStore(FolderStore):
        def put(self, key, chunks, content_type):
            scratch.write(f"attempts/{TaskContext.get().attemptNumber()}", [])
            return super().put(key, chunks, content_type)

    write_tree(mirror.landing, FILES)
    interrupt_publish(mirror, AttemptRecordingStore(scratch / "store"), after=0)
    assert list(read_tree(scratch / "attempts")) == ["0"]
    assert not spark.sparkContext.getJobTags()


@pytest.mark.parametrize("files", [{}, {path(1): b""}])
def test_ledger_is_not_updated_when_uploads_finish_before_interrupt(
    mirror, store, files
):
    write_tree(mirror.landing, files)
    interrupt_publish(mirror, store)
    assert read_tree(store.objects) == {
        f"data/{name}": body for name, body in files.items()
    }
    assert records(mirror) == {}


def test_interrupt_publish_propagates_unrelated_errors(landed, store):
    def fail_before_save(run):
        raise OSError("No room for the outcomes")

    landed.before_save = fail_before_save
    with pytest.raises(OSError, match="No room"):
        interrupt_publish(landed, store, after=len(FILES))


def test_worker_killed_mid_upload_leaves_no_partial_files(mirror, store):
    class CrashingStore(FolderStore):
        def put(self, key, chunks, content_type):
            def yield_chunk_then_crash():
                yield bytes(1 << 20)
                os.kill(os.getpid(), signal.SIGKILL)

            return super().put(key, yield_chunk_then_crash(), content_type)

    write_tree(mirror.landing, {path(1): b"whole"})
    with pytest.raises(Exception, match="exited unexpectedly"):
        publish(mirror, CrashingStore(store.root))
    assert read_tree(store.root) == {}

    publish(mirror, store)
    assert read_tree(store.root) == {f"objects/data/{path(1)}": b"whole"}


def test_unexpected_errors_and_non_utf8_names_fail_only_affected_files(landed, store):
    class FailingStore(FolderStore):
        def put(self, key, chunks, content_type):
            if "green" in key:
                raise ValueError("not an OSError")
            return super().put(key, chunks, content_type)

    non_utf8_paths = map(os.fsdecode, [b"stray\xff.txt", b"\xfe/x.parquet"])
    write_tree(landed.landing, dict.fromkeys(non_utf8_paths, b""))

    run = publish(landed, FailingStore(store.root))

    assert as_dict(run.outcomes, "rel_path", "reason") == {
        path(1): "new",
        path(2): "new",
        path(1, "green"): "store_error",
        r"\xfe/x.parquet": "unreadable",
    }
    assert counts(run) == [2, 0, 2, 4]

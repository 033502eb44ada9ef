"""Stopping a real run midway on purpose, to rehearse its restart."""

from __future__ import annotations

import time
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from threading import Event, Thread
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from lakeferry.plans.ingest import plan_run, start_run
from lakeferry.plans.mirror import Mirror
from lakeferry.plans.publish import list_selected_files, start_uploads
from lakeferry.runtime import create_scratch_folder
from lakeferry.sources.folder import Digest, Folder, unique_name
from lakeferry.sources.origin import Origin, Response
from lakeferry.sources.store import ObjectStore

TRANSFERS_BEFORE_STOP = 2

# How often the driver looks for a stopped task, and how long that task waits to be cancelled.
_POLL_SECONDS = 0.1
_CANCEL_SECONDS = 0.5


class StoppedOnPurpose(BaseException):
    """Like an interrupt, this passes through the handling of single files and ends the task."""


def interrupt_ingest(
    mirror: Mirror,
    origin: Origin,
    partitions: DataFrame,
    after: int = TRANSFERS_BEFORE_STOP,
) -> None:
    """Start an ingest run that dies once a task has made ``after`` transfers, or else at its end.

    Either way, none of its state is saved.
    """
    with _cancel_on_interrupt(mirror.spark, after) as countdown:
        start_run(
            mirror, _InterruptingOrigin(origin, countdown), plan_run(mirror, partitions)
        )


def interrupt_publish(
    mirror: Mirror, store: ObjectStore, after: int = TRANSFERS_BEFORE_STOP
) -> None:
    """The same for a publish run, which dies in the middle of an upload."""
    with _cancel_on_interrupt(mirror.spark, after) as countdown:
        start_uploads(
            mirror, _InterruptingStore(store, countdown), list_selected_files(mirror)
        )


class _Countdown:
    """Every task counts its own copy down, and leaves a file in ``stops`` when it runs out."""

    def __init__(self, transfers: int, stops: Folder):
        self.transfers = transfers
        self.stops = stops

    @property
    def has_stopped(self) -> bool:
        return any(self.stops.entries())

    def tick(self) -> None:
        self.transfers -= 1
        if self.transfers < 0:
            self.stops.write(unique_name(), [])
            time.sleep(_CANCEL_SECONDS)
            raise StoppedOnPurpose


class _InterruptingOrigin(Origin):
    def __init__(self, origin: Origin, countdown: _Countdown):
        self.origin = origin
        self.countdown = countdown

    def prepare(self, work: DataFrame, run_id: int) -> DataFrame:
        return self.origin.prepare(work, run_id)

    def open(self, request: Any) -> Response:
        response = self.origin.open(request)
        self.countdown.tick()
        return response


class _InterruptingStore(ObjectStore):
    def __init__(self, store: ObjectStore, countdown: _Countdown):
        super().__init__(store.root)
        self.store = store
        self.countdown = countdown

    def put(
        self, key: str, chunks: Iterable[bytes], content_type: str | None
    ) -> Digest:
        def breaking_off() -> Iterator[bytes]:
            yield from chunks
            self.countdown.tick()

        return self.store.put(key, breaking_off(), content_type)


@contextmanager
def _cancel_on_interrupt(spark: SparkSession, transfers: int) -> Iterator[_Countdown]:
    """Cancel the block's jobs at the first stop.

    Spark would otherwise try every stopped task again, each time in a new Python worker.
    """
    context = spark.sparkContext
    tag = unique_name()
    finished = Event()
    countdown = _Countdown(transfers, create_scratch_folder(spark, "stops"))

    def cancel_at_stop() -> None:
        while not finished.wait(_POLL_SECONDS):
            if countdown.has_stopped:
                context.cancelJobsWithTag(tag)
                return

    context.addJobTag(tag)
    watcher = Thread(target=cancel_at_stop, daemon=True)
    watcher.start()
    try:
        yield countdown
    except Exception as error:
        # Spark hands over a cancellation or a task's exception only as text.
        if tag not in str(error) and StoppedOnPurpose.__name__ not in str(error):
            raise
    finally:
        finished.set()
        watcher.join()
        context.removeJobTag(tag)

import time

import pytest

from lakeferry import LeaseLost, Mirror, ingest, publish
from lakeferry.plans.maintenance import repair_store
from lakeferry.sources.lease import LEASE_SECONDS, Lease
from tests.helpers import (
    answer,
    make_recorded_origin,
    path,
    read_tree,
    sha256,
    url,
    write_tree,
)


def after_expiry():
    return time.time() + 2 * LEASE_SECONDS


def make_successor(mirror):
    successor = Mirror(mirror.spark, mirror.landing)
    successor.lease.clock = after_expiry
    return successor


def test_tasks_cannot_land_or_upload_after_lease_is_lost(spark, mirror, store):
    class LeaseTakeoverOrigin(type(make_recorded_origin(spark))):
        def prepare(self, work, run_id):
            with Lease(lease_folder, clock=lambda: float("inf")).held():
                return super().prepare(work, run_id)

    lease_folder = mirror.lease.folder
    write_tree(mirror.landing, {path(1): b"newer"})
    with mirror.claimed():
        with pytest.raises(LeaseLost):
            ingest(
                mirror,
                LeaseTakeoverOrigin(
                    make_recorded_origin(spark, answer(1, b"stale")).responses
                ),
                ["yellow"],
            )
        with pytest.raises(LeaseLost):
            publish(mirror, store)

    assert (read_tree(mirror.landing), read_tree(store.objects)) == (
        {path(1): b"newer"},
        {},
    )

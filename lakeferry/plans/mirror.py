"""A mirror: one landing folder and the state that its runs share."""

from __future__ import annotations

import logging
import os
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from functools import cached_property, wraps
from typing import Concatenate
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit

from lakeferry.functions.times import timestamp_ntz_literal, utc_now
from lakeferry.operators import ledgers
from lakeferry.reports.runs import sum_transferred_bytes, count_outcomes
from lakeferry.runtime import is_local_mode, union_all
from lakeferry.sources.error_log import ErrorLog
from lakeferry.sources.folder import Folder, Location
from lakeferry.sources.lease import LEASE_SECONDS, Lease
from lakeferry.sources.snapshot import SCHEMAS
from lakeferry.sources.table import StagedWrite, Table

logger = logging.getLogger(__name__)

_EVENT_FIELDS = SCHEMAS["transfer_log"]
_JOURNAL_FIELDS = (
    "data_type string, year int, month int, rel_path string, url string,"
    " decision string, vanished boolean, prior_checksum string"
)


class Mirror:
    """The folders and tables used by ingest and publish runs. Missing ones are treated as empty.

    Ledgers and logs are stored in ``state``. Downloads pass through ``staging``, which must be on
    the landing folder's filesystem. Both default to siblings of the landing folder, so that it
    contains only data. A mirror publishes to a single destination.

    Every job that modifies the mirror holds its ``lease``, so a concurrent job raises
    ``LeaseHeld``. After ``lease_seconds`` without a heartbeat, the next job takes over the lease
    and the previous holder raises ``LeaseLost`` if it tries to commit. The ``before_save`` hook
    receives each stage's outcomes after its transfers, and can abort the commit by raising.

    On a cluster all three folders must be on shared storage, so relative paths are rejected. Ingest
    treats JSON manifests in the landing folder as records of earlier uploads, unless
    ``find_manifests`` is disabled.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing: Location,
        state: Location | None = None,
        staging: Location | None = None,
        find_manifests: bool = True,
        lease_seconds: float = LEASE_SECONDS,
        before_save: Callable[[UncommittedRun], object] = lambda run: None,
    ):
        for location in (landing, state, staging):
            if _is_relative(location) and not is_local_mode(spark):
                raise ValueError(
                    f"Name a folder that all executors share in place of {location!r}"
                )
        self.spark = spark
        self.find_manifests = find_manifests
        self.before_save = before_save
        self.landing = Folder.of(landing)
        self.state = Folder.of(state or self.landing.sibling(".state"))
        self.staging = Folder.of(staging or self.landing.sibling(".staging"))

        state = self.state
        lease = Lease(self.state / "lease", lease_seconds)
        self.lease = lease
        self.landing_ledger = ledgers.landing_ledger(
            spark, state / "landing_ledger", lease
        )
        self.publish_ledger = ledgers.publish_ledger(
            spark, state / "publish_ledger", lease
        )
        self.missing_list = ledgers.missing_list(spark, state / "missing_list", lease)
        self.error_log = ErrorLog(spark, state / "error_log", lease)
        self.validators = self.table(
            "validators", "url string, tag string, checksum string", "url"
        )
        self.ingest_journal = self.table("ingest_journal", _JOURNAL_FIELDS)
        self.ingest_log = self.table(
            "ingest_log",
            f"{_EVENT_FIELDS}, year int, month int, url string, vanished boolean, tag string",
        )
        self.publish_log = self.table(
            "publish_log", f"{_EVENT_FIELDS}, object_key string"
        )

    def table(self, name: str, schema: str, *key_columns: str) -> Table:
        """Return a table in the mirror's state folder, protected by its lease."""
        return Table(self.spark, self.state / name, schema, key_columns, self.lease)

    def claimed(self) -> AbstractContextManager[None]:
        """Hold the mirror's exclusive lease for a ``with`` block, which may run multiple jobs."""
        return self.lease.held()

    @contextmanager
    def staging_area(self, label: str) -> Iterator[Folder]:
        """Yield a temporary folder whose files can be renamed into the landing folder."""
        self.landing.create()
        staging = self.staging.make_scratch(label)
        try:
            staging.require_same_filesystem(self.landing)
            yield staging
        finally:
            staging.discard()

    def transfer_log(self) -> DataFrame:
        """Return the outcomes of all completed runs, in the schema the reports expect."""
        logs = (self.ingest_log, self.publish_log)
        common_columns = [name for name in logs[0].columns if name in logs[1].columns]
        return union_all(log.read().select(*common_columns) for log in logs)


@dataclass(frozen=True)
class Run:
    """A completed ingest or publish run, with one outcome row per item."""

    stage: str
    run_id: int
    outcomes: DataFrame

    @cached_property
    def summary(self) -> dict[str, int]:
        """Counts of transferred, skipped, failed and total items, plus the bytes transferred."""
        return (
            self.outcomes.agg(
                *count_outcomes(self.stage), sum_transferred_bytes(self.stage)
            )
            .first()
            .asDict()
        )


@dataclass(frozen=True)
class UncommittedRun:
    """A run that has transferred its files but not committed its outcomes to a ledger or log."""

    log: Table
    stage: str
    run_id: int
    staged: StagedWrite

    @classmethod
    def execute(cls, log: Table, stage: str, outcomes: DataFrame) -> UncommittedRun:
        """Stage the outcomes of the log's next run. This write triggers the lazy transfers."""
        run_id = next_run_id(log)
        events = outcomes.withColumns(
            {
                "event_id": expr(f"xxhash64('{stage}', {run_id}L, rel_path)"),
                "run_id": lit(run_id),
                "stage": lit(stage),
                "event_at": coalesce("event_at", timestamp_ntz_literal(utc_now())),
            }
        )
        return cls(log, stage, run_id, log.stage(events))

    @property
    def outcomes(self) -> DataFrame:
        return self.staged.rows

    def finish(self) -> Run:
        """Commit the run to its log. Call this last, after all ledgers are saved."""
        self.log.commit(self.staged, batch=self.run_id)
        run = Run(self.stage, self.run_id, self.outcomes)
        if logger.isEnabledFor(logging.INFO):
            logger.info("%s run %d: %s", run.stage, run.run_id, run.summary)
        return run


def exclusive[**P, R](
    job: Callable[Concatenate[Mirror, P], R],
) -> Callable[Concatenate[Mirror, P], R]:
    """Decorate a job to hold the lease of the mirror passed as its first argument."""

    @wraps(job)
    def wrapper(mirror: Mirror, *args: P.args, **kwargs: P.kwargs) -> R:
        with mirror.claimed():
            return job(mirror, *args, **kwargs)

    return wrapper


def next_run_id(log: Table) -> int:
    """Return the stage's next run ID, starting at 1. The ID of an uncommitted run is reused."""
    return (log.last_batch or 0) + 1


def _is_relative(location: Location | None) -> bool:
    if location is None or isinstance(location, Folder):
        return False
    return not (os.path.isabs(location) or urlsplit(os.fspath(location)).scheme)

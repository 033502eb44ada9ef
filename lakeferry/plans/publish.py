"""The publish stage: upload new and changed landing files to the store and record them.

Files are uploaded first, then recorded in the ledger, and only then optionally deleted. A crash at
any point loses no files: the next run re-uploads whatever was not recorded.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, substring_index, when

from lakeferry.functions.globs import Globs, get_excluded_prefixes, is_selected
from lakeferry.functions.partitions import is_partition_path
from lakeferry.functions.paths import DEFAULT_PREFIX, object_key, path_order
from lakeferry.operators.files import remove_files
from lakeferry.operators.joins import add_membership_flags
from lakeferry.operators.ledgers import record
from lakeferry.operators.objects import upload
from lakeferry.operators.selection import publish_decision, with_publish_record
from lakeferry.plans.mirror import Mirror, Run, UncommittedRun, exclusive
from lakeferry.runtime import repartition_work
from lakeferry.sources.destinations import open_store
from lakeferry.sources.file_source import find_files
from lakeferry.sources.folder import Location
from lakeferry.sources.listing import list_files
from lakeferry.sources.store import Store

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishRun(Run):
    """A completed publish run. After a purge, ``removals`` has each ``rel_path``'s ``removal``."""

    removals: DataFrame | None = None

    @cached_property
    def summary(self) -> dict[str, int]:
        """The run's counts, including local files ``removed`` and ``retained`` after a purge."""
        if self.removals is None:
            return super().summary
        purge_counts = self.removals.selectExpr(
            "count_if(removal = 'removed') AS removed",
            "count_if(removal <> 'removed') AS retained",
        )
        return super().summary | purge_counts.first().asDict()

    @property
    def uploaded_files(self) -> DataFrame:
        """The ``rel_path`` of every uploaded file, sorted by path."""
        return _get_uploaded_paths(self).orderBy(path_order(col("rel_path")))


@exclusive
def publish(
    mirror: Mirror,
    destination: Store | Location,
    prefix: str = DEFAULT_PREFIX,
    include: Globs = None,
    exclude: Globs = None,
    overwrite: bool = False,
    delete_after_upload: bool = False,
    where: Column | str | None = None,
) -> PublishRun:
    """Upload the selected files from the landing folder, by default all ``*.parquet``.

    A file is skipped if the ledger already has its path and checksum, unless ``overwrite`` is set.
    The store itself is not checked. ``delete_after_upload`` calls ``purge_published`` at the end.
    ``where`` filters the files with a predicate on ``rel_path``, e.g. ``rel_path LIKE 'green/%'``.
    """
    store = open_store(destination)
    files = list_selected_files(mirror, include, exclude, where)
    run = save_uploads(mirror, start_uploads(mirror, store, files, prefix, overwrite))
    return purge_published(mirror, run) if delete_after_upload else run


def list_selected_files(
    mirror: Mirror,
    include: Globs = None,
    exclude: Globs = None,
    where: Column | str | None = None,
) -> DataFrame:
    """List the landing files selected by the globs and the ``where`` predicate.

    Subfolders ruled out by the predicate or an exclude glob are pruned from the listing. Include
    globs match at any depth, so they cannot be used for pruning.
    """
    path = col("rel_path")
    exclude = [exclude] if isinstance(exclude, str) else list(exclude or ())
    glob_filter = is_selected(path, include, exclude)
    predicates = [~path.startswith(prefix) for prefix in get_excluded_prefixes(exclude)]
    if where is not None:
        predicates.append(expr(where) if isinstance(where, str) else where)
    if predicates:
        return find_files(
            mirror.spark, mirror.landing, reduce(and_, predicates, glob_filter)
        )
    return list_files(mirror.spark, mirror.landing).where(glob_filter)


def start_uploads(
    mirror: Mirror,
    store: Store,
    files: DataFrame,
    prefix: str = DEFAULT_PREFIX,
    overwrite: bool = False,
) -> UncommittedRun:
    """Upload new and changed ``files``, or all if ``overwrite``. ``rel_path`` must be unique."""
    ledger = mirror.publish_ledger.read(near=files).where(lit(not overwrite))
    path = col("rel_path")
    fence = mirror.lease.fence
    result = upload(
        mirror.landing, store, "rel_path", "object_key", "recorded_checksum", fence
    )
    outcomes = (
        repartition_work(
            with_publish_record(files.select("rel_path"), ledger), "rel_path"
        )
        .withColumn("object_key", object_key(prefix))
        .withColumn("sent", result)
        .selectExpr("*", "sent.*")
        .withColumns(
            {
                "decision": publish_decision(lit(overwrite)),
                "data_type": when(
                    is_partition_path(path), substring_index(path, "/", 1)
                ),
            }
        )
        .selectExpr(
            "*",
            """CASE WHEN decision = 'skip' THEN 'skipped'
                    WHEN error IS NULL THEN 'uploaded'
                    ELSE 'failed' END AS status""",
            """CASE WHEN decision = 'skip' THEN 'already_published'
                    WHEN error IS NULL THEN decision
                    ELSE failure END AS reason""",
            "error AS detail",
        )
    )
    run = UncommittedRun.execute(mirror.publish_log, "publish", outcomes)
    mirror.before_save(run)
    return run


def save_uploads(mirror: Mirror, run: UncommittedRun) -> PublishRun:
    """Record each upload's key and checksum and commit the run. Failed files get no ledger row."""
    record(mirror.publish_ledger, run.outcomes.where("status = 'uploaded'"))
    run.finish()
    return PublishRun(run.stage, run.run_id, run.outcomes)


@exclusive
def purge_published(
    mirror: Mirror, run: PublishRun, ingested: Run | None = None
) -> PublishRun:
    """Delete the local copies of a committed run's uploads and return the run with ``removals``.

    Only files created by this job are deleted: those downloaded by its ``ingested`` run, or all of
    them if it created the landing folder as scratch space. Other published files are reported as
    ``retained`` and left for their owner to delete.
    """
    mirror.lease.fence.check()
    files = _get_uploaded_paths(run)
    if not (ingested or mirror.landing.owned):
        logger.warning(
            "The files in %r predate this run, so all are retained", mirror.landing
        )
    elif not mirror.landing.owned:
        downloaded = ingested.outcomes.where("status = 'downloaded'")
        files = add_membership_flags(files, "rel_path", made_by_run=downloaded)
    return replace(
        run, removals=remove_files(files, mirror.landing).select("rel_path", "removal")
    )


def _get_uploaded_paths(run: Run) -> DataFrame:
    return run.outcomes.where("status = 'uploaded'").select("rel_path")

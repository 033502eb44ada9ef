"""Download files on executors. Failures are returned as rows and do not fail the job."""

from __future__ import annotations

from collections.abc import Callable
from http import HTTPStatus
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from lakeferry.functions.failures import error_detail, error_type
from lakeferry.functions.paths import BACKUP_SUFFIX, TEMPORARY_SUFFIX
from lakeferry.functions.storage import DIGEST_FIELDS
from lakeferry.functions.times import TIMING_FIELDS, timed
from lakeferry.runtime import materialize, call_udf_per_row
from lakeferry.sources.folder import Digest, Folder, digest_of, peek_small
from lakeferry.sources.lease import FencingToken
from lakeferry.sources.origin import NotModified, Origin, Response, TransferFailure
from lakeferry.sources.pacing import RateLimiter

_DOWNLOAD_FIELDS = f"http_status int, error_class string, {DIGEST_FIELDS}, tag string"
_STAGED_PATH_SQL = "left(sha2(url, 256), 2) || '/' || sha2(url, 256)"


class DownloadResult(NamedTuple):
    """The result of one download attempt.

    ``checksum`` is set only on success, and ``size_bytes`` only if a body was received.
    """

    http_status: int | None
    error_class: str | None
    size_bytes: int | None = None
    checksum: str | None = None
    tag: str | None = None


class CacheValidator(NamedTuple):
    """The origin's ``tag`` for the version of a file that has this ``checksum``."""

    tag: str | None = None
    checksum: str | None = None


def probe_urls(urls: DataFrame, origin: Origin, run_id: int = 1) -> DataFrame:
    """Download and hash each ``url`` without storing the response body.

    Adds the ``DownloadResult`` and timing fields, plus ``error_type`` and ``detail`` for failures.
    """

    def probe_url(request: Any) -> DownloadResult:
        return _download(origin, request, lambda response: digest_of(response.chunks))

    return materialize(_run_downloads(urls, origin, run_id, probe_url))


def fetch_objects(
    urls: DataFrame, origin: Origin, staging: Folder, run_id: int = 1
) -> DataFrame:
    """Like ``probe_urls``, but write each body to its own ``staged_path`` in ``staging``.

    A failed transfer leaves no file.
    """

    def fetch(request: Any, staged_path: str) -> DownloadResult:
        return _download(
            origin,
            request,
            lambda response: staging.write_atomically(staged_path, response.chunks),
        )

    with_paths = urls.selectExpr("*", f"{_STAGED_PATH_SQL} AS staged_path")
    return materialize(_run_downloads(with_paths, origin, run_id, fetch, "staged_path"))


def fetch_changed(
    urls: DataFrame, origin: Origin, staging: Folder, run_id: int
) -> DataFrame:
    """Like ``fetch_objects``, but send a conditional request with each URL's ``held_tag``.

    A body is staged in a per-run subfolder only if its checksum differs from ``held_checksum``.
    Otherwise ``staged_path`` is null. The caller must write the result exactly once.
    """

    def fetch(
        request: Any, staged_path: str, tag: str | None, checksum: str | None
    ) -> DownloadResult:
        def stage_if_changed(response: Response) -> Digest:
            with staging.temporary_file(beside=staged_path) as temp_path:
                fetched = staging.write_unseen(temp_path, response.chunks)
                if fetched.checksum != checksum:
                    staging.move(temp_path, staging, staged_path)
            return fetched

        return _download(
            origin, request, stage_if_changed, lambda: CacheValidator(tag, checksum)
        )

    with_paths = urls.selectExpr(
        "*", f"'run-{run_id:08d}/' || {_STAGED_PATH_SQL} AS staged_path"
    )
    results = _run_downloads(
        with_paths, origin, run_id, fetch, "staged_path", "held_tag", "held_checksum"
    )
    is_staged = expr("error_type IS NULL AND checksum IS DISTINCT FROM held_checksum")
    return results.withColumn("staged_path", when(is_staged, col("staged_path")))


def land_partitions(
    partitions: DataFrame,
    origin: Origin,
    landing: Folder,
    staging: Folder,
    run_id: int,
    fence: FencingToken = FencingToken(),
) -> DataFrame:
    """Like ``probe_urls``, but land each body at its ``rel_path``. Write the result exactly once.

    ``prior_checksum`` is the checksum of the file before the run, or null if there was none. It
    must be materialized beforehand so that a retried task reports the same change. The optional
    ``held`` struct has a cache validator's ``tag`` and ``checksum``, and a ``published`` flag for
    that version.
    """

    def land(
        request: Any,
        rel_path: str,
        prior_checksum: str | None,
        cached: dict | None = None,
    ) -> DownloadResult:
        return land_file(
            origin, request, landing, staging, rel_path, prior_checksum, cached, fence
        )

    optional_columns = {"held"}.intersection(partitions.columns)
    return _run_downloads(
        partitions,
        origin,
        run_id,
        land,
        "rel_path",
        "prior_checksum",
        *optional_columns,
    )


def land_file(
    origin: Origin,
    request: Any,
    landing: Folder,
    staging: Folder,
    rel_path: str,
    prior_checksum: str | None,
    cached: dict | None = None,
    fence: FencingToken = FencingToken(),
) -> DownloadResult:
    """Download into ``staging`` and rename into place, backing up any existing file that differs.

    This is idempotent, even across concurrent attempts, and never exposes a partial file. An
    existing file is always compared with the download rather than assumed to match, since it may
    have appeared or changed after the run was planned. If it cannot be read, it is left in place
    and the attempt fails.

    A small download is compared in memory, and passes through ``staging`` only to replace a file.

    The ``cached`` tag is sent only if its version is still available: it matches the existing
    file or, when there is no file, it has been published.
    """

    def get_validator() -> CacheValidator:
        fence.check()
        if cached is None:
            return CacheValidator()
        existing = landing.digest(rel_path)
        is_available = (
            existing.checksum == cached["checksum"] if existing else cached["published"]
        )
        return (
            CacheValidator(cached["tag"], cached["checksum"])
            if is_available
            else CacheValidator()
        )

    def write_to_landing(response: Response) -> Digest:
        small_body, chunks = peek_small(response.chunks)
        if small_body is not None:
            fetched = digest_of(chunks)
            existing = landing.digest(rel_path)
            fence.check()
            is_unchanged = existing == fetched and fetched.checksum == prior_checksum
            if is_unchanged or (existing is None and landing.add(rel_path, small_body)):
                return fetched
        with staging.temporary_file() as staged_path:
            fetched = staging.write(staged_path, chunks)
            existing = landing.digest(rel_path)
            fence.check()
            if existing not in (None, fetched):
                _back_up_file(landing, staging, rel_path, existing, prior_checksum)
            if existing != fetched or fetched.checksum != prior_checksum:
                staging.move(staged_path, landing, rel_path)
        return fetched

    if landing.owned:
        landing.remove(rel_path + TEMPORARY_SUFFIX)
    return _download(origin, request, write_to_landing, get_validator)


def _back_up_file(
    landing: Folder,
    staging: Folder,
    rel_path: str,
    existing: Digest,
    prior_checksum: str | None,
) -> None:
    """Copy a file to its backup path, unless another attempt has replaced it already.

    A rename would be cheaper, but it could overwrite the backup with the new content.
    """
    backup_path = rel_path + BACKUP_SUFFIX
    if prior_checksum not in (None, existing.checksum):
        backup = landing.digest(backup_path)
        if backup and backup.checksum == prior_checksum:
            return
    with staging.temporary_file() as temp_path:
        if staging.write(temp_path, landing.chunks(rel_path)) == existing:
            staging.move(temp_path, landing, backup_path)


def _download(
    origin: Origin,
    request: Any,
    consume: Callable[[Response], Digest],
    get_validator: Callable[[], CacheValidator] = CacheValidator,
) -> DownloadResult:
    try:
        validator = get_validator()
        response = (
            origin.open_changed(request, validator.tag)
            if validator.tag
            else origin.open(request)
        )
        return DownloadResult(
            response.http_status, None, *consume(response), response.tag
        )
    except NotModified:
        return DownloadResult(
            HTTPStatus.NOT_MODIFIED, None, None, validator.checksum, validator.tag
        )
    except TransferFailure as failure:
        return DownloadResult(failure.http_status, failure.error_class)
    except Exception as error:
        return DownloadResult(None, type(error).__name__)


def _run_downloads(
    urls: DataFrame,
    origin: Origin,
    run_id: int,
    download: Callable[..., DownloadResult],
    *columns: str,
) -> DataFrame:
    """Call ``download`` with each row's request and ``columns``, and classify the results."""
    rate = origin.requests_per_second
    timed_download = timed(download)
    rate_limiter = (
        None if rate is None else RateLimiter(rate, origin.tasks(urls.sparkSession))
    )

    def transfer(request: Any, url: str, *values: Any) -> tuple:
        if rate_limiter:
            rate_limiter.wait(url)
        return timed_download(request, *values)

    schema = f"{_DOWNLOAD_FIELDS}, {TIMING_FIELDS}"
    result = call_udf_per_row(transfer, schema, "request", "url", *columns)
    return (
        origin.prepare(urls, run_id)
        .withColumn("download", result)
        .selectExpr(*urls.columns, "download.*")
        .withColumns(
            {
                "error_type": error_type(origin.network_errors),
                "detail": error_detail(origin.network_errors),
            }
        )
    )

"""Origins to download files from: a live HTTP server or recorded responses."""

from __future__ import annotations

import hashlib
from abc import ABC, abstractmethod
from collections.abc import Iterator
from functools import cached_property
from http import HTTPStatus
from typing import Any, NamedTuple

import requests
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from lakeferry.functions.failures import ERROR_STATUSES, NETWORK_ERRORS
from lakeferry.functions.partitions import DEFAULT_BASE_URL
from lakeferry.runtime import repartition_work, get_transfer_task_count
from lakeferry.sources.folder import CHUNK_BYTES

# How long to wait for data from the server before a download fails.
TIMEOUT_SECONDS = 300

# Marks a tag as a Last-Modified timestamp rather than an ETag.
_MODIFIED_TAG_PREFIX = "modified "

_LATEST_RESPONSE_EXPR = "max_by(struct(http_status, error_class, content), from_run)"


class Response(NamedTuple):
    """A response with a streamed body. ``tag`` is its cache validator (e.g. an ETag), if any."""

    http_status: int | None
    chunks: Iterator[bytes]
    tag: str | None = None


class NotModified(Exception):
    """The file still matches the tag in a conditional request, so no body is returned."""


class TransferFailure(Exception):
    """The origin returned an error status, or the transfer was interrupted."""

    def __init__(self, http_status: int | None, error_class: str | None = None):
        super().__init__(http_status, error_class)
        self.http_status = http_status
        self.error_class = error_class


class Origin(ABC):
    """A source of files. ``prepare`` builds the Spark plan; ``open`` runs on executors.

    If set, ``requests_per_second`` is the per-host rate limit shared by all tasks in a job.
    """

    base_url: str
    network_errors: tuple[str, ...] = NETWORK_ERRORS
    requests_per_second: float | None = None

    def tasks(self, spark: SparkSession) -> int:
        """Return the number of download tasks.

        With a rate limit, this is capped at the default parallelism, because a task waiting for a
        core would waste its request quota.
        """
        if self.requests_per_second is None:
            return get_transfer_task_count(spark)
        return min(
            get_transfer_task_count(spark), spark.sparkContext.defaultParallelism
        )

    def prepare(self, urls_df: DataFrame, run_id: int) -> DataFrame:
        """Repartition the distinct URLs and add the ``request`` column that ``open`` needs."""
        partitioned_df = repartition_work(
            urls_df, "url", tasks=self.tasks(urls_df.sparkSession)
        )
        return partitioned_df.withColumn("request", col("url"))

    @abstractmethod
    def open(self, request: Any) -> Response:
        """Start a download. Both this call and reading the chunks may raise ``TransferFailure``."""

    def open_changed(self, request: Any, tag: str) -> Response:
        """Start a conditional download, which may raise ``NotModified`` if ``tag`` matches."""
        return self.open(request)


class HttpOrigin(Origin):
    """An HTTP server hosting the monthly files under ``base_url``. Each task reuses one session."""

    network_errors = tuple(
        name
        for name, member in vars(requests.exceptions).items()
        if isinstance(member, type) and issubclass(member, requests.RequestException)
    )

    def __init__(
        self,
        base_url: str,
        timeout: float = TIMEOUT_SECONDS,
        requests_per_second: float | None = None,
    ):
        self.base_url = base_url.rstrip("/")
        self.timeout = timeout
        self.requests_per_second = requests_per_second

    @cached_property
    def session(self) -> requests.Session:
        """The HTTP session. Configure headers, auth or adapters on it before running a job."""
        return requests.Session()

    def open(self, request: str) -> Response:
        return self._get(request, {})

    def open_changed(self, request: str, tag: str) -> Response:
        header = (
            "If-Modified-Since"
            if tag.startswith(_MODIFIED_TAG_PREFIX)
            else "If-None-Match"
        )
        return self._get(request, {header: tag.removeprefix(_MODIFIED_TAG_PREFIX)})

    def _get(self, url: str, conditional_headers: dict[str, str]) -> Response:
        try:
            response = self.session.get(
                url, headers=conditional_headers, timeout=self.timeout, stream=True
            )
        except requests.RequestException as error:
            raise TransferFailure(None, type(error).__name__) from error
        status = response.status_code
        last_modified = response.headers.get("Last-Modified")
        tag = response.headers.get("ETag") or (
            last_modified and _MODIFIED_TAG_PREFIX + last_modified
        )
        if status in ERROR_STATUSES:
            response.close()
            raise TransferFailure(status)
        # Also compare tags, to skip an unchanged body if the server ignores conditional headers.
        if conditional_headers and (
            status == HTTPStatus.NOT_MODIFIED or tag in conditional_headers.values()
        ):
            response.close()
            raise NotModified
        return Response(status, self._body(response), tag)

    @staticmethod
    def _body(response: requests.Response) -> Iterator[bytes]:
        with response:
            try:
                yield from response.iter_content(CHUNK_BYTES)
            except requests.RequestException as error:
                raise TransferFailure(
                    response.status_code, type(error).__name__
                ) from error


class RecordedOrigin(Origin):
    """Replays a table of recorded responses by joining it to the requested URLs.

    ``responses_df`` has ``url``, ``from_run``, ``http_status``, ``error_class`` and ``content``.
    In run n, a URL returns its latest response with ``from_run <= n``, or 404 if there is none. The
    mirror's first run maps to ``first_run`` in the recording. The tag is the body's checksum.
    """

    def __init__(
        self,
        responses_df: DataFrame,
        base_url: str = DEFAULT_BASE_URL,
        first_run: int = 1,
    ):
        self.responses = responses_df
        self.base_url = base_url
        self.first_run = first_run

    def __getstate__(self) -> dict:
        return {
            name: value for name, value in vars(self).items() if name != "responses"
        }

    def prepare(self, urls_df: DataFrame, run_id: int) -> DataFrame:
        not_found_expr = (
            "struct(404 AS http_status, NULL AS error_class, NULL AS content)"
        )
        latest_response = expr(
            f"coalesce({_LATEST_RESPONSE_EXPR}, {not_found_expr}) AS request"
        )
        candidates_df = urls_df.join(self._up_to(run_id), "url", "left")
        partitioned_df = repartition_work(
            candidates_df, "url", tasks=self.tasks(urls_df.sparkSession)
        )
        return partitioned_df.groupBy(*urls_df.columns).agg(latest_response)

    def answers(self, run_id: int) -> DataFrame:
        """Return each URL's latest ``http_status``, ``error_class`` and ``content`` as of a run."""
        latest_response = expr(f"{_LATEST_RESPONSE_EXPR} AS response")
        return (
            self._up_to(run_id)
            .groupBy("url")
            .agg(latest_response)
            .select("url", "response.*")
        )

    def open(self, request: dict) -> Response:
        failure = TransferFailure(request["http_status"], request["error_class"])
        if (failure.http_status or 0) in ERROR_STATUSES:
            raise failure

        def iter_body() -> Iterator[bytes]:
            yield request["content"] or b""
            if failure.error_class is not None:
                raise failure

        tag = hashlib.sha256(request["content"] or b"").hexdigest()
        return Response(request["http_status"], iter_body(), tag)

    def open_changed(self, request: dict, tag: str) -> Response:
        response = self.open(request)
        if response.tag == tag and request["error_class"] is None:
            raise NotModified
        return response

    def _up_to(self, run_id: int) -> DataFrame:
        return self.responses.where(f"from_run < {self.first_run + run_id}")

"""Tests for the HTTP origin and the CLI, using a stub transport adapter."""

import io
import json

import pytest
import requests
from urllib3 import HTTPResponse

from lakeferry import HttpOrigin
from lakeferry.operators.landing import fetch_objects
from tests.helpers import as_dict, column, path, read_tree, url

BASE_URL = "https://origin.example/trip-data/"


def make_stub_origin(base_url: str) -> HttpOrigin:
    responses = {
        url(1): (200, b"whole", 5),
        url(2): (503, b"busy", 4),
        url(3): (200, b"cut", 100),
        url(4): requests.ConnectTimeout,
        url(5): ValueError,
    }

    class StubAdapter(requests.adapters.HTTPAdapter):
        def send(self, request, stream, timeout, **_):
            assert stream and timeout == 300
            response = responses.get(request.url, (404, b"", 0))
            if isinstance(response, type):
                raise response
            status, body, content_length = response
            headers = {"Content-Length": str(content_length)}
            raw = HTTPResponse(io.BytesIO(body), headers, status, preload_content=False)
            return self.build_response(request, raw)

    origin = HttpOrigin(base_url)
    origin.session.mount("https://", StubAdapter())
    return origin


def test_failed_fetches_return_error_rows_and_leave_no_files(spark, scratch):
    urls_df = spark.createDataFrame(
        [(url(month),) for month in range(1, 7)], "url string"
    )

    result_df = fetch_objects(urls_df, make_stub_origin(BASE_URL), scratch)

    assert as_dict(result_df, "url", "error_type", "detail") == {
        url(1): (None, None),
        url(2): ("http_error", "HTTP 503"),
        url(3): ("network_error", "ChunkedEncodingError"),
        url(4): ("network_error", "ConnectTimeout"),
        url(5): ("unknown", "Unexpected error: ValueError"),
        url(6): ("missing_file", "HTTP 404"),
    }
    assert list(read_tree(scratch).values()) == [b"whole"]

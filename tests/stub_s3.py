"""A stand-in for boto3's S3 client. It keeps a bucket in files, so that all tasks see the same."""

import base64
import hashlib
import io
import json
import os
import pickle
import sys
import uuid
from bisect import bisect_left, bisect_right
from datetime import UTC, datetime
from functools import partial
from itertools import islice, takewhile
from pathlib import Path

from pyspark import TaskContext, cloudpickle

from lakeferry.sources.s3 import MIN_PART_BYTES, S3Store

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class ClientError(Exception):
    def __init__(self, code):
        super().__init__(code)
        self.response = {"Error": {"Code": code}}


class LazyKeySequence:
    """Very many keys in order, made up when they are asked for."""

    def __init__(self, pattern, count):
        self.pattern, self.count = pattern, count

    def __len__(self):
        return self.count

    def __getitem__(self, index):
        return self.pattern.format(index)


class StubClient:
    """Logs every call, and denies those for which ``refuses(operation, arguments)`` holds."""

    def __init__(self, folder, refuses=None, listed=None):
        self.folder = Path(folder)
        self.refuses = refuses
        self.listed = listed
        self.uploads = {}
        for name in ("objects", "calls"):
            (self.folder / name).mkdir(parents=True, exist_ok=True)

    def store(self, uri="s3://bucket"):
        return S3Store(uri, lambda: self, MIN_PART_BYTES)

    def contents(self):
        return {entry["Key"]: entry["Body"] for entry in self._entries()}

    def calls(self, *operations):
        lines = (
            line for log in (self.folder / "calls").iterdir() for line in log.open()
        )
        found = map(json.loads, lines)
        return [
            call for call in found if not operations or call["operation"] in operations
        ]

    def __getattr__(self, operation):
        if operation.startswith("_"):
            raise AttributeError(operation)
        return partial(self._answer, operation)

    def _answer(self, operation, Bucket, **arguments):
        assert Bucket == "bucket"
        task = TaskContext.get()
        noted = arguments | {
            "operation": operation,
            "task": task and task.taskAttemptId(),
        }
        with (self.folder / "calls" / str(os.getpid())).open("a") as log:
            log.write(json.dumps(noted, default=len) + "\n")
        if self.refuses and self.refuses(operation, arguments):
            raise ClientError("AccessDenied")
        return getattr(self, f"_{operation}")(**arguments)

    def _list_objects_v2(self, Prefix, MaxKeys, StartAfter="", ContinuationToken=None):
        sizes = (
            {}
            if self.listed
            else {key: len(body) for key, body in self.contents().items()}
        )
        keys = self.listed or sorted(sizes, key=str.encode)
        start = max(
            bisect_left(keys, Prefix),
            bisect_right(keys, ContinuationToken or StartAfter),
        )
        following = map(keys.__getitem__, range(start, len(keys)))
        found = list(
            islice(
                takewhile(lambda key: key.startswith(Prefix), following), MaxKeys + 1
            )
        )
        page = {"IsTruncated": len(found) > MaxKeys}
        if found:
            page["Contents"] = [
                {"Key": key, "Size": sizes.get(key, 1)} for key in found[:MaxKeys]
            ]
            page["NextContinuationToken"] = page["Contents"][-1]["Key"]
        return page

    def _head_object(self, Key):
        if not self._file(Key).exists():
            raise ClientError("404")
        return pickle.loads(self._file(Key).read_bytes())

    def _get_object(self, Key, Range="bytes=0-999999999", IfMatch=None):
        entry = self._head_object(Key)
        if IfMatch not in (None, entry["ETag"]):
            raise ClientError("PreconditionFailed")
        first, last = map(int, Range.removeprefix("bytes=").split("-"))
        return {"Body": io.BytesIO(entry["Body"][first : last + 1])}

    def _put_object(self, Key, Body, ContentMD5, **headers):
        assert base64.b64decode(ContentMD5) == hashlib.md5(Body).digest()
        self._keep(Key, Body, headers)

    def _create_multipart_upload(self, Key, **headers):
        self.uploads[upload_id := uuid.uuid4().hex] = headers, {}
        return {"UploadId": upload_id}

    def _upload_part(self, Key, UploadId, PartNumber, Body, ContentMD5):
        assert base64.b64decode(ContentMD5) == hashlib.md5(Body).digest()
        self.uploads[UploadId][1][PartNumber, ContentMD5] = Body
        return {"ETag": ContentMD5}

    def _complete_multipart_upload(self, Key, UploadId, MultipartUpload):
        headers, held = self.uploads.pop(UploadId)
        parts = [
            held[part["PartNumber"], part["ETag"]] for part in MultipartUpload["Parts"]
        ]
        assert all(len(part) >= MIN_PART_BYTES for part in parts[:-1])
        self._keep(Key, b"".join(parts), headers)

    def _abort_multipart_upload(self, Key, UploadId):
        del self.uploads[UploadId]

    def _keep(self, key, body, headers):
        tag, now = uuid.uuid4().hex, datetime.now(UTC)
        facts = {"ContentLength": len(body), "ETag": tag, "LastModified": now}
        (self.folder / tag).write_bytes(
            pickle.dumps(headers | facts | {"Key": key, "Body": body})
        )
        (self.folder / tag).replace(self._file(key))

    def _entries(self):
        return [
            pickle.loads(file.read_bytes())
            for file in (self.folder / "objects").iterdir()
        ]

    def _file(self, key):
        return self.folder / "objects" / hashlib.sha256(key.encode()).hexdigest()

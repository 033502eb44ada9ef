"""Factory that selects the store implementation for a destination."""

from __future__ import annotations

import logging
from importlib.util import find_spec
from urllib.parse import urlsplit

from lakeferry.sources.folder import Folder, Location
from lakeferry.sources.s3 import S3Store
from lakeferry.sources.store import FolderStore, ObjectStore, Store

logger = logging.getLogger(__name__)

_S3_SCHEMES = ("s3", "s3a", "s3n")


def open_store(destination: Store | Location) -> Store:
    """Return the store for a bucket URI or shared folder, using boto3 for S3 if it is installed."""
    if isinstance(destination, Store):
        return destination
    if not destination:
        raise ValueError("A destination is required")
    if isinstance(destination, str) and urlsplit(destination).scheme in _S3_SCHEMES:
        if find_spec("boto3"):
            return S3Store(destination)
        logger.warning(
            "Without boto3, listings are not paged and failed uploads are not aborted"
        )
    root = Folder.of(destination)
    return ObjectStore(root) if root.is_bucket else FolderStore(root)

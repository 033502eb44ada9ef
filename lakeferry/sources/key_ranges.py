"""Parallel listing of a flat key space using range partitioning.

A bucket returns sorted, paginated keys from any start key. The key distribution is not known in
advance, so ranges are discovered dynamically. Each task scans the start of its range. If it reaches
the scan limit, it probes ahead with single-key requests to find where the key prefixes branch, and
returns those branches as ranges for the next pass.

Each pass therefore descends at least one level of the prefix tree, and only non-empty ranges are
created. A task keeps one page in memory, regardless of how many keys share a prefix.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import batched, islice, pairwise, takewhile
from os.path import commonprefix
from sys import maxunicode
from typing import NamedTuple, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lakeferry.sources.listing import (
    BATCH_ROWS,
    traverse_in_passes,
    remove_nested_prefixes,
)

KEYS_PER_PAGE = 1_000
MAX_KEYS_PER_SCAN = 20_000

_BRANCHES_PER_STRIDE = 16
_RANGE_TYPE = pa.struct(dict.fromkeys(["prefix", "after", "until"], pa.string()))
_ROW_TYPE = pa.struct(
    {"object_key": pa.string(), "size_bytes": pa.int64(), "rest": _RANGE_TYPE}
)


class Listable(Protocol):
    def keys(
        self, prefix: str, start_after: str | None, page_keys: int
    ) -> Iterator[tuple[str, int]]:
        """Yield ``(key, size)`` for the keys under ``prefix`` after ``start_after``, in order."""


class KeyRange(NamedTuple):
    """The keys under ``prefix`` in the interval ``(after, until]``. None means unbounded."""

    prefix: str
    after: str | None = None
    until: str | None = None

    def keys(self, store: Listable, page_keys: int) -> Iterator[tuple[str, int]]:
        entries = store.keys(self.prefix, self.after, page_keys)
        return takewhile(
            lambda entry: self.until is None or entry[0] <= self.until, entries
        )


def list_key_ranges(
    spark: SparkSession,
    store: Listable,
    prefixes: Sequence[str],
    max_keys_per_scan: int = MAX_KEYS_PER_SCAN,
) -> DataFrame:
    """Return one row of ``object_key`` and ``size_bytes`` per key matching any of the prefixes.

    The ranges have no overlaps or gaps, so a key that exists throughout the listing appears exactly
    once, even if other keys are added or deleted concurrently.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranges = (
            KeyRange(**row) for batch in batches for row in batch["rest"].to_pylist()
        )
        rows = (
            row
            for key_range in ranges
            for row in scan_key_range(store, key_range, max_keys_per_scan)
        )
        for batch_rows in batched(rows, BATCH_ROWS):
            yield pa.RecordBatch.from_struct_array(pa.array(batch_rows, _ROW_TYPE))

    initial_ranges = pa.array(
        map(KeyRange, remove_nested_prefixes(prefixes)), _RANGE_TYPE
    )
    return traverse_in_passes(spark, initial_ranges, scan_partition, _ROW_TYPE)


def scan_key_range(
    store: Listable, key_range: KeyRange, max_keys: int
) -> Iterator[tuple]:
    """Yield up to ``max_keys`` keys with their sizes, then subranges covering the remainder."""
    first_key, count = None, 0
    for count, (last_key, size) in enumerate(
        islice(key_range.keys(store, KEYS_PER_PAGE), max_keys), 1
    ):
        first_key = last_key if first_key is None else first_key
        yield last_key, size, None
    if count == max_keys:
        bounds = [
            last_key,
            *_find_split_points(store, key_range, first_key, last_key),
            key_range.until,
        ]
        yield from (
            (None, None, KeyRange(key_range.prefix, *interval))
            for interval in pairwise(bounds)
        )


def _find_split_points(
    store: Listable, key_range: KeyRange, first_key: str, last_key: str
) -> Iterator[str]:
    """Yield split points between the branches after ``last_key``, using one small request each.

    The first position at which the scanned keys differ gives an estimate of the stride: the number
    of branches at that position that make up half a scan. The stride grows if it produces many
    splits. Once that level is exhausted, the search moves up to shorter prefixes.
    """
    position = len(commonprefix([first_key, last_key]))
    num_splits = 0
    stride = max(
        (_code_point_at(last_key, position) - _code_point_at(first_key, position)) // 2,
        1,
    )
    while True:
        offset = (stride << num_splits // _BRANCHES_PER_STRIDE) - 1
        code_point = min(_code_point_at(last_key, position) + offset, maxunicode)
        split_point = (
            last_key[:position] + chr(_skip_surrogates(code_point)) + chr(maxunicode)
        )
        next_entry = next(
            key_range._replace(after=split_point).keys(store, page_keys=1), None
        )
        if next_entry is None or split_point <= last_key:
            return
        yield split_point
        common_prefix_len = len(commonprefix([last_key, next_entry[0]]))
        last_key = next_entry[0]
        num_splits += 1
        if common_prefix_len < position:
            position = common_prefix_len
            num_splits = 0
            stride = 1


def _code_point_at(key: str, position: int) -> int:
    return ord(key[position]) if position < len(key) else 0


def _skip_surrogates(code_point: int) -> int:
    """Advance a surrogate to the next code point that UTF-8 can encode."""
    return 0xE000 if 0xD800 <= code_point < 0xE000 else code_point

"""Texts as columns, and their words as arrays."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_count,
)

from lakeferry.llm.arrays import byte_lengths, split_by_budget
from lakeferry.llm.frames import prepare_workers

# A word is a run of anything but ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The standard code for a language that is not known.
UNDETERMINED_LANG = "und"

# Tasks work on this much text at a time, or on one text if that is longer.
SLICE_BYTES = 1 << 19


class Words(NamedTuple):
    """The words of some texts in order, the text that each is in, and each text's word count."""

    values: pa.Array
    owners: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        pieces = pc.ascii_split_whitespace(texts)
        values = pieces.flatten()
        is_word = byte_lengths(values) > 0
        owners = pc.list_parent_indices(pieces).to_numpy()[is_word]
        return cls(
            values.filter(is_word), owners, np.bincount(owners, minlength=len(texts))
        )


def sanitized_text() -> Column:
    """The column ``text``, with null as empty and bytes that are not UTF-8 as U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def word_count() -> Column:
    return regexp_count(sanitized_text(), lit(WORD_PATTERN)).cast("long")


def apply_text_udf(
    function: Callable[..., pa.Array], returns: str, *more: Column
) -> Column:
    """A column that ``function`` computes from the whole texts and ``more``, a slice at a time."""
    prepare_workers(SparkSession.active())

    def in_slices(*columns: pa.Array) -> pa.Array:
        parts = split_by_budget(byte_lengths(columns[0]), SLICE_BYTES)
        return pa.concat_arrays(
            [function(*(column[part] for column in columns)) for part in parts]
        )

    # Marked non-deterministic so that the optimizer does not copy the work into filters.
    return arrow_udf(in_slices, returns).asNondeterministic()(sanitized_text(), *more)

"""Rearranging texts so that a model learns to fill in a middle (Bavarian et al., 2022).

A text is cut at two boundaries between its units, and the part between them moves to the end. The
units are never listed. A wavelet matrix over the classes of the text's characters counts the
boundaries before any position by adding up ranks, and bisection on those counts finds both cuts.
The draws, the rearranging and its inverse are built-in functions.
"""

from __future__ import annotations

from functools import partial
from itertools import permutations, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    exists,
    left,
    lit,
    regexp_extract_all,
    sha2,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from lakeferry.llm.arrays import to_byte_buffer
from lakeferry.llm.frames import flatten_row_struct
from lakeferry.llm.texts import apply_text_udf, sanitized_text
from lakeferry.llm.wavelet_matrix import WaveletMatrix

# A character's class is given to its first byte. Letters are A to Z in either case, and whatever
# opens a line is in the last class only.
_LATER_BYTE, _LATER_LETTER, _FIRST_LETTER, _NON_LETTER, _LINE_OPENER = range(5)

# The classes with which each kind of unit begins.
UNITS = {
    "character": (_LATER_LETTER, _FIRST_LETTER, _NON_LETTER, _LINE_OPENER),
    "token": (_FIRST_LETTER, _NON_LETTER, _LINE_OPENER),
    "line": (_LINE_OPENER,),
}

_SPLIT_FIELDS = ("units", "prefix_chars", "middle_chars")


class Sentinels(NamedTuple):
    """The marks in front of the three parts. No two may overlap, nor one with itself."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def are_unmistakable(self) -> bool:
        nested = any(one in other for one, other in permutations(self, 2))
        return not nested and not any(
            other.startswith(one[start:])
            for one, other in product(self, self)
            for start in range(1, len(one))
        )


def fill_in_middle(
    docs: DataFrame,
    unit: str = "token",
    percent: int = 90,
    spm_percent: int = 20,
    seed: int = 1,
    sentinels: Sentinels = Sentinels(),
) -> DataFrame:
    """Add the rearranged ``output``, its ``form``, the text's ``units`` and where it was cut.

    A ``unit`` is a character, a line, or a token: a run of ASCII letters or any other character.
    The first four 32-bit words of the SHA-256 of ``<seed>:<doc_id>`` decide. Two choose among the
    boundaries, ends included; ``prefix_chars`` and ``middle_chars`` measure the parts in code
    points. By the others, ``percent`` of the texts are rearranged, and ``spm_percent`` of those get
    the form ``spm`` (suffix, prefix, middle) and not ``psm``. The rest are ``plain``: unchanged,
    with null cuts. So are null and empty texts, and those that hold a sentinel.

    Equal draws give an empty middle. Rows with one id draw alike, and a null id is spelt as
    nothing. A very long text takes about eight times its size in its task. All rows and columns are
    kept, an empty table stays empty, and nothing is shuffled.
    """
    if unit not in UNITS:
        raise ValueError(f"The unit must be one of {', '.join(UNITS)}")
    if not sentinels.are_unmistakable():
        raise ValueError(f"{sentinels} could be mistaken for each other")
    name = concat(lit(f"{seed}:"), coalesce(col("doc_id").cast("string"), lit("")))
    words = regexp_extract_all(sha2(name, 256), lit(".{8}"), 0)
    draws = transform(
        F.slice(words, 1, 4), lambda word: conv(word, 16, 10).cast("long")
    )
    rows = docs.select(struct("*").alias("row"), "text", draws.alias("draws"))

    text, draw = col("text"), col("draws")
    fields = ", ".join(f"{name} long" for name in _SPLIT_FIELDS)
    cuts = apply_text_udf(partial(locate_cuts, unit), fields, draw[0], draw[1])
    has_sentinel = exists(lit(list(sentinels)), text.contains)
    form = (
        when((text == "") | has_sentinel | (draw[2] % 100 >= percent), "plain")
        .when(draw[3] % 100 < spm_percent, "spm")
        .otherwise("psm")
    )
    rows = rows.withColumns({"cuts": cuts, "text": sanitized_text()}).withColumn(
        "form", form
    )

    before = col("cuts.prefix_chars")
    within = col("cuts.middle_chars")
    form = col("form")
    prefix = concat(lit(sentinels.prefix), left(text, before))
    middle = concat(lit(sentinels.middle), substr(text, before + 1, within))
    suffix = concat(lit(sentinels.suffix), substr(text, before + within + 1))
    return flatten_row_struct(
        rows,
        units=col("cuts.units"),
        form=form,
        prefix_chars=when(form != "plain", before),
        middle_chars=when(form != "plain", within),
        output=when(form == "psm", concat(prefix, suffix, middle))
        .when(form == "spm", concat(suffix, prefix, middle))
        .otherwise(text),
    )


def restored(
    output: Column, form: Column, sentinels: Sentinels = Sentinels()
) -> Column:
    """The text that an ``output`` was made from, given only its ``form``."""

    def parts(opening: str, second: str) -> tuple[Column, Column]:
        first = substr(substring_index(output, second, 1), lit(len(opening) + 1))
        return first, substring_index(
            substring_index(output, sentinels.middle, 1), second, -1
        )

    def around(prefix: Column, suffix: Column) -> Column:
        return concat(prefix, substring_index(output, sentinels.middle, -1), suffix)

    return (
        when(form == "psm", around(*parts(sentinels.prefix, sentinels.suffix)))
        .when(
            form == "spm", around(*reversed(parts(sentinels.suffix, sentinels.prefix)))
        )
        .otherwise(output)
    )


def locate_cuts(unit: str, texts: pa.Array, *draws: pa.Array) -> pa.Array:
    """Each text's units, and the characters before and between the two boundaries drawn."""
    data, bounds = to_byte_buffer(texts)
    matrix = WaveletMatrix(_classify_bytes(data, bounds), _LINE_OPENER.bit_length())
    units_before = matrix.rank(UNITS[unit], bounds)
    units = np.diff(units_before)
    starts = bounds[:-1]
    ends = bounds[1:]
    chosen = np.sort([draw.to_numpy() % (units + 1) for draw in draws], axis=0)
    cuts = [
        matrix.select(UNITS[unit], units_before[:-1] + nth, starts, ends)
        for nth in chosen
    ]
    chars = np.diff(
        [matrix.rank(UNITS["character"], places) for places in (starts, *cuts)], axis=0
    )
    return pa.StructArray.from_arrays([units, *chars], _SPLIT_FIELDS)


def _classify_bytes(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    # The classes are numbered so that a letter, and a letter before it, each count one down.
    classes = np.uint8(_NON_LETTER) - is_letter - (is_letter & np.roll(is_letter, 1))
    classes[data >> 6 == 2] = _LATER_BYTE
    classes[1:][data[:-1] == ord("\n")] = _LINE_OPENER
    classes[bounds[bounds < len(data)]] = _LINE_OPENER
    return classes

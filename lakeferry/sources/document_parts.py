"""Streaming splitters that break a state file into small documents of the same format.

A JSON object is split at a comma between two members, and braces are added to make each side a
complete object. The document is valid if and only if all parts are, and member order is preserved.
Parts can therefore be parsed independently and in parallel, with only a few in memory per task.
Only a single member, or a valid non-object value, is never split.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np

PART_CHARS = 1 << 20

_ESCAPE = re.compile(rb"\\.", re.DOTALL)
_IS_STRUCTURAL_BYTE = np.isin(np.arange(256), list(b"{}[],:"))
_DEPTH_CHANGE = np.array([(byte in b"{[") - (byte in b"}]") for byte in range(256)])

# A parse error this close to the end of partial input may just be a truncated literal or escape.
_MAX_TOKEN_CHARS = 16


class DocumentPart(NamedTuple):
    """One part of a document. If ``restarts`` is set, it supersedes all earlier parts' entries."""

    body: str
    restarts: bool = False


class SplitResult(NamedTuple):
    """A part and the remaining text. ``rest`` is None at end of input or for invalid input."""

    part: DocumentPart
    rest: str | None


type Cutter = Callable[[str, bool], SplitResult | None]


def split_stream(
    chunks: Iterable[str], splitter: Cutter, part_chars: int = PART_CHARS
) -> Iterator[DocumentPart]:
    """Yield one or more parts. ``splitter`` receives the buffered text and an end-of-input flag."""
    buffer, limit = "", part_chars
    for chunk in chunks:
        # Consume the whole stream even after a parse error, since a read error may still occur.
        for start in range(0, len(chunk), part_chars):
            if buffer is not None and len(buffer) >= limit:
                if result := splitter(buffer, False):
                    yield result.part
                buffer, limit = (
                    (result.rest, part_chars) if result else (buffer, 2 * len(buffer))
                )
            if buffer is not None:
                buffer += chunk[start : start + part_chars]
    if buffer is not None:
        yield splitter(buffer, True).part


def cut_lines(text: str, is_last: bool) -> SplitResult | None:
    """Split at a line break, adding a comment line to each side so whitespace is not trimmed."""
    if is_last:
        return SplitResult(DocumentPart(text), None)
    start = len(text) - len(text.lstrip())
    end = len(text.rstrip())
    pos = max(text.rfind(line_end, start, end) for line_end in "\r\n")
    return (
        SplitResult(DocumentPart(f"{text[:pos]}\n#"), f"#{text[pos:]}")
        if pos >= 0
        else None
    )


class JsonMemberSplitter:
    """Splits a JSON object between top-level members and within the member named by ``nested``.

    If that key is duplicated, only its last occurrence is kept, so each one sets ``restarts``.
    """

    def __init__(self, nested: str | None = None):
        self.nested = nested
        self._is_within = False

    def __call__(self, text: str, is_last: bool) -> SplitResult | None:
        if is_last and not self.nested:
            return SplitResult(DocumentPart(text), None)
        offsets, tokens, depths = _scan_json_structure(text)
        colons = np.flatnonzero(
            (tokens == ord(":")) & (depths == 1) & bool(self.nested)
        )
        is_nested = [
            _parse_member_name(text[offsets[i - 1] + 1 : offsets[i]]) == self.nested
            for i in colons
        ]

        # A comma separates two members if it follows a complete member and precedes a key.
        commas = 1 + np.flatnonzero(
            (tokens[:-2] != ord("{"))
            & (tokens[1:-1] == ord(","))
            & (tokens[2:] == ord(":"))
        )
        in_nested = np.array([False, *is_nested])[np.searchsorted(colons, commas)]
        commas = commas[(depths[commas] == 1) | ((depths[commas] == 2) & in_nested)]
        if is_last:
            return SplitResult(
                DocumentPart(text, sum(is_nested) > self._is_within), None
            )
        if not len(commas):
            return (
                SplitResult(DocumentPart(text), None)
                if _is_invalid_json_prefix(text)
                else None
            )

        comma = commas[-1]
        restarts = sum(is_nested[: np.searchsorted(colons, comma)]) > self._is_within
        pos, self._is_within = offsets[comma], bool(depths[comma] == 2)
        prefix = f"{{{json.dumps(self.nested)}:{{" if self._is_within else "{"
        return SplitResult(
            DocumentPart(text[:pos] + "}" * depths[comma], restarts),
            prefix + text[pos + 1 :],
        )


def _scan_json_structure(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the offset, byte and resulting depth of each unquoted bracket, comma and colon."""
    chars = np.frombuffer(_ESCAPE.sub(b"__", text.encode("ascii", "replace")), np.uint8)
    offsets = np.flatnonzero(
        _IS_STRUCTURAL_BYTE[chars] & ~np.logical_xor.accumulate(chars == ord('"'))
    )
    return offsets, chars[offsets], np.cumsum(_DEPTH_CHANGE[chars[offsets]])


def _parse_member_name(quoted_name: str) -> object:
    try:
        return json.loads(quoted_name)
    except ValueError:
        return None


def _is_invalid_json_prefix(prefix: str) -> bool:
    """Return True if ``prefix`` cannot start valid JSON, so the rest need not be buffered."""
    try:
        json.loads(prefix, parse_int=len)
    except json.JSONDecodeError as error:
        is_before_tail = error.pos < len(prefix) - _MAX_TOKEN_CHARS
        return is_before_tail and not error.msg.startswith("Unterminated string")
    except RecursionError:
        pass
    return False

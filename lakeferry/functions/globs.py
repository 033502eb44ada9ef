"""Translate include and exclude globs into regular expressions that run in the JVM.

Both support ``*``, ``?``, ``[a-z]`` and ``[!a-z]``, which also match a leading dot. An unclosed
``[`` and all other characters are literals. Matching is case-sensitive, and null or empty globs
match nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import substring_index

# Parquet files are published by default. The upload state file is never published.
DEFAULT_INCLUDE = ("*.parquet",)
ALWAYS_EXCLUDED = (".upload_state.json",)

type Globs = Iterable[str | None] | str | None

_TOKEN = re.compile(r"\[(?P<negated>!?+)(?P<members>.[^]]*)]|.", re.DOTALL)
_MEMBER = re.compile(r"(.)(?:-(.))?", re.DOTALL)
_PREFIX_GLOB = re.compile(r"([^*?\[]*)\*+")
_NEVER_MATCH = "(?!)"


def is_selected(path: Column, include: Globs = None, exclude: Globs = None) -> Column:
    """Return whether a path matches at least one include glob and no exclude glob."""
    return is_included(path, include) & ~is_excluded(path, exclude)


def is_included(path: Column, globs: Globs = None) -> Column:
    """Return whether any glob matches the trailing segments of a path.

    Wildcards match within a single segment. A ``**`` segment matches any number of directories.
    """
    patterns = [
        "".join(
            r"(?:.*/)?" if segment == "**" else _glob_to_regex(segment, "[^/]") + "/"
            for segment in glob.split("/")
        )
        for glob in _normalize_globs(DEFAULT_INCLUDE if globs is None else globs)
        if glob.rpartition("/")[2] != "**"
    ]
    alternation = (
        "|".join(pattern.removesuffix("/") for pattern in patterns) or _NEVER_MATCH
    )
    return path.rlike(rf"(?s)(?:\A|/)(?:{alternation})\z")


def is_excluded(path: Column, globs: Globs = None) -> Column:
    """Return whether any glob matches the full filename or path. Wildcards also match ``/``."""
    alternation = "|".join(
        _glob_to_regex(glob, ".")
        for glob in [*ALWAYS_EXCLUDED, *_normalize_globs(globs)]
    )
    pattern = rf"(?s)\A(?:{alternation})\z"
    return path.rlike(pattern) | substring_index(path, "/", -1).rlike(pattern)


def get_excluded_prefixes(globs: Globs) -> list[str]:
    """Return the path prefixes that are fully excluded by globs such as ``tmp/*``."""
    return [
        match[1]
        for glob in _normalize_globs(globs)
        if (match := _PREFIX_GLOB.fullmatch(glob))
    ]


def _normalize_globs(globs: Globs) -> list[str]:
    return sorted(set(filter(None, [globs] if isinstance(globs, str) else globs or ())))


def _glob_to_regex(glob: str, any_char: str) -> str:
    """Convert a glob to a Java regular expression in which wildcards match ``any_char``."""
    parts = [""]
    for token in _TOKEN.finditer(glob):
        if token["members"]:
            parts[-1] += (
                _bracket_to_lookahead(token["members"], bool(token["negated"]))
                + any_char
            )
        elif token[0] == "*":
            parts.append("")
        else:
            parts[-1] += any_char if token[0] == "?" else _escape_char(token[0])
    if len(parts) == 1:
        return parts[0]
    # Atomic groups commit to each inner part's first match to avoid exponential backtracking.
    atomic_groups = "".join(f"(?>{any_char}*?{part})" for part in parts[1:-1])
    return f"{parts[0]}{atomic_groups}{any_char}*{parts[-1]}"


def _bracket_to_lookahead(members: str, negated: bool) -> str:
    """Convert a bracket expression to a one-character lookahead. Reversed ranges are empty."""
    bounds = [(low, high or low) for low, high in _MEMBER.findall(members)]
    ranges = "".join(
        f"{_escape_char(low)}-{_escape_char(high)}"
        for low, high in bounds
        if low <= high
    )
    return f"(?{'!' if negated else '='}{f'[{ranges}]' if ranges else _NEVER_MATCH})"


def _escape_char(char: str) -> str:
    return char if char.isascii() and char.isalnum() else rf"\x{{{ord(char):x}}}"

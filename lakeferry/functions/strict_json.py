"""Strict JSON parsing with Spark built-in functions.

``from_json`` alone is too permissive for logs and state files: it ignores trailing content after
the first value and parses ``7`` and ``"7"`` as the same string. Two preprocessing steps fix this:

* Every string in the input is prefixed with a tag character. A parsed value is a string if and
  only if it starts with the tag. Other values are returned as JSON with their strings still tagged.
* The input is wrapped in an array that ends with an untagged sentinel, which the input cannot
  forge. The sentinel is the second element only if exactly one value precedes it.

Parser limits are raised as far as Spark allows. Input is still treated as invalid if a member name
exceeds 50,000 characters or a returned value is nested more than 1,000 levels deep.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    split,
    substr,
    transform,
    when,
)

_STRING_TAG = "s"
_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_UNLIMITED_PARSER_OPTIONS = dict.fromkeys(
    ("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)
)
_PARSER_OPTIONS = _UNLIMITED_PARSER_OPTIONS | {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def parse_value(text: Column) -> Column:
    """Parse ``text`` into a tagged value. Return null unless it is exactly one JSON value."""
    items = _parse_wrapped(text, "string", '"end"', lambda sentinel: sentinel == "end")
    return get(transform(items, lambda item: coalesce(item, lit("null"))), 0)


def extract_string_members(text: Column, names: Sequence[str]) -> Column:
    """Return the named members as an array, or null unless ``text`` is exactly one JSON object.

    Missing and non-string members are null. For duplicate keys, the last value is used.
    Input with exactly these members, in order and without escapes, is simply split on quotes.
    This fast path covers nearly every log line and is three times as fast.
    """
    members_pattern = ", ?".join(rf'"{name}": ?"[^"\\\x00-\x1f]*+"' for name in names)
    fast_path_values = F.filter(split(text, '"'), lambda _, index: index % 4 == 3)

    def extract_strings(item: Column) -> Column:
        return when(
            item.isNotNull(),
            array(*(as_string(item[_STRING_TAG + name]) for name in names)),
        )

    item_type = f"struct<{_build_fields_ddl(names, _STRING_TAG)}, end: int>"
    items = _parse_wrapped(
        text, item_type, '{"end":1}', lambda sentinel: sentinel["end"] == 1
    )
    parsed = get(transform(items, extract_strings), 0)
    return when(text.rlike(rf"\A\{{{members_pattern}}}\z"), fast_path_values).otherwise(
        parsed
    )


def is_object(value: Column) -> Column:
    """Return whether a tagged value is a JSON object."""
    return value.startswith("{")


def as_string(value: Column) -> Column:
    """Strip the tag from a value or member name. Return null if it is not a string."""
    return when(value.startswith(_STRING_TAG), substr(value, lit(len(_STRING_TAG) + 1)))


def select_members(value: Column, names: Sequence[str]) -> Column:
    """Return the named members of a tagged value as a struct, or null if it is not an object."""
    tagged_schema = f"struct<{_build_fields_ddl(names, _STRING_TAG)}>"
    members = from_json(
        when(is_object(value), value), tagged_schema, _UNLIMITED_PARSER_OPTIONS
    )
    return members.cast(f"struct<{_build_fields_ddl(names)}>")


def get_object_members(value: Column) -> Column:
    """Parse a tagged object into a map for ``posexplode``, keeping tags, order and duplicates."""
    return from_json(
        when(is_object(value), value), "map<string, string>", _UNLIMITED_PARSER_OPTIONS
    )


def _build_fields_ddl(names: Sequence[str], tag: str = "") -> str:
    return ", ".join(f"`{tag}{name}`: string" for name in names)


def _parse_wrapped(
    text: Column, item_type: str, sentinel: str, is_sentinel: Callable[[Column], Column]
) -> Column:
    """Return ``[value, sentinel]``, or null unless ``text`` is exactly one valid JSON value."""
    tagged = regexp_replace(text, _STRING_PATTERN, f'"{_STRING_TAG}$1')
    wrapped = concat(lit('{"items":['), tagged, lit(f",{sentinel}]}}"))
    parsed = from_json(
        wrapped, f"items array<{item_type}>, broken string", _PARSER_OPTIONS
    )

    def is_valid(result: Column) -> Column:
        return result["broken"].isNull() & is_sentinel(get(result["items"], 1))

    # Filter a single-element array to validate and use the result without parsing twice.
    return get(F.filter(array(parsed), is_valid), 0)["items"]

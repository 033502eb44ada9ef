"""Fuzz tests comparing strict JSON parsing with the standard library on mutated synthetic documents."""

import json
import random

import pytest
from pyspark.sql.functions import col, lit

from lakeferry.functions import strict_json
from lakeferry.operators.state_documents import extract_document_entries
from tests.helpers import as_dict, table

FIELD_NAMES = ("a", "b")
SEED_DOCUMENTS = [
    '{"a": "x", "b": "y"}',
    r'{"b":[1,-2.5e3,{"a":null}],"a":"q\"\\","a":"s","c":true}',
    '{"a": {"b": "x"}, "end": 1, "items": []}',
    '["end", {"a": "x"}]',
    '"end"',
    "10",
]
MUTATION_TOKENS = [
    *"{}[]\",:\\ \t\n'0-.es/",
    "NaN",
    "null",
    ',"end"]}',
    ',{"end":1}]}',
    "é",
    chr(0xFEFF),
]
INVALID = object()


def mutate(rng: random.Random, text: str) -> str:
    for _ in range(rng.randrange(4)):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos]
            + rng.choice(["", *MUTATION_TOKENS])
            + text[pos + rng.choice([0, 0, 1, 3]) :]
        )
    return text


def load(text: str):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return INVALID


@pytest.fixture(scope="module")
def texts(spark):
    rng = random.Random(7)
    mutated_texts = {mutate(rng, rng.choice(SEED_DOCUMENTS)) for _ in range(20_000)}
    return table(spark, "text string", [(text,) for text in mutated_texts]).repartition(
        4
    )


def test_parse_value_accepts_same_inputs_as_strict_stdlib_parser(texts):
    for text, value in texts.select(
        "text", strict_json.parse_value(col("text"))
    ).collect():
        expected = load(text)
        assert (value is None) == (expected is INVALID), text
        assert value is None or value.startswith("{") == isinstance(
            expected, dict
        ), text


def test_only_string_members_of_objects_are_extracted(texts):
    members_col = strict_json.extract_string_members(col("text"), FIELD_NAMES)
    for text, actual in texts.select("text", members_col).collect():
        if isinstance(document := load(text), dict):
            values = map(document.get, FIELD_NAMES)
            assert actual == [
                value if isinstance(value, str) else None for value in values
            ], text
        else:
            assert actual is None, text


def test_very_long_number_does_not_invalidate_document(spark):
    body = f'{{"odd": {{"checksum": {"9" * 1200}}}, "p": {{"s3_key": "k"}}}}'
    document_df = table(
        spark, "state_documents", [(1, "/a", ".push_manifest.json", body)]
    )
    assert as_dict(
        extract_document_entries(document_df), "entry_key", "object_key"
    ) == {"odd": None, "p": "k"}


def test_deeply_nested_unrequested_member_is_ignored(spark):
    line = f'{{"deep": {"[" * 1200}{"]" * 1200}, "a": "x"}}'
    assert spark.range(1).select(
        strict_json.extract_string_members(lit(line), FIELD_NAMES)
    ).first() == (["x", None],)

"""Tests for glob matching and path ordering, using the standard library as the reference."""

from fnmatch import fnmatchcase
from pathlib import PurePosixPath

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode, lit

from lakeferry.functions.globs import is_excluded, is_included, is_selected
from lakeferry.functions.paths import path_order
from lakeferry.operators import selection
from tests.helpers import column, table

NAMES = st.text("abB.-[]!^&\\\n😀", min_size=1, max_size=3).filter(
    lambda name: name.strip(".")
)
PATHS = st.lists(
    st.lists(NAMES, min_size=1, max_size=3).map("/".join), min_size=30, unique=True
)
TOKENS = [
    *"ab.-[]!^&\\/**??😀",
    "[a-b]",
    "[!a]",
    "[b-a]",
    "[]]",
    "[&&a]",
    "[.-a]",
    "/**/",
]
GLOB_PATTERNS = st.lists(st.sampled_from(TOKENS), max_size=5).map("".join)
GLOB_BATCHES = st.lists(GLOB_PATTERNS, min_size=15, max_size=15)

few_large_examples = settings(
    max_examples=8, deadline=None, suppress_health_check=list(HealthCheck)
)


def evaluate(spark, paths, *expressions):
    df = spark.range(0, 1, 1, 1).select(explode(lit(paths)).alias("path"))
    return [tuple(row) for row in df.select(*expressions).collect()]


def matches_path_suffix(segments, patterns):
    """Check by brute force whether any suffix of the path segments matches the patterns."""

    def matches(segments, patterns):
        if not segments or not patterns:
            return not segments and not patterns
        if patterns[0] == "**":
            return matches_path_suffix(segments, patterns[1:])
        return fnmatchcase(segments[0], patterns[0]) and matches(
            segments[1:], patterns[1:]
        )

    return any(matches(segments[start:], patterns) for start in range(len(segments)))


@few_large_examples
@given(paths=PATHS, globs=GLOB_BATCHES)
def test_include_globs_match_segment_by_segment(spark, paths, globs):
    assert evaluate(
        spark, paths, *(is_included(col("path"), glob) for glob in globs)
    ) == [
        tuple(matches_path_suffix(path.split("/"), glob.split("/")) for glob in globs)
        for path in paths
    ]


@few_large_examples
@given(paths=PATHS, globs=GLOB_BATCHES)
def test_exclude_globs_match_filename_or_full_path(spark, paths, globs):
    assert evaluate(
        spark, paths, *(is_excluded(col("path"), glob) for glob in globs)
    ) == [
        tuple(
            fnmatchcase(path, glob) or fnmatchcase(path.split("/")[-1], glob)
            for glob in globs
        )
        for path in paths
    ]


@few_large_examples
@given(paths=PATHS)
def test_paths_sort_by_segment(spark, paths):
    sort_keys = [
        key.encode() for (key,) in evaluate(spark, paths, path_order(col("path")))
    ]
    assert [path for _, path in sorted(zip(sort_keys, paths))] == sorted(
        paths, key=PurePosixPath
    )


@pytest.mark.parametrize(
    ("path", "include", "exclude", "selected"),
    [
        ("a/.parquet", None, None, True),
        ("a/x.PARQUET", None, None, False),
        ("a/x.parquet", [], None, False),
        ("a/.upload_state.json", "*", [], False),
        ("a/b/x", "a*x", None, False),
        ("a/b/x", "*", "a*x", False),
        ("a" * 200, "*a" * 30 + "b", None, False),
    ],
)
def test_defaults_and_precedence(spark, path, include, exclude, selected):
    assert evaluate(spark, [path], is_selected(col("path"), include, exclude)) == [
        (selected,)
    ]


@pytest.mark.parametrize("count", [0, 5])
def test_select_files_handles_any_number_of_configs(spark, monkeypatch, count):
    monkeypatch.setattr(selection, "CONFIGS_PER_SCAN", 2)
    configs_df = table(
        spark,
        "publish_configs",
        [{"config_id": config_id} for config_id in range(count)],
    )
    files_df = table(spark, "landing_files", [("x.parquet", b""), ("x.csv", b"")])
    assert column(selection.select_files(files_df, configs_df), "config_id") == list(
        range(count)
    )

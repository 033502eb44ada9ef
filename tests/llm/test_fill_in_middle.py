import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from lakeferry.llm.fill_in_middle import (
    UNITS,
    Sentinels,
    fill_in_middle,
    locate_cuts,
    restored,
)
from lakeferry.llm.wavelet_matrix import WaveletMatrix
from tests.helpers import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

ADDED_COLUMNS = ["units", "form", "prefix_chars", "middle_chars", "output"]
TEXTS = st.text("aZ@[`{ \n\ré🙂") | st.text()
DRAWS = st.integers(0, 2**32 - 1)


@settings(max_examples=200, deadline=None)
@given(
    symbols=st.lists(st.integers(0, 7), max_size=200), wanted=st.sets(st.integers(0, 7))
)
def test_rank_and_select_match_linear_scan(symbols, wanted):
    symbols = np.array(symbols * 8, np.uint8)
    matrix = WaveletMatrix(symbols, 3)
    matches = np.flatnonzero(np.isin(symbols, list(wanted)))

    positions = np.arange(len(symbols) + 1)
    ranks = np.arange(len(matches) + 1)
    assert np.array_equal(
        matrix.rank(list(wanted), positions), np.searchsorted(matches, positions)
    )
    selected = matrix.select(list(wanted), ranks, 0 * ranks, 0 * ranks + len(symbols))
    assert selected.tolist() == [*matches, len(symbols)]


@settings(max_examples=300, deadline=None)
@given(
    rows=st.lists(st.tuples(TEXTS, DRAWS, DRAWS), min_size=1),
    unit=st.sampled_from(list(UNITS)),
)
def test_split_points_match_reference(rows, unit):
    actual = locate_cuts(unit, *map(pa.array, zip(*rows))).to_pylist()
    for (text, *draws), split in zip(rows, actual, strict=True):
        unit_count, prefix, middle, _ = brute_force.split_prefix_middle_suffix(
            text, draws, unit
        )
        assert split == {
            "units": unit_count,
            "prefix_chars": len(prefix),
            "middle_chars": len(middle),
        }


@pytest.mark.parametrize("unit", UNITS)
def test_edge_case_rows_match_reference_and_round_trip(spark, unit):
    sentinel_cases = ["<<P<S<M", "P>S>M>>", "<p><s><m>", "a<P>b", "<S>", "x<M>"]
    pairs = [
        *enumerate([*EDGE_CASE_TEXTS, *sentinel_cases] * 8, -50),
        (7, generate_text(0, 300_000)),
    ]
    pairs += [(None, "no id here"), (1_000, "said twice"), (1_000, "said twice")]
    docs = with_conflicting_columns(documents(spark, pairs)).withColumn("form", lit(0))

    result = fill_in_middle(docs, unit)

    restored_text = restored(col("output"), col("form"))
    expected = [
        (i, text, *brute_force.fill_in_middle_example(i, text, unit), text or "")
        for i, text in pairs
    ]
    assert_same_rows(
        result.select("doc_id", "text", *ADDED_COLUMNS, restored_text).collect(),
        expected,
    )
    assert set(result.columns) == {*docs.columns, *ADDED_COLUMNS}
    assert {row[3] for row in expected} == {"plain", "psm", "spm"}


def test_supports_custom_sentinels_rates_and_seed(spark, capsys):
    sentinels = Sentinels("<|before|>", "<|after|>", "<|gap|>")
    docs = documents(spark, ["a <P> b <|gap| c"] * 50)

    result = fill_in_middle(
        docs, percent=100, spm_percent=100, seed=5, sentinels=sentinels
    )

    rows = result.withColumn(
        "back", restored(col("output"), col("form"), sentinels)
    ).collect()
    assert all(
        row.output.startswith("<|after|>") and row.back == row.text for row in rows
    )
    assert fill_in_middle(docs.limit(0)).isEmpty()
    result.explain()
    assert "Exchange" not in capsys.readouterr().out


@pytest.mark.parametrize(
    "marks", [("", "b", "c"), ("ab", "bc", "d"), ("##", "b", "c"), "aab"]
)
def test_rejects_ambiguous_sentinels(spark, marks):
    with pytest.raises(ValueError, match="mistaken"):
        fill_in_middle(documents(spark, []), sentinels=Sentinels(*marks))

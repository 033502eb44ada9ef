import pytest

from lakeferry.llm import frames
from lakeferry.runtime import materialize
from tests.helpers import shuffled_rows


@pytest.mark.usefixtures("large_tables")
@pytest.mark.parametrize("keep", [True, False])
def test_filter_by_keys_avoids_shuffling_unmatched_rows(spark, monkeypatch, keep):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 10)
    docs = spark.range(50_000).selectExpr(
        "nullif(id, 0) AS doc_id", "'text ' || id AS text"
    )
    key_predicate = "coalesce(doc_id, 0) % 100 = 0"
    keys_df = docs.where(key_predicate).select(frames.row_key().alias("key"))

    with shuffled_rows(spark) as shuffle_counts:
        filtered_df = materialize(frames.filter_by_keys(docs, keys_df, keep))

    assert 1_000 <= sum(shuffle_counts) < 1_600
    counts = filtered_df.selectExpr("count(*)", f"count_if({key_predicate})").first()
    assert counts == ((500, 500) if keep else (49_500, 0))

import struct
from collections import Counter
from itertools import islice

import pytest

import corpus_pipeline
from lakeferry.llm.recipe import read_table
from lakeferry.runtime import materialize
from tests.llm import brute_force
from tests.llm.corpus import (
    make_edge_case_tables,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Return the input and stage outputs for edge-case and duplicate rows with extra columns."""
    tables = make_edge_case_tables()
    tables["documents"] += [
        *tables["documents"][30:40],
        (None, generate_text(999, 99), None, None, None),
    ]
    corpus = write_corpus(tmp_path_factory.mktemp("corpus"), tables)
    dfs = [with_conflicting_columns(read_table(spark, corpus, "documents"))]
    for _, stage in corpus_pipeline.STAGES:
        dfs.append(materialize(stage(spark, dfs[-1], corpus)))
    assert all(df.dtypes == dfs[0].dtypes for df in dfs[:-1])
    names = ["input", *dict(corpus_pipeline.STAGES)]
    return {name: df.collect() for name, df in zip(names, dfs)}


def test_quality_classifier_drops_junk_and_keeps_prose(outputs):
    is_junk = {
        row: "$$$" in row.text or "!!" in row.text for row in outputs["input"][16:]
    }
    output_counts = Counter(outputs["quality_classifier"])
    assert all(
        output_counts[row] == (0 if is_junk[row] else outputs["input"].count(row))
        for row in is_junk
    )


def test_quality_rules_drop_short_and_repetitive_texts(outputs):
    def passes_rules(row):
        metrics = brute_force.quality_rule_metrics(row.text)
        return (
            metrics["n_words"] >= 20
            and 100 * metrics["n_repeat_words"] <= 30 * metrics["n_words"]
        )

    expected = filter(passes_rules, outputs["quality_classifier"])
    assert Counter(outputs["quality_rules"]) == Counter(expected)


def test_near_dedup_keeps_first_row_per_component(outputs):
    rows = sorted(
        outputs["quality_rules"], key=lambda row: (row.doc_id is None, row.doc_id)
    )
    fingerprints = {i: brute_force.fingerprint(row.text) for i, row in enumerate(rows)}
    roots = set(brute_force.near_duplicate_components(fingerprints, 2).values())
    assert len(roots) < len(rows)
    assert Counter(outputs["simhash_near_dedup"]) == Counter(rows[i] for i in roots)


def test_source_mix_upsamples_word_count_by_50_percent(outputs):
    before = outputs["simhash_near_dedup"]
    after = outputs["source_mix"]
    word_counts = [
        sum(len(brute_force.words(row.text)) for row in rows)
        for rows in (before, after)
    ]
    assert set(after) <= set(before) and max(Counter(after).values()) == 2
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], rel=0.15)


def test_every_token_of_every_copy_is_packed(outputs):
    expected, packed = Counter(), Counter()
    for row in outputs["source_mix"]:
        expected[row.doc_id] += len(brute_force.token_ids(row.text))
    for piece in outputs["packing"]:
        packed[piece.doc_id] += piece.length
    assert packed == expected
    assert len({(p.doc_id, p.copy, p.start) for p in outputs["packing"]}) == len(
        outputs["packing"]
    )


def test_training_shards_contain_padded_token_sequences(spark, tmp_path, monkeypatch):
    texts = [generate_text(seed, 900) for seed in range(20)]
    corpus = write_corpus(
        tmp_path, {"documents": [{"doc_id": 1, "text": text} for text in texts]}
    )
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[1::3])

    corpus_pipeline.write_training_shards(spark, corpus, str(tmp_path / "shards"))

    segments = []
    for row in spark.read.parquet(str(tmp_path / "shards")).collect():
        ids = iter(struct.unpack("<4096I", row.token_ids))
        segments += [list(islice(ids, length)) for length in row.segment_lengths]
        assert not any(ids)
    assert sorted(segments) == sorted(map(brute_force.token_ids, texts))


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, {})).isEmpty()

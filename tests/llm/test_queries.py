"""Test each corpus query against SQL or brute force on typical, edge-case and empty tables."""

import math
import zlib
from collections import Counter, defaultdict

import duckdb
import pytest

from lakeferry.llm import queries, recipe
from tests.helpers import assert_same_rows, sha256
from tests.llm import brute_force
from tests.llm.brute_force import token_ids
from tests.llm.corpus import make_edge_case_tables, read_rows, write_corpus


@pytest.fixture(scope="module", params=["sf0.01", "odd", "empty"])
def corpus(request, spark, data_dir, tmp_path_factory):
    if request.param.startswith("sf"):
        return str(data_dir / request.param)
    tables = make_edge_case_tables() if request.param == "odd" else {}
    return write_corpus(tmp_path_factory.mktemp(request.param), tables)


@pytest.fixture
def texts(corpus):
    return {row["doc_id"]: row["text"] or "" for row in read_rows(corpus, "documents")}


@pytest.mark.parametrize(
    "query",
    ["rule_verdicts", "rule_ablations", "hamming_neighbors", "phrase_collocations"],
)
def test_query_matches_reference_sql(spark, corpus, query):
    db = duckdb.connect()
    for name in recipe.SCHEMAS:
        db.execute(f"CREATE VIEW {name} AS FROM '{corpus}/{name}.parquet'")
    db.execute(
        f"CREATE VIEW rule_verdicts AS {recipe.get_reference_sql('rule_verdicts')}"
    )
    actual = getattr(queries, query)(spark, corpus)
    expected = db.execute(recipe.get_reference_sql(query))
    assert actual.columns == [field[0] for field in expected.description]
    assert_same_rows(actual.collect(), expected.fetchall())


def test_token_counts_match_reference_tokenizer(spark, corpus, texts):
    counts = {doc_id: brute_force.token_count(text) for doc_id, text in texts.items()}
    expected = [
        (i, len(texts[i].encode()), count, count > 4096) for i, count in counts.items()
    ]
    assert_same_rows(queries.token_counts(spark, corpus).collect(), expected)


def test_quality_scores_match_labels(spark, corpus, texts):
    rows = queries.quality_scores(spark, corpus).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    assert all(0 <= row.score <= 1 and row.kept == (row.score >= 0.5) for row in rows)
    predictions = {row.doc_id: row.kept for row in rows}
    labels = [row for row in read_rows(corpus, "labels") if row["quality"] is not None]
    assert sum(
        predictions[row["doc_id"]] == row["quality"] for row in labels
    ) >= 0.98 * len(labels)


def test_source_mix_meets_its_targets(spark, corpus, texts):
    sizes = {doc_id: len(brute_force.words(text)) for doc_id, text in texts.items()}
    ids_by_source = defaultdict(list)
    for row in read_rows(corpus, "documents"):
        ids_by_source[row["source"]].append(row["doc_id"])
    totals = {source: sum(map(sizes.get, ids)) for source, ids in ids_by_source.items()}
    targets = brute_force.mix_targets(totals)

    rows = queries.source_mix(spark, corpus).collect()
    expected = [
        (i, sizes[i], totals[s], float(targets[s]))
        for s in ids_by_source
        for i in ids_by_source[s]
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    sampled_words = {row.doc_id: row.taken for row in rows}
    for source, ids in ids_by_source.items():
        rate = targets[source] / totals[source]
        assert all(
            sampled_words[i] == sizes[i] * brute_force.copies(i, rate) for i in ids
        )
        stddev = math.sqrt(rate % 1 * (1 - rate % 1) * sum(sizes[i] ** 2 for i in ids))
        assert abs(sum(map(sampled_words.get, ids)) - targets[source]) <= 3 * stddev


def test_packed_pieces_cover_every_token_once_with_bounded_padding(
    spark, corpus, texts
):
    pieces = queries.packed_pieces(spark, corpus).collect()
    tokens_by_doc = {i: brute_force.token_ids(text) for i, text in texts.items()}
    packed_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        tokens = tokens_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(tokens),
        )
        assert piece.ids_crc32 == brute_force.ids_crc32(
            tokens[piece.start :][: piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }

    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert all(length <= 4096 for length in sequence_lengths.values())
    assert len(sequence_lengths) <= 1.01 * sequence_lengths.total() / 4096 + 1


def test_simhash_components_match_brute_force(spark, corpus, texts):
    fingerprints = {
        doc_id: brute_force.fingerprint(text) for doc_id, text in texts.items()
    }
    roots = brute_force.near_duplicate_components(fingerprints, 2)
    expected = [
        (doc_id, f"{value:016x}", roots[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert_same_rows(queries.simhash_components(spark, corpus).collect(), expected)


def test_warc_round_trip_preserves_all_pages(spark, corpus):
    pages = {row["page_id"]: row["html"] for row in read_rows(corpus, "pages")}
    expected = [(*row, 1, 1) for row in brute_force.archived_pages(pages)]
    assert_same_rows(queries.warc_round_trip(spark, corpus).collect(), expected)


def test_shards_are_balanced_with_contiguous_slots(spark, corpus, texts):
    rows = queries.ring_shards(spark, corpus).collect()
    bodies = {doc_id: text.encode() for doc_id, text in texts.items()}
    expected = [
        (i, len(body) + 1, zlib.crc32(body), "rows", None) for i, body in bodies.items()
    ]
    assert_same_rows([(*row[:4], row.grown_shard) for row in rows], expected)
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard) for shard in range(16)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert sum(map(len, slots_by_shard)) == len(texts)
    assert max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1


def test_toxicity_scores_meet_held_out_auc_threshold(spark, corpus, texts):
    rows = queries.toxicity_scores(spark, corpus).collect()
    expected = [(doc_id, zlib.crc32(str(doc_id).encode()) % 5 == 0) for doc_id in texts]
    assert_same_rows([row[:2] for row in rows], expected)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )

    labels = {row["doc_id"]: row["toxic"] for row in read_rows(corpus, "labels")}
    neg_scores, pos_scores = (
        [row.score for row in rows if row.held_out and labels.get(row.doc_id) == label]
        for label in (0, 1)
    )
    concordant_pairs = sum(
        (pos > neg) + (pos == neg) / 2 for pos in pos_scores for neg in neg_scores
    )
    assert concordant_pairs >= 0.8 * len(pos_scores) * len(neg_scores)


def test_infilling_examples_match_brute_force(spark, corpus, texts):
    examples = {
        doc_id: brute_force.fill_in_middle_example(doc_id, text)
        for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, *metadata, sha256(output.encode()), sha256(texts[doc_id].encode()))
        for doc_id, (*metadata, output) in examples.items()
    ]
    assert_same_rows(queries.infilling_examples(spark, corpus).collect(), expected)


def test_language_predictions_meet_held_out_accuracy_threshold(spark, corpus, texts):
    rows = queries.language_predictions(spark, corpus).collect()
    expected = [(doc_id, zlib.crc32(str(doc_id).encode()) % 4 == 2) for doc_id in texts]
    assert_same_rows([row[:2] for row in rows], expected)
    for row in rows:
        assert 0 <= row.score <= 1
        assert (row.lang_pred != "und") == any(map(str.isalpha, texts[row.doc_id]))

    labels = {row["doc_id"]: row["lang"] for row in read_rows(corpus, "documents")}
    held_out = [
        row
        for row in rows
        if row.held_out and labels[row.doc_id] and row.lang_pred != "und"
    ]
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.99 * len(
        held_out
    )


def test_packed_conversations_match_reference_dot_product_packing(spark, corpus):
    examples = defaultdict(set)
    for row in read_rows(corpus, "conversations"):
        turn = (row["turn"] or 0, row["role"] or "", row["text"] or "")
        examples[row["conv_id"], row["turn"] is None].add(turn)
    masked_tokens = {
        (conv_id, len(pairs)): pairs
        for (conv_id, _), turns in examples.items()
        if (
            pairs := [
                (i, r == "assistant") for _, r, t in sorted(turns) for i in token_ids(t)
            ]
        )
    }

    pieces = queries.packed_conversations(spark, corpus).collect()

    for piece in pieces:
        ids, mask = zip(
            *masked_tokens[piece.conv_id, piece.example_tokens][piece.start :][
                : piece.length
            ]
        )
        expected = brute_force.ids_crc32(ids), zlib.crc32(bytes(mask)), sum(mask)
        assert (piece.ids_crc32, piece.mask_crc32, piece.loss_tokens) == expected
    assert sum(piece.length for piece in pieces) == sum(
        map(len, masked_tokens.values())
    )
    demands = [(piece.length, 1, piece.loss_tokens) for piece in pieces]
    expected_placements = brute_force.dot_product_packing(
        demands, recipe.CONVERSATION_LIMITS
    )
    assert [
        (piece.sequence_id, piece.offset) for piece in pieces
    ] == expected_placements

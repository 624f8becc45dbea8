"""Tests comparing sampled segmentations with exhaustive enumeration and the SentencePiece decoder."""

import math
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from airtally.llm import queries
from airtally.llm.inputs import read_table, resolve_tokenizer_path
from airtally.llm.lattice import Vocabulary
from airtally.llm.pieces import decode_pieces, sample_segmentations
from tests.builders import table
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_prose,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model():
    return resolve_tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_file=str(model))


def all_segmentations(model, text, alpha):
    vocabulary = Vocabulary(model, alpha)
    id_by_piece = {piece: piece_id for piece_id, piece in vocabulary.spellings.items()}

    def enumerate_paths(suffix):
        split_points = (
            n for n in range(1, len(suffix) + 1) if suffix[:n] in id_by_piece
        )
        return (
            [
                (id_by_piece[suffix[:n]], *tail)
                for n in split_points
                for tail in enumerate_paths(suffix[n:])
            ]
            if suffix
            else [()]
        )

    weights = {
        path: math.exp(vocabulary.weights[list(path)].sum())
        for path in enumerate_paths(vocabulary.normalize(text))
    }
    return {path: weight / sum(weights.values()) for path, weight in weights.items()}


def test_large_sample_returns_every_segmentation_once(spark, model):
    probs = all_segmentations(model, "thé cats", 0.3)
    rows = sample_segmentations(
        documents(spark, ["thé cats"]), model, samples=500, alpha=0.3
    ).collect()
    assert len(rows) == len(probs) > 50
    assert {tuple(row.ids): math.exp(row.log_prob) for row in rows} == pytest.approx(
        probs
    )
    assert {row.log_inclusion for row in rows} == {0}
    assert (np.diff([row.perturbed_log_prob for row in rows]) < 0).all()


def test_samples_without_replacement_with_unbiased_importance_weights(spark, model):
    probs = all_segmentations(model, "the at", 0.15)
    n_trials = 8000
    rows = sample_segmentations(
        documents(spark, ["the at"] * n_trials), model, samples=4, alpha=0.15
    ).collect()
    counts = Counter((row.rank, tuple(row.ids)) for row in rows)
    estimates = Counter()
    for row in rows:
        estimates[tuple(row.ids)] += math.exp(row.log_prob - row.log_inclusion)
    for path, prob in probs.items():
        second_draw_prob = sum(
            first_prob * prob / (1 - first_prob)
            for first_path, first_prob in probs.items()
            if first_path != path
        )
        for observed, expected in (
            (counts[1, path], prob),
            (counts[2, path], second_draw_prob),
            (estimates[path], prob),
        ):
            assert observed / n_trials == pytest.approx(
                expected, abs=4.5 * math.sqrt(expected / n_trials)
            )


def test_edge_case_and_long_texts_round_trip(spark, model, library):
    texts = [*EDGE_CASE_TEXTS, "  two   spaces <s> ", generate_prose(1, 200_000)]
    samples = sample_segmentations(
        with_conflicting_columns(documents(spark, texts), "key", "seed", "rank", "ids"),
        model,
    )
    rows = decode_pieces(samples, model).collect()
    assert all(
        row.round_trip
        and row.text == library.decode(row.ids) == (texts[row.doc_id] or "")
        for row in rows
    )
    assert len({(row.doc_id, tuple(row.ids)) for row in rows}) == len(rows)
    assert {row.doc_id for row in rows} == set(range(len(texts)))
    assert [row.ids for row in rows if row.doc_id < 2] == [[], []]
    assert all(-math.inf < row.log_inclusion <= 0 for row in rows)
    assert "Exchange" not in get_physical_plan(samples)


def test_samples_depend_on_key_and_seed_but_not_on_other_rows(spark, model):
    rows = [(key, generate_prose(1, 80)) for key in (None, 1, 2)]
    baseline_df = sample_segmentations(table(spark, DOCS_SCHEMA, rows), model)
    extended_docs = table(
        spark,
        DOCS_SCHEMA,
        rows + rows + [(n, generate_prose(n, 50)) for n in range(3, 40)],
    ).coalesce(1)
    assert collect_rows(
        sample_segmentations(extended_docs, model).filter("coalesce(doc_id, 0) < 3")
    ) == collect_rows(baseline_df.union(baseline_df))
    assert baseline_df.select("ids").distinct().count() == 6
    assert collect_rows(
        sample_segmentations(table(spark, DOCS_SCHEMA, rows), model, seed=1)
    ) != collect_rows(baseline_df)
    assert sample_segmentations(documents(spark, []), model).isEmpty()


def test_flags_text_that_does_not_round_trip(spark, model):
    assert not sample_segmentations(documents(spark, ["a▁b"]), model).first().round_trip


def test_decoding_matches_sentencepiece(spark, model, library):
    id_sequences = [
        [1, *library.encode(" Hi, 字😀"), 2],
        [],
        [0, 272],
        [35, 272],
        [259, 272],
        [200],
    ]
    encoded_df = table(
        spark,
        "n bigint, ids array<int>",
        list(enumerate([*id_sequences, None, [None, 10**6]])),
    )
    expected = [*map(library.decode, id_sequences), "", library.decode([0, 0])]
    assert_rows(
        decode_pieces(encoded_df, model).select("n", "text"), enumerate(expected)
    )


def test_query_encodes_every_document_in_sample_data(spark, sample, library):
    texts = dict(
        collect_rows(read_table(spark, sample.folder, "documents"), "doc_id", "text")
    )
    rows = collect_rows(
        queries.sampled_segmentations(spark, sample.folder),
        "doc_id",
        "ids",
        "round_trip",
    )
    assert {doc_id for doc_id, _, _ in rows} == set(texts)
    assert all(
        round_trip and library.decode(ids) == texts[doc_id]
        for doc_id, ids, round_trip in rows
    )

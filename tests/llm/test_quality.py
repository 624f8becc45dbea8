"""Tests for the rule ensemble: convergence, Spark scoring and held-out accuracy. Low-quality texts are synthetic."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import struct

from airtally.llm import quality, queries
from airtally.llm.inputs import read_table
from airtally.llm.quality import fit_quality_model, score_quality
from airtally.llm.rule_ensemble import fit_rule_ensemble, fit_lasso_logistic
from airtally.llm.text_statistics import STATISTICS, compute_statistics
from tests.builders import table
from tests.compare import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_prose,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


@pytest.fixture(scope="module")
def labelled(spark):
    texts = [
        (
            generate_prose(n, 40 + n)
            if n % 4
            else generate_prose(n, 40 + n).upper().replace(" ", "!! ")
        )
        for n in range(120)
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(120)] + [
        (None, 1),
        (1, None),
        (1, 1),
        (2, 7),
        (999, 0),
    ]
    return with_conflicting_columns(
        documents(spark, texts), "label", "quality", "score", "values"
    ), table(spark, LABELS_SCHEMA, labels)


def test_computes_statistics_for_short_text():
    stats = dict(
        zip(STATISTICS, compute_statistics(b"The the cat.\nA #1\n\nA #1"), strict=True)
    )
    expected = {
        "n_words": 7,
        "stop_word_share": 4 / 7,
        "distinct_word_share": 4 / 7,
        "stutter_share": 1 / 7,
    }
    expected |= {
        "symbol_share": 2 / 23,
        "repeated_line_share": 1 / 3,
        "finished_line_share": 1 / 3,
    }
    assert {name: stats[name] for name in expected} == pytest.approx(expected)
    assert not any(compute_statistics(b""))


def test_lasso_converges_and_drops_uninformative_rules():
    rng = np.random.default_rng(1)
    indicators = rng.random((3000, 30)) < 0.3
    labels = (
        rng.random(3000)
        < 1 / (1 + np.exp(1 - 3 * indicators[:, 0] + 2 * indicators[:, 1]))
    ).astype(float)
    intercept, *weights = fit_lasso_logistic(indicators, labels, penalty=0.02)
    errors = 1 / (1 + np.exp(-intercept - indicators @ weights)) - labels
    gradient = indicators.T @ errors / len(labels)
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert [errors.mean(), *gradient[:2]] == pytest.approx([0, -0.02, 0.02], abs=1e-4)
    assert np.abs(gradient[2:]).max() <= 0.02


def test_ensemble_learns_conjunction_and_compiles_to_column_expression(spark):
    values = np.random.default_rng(1).random((3000, 4))
    labels = ((values[:, 0] > 0.5) & (values[:, 1] <= 0.4)).astype(float)
    model = fit_rule_ensemble(values[:2000], labels[:2000], "abcd")
    assert len(model.weights) <= 10 and " and " in str(model)

    rows = [(n, *values[n]) for n in range(2000, 3000)]
    held_out_df = table(spark, "n bigint, a double, b double, c double, d double", rows)
    scored_df = held_out_df.select("n", model.probability(struct("*")))
    scores = np.array([score for _, score in collect_rows(scored_df)])
    features = dict(zip("abcd", values[2000:].T))
    terms = [
        weight * np.all([c.holds(features) for c in rule], axis=0)
        for rule, weight in model.weights.items()
    ]
    assert scores == pytest.approx(1 / (1 + np.exp(-model.intercept - sum(terms))))
    assert ((scores >= 0.5) == labels[2000:]).mean() > 0.98


def test_scores_edge_case_long_and_duplicate_texts_in_one_pass(spark, labelled):
    model = fit_quality_model(*labelled)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(500, 100_000),
        "BUY!! NOW!! " * 50,
        "BUY!! NOW!! " * 50,
    ]
    scored_df = score_quality(
        with_conflicting_columns(documents(spark, texts), "score"), model
    )
    scores = [score for _, score in collect_rows(scored_df, "doc_id", "score")]
    assert all(0 <= score <= 1 for score in scores) and scores[0] == scores[1]
    assert scores[-3] > 0.5 > scores[-2] == scores[-1]
    assert (
        "Exchange" not in get_physical_plan(scored_df)
        and get_physical_plan(scored_df).count("text_statistics(") == 1
    )
    assert score_quality(documents(spark, []), model).isEmpty()


def test_model_is_independent_of_partitioning_and_duplicate_rows(labelled):
    docs_df, labels_df = labelled
    assert fit_quality_model(
        docs_df.union(docs_df).repartition(5), labels_df.union(labels_df)
    ) == fit_quality_model(docs_df, labels_df)


def test_training_sample_respects_max_rows(labelled, monkeypatch):
    monkeypatch.setattr(
        quality, "fit_rule_ensemble", lambda values, labels, names: values.shape
    )
    assert fit_quality_model(*labelled, max_rows=30) == (30, len(STATISTICS))


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    docs_df = documents(spark, ["one", None])
    scored_df = score_quality(
        docs_df, fit_quality_model(docs_df, table(spark, LABELS_SCHEMA, labels))
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx([score, score])


def test_quality_scores_query_is_accurate_on_held_out_labels(spark, sample):
    labels = dict(
        collect_rows(read_table(spark, sample.folder, "labels"), "doc_id", "quality")
    )
    rows = queries.quality_scores(spark, sample.folder).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    held_out = {
        row.doc_id: row.predicted
        for row in rows
        if row.held_out and row.doc_id in labels
    }
    assert not held_out.keys() & {
        row.doc_id for row in queries.training_labels(spark, sample.folder).collect()
    }
    for label in 0, 1:
        assert (
            np.mean(
                [
                    prediction == label
                    for doc_id, prediction in held_out.items()
                    if labels[doc_id] == label
                ]
            )
            > 0.85
        )

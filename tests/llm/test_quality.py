"""Test the additive model on known functions and the quality classifier on held-out documents."""

from __future__ import annotations

from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from maltlake.llm.additive_model import BoostingConfig, fit_additive_model, sigmoid
from maltlake.llm.quality import (
    FEATURES,
    drop_low_quality,
    score_documents,
    extract_text_features,
    train_quality_model,
)
from maltlake.llm.queries import quality_scores, train_with_holdout
from tests.llm.corpus import (
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset


@pytest.fixture(scope="module")
def labelled(spark):
    """Return documents and their labels: 1 for clean text, 0 for deliberately corrupted text."""
    rng = Random(8)
    texts = [generate_text(rng, 40) + "." for _ in range(120)]
    rows = [
        (i, text if i % 3 else text.replace(" ", "### "))
        for i, text in enumerate(texts)
    ]
    return documents(spark, rows), [(i, int(i % 3 > 0)) for i in range(120)]


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int")


def test_additive_model_learns_probabilities_from_nonlinear_effects():
    rng = np.random.default_rng(0)
    features = rng.uniform(-2, 2, size=(30_000, 3))
    true_probs = sigmoid(2 * np.sin(2 * features[:, 0]) + features[:, 1] ** 2 - 1)
    model = fit_additive_model(
        features[5_000:], (rng.random(30_000) < true_probs)[5_000:].astype(int)
    )
    assert (
        np.abs(model.probabilities(features[:5_000]) - true_probs[:5_000]).mean() < 0.03
    )


def test_learning_xor_requires_pairwise_interaction():
    features = np.random.default_rng(1).normal(size=(6_000, 5))
    labels = (features[:, 1] * features[:, 3] > 0).astype(int)
    main_effects_model, interaction_model = (
        fit_additive_model(
            features[1_000:], labels[1_000:], BoostingConfig(pairs=pairs)
        )
        for pairs in (0, 1)
    )
    assert interaction_model.terms[-1].features == (1, 3)
    assert (
        np.mean(
            main_effects_model.probabilities(features[:1_000]).round() == labels[:1_000]
        )
        < 0.6
    )
    assert (
        np.mean(
            interaction_model.probabilities(features[:1_000]).round() == labels[:1_000]
        )
        > 0.95
    )


def test_features_match_expected_values_regardless_of_adjacent_rows():
    text = "Go go 1é!\nGo go 1é!"
    features = extract_text_features(pa.array(["go", text, "", "x"])[1:3])
    expected = dict.fromkeys(FEATURES, 2 / 19) | {
        **dict.fromkeys(["stop_share", "pause_share", "symbol_share"], 0),
        "space_share": 5 / 19,
        "log_words": np.log(7),
        "chars_per_word": 19 / 6,
        "words_per_line": 3,
        "short_word_share": 4 / 6,
        "distinct_word_share": 2 / 6,
        "distinct_word_pair_share": 4 / 6,
        "doubled_word_share": 2 / 6,
        "distinct_line_share": 1 / 2,
    }
    assert dict(zip(FEATURES, features[0])) == pytest.approx(expected)
    assert (features[0] == extract_text_features(pa.array(["go", text]))[1]).all()


def test_holdout_accuracy_on_sample_documents(spark, sample_tables):
    scores = {row.doc_id: row for row in quality_scores(spark, sample_tables).collect()}
    assert len(scores) == len(read_sample_rows(sample_tables, "documents", "doc_id"))
    for doc_id, row in scores.items():
        assert row.held_out == (crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    labels = read_sample_rows(sample_tables, "labels", "doc_id", "quality")
    is_correct = [
        scores[i].predicted == label for i, label in labels if scores[i].held_out
    ]
    assert np.mean(is_correct) > 0.95


def test_holdout_labels_do_not_affect_scores(spark, labelled):
    docs, labels = labelled
    flipped_labels = [
        (doc_id, label ^ (crc32(str(doc_id).encode()) % 5 == 0))
        for doc_id, label in labels
    ]
    models = [
        train_with_holdout(docs, create_labels_df(spark, rows))
        for rows in (labels, flipped_labels)
    ]
    assert flipped_labels != labels
    assert to_multiset(score_documents(docs, models[0])) == to_multiset(
        score_documents(docs, models[1])
    )


def test_handles_edge_case_rows_and_labels(spark, labelled):
    docs, labels = labelled
    edge_case_labels_df = create_labels_df(
        spark, [*labels, (None, 1), (1, None), (2, 1), (4, 7), (999, 0)]
    )
    model = train_quality_model(
        with_conflicting_columns(docs), edge_case_labels_df, max_rows=100
    )
    clean_text = docs.where("doc_id = 1").first().text
    rows = [
        (1, None),
        (2, ""),
        (None, clean_text),
        (3, clean_text),
        (3, clean_text),
        (4, "junk### " * 500_000),
    ]
    edge_case_df = with_conflicting_columns(documents(spark, rows))

    scores = dict(
        score_documents(edge_case_df, model).select("doc_id", "score").collect()
    )
    assert (
        scores[1] == scores[2] and scores[None] == scores[3] > 0.9 and scores[4] < 0.3
    )
    expected = [row for row in edge_case_df.collect() if scores[row.doc_id] >= 0.3]
    assert to_multiset(drop_low_quality(edge_case_df, model)) == to_multiset(expected)


def test_handles_empty_labels_or_documents(spark, labelled):
    docs, labels = labelled
    model = train_quality_model(docs, create_labels_df(spark, []))
    assert {row.score for row in score_documents(docs, model).collect()} == {0.5}
    model = train_quality_model(docs.limit(0), create_labels_df(spark, labels))
    assert drop_low_quality(docs.limit(0), model).count() == 0

"""Evaluate brewery type and state predictions on a holdout set."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from maltlake.matching import queries
from maltlake.matching.predictions import predict_states, predict_types
from maltlake.operators.classifier import classify, holdout_condition
from maltlake.sources.tables import read_table
from tests.support import to_multiset

SCHEMA = "label string, held_out boolean, tokens array<string>"


def held_out_labels(predictions_df, prediction_col: str) -> list[tuple[str, str]]:
    return (
        predictions_df.where("held_out AND label IS NOT NULL")
        .select("label", prediction_col)
        .collect()
    )


def test_type_predictions_outperform_majority_class_baseline(spark, sample_tables):
    pairs = held_out_labels(
        queries.predict_missing_type(spark, sample_tables), "predicted_type"
    )
    majority_count = max(Counter(label for label, _ in pairs).values())
    assert sum(label == pred for label, pred in pairs) - majority_count >= 0.2 * len(
        pairs
    )


def test_state_prediction_accuracy_is_at_least_90_percent(spark, sample_tables):
    pairs = held_out_labels(
        queries.predict_missing_state(spark, sample_tables), "predicted_state"
    )
    assert sum(label == pred for label, pred in pairs) >= 0.9 * len(pairs)


@pytest.mark.parametrize(
    ("predict", "listed"),
    [(predict_types, "brewery_types"), (predict_states, "state_codes")],
)
def test_every_edge_case_row_gets_a_training_label_regardless_of_partitioning(
    spark, odd_tables, predict, listed
):
    listings_df, valid_labels_df = (
        read_table(spark, odd_tables, name) for name in ("breweries", listed)
    )
    predictions = predict(listings_df, valid_labels_df)
    rows = predictions.rows.collect()
    holdout = held_out_labels(predictions.rows, "predicted")

    assert Counter((row.id,) for row in rows) == to_multiset(listings_df.select("id"))
    assert {row.predicted for row in rows} <= {
        r.label for r in rows if r.label and not r.held_out
    }
    assert all(0 <= row.confidence <= 1 for row in rows)
    assert predictions.accuracy == pytest.approx(
        sum(a == b for a, b in holdout) / len(holdout)
    )
    assert to_multiset(
        predict(listings_df.repartition(5), valid_labels_df).rows
    ) == to_multiset(rows)


@pytest.mark.parametrize("ids", [5, 13, 3_000])
def test_holdout_is_about_20_percent_of_ids_regardless_of_skew(spark, ids):
    df = spark.range(ids).union(spark.range(1_000).select(F.lit(0)))
    assert 0.15 <= df.where(holdout_condition(df)).distinct().count() / ids <= 0.25


def test_holdout_rows_are_excluded_from_training(spark):
    df = spark.createDataFrame(
        [("ale", False, []), *[("bar", True, ["tap"])] * 9], SCHEMA
    )
    predictions = classify(df, smoothing=1.0)
    assert {row.predicted for row in predictions.rows.collect()} == {"ale"}
    assert predictions.accuracy == 0


def test_classifier_supports_thousands_of_labels(spark):
    columns = (
        "string(id) AS label",
        "false AS held_out",
        "array(string(id % 7)) AS tokens",
    )
    predictions = classify(
        spark.range(4_200).selectExpr(*columns), smoothing=1.0, features=64
    )
    assert predictions.rows.where("predicted IS NOT NULL").count() == 4_200


def test_predictions_are_null_without_training_data(spark):
    df = spark.createDataFrame([(None, False, ["tap"]), ("bar", True, ["tap"])], SCHEMA)
    assert to_multiset(
        classify(df, smoothing=1.0).rows.select("predicted")
    ) == to_multiset([(None,), (None,)])

"""Learned data quality rules accept a normal snapshot and detect each type of anomaly."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from maltlake.operators.reuse import store
from maltlake.quality.learned import apply_rules, learn_rules, compute_snapshot_metrics
from maltlake.quality.queries import suggest_quality_rules


def snapshot(spark, day: int, size: int = 1_000):
    """Return a daily snapshot of listings, with a few IDs added and removed each day."""
    return spark.range(3 * day, 3 * day + size, numPartitions=1).selectExpr(
        "id",
        f"make_date(2025, 3, {day}) AS snapshot_date",
        "if(id % 50 = 0, NULL, concat('state ', id % 5)) AS state",
    )


def failed_rules(spark, latest_df) -> set[tuple[str, str]]:
    history_df = snapshot(spark, 1, size=300)
    for day in range(2, 9):
        history_df = history_df.union(snapshot(spark, day))
    metrics_df = store(compute_snapshot_metrics(history_df.union(latest_df)))
    is_latest = F.day("snapshot_date") == 9
    results_df = apply_rules(
        learn_rules(metrics_df.where(~is_latest)), metrics_df.where(is_latest)
    )
    return {
        (row.column_name, row.metric)
        for row in results_df.where("NOT passed").collect()
    }


def test_normal_snapshot_passes_all_rules(spark):
    assert failed_rules(spark, snapshot(spark, 9)) == set()


@pytest.mark.parametrize(
    ("damage", "rule"),
    [
        (lambda df: df.limit(700), ("id", "row_count")),
        (lambda df: df.union(df.limit(200)), ("id", "distinct_share")),
        (lambda df: df.replace("state 1", None), ("state", "null_share")),
        (lambda df: df.replace("state 1", " "), ("state", "blank_share")),
        (lambda df: df.replace("state 1", "state 2"), ("state", "top_value_share")),
        (lambda df: df.replace("state 1", "State 1"), ("state", "new_value_share")),
    ],
)
def test_anomaly_is_detected_despite_outlier_in_history(spark, damage, rule):
    assert rule in failed_rules(spark, damage(snapshot(spark, 9)))


def test_suggested_rules_hold_for_most_training_snapshots(spark, tables):
    rules = suggest_quality_rules(spark, tables).collect()
    assert {rule.column_name for rule in rules} == {
        "id",
        "name",
        "brewery_type",
        "city",
        "state",
    }
    for rule in rules:
        assert (
            rule.lower_bound <= rule.typical <= rule.upper_bound and rule.support >= 0.5
        )
        assert rule.passed == (rule.lower_bound <= rule.observed <= rule.upper_bound)

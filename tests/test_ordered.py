"""Operations on sliced groups exactly match standard window functions or a Python sort."""

from __future__ import annotations

import math
import statistics
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from maltlake.changes.history import build_listing_versions
from maltlake.changes.queries import LISTING_VERSIONS_SQL
from maltlake.operators.ordered import order_groups
from maltlake.operators.quantiles import median, percentile, rank_values
from maltlake.quality.partitions import compute_key_skew
from maltlake.quality.queries import STATE_SKEW_SQL
from maltlake.schemas.drift import detect_schema_versions
from maltlake.schemas.queries import SCHEMA_VERSIONS_SQL
from maltlake.sources.tables import read_table
from tests.support import assert_matches_sql, to_multiset

GROUP_SIZES = {"hot": 400, None: 90, "small": 20, "pair": 2, "single": 1}


@pytest.fixture(scope="module")
def values() -> list[tuple]:
    rng = Random(3)
    return [
        (key, step, rng.choice([None, 5, rng.randrange(1_000)]) if step else 1)
        for key, size in GROUP_SIZES.items()
        for step in range(size)
    ]


@pytest.fixture(scope="module")
def rows(spark, values):
    return spark.createDataFrame(values, "key string, step int, amount int")


@pytest.mark.parametrize("max_rows", [25, 1_000])
def test_lag_lead_and_running_total_match_window_functions(rows, max_rows):
    amount, step = F.col("amount"), F.col("step")
    predicate = ~step.between(100, 300)
    window = Window.partitionBy("key").orderBy(step)
    expected_df = (
        rows.withColumn("before", F.lag(amount).over(window))
        .where(predicate)
        .withColumn("after", F.lead(amount).over(window))
        .withColumn("so_far", F.sum(step).over(window))
    )
    ordered_groups = (
        order_groups(rows, ["key"], ["step"], max_rows)
        .with_previous("before", amount)
        .where(predicate)
        .with_next("after", amount)
        .with_running_total("so_far", step)
    )
    assert to_multiset(ordered_groups.rows()) == to_multiset(expected_df)


def test_skewed_groups_are_split_into_bounded_slices(rows):
    ordered_groups = order_groups(rows, ["key"], ["step"], max_rows=25)
    assert {row.key for row in ordered_groups.whole.collect()} == {
        "small",
        "pair",
        "single",
    }
    assert (
        max(to_multiset(ordered_groups.sliced.select("key", "_slice")).values()) <= 50
    )


@pytest.mark.parametrize("max_rows", [10, 1_000])
def test_quantiles_are_exact(rows, values, max_rows):
    expected = []
    for key in GROUP_SIZES:
        amounts = sorted(a for k, _, a in values if k == key and a is not None)
        p95_rank = math.ceil(len(amounts) * 95 / 100)
        expected.append((key, statistics.median(amounts), amounts[p95_rank - 1]))
    ranked_df = rank_values(rows, ["key"], F.col("amount"), max_rows)
    assert to_multiset(
        ranked_df.groupBy("key").agg(median(), percentile(95))
    ) == to_multiset(expected)


def test_listing_versions_match_sql_when_sliced(spark, odd_tables):
    versions_df = build_listing_versions(
        read_table(spark, odd_tables, "brewery_changes"), max_rows=4
    )
    assert_matches_sql(versions_df, odd_tables, LISTING_VERSIONS_SQL)


def test_schema_versions_match_sql_when_sliced(spark, odd_tables):
    versions_df = detect_schema_versions(
        read_table(spark, odd_tables, "bronze_lines"), max_rows=5
    )
    assert_matches_sql(versions_df, odd_tables, SCHEMA_VERSIONS_SQL)


def test_key_skew_report_matches_sql_when_sliced(spark, odd_tables):
    report_df = compute_key_skew(
        read_table(spark, odd_tables, "breweries"), "state", max_rows=3
    )
    assert_matches_sql(report_df, odd_tables, STATE_SKEW_SQL)

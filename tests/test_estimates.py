"""Approximate aggregations match exact results within their documented error bounds."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F

from maltlake.monitoring.queries import (
    approx_latency_percentiles,
    approx_weekly_changed_ids,
)
from maltlake.quality.profiles import estimate_frequent_values
from maltlake.quality.queries import approx_hot_keys
from maltlake.reports.listings import estimate_distinct
from maltlake.reports.queries import approx_distinct_by_state
from maltlake.sql import SILVER
from tests.support import run_sql


def exact(data_dir: str, sql: str) -> dict:
    """Run a SQL query and return its rows keyed by the first column."""
    return {
        key: values
        for key, *values in map(dict.values, run_sql(data_dir, sql).to_pylist())
    }


def is_within_tolerance(estimate: int, expected: int) -> bool:
    return abs(estimate - expected) <= max(0.05 * expected, 2)


def test_distinct_counts_per_state(spark, tables):
    expected = exact(
        tables,
        f"""SELECT state, count(*), count(DISTINCT id), count(DISTINCT city)
            FROM {SILVER} GROUP BY 1""",
    )
    estimates = approx_distinct_by_state(spark, tables).collect()
    assert sorted(row.state for row in estimates) == sorted(expected)
    for row in estimates:
        row_count, id_count, city_count = expected[row.state]
        assert row.row_count == row_count
        assert is_within_tolerance(row.approx_ids, id_count) and is_within_tolerance(
            row.approx_cities, city_count
        )


def test_distinct_counts_handle_high_cardinality_nulls_and_empty_strings(spark):
    constants = {"none": F.lit(None).cast("string"), "empty": F.lit("")}
    df = spark.range(500_000).withColumns(constants)
    row = estimate_distinct(
        df, "empty", ids="id", nones="none", empties="empty"
    ).first()
    assert is_within_tolerance(row.ids, 500_000) and (row.nones, row.empties) == (0, 1)


def test_detects_hot_keys_in_listings(spark, tables):
    unpivot_sql = (
        "breweries UNPIVOT (value FOR kind IN (state, city, postal_code, website_url))"
    )
    expected = exact(
        tables, f"SELECT kind || '=' || value, count(*) FROM {unpivot_sql} GROUP BY 1"
    )
    (row_count,) = exact(tables, "SELECT count(*) FROM breweries")
    estimates = {
        f"{name}={value}": n
        for name, value, n in approx_hot_keys(spark, tables).collect()
    }

    assert {key for key, (n,) in expected.items() if n >= 0.005 * row_count} <= set(
        estimates
    )
    for key, estimate in estimates.items():
        assert expected[key][0] >= 0.0025 * row_count
        assert abs(estimate - expected[key][0]) <= math.ceil(0.001 * row_count)


def test_detects_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    id_col = F.col("id")
    value_col = (
        F.when(id_col < 2_000, "just hot")
        .when(id_col < 2_999, "just cold")
        .when(id_col < 100_000, None)
        .otherwise(id_col.cast("string"))
    )
    (row,) = estimate_frequent_values(
        spark.range(400_000).withColumn("v", value_col), ["v"]
    ).collect()
    assert row.hot_value == "just hot" and abs(row.approx_count - 2_000) <= 400


def test_daily_latency_percentiles(spark, tables):
    expected = exact(
        tables,
        """SELECT (requested_at AT TIME ZONE 'UTC')::DATE, list(latency_ms ORDER BY latency_ms)
           FROM api_responses WHERE latency_ms IS NOT NULL GROUP BY 1""",
    )
    estimates = approx_latency_percentiles(spark, tables).collect()
    assert sorted(row.request_date for row in estimates) == sorted(expected)
    for row in estimates:
        (latencies,) = expected[row.request_date]
        assert (row.responses, row.max_ms) == (len(latencies), latencies[-1])
        for percentile in (50, 95, 99):
            estimate = row[f"p{percentile}_ms"]
            ranks = range(
                bisect_left(latencies, estimate) + 1,
                bisect_right(latencies, estimate) + 1,
            )
            rank_error = min(
                abs(rank - percentile / 100 * len(latencies)) for rank in ranks
            )
            assert rank_error <= 1 + len(latencies) / 100


def test_changed_ids_per_day_and_week(spark, tables):
    expected = exact(
        tables,
        "SELECT (updated_at AT TIME ZONE 'UTC')::DATE, list(id) FROM brewery_changes GROUP BY 1",
    )
    days = approx_weekly_changed_ids(spark, tables).collect()
    assert sorted(day.change_date for day in days) == sorted(expected)
    for day in days:
        (day_ids,) = expected[day.change_date]
        days = (d for d in expected if 0 <= (day.change_date - d).days < 7)
        week_ids = {listing_id for d in days for listing_id in expected[d][0]}
        assert day.deliveries == len(day_ids)
        assert is_within_tolerance(day.approx_day_ids, len(set(day_ids)))
        assert is_within_tolerance(day.approx_week_ids, len(week_ids))

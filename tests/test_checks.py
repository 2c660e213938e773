"""Data quality reports for tables that fail checks or have special characters in column names."""

from __future__ import annotations

import pytest

from maltlake.operators.checks import (
    build_column_report,
    nested_columns,
    build_row_count_report,
    build_totals_report,
)
from maltlake.operators.queries import raw_counts_largest_first
from maltlake.quality.profiles import profile_text
from tests.support import to_multiset


def test_empty_table_fails_row_count_check(spark):
    assert to_multiset(build_row_count_report(spark.range(0))) == to_multiset(
        [(0, False)]
    )


@pytest.mark.parametrize(
    ("counts", "demands", "report"),
    [
        ([], {}, (0, 0, False)),
        ([2, -2], {}, (2, 0, False)),
        ([5], {"min_groups": 2}, (1, 5, False)),
        ([5], {"min_total": 5}, (1, 5, True)),
    ],
)
def test_totals_report_applies_thresholds(spark, counts, demands, report):
    summary_df = spark.createDataFrame([(count,) for count in counts], "n bigint")
    assert to_multiset(build_totals_report(summary_df, "n", **demands)) == to_multiset(
        [report]
    )


def test_column_names_with_dots_and_backticks_are_reported_and_profiled(spark):
    df = spark.createDataFrame(
        [([1], "x"), (None, "x")], "`a.b` array<int>, `c.``d` string"
    )
    assert to_multiset(build_column_report(df, nested_columns(df))) == to_multiset(
        [("a.b", True, "array<int>", 1)]
    )
    assert to_multiset(
        profile_text(df).select("column_name", "row_count")
    ) == to_multiset([("c.`d", 2)])


def test_counts_are_sorted_descending_with_ties_broken_by_key(spark, tmp_path):
    rows = [("nano", "Utah"), ("micro", "Utah"), *[("pub", "Ohio")] * 2, (None, "Ohio")]
    listings_df = spark.createDataFrame(rows, "brewery_type string, state string")
    listings_df.write.parquet(str(tmp_path / "breweries.parquet"))
    assert raw_counts_largest_first(spark, str(tmp_path)).collect() == [
        ("pub", "Ohio", 2, 0),
        (None, "Ohio", 1, 1),
        ("micro", "Utah", 1, 2),
        ("nano", "Utah", 1, 3),
    ]

"""Reports built on the gold aggregates, so their cost is independent of the number of listings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from maltlake.functions.text import UNKNOWN_KEY, partition_key
from maltlake.operators.counts import compute_summary_totals
from maltlake.plans.lake import BREWERIES, Dimensions

ALL = "ALL"
MAIN_TYPES = ("micro", "nano", "brewpub", "regional", "large")


def with_subtotals(counts: DataFrame, dimensions: Dimensions = BREWERIES) -> DataFrame:
    """Add location and category subtotals and a grand total. ``grain`` is the aggregation level."""
    (category, location), measure = dimensions.keys, dimensions.measure
    grain = (
        F.when(F.grouping(category) == 1, "state")
        .when(F.grouping(location) == 1, "type")
        .otherwise("type_state")
    )
    groups = counts.groupingSets(
        [[category, location], [location], [category]], category, location
    )
    subtotals = groups.agg(
        grain.alias("grain"),
        F.sum(measure).alias("total"),
        F.count("*").alias("group_count"),
    )
    # Use a global aggregate because Spark's empty grouping set returns no row for empty input.
    grand_total = compute_summary_totals(counts, measure).withColumn(
        "grain", F.lit("total")
    )
    return (
        subtotals.unionByName(grand_total, allowMissingColumns=True)
        .fillna(ALL, dimensions.keys)
        .select(
            "grain", category, location, F.col("total").alias(measure), "group_count"
        )
    )


def compute_type_shares(
    counts: DataFrame, dimensions: Dimensions = BREWERIES
) -> DataFrame:
    """Compute each category's share, rank and ``lift`` within its location.

    A lift above 1 means that the category is more common in that location than overall.
    """
    count = F.col(dimensions.measure)
    location_window = Window.partitionBy(dimensions.location)
    location_share = count / F.sum(count).over(location_window)
    category_total = F.sum(count).over(Window.partitionBy(dimensions.category))
    overall_share = category_total / counts.agg(F.sum(count)).scalar()
    return counts.withColumns(
        {
            "state_share": location_share,
            "lift": location_share / overall_share,
            "type_rank": F.rank().over(location_window.orderBy(count.desc())),
        }
    )


def pivot_by_type(
    counts: DataFrame,
    main_types: Sequence[str] = MAIN_TYPES,
    dimensions: Dimensions = BREWERIES,
) -> DataFrame:
    """Pivot to one row per location, with columns for each main type, unknown, other and total."""
    category = F.col(dimensions.category)
    measure = dimensions.measure
    pivot_values = [*main_types, dimensions.unknown_category]
    return counts.groupBy(dimensions.location).agg(
        *(
            _sum_where(category == name, measure).alias(f"n_{name}")
            for name in pivot_values
        ),
        _sum_where(~category.isin(pivot_values), measure).alias("n_other"),
        F.sum(measure).alias("total"),
    )


def roll_up_by_country(
    counts: DataFrame, states: DataFrame, types: DataFrame
) -> DataFrame:
    """Roll up counts by country from the ``states`` lookup, split by operating status."""
    countries = states.groupBy(partition_key(F.col("state_name")).alias("state")).agg(
        F.min_by("country", "state_code").alias("country")
    )
    is_operating = F.col("operating")
    measure = BREWERIES.measure
    return (
        counts.join(countries, "state", "left")
        .join(types, "brewery_type", "left")
        .fillna(UNKNOWN_KEY, "country")
        .groupBy("country")
        .agg(
            F.count_distinct("state").alias("state_count"),
            F.sum(measure).alias(measure),
            _sum_where(is_operating, measure).alias("operating"),
            _sum_where(~is_operating, measure).alias("not_operating"),
            _sum_where(is_operating.isNull(), measure).alias("unlisted"),
        )
    )


def _sum_where(condition: Column, measure: str) -> Column:
    return F.sum(F.when(condition, F.col(measure)).otherwise(0))

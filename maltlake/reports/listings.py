"""Reports built on the curated listings, for row-level detail that the gold aggregates lack."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from maltlake.functions.sketches import distinct_sketch
from maltlake.functions.text import UNKNOWN_KEY, partition_key
from maltlake.operators.counts import count_by, descending_sort_order
from maltlake.operators.groups import top_per_group
from maltlake.plans.lake import BREWERIES, Dimensions


def overcount(listings: DataFrame, dimensions: Dimensions = BREWERIES) -> DataFrame:
    """Report each gold group's overcount from duplicate ids and how many of its ids span groups.

    Duplicates are aggregated first, so the window has at most one row per id and gold group.
    """
    id_counts = count_by(
        listings, ["id", *dimensions.keys], "copies", dimensions.null_labels
    )
    return (
        id_counts.withColumn(
            "is_shared", F.count("*").over(Window.partitionBy("id")) > 1
        )
        .groupBy(*dimensions.keys)
        .agg(
            F.sum("copies").alias(dimensions.measure),
            F.count("*").alias("distinct_ids"),
            (F.sum("copies") - F.count("*")).alias("overcount"),
            F.count_if("is_shared").alias("shared_ids"),
        )
    )


def get_top_cities(listings: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each state's ``top_n`` cities by listing count, excluding listings without a city."""
    measure = BREWERIES.measure
    cleaned = listings.withColumn("city", partition_key(F.col("city")))
    city_counts = count_by(cleaned, ["state", "city"], measure).where(
        F.col("city") != UNKNOWN_KEY
    )
    top_cities = top_per_group(
        city_counts, ["state"], descending_sort_order(measure, ["city"]), top_n, "place"
    )
    return top_cities.select("state", "place", "city", measure)


def estimate_distinct(listings: DataFrame, key: str, **columns: str) -> DataFrame:
    """Estimate distinct counts per ``key``. ``columns`` maps output aliases to input columns."""
    estimates = (
        F.hll_sketch_estimate(distinct_sketch(F.col(column))).alias(alias)
        for alias, column in columns.items()
    )
    return listings.groupBy(key).agg(F.count("*").alias("row_count"), *estimates)

"""Row-level quality rules for the raw snapshot and checks on daily gold totals."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maltlake.functions.text import is_filled
from maltlake.operators.counts import count_by, total_metrics
from maltlake.operators.reuse import store
from maltlake.quality.profiles import count_rows_where


def check_groups(groups: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Evaluate rules on pre-aggregated groups, each with its ``row_count`` and minimum ``id``.

    If a rule's condition is false or null for a group, all rows in that group count as failed.
    """

    def evaluate_rule(name: str, condition: Column) -> Column:
        failed = ~F.coalesce(condition, F.lit(False))
        zero = F.lit(0)
        return F.struct(
            F.lit(name).alias("rule_name"),
            F.coalesce(F.sum("row_count"), zero).alias("row_count"),
            F.coalesce(count_rows_where(failed), zero).alias("failed_rows"),
            F.min(F.when(failed, F.col("id"))).alias("example_id"),
        )

    outcomes = F.array(
        *(evaluate_rule(name, condition) for name, condition in rules.items())
    )
    return groups.agg(outcomes.alias("outcomes")).select(F.inline("outcomes"))


def check_listings(
    listings: DataFrame, types: DataFrame, states: DataFrame, max_failure_pct: int = 5
) -> DataFrame:
    """Run the standard quality rules. A rule passes if at most ``max_failure_pct``% of rows fail.

    Rows are aggregated before the lookup joins to avoid skew from hot type or state keys.
    """
    lat, lon = F.col("geo.lat"), F.col("geo.lon")
    coords_in_range = lat.between(-90, 90) & lon.between(-180, 180)
    groups = listings.groupBy(
        "brewery_type",
        "state",
        is_filled(F.col("name")).alias("name_filled"),
        (coords_in_range | (lat.isNull() & lon.isNull())).alias("geo_valid"),
    ).agg(F.count("*").alias("row_count"), F.min("id").alias("id"))
    valid_types = types.select(F.col("brewery_type").alias("listed_type")).distinct()
    valid_states = states.select(F.col("state_name").alias("listed_state")).distinct()
    joined = groups.join(
        valid_types, F.expr("brewery_type = listed_type"), "left"
    ).join(valid_states, F.expr("state = listed_state"), "left")
    value_rules = {
        "name_filled": F.col("name_filled"),
        "type_listed": F.col("listed_type").isNotNull(),
        "state_listed": F.col("listed_state").isNotNull(),
        "geo_valid": F.col("geo_valid"),
    }
    id_check = check_groups(
        count_by(listings, ["id"]), {"id_unique": F.col("row_count") == 1}
    )
    passed = F.col("failed_rows") * 100 <= F.col("row_count") * max_failure_pct
    return id_check.union(check_groups(joined, value_rules)).withColumn(
        "passed", passed
    )


def check_daily_totals(
    history: DataFrame, measure: str, lookback_days: int = 7, tolerance_pct: int = 20
) -> DataFrame:
    """Validate the gold summary for every calendar day in the history's date range.

    A day is marked ``passed`` if it has at least one group and a positive total. It is
    ``reasonable`` if the total is within ``tolerance_pct``% of ``baseline``, the median total of
    the passing days in the preceding ``lookback_days``.
    """
    day = F.col("check_date")
    total = F.col("total")
    baseline = F.col("baseline")
    passed = (F.col("group_count") > 0) & (total > 0)
    metrics = (expr.alias(name) for name, expr in total_metrics(measure).items())
    summaries = store(
        history.groupBy(F.col("snapshot_date").alias("check_date")).agg(*metrics)
    )
    date_spine = summaries.agg(
        F.explode(F.sequence(F.min(day), F.max(day))).alias("check_date")
    )
    baselines = (
        summaries.where(passed)
        .withColumn("check_date", F.explode(F.sequence(day + 1, day + lookback_days)))
        .groupBy(day)
        .agg(F.median(total).alias("baseline"))
    )
    return (
        date_spine.join(summaries, "check_date", "left")
        .fillna(0)
        .withColumn("passed", passed)
        .join(baselines, "check_date", "left")
        .withColumn(
            "reasonable", F.abs(total - baseline) * 100 <= baseline * tolerance_pct
        )
    )

"""Learn data quality thresholds from historical snapshots and validate new ones against them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from maltlake.functions.text import is_filled
from maltlake.quality.profiles import count_rows_where, get_string_columns, value_counts

_RULE_KEYS = ["column_name", "metric"]
# Scales a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_SIGMA = 1.4826


def compute_snapshot_metrics(snapshots: DataFrame) -> DataFrame:
    """Profile the id and each string column per date, as rows of ``metric`` and ``observed``.

    The metrics detect different failures: an incomplete scan (``row_count``), duplicate pages
    (``distinct_share`` of the id), a dropped field (``null_share``, ``blank_share``), a default
    written to every row (``top_value_share``), a renamed value (``new_value_share``) and truncated
    or shifted fields (``mean_length``).
    """
    snapshot_date = F.col("snapshot_date")
    value = F.col("value")
    total_rows = F.sum("row_count")
    counts = value_counts(
        snapshots, ["id", *get_string_columns(snapshots)], by=["snapshot_date"]
    )
    first_seen = F.min(snapshot_date).over(Window.partitionBy("column_name", "value"))
    metrics = {
        "row_count": F.when(F.col("column_name") == "id", total_rows),
        "distinct_share": F.count(value) / total_rows,
        "null_share": count_rows_where(value.isNull()) / total_rows,
        "blank_share": count_rows_where(value.isNotNull() & ~is_filled(value))
        / total_rows,
        "top_value_share": F.max("row_count") / total_rows,
        "new_value_share": count_rows_where(F.col("is_new")) / total_rows,
        "mean_length": F.sum(F.length(value) * F.col("row_count")) / total_rows,
    }
    metrics_df = (
        counts.withColumn("is_new", snapshot_date == first_seen)
        .groupBy(snapshot_date, "column_name")
        .agg(*(metric.cast("double").alias(name) for name, metric in metrics.items()))
    )
    # Every value is new on the first date, so its new_value_share is not a useful baseline.
    has_history = snapshot_date > F.min(snapshot_date).over(
        Window.partitionBy("column_name")
    )
    return (
        metrics_df.withColumn(
            "new_value_share", F.when(has_history, F.col("new_value_share"))
        )
        .unpivot(["snapshot_date", "column_name"], list(metrics), "metric", "observed")
        .dropna(subset="observed")
    )


def learn_rules(
    metrics: DataFrame,
    sigmas: float = 4.0,
    tolerance: float = 0.1,
    share_tolerance: float = 0.02,
) -> DataFrame:
    """Learn lower and upper bounds around each metric's historical median (``typical``).

    The margin on each side is ``sigmas`` robust standard deviations, so a few outlier snapshots do
    not widen it. It is at least ``tolerance`` times the median and, for share metrics, at least
    ``share_tolerance``. ``support`` is the fraction of historical snapshots within the bounds.
    Each group contains one row per date.
    """
    observed = F.col("observed")
    median = F.col("typical")
    rule_window = Window.partitionBy(*_RULE_KEYS)
    is_share = F.col("metric").endswith("_share")
    robust_std = F.median(F.abs(observed - median)).over(rule_window) * _MAD_TO_SIGMA
    margin = F.greatest(
        robust_std * sigmas, median * tolerance, F.when(is_share, share_tolerance)
    )
    bounds = {
        "lower_bound": F.greatest(median - F.col("margin"), F.lit(0.0)),
        "upper_bound": F.least(median + F.col("margin"), F.when(is_share, 1.0)),
    }
    in_bounds = observed.between(F.col("lower_bound"), F.col("upper_bound"))
    return (
        metrics.withColumn("typical", F.median(observed).over(rule_window))
        .withColumn("margin", margin)
        .withColumns(bounds)
        .groupBy(*_RULE_KEYS, "typical", *bounds)
        .agg(
            F.count("*").alias("snapshots"),
            F.avg(in_bounds.cast("int")).alias("support"),
        )
    )


def apply_rules(rules: DataFrame, metrics: DataFrame) -> DataFrame:
    """Validate one snapshot's metrics against the rules. A missing metric fails its rule."""
    in_bounds = F.col("observed").between(F.col("lower_bound"), F.col("upper_bound"))
    joined = rules.join(
        metrics.withColumnRenamed("snapshot_date", "check_date"), _RULE_KEYS, "left"
    )
    return joined.withColumn("passed", F.coalesce(in_bounds, F.lit(False)))

"""Source metrics: API health, latency and the number of listings changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maltlake.functions.instants import utc_date, utc_hour
from maltlake.functions.sketches import distinct_sketch
from maltlake.operators.quantiles import percentile, rank_values

_PERCENTILES = (50, 95, 99)
# A percentile's rank error is at most the number of values divided by this accuracy.
_RANK_ACCURACY = 1_000


def compute_hourly_health(responses: DataFrame) -> DataFrame:
    """Compute request, error and throttling counts and exact latency statistics per UTC hour."""
    hourly = responses.withColumn("hour_start", utc_hour(F.col("requested_at")))
    error_count = F.count_if(~F.col("status").eqNullSafe(200))
    metrics = hourly.groupBy("hour_start").agg(
        F.count("*").alias("requests"),
        F.count_distinct("scan_id").alias("scans"),
        error_count.alias("errors"),
        F.count_if(F.col("status") == 429).alias("throttled"),
        F.count_if(F.col("attempt") > 1).alias("retries"),
        (error_count / F.count("*")).alias("error_rate"),
        F.avg("latency_ms").alias("mean_latency_ms"),
    )
    latencies = rank_values(hourly, ["hour_start"], F.col("latency_ms"))
    p95_latencies = latencies.groupBy("hour_start").agg(
        percentile(95).alias("p95_latency_ms")
    )
    return metrics.join(p95_latencies, "hour_start", "left")


def estimate_daily_latency(responses: DataFrame) -> DataFrame:
    """Estimate median and tail latency per UTC day using mergeable quantile sketches."""
    quantiles = F.percentile_approx(
        "latency_ms", [p / 100 for p in _PERCENTILES], _RANK_ACCURACY
    )
    return (
        responses.dropna(subset="latency_ms")
        .groupBy(utc_date(F.col("requested_at")).alias("request_date"))
        .agg(
            F.count("*").alias("responses"),
            *(
                quantiles[i].alias(f"p{percent}_ms")
                for i, percent in enumerate(_PERCENTILES)
            ),
            F.max("latency_ms").alias("max_ms"),
        )
    )


def sketch_changed_ids(changes: DataFrame) -> DataFrame:
    """Aggregate changes per UTC day into a ``deliveries`` count and an HLL sketch of ``ids``."""
    return changes.groupBy(utc_date(F.col("updated_at")).alias("change_date")).agg(
        F.count("*").alias("deliveries"), distinct_sketch(F.col("id")).alias("ids")
    )


def estimate_changed_ids(daily_sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct ids changed per day and over the ``window_days`` ending on that day."""
    day = F.col("change_date")
    is_window_end = day == F.col("last_day")
    return (
        daily_sketches.withColumn(
            "last_day", F.explode(F.sequence(day, day + (window_days - 1)))
        )
        .groupBy("last_day")
        .agg(
            F.max(F.when(is_window_end, F.col("deliveries"))).alias("deliveries"),
            F.max(F.when(is_window_end, F.hll_sketch_estimate("ids"))).alias(
                "approx_day_ids"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("ids")).alias("approx_week_ids"),
        )
        .dropna(subset="deliveries")
        .withColumnRenamed("last_day", "change_date")
    )

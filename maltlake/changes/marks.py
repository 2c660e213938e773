"""Load the change feed incrementally using a high watermark on publication time."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maltlake.sinks.publish import read_table_metadata, staged
from maltlake.sinks.writers import write_parquet
from maltlake.sources.tables import read_partitioned
from maltlake.storage import Storage

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Run number, loaded change count and resulting watermark (epoch microseconds) for a load."""

    run_no: int
    changes: int
    mark: int | None


def load_new_changes(
    changes: DataFrame, target_path: str, cutoff: datetime | None = None
) -> LoadReport:
    """Deduplicate and append changes published after the stored watermark and up to ``cutoff``.

    The watermark tracks publication time rather than event time, so late-arriving changes are
    still loaded and are flagged ``late``. Each run's data and watermark share a partition directory
    and are committed atomically with one rename, so a failure cannot leave them out of sync.
    """
    spark = changes.sparkSession
    run_dirs = Storage(spark, target_path).names(target_path)
    last_run = max((int(name.removeprefix("run_no=")) for name in run_dirs), default=0)
    watermark = read_table_metadata(spark, f"{target_path}/run_no={last_run}").get(
        "mark"
    )

    published_at = F.col("published_at")
    is_late = F.lit(False)
    if watermark is not None:
        watermark_ts = F.timestamp_micros(F.lit(watermark))
        changes = changes.where(published_at > watermark_ts)
        is_late = F.col("updated_at") <= watermark_ts
    if cutoff is not None:
        changes = changes.where(published_at <= F.lit(cutoff))

    with staged(spark, f"{target_path}/run_no={last_run + 1}") as staging:
        new_changes = changes.dropDuplicates(["change_id"]).withColumn("late", is_late)
        metrics = write_parquet(
            new_changes, staging.path, mark=F.max(F.unix_micros(published_at))
        )
        new_watermark = metrics["mark"] if metrics["rows"] else watermark
        staging.attach_note({"mark": new_watermark})
        staging.replace_table()
    log.info(
        "Run %d loaded %d changes into %s", last_run + 1, metrics["rows"], target_path
    )
    return LoadReport(last_run + 1, metrics["rows"], new_watermark)


def read_loaded_changes(spark: SparkSession, target_path: str) -> DataFrame:
    """Read all loaded changes, with the ``run_no`` that loaded each."""
    return read_partitioned(spark, target_path).withColumn(
        "run_no", F.col("run_no").cast("int")
    )

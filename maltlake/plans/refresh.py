"""The daily job: source to bronze to silver to gold, in one Spark application."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from maltlake.errors import EmptyTableError
from maltlake.operators.calendar import get_latest_dates
from maltlake.operators.defaults import ensure_columns
from maltlake.plans.bronze import ingest_feeds, ingest_scans, unpack_arrays
from maltlake.plans.gold import build_gold
from maltlake.plans.journal import (
    AGGREGATE,
    INGEST,
    STAGE_RETRIES,
    TRANSFORM,
    RunJournal,
)
from maltlake.plans.lake import BREWERIES, Dimensions, Lake
from maltlake.plans.silver import build_silver
from maltlake.session import new_timestamped_name
from maltlake.sinks.publish import staged
from maltlake.sinks.tables import publish_json_rows
from maltlake.sources.endpoint import DEFAULT_FETCHER, Fetcher
from maltlake.sources.json_files import JsonLayout, read_whole_files
from maltlake.sources.paging import DEFAULT_POLICY, PagingPolicy

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Source:
    """The data source for a refresh.

    Attributes:
        land: Overwrites the bronze layer at the given path and returns its record count.
        layout: The JSON layout that ``land`` writes.
        schema: The record schema, or ``None`` to infer it from bronze.
    """

    land: Callable[[str], int]
    layout: JsonLayout
    schema: StructType | None = None


@dataclass(frozen=True)
class RefreshReport:
    """Row counts per layer. A layer is published only if its count matches the upstream layer's."""

    bronze_rows: int
    silver_rows: int
    gold_total: int


def create_endpoint_source(
    spark: SparkSession,
    url: str,
    fetcher: Fetcher = DEFAULT_FETCHER,
    schema: StructType | None = None,
) -> Source:
    """Create a source that ingests one full scan of a paginated HTTP endpoint."""
    feed = spark.range(1, numPartitions=1).toDF("scan_id").withColumn("url", F.lit(url))

    def ingest(bronze: str) -> int:
        return ingest_feeds(feed, bronze, fetcher, keep_other_scans=False).records

    return Source(ingest, JsonLayout.ENVELOPES, schema)


def create_scan_source(
    responses: DataFrame,
    policy: PagingPolicy = DEFAULT_POLICY,
    schema: StructType | None = None,
) -> Source:
    """Create a source that ingests the completed scans in a response log."""

    def ingest(bronze: str) -> int:
        return ingest_scans(responses, bronze, policy, keep_other_scans=False).records

    return Source(ingest, JsonLayout.ENVELOPES, schema)


def create_snapshot_source(rows: DataFrame) -> Source:
    """Create a source that ingests an existing snapshot DataFrame."""
    return Source(
        lambda bronze: publish_json_rows(rows, bronze), JsonLayout.LINES, rows.schema
    )


def refresh(
    spark: SparkSession,
    lake: Lake,
    source: Source,
    run_id: str | None = None,
    dimensions: Dimensions = BREWERIES,
    retries: int = STAGE_RETRIES,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> RefreshReport:
    """Overwrite bronze, silver and gold in order. Each stage reads the stored upstream layer.

    A failed stage is retried, and if it still fails the downstream stages do not start. Calling
    again with the same ``run_id``, from any process, resumes at that stage. ``prepare`` may add or
    modify columns between bronze and silver.
    """
    run_id = run_id or new_timestamped_name()
    log.info("Refreshing %s as run %s", lake.root, run_id)
    journal = RunJournal(spark, f"{lake.runs}/{run_id}", retries)

    def transform() -> int:
        return build_silver(
            spark,
            lake.bronze,
            lake.silver,
            source.layout,
            source.schema,
            dimensions,
            expected_rows=bronze_rows,
            prepare=prepare,
        )

    def aggregate() -> int:
        return build_gold(spark, lake.silver, lake.gold, dimensions, silver_rows).total

    bronze_rows = journal.run(INGEST, lambda: source.land(lake.bronze))
    silver_rows = journal.run(TRANSFORM, transform)
    report = RefreshReport(bronze_rows, silver_rows, journal.run(AGGREGATE, aggregate))
    log.info("Finished run %s: %s", run_id, report)
    return report


def refresh_to_latest_snapshot(
    snapshots: DataFrame, lake: Lake, dimensions: Dimensions = BREWERIES
) -> date:
    """Refresh the lake from only the latest ``snapshot_date`` and return that date.

    Each snapshot is complete, so missed days do not need a backfill.
    """
    dates = get_latest_dates(snapshots, "snapshot_date", 1)
    if not dates:
        raise EmptyTableError("There is no snapshot to refresh from")
    latest_df = snapshots.where(F.col("snapshot_date") == dates[0])
    refresh(
        snapshots.sparkSession,
        lake,
        create_snapshot_source(latest_df),
        dimensions=dimensions,
    )
    return dates[0]


def rebuild(
    spark: SparkSession,
    bronze: str,
    lake: Lake,
    packed: bool = False,
    dimensions: Dimensions = BREWERIES,
    schema: StructType | None = None,
) -> RefreshReport:
    """Rebuild silver and gold from the JSON array files at ``bronze``, without reading the source.

    Unreadable files are reported and skipped. The rest are first converted to JSON Lines in a
    staging directory, so even the largest files are splittable in later passes. With ``packed``,
    each file is a row of a Parquet table. Pass a ``schema`` to skip schema inference.
    """
    files = read_whole_files(spark, bronze, packed)
    with staged(spark, lake.silver) as staging:
        count = unpack_arrays(files, staging.path).records
        layout = JsonLayout.ENVELOPES
        return _publish_silver_and_gold(
            spark, staging.path, lake, layout, schema, dimensions, count
        )


def reprocess(
    spark: SparkSession,
    lake: Lake,
    layout: JsonLayout = JsonLayout.ENVELOPES,
    dimensions: Dimensions = BREWERIES,
    schema: StructType | None = None,
) -> RefreshReport:
    """Rebuild missing or stale silver and gold tables from the lake's own bronze layer.

    Use the default ``layout`` for scans and ``LINES`` for snapshots. Bronze is never modified, and
    is read only once if a ``schema`` is given: no lines are skipped, so silver's row count is also
    bronze's. If bronze is missing or empty, this raises without changing anything.
    """
    return _publish_silver_and_gold(
        spark, lake.bronze, lake, layout, schema, dimensions, None
    )


def _publish_silver_and_gold(
    spark: SparkSession,
    bronze: str,
    lake: Lake,
    layout: JsonLayout,
    schema: StructType | None,
    dimensions: Dimensions,
    expected_rows: int | None,
) -> RefreshReport:
    def ensure_category(rows: DataFrame) -> DataFrame:
        return ensure_columns(rows, {dimensions.category: F.lit(None).cast("string")})

    row_count = build_silver(
        spark,
        bronze,
        lake.silver,
        layout,
        schema,
        dimensions,
        expected_rows,
        ensure_category,
    )
    gold_report = build_gold(spark, lake.silver, lake.gold, dimensions, row_count)
    return RefreshReport(row_count, row_count, gold_report.total)

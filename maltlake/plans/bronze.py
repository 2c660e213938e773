"""Bronze layer: raw source records, stored as JSON Lines for parallel reads."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maltlake.errors import ScanFailedError
from maltlake.functions.json_text import split_records
from maltlake.session import new_timestamped_name, releasing_scratch
from maltlake.sinks.publish import staged
from maltlake.sinks.tables import publish_lines, publish_table
from maltlake.sinks.writers import observed, write_lines, write_parquet
from maltlake.sources.endpoint import DEFAULT_FETCHER, Fetcher, fetch_feeds
from maltlake.sources.json_files import read_payloads
from maltlake.sources.paging import DEFAULT_POLICY, PagingPolicy
from maltlake.sources.records import build_envelope, with_record_count
from maltlake.sources.scans import extract_completed_records, compute_scan_outcomes
from maltlake.sources.tables import read_partitioned, read_partitions
from maltlake.storage import Storage

log = logging.getLogger(__name__)

# Schema of the provenance columns on each ingested record.
SCAN_ORIGIN = "scan_id bigint, page int, pos int"

_RECORDS_PER_RUN = 1_000


@dataclass(frozen=True)
class IngestReport:
    """Scan and record counts for one load."""

    completed_scans: int
    failed_scans: int
    records: int


@dataclass(frozen=True)
class UnpackReport:
    """File and record counts from converting JSON array files to JSON Lines."""

    files: int
    unreadable_files: int
    records: int


def ingest_scans(
    responses: DataFrame,
    bronze_path: str,
    policy: PagingPolicy = DEFAULT_POLICY,
    keep_other_scans: bool = True,
) -> IngestReport:
    """Ingest the raw records of every completed scan in a response log.

    A completed scan replaces the bronze records with its ``scan_id``; a failed one changes
    nothing. Each call adds one ``load=`` partition, and rewrites only the earlier loads containing
    a replaced scan. If ``keep_other_scans`` is false, the completed scans overwrite the whole layer,
    and ``ScanFailedError`` is raised if there are none. Every scan's outcome is logged; see
    :func:`read_scan_log`.
    """
    spark = responses.sparkSession
    partition = f"load={new_timestamped_name()}"
    outcomes, num_scans, num_completed = _log_outcomes(
        compute_scan_outcomes(responses, policy), bronze_path, partition
    )
    if not num_completed and not keep_other_scans:
        raise ScanFailedError(
            f"None of {num_scans} scans completed; bronze is unchanged"
        )

    with releasing_scratch(spark), staged(spark, bronze_path) as staging:
        rewritten = (
            _copy_retained_scans(outcomes, bronze_path, staging.path)
            if keep_other_scans
            else []
        )
        num_records = write_lines(
            extract_completed_records(responses, outcomes),
            build_envelope(["scan_id", "page", "pos"]),
            f"{staging.path}/{partition}",
        )
        if keep_other_scans:
            staging.replace_folders(drop=rewritten)
        else:
            staging.replace_table()
    log.info(
        "Landed %d records of %d scans in %s", num_records, num_completed, bronze_path
    )
    return IngestReport(num_completed, num_scans - num_completed, num_records)


def ingest_feeds(
    feeds: DataFrame,
    bronze_path: str,
    fetcher: Fetcher = DEFAULT_FETCHER,
    keep_other_scans: bool = True,
) -> IngestReport:
    """Fetch the live endpoints in a table of ``scan_id, url``, and ingest the completed scans.

    Use a stable ``scan_id`` per feed so that bronze always holds its latest complete scan.
    Request and response metadata is logged; see :func:`read_request_log`.
    """
    responses = fetch_feeds(feeds, fetcher)
    publish_table(
        responses.drop("body"),
        f"{_request_log_path(bronze_path)}/fetch={new_timestamped_name()}",
    )
    return ingest_scans(responses, bronze_path, fetcher.policy, keep_other_scans)


def read_bronze_scans(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Read the records written by :func:`ingest_scans`, as ``scan_id, page, pos, payload``."""
    return read_payloads(spark, bronze_path, SCAN_ORIGIN).drop("load")


def read_scan_log(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Read the outcome of every scan submitted to this bronze layer, with its ``load``."""
    return read_partitioned(spark, _scan_log_path(bronze_path))


def read_request_log(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Read this layer's log of live requests, in the format ``monitoring.source`` reports expect."""
    return read_partitioned(spark, _request_log_path(bronze_path))


def unpack_arrays(files: DataFrame, output_path: str) -> UnpackReport:
    """Convert JSON array files, given as ``file_id, content``, to JSON Lines.

    An array file must be read in full by a single task, but its records are rebalanced across
    write tasks. Files that are not a complete array of objects are skipped and reported.
    """
    is_unreadable = F.col("records").isNull()
    pos = F.col("pos")
    # A file without records keeps one row, so that files can be counted in the write stage.
    exploded = F.posexplode_outer(
        F.when(~is_unreadable, split_records(F.col("content")))
    )
    files = with_record_count(files, "content")
    rows = files.select("file_id", "records", exploded.alias("pos", "payload"))
    rows, observation = observed(
        rows.withColumn("run", F.floor(pos / _RECORDS_PER_RUN)).hint(
            "rebalance", "file_id", "run"
        ),
        files=F.count_if(F.zeroifnull(pos) == 0),
        unreadable=F.count_if(is_unreadable),
        example=F.min(F.when(is_unreadable, F.col("file_id"))),
    )
    num_records = publish_lines(
        rows.where(pos.isNotNull()), build_envelope(["file_id", "pos"]), output_path
    )
    stats = observation.get
    if stats["unreadable"]:
        log.warning(
            "Skipped %d unreadable files, such as %s",
            stats["unreadable"],
            stats["example"],
        )
    return UnpackReport(stats["files"], stats["unreadable"], num_records)


def _scan_log_path(bronze_path: str) -> str:
    return f"{bronze_path.rstrip('/')}_scans"


def _request_log_path(bronze_path: str) -> str:
    return f"{bronze_path.rstrip('/')}_requests"


def _log_outcomes(
    outcomes: DataFrame, bronze_path: str, partition: str
) -> tuple[DataFrame, int, int]:
    """Write a load's outcomes to the scan log; return them with total and completed scan counts."""
    spark = outcomes.sparkSession
    path = f"{_scan_log_path(bronze_path)}/{partition}"
    location = F.format_string("scan %d at page %d", "scan_id", "last_page")
    failure = F.when(~F.col("completed"), location)
    with staged(spark, path) as staging:
        stats = write_parquet(
            outcomes, staging.path, failed=F.count(failure), example=F.min(failure)
        )
        staging.replace_table()
    num_scans = stats["rows"]
    num_failed = stats["failed"]
    if num_failed:
        log.warning(
            "%d of %d scans failed, such as %s", num_failed, num_scans, stats["example"]
        )
    return (
        spark.read.schema(outcomes.schema).parquet(path),
        num_scans,
        num_scans - num_failed,
    )


def _copy_retained_scans(
    outcomes: DataFrame, bronze_path: str, staging_path: str
) -> list[str]:
    """Return the load partitions containing a replaced scan, and copy their other scans to staging.

    Affected loads are identified from the scan log, so fully replaced loads are never read.
    """
    spark = outcomes.sparkSession
    loads = [
        name.removeprefix("load=")
        for name in Storage(spark, bronze_path).names(bronze_path)
    ]
    if not loads:
        return []
    replaced = outcomes.where("completed").select(
        "scan_id", F.lit(True).alias("is_replaced")
    )
    existing = read_partitions(spark, _scan_log_path(bronze_path), "load", loads).where(
        "completed"
    )
    affected = (
        existing.join(replaced, "scan_id", "left")
        .groupBy("load")
        .agg(F.count("*").alias("scans"), F.count("is_replaced").alias("replaced"))
        .where(F.col("replaced") > 0)
        .collect()
    )
    if rewrite_paths := [
        f"{bronze_path}/load={row.load}" for row in affected if row.replaced < row.scans
    ]:
        lines = spark.read.option("basePath", bronze_path).text(rewrite_paths)
        scan_id = F.get_json_object("value", "$.scan_id").cast("bigint")
        retained = lines.withColumn("scan_id", scan_id).join(
            replaced, "scan_id", "anti"
        )
        retained.drop("scan_id").write.partitionBy("load").text(staging_path)
    return [f"load={row.load}" for row in affected]

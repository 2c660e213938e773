"""Run the lake's jobs from a shell or from a scheduler."""

from __future__ import annotations

import argparse
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from maltlake.catalog import get_all_queries, get_query_summary
from maltlake.changes.backfill import backfill
from maltlake.changes.marks import load_new_changes
from maltlake.changes.upsert import merge_changes
from maltlake.errors import DataError, ScanFailedError
from maltlake.plans.compaction import MAX_FILE_ROWS, compact
from maltlake.plans.gold import build_gold
from maltlake.plans.lake import BREWERIES, Dimensions, Lake
from maltlake.plans.refresh import (
    Source,
    create_endpoint_source,
    rebuild,
    create_scan_source,
    refresh,
    reprocess,
    create_snapshot_source,
)
from maltlake.plans.silver import build_silver
from maltlake.schemas.evolution import append_load
from maltlake.session import start_session
from maltlake.sinks.publish import list_expired_versions, restore_previous
from maltlake.sinks.tables import publish_table
from maltlake.sources.endpoint import DEFAULT_FETCHER, Fetcher
from maltlake.sources.json_files import JsonLayout
from maltlake.sources.paging import DEFAULT_POLICY, PagingPolicy
from maltlake.sources.tables import read_parquet
from maltlake.storage import Storage
from maltlake.streaming.activity import count_activity
from maltlake.streaming.alerts import raise_alerts
from maltlake.streaming.landing import (
    CHANGES_SCHEMA,
    RESPONSES_SCHEMA,
    ATTEMPTS_SCHEMA,
    read_lines_stream,
    read_parquet_stream,
)
from maltlake.streaming.lines import append_to_silver, count_into_gold
from maltlake.streaming.listings import count_listings_into_gold, merge_into_listings
from maltlake.streaming.pages import land_pages

_EXPECTED_ERRORS = (DataError, ScanFailedError, FileNotFoundError, FileExistsError)
_PAGING_OPTIONS = {
    "page_size": "records asked for per page",
    "retries": "further tries of a page",
    "backoff": "scale of the seconds between tries",
    "delay": "seconds between pages",
    "timeout": "seconds of silence that end a try",
    "max_wait": "seconds of Retry-After beyond which a scan fails",
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one job. Input that is missing or unfit gives a one-line message and the status 1."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("maltlake").setLevel(logging.INFO)
    spark = start_session(options.command)
    try:
        report = options.job(spark, options)
    except _EXPECTED_ERRORS as error:
        print(f"maltlake {options.command}: {error}", file=sys.stderr)
        return 1
    if report is not None:
        print(report)
    return 0


def _refresh(spark: SparkSession, options: Namespace) -> object:
    """Replace bronze, silver and gold from a source."""
    source = _source(spark, options)
    return refresh(
        spark, Lake(options.lake), source, options.run_id, _get_dimensions(options)
    )


def _rebuild(spark: SparkSession, options: Namespace) -> object:
    """Replace silver and gold from landed JSON array files."""
    shape = (_get_dimensions(options), _parse_schema(options))
    return rebuild(spark, options.bronze, Lake(options.lake), options.packed, *shape)


def _reprocess(spark: SparkSession, options: Namespace) -> object:
    """Replace silver and gold from the lake's own bronze."""
    shape = (_get_dimensions(options), _parse_schema(options))
    return reprocess(spark, Lake(options.lake), options.layout, *shape)


def _bronze(spark: SparkSession, options: Namespace) -> object:
    """Replace a bronze layer from a source."""
    source = _source(spark, options)
    return f"{source.land(options.bronze)} records in the layout {source.layout}"


def _silver(spark: SparkSession, options: Namespace) -> object:
    """Replace a silver table from bronze JSON."""
    shape = (options.layout, _parse_schema(options), _get_dimensions(options))
    return f"{build_silver(spark, options.bronze, options.silver, *shape)} rows"


def _gold(spark: SparkSession, options: Namespace) -> object:
    """Replace a gold table from a silver table."""
    return build_gold(spark, options.silver, options.gold, _get_dimensions(options))


def _load(spark: SparkSession, options: Namespace) -> object:
    """Append to a table the changes that were published since its last load."""
    return load_new_changes(
        read_parquet(spark, options.changes), options.table, options.cutoff
    )


def _append(spark: SparkSession, options: Namespace) -> object:
    """Append JSON Lines to a table, adding and widening its columns as they require."""
    Storage(spark, options.lines).require(options.lines)
    lines = spark.read.text(options.lines).select("value").toDF("payload")
    return append_load(lines, options.table, options.load_no)


def _merge(spark: SparkSession, options: Namespace) -> object:
    """Merge a Parquet table of changes into a silver table."""
    changes = read_parquet(spark, options.changes)
    return f"{len(merge_changes(changes, options.silver, _get_dimensions(options)))} folders changed"


def _backfill(spark: SparkSession, options: Namespace) -> object:
    """Summarize the snapshot dates that a gold history lacks."""
    snapshots = read_parquet(spark, options.snapshots)
    dates = backfill(
        snapshots, options.history, options.redo, dimensions=_get_dimensions(options)
    )
    return f"{len(dates)} dates summarized"


def _compact(spark: SparkSession, options: Namespace) -> object:
    """Rewrite a silver table into the fewest files."""
    folders = compact(spark, options.silver, options.location, options.max_rows)
    return f"{folders.count()} folders are compact"


def _restore(spark: SparkSession, options: Namespace) -> object:
    """Put a table's previous version back."""
    restore_previous(spark, options.table)
    return f"Restored {options.table}"


def _outdated(spark: SparkSession, options: Namespace) -> object:
    """List a table's replaced versions beyond the latest few, one path per line."""
    return "\n".join(list_expired_versions(spark, options.table, options.keep)) or None


def _stream_pages(spark: SparkSession, options: Namespace) -> None:
    """Land in bronze the pages among the responses that arrived since the last run."""
    land_pages(
        read_parquet_stream(spark, options.landing, RESPONSES_SCHEMA),
        options.bronze,
        options.checkpoint,
    )


def _stream_silver(spark: SparkSession, options: Namespace) -> None:
    """Curate the JSON Lines that landed since the last run into silver or the quarantine."""
    lines = read_lines_stream(spark, options.landing)
    append_to_silver(lines, options.silver, options.quarantine, options.checkpoint)


def _stream_gold(spark: SparkSession, options: Namespace) -> None:
    """Add the JSON Lines that landed since the last run to the gold counts."""
    lines = read_lines_stream(spark, options.landing)
    count_into_gold(lines, options.gold, options.checkpoint, _get_dimensions(options))


def _stream_listings(spark: SparkSession, options: Namespace) -> None:
    """Merge the changes that arrived since the last run into the current listings."""
    changes = read_parquet_stream(spark, options.landing, CHANGES_SCHEMA)
    merge_into_listings(
        changes, options.table, options.checkpoint, _get_dimensions(options)
    )


def _stream_listing_counts(spark: SparkSession, options: Namespace) -> None:
    """Shift the gold counts by the changes that arrived since the last run."""
    changes = read_parquet_stream(spark, options.landing, CHANGES_SCHEMA)
    count_listings_into_gold(
        changes, options.gold, options.checkpoint, _get_dimensions(options)
    )


def _stream_activity(spark: SparkSession, options: Namespace) -> None:
    """Count per hour the changes that arrived since the last run, and set late ones aside."""
    changes = read_parquet_stream(spark, options.landing, CHANGES_SCHEMA)
    count_activity(changes, options.hourly, options.late, options.checkpoint)


def _stream_alerts(spark: SparkSession, options: Namespace) -> None:
    """Open and resolve alerts by the tries of the daily job that arrived since the last run."""
    tries = read_parquet_stream(spark, options.landing, ATTEMPTS_SCHEMA)
    raise_alerts(tries, options.alerts, options.notices, options.checkpoint)


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a report or any other ready-made query on a folder of tables."""
    result = get_all_queries()[options.name](spark, options.tables)
    if options.output:
        result = publish_table(result, options.output)
    result.show(truncate=40)


def _source(spark: SparkSession, options: Namespace) -> Source:
    policy = PagingPolicy(**{name: getattr(options, name) for name in _PAGING_OPTIONS})
    if options.url:
        return create_endpoint_source(
            spark, options.url, Fetcher(policy, options.lanes), _parse_schema(options)
        )
    if options.responses:
        return create_scan_source(
            read_parquet(spark, options.responses), policy, _parse_schema(options)
        )
    return create_snapshot_source(read_parquet(spark, options.snapshot))


def _get_dimensions(options: Namespace) -> Dimensions:
    return Dimensions(options.location, options.category, options.measure)


def _parse_schema(options: Namespace) -> StructType | None:
    return StructType.fromDDL(options.schema) if options.schema else None


def _instant(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="maltlake", description=__doc__)
    parser.add_argument(
        "--location", default=BREWERIES.location, help="column that splits silver"
    )
    parser.add_argument(
        "--category", default=BREWERIES.category, help="column that gold counts by"
    )
    parser.add_argument(
        "--measure", default=BREWERIES.measure, help="name of gold's count"
    )
    commands = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)

    def add(job: Callable, *paths: str) -> argparse.ArgumentParser:
        name = job.__name__.removeprefix("_").replace("_", "-")
        command = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(job=job, schema=None)
        for path in paths:
            command.add_argument(path, help="path or URI")
        return command

    daily = add(_refresh, "lake")
    daily.add_argument(
        "--run-id", help="name of the run; repeat it to resume after a failure"
    )
    _add_source_options(daily)
    dumps = add(_rebuild, "bronze", "lake")
    dumps.add_argument(
        "--packed", action="store_true", help="bronze is a Parquet table of files"
    )
    layouts = {"type": JsonLayout, "choices": list(JsonLayout)}
    again = add(_reprocess, "lake")
    again.add_argument("--layout", default=JsonLayout.ENVELOPES, **layouts)
    _add_source_options(add(_bronze, "bronze"))
    silver = add(_silver, "bronze", "silver")
    silver.add_argument("--layout", required=True, **layouts)
    for command in (daily, dumps, again, silver):
        command.add_argument(
            "--schema", help="the records' columns as DDL; saves reading twice"
        )
    add(_gold, "silver", "gold")
    add(_load, "changes", "table").add_argument(
        "--cutoff",
        type=_instant,
        help="latest publication time to load; UTC unless it has a zone",
    )
    add(_append, "lines", "table").add_argument(
        "load_no", type=int, help="rising number"
    )
    add(_merge, "changes", "silver")
    add(_backfill, "snapshots", "history").add_argument(
        "--redo",
        type=date.fromisoformat,
        nargs="+",
        default=(),
        help="dates to summarize again",
    )
    add(_compact, "silver").add_argument("--max-rows", type=int, default=MAX_FILE_ROWS)
    add(_restore, "table")
    add(_outdated, "table").add_argument(
        "--keep", type=int, default=1, help="versions to omit"
    )
    add(_stream_pages, "landing", "bronze", "checkpoint")
    add(_stream_silver, "landing", "silver", "quarantine", "checkpoint")
    add(_stream_gold, "landing", "gold", "checkpoint")
    add(_stream_listings, "landing", "table", "checkpoint")
    add(_stream_listing_counts, "landing", "gold", "checkpoint")
    add(_stream_activity, "landing", "hourly", "late", "checkpoint")
    add(_stream_alerts, "landing", "alerts", "notices", "checkpoint")
    _add_query_subcommands(add(_query))
    return parser


def _add_source_options(command: argparse.ArgumentParser) -> None:
    source = command.add_mutually_exclusive_group(required=True)
    source.add_argument("--url", help="page-numbered HTTP endpoint")
    source.add_argument("--responses", help="Parquet log of recorded responses")
    source.add_argument("--snapshot", help="Parquet table of records")
    command.add_argument(
        "--lanes", type=int, default=DEFAULT_FETCHER.lanes, help="open requests"
    )
    for name, meaning in _PAGING_OPTIONS.items():
        default = getattr(DEFAULT_POLICY, name)
        flag = f"--{name.replace('_', '-')}"
        explanation = f"{meaning} (default {default})"
        command.add_argument(
            flag, type=type(default), default=default, help=explanation
        )


def _add_query_subcommands(command: argparse.ArgumentParser) -> None:
    names = command.add_subparsers(dest="name", metavar="NAME", required=True)
    for name, query in get_all_queries().items():
        named = names.add_parser(
            name, help=get_query_summary(query), description=query.__doc__
        )
        named.add_argument(
            "tables", help="folder that holds the tables as NAME.parquet"
        )
        named.add_argument(
            "--output", help="also publish the whole result here as Parquet"
        )

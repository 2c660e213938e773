"""Tests for daily refresh stage order, retries, resumes and rebuilds. Corrupt files are synthetic."""

from __future__ import annotations

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from maltlake.errors import EmptyTableError, TotalsError
from maltlake.monitoring.runs import reconcile_counts, find_restart_points
from maltlake.plans import refresh as refresh_module
from maltlake.plans.gold import read_gold
from maltlake.plans.journal import STAGES, RunJournal, read_run_log
from maltlake.plans.refresh import (
    RefreshReport,
    rebuild,
    refresh,
    refresh_to_latest_snapshot,
    reprocess,
    create_snapshot_source,
)
from maltlake.sources.json_files import JsonLayout
from maltlake.sources.tables import read_partitioned
from tests.support import (
    to_multiset,
    data_files,
    failing_calls,
    folders,
    staging_folders,
)

EXPECTED_COUNTS = [("micro", "Ohio", 2), ("unknown", "Utah", 1)]


@pytest.fixture
def listings(spark):
    rows = [(1, "micro", "Ohio"), (1, "micro", " Ohio"), (2, None, "Utah")]
    return spark.createDataFrame(rows, "id bigint, brewery_type string, state string")


def get_stage_statuses(spark, lake, run_id: str) -> list[list[str]]:
    journal = RunJournal(spark, f"{lake.runs}/{run_id}")
    return [[attempt["status"] for attempt in journal.tries(stage)] for stage in STAGES]


def land_files(directory: Path, *contents: object) -> str:
    directory.mkdir()
    for index, content in enumerate(contents):
        text = content if isinstance(content, str) else json.dumps(content, indent=2)
        (directory / f"{index}.json").write_text(text)
    return str(directory)


def test_retries_stage_after_first_failure(spark, lake, listings):
    with failing_calls(refresh_module, "build_silver", {1}):
        assert refresh(
            spark, lake, create_snapshot_source(listings), "run"
        ) == RefreshReport(3, 3, 3)
    assert get_stage_statuses(spark, lake, "run") == [
        ["success"],
        ["failed", "success"],
        ["success"],
    ]


def test_run_aborts_after_second_failure_and_resumes_on_restart(spark, lake, listings):
    def inject_write_failure(df):
        return df.withColumn(
            "id", F.when(df.id == 2, F.raise_error("disk full")).otherwise(0)
        )

    with pytest.raises(Exception, match="disk full"):
        refresh(
            spark,
            lake,
            create_snapshot_source(listings),
            "run",
            prepare=inject_write_failure,
        )
    assert get_stage_statuses(spark, lake, "run") == [
        ["success"],
        ["failed", "failed"],
        [],
    ]
    assert not Path(lake.silver).exists() and not Path(lake.gold).exists()
    assert staging_folders(lake.root) == []

    bronze_files = data_files(lake.bronze)
    assert refresh(
        spark, lake, create_snapshot_source(listings), "run"
    ) == RefreshReport(3, 3, 3)
    assert data_files(lake.bronze) == bronze_files
    assert to_multiset(read_gold(spark, lake.gold)) == to_multiset(EXPECTED_COUNTS)


def test_row_count_mismatch_blocks_publish(spark, lake, listings):
    with pytest.raises(TotalsError):
        refresh(
            spark,
            lake,
            create_snapshot_source(listings),
            prepare=lambda df: df.where("id = 1"),
        )
    assert not Path(lake.silver).exists()


def test_empty_snapshot_preserves_silver_and_gold(spark, lake, listings):
    refresh(spark, lake, create_snapshot_source(listings))
    with pytest.raises(EmptyTableError):
        refresh(spark, lake, create_snapshot_source(listings.limit(0)))
    assert folders(lake.silver) == {"state=Ohio", "state=Utah"}
    assert to_multiset(read_gold(spark, lake.gold)) == to_multiset(EXPECTED_COUNTS)


def test_retains_only_latest_snapshot(spark, lake, listings):
    refresh(spark, lake, create_snapshot_source(listings))
    snapshots_df = listings.withColumn(
        "snapshot_date", F.make_date(F.lit(2025), F.lit(3), "id")
    )
    assert refresh_to_latest_snapshot(snapshots_df, lake) == date(2025, 3, 2)
    assert folders(lake.silver) == {"state=Utah"}
    assert to_multiset(read_gold(spark, lake.gold)) == to_multiset(
        [("unknown", "Utah", 1)]
    )


def test_rebuild_merges_schemas_and_logs_unreadable_files(
    spark, lake, tmp_path, caplog
):
    first = [{"brewery_type": "micro", "state": 1, "lat": 1.5, "geo": {"x": 1, "X": 2}}]
    second = [{"state": 1.5, "State": "other", "lat": "", "a.b": None}, {}]
    bronze_path = land_files(
        tmp_path / "raw", first, second, json.dumps(first * 2)[:-9], []
    )

    assert rebuild(spark, bronze_path, lake) == RefreshReport(3, 3, 3)
    assert "1 unreadable files" in caplog.text and "2.json" in caplog.text
    silver_df = read_partitioned(spark, lake.silver)
    assert to_multiset(
        silver_df.select("state", "State_", "lat", "geo.X_")
    ) == to_multiset(
        [
            ("1", None, 1.5, 2),
            ("1.5", "other", None, None),
            ("Unknown", None, None, None),
        ]
    )
    assert staging_folders(lake.root) == []


def test_rebuild_without_records_publishes_nothing(spark, lake, tmp_path):
    with pytest.raises(EmptyTableError):
        rebuild(spark, land_files(tmp_path / "raw", [], "[{"), lake)
    assert not Path(lake.silver).exists()


def test_reprocess_updates_stale_lake_without_rewriting_bronze(spark, lake, listings):
    refresh(spark, lake, create_snapshot_source(listings.limit(1)))
    create_snapshot_source(listings).land(lake.bronze)
    bronze_files = data_files(lake.bronze)
    assert reprocess(spark, lake, JsonLayout.LINES) == RefreshReport(3, 3, 3)
    assert to_multiset(read_gold(spark, lake.gold)) == to_multiset(EXPECTED_COUNTS)
    assert data_files(lake.bronze) == bronze_files


def test_reprocess_rejects_missing_or_empty_bronze(spark, lake, listings):
    with pytest.raises(FileNotFoundError):
        reprocess(spark, lake)
    create_snapshot_source(listings.limit(0)).land(lake.bronze)
    with pytest.raises(EmptyTableError):
        reprocess(spark, lake)
    assert not Path(lake.silver).exists() and not Path(lake.gold).exists()


def test_run_log_identifies_restart_point(spark, lake, listings):
    def drop_one_row(df):
        return df.limit(2)

    with pytest.raises(TotalsError):
        refresh(
            spark,
            lake,
            create_snapshot_source(listings),
            "monday",
            prepare=drop_one_row,
        )
    restart_points_df = find_restart_points(read_run_log(spark, lake.runs)).drop(
        "run_date"
    )
    assert to_multiset(restart_points_df) == to_multiset(
        [(0, "transform_silver", 2, True)]
    )

    refresh(spark, lake, create_snapshot_source(listings), "monday")
    attempts_df = read_run_log(spark, lake.runs, feed_id=5)
    assert find_restart_points(attempts_df).isEmpty()
    assert to_multiset(reconcile_counts(attempts_df).drop("run_date")) == to_multiset(
        [(5, 3, 3, 3, "balanced")]
    )

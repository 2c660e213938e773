"""End-to-end CLI tests. The records and malformed lines are synthetic."""

from __future__ import annotations

import json
import shutil
from pathlib import Path

import pytest

from maltlake.catalog import get_all_queries, get_query_summary
from maltlake.changes import queries as changes
from maltlake.changes.backfill import read_history
from maltlake.changes.marks import read_loaded_changes
from maltlake.cli import main
from maltlake.plans.gold import read_gold
from maltlake.plans.queries import GOLD_FROM_SCANS_SQL
from maltlake.reports.queries import SUBTOTALS_SQL
from maltlake.sources.tables import read_partitioned, table_path
from maltlake.streaming.queries import GOLD_FROM_CHANGES_SQL
from tests.support import assert_matches_sql, to_multiset


def run(*args: object) -> None:
    assert main(list(map(str, args))) == 0


def test_missing_path_reports_error_and_writes_nothing(spark, lake, capsys):
    assert main(["rebuild", f"{lake.root}/nowhere", lake.root]) == 1
    assert "Nothing is stored at" in capsys.readouterr().err
    assert not Path(lake.root).exists()


def test_stages_accept_custom_column_names(spark, lake, tmp_path):
    bronze_path = tmp_path / "raw.json"
    bronze_path.write_text(
        json.dumps([{"kind": "inn", "town": "a/b"}, {"town": None}], indent=4)
    )
    column_args = ["--location", "town", "--category", "kind", "--measure", "n"]
    run(*column_args, "silver", bronze_path, lake.silver, "--layout", "arrays")
    run(*column_args, "gold", lake.silver, lake.gold)
    assert [row.asDict() for row in spark.read.parquet(lake.gold).collect()] == [
        {"kind": "inn", "town": "a_b", "n": 1},
        {"kind": "unknown", "town": "Unknown", "n": 1},
    ]


def test_running_stages_individually_matches_daily_job(spark, lake, odd_tables):
    run("bronze", lake.bronze, "--responses", table_path(odd_tables, "api_responses"))
    run("silver", lake.bronze, lake.silver, "--layout", "envelopes")
    run("gold", lake.silver, lake.gold)
    assert_matches_sql(read_gold(spark, lake.gold), odd_tables, GOLD_FROM_SCANS_SQL)


def test_reprocess_uses_explicit_schema(spark, lake, odd_tables):
    run("bronze", lake.bronze, "--responses", table_path(odd_tables, "api_responses"))
    run("reprocess", lake.root, "--schema", "brewery_type string, state string")
    assert read_partitioned(spark, lake.silver).columns == ["brewery_type", "state"]
    assert_matches_sql(read_gold(spark, lake.gold), odd_tables, GOLD_FROM_SCANS_SQL)


def test_merge_and_compact_succeed_after_refresh(spark, lake, odd_tables, capsys):
    run("refresh", lake.root, "--snapshot", table_path(odd_tables, "breweries"))
    assert "gold_total=430" in capsys.readouterr().out
    run("merge", table_path(odd_tables, "brewery_changes"), lake.silver)
    run("compact", lake.silver)
    columns = ("id", "name", "brewery_type", "city", "state", "updated_at")
    silver_df = read_partitioned(spark, lake.silver).select(*columns)
    assert_matches_sql(silver_df, odd_tables, changes.MERGED_SILVER_SQL)


def test_changes_are_loaded_up_to_utc_cutoff(spark, lake, odd_tables):
    feed_path = table_path(odd_tables, "brewery_changes")
    run("load", feed_path, lake.bronze, "--cutoff", "2025-03-08")
    loaded_df = read_loaded_changes(spark, lake.bronze).select("change_id")
    first_run_sql = (
        f"SELECT change_id FROM ({changes.LOADED_CHANGES_SQL}) WHERE run_no = 1"
    )
    assert_matches_sql(loaded_df, odd_tables, first_run_sql)


def test_backfill_reprocesses_requested_dates(spark, lake, odd_tables, capsys):
    snapshots_path = table_path(odd_tables, "brewery_snapshots")
    run("backfill", snapshots_path, lake.gold)
    run("backfill", snapshots_path, lake.gold, "--redo", "2025-03-02")
    assert capsys.readouterr().out.splitlines() == [
        "7 dates summarized",
        "1 dates summarized",
    ]
    assert_matches_sql(
        read_history(spark, lake.gold), odd_tables, changes.GOLD_HISTORY_SQL
    )


def test_each_stream_run_processes_only_new_files(spark, lake, tmp_path):
    landing_dir = tmp_path / "landing"
    for day, text in enumerate(
        ['{"state":"Ohio"}\n{"state":\n', '{"state":" Ohio"}\n']
    ):
        (landing_dir / str(day)).mkdir(parents=True)
        (landing_dir / str(day) / "lines.jsonl").write_text(text)
        run(
            "stream-silver",
            landing_dir,
            lake.silver,
            lake.quarantine,
            tmp_path / "silver-progress",
        )
        run("stream-gold", landing_dir, lake.gold, tmp_path / "gold-progress")

    assert to_multiset(read_partitioned(spark, lake.silver).select("state")) == {
        ("Ohio",): 2
    }
    assert to_multiset(spark.read.parquet(lake.quarantine).select("payload")) == {
        ('{"state":',): 1
    }
    assert to_multiset(read_gold(spark, lake.gold)) == {("unknown", "Ohio", 2): 1}


def test_change_stream_reads_files_with_declared_schema(
    spark, lake, odd_tables, tmp_path
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    shutil.copy(table_path(odd_tables, "brewery_changes"), landing_dir)
    run("stream-listing-counts", landing_dir, lake.gold, tmp_path / "progress")
    assert_matches_sql(read_gold(spark, lake.gold), odd_tables, GOLD_FROM_CHANGES_SQL)


def test_query_prints_and_writes_results(spark, lake, odd_tables, capsys):
    run("query", "gold_subtotals", odd_tables, "--output", lake.gold)
    assert "group_count" in capsys.readouterr().out
    assert_matches_sql(spark.read.parquet(lake.gold), odd_tables, SUBTOTALS_SQL)


def test_help_lists_every_query_with_summary(capsys, monkeypatch):
    monkeypatch.setenv("COLUMNS", "200")
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and get_query_summary(query) in help_text
        for name, query in get_all_queries().items()
    )

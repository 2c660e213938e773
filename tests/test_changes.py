"""Incremental jobs rewrite only changed data, are idempotent and recover from interruptions."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta
from itertools import pairwise, product
from random import Random

import pytest
from pyspark.sql import functions as F

from maltlake.changes import backfill as backfill_module
from maltlake.changes.backfill import backfill, read_history
from maltlake.changes.gold_update import update_gold
from maltlake.changes.history import build_listing_versions
from maltlake.changes.marks import load_new_changes, read_loaded_changes
from maltlake.changes.partitions import refresh_partitions
from maltlake.changes.snapshots import diff_snapshots
from maltlake.changes.upsert import merge_changes
from maltlake.errors import EmptyTableError, PartitionKeyError, SchemaConflictError
from maltlake.plans.gold import build_gold, read_gold
from maltlake.plans.silver import publish_silver
from maltlake.sinks.writers import write_partitioned
from maltlake.sources.tables import read_partitioned
from tests.support import (
    to_multiset,
    data_files,
    failing_calls,
    inject_rename_failures,
    folders,
)


def day(day_of_month: int) -> datetime:
    return datetime(2025, 3, day_of_month, tzinfo=UTC)


def create_changes_df(spark, *changes: tuple):
    """Build a change feed from ``(id, op, updated_day, state)``, published on successive days."""
    rows = [
        (change_id, listing_id, op, day(updated_day), day(change_id), "micro", state)
        for change_id, (listing_id, op, updated_day, state) in enumerate(changes, 1)
    ]
    time_fields = "updated_at timestamp, published_at timestamp"
    schema = f"change_id bigint, id bigint, op string, {time_fields}, brewery_type string, state string"
    return spark.createDataFrame(rows, schema)


def create_listings_df(spark, *listings: tuple):
    rows = [(listing_id, "micro", day(5), state) for listing_id, state in listings]
    schema = "id bigint, brewery_type string, updated_at timestamp, state string"
    return spark.createDataFrame(rows, schema)


def read_silver_rows(spark, silver_path: str):
    return to_multiset(read_partitioned(spark, silver_path).select("id", "state"))


BEFORE = [(1, "Iowa"), (2, "Ohio"), (2, "Ohio"), (3, "Ohio"), (4, "a=b")]
AFTER = [(1, "Iowa"), (2, "Utah"), (3, "Ohio"), (5, "Ohio")]


@pytest.fixture
def silver(spark, lake) -> str:
    publish_silver(create_listings_df(spark, *BEFORE), lake.silver)
    return lake.silver


@pytest.fixture
def batch(spark):
    return create_changes_df(
        spark,
        (1, "delete", 4, None),
        (2, "update", 7, " Utah"),
        (2, "delete", 6, None),
        (4, "delete", 5, None),
        (5, "update", 1, "Ohio"),
    )


def test_merge_rewrites_only_changed_partitions(spark, silver, batch):
    unchanged_files = data_files(f"{silver}/state=Iowa")
    assert merge_changes(batch, silver) == ["Ohio", "Utah", "a=b"]
    assert read_silver_rows(spark, silver) == to_multiset(AFTER)
    assert folders(silver) == {"state=Iowa", "state=Ohio", "state=Utah"}
    assert data_files(f"{silver}/state=Iowa") == unchanged_files

    merge_changes(batch, silver)
    assert merge_changes(batch.limit(0), silver) == []
    assert read_silver_rows(spark, silver) == to_multiset(AFTER)


def test_merge_rewrites_only_files_with_updated_or_deleted_rows(spark, silver):
    state = "é +%20#"
    write_partitioned(
        create_listings_df(spark, (6, state), (7, state)), silver, "state", append=True
    )
    earlier_files = data_files(silver)
    write_partitioned(
        create_listings_df(spark, (8, "Ohio"), (9, state)), silver, "state", append=True
    )
    unaffected_files = data_files(silver) - earlier_files

    changes = [
        (2, "update", 7, state),
        (4, "delete", 7, None),
        (6, "update", 7, "Iowa"),
    ]
    merge_changes(create_changes_df(spark, *changes), silver)
    assert read_silver_rows(spark, silver) == to_multiset(
        [
            (1, "Iowa"),
            (6, "Iowa"),
            (3, "Ohio"),
            (8, "Ohio"),
            (2, state),
            (7, state),
            (9, state),
        ]
    )
    assert len(folders(silver)) == 3
    assert unaffected_files <= data_files(silver)


def test_failed_merge_leaves_table_unchanged(spark, silver):
    with pytest.raises(PartitionKeyError):
        merge_changes(create_changes_df(spark, (2, "update", 9, "x" * 250)), silver)
    assert read_silver_rows(spark, silver) == to_multiset(BEFORE)


def test_incremental_updates_reject_conflicting_column_types(spark, silver, batch):
    string_cast = {"updated_at": F.col("updated_at").cast("string")}
    with pytest.raises(
        SchemaConflictError, match="updated_at as timestamp, not string"
    ):
        merge_changes(batch.withColumns(string_cast), silver)
    with pytest.raises(SchemaConflictError):
        refresh_partitions(
            create_listings_df(spark, *AFTER).withColumns(string_cast), silver
        )
    assert read_silver_rows(spark, silver) == to_multiset(BEFORE)


@pytest.mark.parametrize("move", [2, 3, 4])
def test_interrupted_merge_completes_on_rerun(spark, silver, batch, move):
    with inject_rename_failures(range(move, 99)), pytest.raises(
        OSError, match="refused"
    ):
        merge_changes(batch, silver)
    merge_changes(batch, silver)
    assert read_silver_rows(spark, silver) == to_multiset(AFTER)


def test_merge_inserts_into_table_emptied_by_deletes(spark, silver):
    deletes = ((listing_id, "delete", 9, None) for listing_id in range(5))
    merge_changes(create_changes_df(spark, *deletes), silver)
    assert folders(silver) == set()
    merge_changes(create_changes_df(spark, (1, "insert", 10, "Utah")), silver)
    assert read_silver_rows(spark, silver) == to_multiset([(1, "Utah")])


def test_gold_update_matches_full_rebuild_and_is_idempotent(spark, lake, silver, batch):
    build_gold(spark, silver, lake.gold)
    listings_df = read_partitioned(spark, silver)
    first_df, replay_df = (
        update_gold(listings_df, batch, lake.gold, "monday") for _ in range(2)
    )
    merge_changes(batch, silver)
    build_gold(spark, silver, f"{lake.root}/recount")

    assert to_multiset(read_gold(spark, lake.gold)) == to_multiset(
        read_gold(spark, f"{lake.root}/recount")
    )
    assert ("micro", "a=b", 1, 1, 0, 0) in to_multiset(first_df)
    assert set(to_multiset(replay_df.select("removed", "added"))) == {(0, 0)}


def test_gold_skips_applied_batches_until_rebuilt(spark, lake, silver, batch):
    def try_apply_batch(batch_id: str, changes_df=batch) -> bool:
        deltas_df = update_gold(
            read_partitioned(spark, silver), changes_df, lake.gold, batch_id
        )
        return not deltas_df.where("added > 0").isEmpty()

    build_gold(spark, silver, lake.gold)
    assert (
        try_apply_batch("a/1")
        and not try_apply_batch("b", batch.limit(0))
        and not try_apply_batch("a/1")
    )
    build_gold(spark, silver, lake.gold)
    assert try_apply_batch("a/1")


def test_refresh_rewrites_only_changed_partitions(spark, silver):
    unchanged_files = data_files(f"{silver}/state=Iowa")
    new_rows = [(1, "Iowa"), (2, "Ohio"), (3, "Ohio"), (3, "Ohio"), (4, "Utah")]
    assert to_multiset(
        refresh_partitions(create_listings_df(spark, *new_rows), silver)
    ) == to_multiset(
        [
            ("Iowa", "keep", 1, 1),
            ("Ohio", "rewrite", 3, 3),
            ("Utah", "create", 0, 1),
            ("a=b", "drop", 1, 0),
        ]
    )
    assert read_silver_rows(spark, silver) == to_multiset(new_rows)
    assert data_files(f"{silver}/state=Iowa") == unchanged_files


def test_refresh_rewrites_partition_despite_checksum_collision(spark, silver):
    new_rows = [
        (9, state) if listing_id == 2 else (listing_id, state)
        for listing_id, state in BEFORE
    ]
    assert ("Ohio", "rewrite", 3, 3) in to_multiset(
        refresh_partitions(create_listings_df(spark, *new_rows), silver)
    )
    assert read_silver_rows(spark, silver) == to_multiset(new_rows)


@pytest.mark.parametrize("move", [2, 4])
def test_interrupted_refresh_completes_on_rerun(spark, silver, move):
    with inject_rename_failures(range(move, 99)), pytest.raises(
        OSError, match="refused"
    ):
        refresh_partitions(create_listings_df(spark, *AFTER), silver)
    refresh_partitions(create_listings_df(spark, *AFTER), silver)
    assert read_silver_rows(spark, silver) == to_multiset(AFTER)


def test_refresh_creates_missing_table_and_rejects_empty_snapshot(spark, lake):
    refresh_partitions(create_listings_df(spark, *AFTER), lake.silver)
    with pytest.raises(EmptyTableError):
        refresh_partitions(create_listings_df(spark), lake.silver)
    assert read_silver_rows(spark, lake.silver) == to_multiset(AFTER)


@pytest.mark.parametrize("move", [1, 2])
def test_load_interrupted_before_watermark_commit_creates_no_duplicates(
    spark, batch, tmp_path, move
):
    target_path = str(tmp_path / "loaded")
    feed_df = batch.union(batch)
    load_new_changes(feed_df, target_path, cutoff=day(2))
    with inject_rename_failures({move}), pytest.raises(OSError, match="refused"):
        load_new_changes(feed_df, target_path)
    retry_run = load_new_changes(feed_df, target_path)
    noop_run = load_new_changes(feed_df, target_path)

    assert (retry_run.changes, noop_run.changes, noop_run.mark) == (
        3,
        0,
        retry_run.mark,
    )
    assert to_multiset(
        read_loaded_changes(spark, target_path).select("change_id", "run_no", "late")
    ) == to_multiset(
        [(1, 1, False), (2, 1, False), (3, 2, False), (4, 2, False), (5, 2, True)]
    )


def test_backfill_skips_completed_dates_and_reprocesses_only_requested_dates(
    spark, tmp_path
):
    history_path = str(tmp_path / "history")
    dates = [date(2025, 3, n) for n in (1, 2, 4)]
    schema = "snapshot_date date, brewery_type string, state string"
    snapshots_df = spark.createDataFrame(
        [(snapshot_date, None, " Ohio") for snapshot_date in dates], schema
    )
    with failing_calls(backfill_module, "write_partitioned", {2}), pytest.raises(
        OSError
    ):
        backfill(snapshots_df, history_path, dates_per_step=2)
    assert backfill(snapshots_df, history_path) == dates[2:]

    assert (
        backfill(snapshots_df.union(snapshots_df), history_path, redo=dates[:1])
        == dates[:1]
    )
    assert to_multiset(read_history(spark, history_path)) == to_multiset(
        [
            (snapshot_date, "unknown", "Ohio", count)
            for snapshot_date, count in zip(dates, (2, 1, 1))
        ]
    )


def test_scd2_versions_open_on_change_and_close_on_delete(spark):
    feed_df = create_changes_df(
        spark,
        (1, "delete", 1, None),
        (1, "insert", 2, None),
        (1, "update", 3, None),
        (1, "update", 4, "overruled by the next change"),
        (1, "update", 4, "Ohio"),
        (1, "delete", 5, None),
        (1, "delete", 6, None),
        (1, "update", 7, "Ohio"),
    )
    versions_df = build_listing_versions(feed_df, ["state"])
    assert to_multiset(
        versions_df.selectExpr("version", "state", "day(valid_from)", "day(valid_to)")
    ) == to_multiset([(1, None, 2, 4), (2, "Ohio", 4, 5), (3, "Ohio", 7, None)])


def test_snapshot_diff_handles_dates_spanning_multiple_bitmasks(spark):
    rng = Random(5)
    dates = [
        date(2024, 1, 1) + timedelta(days)
        for days in sorted(rng.sample(range(400), 140))
    ]
    names_by_key = {
        (snapshot_date, listing_id): set()
        for snapshot_date in dates
        for listing_id in range(1, 9)
    }
    rows = [(snapshot_date, 0, "always there") for snapshot_date in dates]
    for (snapshot_date, listing_id), names in names_by_key.items():
        for name in rng.choices([None, "", "Oar"], [1, 1, 6], k=rng.randrange(3)):
            names.add(name)
            rows.append((snapshot_date, listing_id, name))

    expected = []
    for (prev_date, curr_date), listing_id in product(pairwise(dates), range(1, 9)):
        prev_names = names_by_key[prev_date, listing_id]
        curr_names = names_by_key[curr_date, listing_id]
        if prev_names != curr_names:
            change_type = (
                "added"
                if not prev_names
                else "removed" if not curr_names else "changed"
            )
            expected.append((curr_date, listing_id, prev_date, change_type))
    snapshots_df = spark.createDataFrame(
        rows, "snapshot_date date, id bigint, name string"
    )
    assert to_multiset(diff_snapshots(snapshots_df, ["name"])) == to_multiset(expected)

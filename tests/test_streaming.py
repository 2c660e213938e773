"""Test that streaming results are independent of batching, arrival order and failures.

Malformed lines are synthetic.
"""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from maltlake.plans.compaction import compact
from maltlake.plans.gold import read_gold
from maltlake.sinks.publish import read_table_metadata
from maltlake.sources.records import LISTING_FIELDS
from maltlake.sources.tables import read_partitioned, read_table
from maltlake.streaming import (
    activity,
    alerts,
    batches,
    lines,
    listings,
    pages,
    queries,
)
from maltlake.streaming.landing import CHANGES_SCHEMA, read_parquet_stream
from maltlake.streaming.replay import replay_in_batches
from tests.support import (
    assert_matches_sql,
    to_multiset,
    data_files,
    failing_calls,
    inject_rename_failures,
)

LINE_SCHEMA = "line_id bigint, payload string"


@pytest.fixture
def places(tmp_path) -> tuple[str, str, str]:
    """Return the landing, output and checkpoint paths."""
    return tuple(str(tmp_path / name) for name in ("landing", "output", "checkpoint"))


@pytest.fixture
def twice(monkeypatch):
    """Return a runner that fails a job between write and commit, then reruns it to replay the batch."""

    def run_with_replay(module, job, *job_args) -> None:
        def run_failing_batches(stream, process_batch, *args, **kwargs):
            def process_then_fail(batch_df, batch_id):
                process_batch(batch_df, batch_id)
                raise OSError("killed before the commit")

            batches.run_batches(stream, process_then_fail, *args, **kwargs)

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="killed"
        ):
            patch.setattr(module, "run_batches", run_failing_batches)
            job(*job_args)
        job(*job_args)

    return run_with_replay


def replay_shuffled_changes(spark, tables_dir: str, landing_path: str):
    """Replay change events out of order, with duplicates spread across micro-batches."""
    changes_df = read_table(spark, tables_dir, "brewery_changes")
    return replay_in_batches(
        changes_df, F.hash("_metadata.row_index"), landing_path, waves=4
    )


def create_lines_df(spark, *payloads: str):
    df = spark.createDataFrame(list(enumerate(payloads)), LINE_SCHEMA)
    return df.withColumn("landed_at", F.timestamp_seconds("line_id"))


def test_listings_merge_is_idempotent_on_batch_replay(spark, odd_tables, places, twice):
    landing_path, table_path, checkpoint = places
    for stream in replay_shuffled_changes(spark, odd_tables, landing_path):
        twice(listings, listings.merge_into_listings, stream, table_path, checkpoint)

    columns = ("id", "change_id", *LISTING_FIELDS, "updated_at")
    current_df = listings.read_listings(spark, table_path).select(*columns)
    assert_matches_sql(current_df, odd_tables, queries.CURRENT_LISTINGS_SQL)


def test_plain_parquet_read_returns_one_row_per_active_listing_after_each_batch(
    spark, places
):
    landing_path, table_path, checkpoint = places
    # Per batch: changes as (id, op, change_id), then the expected {id: change_id} of active
    # listings. change_id is also the update time in seconds.
    batch_cases = [
        ([(1, "delete", 5)], {}),
        ([(1, "update", 4), (2, "insert", 1), (3, "insert", 1)], {2: 1, 3: 1}),
        ([(2, "update", 2)], {2: 2, 3: 1}),
        ([(1, "update", 6), (2, "delete", 3), (3, "delete", 0)], {1: 6, 3: 1}),
        ([(1, "delete", 7), (3, "delete", 7)], {}),
    ]
    batch_files = []
    for batch_index, (changes, expected) in enumerate(batch_cases):
        spark.createDataFrame(
            changes, "id bigint, op string, change_id bigint"
        ).withColumns(
            {"updated_at": F.timestamp_seconds("change_id"), "state": F.lit("Ohio")}
        ).write.parquet(
            f"{landing_path}/{batch_index}"
        )
        stream = read_parquet_stream(spark, landing_path, CHANGES_SCHEMA)
        listings.merge_into_listings(
            stream, table_path, checkpoint, id_folders=1_000 + batch_index
        )
        current_df = spark.read.parquet(table_path)
        assert to_multiset(current_df.select("id", "change_id")) == to_multiset(
            [*expected.items()]
        )
        batch_files.append(
            dict(current_df.select("id", "_metadata.file_path").collect())
        )
    assert (
        batch_files[1][3] == batch_files[2][3]
        and batch_files[1][2] != batch_files[2][2]
    )


def test_gold_from_changes_is_idempotent_on_batch_replay(
    spark, odd_tables, places, twice
):
    landing_path, gold_path, checkpoint = places
    for stream in replay_shuffled_changes(spark, odd_tables, landing_path):
        for step in ("publish_counts", "write_partitioned"):
            with failing_calls(listings, step, {1}), pytest.raises(
                StreamingQueryException
            ):
                listings.count_listings_into_gold(stream, gold_path, checkpoint)
        twice(
            listings, listings.count_listings_into_gold, stream, gold_path, checkpoint
        )
    assert_matches_sql(
        read_gold(spark, gold_path), odd_tables, queries.GOLD_FROM_CHANGES_SQL
    )


def test_activity_aggregation_is_idempotent_on_batch_replay(
    spark, odd_tables, places, twice
):
    landing_path, output_path, checkpoint = places
    paths = (f"{output_path}/hourly", f"{output_path}/late", checkpoint)
    for stream in replay_shuffled_changes(spark, odd_tables, landing_path):
        with failing_calls(activity, "publish_table", {2}), pytest.raises(
            StreamingQueryException
        ):
            activity.count_activity(stream, *paths)
        twice(activity, activity.count_activity, stream, *paths)

    assert_matches_sql(
        spark.read.parquet(paths[0]), odd_tables, queries.HOURLY_ACTIVITY_SQL
    )
    assert_matches_sql(
        spark.read.parquet(paths[1]).drop("batch"),
        odd_tables,
        "SELECT DISTINCT * FROM brewery_changes WHERE published_at > updated_at + INTERVAL 24 HOUR",
    )


def test_alerts_span_batches_and_notify_exactly_once(spark, places, twice):
    landing_path, output_path, checkpoint = places
    paths = (f"{output_path}/alerts", f"{output_path}/notices", checkpoint)
    # Three batches of (try_number, status).
    attempts = [(1, "failed"), (2, None), (1, "failed")]
    attempts += [(2, "Success"), (1, "success"), (1, "failed")]
    attempts += [(3, "failed"), (4, "success"), (2, "failed")]
    attempts_df = spark.createDataFrame(
        [
            (task_run_id, 7, "load", *attempt)
            for task_run_id, attempt in enumerate(attempts)
        ],
        "task_run_id bigint, feed_id bigint, task string, try_number int, status string",
    ).withColumn("started_at", F.timestamp_seconds("task_run_id"))
    attempts_df = attempts_df.withColumn("run_date", F.to_date("started_at"))
    for stream in replay_in_batches(attempts_df, F.col("task_run_id"), landing_path):
        with failing_calls(alerts, "write_parquet", {2}), pytest.raises(
            StreamingQueryException
        ):
            alerts.raise_alerts(stream, *paths)
        twice(alerts, alerts.raise_alerts, stream, *paths)

    alerts_df = alerts.read_alerts(spark, paths[0])
    assert to_multiset(
        alerts_df.select("task_run_id", F.unix_seconds("resolved_at"), "failed_tries")
    ) == to_multiset([(1, 4, 3), (6, 7, 1), (8, None, 1)])
    assert to_multiset(
        spark.read.parquet(paths[1]).select("batch", "task_run_id", "event")
    ) == to_multiset(
        [(0, 1, "opened"), (2, 6, "opened"), (2, 8, "opened")]
        + [(1, 1, "resolved"), (2, 6, "resolved")]
    )


def test_page_ingestion_is_idempotent_on_batch_replay(spark, places, twice):
    landing_path, bronze_path, checkpoint = places
    responses_df = spark.createDataFrame(
        [
            (1, 7, 1, 200, '[{"id":'),
            (2, 7, 2, 200, "[]"),
            (3, 7, 1, 200, '[{"id":1},{"id":1}]'),
            (4, 7, 1, 200, '[{"id":2}]'),
            (5, 7, 1, 200, '[{"id":3}]'),
            (6, 7, 2, 200, '[{"id":4}]'),
        ],
        "response_id bigint, scan_id bigint, page int, status int, body string",
    )
    for stream in replay_in_batches(responses_df, F.col("response_id"), landing_path):
        twice(pages, pages.land_pages, stream, bronze_path, checkpoint)
    assert to_multiset(pages.read_bronze_pages(spark, bronze_path)) == to_multiset(
        [(7, 1, 0, 3, '{"id":1}'), (7, 1, 1, 3, '{"id":1}')]
    )


def test_gold_updates_after_each_batch_and_counts_skipped_lines_once(
    spark, places, twice
):
    landing_path, gold_path, checkpoint = places
    lines_df = create_lines_df(
        spark, "{", "[]", '{"state":"Ohio"}', "", '{"state":"Ohio "}', "{}"
    )
    batch_results = []
    for stream in replay_in_batches(lines_df, F.col("line_id"), landing_path):
        twice(lines, lines.count_into_gold, stream, gold_path, checkpoint)
        counts = dict(read_gold(spark, gold_path).drop("brewery_type").collect())
        batch_results.append(
            (counts, read_table_metadata(spark, gold_path)["skipped_lines"])
        )
    assert batch_results == [({}, 2), ({"Ohio": 1}, 3), ({"Ohio": 2, "Unknown": 1}, 3)]


def test_routes_lines_to_silver_or_quarantine_exactly_once(spark, lake, places):
    landing_path, _, checkpoint = places
    long_state = '{"state":"' + "é" * 125 + '"}'
    lines_df = create_lines_df(
        spark, '{"state":"01"}', '{"state":', '{"state":1}', long_state
    )
    for stream in replay_in_batches(lines_df, F.col("line_id"), landing_path, waves=2):
        for _ in range(2):
            lines.append_to_silver(stream, lake.silver, lake.quarantine, checkpoint)

    silver_df = spark.read.schema("line_id bigint, state string").parquet(lake.silver)
    assert to_multiset(silver_df) == to_multiset([(0, "01"), (2, "1")])
    assert to_multiset(
        spark.read.parquet(lake.quarantine).select("payload", "reason")
    ) == to_multiset([('{"state":', "malformed"), (long_state, "long_state")])


@pytest.mark.parametrize("move", [1, 3])
def test_interrupted_append_recovers_without_data_loss_or_duplicates(
    spark, lake, places, twice, move
):
    landing_path, _, checkpoint = places
    paths = (lake.silver, lake.quarantine, checkpoint)
    lines_df = create_lines_df(
        spark, *['{"state":"Ohio"}', '{"state":"Utah"}', "{"] * 2
    )
    for stream in replay_in_batches(lines_df, F.col("line_id"), landing_path, waves=2):
        with inject_rename_failures(range(move, 99)), pytest.raises(
            StreamingQueryException
        ):
            lines.append_to_silver(stream, *paths)
        twice(lines, lines.append_to_silver, stream, *paths)

    silver_df = read_partitioned(spark, lake.silver).select("line_id", "state")
    assert to_multiset(silver_df) == to_multiset(
        [(0, "Ohio"), (1, "Utah"), (3, "Ohio"), (4, "Utah")]
    )
    assert to_multiset(
        spark.read.parquet(lake.quarantine).select("line_id")
    ) == to_multiset([(2,), (5,)])


def test_streamed_silver_can_be_compacted_between_runs(spark, lake, places):
    landing_path, _, checkpoint = places
    for stream in replay_in_batches(
        create_lines_df(spark, *['{"state":"Ohio"}'] * 3),
        F.col("line_id"),
        landing_path,
    ):
        lines.append_to_silver(stream, lake.silver, lake.quarantine, checkpoint)
        compact(spark, lake.silver, "state")

    assert len(data_files(lake.silver)) == 1
    assert to_multiset(
        read_partitioned(spark, lake.silver).select("line_id")
    ) == to_multiset([(0,), (1,), (2,)])


def test_failed_batch_leaves_table_unchanged(spark, odd_tables, places):
    landing_path, table_path, checkpoint = places
    streams = replay_shuffled_changes(spark, odd_tables, landing_path)
    listings.merge_into_listings(next(streams), table_path, checkpoint)
    rows_before = to_multiset(listings.read_listings(spark, table_path))

    failing_stream = next(streams).withColumn(
        "name", F.raise_error("bad batch").cast("string")
    )
    with pytest.raises(StreamingQueryException, match="bad batch"):
        listings.merge_into_listings(failing_stream, table_path, checkpoint)
    assert to_multiset(listings.read_listings(spark, table_path)) == rows_before


@pytest.mark.parametrize("move", [3, 7])
def test_merge_interrupted_between_renames_completes_on_restart(
    spark, odd_tables, places, move
):
    landing_path, table_path, checkpoint = places
    for batch_index, stream in enumerate(
        replay_shuffled_changes(spark, odd_tables, landing_path)
    ):
        if batch_index == 2:
            with inject_rename_failures(range(move, 999)), pytest.raises(
                StreamingQueryException
            ):
                listings.merge_into_listings(
                    stream, table_path, checkpoint, id_folders=2
                )
        listings.merge_into_listings(stream, table_path, checkpoint, id_folders=2)
    current_df = spark.read.parquet(table_path).select(
        "id", "change_id", *LISTING_FIELDS, "updated_at"
    )
    assert_matches_sql(current_df, odd_tables, queries.CURRENT_LISTINGS_SQL)


def test_rejects_new_checkpoint_for_populated_table(spark, odd_tables, places):
    landing_path, table_path, checkpoint = places
    stream = next(replay_shuffled_changes(spark, odd_tables, landing_path))
    listings.merge_into_listings(stream, table_path, checkpoint)
    with pytest.raises(FileExistsError):
        listings.merge_into_listings(stream, table_path, f"{checkpoint}-new")

"""All ingestion paths preserve raw payloads and parse them consistently. Test data is synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from maltlake.errors import MissingColumnsError
from maltlake.plans.bronze import (
    UnpackReport,
    ingest_scans,
    read_bronze_scans,
    unpack_arrays,
)
from maltlake.plans.gold import read_gold
from maltlake.plans.refresh import rebuild, create_scan_source, refresh
from maltlake.session import settings
from maltlake.sources.json_files import read_payloads
from maltlake.streaming.landing import RESPONSES_SCHEMA
from maltlake.streaming.lines import count_into_gold
from maltlake.streaming.pages import land_pages, read_bronze_pages
from maltlake.streaming.replay import replay_in_batches
from tests.support import to_multiset, data_files

FILES_SCHEMA = "file_id bigint, content string"


def create_scan_df(spark, body: str):
    rows = [
        (page, 1, page, 1, None, 200, None, 5, text)
        for page, text in ((1, body), (2, "[]"))
    ]
    return spark.createDataFrame(rows, RESPONSES_SCHEMA)


def test_ingestion_preserves_flat_and_deeply_nested_payloads(spark, tmp_path):
    flat = '{"a":1.50, "b":1e400,"c":0.12345678901234567890123}'
    nested = '{"in": ' * 30 + '[2.50,"}"]' + "}" * 30
    body = f"[{flat},\n {nested}]"
    dir_names = ("scans", "files", "pages", "landing", "checkpoint")
    scans_dir, files_dir, pages_dir, landing_dir, checkpoint_dir = (
        str(tmp_path / name) for name in dir_names
    )

    ingest_scans(create_scan_df(spark, body), scans_dir)
    unpack_arrays(spark.createDataFrame([(1, body)], FILES_SCHEMA), files_dir)
    for stream in replay_in_batches(
        create_scan_df(spark, body), F.col("response_id"), landing_dir, waves=1
    ):
        land_pages(stream, pages_dir, checkpoint_dir)
    for bronze_df in (
        read_bronze_scans(spark, scans_dir),
        read_payloads(spark, files_dir, "pos int"),
        read_bronze_pages(spark, pages_dir),
    ):
        assert to_multiset(bronze_df.select("pos", "payload")) == to_multiset(
            [(0, flat), (1, nested)]
        )


@pytest.mark.parametrize(
    ("records", "gold"),
    [
        (['{"id":1,"state":"Ohio"}'], [("unknown", "Ohio", 1)]),
        (['{"State":"Ohio","Brewery_Type":"micro"}'], [("unknown", "Unknown", 1)]),
        (["{}"], [("unknown", "Unknown", 1)]),
        (
            [
                '{"brewery_type":{"a": 1.50},"state":2.50}',
                '{"brewery_type":["a", "b"]}',
                '{"brewery_type":[\n  "a",\n  "b"\n]}',
                r'{"brewery_type":"[\"a\", \"b\"]"}',
            ],
            [
                ('{"a":1.50}', "2.50", 1),
                ('["a","b"]', "Unknown", 2),
                ('["a", "b"]', "Unknown", 1),
            ],
        ),
    ],
    ids=["no type", "other case", "no field", "nested"],
)
def test_batch_rebuild_and_streaming_produce_same_gold_counts(
    spark, lake, tmp_path, records, gold
):
    (tmp_path / "raw.json").write_text(f"[{','.join(records)}]")
    rebuild(spark, str(tmp_path / "raw.json"), lake)

    lines_df = spark.createDataFrame(
        [(record,) for record in records], "payload string"
    )
    stream_gold_dir, landing_dir, checkpoint_dir = (
        str(tmp_path / name) for name in ("gold", "in", "progress")
    )
    for stream in replay_in_batches(
        lines_df.withColumn("landed_at", F.now()), F.lit(0), landing_dir, waves=1
    ):
        count_into_gold(stream, stream_gold_dir, checkpoint_dir)
    assert (
        to_multiset(read_gold(spark, lake.gold))
        == to_multiset(read_gold(spark, stream_gold_dir))
        == to_multiset(gold)
    )


def test_refresh_fails_when_no_record_has_brewery_type(spark, lake):
    with pytest.raises(MissingColumnsError):
        refresh(
            spark,
            lake,
            create_scan_source(create_scan_df(spark, '[{"id":1,"state":"Ohio"}]')),
        )


def test_large_input_file_is_written_by_multiple_tasks(spark, lake):
    large_array = "[" + ",".join(f'{{"id":{n}}}' for n in range(20_000)) + "]"
    files_df = spark.createDataFrame(
        [(1, large_array), (2, "[]"), (3, "[")], FILES_SCHEMA
    ).coalesce(1)
    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "10k"}
    ):
        assert unpack_arrays(files_df, lake.bronze) == UnpackReport(3, 1, 20_000)
    assert len(data_files(lake.bronze)) > 2

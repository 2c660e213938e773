"""Check that physical query plans scale to large tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from maltlake.changes.latest import get_effective_changes
from maltlake.changes.queries import (
    dedupe_latest_records,
    listing_lifespans,
    snapshot_diff,
)
from maltlake.functions.queries import clean_partition_keys
from maltlake.monitoring.queries import feed_freshness
from maltlake.operators.groups import with_group_totals
from maltlake.plans.gold import count_raw_rows
from maltlake.plans.quarantine import filter_accepted_lines, classify_lines
from maltlake.quality.queries import audit_sample_by_state, check_quality_rules
from maltlake.reports.queries import (
    gold_by_country,
    gold_type_shares,
    top_cities_per_state,
)
from maltlake.schemas.queries import infer_bronze_schema, validate_bronze_files
from maltlake.session import settings
from maltlake.sinks.tables import publish_json_rows
from maltlake.sources.json_files import read_json
from maltlake.sources.queries import (
    page_overlap_audit,
    page_scan_outcomes,
    paged_addresses,
)
from maltlake.sources.scans import extract_completed_records, compute_scan_outcomes
from maltlake.sources.tables import read_table
from tests.support import NO_BROADCAST, to_multiset, final_plan


def test_count_prunes_to_grouping_columns(spark, sample_tables):
    plan = final_plan(count_raw_rows(read_table(spark, sample_tables, "breweries")))
    assert "ReadSchema: struct<brewery_type:string,state:string>" in plan
    assert "partial_count" in plan


@pytest.mark.parametrize("query", [clean_partition_keys, validate_bronze_files])
def test_row_level_queries_avoid_shuffles_and_python_udfs(spark, odd_tables, query):
    assert not re.search("Exchange|Python", final_plan(query(spark, odd_tables)))


@pytest.mark.parametrize(
    "query", [top_cities_per_state, audit_sample_by_state, page_scan_outcomes]
)
def test_window_group_limit_is_applied_before_shuffle(spark, odd_tables, query):
    assert re.search("WindowGroupLimit.*Partial", final_plan(query(spark, odd_tables)))


@pytest.mark.parametrize(
    "query",
    [
        check_quality_rules,
        dedupe_latest_records,
        feed_freshness,
        gold_by_country,
        gold_type_shares,
        infer_bronze_schema,
        listing_lifespans,
        page_overlap_audit,
        snapshot_diff,
    ],
)
def test_plans_avoid_cartesian_products_nested_loop_joins_and_python_udfs(
    spark, odd_tables, query
):
    with settings(spark, NO_BROADCAST):
        assert not re.search(
            "Cartesian|NestedLoop|Python", final_plan(query(spark, odd_tables))
        )


def test_filter_on_parsed_fields_does_not_reparse_json(spark, odd_tables):
    plan = final_plan(
        filter_accepted_lines(
            classify_lines(read_table(spark, odd_tables, "bronze_lines"))
        )
    )
    assert plan.count("from_json(StructField(members") == 1


def test_bronze_read_guards_each_regex_with_string_comparison(spark, lake):
    df = spark.createDataFrame(
        [(1, "Oar", "Ohio")], "id bigint, name string, state string"
    )
    publish_json_rows(df, lake.bronze)
    plan = final_plan(read_json(spark, lake.bronze, schema=df.schema))
    guarded_regexes = re.findall(
        r"(?:StartsWith\([^()]*\) OR|Contains\([^()]*\)+ AND) RLIKE", plan
    )
    assert len(guarded_regexes) == plan.count("RLIKE") > 0
    assert plan.count("FileScan") == plan.count("from_json(StructField(id") == 1


def test_group_totals_join_spreads_hot_key_across_tasks(spark):
    df = spark.range(40_000).withColumn("key", F.least("id", F.lit(100)))
    with settings(spark, NO_BROADCAST | {"spark.sql.adaptive.enabled": False}):
        joined_df = with_group_totals(df, "key", member="id", size=F.count("*"))
        rows_per_task = to_multiset(joined_df.select(F.spark_partition_id()))
    assert rows_per_task.total() == 40_000 and max(rows_per_task.values()) < 8_000


def test_response_bodies_are_not_shuffled(spark, odd_tables):
    responses_df = read_table(spark, odd_tables, "api_responses")
    with settings(spark, NO_BROADCAST):
        plan = final_plan(
            extract_completed_records(responses_df, compute_scan_outcomes(responses_df))
        )
    assert "body" in plan and "ShuffleQueryStage" not in plan


def test_joining_changes_to_listings_uses_skew_join_for_hot_id(spark):
    listings_df = spark.range(300_000, numPartitions=8).select(
        F.least("id", F.lit(1_000)).alias("id"),
        F.timestamp_seconds("id").alias("updated_at"),
    )
    changes_df = listings_df.withColumn("change_id", F.unix_seconds("updated_at"))
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, NO_BROADCAST | skew_join_conf):
        replaced_df = listings_df.join(
            get_effective_changes(listings_df, changes_df), "id", "semi"
        )
        assert "skew=true" in final_plan(replaced_df.agg(F.max("updated_at")))


@pytest.mark.parametrize(
    "query", [page_scan_outcomes, page_overlap_audit, paged_addresses]
)
def test_response_bodies_are_not_shuffled_on_largest_sample(
    spark, sample_tables, capsys, query
):
    query(spark, f"{sample_tables}/../sf0.1").explain("formatted")
    plan = capsys.readouterr().out
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", plan)
    assert "body#" in plan and not any("body#" in columns for columns in shuffle_inputs)

"""Test lookup table balance and stability, and round trips through shard partitions."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from maltlake.llm.queries import SHARDS, sharded_documents
from maltlake.llm.sharding import (
    TABLE_SLOTS,
    assign_shards,
    build_lookup_table,
    shard_names,
    write_shards,
)
from maltlake.sources.tables import read_table
from tests.llm.corpus import documents, with_conflicting_columns
from tests.support import to_multiset, final_plan, folders


@pytest.mark.parametrize(
    ("shards", "slots"), [(1, 2), (7, 7), (3, 101), (128, TABLE_SLOTS)]
)
def test_lookup_table_is_balanced_and_independent_of_shard_order(shards, slots):
    lookup_table = build_lookup_table(shard_names(shards), slots)
    assert set(Counter(lookup_table).values()) <= {slots // shards, slots // shards + 1}
    assert lookup_table == build_lookup_table(shard_names(shards)[::-1], slots)


def test_adding_shard_causes_near_minimal_reassignment():
    before = build_lookup_table(shard_names(50))
    after = build_lookup_table(shard_names(51))
    reassigned_fraction = (
        sum(old != new for old, new in zip(before, after)) / TABLE_SLOTS
    )
    assert 1 / 52 < reassigned_fraction < 1.5 / 51


@pytest.mark.parametrize(
    ("shards", "slots"), [(0, 7), (8, 7), (2, 9), (1, 1), (2, 2**31 - 1)]
)
def test_rejects_invalid_shard_or_slot_counts(shards, slots):
    with pytest.raises(ValueError, match="prime"):
        build_lookup_table(shard_names(shards), slots)


def test_distributes_duplicate_texts_evenly_without_shuffle(spark):
    duplicates_df = spark.range(8_000).select(
        F.col("id").alias("doc_id"), F.lit("same").alias("text")
    )
    sharded_df = assign_shards(duplicates_df, shard_names(8))
    assert all(
        900 < size < 1_100 for _, size in sharded_df.groupBy("shard").count().collect()
    )
    assert "ShuffleQueryStage" not in final_plan(sharded_df)


def test_edge_case_rows_round_trip_through_shards(spark, tmp_path):
    rows = [(1, "twice"), (1, "twice"), (None, None), (None, "no id"), (2, "")]
    rows += [(3, "long " * 10**6)]
    docs = with_conflicting_columns(documents(spark, rows))
    shards = ["01", "1", "x"]
    stored_df = write_shards(docs, str(tmp_path / "shards"), shards, slots=11)
    assert to_multiset(stored_df.drop("slot", "shard")) == to_multiset(
        docs.drop("slot", "shard")
    )
    assignments = stored_df.select("slot", "shard").collect()
    assert all(
        build_lookup_table(shards, 11)[slot] == shard for slot, shard in assignments
    )
    assert folders(tmp_path / "shards") == {
        f"shard={shard}" for _, shard in assignments
    }


def test_empty_table_produces_no_shards(spark, tmp_path):
    assert (
        write_shards(documents(spark, []), str(tmp_path / "shards"), ["a"], 2).count()
        == 0
    )


def test_sharding_preserves_sample_documents(spark, sample_tables):
    stored_df = sharded_documents(spark, sample_tables)
    assert to_multiset(stored_df.drop("slot", "shard")) == to_multiset(
        read_table(spark, sample_tables, "documents")
    )
    assert stored_df.select("shard").distinct().count() > 0.9 * SHARDS

"""Tests for scratch storage and temporary Spark config overrides."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from maltlake.operators.reuse import Workspace, broadcast_if_small, store
from maltlake.session import releasing_scratch, settings, get_shared_dir
from tests.support import NO_BROADCAST, data_files, final_plan


class UnconfiguredContext:
    """SparkContext stub with no checkpoint directory configured."""

    def __init__(self, master: str) -> None:
        self.master = master
        self.folder = None
        self.getCheckpointDir = lambda: self.folder
        self.setCheckpointDir = lambda path: setattr(self, "folder", path)


def test_intermediate_tables_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(checkpoint_dir in file for file in store(spark.range(5)).inputFiles())


def test_failed_job_cleans_up_only_its_own_intermediate_tables(spark):
    existing_df = store(spark.range(5))
    files_before = data_files(get_shared_dir(spark))
    with pytest.raises(KeyError), releasing_scratch(spark), Workspace(
        spark
    ) as workspace:
        assert store(workspace.store(existing_df)).count() == 5
        raise KeyError
    assert data_files(get_shared_dir(spark)) == files_before
    assert store(existing_df).count() == 5


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(
            SimpleNamespace(conf={}, sparkContext=UnconfiguredContext("yarn"))
        )


def test_local_session_sets_default_checkpoint_dir_once():
    session = SimpleNamespace(conf={}, sparkContext=UnconfiguredContext("local[2]"))
    assert (
        get_shared_dir(session)
        == get_shared_dir(session)
        == session.sparkContext.folder
    )


def test_settings_are_restored_after_failure(spark):
    overrides = {"spark.sql.shuffle.partitions": 3, "spark.sql.caseSensitive": True}
    original_conf = spark.conf.getAll
    with pytest.raises(KeyError), settings(spark, overrides):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
        raise KeyError
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    ("max_bytes", "is_broadcast"), [(100_000, True), (1_000, False)]
)
def test_broadcasts_only_within_size_threshold(spark, max_bytes, is_broadcast):
    lookup_df = spark.range(10).withColumn("text", F.lit("x" * 1_000))
    with settings(spark, NO_BROADCAST):
        plan = final_plan(
            spark.range(100).join(broadcast_if_small(lookup_df, max_bytes), "id")
        )
    assert ("BroadcastHashJoin" in plan) == is_broadcast

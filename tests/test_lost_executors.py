"""Jobs write the same rows and report the same counts when shuffle output is lost mid-run."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from maltlake.changes.queries import brewery_history, upsert_silver
from maltlake.matching.queries import resolve_merged_ids
from maltlake.plans.queries import full_refresh
from maltlake.streaming.queries import stream_bronze_to_silver
from tests.support import assert_matches_sql
from tests.test_queries import SQL_BY_QUERY

JOBS = (
    full_refresh,
    upsert_silver,
    brewery_history,
    resolve_merged_ids,
    stream_bronze_to_silver,
)


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss by unregistering all shuffle output once per Spark job."""
    tracker = spark.sparkContext.statusTracker()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()
    affected_job_ids = set()

    def inject_shuffle_loss() -> None:
        while not stop_event.wait(0.002):
            if new_job_ids := set(tracker.getActiveJobsIds()) - affected_job_ids:
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                affected_job_ids.update(new_job_ids)

    injector_thread = threading.Thread(target=inject_shuffle_loss)
    injector_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        injector_thread.join()
    jobs = filter(None, map(tracker.getJobInfo, affected_job_ids))
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    assert any(
        stage.currentAttemptId > 0 for stage in stages
    ), "No stage had to be repeated"


def test_jobs_recover_from_lost_shuffle_output(spark, odd_tables):
    with losing_shuffles(spark):
        results = {job: job(spark, odd_tables) for job in JOBS}
    for job, result_df in results.items():
        assert_matches_sql(result_df, odd_tables, SQL_BY_QUERY[job])

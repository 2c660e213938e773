"""Record every stage attempt in a run so that another process can resume the run."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from maltlake.functions.instants import utc_date
from maltlake.storage import Storage

log = logging.getLogger(__name__)

INGEST, TRANSFORM, AGGREGATE = STAGES = (
    "ingest_bronze",
    "transform_silver",
    "aggregate_gold",
)
STAGE_RETRIES = 1
SUCCESS, FAILED = "success", "failed"

_ENTRY_SCHEMA = "task string, started_at timestamp, ended_at timestamp, status string, record_count bigint"


class RunJournal:
    """Journal of a run's stage attempts, stored as one small JSON file each in ``run_dir``."""

    def __init__(
        self, spark: SparkSession, run_dir: str, retries: int = STAGE_RETRIES
    ) -> None:
        self._storage = Storage(spark, run_dir)
        self._folder = run_dir
        self._retries = retries

    def tries(self, stage: str) -> list[dict[str, Any]]:
        """Return the recorded attempts for a stage, oldest first."""
        names = (
            name
            for name in self._storage.names(self._folder)
            if name.startswith(f"{stage}-")
        )
        return [self._storage.read_note(f"{self._folder}/{name}") for name in names]

    def run(self, stage: str, stage_fn: Callable[[], int]) -> int:
        """Run ``stage_fn`` unless the stage has already succeeded, and return its record count.

        Failed attempts are retried. The final failure is raised so that no downstream stage starts.
        """
        attempts = self.tries(stage)
        if attempts and attempts[-1]["status"] == SUCCESS:
            log.info("Skipping %s, which this run has finished", stage)
            return attempts[-1]["record_count"]
        final_attempt = len(attempts) + 1 + self._retries
        for attempt in range(len(attempts) + 1, final_attempt):
            try:
                return self._try(stage, attempt, stage_fn)
            except Exception as error:
                log.warning("Retrying %s after %s", stage, type(error).__name__)
        return self._try(stage, final_attempt, stage_fn)

    def _try(self, stage: str, attempt: int, stage_fn: Callable[[], int]) -> int:
        entry = {
            "task": stage,
            "try_number": attempt,
            "started_at": _now(),
            "status": FAILED,
        }
        try:
            entry |= {"record_count": stage_fn(), "status": SUCCESS}
        except Exception as error:
            entry["error"] = f"{type(error).__name__}: {error}"
            raise
        finally:
            path = f"{self._folder}/{stage}-{attempt:04d}.json"
            self._storage.write_note(path, entry | {"ended_at": _now()})
        return entry["record_count"]


def read_run_log(spark: SparkSession, path: str, feed_id: int = 0) -> DataFrame:
    """Read all of a lake's run journals as the attempt log expected by ``monitoring.runs``.

    ``run_date`` is the run's UTC start date, and each task's attempts are numbered across all runs
    on that date. Use a distinct ``feed_id`` per lake to report on several lakes together.
    """
    Storage(spark, path).require(path)
    entries = spark.read.json(
        path, f"{_ENTRY_SCHEMA}, error string", recursiveFileLookup=True
    )
    run_dir = F.regexp_replace("_metadata.file_path", "/[^/]*$", "")
    attempt_window = Window.partitionBy("run_date", "task").orderBy("started_at")
    return (
        entries.withColumn("run", run_dir)
        .withColumn(
            "run_date", utc_date(F.min("started_at").over(Window.partitionBy("run")))
        )
        .select(
            F.xxhash64("run", "task", "started_at").alias("task_run_id"),
            F.lit(feed_id).cast("bigint").alias("feed_id"),
            "run_date",
            F.row_number().over(attempt_window).alias("try_number"),
            *entries.columns,
        )
    )


def _now() -> str:
    return datetime.now(UTC).isoformat()

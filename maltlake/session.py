"""Spark session utilities: scratch directories, temporary configs and package distribution."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import UTC, datetime
from pathlib import Path
from zipfile import ZipFile

from pyspark import SparkFiles
from pyspark.sql import SparkSession

from maltlake.storage import Storage

_scratch_dir: ContextVar[str | None] = ContextVar("passing_folder", default=None)


def start_session(job_name: str) -> SparkSession:
    """Get or create the session for a command-line job; ``spark-submit`` selects the cluster."""
    builder = SparkSession.builder.appName(f"maltlake {job_name}")
    if SparkSession.getActiveSession() is None:
        # Capturing the call site of every column expression costs several JVM calls.
        builder = builder.config("spark.python.sql.dataFrameDebugging.enabled", False)
    return builder.getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory for intermediate data, accessible to all executors.

    On a cluster, set it with ``spark.checkpoint.dir``. Only local mode falls back to a temporary
    directory, since its executors share the driver's file system.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="maltlake-"))
        shared_dir = sc.getCheckpointDir()
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{_scratch_dir.get() or _get_package_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def work_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary directory under the shared directory and delete it on exit."""
    storage = Storage(spark, _get_package_scratch_dir(spark))
    try:
        yield storage.create_work_folder(_get_package_scratch_dir(spark))
    finally:
        storage.remove_work_folders()


@contextmanager
def releasing_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch paths on exit. Returned results must not read from them."""
    with work_folder(spark) as work_dir:
        token = _scratch_dir.set(work_dir)
        try:
            yield
        finally:
            _scratch_dir.reset(token)


def new_timestamped_name() -> str:
    """Return a unique name that sorts by creation time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def get_task_slots(spark: SparkSession) -> int:
    """Return the number of tasks that the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application so Python workers can import it.

    Does nothing if the package was already distributed as an archive through ``--py-files``.
    """
    package_dir = Path(__file__).parent
    archive = Path(
        SparkFiles.getRootDirectory(), "outbox", f"{package_dir.name}-source.zip"
    )
    if archive.exists() or not package_dir.is_dir():
        return
    archive.parent.mkdir(exist_ok=True)
    with ZipFile(archive, "w") as zip_file:
        for module in sorted(package_dir.rglob("*.py")):
            zip_file.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    spark.sparkContext.addPyFile(str(archive))


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark SQL configs that have no reader or writer option."""
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _get_package_scratch_dir(spark: SparkSession) -> str:
    return f"{get_shared_dir(spark)}/maltlake"

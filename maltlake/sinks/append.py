"""Append files to plain Parquet tables exactly once, even across restarts."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from maltlake.sinks.publish import recover
from maltlake.storage import Storage


def append_once(
    spark: SparkSession,
    tables: Sequence[str],
    manifest_path: str,
    write: Callable[..., object],
) -> None:
    """Call ``write`` with one staging path per table, then move the files into the tables.

    After the write succeeds, the staging paths are recorded at ``manifest_path``. A retry with the
    same manifest skips the write and only moves files left by an interrupted call. The tables
    must share a file system.

    Spark's streaming file sink gives the same guarantee, but ties the table to a metadata log,
    which rules out compaction and merges.
    """
    for table in tables:
        recover(spark, table)
    manifest_storage = Storage(spark, manifest_path)
    storage = Storage(spark, tables[0])
    staging_paths = manifest_storage.read_note(manifest_path).get("drafts")
    if staging_paths is None:
        staging_paths = [
            f"{storage.create_work_folder(storage.split(t)[0])}/data" for t in tables
        ]
        try:
            write(*staging_paths)
        except BaseException:
            storage.remove_work_folders()
            raise
        manifest_storage.write_note(manifest_path, {"drafts": staging_paths})
    for staging_path, table in zip(staging_paths, tables):
        storage.move_contents(staging_path, table)
    storage.remove_work_folders()

"""Directory operations on any file system that Spark can write to."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark.sql import SparkSession

_MAX_CONCURRENT_CALLS = 16


def map_concurrently(
    func: Callable[[str], Any], names: Collection[str]
) -> dict[str, Any]:
    """Return ``func(name)`` for each name, using a thread pool to overlap file system I/O.

    An exception is raised only after all in-flight calls have finished.
    """
    if len(names) < 2:
        return {name: func(name) for name in names}
    with ThreadPoolExecutor(_MAX_CONCURRENT_CALLS) as pool:
        return dict(zip(names, pool.map(func, names)))


class Storage:
    """Hadoop file system wrapper for ``path``. Handles paths and metadata, never table rows."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path(path).getFileSystem(hadoop_conf)
        self._own_folders: set[str] = set()

    def split(self, path: str) -> tuple[str, str]:
        """Return the fully qualified parent URI and the base name of ``path``."""
        qualified = self._fs.makeQualified(self._path(path))
        return qualified.getParent().toString().rstrip("/"), qualified.getName()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def require(self, path: str) -> None:
        """Raise ``FileNotFoundError`` unless ``path`` exists."""
        if not self.exists(path):
            raise FileNotFoundError(f"Nothing is stored at {path}")

    def names(self, directory: str) -> list[str]:
        """Return a directory's sorted non-hidden entry names, or an empty list if it is missing."""
        if not self.exists(directory):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._path(directory))
        )
        return sorted(name for name in names if not _is_hidden(name))

    def size(self, path: str) -> int:
        """Return the total size in bytes of the files at or under ``path``."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def move(self, source: str, destination: str) -> None:
        """Rename ``source`` to ``destination``, creating parent directories as needed.

        The destination must not exist, or Hadoop would nest the source in it and report success.
        """
        destination_path = self._path(destination)
        if self._fs.exists(destination_path):
            raise FileExistsError(f"Cannot move {source}: {destination} exists")
        self._fs.mkdirs(destination_path.getParent())
        if not self._fs.rename(self._path(source), destination_path):
            raise OSError(f"Could not move {source} to {destination}")

    def move_contents(self, source: str, destination: str) -> None:
        """Move the contents of ``source`` into ``destination``, merging common subdirectories."""

        def merge(name: str) -> None:
            if not self.exists(f"{destination}/{name}"):
                self.move(f"{source}/{name}", f"{destination}/{name}")
                return
            for child in self.names(f"{source}/{name}"):
                merge(f"{name}/{child}")

        self._fs.mkdirs(self._path(destination))
        map_concurrently(merge, self.names(source))

    def create_work_folder(self, parent: str) -> str:
        """Create a unique staging directory that table readers ignore, and return its path."""
        staging_dir = f"{parent}/_staging-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._path(staging_dir))
        self._own_folders.add(staging_dir)
        return staging_dir

    def remove_work_folders(self) -> None:
        """Delete the staging directories this instance created. Nothing else is ever deleted."""
        while self._own_folders:
            self._fs.delete(self._path(self._own_folders.pop()), True)

    def write_note(self, path: str, metadata: dict[str, Any]) -> None:
        """Atomically write a small JSON metadata file to ``path``, which must not exist."""
        parent, _ = self.split(path)
        temp_path = f"{parent}/.draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(json.dumps(metadata).encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def read_note(self, path: str) -> dict[str, Any]:
        """Return the metadata written by :meth:`write_note`, or an empty dict if there is none."""
        if not self.exists(path):
            return {}
        stream = self._fs.open(self._path(path))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()


def _is_hidden(name: str) -> bool:
    return name.startswith(".") or (name.startswith("_") and "=" not in name)

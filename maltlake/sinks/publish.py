"""Replace a table, its partitions or its files using write-audit-publish.

New data is staged in a hidden sibling directory and then renamed into place, so the table stays a
plain directory that any reader can open. Replaced data is archived under ``_replaced/<table>/``
next to the table. This module never deletes published data; retention is up to the lake's owner.

A failed commit is rolled back immediately. If the process is killed, the table's next writer rolls
it back. Only one writer per table is supported at a time. Commits are not isolated, so readers may
see partial results, and on object stores without a native rename a commit copies the data.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

from maltlake.session import new_timestamped_name
from maltlake.storage import Storage, map_concurrently

log = logging.getLogger(__name__)

_METADATA_FILE = "_note.json"
# A part is a directory or file path relative to the table root. The empty path is the whole table.
_WHOLE_TABLE = ""


class _Table:
    """A table's storage location and version history, with commit and rollback."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.storage = Storage(spark, path)
        self.parent, name = self.storage.split(path)
        self.path = f"{self.parent}/{name}"
        self.history = f"{self.parent}/_replaced/{name}"
        self._pending = f"{self.history}/_pending"

    def switch(self, source: str, parts: Collection[str]) -> None:
        """Replace the table's ``parts`` with those under ``source``, rolling back on failure."""
        move = self.storage.move
        outgoing = self._present(self.path, parts)
        incoming = self._present(source, parts)

        def swap_part(part: str) -> None:
            if part in outgoing:
                move(f"{self.path}/{part}", f"{self._pending}/data/{part}")
            if part in incoming:
                move(f"{source}/{part}", f"{self.path}/{part}")

        if _WHOLE_TABLE in parts and not outgoing:
            move(source, self.path)
            return
        intent = {
            "source": source,
            "outgoing": sorted(outgoing),
            "incoming": sorted(incoming),
        }
        self.storage.write_note(f"{self._pending}/intent.json", intent)
        try:
            map_concurrently(swap_part, sorted(parts))
            self._close("table" if _WHOLE_TABLE in parts else "parts")
        except BaseException:
            self.recover()
            raise

    def recover(self) -> None:
        """Roll back an incomplete commit. Safe to retry if the rollback is interrupted."""
        intent = self.storage.read_note(f"{self._pending}/intent.json")
        if not intent:
            return
        log.warning("Undoing an unfinished switch of %s", self.path)
        exists = self.storage.exists
        move = self.storage.move
        archived_parts = self._present(f"{self._pending}/data", intent["outgoing"])
        unchanged_parts = set(intent["outgoing"]) - archived_parts
        for part in intent["incoming"]:
            if part not in unchanged_parts and exists(f"{self.path}/{part}"):
                move(f"{self.path}/{part}", f"{intent['source']}/{part}")
        for part in archived_parts:
            move(f"{self._pending}/data/{part}", f"{self.path}/{part}")
        self._close("undone")

    def _present(self, root: str, parts: Collection[str]) -> set[str]:
        exists_by_part = map_concurrently(
            lambda part: self.storage.exists(f"{root}/{part}"), parts
        )
        return set(filter(exists_by_part.get, parts))

    def _close(self, outcome: str) -> None:
        self.storage.move(
            self._pending, f"{self.history}/{new_timestamped_name()}-{outcome}"
        )


class StagedTable:
    """A staged version of a table. Write to :attr:`path`, validate the result, then publish."""

    def __init__(self, table: _Table, path: str) -> None:
        self._table = table
        self._storage = table.storage
        self.path = path

    def attach_note(self, metadata: dict[str, Any]) -> None:
        """Store metadata with the staged data so both are published in the same rename."""
        self._storage.write_note(f"{self.path}/{_METADATA_FILE}", metadata)

    def replace_table(self) -> None:
        """Overwrite the whole table, dropping partitions that are not in the staged data."""
        self._storage.require(self.path)
        self._table.switch(self.path, [_WHOLE_TABLE])

    def replace_folders(self, drop: Iterable[str] = ()) -> None:
        """Publish the staged partitions, and remove those in ``drop`` that were not staged.

        Other partitions are left unchanged.
        """
        self._replace_parts({*self._storage.names(self.path), *drop})

    def replace_files(self, drop: Iterable[tuple[str, str]]) -> None:
        """Add staged files to their partitions, and remove each ``(partition, file)`` in ``drop``.

        Partitions left empty are dropped.
        """
        removals = defaultdict(
            set, {name: set() for name in self._storage.names(self.path)}
        )
        for partition, file in drop:
            removals[partition].add(file)

        def get_parts(partition: str) -> set[str]:
            existing_files = set(self._storage.names(f"{self._table.path}/{partition}"))
            if missing := removals[partition] - existing_files:
                raise FileNotFoundError(
                    f"{self._table.path}/{partition} lacks {min(missing)}"
                )
            if removals[partition] == existing_files:
                return {partition}
            files = {
                *removals[partition],
                *self._storage.names(f"{self.path}/{partition}"),
            }
            return {f"{partition}/{file}" for file in files}

        self._replace_parts(
            set().union(*map_concurrently(get_parts, removals).values())
        )

    def _replace_parts(self, parts: set[str]) -> None:
        """Replace the given parts, using just two renames if they cover the whole table."""
        if parts.issuperset(self._storage.names(self._table.path)):
            self.replace_table()
        else:
            self._table.switch(self.path, parts)


@contextmanager
def staged(spark: SparkSession, target: str) -> Iterator[StagedTable]:
    """Yield a staging table for ``target``. Unpublished data is discarded on exit."""
    table = _Table(spark, target)
    table.recover()
    try:
        yield StagedTable(
            table, f"{table.storage.create_work_folder(table.parent)}/data"
        )
    finally:
        table.storage.remove_work_folders()


def recover(spark: SparkSession, target: str) -> None:
    """Roll back an interrupted commit. Jobs that read their own target must call this first."""
    _Table(spark, target).recover()


def read_table_metadata(spark: SparkSession, target: str) -> dict[str, Any]:
    """Return the metadata published with a table, or an empty dict if there is none."""
    return Storage(spark, target).read_note(f"{target}/{_METADATA_FILE}")


def list_expired_versions(spark: SparkSession, target: str, keep: int = 1) -> list[str]:
    """Return the paths of a table's full or partial archived versions, except the latest ``keep``.

    They are only needed for restores, so the lake's retention job can use this list for cleanup.
    """
    table = _Table(spark, target)
    newest_first = table.storage.names(table.history)[::-1]
    return [f"{table.history}/{name}" for name in newest_first[keep:]]


def restore_previous(spark: SparkSession, target: str) -> None:
    """Swap a table with the version archived by its latest full overwrite."""
    table = _Table(spark, target)
    table.recover()
    versions = [
        name for name in table.storage.names(table.history) if name.endswith("-table")
    ]
    if not versions:
        raise FileNotFoundError(f"No earlier version of {target} is kept")
    table.switch(f"{table.history}/{versions[-1]}/data", [_WHOLE_TABLE])

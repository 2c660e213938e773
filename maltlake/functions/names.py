"""Helpers for column names derived from data, which may contain dots or differ only in case."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def column(name: str) -> Column:
    """Return a column by its literal name, quoted so dots are not parsed as nested field access."""
    return F.col("`{}`".format(name.replace("`", "``")))


def reserve_unique_name(candidate: str, used_names: set[str]) -> str:
    """Append underscores until a name is unique ignoring case, and record it in lowercase."""
    while not candidate or candidate.lower() in used_names:
        candidate += "_"
    used_names.add(candidate.lower())
    return candidate

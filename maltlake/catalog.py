"""Catalog of built-in queries, each of which runs one job on a directory of source tables."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    *("plans", "sources", "sinks", "functions", "operators", "schemas"),
    *("changes", "quality", "reports", "monitoring", "matching", "streaming"),
)


def get_all_queries() -> dict[str, Query]:
    """Return the public functions in each package's ``queries`` module, keyed by name."""
    modules = (
        importlib.import_module(f"maltlake.{package}.queries") for package in _PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_query_summary(query: Query) -> str:
    """Return the first line of the query's docstring."""
    return inspect.getdoc(query).splitlines()[0]

"""Defaults for missing columns, null values and empty strings."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maltlake.functions.text import default_if_empty, default_if_null
from maltlake.operators.checks import missing_columns

log = logging.getLogger(__name__)


def ensure_columns(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Add each missing column as a constant and log a warning. Existing columns are unchanged."""
    missing = missing_columns(df, defaults)
    for name in missing:
        log.warning("Column %s is absent; every row gets %r", name, defaults[name])
    return df.withColumns({name: F.lit(defaults[name]) for name in missing})


def fill_nulls(df: DataFrame, labels: Mapping[str, str]) -> DataFrame:
    """Replace nulls with the per-column defaults in ``labels``. Empty strings are unchanged."""
    return df.withColumns(
        {name: default_if_null(F.col(name), label) for name, label in labels.items()}
    )


def fill_empty(df: DataFrame, labels: Mapping[str, str]) -> DataFrame:
    """Replace nulls and empty strings with the per-column defaults in ``labels``."""
    return df.withColumns(
        {name: default_if_empty(F.col(name), label) for name, label in labels.items()}
    )

"""Build SCD Type 2 history from the change feed, with one validity period per listing version."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maltlake.changes.latest import DELETE
from maltlake.operators.ordered import MAX_WINDOW_ROWS, order_groups
from maltlake.sources.records import LISTING_FIELDS


def build_listing_versions(
    changes: DataFrame,
    fields: Sequence[str] = LISTING_FIELDS,
    max_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Return each id's versions, numbered from 1, with ``valid_from`` and ``valid_to``.

    Deletes are represented as null content. Changes with the same content as the previous change
    are ignored. Every other change closes the current validity period and, unless it is a delete,
    opens a new version. Ids with more than ``max_rows`` changes are split across multiple tasks.
    """
    content = F.col("content")
    change_events = changes.select(
        "id",
        "updated_at",
        "change_id",
        F.when(F.col("op") != DELETE, F.struct(*fields)).alias("content"),
    )
    periods = (
        order_groups(
            change_events, ["id"], ["updated_at"], max_rows, tie_break=["change_id"]
        )
        .with_previous("content_before", content)
        .where(~content.eqNullSafe(F.col("content_before")))
        .with_next("valid_to", F.col("updated_at"))
        .where(content.isNotNull())
        .with_running_total("version", F.lit(1))
        .rows()
    )
    return periods.select(
        "id",
        F.col("version").cast("int"),
        "content.*",
        F.col("updated_at").alias("valid_from"),
        "valid_to",
    )

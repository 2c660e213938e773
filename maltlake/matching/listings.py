"""Identify listings of the same business from directory merges or shared contact details."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maltlake.changes.latest import DELETE, get_latest_changes
from maltlake.operators.components import connected_components
from maltlake.operators.pointers import follow_pointers
from maltlake.operators.reuse import Workspace

_MIN_PHONE_DIGITS = 7


def resolve_merges(changes: DataFrame) -> DataFrame:
    """Resolve each merged id to its ``final_id``, unless its merge chain contains a cycle."""
    projected = changes.select("id", "updated_at", "change_id", "op", "merged_into")
    is_merge = (F.col("op") == DELETE) & F.col("merged_into").isNotNull()
    merges = get_latest_changes(projected).where(is_merge)
    resolved = follow_pointers(
        merges.select("id", "merged_into").toDF("node", "target")
    )
    return resolved.withColumnsRenamed({"node": "id", "target": "final_id"})


def phone_key(phone: Column) -> Column:
    """Normalize a phone number to digits. Too-short numbers are placeholders and become null."""
    digits = F.regexp_replace(phone, "[^0-9]+", "")
    return F.when(F.length(digits) >= _MIN_PHONE_DIGITS, digits)


def site_key(url: Column) -> Column:
    """Lowercase a URL and strip its scheme, ``www.`` and trailing slashes.

    Return null if the result contains no dot.
    """
    site = F.regexp_extract(
        F.trim(F.lower(url)), r"(?s)\A(?:https?://)?+(?:www\.)?+(.*[^/])?", 1
    )
    return F.when(site.contains("."), site)


def group_by_shared_contacts(listings: DataFrame) -> DataFrame:
    """Cluster listings by shared contacts and return each id's ``group_id`` and ``group_size``.

    Groups are connected components. Each listing links only to the minimum id for its contact, so
    a contact shared by n listings produces n edges instead of n squared. Most contacts belong to a
    single id and are filtered out before the join, and adaptive execution handles skewed keys.
    Phone and site keys cannot collide, since only site keys contain a dot.
    """
    keys = F.array(phone_key(F.col("phone")), site_key(F.col("website_url")))
    with Workspace(listings.sparkSession) as workspace:
        contacts = workspace.store(
            listings.select("id", F.explode(keys).alias("contact")).dropna()
        )
        id_bounds = contacts.groupBy("contact").agg(
            F.min("id").alias("least"), F.max("id").alias("top")
        )
        shared_contacts = workspace.broadcast_if_small(
            id_bounds.where("least < top").drop("top")
        )
        edges = contacts.join(shared_contacts, "contact")
        components = connected_components(edges.select("id", "least").toDF("a", "b"))
    ids = listings.select("id").distinct()
    return ids.join(components, F.col("id") == F.col("node"), "left").select(
        "id",
        F.coalesce("component", "id").alias("group_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
    )

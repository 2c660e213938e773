"""Queries that apply the text cleaning rules to the breweries table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from maltlake.functions import text
from maltlake.sources.tables import read_table
from maltlake.sql import key_sql

_EDGE_SPACE = r"[\p{Z}\x09-\x0d\x1c-\x1f\x85]+"
_RULE_SQL = {
    "trimmed": "trim(@, ' ')",
    "path_safe": r"""regexp_replace(@, '[/\\:*?"<>|]', '_', 'g')""",
    "no_controls": r"regexp_replace(@, '[\x00-\x1f\x7f]', '', 'g')",
    "single_underscores": "regexp_replace(@, '_+', '_', 'g')",
    "stripped": rf"regexp_replace(@, '^{_EDGE_SPACE}|{_EDGE_SPACE}\z', '', 'g')",
    "truncated": "substring(@, 1, 255)",
}


def clean_partition_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each listing's state, city and name as non-empty, path-safe partition keys."""
    keys = (
        text.partition_key(F.col(c)).alias(f"{c}_key")
        for c in ("state", "city", "name")
    )
    return read_table(spark, sf_dir, "breweries").select("id", *keys)


PARTITION_KEYS_SQL = f"""
SELECT id, {key_sql("state")} AS state_key, {key_sql("city")} AS city_key,
       {key_sql("name")} AS name_key
FROM breweries"""


def clean_text_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply each cleaning rule to the listing name, returning one column per rule."""
    name = F.col("name")
    return read_table(spark, sf_dir, "breweries").select(
        "id",
        text.trim_spaces(name).alias("trimmed"),
        text.replace_unsafe(name).alias("path_safe"),
        text.drop_controls(name).alias("no_controls"),
        text.collapse_underscores(name).alias("single_underscores"),
        text.strip_white_space(name).alias("stripped"),
        text.truncate(name).alias("truncated"),
    )


CLEANED_NAMES_SQL = f"""
SELECT id, {", ".join(f"{sql.replace('@', 'name')} AS {rule}" for rule, sql in _RULE_SQL.items())}
FROM breweries"""


def _apply_rule_to_states(
    spark: SparkSession, sf_dir: str, rule: Callable[[Column], Column]
) -> DataFrame:
    """Return each listing's raw state, its value after ``rule``, and whether it changed."""
    state, cleaned = F.col("state"), F.col("cleaned")
    states = read_table(spark, sf_dir, "breweries").select("id", state)
    listings = states.withColumn("cleaned", rule(state))
    return listings.withColumn("changed", ~cleaned.eqNullSafe(state))


def _build_state_rule_sql(rule: str) -> str:
    return f"""SELECT id, state, {rule.replace("@", "state")} AS cleaned,
               cleaned IS DISTINCT FROM state AS changed FROM breweries"""


def trimmed_states(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each state before and after trimming leading and trailing spaces."""
    return _apply_rule_to_states(spark, sf_dir, text.trim_spaces)


def path_safe_states(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each state before and after replacing unsafe path characters."""
    return _apply_rule_to_states(spark, sf_dir, text.replace_unsafe)


def states_without_controls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each state before and after removing control characters."""
    return _apply_rule_to_states(spark, sf_dir, text.drop_controls)


def states_with_single_underscores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each state before and after collapsing consecutive underscores."""
    return _apply_rule_to_states(spark, sf_dir, text.collapse_underscores)


def stripped_states(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each state before and after stripping leading and trailing Unicode whitespace."""
    return _apply_rule_to_states(spark, sf_dir, text.strip_white_space)


def truncated_states(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each state before and after truncating to the maximum key length."""
    return _apply_rule_to_states(spark, sf_dir, text.truncate)


def state_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each state before and after applying all partition key cleaning rules."""
    return _apply_rule_to_states(spark, sf_dir, text.partition_key)


TRIMMED_STATES_SQL = _build_state_rule_sql(_RULE_SQL["trimmed"])
PATH_SAFE_STATES_SQL = _build_state_rule_sql(_RULE_SQL["path_safe"])
STATES_WITHOUT_CONTROLS_SQL = _build_state_rule_sql(_RULE_SQL["no_controls"])
STATES_WITH_SINGLE_UNDERSCORES_SQL = _build_state_rule_sql(
    _RULE_SQL["single_underscores"]
)
STRIPPED_STATES_SQL = _build_state_rule_sql(_RULE_SQL["stripped"])
TRUNCATED_STATES_SQL = _build_state_rule_sql(_RULE_SQL["truncated"])
STATE_KEYS_SQL = _build_state_rule_sql(key_sql("state"))

"""Text cleaning rules, used individually or combined to build path-safe partition keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_KEY = "Unknown"
MAX_KEY_LENGTH = 255

# Characters that common file systems do not allow in file names.
_UNSAFE_PATH_CHARS = '/\\:*?"<>|'
# Unicode whitespace and the four ASCII separators, matching Python's str.strip.
_STRIP_CHARS = "".join(
    filter(str.isspace, map(chr, range(ord("\N{IDEOGRAPHIC SPACE}") + 1)))
)
# Regex fragments for ASCII control characters and Unicode whitespace.
_CONTROL_CHARS = r"\x00-\x1f\x7f"
_WHITE_SPACE = r"\p{IsWhite_Space}"


def trim_spaces(text: Column) -> Column:
    """Trim leading and trailing spaces, leaving other whitespace intact."""
    return F.trim(text)


def replace_unsafe(text: Column) -> Column:
    """Replace each unsafe path character with an underscore."""
    return F.translate(text, _UNSAFE_PATH_CHARS, "_" * len(_UNSAFE_PATH_CHARS))


def drop_controls(text: Column) -> Column:
    """Remove all ASCII control characters, including embedded tabs and line breaks."""
    return F.regexp_replace(text, f"[{_CONTROL_CHARS}]", "")


def collapse_underscores(text: Column) -> Column:
    """Collapse consecutive underscores into one."""
    return F.regexp_replace(text, "_{2,}", "_")


def strip_white_space(value: Column) -> Column:
    """Cast to string and strip Unicode whitespace from both ends, keeping zero-width spaces."""
    return F.btrim(value.cast("string"), F.lit(_STRIP_CHARS))


def truncate(text: Column, limit: int = MAX_KEY_LENGTH) -> Column:
    """Keep the first ``limit`` code points."""
    return F.substring(text, 1, limit)


def default_if_null(value: Column, default: str) -> Column:
    """Cast to string and replace nulls with ``default``. Empty strings are preserved."""
    return F.coalesce(value.cast("string"), F.lit(default))


def default_if_empty(text: Column, default: str) -> Column:
    """Replace nulls and empty strings with ``default``. Whitespace-only strings are preserved."""
    return F.coalesce(F.nullif(text, F.lit("")), F.lit(default))


def is_filled(text: Column) -> Column:
    """Check whether a string contains a non-whitespace character. Return false for null."""
    return F.coalesce(text.rlike(f"[^{_WHITE_SPACE}]"), F.lit(False))


def join_sorted(names: Column) -> Column:
    """Join an array of names with commas, in code point order."""
    return F.array_join(F.sort_array(names), ",")


def partition_key(
    value: Column, default: str = UNKNOWN_KEY, limit: int = MAX_KEY_LENGTH
) -> Column:
    """Sanitize a value of any type into a non-empty, path-safe partition key.

    Rule order matters: removing a control character can leave adjacent underscores or a leading
    or trailing space. This is not idempotent, because truncation can leave a trailing space, so
    sanitize each value only once.
    """
    text = value.cast("string")
    sanitized = collapse_underscores(drop_controls(replace_unsafe(text)))
    # Fast path: most values are already clean, and one regex match costs a quarter as much as
    # applying the rules.
    is_clean = text.rlike(rf"\A(?! )[\p{{L}}0-9 .&'-]{{1,{limit}}}+(?<! )\z")
    has_visible_chars = text.rlike(f"[^{_CONTROL_CHARS}{_WHITE_SPACE}]")
    return (
        F.when(is_clean, text)
        .when(has_visible_chars, truncate(strip_white_space(sanitized), limit))
        .otherwise(default)
    )

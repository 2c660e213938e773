"""Spark partition directory names and their length limit."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_FOLDER_BYTES = 255

# Characters that Spark percent-encodes (%XX) in partition directory names.
_ESCAPED = r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]"""


def partition_dir_name(column_name: str, key: object) -> str:
    """Return the partition directory name for a non-empty key."""
    escaped = re.sub(_ESCAPED, lambda match: f"%{ord(match.group()):02X}", str(key))
    return f"{column_name}={escaped}"


def folder_bytes(column_name: Column, key: Column) -> Column:
    """Return the length in bytes of the directory name ``column=key``, with the key escaped."""
    escape_count = F.regexp_count(key, F.lit(_ESCAPED))
    return F.octet_length(column_name) + 1 + F.octet_length(key) + 2 * escape_count


def fits_partition_dir_name(column_name: str, key: Column) -> Column:
    """Check whether ``column=key`` fits the directory name limit. Null keys always fit."""
    safe_key_bytes = (MAX_FOLDER_BYTES - len(column_name.encode()) - 1) // 3
    return (
        key.isNull()
        | (F.octet_length(key) <= safe_key_bytes)
        | (folder_bytes(F.lit(column_name), key) <= MAX_FOLDER_BYTES)
    )

"""Tests for text cleaning rules, partition keys and partition directory names."""

from __future__ import annotations

import sys

import duckdb
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from maltlake.functions import text
from maltlake.functions.folders import (
    fits_partition_dir_name,
    folder_bytes,
    partition_dir_name,
)
from maltlake.sql import key_sql
from tests.support import evaluate_column_function, folders

EXPECTED_KEYS = {
    None: "Unknown",
    "": "Unknown",
    "   ": "Unknown",
    "\t\n": "Unknown",
    "  Ohio ": "Ohio",
    "Ohio\n": "Ohio",
    "New York": "New York",
    "ohio": "ohio",
    "a/b\\c:d": "a_b_c_d",
    '*?"<>|': "_",
    "a__/b": "a_b",
    "a_\x01_b": "a_b",
    "New\tYork": "NewYork",
    "\x01 Ohio": "Ohio",
    "\xa0Ohio\u3000": "Ohio",
    "Ohio \u2028": "Ohio",
    "\u200bOhio": "\u200bOhio",
    "Kärnten": "Kärnten",
    "a=b%c": "a=b%c",
    "__HIVE_DEFAULT_PARTITION__": "_HIVE_DEFAULT_PARTITION_",
    "x" * 255: "x" * 255,
    "x" * 300: "x" * 255,
    "x" * 254 + " y": "x" * 254 + " ",
    "🍺" * 300: "🍺" * 255,
    "𠀀" * 256: "𠀀" * 255,
}
EDGE_CASE_CHARS = " _/:\x00\t\x1f\x7f\x85\xa0\u200baé.-&"


def test_partition_keys(spark):
    assert (
        evaluate_column_function(spark, text.partition_key, EXPECTED_KEYS)
        == EXPECTED_KEYS
    )


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.text(st.sampled_from(EDGE_CASE_CHARS) | st.characters(codec="utf-8")),
        min_size=30,
    )
)
def test_partition_key_matches_reference_sql(spark, values):
    sql = (
        f"SELECT value, {key_sql('value')} FROM (SELECT unnest(?::VARCHAR[]) AS value)"
    )
    expected = dict(duckdb.execute(sql, [values]).fetchall())
    assert evaluate_column_function(spark, text.partition_key, values) == expected


def test_partition_key_supports_non_string_input_and_custom_default_and_limit(spark):
    keys = evaluate_column_function(
        spark, lambda c: text.partition_key(c, "none", 3), [7, 12345, None], "int"
    )
    assert keys == {7: "7", 12345: "123", None: "none"}


def test_strip_matches_python_for_all_whitespace_characters(spark):
    whitespace = [
        chr(code_point)
        for code_point in range(sys.maxunicode)
        if chr(code_point).isspace()
    ]
    values = [
        f"{char}{char}a{char}b{char}"
        for char in [*whitespace, "\u200b", "\ufeff", "\x00"]
    ]
    assert evaluate_column_function(spark, text.strip_white_space, values) == {
        v: v.strip() for v in values
    }


def test_strip_handles_long_internal_whitespace_without_slowdown(spark):
    value = "a" + " " * 500_000 + "b"
    assert evaluate_column_function(spark, text.strip_white_space, [value + " "]) == {
        value + " ": value
    }


def test_trim_removes_only_ascii_spaces(spark):
    assert evaluate_column_function(spark, text.trim_spaces, [" \ta\xa0 "]) == {
        " \ta\xa0 ": "\ta\xa0"
    }


def test_is_filled_is_false_only_for_null_or_blank_values(spark):
    expected = {
        None: False,
        "": False,
        " \t\xa0\x85": False,
        "\u200b": True,
        " n/a ": True,
    }
    assert evaluate_column_function(spark, text.is_filled, expected) == expected


def test_partition_dir_names_and_lengths_match_spark_output(spark, tmp_path):
    keys = [
        "".join(map(chr, range(start, start + 32))) for start in (1, 33, 65, 97)
    ] + ["é🍺"]
    df = spark.createDataFrame([(key, 1) for key in keys], "k string, n int")
    df.write.partitionBy("k").parquet(str(tmp_path / "t"))

    assert folders(tmp_path / "t") == {partition_dir_name("k", key) for key in keys}
    lengths = evaluate_column_function(
        spark, lambda key: folder_bytes(F.lit("k"), key), keys
    )
    assert lengths == {key: len(partition_dir_name("k", key).encode()) for key in keys}


def test_partition_dir_name_limit_counts_bytes_after_escaping(spark):
    expected = {None: True}
    for char, max_repeats in {"x": 249, "é": 124, "%": 83}.items():
        expected |= {char * max_repeats: True, char * (max_repeats + 1): False}
    assert (
        evaluate_column_function(
            spark, lambda key: fits_partition_dir_name("state", key), expected
        )
        == expected
    )

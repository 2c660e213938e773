"""Schema evolution preserves every value. The records and truncated lines are synthetic."""

from __future__ import annotations

from decimal import Decimal

import pytest

from maltlake.schemas.evolution import LoadReport, append_load, describe_fields
from maltlake.sources.tables import read_partitioned
from tests.support import to_multiset, data_files, inject_rename_failures


@pytest.fixture
def table(tmp_path) -> str:
    return str(tmp_path / "records")


@pytest.fixture
def load(spark, table):
    def append_payloads(load_no: int, *payloads: str) -> LoadReport:
        payloads_df = spark.createDataFrame(
            [(payload,) for payload in payloads], "payload string"
        )
        return append_load(payloads_df, table, load_no)

    return append_payloads


def test_new_fields_become_columns_without_rewriting_existing_files(spark, table, load):
    assert load(1, '{"id":1,"a.b":[1,"x"]}', '{"id":', "[]") == LoadReport(
        1, 2, ["a.b", "id"], []
    )
    files_before = data_files(table)
    load(2, '{"id":2,"ID":true,"load_no":{"x":1},"":null}')

    assert files_before < data_files(table)
    result_df = read_partitioned(spark, table).select(
        "id", "`a.b`", "ID_", "load_no_.x", "_"
    )
    assert to_multiset(result_df) == to_multiset(
        [(1, ["1", "x"], None, None, None), (2, None, True, "1", None)]
    )


def test_type_widening_preserves_values(spark, table, load):
    json_values = [str(2**53 + 1), str(10**20), "9" * 45, "1.50", '"text"']
    expected_values = [
        [2**53 + 1],
        [Decimal(2**53 + 1), Decimal(10**20)],
        json_values[:3],
        [float(number) for number in json_values[:4]],
        [*json_values[:4], "text"],
    ]
    types = ["long", "decimal", "decimal", "double", "string"]
    changes = ["added", "retyped", "kept", "retyped", "retyped"]
    for load_no, value in enumerate(json_values):
        report = load(load_no, f'{{"n":{value}}}')
        row_count = load_no + 1
        assert {row.n for row in read_partitioned(spark, table).collect()} == set(
            expected_values[load_no]
        )
        fields_df = describe_fields(spark, table, report)
        assert to_multiset(fields_df) == to_multiset(
            [("n", types[load_no], changes[load_no], row_count, row_count)]
        )


def test_handles_empty_and_all_null_loads(spark, table, load):
    assert describe_fields(spark, table, load(1)).count() == 0
    load(2, "{}", '{"n":null}')
    assert to_multiset(describe_fields(spark, table, load(3))) == to_multiset(
        [("n", "string", "kept", 2, 0)]
    )
    report = load(4, '{"n":7}')
    assert to_multiset(describe_fields(spark, table, report)) == to_multiset(
        [("n", "long", "retyped", 3, 1)]
    )


def test_failed_load_leaves_table_unchanged_and_duplicate_load_is_rejected(
    spark, table, load
):
    load(1, '{"n":1}')
    files_before = data_files(table)
    with inject_rename_failures({4}), pytest.raises(OSError, match="refused"):
        load(2, '{"n":"two"}')
    assert data_files(table) == files_before

    assert load(2, '{"n":"two"}').retyped == ["n"]
    with pytest.raises(FileExistsError):
        load(2, '{"n":"two"}')

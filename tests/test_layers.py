"""On-disk tests of the bronze, silver and gold layers. Records and corrupt files are synthetic."""

from __future__ import annotations

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from maltlake.errors import (
    EmptyTableError,
    MissingColumnsError,
    PartitionKeyError,
    SchemaConflictError,
    TotalsError,
    UnreadableJsonError,
)
from maltlake.operators.checks import require_columns, require_rows
from maltlake.plans.gold import GoldReport, build_gold, read_gold
from maltlake.plans.quarantine import curate_lines
from maltlake.plans.silver import build_silver
from maltlake.sinks.tables import publish_json_rows
from maltlake.sinks.writers import write_partitioned
from maltlake.sources.json_files import JsonLayout
from maltlake.sources.tables import read_partitioned, read_partitions
from tests.support import to_multiset, data_files, folders, staging_folders

LISTINGS = [
    {
        "name": "Oar",
        "brewery_type": "micro",
        "state": "California",
        "city": "San Diego",
    },
    {
        "name": "Kiln",
        "brewery_type": "micro",
        "state": "California",
        "city": "Los Angeles",
    },
    {"name": "Weir", "brewery_type": "large", "state": "New York", "city": "New York"},
    {"name": "Rook", "brewery_type": "micro", "state": None, "city": "Unknown"},
]
EXPECTED_COUNTS = [
    ("micro", "California", 2),
    ("large", "New York", 1),
    ("micro", "Unknown", 1),
]


@pytest.fixture
def load(spark, lake, tmp_path):
    """Return a function that builds silver from a JSON array file and reads the table back."""

    def load_silver(records: list[dict] | str):
        bronze_path = tmp_path / "raw.json"
        bronze_path.write_text(
            records if isinstance(records, str) else json.dumps(records, indent=4)
        )
        build_silver(spark, str(bronze_path), lake.silver, JsonLayout.ARRAYS)
        return read_partitioned(spark, lake.silver)

    return load_silver


def codec(file: Path) -> str:
    return pq.ParquetFile(file).metadata.row_group(0).column(0).compression


def test_silver_is_partitioned_by_state_and_snappy_compressed(load, lake):
    assert load(LISTINGS).columns == ["brewery_type", "city", "name", "state"]
    assert folders(lake.silver) == {
        "state=California",
        "state=New York",
        "state=Unknown",
    }
    assert set(map(codec, data_files(lake.silver))) == {"SNAPPY"}


def test_gold_is_single_snappy_file_sorted_by_count_descending(spark, load, lake):
    load(LISTINGS)
    assert build_gold(spark, lake.silver, lake.gold) == GoldReport(groups=3, total=4)
    (file,) = data_files(lake.gold)
    assert [
        tuple(row.values()) for row in pq.read_table(lake.gold).to_pylist()
    ] == EXPECTED_COUNTS
    assert codec(file) == "SNAPPY"
    assert staging_folders(lake.root) == []


@pytest.mark.parametrize(
    ("field", "values", "keys"),
    [
        ("State", ["Ohio"], ["Ohio"]),
        ("state", [1, 1.5, None], ["1", "1.5", "Unknown"]),
        ("state", ["01", "1"], ["01", "1"]),
        ("state", [None], ["Unknown"]),
        ("state", ["x" * 249, "x" * 249], ["x" * 249, "x" * 249]),
    ],
    ids=["other case", "numbers", "codes", "only nulls", "longest"],
)
def test_state_partition_values_are_read_as_strings(load, field, values, keys):
    silver_df = load([{"id": 1, field: value} for value in values])
    assert sorted(row.state for row in silver_df.collect()) == keys


def test_missing_state_column_defaults_to_unknown(load, lake, caplog):
    assert load([{"id": 1}, {"id": 2}]).count() == 2
    assert folders(lake.silver) == {"state=Unknown"}
    assert "state is absent" in caplog.text


def test_nested_columns_are_logged_and_preserved(load, caplog):
    row = load([{"state": "Ohio", "tags": ["a", None], "geo": {"lat": 1.5}}]).first()
    assert (row.tags, row.geo.lat) == (["a", None], 1.5)
    assert "nested columns: geo, tags" in caplog.text


@pytest.mark.parametrize(
    ("content", "error"),
    [
        ("[]", EmptyTableError),
        ("", EmptyTableError),
        (json.dumps(LISTINGS)[:-20], UnreadableJsonError),
        ("[1, 2]", UnreadableJsonError),
        (json.dumps(LISTINGS) * 2, UnreadableJsonError),
        ("\n".join(map(json.dumps, LISTINGS)), UnreadableJsonError),
        ('[{"state": "Ohio"}]', PartitionKeyError),
        (json.dumps([{"id": 1, "state": "é" * 125}]), PartitionKeyError),
    ],
    ids=[
        "empty",
        "no bytes",
        "cut",
        "no objects",
        "two arrays",
        "lines",
        "only key",
        "long key",
    ],
)
def test_invalid_bronze_leaves_existing_silver_unchanged(load, lake, content, error):
    load(LISTINGS)
    original_files = data_files(lake.silver)
    with pytest.raises(error):
        load(content)
    assert data_files(lake.silver) == original_files
    assert staging_folders(lake.root) == []


def test_truncated_line_fails_load_even_with_explicit_schema(spark, lake):
    df = spark.createDataFrame(LISTINGS)
    publish_json_rows(df, lake.bronze)
    Path(lake.bronze, "part-torn.json").write_text('{"name": "Oar", "sta')
    with pytest.raises(UnreadableJsonError):
        build_silver(spark, lake.bronze, lake.silver, schema=df.schema)


def test_load_keeps_indented_duplicate_and_empty_records_but_skips_blank_lines(
    spark, lake, tmp_path
):
    record = '{"id":1,"name":"","state":"Ohio"}'
    bronze_path = tmp_path / "raw.json"
    lines = [
        record,
        "",
        record,
        " \t",
        f" \t{record}",
        "{}",
        '{"id":1,"name":null,"state":null}',
    ]
    bronze_path.write_text("\n".join(lines))
    schema = StructType.fromDDL("id bigint, name string, state string")
    assert build_silver(spark, str(bronze_path), lake.silver, schema=schema) == 5
    assert to_multiset(read_partitioned(spark, lake.silver)) == to_multiset(
        [*[(1, "", "Ohio")] * 3, (None, None, "Unknown"), (1, None, "Unknown")]
    )


@pytest.mark.parametrize(
    "line", ["null", "7", '[{"id":2}]', "{", ' {"id":', '\xa0{"id":2}']
)
def test_non_object_line_fails_load(spark, lake, tmp_path, line):
    bronze_path = tmp_path / "raw.json"
    schema = StructType.fromDDL("id bigint, state string")
    bronze_path.write_text(f'{{"id":1}}\n{line}', encoding="utf-8")
    with pytest.raises(UnreadableJsonError):
        build_silver(spark, str(bronze_path), lake.silver, schema=schema)


def test_all_null_column_is_preserved_through_ingestion_and_schema_inference(
    spark, lake
):
    df = spark.createDataFrame([("Ohio", None)], "state string, fax string")
    publish_json_rows(df, lake.bronze)
    build_silver(spark, lake.bronze, lake.silver)
    assert read_partitioned(spark, lake.silver).first().asDict() == {
        "fax": None,
        "state": "Ohio",
    }


@pytest.mark.parametrize("job", [build_silver, build_gold])
def test_missing_input_fails_without_writing_output(spark, lake, job):
    with pytest.raises(FileNotFoundError):
        job(spark, f"{lake.root}/nowhere", lake.gold)
    assert not Path(lake.root).exists()


def test_null_types_are_grouped_only_with_lowercase_unknown(spark, load, lake):
    load(
        [
            {"state": "Ohio", "brewery_type": brewery_type}
            for brewery_type in (None, "unknown", "Unknown", "")
        ]
    )
    build_gold(spark, lake.silver, lake.gold)
    counts_df = read_gold(spark, lake.gold).drop("state")
    assert to_multiset(counts_df) == to_multiset(
        [("unknown", 2), ("Unknown", 1), ("", 1)]
    )


def test_brewery_type_is_required_for_gold_but_not_silver(spark, load, lake):
    load([{"id": 1, "state": "Ohio"}])
    with pytest.raises(MissingColumnsError, match="brewery_type"):
        build_gold(spark, lake.silver, lake.gold)


def test_validation_checks_for_empty_table_then_reports_all_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match="brewery_type, state"):
        require_columns(spark.range(1), ["ID", "brewery_type", "state"], "t")
    with pytest.raises(EmptyTableError):
        require_columns(spark.range(0), ["state"], "t")
    with pytest.raises(EmptyTableError):
        require_rows(None, "t")


@pytest.mark.parametrize("has_file", [True, False])
def test_gold_rejects_empty_silver(spark, lake, has_file):
    empty_df = spark.createDataFrame([], "brewery_type string, state string")
    empty_df.write.parquet(lake.silver, partitionBy=None if has_file else "state")
    with pytest.raises(EmptyTableError):
        build_gold(spark, lake.silver, lake.gold)
    assert not Path(lake.gold).exists()


@pytest.mark.parametrize(
    "demand", [{"expected_rows": 2}, {"min_groups": 2}, {"min_total": 2}]
)
def test_failed_totals_check_leaves_existing_gold_unchanged(spark, load, lake, demand):
    load(LISTINGS)
    build_gold(spark, lake.silver, lake.gold)
    load(LISTINGS[:1])
    with pytest.raises(TotalsError):
        build_gold(spark, lake.silver, lake.gold, **demand)
    assert to_multiset(read_gold(spark, lake.gold)) == to_multiset(EXPECTED_COUNTS)


def test_gold_defaults_type_to_unknown_for_files_missing_the_column(spark, load, lake):
    load(LISTINGS)
    legacy_df = spark.createDataFrame([("Elm", "Alaska")], "name string, state string")
    write_partitioned(legacy_df, lake.silver, "state", append=True)
    build_gold(spark, lake.silver, lake.gold)
    assert to_multiset(read_gold(spark, lake.gold)) == to_multiset(
        [*EXPECTED_COUNTS, ("unknown", "Alaska", 1)]
    )


def test_mismatched_column_types_across_files_raise_schema_conflict(spark, load, lake):
    load(LISTINGS)
    int_name_df = spark.createDataFrame([(7, "Ohio")], "name int, state string")
    write_partitioned(int_name_df, lake.silver, "state", append=True)
    with pytest.raises(SchemaConflictError):
        read_partitioned(spark, lake.silver)


def test_read_partitions_prunes_unrequested_partitions(spark, load, lake):
    load(LISTINGS)
    assert read_partitions(spark, lake.silver, "state", ["Nowhere"]).count() == 0
    Path(lake.silver, "state=California", "part-broken.parquet").write_text(
        "not Parquet"
    )
    df = read_partitions(
        spark, lake.silver, "state", ["New York", "New York", "Nowhere"]
    )
    assert to_multiset(df.select("name", "state")) == to_multiset(
        [("Weir", "New York")]
    )


def test_quarantined_lines_include_payload_and_reason(spark, lake):
    long_state = json.dumps({"state": "%" * 84})
    payloads = ['{"state":"Ohio"}', '{"state":"Oh', long_state]
    lines_df = spark.createDataFrame(
        list(enumerate(payloads)), "line_id bigint, payload string"
    )

    counts = curate_lines(lines_df, lake.silver, lake.quarantine)
    assert counts == {"silver": 1, "malformed": 1, "long_state": 1}
    assert folders(lake.silver) == {"state=Ohio"}
    assert to_multiset(
        spark.read.parquet(lake.quarantine).select("payload", "reason")
    ) == to_multiset([('{"state":"Oh', "malformed"), (long_state, "long_state")])

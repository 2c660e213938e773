"""Tests for strict JSON parsing. The malformed inputs are synthetic."""

from __future__ import annotations

import json
from random import Random

import pytest

from maltlake.functions import json_text
from maltlake.sources.records import with_fields
from tests.support import evaluate_column_function

NON_OBJECT_INPUTS = [
    *(None, "", " ", "null", "7", '""', '"{}"', "[]", "[{}]", "\ufeff{}"),
    *(
        '{"a":1',
        '{"a":1,}',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01}',
        '{"a":"x\ty"}',
        '{"a":"\\q"}',
    ),
    *(
        '{"a":1} x',
        '{"a":1}{"a":2}',
        '{"a":1},"b":2',
        '{"a":1},"b":{}',
        '{"a":1}}}',
        '{"a":1}]',
    ),
]


def parse(text: str) -> object:
    """Parse strictly with Python's ``json`` module, returning ``None`` for invalid JSON."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None


def kinds_of(text):
    return json_text.field_kinds(json_text.infer_shape(text))


def generate_corrupted_copies(text: str, count: int) -> set[str]:
    """Return copies of ``text`` with a random substring deleted or replaced by a JSON token."""
    rng = Random(1)
    tokens = ["", "", '"', "\\", ",", ":", "{", "}", "[", "]", " ", "0", "null"]
    offsets = (rng.randrange(len(text) + 1) for _ in range(count))
    return {
        text[:i] + rng.choice(tokens) + text[i + rng.choice([0, 1, 1, 9]) :]
        for i in offsets
    }


@pytest.mark.parametrize(
    "read",
    [json_text.field_names, kinds_of, lambda c: json_text.parse_object(c, "b string")],
    ids=["names", "kinds", "fields"],
)
def test_returns_null_unless_input_is_single_valid_object(spark, read):
    assert evaluate_column_function(spark, read, NON_OBJECT_INPUTS) == dict.fromkeys(
        NON_OBJECT_INPUTS
    )


def test_corrupted_object_validation_matches_strict_parser(spark):
    valid_json = '{"id": -1.5e3, "na\\"me":"a \\"}\\\\ é","geo":{"t":[1,null,true]}}'
    texts = generate_corrupted_copies(valid_json, 3_000)
    expected_names = {
        t: sorted(parse(t)) if isinstance(parse(t), dict) else None for t in texts
    }
    field_types = evaluate_column_function(spark, kinds_of, texts)

    assert (
        evaluate_column_function(spark, json_text.field_names, texts) == expected_names
    )
    assert {
        t: k if k is None else sorted(f.field for f in k)
        for t, k in field_types.items()
    } == expected_names


def test_corrupted_array_validation_and_splitting_match_strict_parser(spark):
    texts = generate_corrupted_copies(
        '[{"a":"}, {\\"\\\\"},\n {"b":[{},{"c":"]"}]} ,{}]', 3_000
    )
    valid_pages = {
        text: page
        for text in texts
        if isinstance(page := parse(text), list)
        and all(isinstance(r, dict) for r in page)
    }
    expected_counts = {
        text: len(valid_pages[text]) if text in valid_pages else None for text in texts
    }
    actual = evaluate_column_function(spark, json_text.split_records, valid_pages)

    assert (
        evaluate_column_function(spark, json_text.count_records, texts)
        == expected_counts
    )
    assert {
        text: list(map(json.loads, records)) for text, records in actual.items()
    } == valid_pages


def test_split_records_returns_single_lines_with_verbatim_values(spark):
    first_record = (
        '{"n":0.12345678901234567890123, "big":1E400,"s":"\\u00e9 é 🍺","d":1,"d":null}'
    )
    text = f'[\r\n  {first_record},\n  {{\n    "a": "x\\ny"\n  }}\n]\n'
    assert evaluate_column_function(spark, json_text.split_records, [text]) == {
        text: [first_record, '{"a": "x\\ny"}']
    }


def test_split_records_handles_deeply_nested_and_large_records(spark):
    nested_record = {"leaf": "}"}
    for _ in range(30):
        nested_record = {"inner": nested_record}
    pages = [
        [{"id": 1}, nested_record, {"id": 2}],
        [{"quotes": '"' * 50_000, "list": [{}] * 50_000}],
    ]
    actual = evaluate_column_function(
        spark, json_text.split_records, map(json.dumps, pages)
    )
    assert [list(map(json.loads, actual[json.dumps(page)])) for page in pages] == pages


def test_field_types_are_inferred_from_literal_syntax(spark):
    expected_types = {
        "null": "null",
        "false": "boolean",
        "-9223372036854775808": "long",
        "9223372036854775808": "decimal",
        "9" * 60: "decimal",
        "1.0": "double",
        "1e2": "double",
        "1E400": "double",
        "[]": "array",
        "{}": "object",
        **dict.fromkeys(['""', '"7"', '"true"', '"{}"', '"[1]"'], "string"),
    }
    actual = evaluate_column_function(
        spark, kinds_of, (f'{{"a":{value}}}' for value in expected_types)
    )
    assert {
        value: actual[f'{{"a":{value}}}'][0].kind for value in expected_types
    } == expected_types


def test_duplicate_key_counts_once_and_uses_last_value(spark):
    text = '{"a":1,"A":2,"a":"x"}'
    assert evaluate_column_function(spark, kinds_of, [text])[text] == [
        ("A", "long"),
        ("a", "string"),
    ]


def test_extracts_fields_as_raw_strings_and_ids_as_64_bit_integers(spark):
    expected = {
        '{"id":5,"state":"x"}': (5, "x"),
        '{"\\u0069d":-9223372036854775808,"state":""}': (-(2**63), ""),
        '{"id":9223372036854775808,"state":7}': (None, "7"),
        '{"id":"5","state":true}': (None, "true"),
        '{"id":5.0,"name":"1 \\" 2","state":0.0001}': (None, "0.0001"),
        '{"id":5e0,"state":"1.50"}': (None, "1.50"),
        '{"id":[5],"state":[1, {"a":null}]}': (None, '[1,{"a":null}]'),
        '{"Id":5,"State":"x"}': (None, None),
        '{"state":{"a": 1.50, "b": [1e400, "1 , 2"]}}': (
            None,
            '{"a":1.50,"b":[1e400,"1 , 2"]}',
        ),
        '{"state":"[1.50, 2]"}': (None, "[1.50, 2]"),
        '{"state":-0}': (None, "-0"),
    }
    df = spark.createDataFrame([(payload,) for payload in expected], "payload string")
    assert {
        r.payload: (r.id, r.state) for r in with_fields(df, ["state"]).collect()
    } == expected


def test_preserves_number_formatting_and_number_like_strings(spark):
    literals = [
        "0",
        "-0",
        "-7",
        "1.50",
        "-0.0001",
        "9e99",
        "1e400",
        "-1e400",
        "[1.50]",
        '{"a":-0}',
    ]
    strings = [
        "",
        ".",
        "0",
        "-",
        "1.",
        "9.0E9",
        "1.2.3",
        "4 Elm St.",
        "[1, 2",
        "{ }",
        '"Infinity"',
    ]
    expected = (
        {"null": None}
        | {text: text for text in literals}
        | {json.dumps(s): s for s in strings}
    )
    rows = [(json_value, f'{{"state": {json_value}}}') for json_value in expected]
    df = spark.createDataFrame(rows, "written string, payload string")
    assert {
        row.written: row.state for row in with_fields(df, ["state"]).collect()
    } == expected

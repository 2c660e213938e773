"""Strict JSON parsing for string columns.

``from_json`` alone is too permissive for raw data: it accepts single quotes and ``NaN``, returns
partial results for malformed input and ignores trailing content. The parsers here return null
unless the entire string is a single valid value with the expected structure.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from maltlake.functions.arrays import let, running_sums

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
# Sentinel keys that wrap the input during parsing.
_START, _END = "maltlake:start", "maltlake:end"
# Marker key that preserves a number's original formatting through parsing.
_NUMBER_MARKER = "maltlake:number"

_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_STRING_PATTERN = r'"[^"\\]*(?:\\.[^"\\]*)*+"'
_INTEGER_PATTERN = r"\A-?\d+\z"
_FLOAT_PATTERN = r"\A-?\d+\.\d+(?:E-?\d+)?\z"


def parse_object(text: Column, fields: str) -> Column:
    """Parse one JSON object into a struct of ``fields``, such as ``"id variant, name string"``.

    Declare fields as string or variant. These types accept any JSON value, so a null result
    always means that the input is not a valid object.
    """
    return _parse_strict(text, f"struct<{fields}>")


def is_empty_object(text: Column) -> Column:
    """Check whether a string is ``{}``, ignoring whitespace."""
    return text.rlike(
        rf"\A{_WHITESPACE_PATTERN}\{{{_WHITESPACE_PATTERN}\}}{_WHITESPACE_PATTERN}\z"
    )


def count_records(text: Column) -> Column:
    """Count the elements of a JSON array of objects. Return null for any other input."""
    records = _parse_strict(text, f"array<struct<`{_START}` string>>")
    return let(
        records, lambda parsed: F.when(F.forall(parsed, F.isnotnull), F.size(parsed))
    )


def split_records(text: Column) -> Column:
    """Split a valid JSON array of objects into one single-line string per record.

    Numbers and escape sequences are preserved verbatim; only line breaks and indentation are
    removed. The input is split after every brace outside a string literal, and a record ends
    where the brace depth returns to zero, so any nesting depth is supported.
    """

    def assemble_records(segments: Column) -> Column:
        def build_record(start: Column, end: Column) -> Column:
            body = F.slice(segments, start + 2, end - start - 1)
            return F.concat(F.lit("{"), F.array_join(body, ""))

        def split_at(ends: Column) -> Column:
            return F.zip_with(
                F.slice(F.array_prepend(ends, 0), 1, F.size(ends)), ends, build_record
            )

        depth_deltas = F.transform(
            segments, lambda segment: F.when(segment.endswith("{"), 1).otherwise(-1)
        )
        ends = F.transform(
            running_sums(depth_deltas), lambda depth, i: F.when(depth == 0, i + 1)
        )
        return let(F.filter(ends, F.isnotnull), split_at)

    has_newlines = text.contains("\n") | text.contains("\r")
    single_line = F.when(
        has_newlines, F.regexp_replace(text, r"[\r\n][ \t]*", "")
    ).otherwise(text)
    segment_pattern = rf'\G(?:[^"{{}}]+|{_STRING_PATTERN})*+[{{}}]'
    return let(
        F.regexp_extract_all(single_line, F.lit(segment_pattern), 0), assemble_records
    )


def integer_value(value: Column) -> Column:
    """Return a variant's value if it is a JSON integer that fits in 64 bits, otherwise null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def extract_raw_text(text: Column, *path: str) -> Column:
    """Extract the field at ``path`` in a valid object: strings unquoted, other values as JSON.

    The JSON keeps the original formatting of numbers and has no whitespace between tokens.
    """
    numbers_wrapped = F.regexp_replace(
        text,
        rf'\G((?:[^"\d-]+|{_STRING_PATTERN})*+)([\d.eE+-]++)',
        f'$1{{"{_NUMBER_MARKER}":"$2"}}',
    )
    schema = StringType()
    for name in reversed(path):
        schema = StructType([StructField(name, schema)])
    value = F.from_json(numbers_wrapped, schema)
    for name in path:
        value = value[name]
    return F.regexp_replace(value, rf'\{{"{_NUMBER_MARKER}":"([^"]*)"\}}', "$1")


def extract_field_text(value: Column, text: Column, *path: str) -> Column:
    """Compute :func:`extract_raw_text` cheaply by reusing the ``value`` Spark parsed as a string.

    Spark reformats some numbers, such as ``0.0001`` to ``1.0E-4``. The rare values that may
    have been reformatted are extracted again from the raw JSON.
    """
    return F.when(_may_be_reformatted(value), extract_raw_text(text, *path)).otherwise(
        value
    )


def is_integer_text(text: Column) -> Column:
    """Check whether a string consists of digits with an optional leading minus sign."""
    return text.rlike(_INTEGER_PATTERN)


def field_names(text: Column) -> Column:
    """Return the sorted, distinct top-level field names of a JSON object, or null if invalid."""
    return F.sort_array(
        F.array_distinct(F.map_keys(_parse_strict(text, "map<string, string>")))
    )


def infer_shape(text: Column) -> Column:
    """Infer a JSON object's shape (field names and value types). Return null for other input.

    Most records share a few shapes, so aggregate by shape before calling :func:`field_kinds`.
    """
    members = _parse_strict(_mark_strings(text), "map<string, string>")
    return let(members, lambda parsed: F.when(parsed.isNotNull(), _build_shape(parsed)))


def infer_record_shapes(text: Column) -> Column:
    """Apply :func:`infer_shape` across a JSON array of objects. Return null for other input."""
    records = _parse_strict(_mark_strings(text), "array<map<string, string>>")
    return let(
        records,
        lambda parsed: F.when(
            F.forall(parsed, F.isnotnull), F.transform(parsed, _build_shape)
        ),
    )


def field_kinds(shape: Column) -> Column:
    """Convert a shape to ``(field, kind)`` structs, keeping the last of any duplicate keys.

    The kinds are null, boolean, long (an integer that fits in 64 bits), decimal (a wider integer),
    double (a number with a fractional part or an exponent), string, array and object.
    """

    def build_field(marked_name: Column, kind: Column) -> Column:
        name = F.replace(F.substr(marked_name, F.lit(2)), F.lit('" '), F.lit('"'))
        return F.struct(name.alias("field"), kind.alias("kind"))

    names = shape["names"]
    size = F.size(shape["names"])
    fields = F.zip_with(names, shape["kinds"], build_field)
    deduplicated = F.filter(
        fields, lambda _, i: ~F.array_contains(F.slice(names, i + 2, size), names[i])
    )
    return F.when(F.size(F.array_distinct(names)) == size, fields).otherwise(
        deduplicated
    )


def _may_be_reformatted(value: Column) -> Column:
    """Check whether Spark may have reformatted a value parsed as a string (nested, float or -0).

    This runs on every string field of every record, so cheap comparisons precede the regex.
    """
    is_nested = value.startswith("[") | value.startswith("{")
    # The minus sign and the digits sort before the colon, and letters after it.
    is_float = (value < ":") & value.contains(".") & value.rlike(_FLOAT_PATTERN)
    return is_nested | is_float | value.isin("0", '"Infinity"', '"-Infinity"')


def _parse_strict(text: Column, data_type: str) -> Column:
    """Parse a JSON value, wrapping it between two sentinel keys to reject trailing content."""
    wrapped = F.concat(
        F.lit(f'{{"members":{{"{_START}":'), text, F.lit(f',"{_END}":null}}}}')
    )
    parsed = F.from_json(
        wrapped, f"members map<string, {data_type}>, error string", _STRICT_JSON_OPTIONS
    )

    def unwrap(result: Column) -> Column:
        members = result["members"]
        is_valid = result["error"].isNull() & (
            F.map_keys(members) == F.lit([_START, _END])
        )
        return F.when(is_valid, members[_START])

    return let(parsed, unwrap)


def _mark_strings(text: Column) -> Column:
    """Insert a space after every quote so ``"7"`` and ``7`` still differ when parsed as strings.

    Every JSON string then starts with a space, and the validity of the input is unchanged.
    """
    return F.replace(text, F.lit('"'), F.lit('" '))


def _build_shape(marked_members: Column) -> Column:
    kinds = F.transform(F.map_values(marked_members), _infer_json_type)
    return F.struct(F.map_keys(marked_members).alias("names"), kinds.alias("kinds"))


def _infer_json_type(marked_value: Column) -> Column:
    return (
        F.when(marked_value.isNull(), "null")
        .when(marked_value.startswith(" "), "string")
        .when(marked_value.startswith("{"), "object")
        .when(marked_value.startswith("["), "array")
        .when(marked_value.isin("true", "false"), "boolean")
        .when(~is_integer_text(marked_value), "double")
        .when(marked_value.try_cast("bigint").isNull(), "decimal")
        .otherwise("long")
    )

"""Strict parsing of JSON objects.

`from_json` is lenient in ways that would let malformed input pass as valid: it stops after the
first value, accepts single quotes and returns partial results on error. These functions accept a
string only if all of it is a single JSON object. For duplicate keys, the last value wins.

Non-string values are returned as compact JSON text. Spark reformats that text by rounding numbers
and escaping characters above U+FFFF. The few inputs that may be affected are parsed again after
`protect_json_literals`, and their original values are recovered with `restored`.
"""

import secrets
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    concat,
    concat_ws,
    format_string,
    from_json,
    get,
    get_json_object,
    left,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    map_values,
    regexp_replace,
    replace,
    size,
    struct,
    substr,
    transform,
    transform_keys,
    transform_values,
    try_validate_utf8,
    when,
)

from wiredesk.functions.values import let

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# Randomized per application so it cannot collide with input data. It never appears in the output.
_SENTINEL = "m" + secrets.token_hex(8)

# The input is parsed as the first element of an array whose second element has the `_END` key. The
# parser reaches that key only if there is no trailing content after the input's first value.
_ITEMS = f"{_SENTINEL}_items"
_END = f"{_SENTINEL}_end"

# Prefix that `tag_strings` adds to every string, including keys.
STRING_TAG = "s"
_STRING = r'"((?:[^"\\]++|\\.)*+"?)'
_NEXT_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)([0-9-][0-9.eE+-]*+)'
_REFORMATTED_PATTERN = r'\n(?:[\[{]|"-?Infinity"|-?[0-9]++\.|0\n)'


def _parse_wrapped_json(text: Column, element_type: str) -> Column:
    wrapped = concat(lit(f'{{"{_ITEMS}":['), text, lit(f',{{"{_END}":""}}]}}'))
    return from_json(
        wrapped, f"{_ITEMS} ARRAY<{element_type}>, corrupt STRING", _STRICT_JSON_OPTIONS
    )


def _get_single_item(parsed: Column) -> Column:
    items = parsed[_ITEMS]
    is_valid = (
        parsed["corrupt"].isNull()
        & (size(items) == 2)
        & get(items, 1)[_END].isNotNull()
    )
    return when(is_valid, get(items, 0))


def decode_utf8(raw: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return try_validate_utf8(raw.cast("string"))


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one JSON value of any type."""
    return let(
        _parse_wrapped_json(text, "STRING")[_ITEMS],
        lambda items: get(items, 1).eqNullSafe(f'{{"{_END}":""}}') & (size(items) == 2),
    )


def parse_json_object(text: Column, fields_ddl: str) -> Column:
    """Parse a JSON object into a struct with the schema `fields_ddl`, such as `a STRING`.

    Returns null if the text is not a single object or a member does not match its type. STRING
    fields accept any value: non-strings become compact JSON text, which Spark may reformat.
    """
    return let(
        _parse_wrapped_json(text, f"STRUCT<{fields_ddl}, {_END} STRING>"),
        _get_single_item,
    )


def extract_json_fields(text: Column, keys: tuple[str, ...]) -> Column:
    """Extract `keys` as a struct of strings, or null if the text is not a single JSON object."""
    fields_ddl = ", ".join(f"{key} STRING" for key in keys)

    def transform_fields(func: Callable[[Column], Column], parsed: Column) -> Column:
        return when(
            parsed.isNotNull(), struct(*(func(parsed[key]).alias(key) for key in keys))
        )

    def preserve_literals(parsed: Column) -> Column:
        reparsed = let(
            parse_json_object(protect_json_literals(text), fields_ddl),
            lambda protected: transform_fields(restored, protected),
        )
        needs_reparse = may_be_reformatted(*(parsed[key] for key in keys))
        return when(needs_reparse, reparsed).otherwise(
            transform_fields(lambda value: value, parsed)
        )

    return let(parse_json_object(text, fields_ddl), preserve_literals)


def json_members(text: Column) -> Column:
    """Parse a JSON object into a map of strings, or null if the text is not a single object."""

    def preserve_literals(members: Column) -> Column:
        reparsed = transform_values(
            _parse_members(protect_json_literals(text)),
            lambda _, value: restored(value),
        )
        reparsed = transform_keys(
            reparsed, lambda key, _: replace(key, lit(f"{_SENTINEL}!"))
        )
        return when(may_be_reformatted(map_values(members)), reparsed).otherwise(
            members
        )

    return let(_parse_members(text), preserve_literals)


def may_be_reformatted(*values: Column) -> Column:
    """Check whether Spark may have reformatted any of these strings or arrays of strings."""
    return concat_ws("\n", lit(""), *values, lit("")).rlike(_REFORMATTED_PATTERN)


def protect_json_literals(text: Column) -> Column:
    """Quote numbers in valid JSON with sentinels, and add a sentinel after escaped backslashes."""
    with_quoted_numbers = regexp_replace(
        text, _NEXT_NUMBER, f'$1"{_SENTINEL}<$2>{_SENTINEL}"'
    )
    return regexp_replace(with_quoted_numbers, r"\\(?:\\|u005[cC])", f"$0{_SENTINEL}!")


def restored(value: Column) -> Column:
    """Restore the original numbers and characters in a value parsed after `protect_json_literals`."""
    # Every backslash in the content is followed by the sentinel, so Spark added these escapes.
    quoted = format_string(
        '["%s"]', regexp_replace(value, r'\\(?!uD[89A-F])|"', r"\\$0")
    )
    unescaped = when(value.contains("\\uD"), get_json_object(quoted, "$[0]")).otherwise(
        value
    )
    return regexp_replace(unescaped, f'{_SENTINEL}!|"?{_SENTINEL}<|>{_SENTINEL}"?', "")


def _parse_members(text: Column) -> Column:
    return let(
        let(_parse_wrapped_json(text, "MAP<STRING, STRING>"), _get_single_item),
        _deduplicate_keys,
    )


def _deduplicate_keys(members: Column) -> Column:
    keys = map_keys(members)
    last_entries = F.filter(
        map_entries(members),
        lambda entry, index: ~array_contains(
            F.slice(keys, index + 2, size(keys)), entry["key"]
        ),
    )
    has_duplicates = size(array_distinct(keys)) < size(keys)
    return when(has_duplicates, map_from_entries(last_entries)).otherwise(members)


def tag_strings(text: Column) -> Column:
    """Prefix every string in the JSON text with `STRING_TAG`.

    The string `"[1]"` and the array `[1]` are indistinguishable once parsed as text. After
    tagging, the first character of a value identifies its type; see `tagged_type`.
    """
    return regexp_replace(text, _STRING, f'"{STRING_TAG}$1')


def tagged_type(value: Column) -> Column:
    """Infer the type of a value parsed from tagged JSON.

    Returns one of `null`, `string`, `object`, `array`, `boolean`, `integer` (a number with no
    fraction or exponent) or `float`.
    """
    first_char = left(value, lit(1))
    return (
        when(value.isNull(), "null")
        .when(first_char == STRING_TAG, "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .when(value.rlike(r"\A-?[0-9]++\z"), "integer")
        .otherwise("float")
    )


def json_member_types(text: Column) -> Column:
    """Return an array of (`field_name`, `value_type`) structs, one per member of a JSON object."""
    return transform(
        map_entries(_parse_members(tag_strings(text))),
        lambda entry: struct(
            substr(entry["key"], lit(len(STRING_TAG) + 1)).alias("field_name"),
            tagged_type(entry["value"]).alias("value_type"),
        ),
    )

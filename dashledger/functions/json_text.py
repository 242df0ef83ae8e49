"""Strict parsing of JSON whose values may have any type.

With a string schema, Spark's parser returns any value as text, but loses its type and reformats numbers. The input is
therefore *tagged* first: every string, including keys, gets a leading colon, and every number becomes a string with a
trailing colon. A value's type can then be determined from its first character.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    coalesce,
    concat,
    from_json,
    get,
    json_object_keys,
    lit,
    map_entries,
    regexp_replace,
    schema_of_variant,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}

# Randomized so that input data cannot forge the sentinel.
_SENTINEL = f"seal_{uuid.uuid4().hex}"

# All quantifiers are possessive, so matching takes linear time and needs no stack, regardless of value length.
_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_NUMBER_PATTERN = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"
_NEXT_SCALAR_PATTERN = (
    rf'\G([^"\d-]*+)(?:"({_STRING_BODY_PATTERN})"|({_NUMBER_PATTERN})(?!\s*+:))'
)
_TAGGED_SCALAR_PATTERN = rf'"([^":]++):"|("):({_STRING_BODY_PATTERN}")'


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` references it."""
    return get(transform(array(value), func), 0)


def _parse_with_sentinel(
    text: Column, data_type: str, sentinel: str, is_sentinel: Callable[[Column], Column]
) -> Column:
    """Parse the text as exactly one JSON value.

    Spark stops after the first value, so the text is wrapped in an array that ends with a sentinel. Input that
    contains several values, or closes the array itself, is detected because the sentinel is shifted or missing.
    """
    wrapped = concat(lit(f'{{"{_SENTINEL}":['), text, lit(f",{sentinel}]}}"))

    def extract_single_value(parsed: Column) -> Column:
        values = parsed[_SENTINEL]
        is_valid = (
            parsed.misfit.isNull()
            & (array_size(values) == 2)
            & is_sentinel(get(values, 1))
        )
        return when(is_valid, get(values, 0))

    return let(
        from_json(
            wrapped,
            f"{_SENTINEL} ARRAY<{data_type}>, misfit STRING",
            _STRICT_JSON_OPTIONS,
        ),
        extract_single_value,
    )


def parse_object(text: Column, fields: str) -> Column:
    """Parse an object with fields such as ``a: INT, b: STRING``; null on invalid JSON or any schema mismatch."""
    return _parse_with_sentinel(
        text,
        f"STRUCT<{fields}, {_SENTINEL}: BOOLEAN>",
        f'{{"{_SENTINEL}":true}}',
        lambda last: last[_SENTINEL],
    )


def parse_tagged(text: Column) -> Column:
    """Parse the text into a tagged value, or return null if it is not valid JSON."""
    tagged = regexp_replace(text, _NEXT_SCALAR_PATTERN, '$1"$3:$2"')
    return _parse_with_sentinel(
        tagged, "STRING", f'"{_SENTINEL}"', lambda last: last == _SENTINEL
    )


def to_tagged_string(text: Column) -> Column:
    """Convert plain text to a tagged string."""
    return concat(lit(":"), text)


def is_object(tagged: Column) -> Column:
    """Return whether a tagged value is an object; never null."""
    return tagged.startswith("{").eqNullSafe(True)


def elements_of(tagged: Column) -> Column:
    """Return the tagged elements of an array, or null for any other type."""
    return when(tagged.startswith("["), from_json(tagged, "ARRAY<STRING>"))


def get_members(tagged: Column, *names: str) -> Column:
    """Extract the named members of an object as a struct of tagged values. Duplicate keys use the last value."""
    tagged_schema, output_schema = (
        ", ".join(f"`{tag}{name}` STRING" for name in names) for tag in (":", "")
    )
    members = let(
        tagged, lambda value: when(is_object(value), from_json(value, tagged_schema))
    )
    return members.cast(f"STRUCT<{output_schema}>")


def has_member(tagged: Column, name: str) -> Column:
    """Return whether an object contains the given key, even if its value is null."""
    return array_contains(json_object_keys(tagged), f":{name}")


def get_entries(tagged: Column) -> Column:
    """Return every ``name`` and tagged ``value`` of an object in order, including duplicate keys."""
    entries = map_entries(from_json(tagged, "MAP<STRING, STRING>"))
    return transform(
        entries,
        lambda entry: struct(
            get_string(entry.key).alias("name"), entry.value.alias("value")
        ),
    )


def get_json_type(tagged: Column) -> Column:
    """Return ``string``, ``array``, ``object``, ``boolean``, ``integer`` or ``float``; null for a null value."""
    return (
        when(tagged.startswith(":"), "string")
        .when(tagged.startswith("["), "array")
        .when(tagged.startswith("{"), "object")
        .when(~tagged.endswith(":"), "boolean")
        .when(tagged.rlike("[.eE]"), "float")
        .when(tagged.isNotNull(), "integer")
    )


def get_string(tagged: Column) -> Column:
    """Return the content of a tagged string, or null for any other type."""
    return when(tagged.startswith(":"), substr(tagged, lit(2)))


def scalar_text(tagged: Column) -> Column:
    """Return a string's content or the original text of a number or boolean; null for any other type."""
    is_nested = tagged.startswith("[") | tagged.startswith("{")
    return coalesce(
        get_string(tagged), when(~is_nested, substring_index(tagged, ":", 1))
    )


def tagged_to_text(tagged: Column) -> Column:
    """Like ``scalar_text``, but return arrays and objects as JSON text."""
    return coalesce(
        scalar_text(tagged), regexp_replace(tagged, _TAGGED_SCALAR_PATTERN, "$1$2$3")
    )


def get_variant_string(value: Column) -> Column:
    """Return a variant's value if it is a string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))

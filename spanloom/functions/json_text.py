"""Column expressions for validating and parsing JSON lines."""

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    concat,
    expr,
    from_json,
    get,
    lit,
    map_entries,
    map_filter,
    map_from_entries,
    map_keys,
    regexp_replace,
    size,
    struct,
    when,
)

from spanloom.functions.attributes import deduplicate_entries
from spanloom.functions.fields import Field, field, let

JSON_WHITESPACE = " \t\r\n"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# The sentinel key is random so that input lines can neither spoof it nor collide with it.
_END_SENTINEL = f"end_{uuid.uuid4().hex}"

# Captures the text up to the next number outside a string, then the number itself. `\G` anchors each match
# to the end of the previous one, so a match never starts inside a string.
_NEXT_NUMBER_PATTERN = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'

# Fast path for nearly all log lines: a flat object of unescaped strings, non-negative integers and booleans.
# A matching line is valid JSON, and parsing it does not reformat any value.
_STRING_PATTERN = r'"[^"\\\x00-\x1f]*+"'
_ENTRY_PATTERN = (
    rf"{_STRING_PATTERN}: ?+(?:{_STRING_PATTERN}|[1-9][0-9]{{0,17}}+|0|true|false)"
)
_SIMPLE_OBJECT_PATTERN = rf"\A\{{{_ENTRY_PATTERN}(?:, ?+{_ENTRY_PATTERN})*+\}}\z"


def strip_whitespace(line: Field) -> Column:
    """Strip leading and trailing `JSON_WHITESPACE`. Spark's default `trim` would leave tabs."""
    return btrim(field(line), lit(JSON_WHITESPACE))


def is_blank(line: Field) -> Column:
    """Check whether a line is empty or contains only `JSON_WHITESPACE`."""
    return ~field(line).rlike(f"[^{JSON_WHITESPACE}]")


def _wrap_with_sentinel(line: Field) -> Column:
    return concat(lit("["), field(line), lit(f',{{"{_END_SENTINEL}":true}}]'))


def is_json_object(line: Field) -> Column:
    """Check whether a line is exactly one complete JSON object, ignoring surrounding whitespace.

    Spark's parsers ignore anything after the first value. To detect trailing content, the line is wrapped in
    an array and followed by a sentinel, which parses as the second element only if nothing comes in between.
    """
    parsed = from_json(
        _wrap_with_sentinel(line),
        f"array<struct<{_END_SENTINEL} boolean>>",
        _STRICT_JSON_OPTIONS,
    )
    return parsed.cast("string").eqNullSafe(
        expr("string(array(struct(boolean(null)), struct(true)))")
    )


def parse_object(line: Field, name: str, data_type: str) -> Column:
    """Parse a line into a struct with the single field `name`; null unless it is exactly one complete JSON object.

    A single parse both validates the line, as in `is_json_object`, and extracts the field. The line is reparsed
    only if that fails, since a field with an unexpected type does not make the JSON invalid.
    """
    wrapped = concat(lit(f'{{"{_END_SENTINEL}":'), _wrap_with_sentinel(line), lit("}"))
    schema = f"{_END_SENTINEL} array<struct<{name} {data_type}, {_END_SENTINEL} boolean>>, stumbled string"

    def extract_if_valid(parsed: Column) -> Column:
        record = get(parsed[_END_SENTINEL], 0)
        sentinel = get(parsed[_END_SENTINEL], 1)
        return when(
            parsed["stumbled"].isNull() & record.isNotNull() & sentinel[_END_SENTINEL],
            struct(record[name].alias(name)),
        ).when(is_json_object(line), from_json(field(line), f"{name} {data_type}"))

    return let(
        from_json(
            wrapped,
            schema,
            {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "stumbled"},
        ),
        extract_if_valid,
    )


def _drop_duplicate_keys_and_nulls(parsed: Column) -> Column:
    has_duplicates = size(array_distinct(map_keys(parsed))) < size(parsed)
    deduped = when(
        has_duplicates, map_from_entries(deduplicate_entries(map_entries(parsed)))
    ).otherwise(parsed)
    return map_filter(deduped, lambda _, value: value.isNotNull())


def parse_string_map(line: Field) -> Column:
    """Parse a line into a `map<string,string>`, or null if it is not a JSON object.

    Numbers and booleans keep their original text, whereas a plain parse would turn 0.040 into 0.04. Duplicate
    keys keep their last value, and keys with null values are dropped.
    """
    text = field(line)
    numbers_quoted = regexp_replace(text, _NEXT_NUMBER_PATTERN, '$1"$2"')
    lossless_json = when(text.rlike(_SIMPLE_OBJECT_PATTERN), text).when(
        is_json_object(text), numbers_quoted
    )
    return let(
        from_json(lossless_json, "map<string,string>"), _drop_duplicate_keys_and_nulls
    )

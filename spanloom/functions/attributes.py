"""Helpers for comparing and formatting attribute maps, and converting them to and from the OTLP wire format."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    concat,
    create_map,
    explode,
    lit,
    map_concat,
    map_entries,
    map_filter,
    map_from_entries,
    map_keys,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from spanloom.functions.fields import Field, field, let

# The value types of an OTLP attribute; each is encoded in the `<kind>Value` field.
VALUE_KINDS = ("string", "int", "double", "bool", "array", "kvlist", "bytes")

# The value types that every encoder serializes identically, so they are safe to use in a series key.
LABEL_KINDS = ("string", "int", "bool")


def sorted_entries(attributes: Field) -> Column:
    """Return a map's entries as an array sorted by key, which Spark can group and compare, unlike a map."""
    return sort_array(map_entries(field(attributes)))


def labels(attributes: Field) -> Column:
    """Format a map as comma-separated `key=value` pairs sorted by key, omitting null values."""
    pairs = transform(
        sorted_entries(attributes), lambda e: concat(e["key"], lit("="), e["value"])
    )
    return array_join(pairs, ",")


def explode_keys(attributes: Field) -> Column:
    """Explode a map into one row per key."""
    return explode(map_keys(field(attributes)))


def constant_map(entries: Mapping[str, str]) -> Column:
    literals = [lit(text) for entry in entries.items() for text in entry]
    return create_map(*literals).cast("map<string,string>")


def with_entries(
    attributes: Field, entries: Mapping[str, str], without: tuple[str, ...] = ()
) -> Column:
    """Drop the keys in `without` from a map and append `entries`, replacing existing entries with the same key."""
    filtered = map_filter(
        field(attributes), lambda key, _: ~key.isin([*entries, *without])
    )
    return map_concat(filtered, constant_map(entries))


def deduplicate_entries(entries: Column) -> Column:
    """Deduplicate an array of `{key, value}` structs by key, keeping the last occurrence."""

    def keep_last_per_key(items: Column) -> Column:
        keys, count = items["key"], size(items)
        deduped = F.filter(
            items, lambda e, i: ~array_contains(F.slice(keys, i + 2, count), e["key"])
        )
        return when(size(array_distinct(keys)) == count, items).otherwise(deduped)

    return let(entries, keep_last_per_key)


def value_kind(value: Column) -> Column:
    """Return the type of an OTLP value: one of `VALUE_KINDS`, or `empty`."""
    kinds = [when(value[f"{kind}Value"].isNotNull(), kind) for kind in VALUE_KINDS]
    return coalesce(*kinds, lit("empty"))


def value_to_string(
    value: Column, kinds: tuple[str, ...] = VALUE_KINDS, otherwise: str | None = ""
) -> Column:
    """Return an OTLP value as a string if its type is in `kinds`, else `otherwise`. Arrays and maps remain JSON."""
    return coalesce(*[value[f"{kind}Value"] for kind in kinds], lit(otherwise))


def from_key_values(
    key_values: Field, kinds: tuple[str, ...] = VALUE_KINDS, otherwise: str | None = ""
) -> Column:
    """Convert an OTLP attribute list to a map using `value_to_string`. Duplicate keys keep their last value."""
    entries = transform(
        field(key_values),
        lambda e: struct(
            coalesce(e["key"], lit("")).alias("key"),
            value_to_string(e["value"], kinds, otherwise).alias("value"),
        ),
    )
    return coalesce(map_from_entries(deduplicate_entries(entries)), constant_map({}))


def to_key_values(attributes: Field) -> Column:
    """Convert a map to an OTLP attribute list of string values."""
    return transform(
        map_entries(field(attributes)),
        lambda e: struct(
            e["key"].alias("key"),
            struct(e["value"].alias("stringValue")).alias("value"),
        ),
    )

"""Resolve field references on a telemetry row. A field is a column or a single entry of an attribute map."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, col, lit, struct, transform

Field = str | Column
Fields = Iterable[str] | Mapping[str, Field]


def field(spec: Field) -> Column:
    """Resolve `"column"` or `"map_column.key"` to a Column. The key may contain dots; a missing key yields null."""
    if isinstance(spec, Column):
        return spec
    column, dot, key = spec.partition(".")
    return col(column)[key] if dot else col(column)


def resolve_fields(fields: Fields) -> dict[str, Column]:
    """Map each field's output name to its expression. Unaliased map entries use their key, with `_` replacing dots."""
    if isinstance(fields, Mapping):
        return {name: field(spec) for name, spec in fields.items()}
    return {spec.split(".", 1)[-1].replace(".", "_"): field(spec) for spec in fields}


def aliased_columns(fields: Fields) -> list[Column]:
    """Return the fields as aliased columns for `select` or `groupBy`."""
    return [column.alias(name) for name, column in resolve_fields(fields).items()]


def join_key(fields: Fields) -> Column:
    """Combine the fields into a null-safe struct join key. An empty field list needs no special handling."""
    return struct(*aliased_columns(fields), lit(True).alias("_present"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once no matter how often `body` references it."""
    return transform(array(value), lambda bound: body(bound))[0]

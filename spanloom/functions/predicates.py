"""Composable search predicates, expressed as Spark columns.

A missing field fails every predicate and passes its negation. Matching is case-sensitive, except on
`severity_text`, whose casing differs between logging libraries.
"""

import operator
import re
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, isnan, lit, typeof, upper, when

from spanloom.functions.fields import Field, field
from spanloom.functions.numbers import parse_number

Condition = Column | str

COMPARISONS = {">": operator.gt, ">=": operator.ge, "<": operator.lt, "<=": operator.le}


def condition(where: Condition | None) -> Column:
    """Convert a column or Spark SQL string to a predicate. None and the empty string match every row."""
    if isinstance(where, Column):
        return where
    return expr(where) if where else lit(True)


def _prepare_operands(
    spec: Field, values: tuple[str, ...], ignore_case: bool
) -> tuple[Column, list[str]]:
    if ignore_case or (isinstance(spec, str) and spec == "severity_text"):
        return upper(field(spec)), [value.upper() for value in values]
    return field(spec), list(values)


def equals(spec: Field, *values: str, ignore_case: bool = False) -> Column:
    """Match rows where the field equals one of `values`."""
    column, search_values = _prepare_operands(spec, values, ignore_case)
    return column.isin(search_values)


def phrase(spec: Field, text: str, ignore_case: bool = False) -> Column:
    """Match rows where the field contains `text` as a substring."""
    column, (search_text,) = _prepare_operands(spec, (text,), ignore_case)
    return column.contains(search_text)


def wildcard(spec: Field, pattern: str, ignore_case: bool = False) -> Column:
    """Match the entire field against `pattern`. The only wildcard is `*`, which matches zero or more characters."""
    column, (search_pattern,) = _prepare_operands(spec, (pattern,), ignore_case)
    return column.like(re.sub(r"[\\%_]", r"\\\g<0>", search_pattern).replace("*", "%"))


def compare(spec: Field, comparison: str, number: float | Decimal) -> Column:
    """Compare a numeric field or plain decimal string with `number`. Other strings and NaN never match."""
    if comparison not in COMPARISONS:
        raise ValueError(
            f"unknown comparison {comparison!r}; choose from {', '.join(COMPARISONS)}"
        )
    op, column = COMPARISONS[comparison], field(spec)
    # The optimiser constant-folds `typeof`, leaving a single branch that can be pushed down to the scan.
    return (
        when(typeof(column) == "string", op(parse_number(column), number))
        .when(
            typeof(column).isin("double", "float"), op(column, number) & ~isnan(column)
        )
        .otherwise(op(column, number))
    )


def all_of(*conditions: Condition | None) -> Column:
    """Combine conditions with AND. Evaluates to true if none are given."""
    return (
        reduce(operator.and_, map(condition, conditions)) if conditions else lit(True)
    )


def any_of(*conditions: Condition | None) -> Column:
    """Combine conditions with OR. Evaluates to false if none are given."""
    return (
        reduce(operator.or_, map(condition, conditions)) if conditions else lit(False)
    )


def negate(where: Condition) -> Column:
    """Return the null-safe negation of `where`, which also matches rows with a missing field."""
    return ~coalesce(condition(where), lit(False))


def is_error_log() -> Column:
    """Match logs with severity ERROR, ignoring case. FATAL is a separate level and does not match."""
    return equals("severity_text", "ERROR")


def is_failed_span() -> Column:
    return equals("status_code", "STATUS_CODE_ERROR")

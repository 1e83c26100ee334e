"""Column expressions for numeric parsing, formatting and exact arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    format_string,
    lit,
    nullifzero,
    pmod,
    rint,
    when,
)
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType, StringType

from spanloom.functions.fields import Field, field

# An optional minus sign, digits, and an optional fractional part.
PLAIN_DECIMAL_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"


def is_plain_decimal(text: Field) -> Column:
    # Anchor with `\z` because `$` would accept a trailing newline.
    return field(text).rlike(rf"\A{PLAIN_DECIMAL_PATTERN}\z")


def parse_number(text: Field, number_type: str = "double") -> Column:
    """Parse a plain decimal string. Anything else, such as `-`, `NaN` or `12,50`, yields null rather than zero."""
    return when(is_plain_decimal(text), field(text).try_cast(number_type))


def is_finite(value: Field) -> Column:
    """Check that a value is neither NaN nor infinite.

    Spark orders NaN above infinity, so two comparisons suffice, and both support predicate pushdown.
    """
    number = field(value)
    return (number > float("-inf")) & (number < float("inf"))


def to_finite_number(value: Column, data_type: DataType) -> Column:
    """Convert a value of any type to a finite number, or null if it does not represent one."""
    if isinstance(data_type, StringType):
        number = value.try_cast("double")
        return when(is_plain_decimal(value) & (F.abs(number) < float("inf")), number)
    if isinstance(data_type, (DoubleType, FloatType)):
        return when(is_finite(value), value)
    return value if isinstance(data_type, NumericType) else lit(None).cast("double")


def exact_sum(whole: Field) -> Column:
    """Sum integers as `decimal(38,0)`, since nanosecond totals overflow 64 bits at 292 years."""
    return F.sum(field(whole).cast("decimal(28,0)"))


def truncating_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating towards zero. Unlike `/`, this never casts to double."""
    return call_function("div", dividend, lit(divisor))


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. The divisor must be positive."""
    return truncating_divide(dividend - pmod(dividend, divisor), divisor)


def precise_divide(dividend: Column, divisor: Column) -> Column:
    """Divide integers to 18 decimal places (`/` keeps only six for wide decimals). Return null if the divisor is 0."""
    divisor = nullifzero(divisor)
    fraction = (dividend % divisor).cast("decimal(19,0)") / divisor.cast(
        "decimal(19,0)"
    )
    return truncating_divide(dividend, divisor).cast("decimal(19,0)") + fraction.cast(
        "decimal(19,18)"
    )


def nanos_to_millis(nanos: Field, decimals: int = 2) -> Column:
    """Convert nanoseconds to milliseconds, rounding half up."""
    return F.round(field(nanos) / 1_000_000, decimals)


def number_to_string(number: Column) -> Column:
    """Format a double as an attribute string. Integral values have no fractional part or exponent."""
    is_integral = is_finite(number) & (number == rint(number))
    digits = coalesce(
        number.try_cast("bigint").cast("string"), format_string("%.0f", number)
    )
    return when(is_integral, digits).otherwise(number.cast("string"))

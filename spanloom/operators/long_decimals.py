"""Arbitrary-precision sums of decimal strings, beyond Spark's 38-digit decimal limit."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    ceil,
    col,
    collect_list,
    concat,
    expr,
    left,
    length,
    lit,
    lpad,
    map_from_entries,
    map_keys,
    nvl,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    rpad,
    sequence,
    struct,
    substr,
    when,
)

from spanloom.functions.fields import Field, field
from spanloom.functions.numbers import floor_divide, is_plain_decimal

# Numbers are split into limbs of this many digits and summed limb by limb.
_LIMB_DIGITS = 9
_BASE = 10**_LIMB_DIGITS

# Enough extra limbs to hold the carry from summing 10^27 numbers.
_CARRY_LIMBS = 3


def _pad_to_limb_width(digits: Column, pad_fn) -> Column:
    return pad_fn(
        digits,
        (ceil(length(digits) / _LIMB_DIGITS) * _LIMB_DIGITS).cast("int"),
        lit("0"),
    )


def _propagate_carries(limb_totals: Column, sign: int) -> Column:
    """Return the `digits` of the rounded sum of the limbs times `sign`. A negative `carry` means a negative sum."""
    limb_indices = sequence(
        array_min(map_keys(limb_totals)),
        array_max(map_keys(limb_totals)) + _CARRY_LIMBS,
    )

    def add_limb(acc: Column, limb_index: Column) -> Column:
        rounding_offset = when(limb_index == -1, _BASE // 2).otherwise(0)
        total = (
            sign * nvl(limb_totals[limb_index], lit(0)) + rounding_offset + acc["carry"]
        )
        digits = when(
            limb_index >= 0, lpad(pmod(total, _BASE).cast("string"), _LIMB_DIGITS, "0")
        ).otherwise("")
        return struct(
            floor_divide(total, _BASE).alias("carry"),
            concat(digits, acc["digits"]).alias("digits"),
        )

    return aggregate(limb_indices, expr("struct(0L AS carry, '' AS digits)"), add_limb)


def sum_decimal_strings(
    df: DataFrame, group_cols: Sequence[str], value_field: Field, scale: int
) -> DataFrame:
    """Sum plain decimal strings exactly per group, rounding half away from zero to `scale` decimal places.

    Returns `is_negative` and the digit strings `whole` and `fraction`. Groups with no plain decimals are omitted.
    """
    value = field(value_field)
    fraction = concat(regexp_extract(value, r"\.(\d+)", 1), lit("0" * (scale + 1)))
    retained_digits = _pad_to_limb_width(
        concat(regexp_extract(value, r"\d+", 0), left(fraction, lit(scale))), lpad
    )
    digits = concat(
        retained_digits, _pad_to_limb_width(substr(fraction, lit(scale + 1)), rpad)
    )
    limbs_df = df.where(is_plain_decimal(value)).select(
        *group_cols,
        when(value.startswith("-"), -1).otherwise(1).alias("sign"),
        (length(retained_digits) / _LIMB_DIGITS).cast("int").alias("n_kept"),
        regexp_extract_all(digits, lit(rf"\d{{{_LIMB_DIGITS}}}"), 0).alias("columns"),
    )
    totals_df = (
        limbs_df.select("*", posexplode("columns").alias("index", "digits"))
        .groupBy(*group_cols, expr("n_kept - index - 1 AS column"))
        .agg(expr("sum(sign * decimal(digits)) AS total"))
        .groupBy(*group_cols)
        .agg(map_from_entries(collect_list(struct("column", "total"))).alias("totals"))
        .withColumns(
            {
                "upward": _propagate_carries(col("totals"), 1),
                "downward": _propagate_carries(col("totals"), -1),
            }
        )
    )
    is_negative = (col("downward.carry") == 0) & col("downward.digits").rlike("[1-9]")
    magnitude = when(is_negative, col("downward.digits")).otherwise(
        col("upward.digits")
    )
    parts = [
        regexp_extract(magnitude, rf"^0*(\d+)(\d{{{scale}}})$", capture_group)
        for capture_group in (1, 2)
    ]
    return totals_df.select(*group_cols, is_negative, *parts).toDF(
        *group_cols, "is_negative", "whole", "fraction"
    )

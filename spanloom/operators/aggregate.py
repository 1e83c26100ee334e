"""Measure definitions and the shared grouped aggregation behind every metric, chart and table."""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, DateType, IntegralType, MapType, TimestampType

from spanloom.functions.attributes import sorted_entries
from spanloom.functions.fields import (
    Field,
    Fields,
    aliased_columns,
    field,
    resolve_fields,
)
from spanloom.functions.numbers import exact_sum, to_finite_number
from spanloom.functions.predicates import Condition, any_of, condition
from spanloom.operators.combine import full_outer_join_on_keys
from spanloom.operators.order_statistics import exact_quantiles

AGGREGATE_FUNCTIONS = (
    "count",
    "count_distinct",
    "sum",
    "avg",
    "min",
    "max",
    "quantile",
    "last_value",
    "any",
)

# Sketch sizes: quantiles have a rank error of at most 0.02%, and distinct counts a relative error of about 0.8%.
QUANTILE_ACCURACY = 5_000
DISTINCT_SKETCH_BITS = 14


@dataclass(frozen=True, eq=False)
class Measure:
    """An aggregate function applied to one field, over the rows matching its `where` filter.

    `count` takes no field. `count_distinct` and `any` accept values of any type. The others accept finite
    numbers and plain decimal strings and ignore other values; `min` and `max` also accept dates and timestamps.
    `quantile` requires a `level` from 0 to 1 and interpolates linearly. `last_value` returns the number with
    the latest `ts_ns`, breaking ties by the largest value. With `exact=False`, `quantile` and `count_distinct`
    are approximated with a sketch in a single pass.
    """

    fn: str
    field: Field | None = None
    level: float | None = None
    where: Condition | None = None
    exact: bool = True

    def __post_init__(self) -> None:
        if self.fn not in AGGREGATE_FUNCTIONS:
            raise ValueError(
                f"unknown aggregate {self.fn!r}; choose from {', '.join(AGGREGATE_FUNCTIONS)}"
            )
        if (self.field is None) != (self.fn == "count"):
            raise ValueError(
                "count takes no field, and every other aggregate needs one"
            )
        if self.fn == "quantile" and (self.level is None or not 0 <= self.level <= 1):
            raise ValueError(f"a quantile needs a level from 0 to 1, not {self.level}")

    def operand(self, rows: DataFrame) -> Column:
        """Return this measure's input expression, without applying `where`. Null for rows with no valid value."""
        if self.field is None:
            return lit(1)
        value = field(self.field)
        data_type = rows.select(value).schema[0].dataType
        if self.fn in ("count_distinct", "any"):
            return sorted_entries(value) if isinstance(data_type, MapType) else value
        if self.fn in ("min", "max") and isinstance(
            data_type, (TimestampType, DateType)
        ):
            return value
        return to_finite_number(value, data_type)


COUNT = Measure("count")


def distinct_sketch(value: Column) -> Column:
    """Aggregate values into a mergeable HyperLogLog sketch, hashing them first because it ignores empty strings."""
    return hll_sketch_agg(
        when(value.isNotNull(), xxhash64(value)), DISTINCT_SKETCH_BITS
    )


def _build_aggregate_expr(
    measure: Measure, value: Column, data_type: DataType
) -> Column:
    match measure.fn:
        case "count_distinct":
            return (
                count_distinct(value)
                if measure.exact
                else hll_sketch_estimate(distinct_sketch(value))
            )
        case "sum":
            return (
                exact_sum(value)
                if isinstance(data_type, IntegralType)
                else F.sum(value)
            )
        case "last_value":
            return F.max(value)["value"]
        case "any":
            return F.min(value)
        case _:
            return call_function(measure.fn, value)


def select_measure_inputs(
    rows: DataFrame, by: Fields, measures: Mapping[str, Measure]
) -> DataFrame:
    """Select the grouping keys and one input column named after each measure, for rows matching any measure's filter."""

    def build_input_expr(measure: Measure) -> Column:
        value = when(condition(measure.where), measure.operand(rows))
        if measure.fn == "last_value":
            return when(value.isNotNull(), struct("ts_ns", value.alias("value")))
        return value

    # Spark does not push down predicates from conditional aggregates, so apply the OR of the filters explicitly.
    filtered_df = rows.where(any_of(*[measure.where for measure in measures.values()]))
    return filtered_df.select(
        *aliased_columns(by),
        *[build_input_expr(measure).alias(name) for name, measure in measures.items()],
    )


def _group_quantile_levels(measures: Mapping[str, Measure]) -> list[dict[str, float]]:
    """Group quantile levels by field, filter and exactness, so that each group can be computed together."""
    levels_by_input = defaultdict(dict)
    for name, measure in measures.items():
        if measure.fn == "quantile":
            input_key = [
                id(expr) if isinstance(expr, Column) else expr
                for expr in (measure.field, measure.where)
            ]
            levels_by_input[(*input_key, measure.exact)][name] = float(measure.level)
    return list(levels_by_input.values())


def aggregate(rows: DataFrame, by: Fields = (), /, **measures: Measure) -> DataFrame:
    """Return one row per group with rows matching any measure's filter, and one column per measure.

    Without grouping keys, the result always has exactly one row. For empty input, counts are 0 and other aggregates null.
    """
    keys = list(resolve_fields(by))
    inputs_df = select_measure_inputs(rows, by, measures)
    agg_exprs = {
        name: _build_aggregate_expr(measure, col(name), inputs_df.schema[name].dataType)
        for name, measure in measures.items()
        if measure.fn != "quantile"
    }
    exact_quantile_dfs = []
    for levels in _group_quantile_levels(measures):
        first_name = next(iter(levels))
        if measures[first_name].exact:
            exact_quantile_dfs.append(
                exact_quantiles(inputs_df, keys, first_name, levels)
            )
        else:
            approx_quantiles = percentile_approx(
                first_name, list(levels.values()), QUANTILE_ACCURACY
            )
            agg_exprs |= {
                name: approx_quantiles[index].cast("double")
                for index, name in enumerate(levels)
            }

    aggregated_df = inputs_df.groupBy(*keys).agg(
        *aliased_columns(agg_exprs or {"_rows": count("*")})
    )
    return full_outer_join_on_keys([aggregated_df, *exact_quantile_dfs], keys).select(
        *keys, *measures
    )

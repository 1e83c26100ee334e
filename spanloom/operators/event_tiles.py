"""Ratio, ranked table and search tiles. Each computes rows for a report."""

from dataclasses import dataclass
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    desc,
    desc_nulls_last,
    lit,
    monotonically_increasing_id,
)
from pyspark.sql.types import DecimalType, IntegralType

from spanloom.functions.display import NumberFormat, label_of
from spanloom.functions.fields import Fields, resolve_fields
from spanloom.functions.numbers import precise_divide
from spanloom.functions.predicates import Condition, all_of
from spanloom.operators.aggregate import Measure, aggregate
from spanloom.operators.charts import ratio, with_bucket
from spanloom.operators.ranking import top_k_rows, with_global_row_number
from spanloom.operators.search import search


def _with_exact_ratio(
    df: DataFrame, numerator: Measure, denominator: Measure, by: Fields
) -> DataFrame:
    """Compute the ratio per group as `figure` (a double) and `exact`.

    `exact` is a decimal when both operands are integral, so floating-point error cannot affect rounding or ties.
    """
    ratios_df = ratio(df, numerator, denominator, by)
    operand_types = [
        ratios_df.schema[name].dataType for name in ("numerator", "denominator")
    ]
    are_integral = isinstance(operand_types[1], IntegralType) and (
        operand_types[0] == DecimalType(38, 0) or operand_types[0] == operand_types[1]
    )
    exact_ratio = (
        precise_divide(col("numerator"), col("denominator"))
        if are_integral
        else col("ratio")
    )
    return ratios_df.select(
        *resolve_fields(by), col("ratio").alias("figure"), exact_ratio.alias("exact")
    )


@dataclass(frozen=True, eq=False)
class RatioTile:
    """Ratio of two measures per group, and per time bucket if `over_time` is set. Null when the denominator is 0."""

    name: str
    source: str
    numerator: Measure
    denominator: Measure
    by: Fields = ()
    over_time: bool = False
    shown_as: NumberFormat | None = None

    def compute(self, df: DataFrame, bucket: timedelta) -> DataFrame:
        keys = with_bucket(self.by, bucket if self.over_time else None)
        ratios_df = _with_exact_ratio(df, self.numerator, self.denominator, keys)
        return ratios_df.select(*keys, "figure", label_of(self.shown_as, "exact"))


@dataclass(frozen=True, eq=False)
class TableTile:
    """A measure per group, multiplied by `scale` and ranked in `place`. Grouping keys break ties, nulls first."""

    name: str
    source: str
    measure: Measure
    by: Fields
    descending: bool = True
    scale: Decimal = Decimal(1)
    shown_as: NumberFormat | None = None

    def compute(self, df: DataFrame, bucket: timedelta) -> DataFrame:
        keys = list(resolve_fields(self.by))
        measure = self.measure
        if measure.fn == "avg":
            non_null_count = Measure(
                "count", where=all_of(measure.where, measure.operand(df).isNotNull())
            )
            aggregated_df = _with_exact_ratio(
                df,
                Measure("sum", measure.field, where=measure.where),
                non_null_count,
                self.by,
            )
        else:
            aggregated_df = aggregate(df, self.by, exact=measure).withColumn(
                "figure", col("exact").cast("double")
            )
        sort_order = [
            desc_nulls_last("exact") if self.descending else asc_nulls_last("exact"),
            *keys,
        ]
        scaled_value = (col("figure") / float(1 / self.scale)).alias("figure")
        label = label_of(self.shown_as, col("exact") * lit(self.scale))
        return with_global_row_number(aggregated_df, sort_order).select(
            *keys, "place", scaled_value, label
        )


@dataclass(frozen=True, eq=False)
class SearchTile:
    """The `ts` and `fields` of matching rows, ranked by timestamp in `place` and optionally capped at `limit`.

    Ties are broken by `fields` in order, nulls first. Duplicate rows each get their own row number.
    """

    name: str
    source: str
    fields: Fields
    where: Condition | None = None
    newest_first: bool = True
    limit: int | None = None

    def compute(self, df: DataFrame, bucket: timedelta) -> DataFrame:
        matches_df = search(df, {"ts": "ts", **resolve_fields(self.fields)}, self.where)
        sort_order = [
            desc("ts") if self.newest_first else asc("ts"),
            *resolve_fields(self.fields),
        ]
        if self.limit is not None:
            return top_k_rows(matches_df, sort_order, self.limit)
        return with_global_row_number(
            matches_df.withColumn("_tie", monotonically_increasing_id()),
            [*sort_order, "_tie"],
        ).drop("_tie")

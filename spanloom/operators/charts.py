"""Chart aggregations: KPIs, time series, ranked tables, ratios and top-k groups."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, struct, timestamp_micros, try_divide

from spanloom.functions.fields import Field, Fields, aliased_columns, resolve_fields
from spanloom.functions.predicates import all_of, compare, equals, negate
from spanloom.functions.times import Period, bucket_start, to_micros
from spanloom.operators.aggregate import Measure, aggregate
from spanloom.operators.ranking import ranking_order, top_k_rows, with_global_row_number

BUCKET_COLUMN = "bucket_start"


def with_bucket(by: Fields, bucket: timedelta | None) -> dict[str, Field]:
    """Return the grouping keys, followed by the time bucket if one is given."""
    return (
        {**resolve_fields(by), BUCKET_COLUMN: bucket_start(bucket)}
        if bucket
        else resolve_fields(by)
    )


def kpi(rows: DataFrame, /, **measures: Measure) -> DataFrame:
    """Aggregate the input to exactly one row, with one column per measure."""
    return aggregate(rows, (), **measures)


def time_series(
    rows: DataFrame, bucket: timedelta, by: Fields = (), /, **measures: Measure
) -> DataFrame:
    """Aggregate by group and `bucket_start`, omitting empty buckets."""
    return aggregate(rows, with_bucket(by, bucket), **measures)


def breakdown(
    rows: DataFrame, by: Fields, /, descending: bool = True, **measures: Measure
) -> DataFrame:
    """Aggregate by group and add a rank (`place`), ordered by the first measure and then by the grouping keys."""
    sort_order = ranking_order(
        next(iter(measures)), list(resolve_fields(by)), descending
    )
    ranked_df = with_global_row_number(aggregate(rows, by, **measures), sort_order)
    return ranked_df.withColumn("place", col("place").cast("int"))


def top(rows: DataFrame, by: Fields, k: int, /, **measures: Measure) -> DataFrame:
    """Return the first `k` rows of a descending `breakdown`."""
    return top_k_rows(
        aggregate(rows, by, **measures),
        ranking_order(next(iter(measures)), list(resolve_fields(by))),
        k,
    )


def ratio(
    rows: DataFrame, numerator: Measure, denominator: Measure, by: Fields = ()
) -> DataFrame:
    """Compute two measures and their `ratio` per group. The ratio is null when the denominator is 0."""
    aggregated_df = aggregate(rows, by, numerator=numerator, denominator=denominator)
    return aggregated_df.withColumn(
        "ratio", try_divide(col("numerator").cast("double"), "denominator")
    )


def top_k_time_series(
    rows: DataFrame, bucket: timedelta, by: Fields, k: int, /, **measures: Measure
) -> DataFrame:
    """Return a `time_series` for the top `k` groups, ranked by the first measure over the full time range."""
    rank_by = next(iter(measures))
    keys = list(resolve_fields(by))
    top_groups_df = top(rows, by, k, **{rank_by: measures[rank_by]}).select(
        struct(*keys).alias("_group"), "place"
    )
    filtered_df = rows.withColumn("_group", struct(*aliased_columns(by))).join(
        broadcast(top_groups_df), "_group"
    )
    return time_series(
        filtered_df, bucket, {**resolve_fields(by), "place": "place"}, **measures
    )


def build_stacked_chart_table(
    rows: DataFrame,
    measure: Measure,
    group: Field,
    pivot_values: Sequence[str],
    period: Period,
    bucket: timedelta,
    other_column: str = "other",
) -> DataFrame:
    """Pivot a measure into one row per time bucket of a bounded period and one column per value in `pivot_values`.

    `other_column` aggregates all remaining values of `group`, including null. Missing counts are filled with 0.
    """
    if period.start is None or period.end is None:
        raise ValueError("a chart table needs a period with both ends")
    predicates = {name: equals(group, name) for name in pivot_values} | {
        other_column: negate(equals(group, *pivot_values))
    }
    pivot_measures = {
        f"_cell{index}": replace(measure, where=all_of(measure.where, predicate))
        for index, predicate in enumerate(predicates.values())
    }
    pivoted_df = time_series(rows.where(period.holds()), bucket, **pivot_measures)
    bucket_us = to_micros(bucket)
    start_us = to_micros(period.start)
    time_spine_df = rows.sparkSession.range(
        start_us - start_us % bucket_us, to_micros(period.end), bucket_us
    )
    chart_df = time_spine_df.select(timestamp_micros("id").alias(BUCKET_COLUMN)).join(
        pivoted_df, BUCKET_COLUMN, "left"
    )
    if measure.fn in ("count", "count_distinct"):
        chart_df = chart_df.fillna(0)
    return chart_df.toDF(BUCKET_COLUMN, *predicates)


def filter_threshold_breaches(
    series: DataFrame, value_column: str, comparison: str, threshold: float
) -> DataFrame:
    """Return the rows of a batch or streaming series where `value_column` breaches the threshold."""
    return series.where(compare(value_column, comparison, threshold))

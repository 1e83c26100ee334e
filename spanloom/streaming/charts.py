"""Incrementally updated charts that match the batch results computed from stored data.

A row may be arbitrarily late and must still update its time bucket, so no watermark could ever evict Spark's state.
Partial aggregates are stored in a date-partitioned table instead, and each micro-batch is merged into that table.
"""

from collections.abc import Callable
from contextlib import nullcontext
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    struct,
    try_divide,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DataType, IntegralType

from spanloom.functions.fields import Fields, aliased_columns
from spanloom.functions.numbers import exact_sum
from spanloom.functions.times import utc_date
from spanloom.operators.aggregate import Measure, distinct_sketch, select_measure_inputs
from spanloom.operators.charts import BUCKET_COLUMN, with_bucket
from spanloom.operators.combine import union_by_name
from spanloom.sources.versioned_table import PARTITION_COLUMN, VersionedTable
from spanloom.streaming.running import AVAILABLE_NOW, Pace, for_each_batch
from spanloom.streaming.sinks import append_new_rows, cached, merge_partial_aggregates

# KLL quantile sketch size (k); gives a rank error of about 0.15%.
_QUANTILE_SKETCH_SIZE = 2_000


class _MeasureAggregator(NamedTuple):
    """Functions that build (`start`), merge (`combine`) and finalize (`show`) a measure's partial aggregates."""

    start: Callable[[Column], Column]
    combine: Callable[[Column], Column]
    show: Callable[[Column], Column] = lambda state: state


def _mean_state(total: Column, count: Column) -> Column:
    return struct(F.sum(total.cast("double")).alias("total"), count.alias("count"))


def _build_aggregator(measure: Measure, value_type: DataType) -> _MeasureAggregator:
    match measure.fn, measure.exact:
        case ("count", _) | ("count_distinct", True):
            return _MeasureAggregator(F.count, F.sum)
        case "count_distinct", False:
            return _MeasureAggregator(
                distinct_sketch, hll_union_agg, hll_sketch_estimate
            )
        case "sum", _:
            return _MeasureAggregator(
                exact_sum if isinstance(value_type, IntegralType) else F.sum, F.sum
            )
        case "avg", _:
            return _MeasureAggregator(
                lambda value: _mean_state(value, F.count(value)),
                lambda state: _mean_state(state["total"], F.sum(state["count"])),
                lambda state: try_divide(state["total"], state["count"]),
            )
        case "min" | "any", _:
            return _MeasureAggregator(F.min, F.min)
        case "max", _:
            return _MeasureAggregator(F.max, F.max)
        case "last_value", _:
            return _MeasureAggregator(F.max, F.max, lambda state: state["value"])
        case "quantile", False:
            return _MeasureAggregator(
                lambda value: kll_sketch_agg_double(
                    value.cast("double"), _QUANTILE_SKETCH_SIZE
                ),
                lambda state: kll_merge_agg_double(state, _QUANTILE_SKETCH_SIZE),
                lambda state: when(
                    kll_sketch_get_n_double(state) > 0,
                    kll_sketch_get_quantile_double(state, lit(float(measure.level))),
                ),
            )
    raise ValueError(
        "an exact quantile would need every value kept; pass exact=False for a live chart"
    )


class LiveChart:
    """Streaming equivalent of `time_series`, stored in `folder`. `follow` updates it; `read` may be called at any time."""

    def __init__(
        self,
        rows: DataFrame,
        folder: str,
        bucket: timedelta,
        by: Fields = (),
        /,
        **measures: Measure,
    ):
        group_keys = with_bucket(by, bucket)
        self._values = select_measure_inputs(rows, group_keys, measures).withColumn(
            PARTITION_COLUMN, utc_date(BUCKET_COLUMN)
        )
        self._folder = folder
        self._keys = [*group_keys, PARTITION_COLUMN]
        self._folds = {
            name: _build_aggregator(measures[name], self._values.schema[name].dataType)
            for name in measures
        }
        self._figures = self._table("figures", self._start(self._values))
        # Exact distinct counts are not additive across batches, so store the values seen and count only new ones.
        self._sightings = {
            name: self._table(f"seen_{name}", self._values.select(*self._keys, name))
            for name, measure in measures.items()
            if measure.fn == "count_distinct" and measure.exact
        }

    def follow(self, trigger: Pace = AVAILABLE_NOW) -> StreamingQuery:
        """Start or resume the stream. Rows may arrive in any order."""
        return for_each_batch(
            self._values, self._update, self._folder, "figures", trigger
        )

    def read(self) -> DataFrame:
        """Return the chart as of the last completed micro-batch."""
        result_columns = {
            name: aggregator.show(col(name)) for name, aggregator in self._folds.items()
        }
        return self._figures.read().withColumns(result_columns).drop(PARTITION_COLUMN)

    def _table(self, name: str, template_df: DataFrame) -> VersionedTable:
        return VersionedTable(
            template_df.sparkSession,
            f"{self._folder}/{name}",
            template_df.drop(PARTITION_COLUMN).schema.toNullable().toDDL(),
        )

    def _start(self, values: DataFrame) -> DataFrame:
        agg_exprs = {
            name: aggregator.start(col(name))
            for name, aggregator in self._folds.items()
        }
        return values.groupBy(*self._keys).agg(*aliased_columns(agg_exprs))

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) if self._sightings else nullcontext(batch_df) as values:
            new_distinct_values = [
                append_new_rows(
                    seen_table,
                    values.select(*self._keys, name).where(col(name).isNotNull()),
                    batch_id,
                )
                for name, seen_table in self._sightings.items()
            ]
            partial_aggregates = self._start(
                union_by_name([values.drop(*self._sightings), *new_distinct_values])
            )
            merge_exprs = {
                name: aggregator.combine(col(name))
                for name, aggregator in self._folds.items()
            }
            merge_partial_aggregates(
                self._figures, partial_aggregates, batch_id, merge_exprs
            )

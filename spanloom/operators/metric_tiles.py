"""Dashboard tiles for all five metric types: gauge values, rates, shares, means and percentiles over a period."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, size, try_divide, when

from spanloom.functions.display import NumberFormat, label_of
from spanloom.functions.fields import Fields, aliased_columns, resolve_fields
from spanloom.functions.numbers import is_finite
from spanloom.functions.predicates import Condition, condition, equals
from spanloom.functions.times import bucket_start, from_nanos
from spanloom.operators.aggregate import Measure, aggregate
from spanloom.operators.charts import BUCKET_COLUMN
from spanloom.operators.counters import compute_point_increases
from spanloom.operators.exp_histograms import (
    compute_exp_quantiles,
    merge_exp_histograms,
)
from spanloom.operators.histograms import (
    bucket_quantile,
    compute_histogram_deltas,
    merge_histograms,
)
from spanloom.operators.summaries import aggregate_observations
from spanloom.schemas import METRIC_TABLES

_GAUGE_AGGREGATES = ("avg", "min", "max", "last_value")
_COUNTER_AGGREGATES = ("increase", "rate", "share")
_OBSERVATION_AGGREGATES = ("observations", "total", "mean")

AGGREGATES_BY_METRIC_TYPE = {
    "gauge": _GAUGE_AGGREGATES,
    "sum": (*_GAUGE_AGGREGATES, *_COUNTER_AGGREGATES),
    "histogram": (*_OBSERVATION_AGGREGATES, "quantile"),
    "summary": _OBSERVATION_AGGREGATES,
    "exponential histogram": (*_OBSERVATION_AGGREGATES, "quantile"),
}


@dataclass(frozen=True, eq=False)
class MetricTile:
    """A metric aggregate from `AGGREGATES_BY_METRIC_TYPE`, computed per group and, if `over_time`, per time bucket.

    `rate` is the per-second increase of monotonic sums within a bucket, and `share` is the fraction of the increase
    from series matching `part`. `quantile` requires a `level`; for explicit-bucket histograms it returns one row per
    `explicit_bounds`. `where`, `part` and `by` refer to series-level fields: the service and attributes.
    """

    name: str
    metric_type: str
    metric_name: str
    figure: str
    level: float | None = None
    where: Condition | None = None
    part: Condition | None = None
    by: Fields = ()
    over_time: bool = True
    shown_as: NumberFormat | None = None

    def __post_init__(self) -> None:
        if self.figure not in AGGREGATES_BY_METRIC_TYPE.get(self.metric_type, ()):
            raise ValueError(
                f"a metric of type {self.metric_type!r} has no figure {self.figure!r}"
            )
        if self.figure == "quantile" and (
            self.level is None or not 0 <= self.level <= 1
        ):
            raise ValueError(f"a quantile needs a level from 0 to 1, not {self.level}")
        if self.figure == "rate" and not self.over_time:
            raise ValueError(
                "a rate is taken per bucket; for a whole period ask for the increase"
            )

    @property
    def source(self) -> str:
        return METRIC_TABLES[self.metric_type]

    @property
    def needs_earlier_points(self) -> bool:
        """Whether computing the first bucket requires each series' last point before the period."""
        return self.figure not in _GAUGE_AGGREGATES

    def compute(
        self, points: DataFrame, bucket: timedelta, since: datetime | None = None
    ) -> DataFrame:
        """Compute the tile's rows. If `needs_earlier_points`, points before `since` are used only as baselines."""
        metric_df = points.where(
            equals("metric_name", self.metric_name) & condition(self.where)
        )
        time_keys = (
            {BUCKET_COLUMN: bucket_start(bucket, from_nanos("ts_ns"))}
            if self.over_time
            else {}
        )
        keys = resolve_fields(self.by) | time_keys
        if self.figure in _GAUGE_AGGREGATES:
            result_df = aggregate(
                metric_df.where(is_finite("metric_value")),
                keys,
                figure=Measure(self.figure, "metric_value"),
            )
        elif self.figure in _COUNTER_AGGREGATES:
            result_df = self._of_counters(metric_df, keys, bucket, since)
        elif self.figure in _OBSERVATION_AGGREGATES:
            valid_df = (
                metric_df
                if self.figure == "observations"
                else metric_df.where(is_finite("obs_sum"))
            )
            result_df = aggregate_observations(valid_df, None, keys, since).select(
                *keys, col(self.figure).alias("figure")
            )
        elif self.metric_type == "histogram":
            deltas_df = compute_histogram_deltas(
                metric_df.where(size("explicit_bounds") > 0), since, watch_total=True
            )
            quantile = bucket_quantile(self.level).alias("figure")
            result_df = merge_histograms(deltas_df, keys).select(
                *keys, "explicit_bounds", quantile
            )
        else:
            buckets_df = merge_exp_histograms(metric_df, self.by, time_keys, since)
            result_df = compute_exp_quantiles(
                buckets_df, {"figure": self.level}
            ).select(*keys, "figure")
        value = col("figure").cast("double")
        return result_df.withColumns(
            {"figure": value, "label": label_of(self.shown_as, value)}
        )

    def _of_counters(
        self, points: DataFrame, keys: Fields, bucket: timedelta, since: datetime | None
    ) -> DataFrame:
        total = F.sum("increase")
        agg_expr = {
            "increase": total,
            "rate": total / bucket.total_seconds(),
            "share": try_divide(
                F.sum(when(condition(self.part), col("increase")).otherwise(0)), total
            ),
        }[self.figure]
        increases_df = compute_point_increases(
            points.where("is_monotonic"), since
        ).where(isnotnull("increase"))
        return increases_df.groupBy(*aliased_columns(keys)).agg(
            agg_expr.alias("figure")
        )

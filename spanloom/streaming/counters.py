"""Streaming conversion of cumulative counters to increases.

The latest point of each series is stored in a state table and prepended to the next micro-batch. Each batch then
runs as a regular window job in the JVM, with the usual skew handling for hot series.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, unix_micros
from pyspark.sql.streaming import StreamingQuery

from spanloom.functions.numbers import is_finite
from spanloom.operators.counters import counter_increase
from spanloom.operators.metric_series import series_key, unpack_series_key
from spanloom.operators.skew import Skew, look_back
from spanloom.schemas import CUMULATIVE
from spanloom.sources.files import exists, make_directory, read_parquet_like, write_new
from spanloom.streaming.ordering import ArrivalOrderRunner
from spanloom.streaming.running import AVAILABLE_NOW, Pace, for_each_batch
from spanloom.streaming.sinks import cached

_INCREASES_SCHEMA = (
    "metric_name string, service_name string, resource_attributes map<string,string>, "
    "point_attributes map<string,string>, ts_ns bigint, metric_value double, increase double"
)

# Sentinel arrival time, in epoch microseconds, that sorts a point from the state table before all new points.
_STORED_STATE_ORDER = -(2**62)


def _to_arrival_records(points: DataFrame) -> DataFrame:
    """Select cumulative counter points. The max `point` of a series is its latest, with ties going to the first arrival."""
    counters = points.where(
        col("is_monotonic")
        & (col("temporality") == CUMULATIVE)
        & is_finite("metric_value")
    )
    arrival_micros = unix_micros("received_at")
    point = struct("ts_ns", (-arrival_micros).alias("earliness"), "metric_value")
    return counters.select(series_key(), point.alias("point"), "received_at")


def _compute_increases(arrivals: DataFrame) -> DataFrame:
    with_sort_key = arrivals.withColumn("step", struct("arrived", "point.ts_ns"))
    with_previous = look_back(
        with_sort_key, Skew.of(with_sort_key, ["series"]), "step", "point"
    )
    is_newer = col("earlier").isNull() | (col("point.ts_ns") > col("earlier.ts_ns"))
    accepted = with_previous.where(
        is_newer & (col("step.arrived") != _STORED_STATE_ORDER)
    )
    increase = counter_increase(
        col("point.metric_value"), col("earlier.metric_value"), lit(True)
    )
    return unpack_series_key(
        accepted.select(
            "series", "point.ts_ns", "point.metric_value", increase.alias("increase")
        )
    )


@dataclass(frozen=True)
class CounterIncreases:
    """Computes the increases of monotonic cumulative sums and stores them in `folder`.

    A point is accepted only if its timestamp is later than that of every previously received point in its series.
    """

    spark: SparkSession
    folder: str

    def _last_points(self, batch_id: int) -> str:
        return f"{self.folder}/last_points/batch={batch_id}"

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > 0:
            state_df = read_parquet_like(
                batch_df.drop("arrived"), self._last_points(batch_id - 1)
            )
            batch_df = batch_df.unionByName(
                state_df.withColumn("arrived", lit(_STORED_STATE_ORDER))
            )
        increases_path = f"{self.folder}/increases/batch={batch_id}"
        with cached(batch_df) as arrivals:
            if not exists(self.spark, increases_path):
                write_new(_compute_increases(arrivals), increases_path)
            if not exists(self.spark, self._last_points(batch_id)):
                write_new(
                    arrivals.groupBy("series").agg(F.max("point").alias("point")),
                    self._last_points(batch_id),
                )

    def _count(self, points: DataFrame) -> StreamingQuery:
        arrivals = points.select(
            "series", "point", unix_micros("received_at").alias("arrived")
        )
        return for_each_batch(
            arrivals, self._update, self.folder, "increases", AVAILABLE_NOW
        )

    def follow(
        self, points: DataFrame, trigger: Pace = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start or resume the query. Points in a later delivery (input micro-batch) are treated as later arrivals."""
        make_directory(self.spark, f"{self.folder}/increases")
        return ArrivalOrderRunner(
            _to_arrival_records(points), self.folder, self._count
        ).follow(trigger)

    def read(self) -> DataFrame:
        """Return all points accepted so far with their `increase`, which is null for the first point of a series."""
        return (
            self.spark.read.schema(_INCREASES_SCHEMA)
            .parquet(f"{self.folder}/increases")
            .drop("batch")
        )

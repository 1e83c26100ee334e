"""Append-only streaming alerts on span error rates. Each alert is emitted once and never updated."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, unix_micros, window
from pyspark.sql.streaming import StreamingQuery

from spanloom.functions.predicates import is_failed_span
from spanloom.functions.times import (
    HOUR,
    arrived_within,
    bucket_start,
    format_interval,
    to_micros,
)
from spanloom.operators.charts import BUCKET_COLUMN, filter_threshold_breaches
from spanloom.sources.files import exists, make_directory, publishing, write_text
from spanloom.streaming.ordering import ArrivalOrderRunner
from spanloom.streaming.running import AVAILABLE_NOW, Pace, append_to_files

_ALERTS_SCHEMA = f"service_name string, {BUCKET_COLUMN} timestamp, span_count bigint, failed_spans bigint, error_rate double"


class InputEndedError(RuntimeError):
    """Raised when spans arrive after all of the stream's buckets have been finalized."""


@dataclass(frozen=True)
class ErrorRateAlerts:
    """Write one alert to `folder` per service and time bucket whose error rate satisfies `comparison threshold`.

    Only spans that arrive within `lateness` of their event time are counted, so a bucket is finalized soon after it
    ends and its result does not depend on micro-batch boundaries. An on-time span whose file appears only after
    its bucket was finalized is quarantined as late data.
    """

    spark: SparkSession
    folder: str
    comparison: str
    threshold: float
    bucket: timedelta = HOUR
    lateness: timedelta = timedelta(minutes=10)

    def follow(self, spans: DataFrame, trigger: Pace = AVAILABLE_NOW) -> StreamingQuery:
        """Start or resume the stream. After `finish`, the query fails as soon as an on-time span arrives."""
        return self._in_order(spans).follow(trigger)

    def finish(self, spans: DataFrame) -> None:
        """Process the remaining input and permanently finalize all open buckets. Call only once the input has ended."""
        self.follow(spans).awaitTermination()
        if not exists(self.spark, self._end_mark):
            with publishing(self.spark, self._end_mark) as staging_path:
                write_text(self.spark, staging_path, "end of input\n")
        self._in_order(spans).catch_up()

    def read(self) -> DataFrame:
        """Return the alerts emitted so far."""
        return self.spark.read.schema(_ALERTS_SCHEMA).parquet(f"{self.folder}/alerts")

    @property
    def _end_mark(self) -> str:
        return f"{self.folder}/control/end"

    def _in_order(self, spans: DataFrame) -> ArrivalOrderRunner:
        for name in ("alerts", "control"):
            make_directory(self.spark, f"{self.folder}/{name}")
        on_time_spans = spans.where(arrived_within(self.lateness)).select(
            "ts", "service_name", "status_code", "received_at"
        )
        return ArrivalOrderRunner(
            on_time_spans,
            self.folder,
            self._judge,
            self._missed_its_bucket,
            self._refuse_after_end,
        )

    def _missed_its_bucket(self, latest_arrival: Column) -> Column:
        return unix_micros(bucket_start(self.bucket)) + to_micros(
            self.bucket + self.lateness
        ) <= unix_micros(latest_arrival)

    def _refuse_after_end(self, batch_df: DataFrame) -> DataFrame:
        if exists(self.spark, self._end_mark) and not batch_df.isEmpty():
            raise InputEndedError(
                f"the alerts in {self.folder} were finished, but more spans arrived; use a new folder"
            )
        return batch_df

    def _judge(self, on_time_spans: DataFrame) -> StreamingQuery:
        # The control stream is empty until `finish`; its sentinel row then advances the watermark past every real bucket.
        control_stream = self.spark.readStream.text(f"{self.folder}/control")
        sentinel = control_stream.selectExpr(
            "TIMESTAMP_LTZ '9000-01-01T00:00:00Z' AS ts"
        )
        error_rates = (
            on_time_spans.unionByName(sentinel, allowMissingColumns=True)
            .withWatermark("ts", format_interval(2 * self.lateness))
            .groupBy("service_name", window("ts", format_interval(self.bucket)))
            .agg(
                count("*").alias("span_count"),
                count_if(is_failed_span()).alias("failed_spans"),
            )
            .withColumns(
                {
                    BUCKET_COLUMN: col("window.start"),
                    "error_rate": expr("failed_spans / span_count"),
                }
            )
            .drop("window")
        )
        alerts = filter_threshold_breaches(
            error_rates, "error_rate", self.comparison, self.threshold
        )
        return append_to_files(alerts, self.folder, "alerts", AVAILABLE_NOW)

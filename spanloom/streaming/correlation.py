"""Correlate error logs with the failed spans that emitted them, using a stream-stream join."""

from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
)
from pyspark.sql.streaming import StreamingQuery

from spanloom.functions.predicates import is_error_log, is_failed_span
from spanloom.functions.times import (
    HOUR,
    bucket_start,
    from_nanos,
    format_interval,
    is_behind,
    utc_date,
)
from spanloom.operators.combine import union_with_source_label
from spanloom.operators.dedup import SPAN_KEY
from spanloom.sources.versioned_table import PARTITION_COLUMN, VersionedTable
from spanloom.streaming.ordering import ArrivalOrderRunner
from spanloom.streaming.running import AVAILABLE_NOW, Pace, for_each_batch
from spanloom.streaming.sinks import append_new_rows

_PAIRS_SCHEMA = "trace_id string, span_id string, span_ts_ns bigint, span_name string, log_ts_ns bigint, body string"


def thin_copies(rows: DataFrame, within: timedelta) -> DataFrame:
    """Keep only the earliest and latest arrival among duplicate rows in each time bucket of length `within`.

    This limits join fan-out without losing matches: any row that arrives within that interval of a dropped duplicate
    also arrives within it of the earliest or the latest one in the bucket.
    """
    dedup_keys = [name for name in rows.columns if name != "received_at"]
    arrival_bounds = array_distinct(
        array(F.min("received_at"), F.max("received_at"))
    ).alias("extremes")
    buckets = rows.groupBy(*dedup_keys, bucket_start(within, "received_at")).agg(
        arrival_bounds
    )
    return buckets.select(*dedup_keys, explode("extremes").alias("received_at"))


@dataclass(frozen=True)
class ErrorPairs:
    """Write to `folder` the distinct (failed span, error log) pairs whose arrival times differ by at most `within`.

    Rows are held in the join state for that long. A row whose file appears `disorder` or more behind earlier ones is
    quarantined as late data. To mitigate skew, the join key is salted: each span's logs are distributed over `lanes`
    salt values, and the span is replicated to each of them.
    """

    spark: SparkSession
    folder: str
    within: timedelta = HOUR
    disorder: timedelta = timedelta(minutes=10)
    lanes: int = 16

    def follow(
        self, spans: DataFrame, logs: DataFrame, trigger: Pace = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start or resume the stream."""
        join_inputs = {
            "span": spans.where(is_failed_span()).select(
                *SPAN_KEY, "ts_ns", "received_at", "span_name"
            ),
            "log": logs.where(is_error_log()).select(
                *SPAN_KEY, "ts_ns", "received_at", "body"
            ),
        }
        joinable_df = union_with_source_label(join_inputs, "side").where(
            "trace_id != '' AND span_id != ''"
        )
        is_late = partial(is_behind, self.disorder)
        prune_duplicates = partial(thin_copies, within=self.within)
        return ArrivalOrderRunner(
            joinable_df, self.folder, self._pair, is_late, prune_duplicates
        ).follow(trigger)

    def read(self) -> DataFrame:
        """Return the pairs matched so far."""
        return self._table().read().drop(PARTITION_COLUMN)

    def _table(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/pairs", _PAIRS_SCHEMA)

    def _side(
        self, df: DataFrame, side: str, detail_column: str, salt: Column
    ) -> DataFrame:
        salted_df = df.where(col("side") == side).withColumn("lane", salt)
        projected_df = salted_df.selectExpr(
            *SPAN_KEY,
            "lane",
            f"ts_ns AS {side}_ts_ns",
            detail_column,
            f"received_at AS {side}_at",
        )
        return projected_df.withWatermark(
            f"{side}_at", format_interval(self.disorder)
        ).alias(side)

    def _pair(self, df: DataFrame) -> StreamingQuery:
        failed_spans = self._side(
            df, "span", "span_name", explode(sequence(lit(0), lit(self.lanes - 1)))
        )
        error_logs = self._side(
            df, "log", "body", pmod(F.hash("ts_ns", "body"), self.lanes)
        )
        max_gap = f"INTERVAL {format_interval(self.within)}"
        join_condition = expr(
            "span.trace_id = log.trace_id AND span.span_id = log.span_id AND span.lane = log.lane "
            f"AND log_at >= span_at - {max_gap} AND log_at <= span_at + {max_gap}"
        )
        pairs = (
            failed_spans.join(error_logs, join_condition)
            .select("span.*", "log_ts_ns", "body")
            .drop("span_at", "lane")
        )
        return for_each_batch(pairs, self._update, self.folder, "pairs", AVAILABLE_NOW)

    def _update(self, pairs: DataFrame, batch_id: int) -> None:
        if self._table().has_version(batch_id):
            # This batch was already written, but the join commits its state only if the batch is fully evaluated.
            pairs.write.format("noop").mode("append").save()
        append_new_rows(
            self._table(),
            pairs.withColumn(PARTITION_COLUMN, utc_date(from_nanos("log_ts_ns"))),
            batch_id,
        )

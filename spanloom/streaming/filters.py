"""Streaming queries that filter or deduplicate rows without changing their values."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from spanloom.functions.fields import Fields
from spanloom.functions.predicates import Condition
from spanloom.functions.times import (
    DAY,
    SECOND,
    arrived_within,
    format_interval,
    is_behind,
    utc_date,
)
from spanloom.operators.dedup import SPAN_KEY
from spanloom.operators.ranking import top_k_rows_per_group
from spanloom.operators.search import search
from spanloom.sources.files import make_directory
from spanloom.sources.tables import DATE_COLUMN, table_path
from spanloom.streaming.ordering import ArrivalOrderRunner
from spanloom.streaming.running import AVAILABLE_NOW, Pace, append_to_files

MATCHES_TABLE = "matches"

_DEDUP_KEY = [*SPAN_KEY, "ts_ns"]

# Keep the earliest arrival. Break ties on column values so the result does not depend on file order.
_DEDUP_ORDER = ["received_at", "service_name", "span_name", "duration_ns"]


def tail(
    rows: DataFrame,
    fields: Fields,
    where: Condition,
    output: str,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append the selected fields of matching rows to the `matches` directory as they arrive."""
    return append_to_files(search(rows, fields, where), output, MATCHES_TABLE, pace)


def store_deduplicated_spans(
    spans: DataFrame, store: str, limit: timedelta = DAY, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Write spans to the `spans` table of a new store, deduplicated by span id and timestamp.

    Rows whose event time is more than `limit` from their arrival time are quarantined, so duplicates arrive at most
    twice the limit apart. State is retained for that long: a key expires once the watermark, which lags arrival time
    by the limit, is another limit past the key's first occurrence. Rows behind the watermark are also quarantined.
    """

    def should_quarantine(latest_arrival: Column) -> Column:
        return ~arrived_within(limit) | is_behind(limit, latest_arrival)

    def deduplicate_delivery(delivery_df: DataFrame) -> DataFrame:
        """Keep the first row per key. Each task deduplicates before the shuffle, so retry storms do not cause skew."""
        return top_k_rows_per_group(delivery_df, _DEDUP_KEY, _DEDUP_ORDER, 1).drop(
            "place"
        )

    def start_dedup_query(on_time_df: DataFrame) -> StreamingQuery:
        dated_df = on_time_df.withColumn(DATE_COLUMN, utc_date()).withWatermark(
            "received_at", format_interval(limit + SECOND)
        )
        deduplicated_df = dated_df.dropDuplicatesWithinWatermark(_DEDUP_KEY)
        return append_to_files(
            deduplicated_df, store, "spans.parquet", AVAILABLE_NOW, (DATE_COLUMN,)
        )

    make_directory(spans.sparkSession, table_path(store, "spans"))
    return ArrivalOrderRunner(
        spans, store, start_dedup_query, should_quarantine, deduplicate_delivery
    ).follow(pace)

"""Ingestion statistics: raw input volume and malformed line counts."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from spanloom.functions.json_text import is_blank, is_json_object
from spanloom.operators.aggregate import COUNT, Measure
from spanloom.operators.charts import BUCKET_COLUMN
from spanloom.operators.search import search

# Aggregate these over `prepare_ingest_events` output by `signal_name`, using `time_series` or a live chart.
MEASURES = {"line_count": COUNT, "errors": Measure("count", where="is_error")}


def prepare_ingest_events(lines: DataFrame) -> DataFrame:
    """Select non-blank lines that have a `signal_name`, with their arrival time as `ts` and an `is_error` flag."""
    fields = {
        "signal_name": "signal_name",
        "ts": "received_at",
        "is_error": ~is_json_object("raw_line"),
    }
    return search(lines, fields, col("signal_name").isNotNull() & ~is_blank("raw_line"))


def with_rate_and_totals(series: DataFrame, bucket: timedelta) -> DataFrame:
    """Add `per_second` and per-signal running totals. The window holds one row per bucket regardless of input volume."""
    running_window = Window.partitionBy("signal_name").orderBy(BUCKET_COLUMN)
    derived_columns = {
        "per_second": col("line_count") / bucket.total_seconds(),
        "running_lines": F.sum("line_count").over(running_window),
        "running_errors": F.sum("errors").over(running_window),
    }
    return series.withColumns(derived_columns)

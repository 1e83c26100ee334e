"""Deduplicate records that were delivered more than once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, map_from_entries, struct
from pyspark.sql.types import MapType

from spanloom.functions.attributes import sorted_entries

SPAN_KEY = ["trace_id", "span_id"]


def deduplicate_spans(spans: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per span with its IDs and `columns`, keeping the first in ascending `columns` order, nulls first."""
    # Filter explicitly: joins would infer this filter for only some consumers of the result, preventing shuffle reuse.
    spans_with_ids = spans.where("trace_id IS NOT NULL AND span_id IS NOT NULL")
    deduplicated_df = spans_with_ids.groupBy(*SPAN_KEY).agg(
        F.min(struct(*columns)).alias("_row")
    )
    return deduplicated_df.select(*SPAN_KEY, "_row.*")


def deduplicate_records(df: DataFrame) -> DataFrame:
    """Deduplicate on all columns except `received_at`, adding `copies` and `first_received`.

    Intended for logs and metric points, which have no unique ID. Map entry order is ignored.
    """
    map_columns = [
        column.name for column in df.schema if isinstance(column.dataType, MapType)
    ]
    normalized_df = df.withColumns({name: sorted_entries(name) for name in map_columns})
    deduplicated_df = normalized_df.groupBy(
        *[name for name in df.columns if name != "received_at"]
    ).agg(count("*").alias("copies"), F.min("received_at").alias("first_received"))
    return deduplicated_df.withColumns(
        {name: map_from_entries(name) for name in map_columns}
    )

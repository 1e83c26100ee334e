"""Exactly-once sinks that merge micro-batches into versioned tables, touching only the date partitions in each batch."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame

from spanloom.functions.fields import aliased_columns
from spanloom.sources.versioned_table import VersionedTable, collect_partition_dates


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a block. Lineage is kept, so executor loss only causes recomputation."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def merge_partial_aggregates(
    table: VersionedTable,
    partials: DataFrame,
    batch_id: int,
    merge_aggs: Mapping[str, Column],
) -> None:
    """Merge a batch's partial aggregates into the table using `merge_aggs`. All other columns are grouping keys."""
    if table.has_version(batch_id):
        return
    if batch_id == 0:
        table.publish(partials, batch_id)
        return
    with cached(partials):
        partition_dates = collect_partition_dates(partials)
        combined_df = table.read(batch_id - 1, partition_dates).unionByName(partials)
        keys = [name for name in partials.columns if name not in merge_aggs]
        table.publish(
            combined_df.groupBy(*keys).agg(*aliased_columns(merge_aggs)),
            batch_id,
            replacing=partition_dates,
        )


def append_new_rows(table: VersionedTable, rows: DataFrame, batch_id: int) -> DataFrame:
    """Append the distinct rows that are not already in the table, and return them."""
    if not table.has_version(batch_id):
        with cached(rows.distinct()) as distinct_df:
            existing_df = table.read(
                batch_id - 1, collect_partition_dates(distinct_df) if batch_id else []
            )
            table.publish(
                distinct_df.subtract(existing_df.select(*distinct_df.columns)), batch_id
            )
    return table.written_by(batch_id)

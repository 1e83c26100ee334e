"""Migrate the legacy combined table of spans and logs into a store."""

from pyspark.sql import DataFrame

from spanloom.jobs.reconcile import reconcile_row_counts
from spanloom.sources.legacy import (
    get_unrecognized_legacy_rows,
    convert_legacy_logs,
    convert_legacy_spans,
)
from spanloom.sources.tables import append_loads


def migrate(
    legacy_df: DataFrame, store: str, load_id: str = "legacy"
) -> dict[str, DataFrame]:
    """Append legacy spans and logs to their tables as one load, and return the rows written to each table.

    Rows of any other type are written unchanged to the `legacy_set_aside` table.
    """
    converted_tables = {
        "spans": convert_legacy_spans(legacy_df),
        "log_records": convert_legacy_logs(legacy_df),
        "legacy_set_aside": get_unrecognized_legacy_rows(legacy_df),
    }
    written_tables = append_loads(
        legacy_df.sparkSession, converted_tables.items(), store, load_id
    )
    reconcile_row_counts([legacy_df], written_tables.values())
    return written_tables

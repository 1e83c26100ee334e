"""Export a store as payload files, for replay or for migration to another system."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spanloom.functions.times import ALL_TIME, Period
from spanloom.operators.sizing import materialize
from spanloom.sources.lines import (
    PAYLOAD_SIGNALS,
    validate_signals,
    write_payload_files,
)
from spanloom.sources.tables import ROW_ID_COLUMNS, read_tables, with_row_ids
from spanloom.sources.wire import SIGNAL_BY_TABLE, encode_payloads


def export_signals(
    spark: SparkSession,
    store: str,
    output_dir: str,
    signals: Iterable[str] = (),
    period: Period = ALL_TIME,
) -> DataFrame:
    """Write the selected signals within `period` to a new directory of payload files, and return the payloads."""
    signals = validate_signals(signals, PAYLOAD_SIGNALS)
    table_names = [
        name for name, signal in SIGNAL_BY_TABLE.items() if signal in signals
    ]
    encoded_df = encode_payloads(
        with_row_ids(read_tables(spark, store, table_names, period)),
        row_id=ROW_ID_COLUMNS,
    )
    payloads = materialize(
        encoded_df.sortWithinPartitions("signal_name", "chunk_no"), compression="zstd"
    )
    write_payload_files(
        {signal: payloads.where(col("signal_name") == signal) for signal in signals},
        output_dir,
    )
    return payloads

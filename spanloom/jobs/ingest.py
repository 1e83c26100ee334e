"""Ingest directories of raw telemetry into a store.

Each load is a streaming query that stops once all available files are processed. Its checkpoint is kept in the
store, so rerunning a load completes any interrupted batch and then processes only new files.
"""

import hashlib
from collections.abc import Iterable

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from spanloom.schemas import WEB_SERVICE
from spanloom.session import get_planned_cores, clone_session
from spanloom.sources.archives import extract_archive_lines, stream_archives
from spanloom.sources.files import mean_file_bytes, qualify_path
from spanloom.sources.lines import (
    PAYLOAD_SIGNALS,
    validate_signals,
    signal_from_file_name,
    stream_lines,
)
from spanloom.streaming.ingest import store_access_log, store_payloads
from spanloom.streaming.running import (
    AVAILABLE_NOW,
    Pace,
    await_all,
    bounded_batch_options,
)

# Plain text uses far less space in a cached batch than compressed input of the same size.
_TEXT_BYTES_PER_CORE = 2**29

# Decompressing and parsing this many bytes takes longer than opening a file.
_SMALL_ARCHIVE_BYTES = 2**16


def _checkpoint_name(spark: SparkSession, kind: str, input_dir: str) -> str:
    """Return a checkpoint name unique to the input directory, so several directories can load into one store."""
    return f"{kind}-{hashlib.sha256(qualify_path(spark, input_dir).encode()).hexdigest()[:12]}"


def _create_archive_session(spark: SparkSession, input_dir: str) -> SparkSession:
    """Return a session whose task count scales with total archive size rather than file count.

    With Spark's defaults, small archives produce nearly empty tasks, and every task is launched again for each table.
    A file stream reads these settings for each batch from the session that defined it.
    """
    if mean_file_bytes(spark, input_dir) >= _SMALL_ARCHIVE_BYTES:
        return spark
    conf_overrides = {
        "spark.sql.files.openCostInBytes": str(_SMALL_ARCHIVE_BYTES),
        "spark.sql.files.maxPartitionBytes": "4m",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            get_planned_cores(spark)
        ),
        # Send archives to the Python worker one at a time, regardless of how many share a task.
        "spark.sql.execution.arrow.maxRecordsPerBatch": "1",
    }
    return clone_session(spark, conf_overrides)


def load_archive_folder(spark: SparkSession, input_dir: str, store: str) -> None:
    """Ingest payloads from all new archives. Unreadable archives and invalid lines go to the `rejected` table."""
    archives = stream_archives(
        _create_archive_session(spark, input_dir),
        input_dir,
        **bounded_batch_options(spark),
    )
    store_payloads(
        extract_archive_lines(archives),
        store,
        _checkpoint_name(spark, "archives", input_dir),
    ).awaitTermination()


def load_payload_folder(
    spark: SparkSession,
    input_dir: str,
    store: str,
    signals: Iterable[str] = (),
    pace: Pace = AVAILABLE_NOW,
) -> None:
    """Ingest payloads from all new files whose names match `signals`. Invalid lines go to the `rejected` table.

    Each signal has its own query and checkpoint, and one more query handles files that match no known signal. Signals
    can therefore be loaded in any order and combination, and files of unselected signals are never opened.
    """

    def start_query(signal: str | None) -> StreamingQuery:
        # Exported payload files are compressed, so use the same batch size as for archives.
        lines = stream_lines(spark, input_dir, **bounded_batch_options(spark))
        checkpoint_name = _checkpoint_name(spark, signal or "unknown", input_dir)
        signal_lines = lines.where(signal_from_file_name().eqNullSafe(signal))
        return store_payloads(
            signal_lines, store, checkpoint_name, [signal] if signal else [], pace
        )

    await_all(map(start_query, [*validate_signals(signals, PAYLOAD_SIGNALS), None]))


def load_access_folder(
    spark: SparkSession,
    input_dir: str,
    store: str,
    service: str = WEB_SERVICE,
    pace: Pace = AVAILABLE_NOW,
) -> None:
    """Ingest all new access log files as log records. Invalid lines go to the `rejected` table."""
    lines = stream_lines(
        spark, input_dir, **bounded_batch_options(spark, _TEXT_BYTES_PER_CORE)
    )
    store_access_log(
        lines, store, _checkpoint_name(spark, "access", input_dir), service, pace
    ).awaitTermination()

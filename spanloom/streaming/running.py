"""Helpers for starting streaming queries: triggers, checkpoint locations and state store settings."""

import threading
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from spanloom.functions.times import format_interval
from spanloom.session import get_planned_cores


@dataclass(frozen=True)
class Pace:
    """A processing-time trigger with interval `every`. If it is unset, process all available input and stop."""

    every: timedelta | None = None


AVAILABLE_NOW = Pace()

_START_LOCK = threading.Lock()


def bounded_batch_options(
    spark: SparkSession, bytes_per_core: int = 2**27
) -> dict[str, int]:
    """Return file source options that split any backlog into micro-batches small enough for the cluster to cache."""
    return {"maxBytesPerTrigger": get_planned_cores(spark) * bytes_per_core}


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily set defaults for a query to capture at startup, unless the session already configures them.

    RocksDB keeps state on disk, whereas the default state store holds it all on the heap. Streaming queries cannot
    adapt their shuffle partition count, so it is set to the number of cores. So is file listing parallelism, which
    would otherwise launch one task per file in a batch.
    """
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.shuffle.partitions": str(get_planned_cores(spark)),
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            get_planned_cores(spark)
        ),
    }
    missing_conf = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in missing_conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing_conf:
            spark.conf.unset(key)


def _start(
    spark: SparkSession, writer: DataStreamWriter, output: str, name: str, pace: Pace
) -> StreamingQuery:
    trigger = (
        {"processingTime": format_interval(pace.every)}
        if pace.every
        else {"availableNow": True}
    )
    with _START_LOCK, _state_store_defaults(spark):
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{output}/_progress/{name}"
        )


def append_to_files(
    rows: DataFrame,
    output: str,
    name: str,
    pace: Pace,
    partition_by: tuple[str, ...] = (),
) -> StreamingQuery:
    """Append a stream to the Parquet directory `name` under `output` with exactly-once semantics."""
    writer = (
        rows.writeStream.format("parquet")
        .option("path", f"{output}/{name}")
        .partitionBy(*partition_by)
    )
    return _start(rows.sparkSession, writer, output, name, pace)


def for_each_batch(
    rows: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output: str,
    name: str,
    pace: Pace,
) -> StreamingQuery:
    """Call `process_batch` with each micro-batch and its id. The last batch may be replayed after a failure."""
    return _start(
        rows.sparkSession,
        rows.writeStream.foreachBatch(process_batch),
        output,
        name,
        pace,
    )


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    with ExitStack() as stack:
        running = []
        for query in queries:
            stack.callback(query.stop)
            running.append(query)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]

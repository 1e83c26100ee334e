"""Shift the timestamps of recorded telemetry to simulate live traffic or backfill a gap."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from spanloom.operators.combine import union_by_name
from spanloom.operators.sizing import run_concurrently, materialize
from spanloom.operators.timeline import (
    Cycle,
    Timeline,
    profile_payloads,
    retime_payloads,
    retime_traces,
)
from spanloom.schemas import EVENT_TABLES
from spanloom.sources.access_log import (
    build_log_payloads,
    parse_access_lines,
    to_compact_logs,
)
from spanloom.sources.archives import extract_archive_lines
from spanloom.sources.files import publishing, read_parquet_like, write_new
from spanloom.sources.lines import (
    ACCESS_SIGNAL,
    validate_signals,
    destination_of_signal,
    to_timestamped_payloads,
)
from spanloom.sources.tables import DATE_COLUMN, create_store, load_path, write_dated

_PAYLOAD_COLUMNS = ("signal_name", "anchor_ns", "payload")


class MissingReplayInputError(ValueError):
    """Raised when an input required by the selected signals is missing or contains no payloads."""


@dataclass(frozen=True)
class ReplayResult:
    """The output of a replay: the payloads, and a profile of their count and timeline per signal."""

    payloads: DataFrame
    profile: DataFrame


def _extract_archive_payloads(archives: DataFrame, signals: Sequence[str]) -> DataFrame:
    return materialize(
        to_timestamped_payloads(
            extract_archive_lines(archives, signals), signals
        ).select(*_PAYLOAD_COLUMNS)
    )


def _build_access_payloads(access_lines: DataFrame) -> DataFrame:
    payloads = build_log_payloads(to_compact_logs(parse_access_lines(access_lines)))
    return payloads.withColumns(
        {"signal_name": lit(ACCESS_SIGNAL), "anchor_ns": col("first_ns")}
    ).select(*_PAYLOAD_COLUMNS)


def collect_replay_payloads(
    archives: DataFrame | None,
    access_lines: DataFrame | None,
    signals: Iterable[str] = (),
) -> DataFrame:
    """Return `signal_name`, `anchor_ns` and `payload` for the selected signals, wrapping access lines as log payloads.

    Each input is parsed and materialized once, so anchor timestamps can be read without scanning the payloads.
    """
    signals = validate_signals(signals)
    jobs = {}
    if archive_signals := [signal for signal in signals if signal != ACCESS_SIGNAL]:
        if archives is None:
            raise MissingReplayInputError(
                f"replaying {', '.join(archive_signals)} needs archives"
            )
        jobs["archives"] = lambda: _extract_archive_payloads(archives, archive_signals)
    if ACCESS_SIGNAL in signals:
        if access_lines is None:
            raise MissingReplayInputError(
                f"replaying {ACCESS_SIGNAL} needs an access log"
            )
        jobs["access log"] = lambda: _build_access_payloads(access_lines)
    return union_by_name(
        list(
            run_concurrently(
                (archives or access_lines).sparkSession, jobs.items()
            ).values()
        )
    )


def write_cycles(
    payloads: DataFrame, timeline: Timeline, output: str, cycle: Cycle, cycles: int
) -> DataFrame:
    """Write and return retimed payloads, partitioned by destination and cycle, with each file sorted by send time."""
    retimed_df = retime_payloads(
        payloads.withColumn("destination", destination_of_signal()),
        timeline,
        cycle,
        cycles,
    )
    partition_columns = ["destination", "cycle_no"]
    return write_new(
        retimed_df.sortWithinPartitions(*partition_columns, "send_ns"),
        output,
        partition_columns,
    )


def replay(
    payloads: DataFrame, output: str, cycle: Cycle, cycles: int = 1
) -> ReplayResult:
    """Retime `collect_replay_payloads` output into consecutive cycles, writing a new directory with `payloads/` and `profile/`."""
    with publishing(payloads.sparkSession, output) as staging_dir:
        anchors = materialize(payloads.drop("payload"))
        timeline = Timeline.of(anchors)
        if timeline is None:
            raise MissingReplayInputError(
                "the recording holds no payload with a time for the chosen signals"
            )
        jobs = {
            "payloads": lambda: write_cycles(
                payloads, timeline, f"{staging_dir}/payloads", cycle, cycles
            ),
            "profile": lambda: write_new(
                profile_payloads(anchors, timeline), f"{staging_dir}/profile"
            ),
        }
        written_tables = run_concurrently(payloads.sparkSession, jobs.items())
    return ReplayResult(
        **{
            name: read_parquet_like(df, f"{output}/{name}")
            for name, df in written_tables.items()
        }
    )


def rebase_store(
    spans: DataFrame, logs: DataFrame, output: str, cycle: Cycle
) -> dict[str, DataFrame]:
    """Write retimed spans and logs to a new store, and return both tables with their `original_ts_ns`."""
    retimed_tables = dict(zip(EVENT_TABLES, retime_traces(spans, logs, cycle)))
    with publishing(spans.sparkSession, output) as staging_dir:
        create_store(spans.sparkSession, staging_dir)
        for name, df in retimed_tables.items():
            write_dated(df, load_path(staging_dir, name, "rebased"))
    return {
        name: read_parquet_like(df, load_path(output, name, "rebased")).drop(
            DATE_COLUMN
        )
        for name, df in retimed_tables.items()
    }

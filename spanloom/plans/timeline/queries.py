"""Queries that shift and rescale recording timestamps for replay and backfill."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from spanloom.functions.json_text import strip_whitespace
from spanloom.functions.payload_times import split_at_times, has_time, join_shifted
from spanloom.functions.times import DAY, to_nanoseconds
from spanloom.jobs.replay import (
    rebase_store,
    collect_replay_payloads,
    replay,
    write_cycles,
)
from spanloom.operators.combine import union_with_source_label
from spanloom.operators.dedup import SPAN_KEY
from spanloom.operators.sizing import materialize, spread
from spanloom.operators.timeline import (
    EMPTY_TIMELINE,
    Cycle,
    Timeline,
    profile_payloads,
    with_replay_order,
)
from spanloom.session import new_scratch_path
from spanloom.sources.lines import signal_from_file_name, to_timestamped_payloads
from spanloom.sources.tables import read_table

CYCLE = Cycle(datetime(2026, 1, 1, tzinfo=UTC))

# 30 days plus 1 ns. The extra nanosecond would be lost if the shifted timestamps were computed as doubles.
SHIFT_NS = to_nanoseconds(30 * DAY) + 1


def _load_anchors_and_timeline(
    spark: SparkSession, store: str
) -> tuple[DataFrame, Timeline]:
    payloads = to_timestamped_payloads(read_table(spark, store, "otlp_lines"))
    anchors = materialize(payloads.select("line_id", "signal_name", "anchor_ns"))
    return anchors, Timeline.of(anchors) or EMPTY_TIMELINE


def clamp_timeline(spark: SparkSession, store: str) -> DataFrame:
    """Return all payloads with their replay order, clamping outlier timestamps to the timeline bounds."""
    return with_replay_order(
        *_load_anchors_and_timeline(spark, store), ties=["line_id"]
    )


def payload_profile(spark: SparkSession, store: str) -> DataFrame:
    """Profile a recording: payload count per signal, timestamp outlier count and duration."""
    return profile_payloads(*_load_anchors_and_timeline(spark, store))


def shift_payload_times(spark: SparkSession, store: str) -> DataFrame:
    """Shift every timestamp in each payload's JSON text by a fixed offset, leaving other values unchanged."""
    lines = read_table(spark, store, "otlp_lines").where(
        signal_from_file_name().isNotNull() & has_time("raw_line")
    )
    split_payloads = lines.select(
        "line_id", split_at_times(strip_whitespace("raw_line")).alias("cut")
    )
    shifted_payload = join_shifted("cut", SHIFT_NS).alias("payload")
    return split_payloads.select(
        "line_id", shifted_payload, size("cut.times").alias("shifted_fields")
    )


def replay_recording(spark: SparkSession, store: str) -> DataFrame:
    """Rescale the archives and the access log to one 10-minute replay cycle, and return the payloads written."""
    source_tables = (
        read_table(spark, store, name) for name in ("otlp_archives", "access_lines")
    )
    written_payloads = replay(
        collect_replay_payloads(*source_tables),
        new_scratch_path(spark, "replay"),
        CYCLE,
    ).payloads
    return written_payloads.select(
        "signal_name",
        "destination",
        "anchor_ns",
        "clamped_ns",
        "send_ns",
        "new_anchor_ns",
    )


def backfill_cycles(spark: SparkSession, store: str) -> DataFrame:
    """Backfill one hour with six time-shifted copies of the recorded logs and metrics, and return the payloads written."""
    payloads = materialize(
        to_timestamped_payloads(
            read_table(spark, store, "otlp_lines"), ["logs", "metrics"]
        )
    )
    timeline = Timeline.of(payloads) or EMPTY_TIMELINE
    written_payloads = write_cycles(
        payloads, timeline, new_scratch_path(spark, "backfill"), CYCLE, cycles=6
    )
    return written_payloads.select(
        "line_id", "cycle_no", "destination", "send_ns", "new_anchor_ns"
    )


def rebase_traces_and_logs(spark: SparkSession, store: str) -> DataFrame:
    """Rebase stored spans and logs onto a 10-minute cycle, preserving intra-trace timing, and return old and new timestamps."""
    tables = (
        spread(read_table(spark, store, name)) for name in ("spans", "log_records")
    )
    rebased_rows = union_with_source_label(
        rebase_store(*tables, new_scratch_path(spark, "rebased"), CYCLE), "source_table"
    )
    return rebased_rows.selectExpr(
        "source_table", *SPAN_KEY, "original_ts_ns AS ts_ns", "ts_ns AS new_ts_ns"
    )

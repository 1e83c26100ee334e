"""Shift the timestamps of a recording into a different time period.

Every row has an anchor time. Anchors between the 5th and 95th percentiles are scaled linearly to fill the
target period, and all timestamps that share an anchor shift by the same offset, which preserves durations.
Outlier anchors use the offset of the nearest bound, so one bad clock cannot compress the rest of the timeline.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    timestamp_micros,
    transform,
    try_add,
    unix_micros,
)

from spanloom.functions.numbers import floor_divide, truncating_divide
from spanloom.functions.payload_times import split_at_times, join_shifted
from spanloom.functions.times import MINUTE, to_nanoseconds
from spanloom.operators.combine import union_by_name
from spanloom.operators.order_statistics import select_order_statistics
from spanloom.operators.ranking import with_global_row_number
from spanloom.operators.sections import number_rows_by_range
from spanloom.operators.sizing import materialize
from spanloom.operators.skew import LookupTable


@dataclass(frozen=True)
class Cycle:
    """The target period that a recording is mapped onto."""

    start: datetime
    length: timedelta = timedelta(minutes=10)

    def __post_init__(self) -> None:
        if self.length <= timedelta(0):
            raise ValueError(f"a cycle needs a positive length, not {self.length}")


@dataclass(frozen=True)
class Timeline:
    """The time range of a recording, excluding outliers, in epoch nanoseconds."""

    start_ns: int
    end_ns: int

    @classmethod
    def of(cls, anchored_df: DataFrame) -> "Timeline | None":
        """Build a timeline from the sorted `anchor_ns` at positions n/20 and 19n/20, or return None if empty."""
        bounds_df = select_order_statistics(
            anchored_df,
            [],
            "anchor_ns",
            positions=lambda n: [
                truncating_divide(n, 20),
                truncating_divide(n * 19, 20),
            ],
            band=lambda anchor_ns: truncating_divide(anchor_ns, to_nanoseconds(MINUTE)),
        )
        return next((cls(*row.picked) for row in bounds_df.collect()), None)

    @property
    def length_ns(self) -> int:
        return self.end_ns - self.start_ns

    def clamp(self, anchor_ns: Column | str) -> Column:
        """Clamp an anchor to the bounds of the timeline."""
        return greatest(lit(self.start_ns), least(lit(self.end_ns), anchor_ns))

    def place(self, anchor_ns: Column | str, cycle: Cycle) -> Column:
        """Map an anchor to its time in the cycle. Uses a decimal because the product can overflow 64 bits."""
        elapsed_ns = self.clamp(anchor_ns).cast("decimal(20,0)") - self.start_ns
        return truncating_divide(
            elapsed_ns * to_nanoseconds(cycle.length), max(self.length_ns, 1)
        ) + to_nanoseconds(cycle.start)

    def offset(self, anchor_ns: Column | str, cycle: Cycle) -> Column:
        """Return the offset applied to all timestamps with this anchor."""
        return self.place(anchor_ns, cycle) - self.clamp(anchor_ns)


# Placeholder for inputs with no rows.
EMPTY_TIMELINE = Timeline(0, 0)


def assign_ordered_chunks(
    df: DataFrame,
    group_col: str,
    order_cols: Sequence[str],
    chunk_size: int,
    row_id_cols: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number `place` and a 0-based `chunk_no` within each value of a low-cardinality `group_col`.

    Each chunk holds up to `chunk_size` consecutive rows. `order_cols` must be integer columns, and ties are broken
    arbitrarily. Rows are shuffled once, by a `section` that holds whole chunks, so grouping by it and `chunk_no`
    needs no further shuffle. The input is materialized first, unless `row_id_cols` names integer columns that
    uniquely identify each row and are stable across reads.
    """
    if not row_id_cols:
        df = materialize(df.withColumn("_tie", monotonically_increasing_id()))
        row_id_cols = ["_tie"]
    numbered_df = number_rows_by_range(
        df, group_col, [*order_cols, *row_id_cols], chunk_size
    )
    return numbered_df.withColumn(
        "chunk_no", truncating_divide(col("place") - 1, chunk_size)
    ).drop("_tie")


def with_replay_order(
    anchored_df: DataFrame, timeline: Timeline, ties: Sequence[str]
) -> DataFrame:
    """Add `clamped_ns` and a global row number `place`, ordered by that time with the `ties` columns as tiebreakers."""
    return with_global_row_number(
        anchored_df.withColumn("clamped_ns", timeline.clamp("anchor_ns")),
        ["clamped_ns", *ties],
    )


def profile_payloads(payloads: DataFrame, timeline: Timeline) -> DataFrame:
    """Return payload and outlier counts per signal, with the start, end and length of the clamped timeline."""
    is_outlier = ~col("anchor_ns").between(timeline.start_ns, timeline.end_ns)
    counts = payloads.groupBy("signal_name").agg(
        count("*").alias("payloads"), count_if(is_outlier).alias("strays")
    )
    time_range = {
        "start_ns": timeline.start_ns,
        "end_ns": timeline.end_ns,
        "length_ns": timeline.length_ns,
    }
    return counts.withColumns(
        {name: lit(value).cast("bigint") for name, value in time_range.items()}
    )


def retime_payloads(
    payloads: DataFrame, timeline: Timeline, cycle: Cycle, num_cycles: int = 1
) -> DataFrame:
    """Replicate each payload once per consecutive cycle, shifting all of its timestamps.

    Adds `cycle_no`, `clamped_ns`, `send_ns` (the clamped anchor mapped onto the cycle) and `new_anchor_ns`.
    """
    if num_cycles < 1:
        raise ValueError(f"at least one cycle is needed, not {num_cycles}")
    prepared_df = payloads.withColumns(
        {
            "payload": split_at_times("payload"),
            "clamped_ns": timeline.clamp("anchor_ns"),
            "send_ns": timeline.place("anchor_ns", cycle),
        }
    )
    replicated_df = prepared_df.withColumn(
        "cycle_no", explode(sequence(lit(0), lit(num_cycles - 1)))
    )
    send_ns = col("send_ns") + col("cycle_no").cast("bigint") * to_nanoseconds(
        cycle.length
    )
    scheduled_df = replicated_df.withColumn("send_ns", send_ns).withColumn(
        "_offset", expr("send_ns - clamped_ns")
    )
    shifted_cols = {
        "payload": join_shifted("payload", col("_offset")),
        "new_anchor_ns": try_add("anchor_ns", "_offset"),
    }
    return scheduled_df.withColumns(shifted_cols).drop("_offset")


def _shift_row_timestamps(df: DataFrame, timeline: Timeline, cycle: Cycle) -> DataFrame:
    """Shift each stored row's timestamp, receive time and span events, keeping the old time as `original_ts_ns`."""
    new_ts_ns = col("ts_ns") + timeline.offset(coalesce("anchor_ns", "ts_ns"), cycle)
    shifted_df = df.withColumn("original_ts_ns", col("ts_ns")).withColumn(
        "ts_ns", new_ts_ns
    )
    offset_us = floor_divide(col("ts_ns"), 1000) - floor_divide(
        col("original_ts_ns"), 1000
    )

    def shift_timestamp(ts: Column | str) -> Column:
        return timestamp_micros(unix_micros(ts) + offset_us)

    shifted_cols = {name: shift_timestamp(name) for name in ("ts", "received_at")}
    if "span_events" in df.columns:
        shifted_cols["span_events"] = transform(
            "span_events",
            lambda e: e.withField("event_ts", shift_timestamp(e["event_ts"])),
        )
    return shifted_df.withColumns(shifted_cols).drop("anchor_ns")


def retime_traces(
    spans: DataFrame, logs: DataFrame, cycle: Cycle
) -> tuple[DataFrame, DataFrame]:
    """Map stored spans and logs onto a cycle. Without spans there is no timeline, so both results are empty.

    A trace is anchored at its earliest span, and its logs shift with it. Other logs use their own timestamp as anchor.
    """
    anchors = LookupTable(
        spans.groupBy("trace_id").agg(F.min("ts_ns").alias("anchor_ns")), ["trace_id"]
    )
    timeline = Timeline.of(anchors.rows)
    if timeline is None:
        timeline = EMPTY_TIMELINE
        logs = logs.where(lit(False))
    has_trace_id = col("trace_id") != ""
    anchored_logs = union_by_name(
        [anchors.join_to(logs.where(has_trace_id), "left"), logs.where(~has_trace_id)]
    )
    return _shift_row_timestamps(
        anchors.join_to(spans), timeline, cycle
    ), _shift_row_timestamps(anchored_logs, timeline, cycle)

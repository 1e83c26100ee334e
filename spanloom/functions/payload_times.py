"""Extract and shift timestamps in raw payload text without parsing the JSON, leaving everything else unchanged."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_min,
    coalesce,
    concat,
    concat_ws,
    lit,
    regexp_extract_all,
    split,
    struct,
    zip_with,
)

from spanloom.functions.fields import Field, field

# Payload keys that hold epoch nanoseconds. Only quoted digit strings are treated as timestamps.
TIME_KEYS = (
    "startTimeUnixNano",
    "endTimeUnixNano",
    "timeUnixNano",
    "observedTimeUnixNano",
)

# Match the keys' common suffix first, then check the full key with a lookbehind. A leading literal lets
# the regex engine skip ahead instead of attempting a match at every quote.
_TIME_KEY_SUFFIX = 'UnixNano"'
_TIME_FIELD_PATTERN = rf'{re.escape(_TIME_KEY_SUFFIX)}(?<=(?<!\\)"(?:{"|".join(TIME_KEYS)})")[ \t\r\n]*:[ \t\r\n]*"([0-9]+)"'


def has_time(payload: Field) -> Column:
    """Check whether a payload contains a timestamp field at any depth. The payload need not be valid JSON."""
    return field(payload).rlike(_TIME_FIELD_PATTERN)


def extract_times(payload: Field) -> Column:
    """Extract all timestamps as digit strings, in order of appearance."""
    return regexp_extract_all(field(payload), lit(_TIME_FIELD_PATTERN), 1)


def earliest_time(payload: Field) -> Column:
    """Return the earliest timestamp in a payload, or null if it has none that fits in a bigint."""
    return array_min(extract_times(payload).try_cast("array<bigint>"))


def split_at_times(payload: Field) -> Column:
    """Split a payload into a `{pieces, times}` struct, so it can be reassembled with many offsets after one split."""
    return struct(
        split(field(payload), _TIME_FIELD_PATTERN).alias("pieces"),
        extract_times(payload).alias("times"),
    )


def join_shifted(split_payload: Field, offset_ns: Column | int) -> Column:
    """Reassemble a payload from the output of `split_at_times`, adding `offset_ns` to every timestamp."""

    def append_shifted_time(segment: Column, digits: Column) -> Column:
        shifted = (digits.try_cast("decimal(37,0)") + offset_ns).cast("string")
        time_field = concat(
            lit(f'{_TIME_KEY_SUFFIX}:"'), coalesce(shifted, digits), lit('"')
        )
        return concat_ws("", segment, time_field)

    parts = field(split_payload)
    return array_join(
        zip_with(parts["pieces"], parts["times"], append_shifted_time), ""
    )


def shift_times(payload: Field, offset_ns: Column | int) -> Column:
    """Add `offset_ns` to every timestamp in a payload. Whitespace around each timestamp field's colon is removed."""
    return join_shifted(split_at_times(payload), offset_ns)

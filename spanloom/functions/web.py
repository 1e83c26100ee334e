"""Column functions for parsing web access log fields."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    split,
    struct,
    substring,
    substring_index,
    try_to_timestamp,
    when,
)

from spanloom.functions.fields import Field, field

# Format of an access log's local timestamp, such as 03/Jun/2025:14:05:09 +0200.
ACCESS_TIME_FORMAT = "d/MMM/yyyy:HH:mm:ss Z"
_ACCESS_TIME_PATTERN = r"\A\d{1,2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4}\z"

STATUS_FIELD = "log_attributes.status"
CLIENT = "log_attributes.remote_addr"
RESPONSE_TIME_FIELD = "log_attributes.upstream_response_time"


def parse_access_time(text: Field, time_format: str = ACCESS_TIME_FORMAT) -> Column:
    """Parse a local time with a zone offset into a timestamp, or null if the date or time is invalid."""
    # The parser accepts days and signed years of any length, and overflows on long years instead of returning null.
    is_default_format = time_format == ACCESS_TIME_FORMAT
    is_well_formed = (
        field(text).rlike(_ACCESS_TIME_PATTERN)
        if is_default_format
        else ~field(text).rlike("[+-][0-9]{5}")
    )
    return when(is_well_formed, try_to_timestamp(field(text), lit(time_format)))


def parse_request_line(request: Field) -> Column:
    """Parse a request line into `{method, path, protocol}`, or null unless it is three tokens separated by single spaces."""
    tokens = split(field(request), " ")
    parsed = struct(
        tokens[0].alias("method"),
        substring_index(tokens[1], "?", 1).alias("path"),
        tokens[2].alias("protocol"),
    )
    return when(field(request).rlike(r"\A[^ ]++ [^ ]++ [^ ]++\z"), parsed)


def status_class(status: Field = STATUS_FIELD) -> Column:
    """Return the HTTP status class (`2xx`, `4xx`, etc.) based on the first character of the status code."""
    return concat(substring(field(status), 1, 1), lit("xx"))


def is_error_status(status: Field = STATUS_FIELD) -> Column:
    """Check whether an HTTP status code starts with 4 or 5."""
    return substring(field(status), 1, 1).isin("4", "5")

"""Read raw text lines, identify their signal and validate them.

A DataFrame of raw lines has `file_name`, `raw_line` and `received_at`. Any additional columns are passed through.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index, when

from spanloom.functions.attributes import constant_map
from spanloom.functions.json_text import is_blank, is_json_object, strip_whitespace
from spanloom.functions.payload_times import earliest_time
from spanloom.operators.sizing import with_column_evaluated_once
from spanloom.sources.files import ALL_FILES_OPTIONS, publishing

# Signals that arrive as payloads in files named `<signal>.json`, and the signal name for access logs.
PAYLOAD_SIGNALS = ("traces", "logs", "metrics")
ACCESS_SIGNAL = "nginx"
SIGNALS = (*PAYLOAD_SIGNALS, ACCESS_SIGNAL)

_TEXT_OPTIONS = {"recursiveFileLookup": True, "lineSep": "\n"}

# Payloads repeat their keys in every record, so they compress well. Gzip is not splittable, so cap the records per file.
_PAYLOAD_FILE_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": 5_000}

# Spark writes a directory of part files, so parts under a directory such as `logs.json` use its path as `file_name`.
_LINE_COLUMNS = (
    "regexp_replace(_metadata.file_path, '(?<=[.]json)/part-[^/]*$', '') AS file_name",
    "_metadata.file_modification_time AS received_at",
    "value AS raw_line",
)


def validate_signals(
    signals: Iterable[str], allowed: Sequence[str] = SIGNALS
) -> list[str]:
    """Validate and return the requested signals. An empty selection returns all allowed signals."""
    requested = set(signals)
    if unknown := requested - set(allowed):
        raise ValueError(
            f"unknown signals {', '.join(sorted(unknown))}; choose from {', '.join(allowed)}"
        )
    return [signal for signal in allowed if signal in requested or not requested]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a file, or of all files under a directory, with a `line_id` that increases within each file."""
    text_df = spark.read.options(**_TEXT_OPTIONS).text(path)
    return text_df.selectExpr(
        "monotonically_increasing_id() AS line_id", *_LINE_COLUMNS
    )


def stream_lines(spark: SparkSession, folder: str, **options: str | int) -> DataFrame:
    """Stream the lines of existing and newly arriving files under a directory.

    Spark detects new files but not appended lines, so use the directory that logs are rotated into.
    """
    return (
        spark.readStream.options(**_TEXT_OPTIONS | ALL_FILES_OPTIONS, **options)
        .text(folder)
        .selectExpr(*_LINE_COLUMNS)
    )


def write_payload_files(payloads: Mapping[str, DataFrame], folder: str) -> None:
    """Write each signal's `payload` lines to a new directory as `<signal>.json/part-*.gz`, the layout ingestion reads."""
    with publishing(next(iter(payloads.values())).sparkSession, folder) as staging_path:
        for signal, lines in payloads.items():
            lines.select("payload").write.options(**_PAYLOAD_FILE_OPTIONS).text(
                f"{staging_path}/{signal}.json"
            )


def signal_from_file_name(signals: Sequence[str] = PAYLOAD_SIGNALS) -> Column:
    """Return the signal named by the last path segment of `file_name`, or null if it is not one of `signals`."""
    return constant_map({f"{signal}.json": signal for signal in signals})[
        substring_index("file_name", "/", -1)
    ]


def destination_of_signal() -> Column:
    """Map `signal_name` to the destination of its payloads. Access logs are routed to `logs`."""
    return when(col("signal_name") == ACCESS_SIGNAL, "logs").otherwise(
        col("signal_name")
    )


def syntax_error_reason(line_col: str = "raw_line") -> Column:
    """Return `blank` or `bad_json` for an invalid line, or null if the line is a single JSON object."""
    return when(
        ~is_json_object(line_col),
        when(is_blank(line_col), "blank").otherwise("bad_json"),
    )


def to_payloads(lines: DataFrame) -> DataFrame:
    """Add `signal_name` and rename `raw_line` to `payload`."""
    return lines.withColumn("signal_name", signal_from_file_name()).withColumnRenamed(
        "raw_line", "payload"
    )


def to_timestamped_payloads(
    lines: DataFrame, signals: Sequence[str] = PAYLOAD_SIGNALS
) -> DataFrame:
    """Keep lines of `signals` that contain a timestamp, valid JSON or not, adding `signal_name`, `payload` and `anchor_ns`."""
    signal_lines = lines.withColumn(
        "signal_name", signal_from_file_name(signals)
    ).dropna(subset="signal_name")
    timestamped_lines = with_column_evaluated_once(
        signal_lines, "anchor_ns", earliest_time("raw_line")
    ).dropna(subset="anchor_ns")
    return timestamped_lines.withColumn("payload", strip_whitespace("raw_line")).drop(
        "raw_line"
    )

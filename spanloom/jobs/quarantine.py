"""Validate raw lines and quarantine those that cannot be replayed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from spanloom.functions.payload_times import has_time
from spanloom.jobs.reconcile import reconcile_row_counts
from spanloom.operators.combine import union_with_source_label
from spanloom.sources.access_log import parse_access_lines
from spanloom.sources.files import write_new
from spanloom.sources.lines import syntax_error_reason


def validate_for_replay(payload_lines: DataFrame, access_lines: DataFrame) -> DataFrame:
    """Label each line with its `source_table` and rejection `reason`: blank, bad_json, no_time, bad_time, or null if valid."""
    payload_error = coalesce(
        syntax_error_reason(), when(~has_time("raw_line"), "no_time")
    )
    validated_by_source = {
        "otlp_lines": payload_lines.withColumn("reason", payload_error),
        "access_lines": parse_access_lines(access_lines).select(
            *access_lines.columns, "reason"
        ),
    }
    return union_with_source_label(validated_by_source, "source_table")


def split_lines(
    payload_lines: DataFrame, access_lines: DataFrame, output: str
) -> tuple[DataFrame, DataFrame]:
    """Write all lines unchanged to the `verdict=good` or `verdict=bad` partition in one pass, and return both."""
    verdict = when(col("reason").isNull(), "good").otherwise("bad")
    validated_df = validate_for_replay(payload_lines, access_lines).withColumn(
        "verdict", verdict
    )
    written_df = write_new(validated_df, output, ["verdict"])
    reconcile_row_counts([payload_lines, access_lines], [written_df])
    return written_df.where("verdict = 'good'").drop(
        "verdict", "reason"
    ), written_df.where("verdict = 'bad'").drop("verdict")

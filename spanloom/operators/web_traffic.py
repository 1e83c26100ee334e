"""Reports over stored web access logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
)

from spanloom.functions.fields import field
from spanloom.functions.predicates import equals, wildcard
from spanloom.functions.times import DAY, HOUR, bucket_start
from spanloom.functions.web import (
    CLIENT,
    STATUS_FIELD,
    is_error_status,
    parse_request_line,
)
from spanloom.operators.aggregate import COUNT, Measure, distinct_sketch
from spanloom.operators.charts import top
from spanloom.operators.combine import union_with_source_label
from spanloom.operators.sizing import with_column_evaluated_once
from spanloom.schemas import WEB_SERVICE


def web_logs(logs: DataFrame, service: str = WEB_SERVICE) -> DataFrame:
    """Filter to web access logs. The other functions in this module expect only these logs."""
    return logs.where(equals("service_name", service))


def top_paths(logs: DataFrame, k: int) -> DataFrame:
    """Return the `k` most requested paths, without query strings. Malformed request lines are excluded."""
    requests = with_column_evaluated_once(
        logs, "request", parse_request_line("log_attributes.request")
    ).dropna(subset="request")
    return top(
        requests,
        {"request_path": "request.path"},
        k,
        requests=COUNT,
        methods=Measure("count_distinct", "request.method"),
        client_errors=Measure("count", where=wildcard(STATUS_FIELD, "4*")),
        server_errors=Measure("count", where=wildcard(STATUS_FIELD, "5*")),
    )


def top_clients(logs: DataFrame, k: int) -> DataFrame:
    """Return the `k` client addresses with the most requests, with their error counts and bytes sent."""
    raw_bytes_sent = field("log_attributes.body_bytes_sent")
    valid_bytes_sent = when(
        raw_bytes_sent.rlike(r"\A[0-9]{1,12}\z"), raw_bytes_sent.cast("bigint")
    ).otherwise(0)
    top_clients_df = top(
        logs.where(field(CLIENT).isNotNull()),
        [CLIENT],
        k,
        requests=COUNT,
        errors=Measure("count", where=is_error_status()),
        bytes_sent=Measure("sum", valid_bytes_sent),
    )
    return top_clients_df.withColumn("bytes_sent", col("bytes_sent").cast("bigint"))


def estimate_unique_clients(logs: DataFrame) -> DataFrame:
    """Return request counts and approximate distinct client counts per hour, per day and overall.

    The logs are scanned once to build an HLL sketch per hour, and coarser grains merge those sketches.
    """
    hourly_df = logs.groupBy(bucket_start(HOUR).alias("period_start")).agg(
        count("*").alias("requests"), distinct_sketch(field(CLIENT)).alias("clients")
    )
    aggregates = [
        coalesce(F.sum("requests"), lit(0)).alias("requests"),
        hll_sketch_estimate(hll_union_agg("clients")).alias("unique_clients"),
    ]
    grouped_by_grain = {
        "hour": hourly_df.groupBy("period_start"),
        "day": hourly_df.groupBy(
            bucket_start(DAY, "period_start").alias("period_start")
        ),
        "all": hourly_df.groupBy(),
    }
    return union_with_source_label(
        {
            grain: grouped.agg(*aggregates)
            for grain, grouped in grouped_by_grain.items()
        },
        "grain",
    )

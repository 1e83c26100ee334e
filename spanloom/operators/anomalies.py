"""Compute per-operation latency baselines and detect anomalies against them."""

from datetime import timedelta
from math import pi, sqrt
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, least, lit, log1p

from spanloom.operators.aggregate import COUNT, Measure, aggregate
from spanloom.operators.charts import time_series
from spanloom.operators.traces import OPERATION_KEY

MIN_TRAINING_SPANS = 10

# Allowed deviation of a median from its baseline, in standard errors on a log scale.
STANDARD_ERRORS = 3.0

# The threshold is clamped to these multiples of the baseline latency, regardless of the operation's variance.
MIN_FACTOR, MAX_FACTOR = 1.5, 4.0

# Normal distribution constants, in standard deviations: the range from the 10th to the 90th percentile,
# and the standard error of the median before dividing by sqrt(n).
_INTERDECILE_RANGE = 2 * NormalDist().inv_cdf(0.9)
_MEDIAN_STDERR_FACTOR = sqrt(pi / 2)


def learn_baselines(spans: DataFrame) -> DataFrame:
    """Compute the median latency (`expected_ns`) and log-normal sigma (`spread`) per operation with enough spans.

    Both are derived from percentiles, so they are robust to incidents during the training period.
    """
    percentiles_df = aggregate(
        spans.where(col("service_name").isNotNull()),
        OPERATION_KEY,
        training_spans=COUNT,
        low_ns=Measure("quantile", "duration_ns", 0.1),
        expected_ns=Measure("quantile", "duration_ns", 0.5),
        high_ns=Measure("quantile", "duration_ns", 0.9),
    )
    spread = (log1p("high_ns") - log1p("low_ns")) / _INTERDECILE_RANGE
    eligible_df = percentiles_df.where(col("training_spans") >= MIN_TRAINING_SPANS)
    return eligible_df.select(
        *OPERATION_KEY, "training_spans", "expected_ns", spread.alias("spread")
    )


def score_latency(
    spans: DataFrame, baselines: DataFrame, bucket: timedelta
) -> DataFrame:
    """Compute `median_ns`, `limit_ns` and the `unhealthy` flag per time bucket for each operation with a baseline.

    The threshold widens as the sample size of either the observed or the baseline median decreases.
    """
    medians_df = time_series(
        spans,
        bucket,
        OPERATION_KEY,
        span_count=COUNT,
        median_ns=Measure("quantile", "duration_ns", 0.5),
    )
    std_error = (
        col("spread")
        * _MEDIAN_STDERR_FACTOR
        * F.sqrt(1 / col("span_count") + 1 / col("training_spans"))
    )
    factor = least(
        greatest(exp(std_error * STANDARD_ERRORS), lit(MIN_FACTOR)), lit(MAX_FACTOR)
    )
    thresholds_df = medians_df.join(baselines, OPERATION_KEY).withColumn(
        "limit_ns", col("expected_ns") * factor
    )
    scored_df = thresholds_df.withColumn(
        "unhealthy", col("median_ns") > col("limit_ns")
    )
    return scored_df.drop("training_spans", "spread")

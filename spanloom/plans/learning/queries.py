"""Queries for anomaly detection, log pattern mining and dashboard recommendations."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from spanloom.functions.times import HOUR, Period
from spanloom.operators.anomalies import learn_baselines, score_latency
from spanloom.operators.log_patterns import count_patterns
from spanloom.operators.proposals import propose_series
from spanloom.operators.topics import TOPIC_BUILDERS, propose_topics
from spanloom.plans.columns import rename_bucket_to_hour
from spanloom.schemas import CHART_TABLES
from spanloom.session import new_scratch_path
from spanloom.sources.files import write_new
from spanloom.sources.tables import read_table, read_tables

TRAINING_CUTOFF = datetime(2025, 6, 4, tzinfo=UTC)


def latency_anomalies(spark: SparkSession, store: str) -> DataFrame:
    """Fit and save a latency baseline per operation, then flag hours after the training cutoff that exceed it."""
    training_spans = read_table(spark, store, "spans", Period(end=TRAINING_CUTOFF))
    baselines = write_new(
        learn_baselines(training_spans), new_scratch_path(spark, "latency-baselines")
    )
    return rename_bucket_to_hour(
        score_latency(
            read_table(spark, store, "spans", Period(TRAINING_CUTOFF)), baselines, HOUR
        )
    )


def log_patterns(spark: SparkSession, store: str) -> DataFrame:
    """Count logs and errors per service and recurring message template."""
    return count_patterns(read_table(spark, store, "log_records"))


def propose_dashboard(
    spark: SparkSession, store: str, service: str = "checkout"
) -> DataFrame:
    """Propose series definitions for a service's dashboard, including only series that have data."""
    return propose_series(read_tables(spark, store, CHART_TABLES), service)


def propose_topic_dashboards(spark: SparkSession, store: str) -> DataFrame:
    """Propose definitions of non-empty series for store-wide overview, error and system resource dashboards."""
    return propose_topics(read_tables(spark, store, CHART_TABLES), list(TOPIC_BUILDERS))

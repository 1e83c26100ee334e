"""CLI command handlers. Each docstring is the command's help text, and the CLI outputs any returned DataFrame."""

import inspect
from argparse import Namespace as Options

from pyspark.sql import DataFrame, SparkSession

from spanloom import dashboards
from spanloom.functions.times import ALL_TIME, Period
from spanloom.jobs.export import export_signals
from spanloom.jobs.ingest import (
    load_access_folder,
    load_archive_folder,
    load_payload_folder,
)
from spanloom.jobs.merge import upsert_spans, merged_span_table
from spanloom.jobs.migrate import migrate
from spanloom.jobs.quarantine import split_lines
from spanloom.jobs.replay import rebase_store, collect_replay_payloads, replay
from spanloom.jobs.sessions import build_sessions
from spanloom.operators.anomalies import learn_baselines, score_latency
from spanloom.operators.proposals import propose_series
from spanloom.operators.timeline import Cycle
from spanloom.operators.topics import propose_topics
from spanloom.plans.catalog import discover_queries
from spanloom.plans.live import queries as live
from spanloom.reports import report
from spanloom.schemas import CHART_TABLES, EVENT_TABLES
from spanloom.sources.access_log import (
    build_log_payloads,
    parse_access_lines,
    to_compact_logs,
)
from spanloom.sources.archives import read_archives
from spanloom.sources.files import write_new
from spanloom.sources.lines import read_lines, write_payload_files
from spanloom.sources.tables import (
    read_table,
    read_tables,
    register_views,
    stream_table,
)
from spanloom.streaming.alerts import ErrorRateAlerts
from spanloom.streaming.running import Pace

# The named alerts query finalizes its stream and cannot be resumed, so alerts have a separate command.
RESUMABLE_QUERIES = {
    name: query_fn
    for name, query_fn in discover_queries().items()
    if query_fn.__module__ == live.__name__
    and query_fn is not live.live_threshold_alerts
}

_STATIC_DASHBOARDS = {
    "checkout": dashboards.checkout,
    "web": dashboards.web_access,
    "system": dashboards.system_metrics,
    "incident": dashboards.incident,
    "runtime": dashboards.runtime_metrics,
    "reliability": dashboards.reliability,
}


def _period_from_options(options: Options) -> Period:
    return Period(options.start, options.end)


def load_archives(spark: SparkSession, options: Options) -> None:
    """Ingest payloads from all new archives in a directory."""
    load_archive_folder(spark, options.folder, options.store)


def ingest(spark: SparkSession, options: Options) -> None:
    """Store the payloads of all new traces.json, logs.json and metrics.json files below a folder."""
    load_payload_folder(
        spark, options.folder, options.store, options.signals, Pace(options.every)
    )


def tail(spark: SparkSession, options: Options) -> None:
    """Ingest all new access log files under a directory as log records."""
    load_access_folder(spark, options.folder, options.store, pace=Pace(options.every))


def migrate_legacy(spark: SparkSession, options: Options) -> None:
    """Migrate a store's legacy_stream table to the span and log tables of the same or another store."""
    migrate(read_table(spark, options.old_store, "legacy_stream"), options.store)


def merge(spark: SparkSession, options: Options) -> None:
    """Upsert the spans that a store received in a period into a table with one row per span."""
    spans = read_table(spark, options.store, "spans")
    batch_df = spans.where(_period_from_options(options).holds("received_at"))
    upsert_spans(merged_span_table(spark, options.table), batch_df)


def quarantine(spark: SparkSession, options: Options) -> DataFrame:
    """Split raw payload and access log lines into valid and invalid, and count the invalid lines by reason."""
    _, bad_df = split_lines(
        read_lines(spark, options.payloads),
        read_lines(spark, options.access_log),
        options.target,
    )
    return bad_df.groupBy("source_table", "reason").count()


def replay_recording(spark: SparkSession, options: Options) -> DataFrame:
    """Time-shift a recording into one or more replay cycles, and summarize its payloads and timeline."""
    archives = read_archives(spark, options.archives) if options.archives else None
    access_lines = read_lines(spark, options.access_log) if options.access_log else None
    payloads = collect_replay_payloads(archives, access_lines, options.signals)
    return replay(
        payloads, options.target, Cycle(options.start, options.length), options.cycles
    ).profile


def export(spark: SparkSession, options: Options) -> None:
    """Export an access log as files of time-ordered log payloads."""
    logs = to_compact_logs(parse_access_lines(read_lines(spark, options.access_log)))
    write_payload_files({"logs": build_log_payloads(logs)}, options.target)


def record(spark: SparkSession, options: Options) -> None:
    """Export a store's data for a period as files of time-ordered payloads."""
    export_signals(
        spark,
        options.store,
        options.target,
        options.signals,
        _period_from_options(options),
    )


def sessions(spark: SparkSession, options: Options) -> None:
    """Build the sessions table from a store's spans and logs, and write it to the same or another store."""
    build_sessions(spark, options.store, options.target, options.user, options.gap)


def rebase(spark: SparkSession, options: Options) -> None:
    """Copy a store's spans and logs to a new store, rebasing their timestamps to fit another period."""
    tables = read_tables(spark, options.store, EVENT_TABLES)
    rebase_store(*tables.values(), options.target, Cycle(options.start, options.length))


def catch_up(spark: SparkSession, options: Options) -> DataFrame:
    """Bring a streaming query up to date with a store, resuming from the state in its directory."""
    return RESUMABLE_QUERIES[options.name](spark, options.store, options.folder)


def alert(spark: SparkSession, options: Options) -> DataFrame:
    """Emit an alert for each service and closed time bucket whose span error rate crosses a threshold."""
    alerts = ErrorRateAlerts(
        spark, options.folder, options.comparison, options.threshold, options.bucket
    )
    spans = stream_table(spark, options.store, "spans")
    if options.finish:
        alerts.finish(spans)
    else:
        alerts.follow(spans, Pace(options.every)).awaitTermination()
    return alerts.read()


def learn(spark: SparkSession, options: Options) -> None:
    """Compute and save each operation's latency baseline over a period."""
    write_new(
        learn_baselines(
            read_table(spark, options.store, "spans", _period_from_options(options))
        ),
        options.baselines,
    )


def score(spark: SparkSession, options: Options) -> DataFrame:
    """List the time buckets in a period where an operation was anomalously slow compared with saved baselines."""
    spans = read_table(spark, options.store, "spans", _period_from_options(options))
    return score_latency(
        spans, spark.read.parquet(options.baselines), options.bucket
    ).where("unhealthy")


def dashboard(spark: SparkSession, options: Options) -> DataFrame:
    """Compute a dashboard: checkout, web, system, incident, runtime, reliability, services, or service:NAME."""
    time_kwargs = {"period": _period_from_options(options), "bucket": options.bucket}
    if options.name == "services":
        return dashboards.render_all_services(spark, options.store, **time_kwargs)
    if options.name.startswith("service:"):
        tiles = dashboards.service_performance(options.name.removeprefix("service:"))
    elif options.name in _STATIC_DASHBOARDS:
        tiles = _STATIC_DASHBOARDS[options.name]()
    else:
        raise ValueError(f"unknown dashboard {options.name!r}")
    return report(
        spark, options.store, tiles, **time_kwargs, look_back=options.look_back
    )


def saved(spark: SparkSession, options: Options) -> DataFrame:
    """Compute a store's saved series, optionally filtered by dashboard or tile."""
    time_kwargs = {"period": _period_from_options(options), "bucket": options.bucket}
    return dashboards.render_saved(
        spark, options.store, options.dashboard, options.tile, **time_kwargs
    )


def propose(spark: SparkSession, options: Options) -> DataFrame:
    """Suggest series definitions for a service or for topics. Defaults to an overview of the whole store."""
    tables = read_tables(
        spark, options.store, CHART_TABLES, _period_from_options(options)
    )
    if options.service is not None:
        return propose_series(tables, options.service)
    return propose_topics(tables, options.topics)


def query(spark: SparkSession, options: Options) -> DataFrame:
    """Run a named query. Use the `list` command to see the available queries."""
    if options.name not in discover_queries():
        raise ValueError(f"unknown query {options.name!r}")
    query_fn = discover_queries()[options.name]
    time_kwargs = {"period": _period_from_options(options), "bucket": options.bucket}
    overrides = {
        name: value
        for name, value in time_kwargs.items()
        if value not in (None, ALL_TIME)
    }
    if unsupported := overrides.keys() - inspect.signature(query_fn).parameters.keys():
        raise ValueError(
            f"the query {options.name} takes no {' and no '.join(sorted(unsupported))}"
        )
    return query_fn(spark, options.store, **overrides)


def sql(spark: SparkSession, options: Options) -> DataFrame:
    """Run Spark SQL over a store's signal tables."""
    register_views(spark, options.store, _period_from_options(options))
    return spark.sql(options.statement)

"""Load, stream, replay and report on telemetry. STORE is a directory of tables at any path Spark can access."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from spanloom import commands
from spanloom.functions.predicates import COMPARISONS
from spanloom.functions.times import HOUR
from spanloom.operators.sessions import SESSION_TIMEOUT, USER_ID_FIELD
from spanloom.operators.timeline import Cycle
from spanloom.operators.topics import TOPIC_BUILDERS
from spanloom.plans.catalog import discover_queries
from spanloom.session import build_session
from spanloom.sources.lines import PAYLOAD_SIGNALS, SIGNALS

# Printed results are sorted by whichever of these columns are present.
_DISPLAY_SORT_COLUMNS = (
    "series_id",
    "tile",
    "section",
    "attr_key",
    "requested",
    "place",
    "bucket_start",
    "hour_start",
)


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _build_common_options() -> Namespace:
    common = Namespace(
        **{
            name: ArgumentParser(add_help=False)
            for name in "period bucket cycle every result".split()
        }
    )
    common.period.add_argument(
        "--start",
        type=datetime.fromisoformat,
        help="first instant, UTC unless it has a zone",
    )
    common.period.add_argument(
        "--end", type=datetime.fromisoformat, help="first instant after the period"
    )
    common.bucket.add_argument(
        "--bucket",
        type=_parse_seconds,
        default=HOUR,
        metavar="SECONDS",
        help="default: 3600",
    )
    common.cycle.add_argument(
        "--start",
        type=datetime.fromisoformat,
        default=datetime.now(UTC),
        help="default: now",
    )
    common.cycle.add_argument(
        "--length",
        type=_parse_seconds,
        default=Cycle.length,
        metavar="SECONDS",
        help="default: 600",
    )
    common.every.add_argument(
        "--every",
        type=_parse_seconds,
        metavar="SECONDS",
        help="keep running, and look this often",
    )
    common.result.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    common.result.add_argument(
        "--show",
        type=int,
        default=40,
        metavar="ROWS",
        help="otherwise print this many rows",
    )
    return common


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="spanloom", description=__doc__)
    common = _build_common_options()
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the named queries.")

    def add_command(
        usage: str,
        handler: Callable,
        *parents: ArgumentParser,
        names: Sequence[str] | None = None,
    ):
        name, *positionals = usage.split()
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        for metavar in positionals:
            subparser.add_argument(
                metavar.lower(),
                metavar=metavar,
                choices=names if metavar == "NAME" else None,
            )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("load-archives FOLDER STORE", commands.load_archives)
    ingest = add_command("ingest FOLDER STORE", commands.ingest, common.every)
    ingest.add_argument(
        "--signals", nargs="+", choices=PAYLOAD_SIGNALS, default=(), help="default: all"
    )
    add_command("tail FOLDER STORE", commands.tail, common.every)
    add_command("migrate OLD_STORE STORE", commands.migrate_legacy)
    add_command("merge STORE TABLE", commands.merge, common.period)
    add_command(
        "quarantine PAYLOADS ACCESS_LOG TARGET", commands.quarantine, common.result
    )

    replay = add_command(
        "replay TARGET", commands.replay_recording, common.cycle, common.result
    )
    replay.add_argument("--archives", help="an archive, or a folder of them")
    replay.add_argument("--access-log", help="an access log, or a folder of them")
    replay.add_argument(
        "--signals", nargs="+", choices=SIGNALS, default=(), help="default: all"
    )
    replay.add_argument(
        "--cycles", type=int, default=1, help="consecutive copies; default: 1"
    )
    add_command("export ACCESS_LOG TARGET", commands.export)
    record = add_command("record STORE TARGET", commands.record, common.period)
    record.add_argument(
        "--signals", nargs="+", choices=PAYLOAD_SIGNALS, default=(), help="default: all"
    )
    sessions = add_command("sessions STORE TARGET", commands.sessions)
    sessions.add_argument(
        "--user",
        default=USER_ID_FIELD,
        help=f"the field that names a span's user; default: {USER_ID_FIELD}",
    )
    sessions.add_argument(
        "--gap",
        type=_parse_seconds,
        default=SESSION_TIMEOUT,
        metavar="SECONDS",
        help="default: 1800",
    )
    add_command("rebase STORE TARGET", commands.rebase, common.cycle)

    add_command(
        "catch-up NAME STORE FOLDER",
        commands.catch_up,
        common.result,
        names=list(commands.RESUMABLE_QUERIES),
    )
    alert = add_command(
        "alert STORE FOLDER", commands.alert, common.bucket, common.every, common.result
    )
    alert.add_argument(
        "--comparison", choices=COMPARISONS, default=">", help="default: >"
    )
    alert.add_argument(
        "--threshold",
        type=float,
        required=True,
        help="a share of failed spans, from 0 to 1",
    )
    alert.add_argument(
        "--finish",
        action="store_true",
        help="the input has ended, so close the last buckets too",
    )
    add_command("learn STORE BASELINES", commands.learn, common.period)
    add_command(
        "score STORE BASELINES",
        commands.score,
        common.period,
        common.bucket,
        common.result,
    )

    dashboard = add_command(
        "dashboard NAME STORE",
        commands.dashboard,
        common.period,
        common.bucket,
        common.result,
    )
    dashboard.add_argument(
        "--look-back",
        type=_parse_seconds,
        metavar="SECONDS",
        help="how far to seek the total before",
    )
    saved = add_command(
        "saved STORE", commands.saved, common.period, common.bucket, common.result
    )
    saved.add_argument("--dashboard", help="default: all")
    saved.add_argument("--tile", help="default: all")
    scope = add_command(
        "propose STORE", commands.propose, common.period, common.result
    ).add_mutually_exclusive_group()
    scope.add_argument("--service")
    scope.add_argument("--topics", nargs="+", choices=list(TOPIC_BUILDERS), default=())
    query = add_command(
        "query NAME STORE", commands.query, common.period, common.result
    )
    query.add_argument(
        "--bucket",
        type=_parse_seconds,
        metavar="SECONDS",
        help="default: the query's own",
    )
    add_command("sql STATEMENT STORE", commands.sql, common.period, common.result)
    return parser


def _output_result(result: DataFrame, options: Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
        return
    sort_columns = [
        name
        for name in _DISPLAY_SORT_COLUMNS
        if name in result.columns and options.command != "sql"
    ]
    (result.orderBy(*sort_columns) if sort_columns else result).show(
        options.show, truncate=80
    )


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one CLI command. User errors raised by the command print a short message and exit with code 1."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, query in discover_queries().items():
            print(f"{name}: {inspect.getdoc(query)}")
        return
    try:
        result = options.run(spark or build_session(), options)
        if result is not None:
            _output_result(result, options)
    except (
        ValueError,
        FileExistsError,
        AnalysisException,
        StreamingQueryException,
    ) as exc:
        parser.exit(1, f"spanloom {options.command}: {exc}\n")

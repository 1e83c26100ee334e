"""Builders for small test inputs. All ids, addresses, messages and malformed lines are synthetic."""

import gzip
import io
import json
import tarfile
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spanloom.functions.times import to_nanoseconds
from spanloom.schemas import TABLE_SCHEMAS

T0 = datetime(2025, 6, 3, tzinfo=UTC)
T0_NS = to_nanoseconds(T0)
SECOND_NS = 10**9

_DEFAULTS = {
    "trace_id": "t",
    "span_id": "s",
    "parent_span_id": "",
    "service_name": "shop",
    "span_name": "work",
    "span_kind": "SPAN_KIND_SERVER",
    "duration_ns": 1,
    "status_code": "STATUS_CODE_OK",
    "severity_number": 0,
    "metric_name": "m",
    "temporality": 2,
    "is_monotonic": True,
    "file_name": "in/traces.json",
    "dashboard_name": "board",
    "tile_name": "tile",
    "series_type": "number",
    "source_table": "spans",
    "agg_fn": "count",
    **dict.fromkeys(
        ["obs_count", "exp_scale", "zero_count", "positive_offset", "negative_offset"],
        0,
    ),
}

FAILED = {"status_code": "STATUS_CODE_ERROR"}


def at(seconds: float) -> datetime:
    return T0 + timedelta(seconds=seconds)


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with default values. `at` and `arrived` set the event and arrival times in seconds from T0."""
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
    nested_defaults = {
        column.name: [] for column in schema if pa.types.is_nested(column.type)
    }
    records = []
    for row_number, row in enumerate(rows, start=1):
        ts_ns = row.get("ts_ns", to_nanoseconds(at(row.get("at", 0))))
        ts = T0 + timedelta(microseconds=(ts_ns - T0_NS) // 1000)
        timestamps = {
            "ts_ns": ts_ns,
            "ts": ts,
            "received_at": at(row["arrived"]) if "arrived" in row else ts,
        }
        ids = dict.fromkeys(["line_id", "series_id", "archive_id"], row_number)
        records.append({**_DEFAULTS, **nested_defaults, **timestamps, **ids, **row})
    return pa.Table.from_pylist(records, schema)


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def make_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def append_table_file(
    store: Path, name: str, rows: pa.Table | Iterable[Mapping]
) -> None:
    """Append a Parquet file to a table in the store."""
    table_dir = store / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = rows if isinstance(rows, pa.Table) else make_arrow_table(name, rows)
    pq.write_table(
        arrow_table, table_dir / f"{len(list(table_dir.iterdir())):04d}.parquet"
    )


def lines(
    spark: SparkSession, texts: Iterable[str], file_name: str = "in/access.log"
) -> DataFrame:
    return table(
        spark,
        "otlp_lines",
        [{"raw_line": text, "file_name": file_name} for text in texts],
    )


def make_otlp_attributes(**values: str) -> list[dict]:
    return [
        {"key": key.replace("_", "."), "value": {"stringValue": value}}
        for key, value in values.items()
    ]


def payload(signal: str, *records: dict, service: str | None = "shop") -> str:
    envelope, records_key = {
        "traces": ("Spans", "spans"),
        "logs": ("Logs", "logRecords"),
        "metrics": ("Metrics", "metrics"),
    }[signal]
    resource = (
        {"resource": {"attributes": make_otlp_attributes(service_name=service)}}
        if service
        else {}
    )
    return json.dumps(
        {
            f"resource{envelope}": [
                {**resource, f"scope{envelope}": [{records_key: records}]}
            ]
        }
    )


def make_span_payload(*seconds: int) -> str:
    return payload(
        "traces",
        *[
            {"spanId": f"s{n}", "startTimeUnixNano": str(to_nanoseconds(at(n)))}
            for n in seconds
        ],
    )


def make_log_payload(*seconds: int) -> str:
    return payload(
        "logs", *[{"timeUnixNano": str(to_nanoseconds(at(n)))} for n in seconds]
    )


def access_line(seconds: int = 0, **fields) -> str:
    return json.dumps(
        {"time_local": at(seconds).strftime("%d/Jun/%Y:%H:%M:%S +0000"), **fields}
    )


def tar(members: Mapping[str, bytes | None]) -> bytes:
    """Build an uncompressed tar archive. A member whose content is None becomes a directory."""
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w") as archive:
        for name, content in members.items():
            member = tarfile.TarInfo(name)
            member.type, member.size = (
                (tarfile.DIRTYPE, 0)
                if content is None
                else (tarfile.REGTYPE, len(content))
            )
            archive.addfile(member, io.BytesIO(content or b""))
    return buffer.getvalue()


def make_archive(**members: str) -> bytes:
    return gzip.compress(
        tar({f"{signal}.json": text.encode() for signal, text in members.items()})
    )

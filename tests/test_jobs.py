"""Tests for write jobs: stored output, idempotency and failure recovery.

The corrupt files and malformed lines are synthetic.
"""

import itertools
import os
import random
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from spanloom.functions.times import Period
from spanloom.jobs import ingest, merge
from spanloom.jobs.ingest import (
    load_access_folder,
    load_archive_folder,
    load_payload_folder,
)
from spanloom.jobs.merge import upsert_spans_by_day, upsert_spans, merged_span_table
from spanloom.jobs.migrate import migrate
from spanloom.jobs.quarantine import split_lines
from spanloom.jobs.reconcile import RowCountMismatchError, reconcile_row_counts
from spanloom.sources import files, tables
from spanloom.sources.tables import read_signal, read_table
from tests.builders import (
    access_line,
    make_archive,
    at,
    append_table_file,
    lines,
    make_log_payload,
    payload,
    make_span_payload,
    table,
)
from tests.support import (
    assert_rows,
    inject_write_failure,
    physical_plan,
    settings,
    work_done,
)

DAY_SECONDS = 86_400


def _write_file(path: Path, content: str | bytes) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content if isinstance(content, bytes) else content.encode())


def _read_sorted_column(spark, store: Path, table_name: str, column: str) -> list:
    return sorted(
        row[0]
        for row in read_table(spark, str(store), table_name).select(column).collect()
    )


def test_each_archive_is_loaded_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "in"
    store = tmp_path / "store"
    archive = make_archive(
        traces=f"{make_span_payload(1, 2)}\n\nnot json\n", logs=make_log_payload(3)
    )
    for name, content in {
        "a.tar.gz": archive,
        "copy.tar.gz": archive,
        "cut.tar.gz": archive[:-9],
    }.items():
        _write_file(input_dir / name, content)
    load_archive_folder(spark, str(input_dir), str(store))
    load_archive_folder(spark, f"{input_dir}/", str(store))
    assert _read_sorted_column(spark, store, "spans", "span_id") == [
        "s1",
        "s1",
        "s2",
        "s2",
    ]
    assert _read_sorted_column(spark, store, "rejected", "reason") == [
        "bad_json",
        "bad_json",
        "unreadable_archive",
    ]

    _write_file(
        input_dir / "restored.tar.gz", make_archive(traces=make_span_payload(4))
    )
    os.utime(input_dir / "restored.tar.gz", (10**9, 10**9))
    load_archive_folder(spark, str(input_dir), str(store))
    assert _read_sorted_column(spark, store, "spans", "span_id") == [
        "s1",
        "s1",
        "s2",
        "s2",
        "s4",
    ]
    assert read_table(spark, str(store), "log_records").count() == 2


def test_small_archives_share_tasks_even_if_duplicate_empty_or_truncated(
    spark, tmp_path
):
    input_dir = tmp_path / "in"
    store = tmp_path / "store"
    num_copies = 4 * spark.sparkContext.defaultParallelism
    archive = make_archive(
        traces=f"{make_span_payload(1)}\n{make_span_payload(1)}\n\nnot json\n"
    )
    no_service_archive = make_archive(
        logs=payload("logs", {"timeUnixNano": "1"}, service=None)
    )
    contents = [archive, no_service_archive, archive[:-9], make_archive()] * num_copies
    for i, content in enumerate(contents):
        _write_file(input_dir / f"{i}.tar.gz", content)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "16m"}), work_done(
        spark
    ) as task_metrics:
        load_archive_folder(spark, str(input_dir), str(store))
    assert (
        _read_sorted_column(spark, store, "spans", "span_id")
        == ["s1", "s1"] * num_copies
    )
    assert_rows(
        read_table(spark, str(store), "log_records").select("service_name"),
        [(None,)] * num_copies,
    )
    assert (
        _read_sorted_column(spark, store, "rejected", "reason")
        == ["bad_json"] * num_copies + ["unreadable_archive"] * num_copies
    )
    assert task_metrics["tasks"] < len(contents)


def test_large_archives_reuse_existing_session(spark, tmp_path):
    _write_file(tmp_path / "small" / "a.tar.gz", make_archive())
    _write_file(
        tmp_path / "large" / "a.tar.gz",
        make_archive(logs=random.Random(0).randbytes(2**17).hex()),
    )
    paths = ("small", "missing", "large", "l*/*.gz")
    assert [
        ingest._create_archive_session(spark, f"{tmp_path}/{path}") is spark
        for path in paths
    ] == [False] * 2 + [True] * 2


def test_load_recovers_from_failure_between_table_writes(spark, tmp_path):
    input_dir = tmp_path / "in"
    store = tmp_path / "store"
    _write_file(input_dir / "traces.json", make_span_payload(1))
    _write_file(input_dir / "logs.json", make_log_payload(2))
    with inject_write_failure(tables, "write_dated", when="log_records"), pytest.raises(
        StreamingQueryException
    ):
        load_payload_folder(spark, str(input_dir), str(store))
    _write_file(input_dir / "later" / "traces.json", make_span_payload(3))
    load_payload_folder(spark, str(input_dir), str(store))
    assert _read_sorted_column(spark, store, "spans", "span_id") == ["s1", "s3"]
    assert read_table(spark, str(store), "log_records").count() == 1


def test_selected_signals_are_partitioned_by_date_and_pruned_by_period(spark, tmp_path):
    input_dir = tmp_path / "in"
    store = tmp_path / "store"
    gauge = {
        "name": "load",
        "gauge": {"dataPoints": [{"timeUnixNano": "1", "asInt": "5"}]},
    }
    _write_file(
        input_dir / "traces.json",
        make_span_payload(-1, 0, DAY_SECONDS - 1, DAY_SECONDS),
    )
    _write_file(input_dir / "metrics.json", payload("metrics", gauge) + "\r\n")
    _write_file(
        input_dir / "logs.json", make_log_payload(0) + "\nnot chosen, so not judged"
    )
    _write_file(input_dir / "profiles.json", "{}")
    _write_file(
        input_dir / "packed" / "logs.json" / "part-0.gz",
        "not chosen, so not even opened",
    )
    load_payload_folder(spark, str(input_dir), str(store), ["traces", "metrics"])

    single_day_df = read_signal(
        spark, str(store), "trace", period=Period.of_day(date(2025, 6, 3))
    )
    assert_rows(single_day_df.select("span_id"), [("s0",), (f"s{DAY_SECONDS - 1}",)])
    assert "PartitionFilters: [isnotnull(event_date" in physical_plan(single_day_df)
    assert_rows(
        read_signal(spark, str(store), "metric", "gauge").select("metric_value"),
        [(5.0,)],
    )
    assert read_signal(spark, str(store), "log").isEmpty()
    assert [
        name.rpartition("/")[2]
        for name in _read_sorted_column(spark, store, "rejected", "file_name")
    ] == ["profiles.json"]
    with pytest.raises(ValueError, match="no table"):
        read_signal(spark, str(store), "metric")


def test_overlapping_signal_selections_do_not_duplicate_rows(spark, tmp_path):
    input_dir = tmp_path / "in"
    store = tmp_path / "store"
    for name, content in {
        "traces.json": make_span_payload(1),
        "logs.json": make_log_payload(2),
        "other.json": "{}",
    }.items():
        _write_file(input_dir / name, content)
    load_payload_folder(spark, str(input_dir), str(store), ["traces"])
    load_payload_folder(spark, str(input_dir), str(store))
    assert [
        read_table(spark, str(store), name).count()
        for name in ("spans", "log_records", "rejected")
    ] == [1, 1, 1]


def test_access_logs_are_loaded_incrementally(spark, tmp_path):
    input_dir = tmp_path / "in"
    store = tmp_path / "store"
    _write_file(input_dir / "access-1.log", f"{access_line(1)}\n[notice] restarted\n")
    load_access_folder(spark, str(input_dir), str(store))
    _write_file(input_dir / "access-2.log", f"{access_line(1)}\n{access_line(0)}")
    load_access_folder(spark, str(input_dir), str(store))
    stored_df = read_table(spark, str(store), "log_records").select(
        "ts", "resource_attributes"
    )
    assert_rows(
        stored_df,
        [(at(second), {"service.name": "nginx-demo"}) for second in (0, 1, 1)],
    )
    assert _read_sorted_column(spark, store, "rejected", "raw_line") == [
        "[notice] restarted"
    ]


def test_load_coalesces_small_output_and_splits_large_partitions(spark, tmp_path):
    for file_index in range(6):
        _write_file(
            tmp_path / "in" / f"{file_index}.log",
            "\n".join(
                access_line(n, request=f"{file_index}/{n}") for n in range(2_000)
            ),
        )
    file_counts = []
    for partition_size in ("64m", "32k"):
        with settings(
            spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": partition_size}
        ):
            load_access_folder(
                spark, str(tmp_path / "in"), str(tmp_path / partition_size)
            )
        file_counts.append(
            len(
                read_table(
                    spark, str(tmp_path / partition_size), "log_records"
                ).inputFiles()
            )
        )
    assert file_counts[0] == 1 and file_counts[1] > 1


def test_split_lines_preserves_raw_text(spark, tmp_path):
    payload_lines = lines(
        spark, [f" {make_span_payload(1)}", '{"timeUnixNano":5}', "\t"]
    )
    valid_df, rejected_df = split_lines(
        payload_lines, lines(spark, [access_line(), " cut {"]), str(tmp_path / "out")
    )
    assert_rows(
        valid_df.select("raw_line"), [(f" {make_span_payload(1)}",), (access_line(),)]
    )
    expected = [
        ('{"timeUnixNano":5}', "no_time"),
        ("\t", "blank"),
        (" cut {", "bad_json"),
    ]
    assert_rows(rejected_df.select("raw_line", "reason"), expected)


def test_existing_output_is_never_overwritten(spark, tmp_path):
    _write_file(tmp_path / "out" / "precious.txt", "keep me")
    with pytest.raises(FileExistsError):
        files.write_new(spark.range(1), str(tmp_path / "out"))
    assert os.listdir(tmp_path / "out") == ["precious.txt"]


def test_migration_reconciles_row_counts_and_is_idempotent(spark, tmp_path):
    legacy_df = table(
        spark,
        "legacy_stream",
        [{"row_type": row_type} for row_type in ("span", "span", "log", "Span", None)],
    )
    migrate(legacy_df, str(tmp_path))
    written_tables = migrate(legacy_df, str(tmp_path))
    assert {
        name: read_table(spark, str(tmp_path), name).count() for name in written_tables
    } == {
        "spans": 2,
        "log_records": 1,
        "legacy_set_aside": 2,
    }
    with pytest.raises(RowCountMismatchError, match="5 rows were read, but 2"):
        reconcile_row_counts([legacy_df], [written_tables["spans"]])


DELIVERIES = [
    [
        {"span_id": "a", "arrived": 1},
        {"span_id": "b", "arrived": 2},
        {"span_id": "b", "arrived": 3, "span_name": "b2"},
    ],
    [
        {"span_id": "a", "arrived": DAY_SECONDS, "span_name": "a2", "scope_name": "x"},
        {"span_id": "c", "arrived": DAY_SECONDS},
    ],
    [{"span_id": "a", "arrived": DAY_SECONDS, "span_name": "a2", "scope_name": "y"}],
]


def _merge_deliveries(spark, table_dir: Path, batches):
    target_table = merged_span_table(spark, str(table_dir))
    for batch in batches:
        upsert_spans(target_table, table(spark, "spans", batch))
    return target_table


def test_upsert_is_independent_of_batch_order(spark, tmp_path):
    orderings = list(itertools.permutations(DELIVERIES))[::2]
    first_df, *other_dfs = (
        _merge_deliveries(spark, tmp_path / str(n), batches).read().drop("part")
        for n, batches in enumerate(orderings)
    )
    expected = [
        ("a", "a2", at(DAY_SECONDS), at(1)),
        ("b", "b2", at(3), at(2)),
        ("c", "work", at(DAY_SECONDS), at(DAY_SECONDS)),
    ]
    assert_rows(
        first_df.select("span_id", "span_name", "received_at", "first_received"),
        expected,
    )
    for other_df in other_dfs:
        assert_rows(other_df, first_df)


def test_upsert_writes_only_changed_partitions(spark, tmp_path):
    target_table = _merge_deliveries(
        spark,
        tmp_path,
        [DELIVERIES[0], DELIVERIES[0], [{"span_id": "z", "arrived": 5 * DAY_SECONDS}]],
    )
    assert target_table.latest_version() == 1
    assert_rows(target_table.written_by(1).select("span_id"), [("z",)])
    assert target_table.read().count() == 3


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    target_table = _merge_deliveries(spark, tmp_path, DELIVERIES[:1])
    with inject_write_failure(files, "write_text"), pytest.raises(OSError):
        _merge_deliveries(spark, tmp_path, DELIVERIES[1:2])
    assert_rows(target_table.read().select("span_name"), [("work",), ("b2",)])
    assert_rows(
        _merge_deliveries(spark, tmp_path, DELIVERIES[1:2]).read().select("span_name"),
        [("a2",), ("b2",), ("work",)],
    )


def test_upsert_candidate_keys_stay_bounded_as_table_grows(
    spark, tmp_path, monkeypatch
):
    candidate_counts = []
    original_prefilter = merge.possibly_among

    def prefilter_spy(*args):
        candidates_df = original_prefilter(*args)
        candidate_counts.append(candidates_df.count())
        return candidates_df

    monkeypatch.setattr(merge, "possibly_among", prefilter_spy)
    rows = [
        {"span_id": str(day * 490 + n), "arrived": day * DAY_SECONDS}
        for day in range(8)
        for n in range(500)
    ]
    target_table = merged_span_table(spark, str(tmp_path))
    upsert_spans_by_day(target_table, table(spark, "spans", rows))
    assert target_table.read().count() == 7 * 490 + 500
    assert len(candidate_counts) == 7 and all(
        10 <= count < 60 for count in candidate_counts
    )


def test_upsert_scans_batch_at_most_twice(spark, tmp_path):
    target_table = _merge_deliveries(spark, tmp_path / "merged", [[{"span_id": "0"}]])
    append_table_file(
        tmp_path,
        "spans",
        [{"span_id": str(n), "arrived": DAY_SECONDS} for n in range(1_000)],
    )
    with work_done(spark) as task_metrics:
        upsert_spans(target_table, read_table(spark, str(tmp_path), "spans"))
    assert target_table.read().count() == 1_000
    # One scan to compare the batch with the stored rows, and one to write it.
    assert task_metrics["rows_read"] < 2_100


def test_upsert_does_not_shuffle_rewritten_partition(spark, tmp_path):
    existing_rows = [
        {"span_id": str(n), "status_message": random.Random(n).randbytes(500).hex()}
        for n in range(1_000)
    ]
    target_table = _merge_deliveries(spark, tmp_path, [existing_rows])
    with work_done(spark) as task_metrics:
        upsert_spans(
            target_table,
            table(
                spark,
                "spans",
                [{"span_id": "0", "arrived": DAY_SECONDS, "status_message": "resent"}],
            ),
        )
    expected = [("0", "resent"), *(tuple(row.values()) for row in existing_rows[1:])]
    assert_rows(target_table.read().select("span_id", "status_message"), expected)
    assert task_metrics["bytes_shuffled"] < 50_000


def test_out_of_order_duplicate_updates_only_first_received_and_partition(
    spark, tmp_path, either_size
):
    newer_rows = [
        {"span_id": span_id, "arrived": DAY_SECONDS, "span_name": "new"}
        for span_id in "abc"
    ]
    older_row = {"span_id": "a", "arrived": 1, "span_name": "old"}
    target_table = _merge_deliveries(
        spark,
        tmp_path,
        [newer_rows, [], [older_row, older_row, newer_rows[1]], [older_row]],
    )
    day1, day2 = date(2025, 6, 3), date(2025, 6, 4)
    expected = [
        ("a", "new", at(1), day1),
        ("b", "new", at(DAY_SECONDS), day2),
        ("c", "new", at(DAY_SECONDS), day2),
    ]
    assert_rows(
        target_table.read().select("span_id", "span_name", "first_received", "part"),
        expected,
    )
    assert target_table.latest_version() == 1


def test_null_span_ids_are_deduplicated_only_in_rewritten_partitions(
    spark, tmp_path, either_size
):
    def make_batch(arrival_seconds: int, *span_ids: str | None) -> list[dict]:
        return [
            {"span_id": span_id, "arrived": arrival_seconds} for span_id in span_ids
        ]

    target_table = _merge_deliveries(
        spark,
        tmp_path,
        [
            make_batch(1, None, None, "a"),
            make_batch(DAY_SECONDS, None, "a"),
            make_batch(2 * DAY_SECONDS, None),
        ],
    )
    expected = [
        (None, at(DAY_SECONDS), at(1)),
        ("a", at(DAY_SECONDS), at(1)),
        (None, at(2 * DAY_SECONDS), at(2 * DAY_SECONDS)),
    ]
    assert_rows(
        target_table.read().select("span_id", "received_at", "first_received"), expected
    )

"""Tests for operators that handle large and skewed inputs, checked against plain Python results."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from spanloom.operators.bloom import possibly_among
from spanloom.operators.order_statistics import exact_quantiles, select_order_statistics
from spanloom.operators.ranking import top_k_rows_per_group, with_global_row_number
from spanloom.operators.sizing import MaterializedTable, materialize
from spanloom.operators.skew import (
    LookupTable,
    Skew,
    join_with_aggregate,
    look_back,
    salted_join,
)
from spanloom.operators.timeline import assign_ordered_chunks
from spanloom.session import BROADCAST_BYTES_KEY, TASK_ROWS_KEY
from tests.builders import make_df
from tests.support import assert_rows, physical_plan, settings

HIGH_PARALLELISM_CONF = {
    TASK_ROWS_KEY: "500",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def _largest_task_share(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def _make_skewed_df(spark):
    return spark.range(0, 30_000, 1, 40).selectExpr("if(id % 3 > 0, 0, id) AS k", "id")


def test_broadcast_size_limit_is_inclusive(spark):
    with settings(spark, {BROADCAST_BYTES_KEY: "1600"}):
        tables = [MaterializedTable(spark.range(n)) for n in (0, 100, 101)]
        assert [(table.count, table.fits_broadcast) for table in tables] == [
            (0, True),
            (100, True),
            (101, False),
        ]
        for wide_expr in (
            "repeat('x', 1600)",
            "struct(repeat('x', 1600))",
            "array_repeat(0, 200)",
        ):
            assert not MaterializedTable(
                spark.range(1).selectExpr(f"{wide_expr} AS wide")
            ).fits_broadcast


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_exact_quantiles_match_numpy_for_edge_case_distributions(spark, either_size):
    rng = random.Random(2)
    groups = {
        "wide": [
            rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(200)
        ],
        "tight": [1e9 + rng.random() * 1e-3 for _ in range(200)],
        "nested": [
            1 + 10.0**-power * step for power in (3, 8, 13) for step in range(20)
        ],
        "ties": [0.0, -0.0] * 50 + [1.0] * 5,
        "single": [7.0],
        None: [float(n) for n in range(100)],
    }
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [("empty", None)]
    levels = {"least": 0.0, "p37": 0.37, "median": 0.5, "p95": 0.95, "greatest": 1.0}
    result = exact_quantiles(
        make_df(spark, "size string, value double", rows), ["size"], "value", levels
    )
    assert_rows(
        result,
        [
            (key, *np.quantile(values, list(levels.values())).tolist())
            for key, values in groups.items()
        ],
    )


def test_order_statistics_preserve_nanosecond_precision(spark, either_size):
    values = [0, *range(1748908800000000001, 1748908800000000100)]
    df = make_df(spark, "v bigint", [(value,) for value in reversed(values)])
    result = select_order_statistics(df, [], "v", lambda n: [lit(5), n - 1])
    assert_rows(result.select("n", "picked"), [(100, [values[5], values[-1]])])


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    df = _make_skewed_df(spark).withColumn("section", col("id") % 2)
    sorted_rows = sorted(map(tuple, df.collect()), key=lambda row: (-row[0], row[1]))
    with settings(spark, HIGH_PARALLELISM_CONF):
        assert_rows(
            with_global_row_number(df, [desc("k"), "id"]),
            [(*row, n) for n, row in enumerate(sorted_rows, 1)],
        )
        expected_by_section = [
            (*row, n)
            for s in (0, 1)
            for n, row in enumerate((r for r in sorted_rows if r[2] == s), 1)
        ]
        assert_rows(
            with_global_row_number(df, [desc("k"), "id"], by=["section"]),
            expected_by_section,
        )


def test_top_k_per_group_applies_partial_limit_before_shuffle(spark):
    assert "Partial" in physical_plan(
        top_k_rows_per_group(_make_skewed_df(spark), ["k"], ["id"], 10)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = spark.range(0, 300, 1, 6).selectExpr(
        "CASE id % 4 WHEN 0 THEN id WHEN 1 THEN 0 WHEN 2 THEN 1 END AS k"
    )
    lookup_df = spark.range(0, 300, 8).selectExpr(
        "id AS k", "explode(array('a', 'b')) AS v"
    )
    with settings(spark, {**HIGH_PARALLELISM_CONF, TASK_ROWS_KEY: "10"}):
        assert_rows(
            salted_join(df, lookup_df, Skew.of(df, ["k"]), how),
            df.join(lookup_df, "k", how),
        )


def test_salted_join_spreads_identical_hot_key_rows_across_tasks(spark):
    df = _make_skewed_df(spark).select("k")
    lookup_df = spark.range(30_000).selectExpr("id AS k")
    with settings(spark, HIGH_PARALLELISM_CONF):
        assert _largest_task_share(df.join(lookup_df, "k")) > 0.66
        assert (
            _largest_task_share(salted_join(df, lookup_df, Skew.of(df, ["k"]))) < 0.25
        )


def test_lookup_table_is_broadcast_only_below_size_limit(spark):
    df = spark.range(100)
    for limit, is_broadcast in (("10000", True), ("10", False)):
        with settings(spark, {**HIGH_PARALLELISM_CONF, BROADCAST_BYTES_KEY: limit}):
            assert (
                "Broadcast" in physical_plan(LookupTable(df, ["id"]).join_to(df))
            ) == is_broadcast


def test_look_back_carries_values_across_slices_and_gaps(spark, either_size):
    rng = random.Random(3)
    keys = rng.choices(["a", "a", "b", None], k=200)
    rows = [(key, rng.randrange(-50, 400), rng.randrange(999)) for key in keys]
    rows += [rows[0]] * 20 + [("lonely", 1, 1)]
    max_values = defaultdict(dict)
    for key, step, value in rows:
        max_values[key][step] = max(value, max_values[key].get(step, value))
    expected = [
        (
            key,
            step,
            value,
            max((v for s, v in max_by_step.items() if s < step), default=None),
        )
        for key, max_by_step in max_values.items()
        for step, value in max_by_step.items()
    ]
    df = make_df(spark, "k string, step int, v int", rows)
    assert_rows(look_back(df, Skew.of(df, ["k"]), "step", "v"), expected)


def test_look_back_spreads_hot_key_across_tasks(spark):
    df = _make_skewed_df(spark).withColumn("v", col("id"))
    with settings(spark, HIGH_PARALLELISM_CONF):
        assert _largest_task_share(look_back(df, Skew.of(df, ["k"]), "id", "v")) < 0.25


@pytest.mark.parametrize(
    "step",
    ["1748908800000000000 + id", "struct(1748908800000000 AS arrived, id AS ts_ns)"],
)
def test_look_back_spreads_hot_key_with_clustered_timestamps_across_tasks(spark, step):
    df = spark.range(0, 50_000, 1, 4).selectExpr(
        "'series' AS k", f"{step} AS step", "id AS v"
    )
    with settings(spark, HIGH_PARALLELISM_CONF):
        result = look_back(df, Skew.of(df, ["k"]), "step", "v")
        assert _largest_task_share(result) < 0.25
        assert result.where("earlier = v - 1").count() == 49_999


def test_detects_hot_key_among_many_unique_keys(spark):
    df = spark.range(0, 80_000_000, 1, 8).selectExpr("if(id < 30000, 0, id) AS k")
    with settings(spark, {TASK_ROWS_KEY: "1000"}):
        skew = Skew.of(df, ["k"])
    assert len(skew.shares) == 1 and 25 <= sum(skew.shares.values()) <= 35
    assert_rows(spark.range(100).toDF("k").where(skew.is_hot()), [(0,)])


def test_aqe_splits_hot_key_in_join_with_aggregate(spark):
    df = _make_skewed_df(spark)
    size_keys = (
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    )
    with settings(
        spark,
        HIGH_PARALLELISM_CONF
        | {f"spark.sql.adaptive.{key}": "8k" for key in size_keys},
    ):
        joined_df = join_with_aggregate(df, df.groupBy("k").count(), "k").where(
            "id + count > 0"
        )
        assert _largest_task_share(joined_df) < 0.25


def test_chunks_follow_sort_order_across_groups_and_ties(spark):
    df = _make_skewed_df(spark).withColumn("side", col("id") % 2)
    with settings(spark, HIGH_PARALLELISM_CONF):
        chunked_df = assign_ordered_chunks(df, "side", ["k"], 50)
        assert _largest_task_share(chunked_df) < 0.25
    keys_by_side = {
        side: sorted(row.k for row in df.collect() if row.side == side)
        for side in (0, 1)
    }
    expected = [
        (side, key, n + 1, n // 50)
        for side in keys_by_side
        for n, key in enumerate(keys_by_side[side])
    ]
    assert_rows(chunked_df.select("side", "k", "place", "chunk_no"), expected)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    filtered_df = possibly_among(
        spark.range(200_000), spark.range(0, 200_000, 50), ["id"]
    )
    assert filtered_df.where("id % 50 = 0").count() == 4_000
    assert filtered_df.count() < 4_000 + 2_000

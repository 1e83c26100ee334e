"""Estimate the size of intermediate results and materialize them to avoid recomputation."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    count,
    explode,
    greatest,
    lit,
    nvl,
    octet_length,
    size,
    to_json,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from spanloom.session import get_broadcast_threshold, new_scratch_path

_MAX_THREADS = 16


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Write `rows` to Parquet in the shared scratch directory and read them back.

    The copy survives executor loss. Unlike a checkpoint, it supports column pruning and gives the
    optimiser accurate sizes, whose estimates would otherwise square with every self-join iteration.
    `options` are passed to the Parquet writer.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_cache(persisted_df: DataFrame) -> int:
    """Populate a persisted DataFrame's cache and return its row count. `count` would need two extra stages."""
    observation = Observation()
    observed_df = persisted_df.select().observe(observation, count("*").alias("rows"))
    observed_df.write.format("noop").mode("append").save()
    return observation.get["rows"]


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's size in Spark memory: an 8-byte slot plus its content."""
    if isinstance(data_type, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in data_type),
            lit(8),
        )
    if isinstance(data_type, (ArrayType, MapType)):
        return _estimate_bytes(to_json(value), StringType()) + 8 * greatest(
            size(value), lit(0)
        )
    if isinstance(data_type, (StringType, BinaryType)):
        return 8 + nvl(octet_length(value), lit(0)).cast("bigint")
    return lit(8)


class MaterializedTable:
    """A materialized DataFrame whose row count and estimated size are collected during the write, with no extra job.

    `extra_metrics` are additional named aggregates to observe. Their results are available in `figures`.
    """

    def __init__(self, rows: DataFrame, **extra_metrics: Column):
        row_bytes = sum(
            (
                _estimate_bytes(rows[index], field.dataType)
                for index, field in enumerate(rows.schema)
            ),
            lit(8),
        )
        metrics = {**extra_metrics, "_rows": count("*"), "_bytes": F.sum(row_bytes)}
        observation = Observation()
        self.rows = materialize(
            rows.observe(
                observation, *[metric.alias(name) for name, metric in metrics.items()]
            )
        )
        self.figures = observation.get
        self.count: int = self.figures["_rows"]
        self.fits_broadcast: bool = (
            self.figures["_bytes"] or 0
        ) <= get_broadcast_threshold(rows.sparkSession)

    def for_join(self) -> DataFrame:
        """Return the DataFrame, with a broadcast hint if its size is at most `spark.spanloom.broadcastBytes`."""
        return broadcast(self.rows) if self.fits_broadcast else self.rows


def run_concurrently[Name, Result](
    spark: SparkSession, jobs: Iterable[tuple[Name, Callable[[], Result]]]
) -> dict[Name, Result]:
    """Run independent jobs concurrently, submitting each as soon as it is yielded, and wait for all to finish."""
    with ThreadPoolExecutor(_MAX_THREADS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(job))
            for name, job in jobs
        }
    return {name: future.result() for name, future in futures.items()}


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it would leave most of them idle. Large inputs are left unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if 2 * df.rdd.getNumPartitions() < num_cores else df
    )


def with_column_evaluated_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, evaluated once. With `withColumn`, every filter on it would recompute the expression."""
    return rows.select("*", explode(array(value)).alias(name))

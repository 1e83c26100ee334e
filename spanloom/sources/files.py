"""File utilities and atomic directory writes for any file system that Spark is configured for.

Nothing here deletes or overwrites data. Output is staged next to its target under a name that readers ignore,
then renamed. Any output that exists is therefore complete, and an interrupted job can safely be rerun.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

# Options for streaming file sources. By default Spark ignores files over a week older than the newest it has seen.
ALL_FILES_OPTIONS = {"recursiveFileLookup": True, "maxFileAge": "36500d"}


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path: absolute and including the file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def mean_file_bytes(spark: SparkSession, pattern: str) -> float:
    """Return the mean size of the files at or under the paths matching a glob pattern, or 0 if there are none."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    summaries = [
        fs.getContentSummary(status.getPath())
        for status in fs.globStatus(hadoop_path) or []
    ]
    return sum(summary.getLength() for summary in summaries) / max(
        sum(summary.getFileCount() for summary in summaries), 1
    )


def make_directory(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_partition_values(spark: SparkSession, folder: str, column: str) -> list[str]:
    """Return the values of the `column=value` partition directories, or an empty list if `folder` does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{folder}/{column}=*")
    return [
        status.getPath().getName().partition("=")[2]
        for status in fs.globStatus(hadoop_path) or []
    ]


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory with a single rename. `target` must not exist."""
    fs, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path) or not fs.rename(
        _resolve_hadoop_path(spark, source)[1], target_path
    ):
        raise OSError(
            f"could not rename {source} to {target}; is another job writing there?"
        )


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(bytearray(text.encode()))


@contextmanager
def publishing(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a hidden staging path to write to, and rename it to `target` on success."""
    fs, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(f"{target} already exists")
    staging_path = (
        f"{target_path.getParent().toString() or '.'}/_pending-{uuid.uuid4().hex}"
    )
    yield staging_path
    move(spark, staging_path, target)


def read_parquet_like(rows: DataFrame, folder: str) -> DataFrame:
    """Read a Parquet directory using the schema of `rows`. The directory may be empty."""
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def write_new(
    rows: DataFrame, target: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `rows` to a new Parquet directory at `target` and read them back."""
    with publishing(rows.sparkSession, target) as staging_path:
        rows.write.partitionBy(*partition_by).parquet(staging_path)
    return read_parquet_like(rows, target)

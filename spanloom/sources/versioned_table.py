"""A versioned Parquet table whose date partitions can be overwritten or appended to atomically."""

import json
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from spanloom.sources import files

PARTITION_COLUMN = "part"


def collect_partition_dates(df: DataFrame) -> list[str]:
    """Return the distinct dates in the `part` column. Safe to collect, as there is at most one value per day."""
    return [
        row[0]
        for row in df.select(col(PARTITION_COLUMN).cast("string")).distinct().collect()
    ]


class VersionedTable:
    """A table that stores each commit as a `version=<n>` directory.

    The directory holds the partitions that the commit wrote and a manifest of all current partitions.
    Versions are immutable and numbered consecutively from 0, so a stream can use its batch IDs as versions, and a
    retried batch sees exactly what the first attempt saw. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str, schema_ddl: str):
        self._spark = spark
        self._folder = folder
        self._columns = f"{schema_ddl}, {PARTITION_COLUMN} date"

    def latest_version(self) -> int:
        """Return the latest version, or -1 if the table has never been written."""
        return max(
            map(int, files.list_partition_values(self._spark, self._folder, "version")),
            default=-1,
        )

    def has_version(self, version: int) -> bool:
        return files.exists(self._spark, self._path(version))

    def read(
        self, version: int | None = None, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table as of `version` (the latest by default), optionally restricted to `partitions`."""
        manifest = self._current(self.latest_version() if version is None else version)
        selected = manifest if partitions is None else manifest.keys() & set(partitions)
        return self._scan(
            [
                f"{self._path(v)}/{PARTITION_COLUMN}={partition}"
                for partition in selected
                for v in manifest[partition]
            ]
        )

    def written_by(self, version: int) -> DataFrame:
        """Read only the rows written by `version`."""
        return self._scan([self._path(version)])

    def publish(
        self, df: DataFrame, version: int, replacing: Collection[str] = ()
    ) -> None:
        """Commit `version` on top of the previous one, dropping the partitions in `replacing` and appending `df`."""
        manifest = {
            partition: versions
            for partition, versions in self._current(version - 1).items()
            if partition not in replacing
        }
        with files.publishing(self._spark, self._path(version)) as staging_path:
            df.write.partitionBy(PARTITION_COLUMN).parquet(staging_path)
            for partition in files.list_partition_values(
                self._spark, staging_path, PARTITION_COLUMN
            ):
                manifest.setdefault(partition, []).append(version)
            files.write_text(
                self._spark, f"{staging_path}/_current.json", json.dumps(manifest)
            )

    def _path(self, version: int) -> str:
        return f"{self._folder}/version={version}"

    def _current(self, version: int) -> dict[str, list[int]]:
        return (
            json.loads(
                files.read_text(self._spark, f"{self._path(version)}/_current.json")
            )
            if version >= 0
            else {}
        )

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self._spark.sql("SELECT 1 WHERE false").to(
                StructType.fromDDL(self._columns)
            )
        return (
            self._spark.read.schema(self._columns)
            .option("basePath", self._folder)
            .parquet(*paths)
            .drop("version")
        )

"""SparkSession defaults, configurable size limits and scratch paths."""

import tempfile
import uuid
from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

TASK_ROWS_KEY = "spark.spanloom.taskRows"
BROADCAST_BYTES_KEY = "spark.spanloom.broadcastBytes"
BATCH_ROWS_KEY = "spark.spanloom.batchRows"

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # The default, INT96, has no statistics, which prevents time filters from skipping row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Sketches use hash aggregation for up to this many groups before Spark falls back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Loading the ICU tables takes two seconds per JVM, and severities and service names do not need them.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Recording a Python call site for every expression doubles the time it takes to build a dashboard.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Per-session class loaders force every stream to recompile all of its generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # A single load generates more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by `settings`."""
    conf = SparkConf().setAll(
        [*RECOMMENDED_SETTINGS.items(), *(settings or {}).items()]
    )
    if master:
        conf.setMaster(master)
    return SparkSession.builder.appName("spanloom").config(conf=conf).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session with the configuration of `spark` plus `settings`, so the overrides do not affect other queries."""
    session = spark.newSession()
    inherited_settings = dict(spark.conf.getAll.items() - session.conf.getAll.items())
    for key, value in {**inherited_settings, **settings}.items():
        session.conf.set(key, value)
    return session


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows a task may hold for one group before the group is split."""
    return int(spark.conf.get(TASK_ROWS_KEY, "100000"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(32 * 2**20)))


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_planned_cores(spark: SparkSession) -> int:
    """Return the core count used to size a stream: at least 200 on a cluster, as executors may not have started yet."""
    cores = spark.sparkContext.defaultParallelism
    return cores if _is_local(spark) else max(cores, 200)


def get_batch_rows(spark: SparkSession) -> int:
    """Return the target number of rows per micro-batch for streams that depend on arrival order."""
    return int(
        spark.conf.get(BATCH_ROWS_KEY, str(get_planned_cores(spark) * 1_000_000))
    )


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new path in the shared folder named by `spark.checkpoint.dir`.

    Only a local session may leave that setting out: on a cluster, other machines could not read a
    temporary folder, and it would vanish with its executor.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="spanloom-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/spanloom-{sc.applicationId}/{purpose}-{uuid.uuid4().hex}"

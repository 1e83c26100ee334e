"""Upsert batches of spans into a table with one row per span.

Spans are partitioned by the date of their first arrival. Duplicates arrive soon after the original, so a batch
writes its own partition and rewrites a few recent ones. From all other partitions it reads only a few columns, and
shuffles only the keys that pass a Bloom filter built from the batch. Duplicates are resolved using those columns
alone, so rewritten partitions are copied without a shuffle as long as the list of matched spans can be broadcast.
"""

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, least, max_by, struct

from spanloom.functions.times import utc_date
from spanloom.operators.bloom import possibly_among
from spanloom.operators.dedup import SPAN_KEY
from spanloom.operators.sizing import MaterializedTable, materialize_cache
from spanloom.schemas import TABLE_SCHEMAS
from spanloom.session import new_scratch_path
from spanloom.sources.files import list_partition_values, read_parquet_like
from spanloom.sources.versioned_table import PARTITION_COLUMN, VersionedTable

# Among duplicates of a span, keep the row that sorts highest by these columns. The row hash is the final
# tie-breaker, so the result does not depend on batch order.
_PRECEDENCE_COLUMNS = (
    "received_at",
    "ts_ns",
    "duration_ns",
    "span_name",
    "status_code",
    "row_hash",
)


def merged_span_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the target table for `upsert_spans`: all span columns plus `row_hash` and `first_received`."""
    return VersionedTable(
        spark,
        folder,
        f"{TABLE_SCHEMAS['spans']}, row_hash bigint, first_received timestamp",
    )


def _deduplicate_spans(rows: DataFrame) -> DataFrame:
    value_columns = [
        name
        for name in rows.columns
        if name not in (*SPAN_KEY, *_PRECEDENCE_COLUMNS, "first_received")
    ]
    precedence = struct(*_PRECEDENCE_COLUMNS)
    deduplicated_df = rows.groupBy(*SPAN_KEY).agg(
        max_by(struct(*_PRECEDENCE_COLUMNS, *value_columns), precedence).alias("row"),
        F.min("first_received").alias("first_received"),
    )
    return deduplicated_df.select(
        *SPAN_KEY,
        "row.*",
        "first_received",
        utc_date("first_received").alias(PARTITION_COLUMN),
    )


def _find_partitions_to_rewrite(
    incoming_df: DataFrame, stored_df: DataFrame
) -> tuple[list[str] | None, DataFrame]:
    """Return the partitions containing any incoming span, and each matched span's `winner` and `earliest` arrival.

    The partition list is None if no incoming row is new, supersedes a stored row or has an earlier arrival time.
    """
    precedence = struct(*_PRECEDENCE_COLUMNS)
    incoming_keys = incoming_df.select(*SPAN_KEY, *_PRECEDENCE_COLUMNS)
    incoming_summary = incoming_keys.groupBy(*SPAN_KEY).agg(
        F.max(precedence).alias("best"), F.min("received_at").alias("earliest")
    )
    stored_keys = stored_df.select(
        *SPAN_KEY,
        precedence.alias("rank"),
        "first_received",
        col(PARTITION_COLUMN).cast("string"),
    )
    has_changes = expr(
        "bool_or(rank IS NULL OR best > rank OR earliest < first_received) AS changes"
    )
    resolution_exprs = (
        "if(best > rank, 'incoming', 'stored') AS winner",
        "least(earliest, first_received) AS earliest",
    )
    observation = Observation()
    # Scan the batch once to size the Bloom filter, build it and feed the join. The batch may not fit in memory.
    incoming_keys.persist(StorageLevel.DISK_ONLY)
    try:
        stored_keys = possibly_among(
            stored_keys, incoming_keys, SPAN_KEY, materialize_cache(incoming_keys)
        )
        joined_df = incoming_summary.join(stored_keys, SPAN_KEY, "left").observe(
            observation, has_changes, collect_set(PARTITION_COLUMN).alias("parts")
        )
        matched_spans = MaterializedTable(
            joined_df.where(col(PARTITION_COLUMN).isNotNull()).selectExpr(
                *SPAN_KEY, *resolution_exprs
            )
        )
    finally:
        incoming_keys.unpersist()
    return (
        observation.get["parts"] if observation.get["changes"] else None
    ), matched_spans.for_join()


def _drop_superseded_rows(
    rows: DataFrame, side: str, matched_df: DataFrame
) -> DataFrame:
    """Drop rows of `side` (`incoming` or `stored`) superseded by the other, keeping the earliest arrival time of both."""
    retained_df = rows.join(matched_df, SPAN_KEY, "left").where(
        col("winner").isNull() | (col("winner") == side)
    )
    updated_df = retained_df.withColumn(
        "first_received", least("first_received", "earliest")
    ).drop("winner", "earliest")
    return updated_df.withColumn(PARTITION_COLUMN, utc_date("first_received"))


def upsert_spans(table: VersionedTable, batch_df: DataFrame) -> None:
    """Insert new spans and replace superseded ones in one atomic commit. Reapplying a batch creates no new version."""
    incoming_df = batch_df.selectExpr(
        "*", "xxhash64(string(struct(*))) AS row_hash", "received_at AS first_received"
    )
    version = table.latest_version()
    partitions, matched_df = (
        _find_partitions_to_rewrite(incoming_df, table.read(version))
        if version >= 0
        else ([], None)
    )
    if partitions is None:
        return
    stored_df = table.read(version, partitions).drop(PARTITION_COLUMN)
    # Null join keys never match, so those rows are deduplicated again. Parquet statistics skip files with no null IDs.
    has_ids = expr("trace_id IS NOT NULL AND span_id IS NOT NULL")
    merged_df = _deduplicate_spans(incoming_df.unionByName(stored_df.where(~has_ids)))
    if partitions:
        merged_df = _drop_superseded_rows(
            merged_df, "incoming", matched_df
        ).unionByName(
            _drop_superseded_rows(stored_df.where(has_ids), "stored", matched_df)
        )
    table.publish(merged_df, version + 1, replacing=partitions)


def upsert_spans_by_day(table: VersionedTable, spans: DataFrame) -> None:
    """Upsert a backlog in one batch per UTC arrival date. The input is scanned once, to partition it by date."""
    staging_dir = new_scratch_path(spans.sparkSession, "deliveries")
    spans.withColumn("day", utc_date("received_at")).write.partitionBy("day").parquet(
        staging_dir
    )
    for day in sorted(list_partition_values(spans.sparkSession, staging_dir, "day")):
        upsert_spans(table, read_parquet_like(spans, f"{staging_dir}/day={day}"))

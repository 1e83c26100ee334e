"""Replay unordered input files to a stateful streaming query in arrival order.

A stateful query needs its batches ordered by `received_at`. If they are out of order, the watermark drops rows; in a
single huge batch, the watermark never advances and state grows with the backlog. So each *delivery* (all new files
found by one trigger) is first staged in slices partitioned by arrival time, then released to the query slice by slice.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    from_json,
    greatest,
    lit,
    percentile_approx,
    spark_partition_id,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from spanloom.operators.sections import bisect_right_column
from spanloom.session import get_batch_rows, get_planned_cores
from spanloom.sources import files
from spanloom.streaming.running import Pace, for_each_batch

SET_ASIDE_PATH = "set_aside.parquet"

_MAX_SLICES = 4_096


@dataclass(frozen=True)
class ArrivalOrderRunner:
    """Feeds the stream `rows` in arrival order to the query created by `start`, which must stop once it has caught up.

    `is_set_aside` takes the latest arrival time of all previous deliveries (null for the first) and returns a predicate
    for rows to quarantine in `set_aside.parquet` under `folder`. `prepare` transforms each delivery as a static DataFrame.
    """

    rows: DataFrame
    folder: str
    start: Callable[[DataFrame], StreamingQuery]
    is_set_aside: Callable[[Column], Column] = lambda latest_arrival: lit(False)
    prepare: Callable[[DataFrame], DataFrame] = lambda delivery_df: delivery_df

    def follow(self, trigger: Pace) -> StreamingQuery:
        """Start or resume the query. A delivery is committed only after the stateful query has processed all of it."""
        files.make_directory(self.rows.sparkSession, self._released)
        return for_each_batch(
            self.rows, self._work_off, self.folder, "deliveries", trigger
        )

    def catch_up(self) -> None:
        """Run the stateful query until it has processed all released slices."""
        reader = self.rows.sparkSession.readStream.schema(self.rows.schema).options(
            **files.ALL_FILES_OPTIONS
        )
        self.start(reader.parquet(self._released)).awaitTermination()

    @property
    def _released(self) -> str:
        return f"{self.folder}/arrivals/released"

    def _waiting(self, delivery_id: int) -> str:
        return f"{self.folder}/arrivals/waiting/{delivery_id}"

    def _lay_out(self, delivery_df: DataFrame, delivery_id: int) -> None:
        """Stage slices of about `spark.spanloom.batchRows` rows. Rows with the same arrival time share a slice."""
        spark = self.rows.sparkSession
        arrival_micros = unix_micros("received_at")
        stored_latest = (
            files.read_text(spark, f"{self._waiting(delivery_id - 1)}/_latest")
            if delivery_id
            else None
        )
        previous_latest = lit(stored_latest).try_cast("bigint")
        is_quarantined = self.is_set_aside(
            timestamp_micros(previous_latest)
        ).eqNullSafe(True)
        valid_arrival = when(~is_quarantined, arrival_micros)
        quantile_levels = from_json(
            lit(str([n / _MAX_SLICES for n in range(_MAX_SLICES)])), "array<double>"
        )
        n_quarantined, n_valid, new_latest, arrival_quantiles = delivery_df.agg(
            count_if(is_quarantined),
            count(valid_arrival),
            greatest(F.max(valid_arrival), previous_latest),
            percentile_approx(valid_arrival, quantile_levels),
        ).first()

        quarantine_path = f"{self.folder}/{SET_ASIDE_PATH}/delivery={delivery_id}"
        if (n_quarantined or not delivery_id) and not files.exists(
            spark, quarantine_path
        ):
            files.write_new(
                delivery_df.where(is_quarantined if n_quarantined else lit(False)),
                quarantine_path,
            )

        stride = math.ceil(_MAX_SLICES * get_batch_rows(spark) / max(n_valid, 1))
        boundaries = (arrival_quantiles or [])[stride::stride]
        slice_id = bisect_right_column(
            arrival_micros,
            from_json(lit(str(boundaries)), "array<bigint>"),
            len(boundaries),
        )
        sliced_df = self.prepare(delivery_df.where(~is_quarantined)).withColumn(
            "slice", slice_id
        )
        if boundaries:
            # Repartition to avoid writing one small file per input split in every slice.
            sliced_df = sliced_df.repartition(
                "slice", spark_partition_id() % get_planned_cores(spark)
            )
        with files.publishing(spark, self._waiting(delivery_id)) as temp_path:
            sliced_df.write.partitionBy("slice").parquet(temp_path)
            files.write_text(
                spark,
                f"{temp_path}/_latest",
                "" if new_latest is None else str(new_latest),
            )

    def _work_off(self, delivery_df: DataFrame, delivery_id: int) -> None:
        spark = self.rows.sparkSession
        staging_path = self._waiting(delivery_id)
        is_resumed = files.exists(spark, staging_path)
        if not is_resumed:
            self._lay_out(delivery_df, delivery_id)
        slice_ids = sorted(
            map(int, files.list_partition_values(spark, staging_path, "slice"))
        )
        if is_resumed or not slice_ids:
            self.catch_up()
        for slice_id in slice_ids:
            files.move(
                spark,
                f"{staging_path}/slice={slice_id}",
                f"{self._released}/{delivery_id}-{slice_id}",
            )
            self.catch_up()

"""Reports that evaluate tiles of any type over one period of a store and return a single long-format table."""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spanloom.functions.times import ALL_TIME, HOUR, Period
from spanloom.operators.combine import union_with_source_label, union_by_name
from spanloom.operators.event_tiles import RatioTile, SearchTile, TableTile
from spanloom.operators.metric_tiles import MetricTile
from spanloom.operators.sizing import run_concurrently
from spanloom.operators.tiles import Series, compute_series, with_display_labels
from spanloom.sources.tables import read_points, read_table, read_tables

Tile = Series | RatioTile | TableTile | SearchTile | MetricTile


def report(
    spark: SparkSession,
    store: str,
    tiles: Sequence[Tile],
    period: Period = ALL_TIME,
    bucket: timedelta = HOUR,
    look_back: timedelta | None = None,
) -> DataFrame:
    """Compute the tiles and union their results.

    The output has a `tile` column plus, depending on the tile, `bucket_start`, grouping columns, fields,
    `place`, `figure` and `label`.

    Only date partitions within `period` are read, except for cumulative metrics, which also need their last
    data point before the period. That lookup scans all earlier dates unless `look_back` limits it.
    """

    def compute_series_tiles(series: Sequence[Series]) -> DataFrame:
        tables = read_tables(spark, store, {spec.source for spec in series}, period)
        return with_display_labels(compute_series(tables, series, bucket), series)

    def compute_tile(tile: Tile) -> DataFrame:
        if not isinstance(tile, MetricTile):
            return union_with_source_label(
                {
                    tile.name: tile.compute(
                        read_table(spark, store, tile.source, period), bucket
                    )
                },
                "tile",
            )
        scan_start = period.start
        if tile.needs_earlier_points:
            scan_start = (
                None
                if look_back is None or scan_start is None
                else scan_start - look_back
            )
        points = read_points(spark, store, tile.source, Period(scan_start, period.end))
        return union_with_source_label(
            {tile.name: tile.compute(points, bucket, period.start)}, "tile"
        )

    jobs = [
        partial(compute_tile, tile) for tile in tiles if not isinstance(tile, Series)
    ]
    if series := [tile for tile in tiles if isinstance(tile, Series)]:
        jobs.insert(0, partial(compute_series_tiles, series))
    if not jobs:
        raise ValueError("a report needs at least one tile")
    return union_by_name(list(run_concurrently(spark, enumerate(jobs)).values()))

"""Column naming helpers shared by the named queries."""

from pyspark.sql import DataFrame

from spanloom.operators.charts import BUCKET_COLUMN


def rename_bucket_to_hour(series: DataFrame) -> DataFrame:
    """Rename the time bucket column of an hourly series to `hour_start`."""
    return series.withColumnRenamed(BUCKET_COLUMN, "hour_start")

"""Search raw records, as in a log or span viewer."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, posexplode

from spanloom.functions.fields import Fields, aliased_columns, resolve_fields
from spanloom.functions.predicates import Condition, condition
from spanloom.functions.times import ALL_TIME, Period
from spanloom.operators.ranking import top_k_rows


def search(
    df: DataFrame,
    fields: Fields,
    where: Condition | None = None,
    period: Period = ALL_TIME,
) -> DataFrame:
    """Select `fields` from every matching row, without aggregation. Also supports streaming DataFrames."""
    return df.where(condition(where) & period.holds()).select(*aliased_columns(fields))


def get_latest_records(
    df: DataFrame, fields: Fields, k: int, where: Condition | None = None
) -> DataFrame:
    """Return the latest `k` matching rows, ranked in `place`. Ties are broken by `fields` in ascending order."""
    columns = resolve_fields(fields)
    matches_df = search(df, {**columns, "_at": "ts_ns"}, where)
    return top_k_rows(matches_df, [desc("_at"), *columns], k).select("place", *columns)


def distinct_values(
    df: DataFrame, fields: Fields, where: Condition | None = None
) -> DataFrame:
    """Return the distinct combinations of `fields` among matching rows."""
    return search(df, fields, where).distinct()


def span_events(spans: DataFrame) -> DataFrame:
    """Explode spans into one row per event, with the span's columns, a 0-based `event_no` and the event's fields."""
    events_df = spans.select("*", posexplode("span_events").alias("event_no", "_event"))
    return events_df.select("*", "_event.*").drop("span_events", "_event")

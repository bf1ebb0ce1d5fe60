"""Operators on stock time series.

A *point* is the single value of a series for one day. Raw tables are aggregated to points first,
so partial aggregation shrinks hot keys before the shuffle. Window functions run afterwards, so a
window partition holds at most one row per calendar day regardless of input skew.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    lag,
    lead,
    lit,
    sequence,
    unix_date,
    when,
)

from shelfledger.functions.numbers import is_finite
from shelfledger.operators.dedup import max_on_hand_per_key, deduplicate_by_key
from shelfledger.schema import KEY, SERIES_KEY


def series_window(*order_cols: Column | str) -> WindowSpec:
    """Return a window partitioned by series and ordered by ``order_cols``, nulls first."""
    return Window.partitionBy(SERIES_KEY).orderBy(*order_cols)


def date_window() -> WindowSpec:
    """Return a window partitioned by series and ordered by date."""
    return series_window("RecordDate")


def day_range_window(start: int, end: int) -> WindowSpec:
    """Return a per-series range window from ``start`` to ``end`` days after the current row."""
    return series_window(unix_date("RecordDate")).rangeBetween(start, end)


def filter_valid_records(history_df: DataFrame) -> DataFrame:
    """Return the history rows with a non-null date and a finite ``OnHand``."""
    return history_df.filter(col("RecordDate").isNotNull() & is_finite(col("OnHand")))


def daily_points(history_df: DataFrame) -> DataFrame:
    """Return the maximum finite ``OnHand`` per item, warehouse and date."""
    return max_on_hand_per_key(filter_valid_records(history_df))


def latest_points(history_df: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return the latest point of each series, on or before ``as_of`` if given."""
    valid_df = filter_valid_records(history_df).select(*KEY, "OnHand")
    if as_of is not None:
        valid_df = valid_df.filter(col("RecordDate") <= lit(as_of))
    return deduplicate_by_key(valid_df, SERIES_KEY, ["RecordDate", "OnHand"])


def with_previous_point(points_df: DataFrame) -> DataFrame:
    """Add ``prev_date`` and ``prev_value`` from the previous point, regardless of the date gap."""
    return points_df.withColumns(
        {
            "prev_date": lag("RecordDate").over(date_window()),
            "prev_value": lag("OnHand").over(date_window()),
        }
    )


def consecutive_pairs(points_df: DataFrame) -> DataFrame:
    """Return each pair of consecutive points in a series, in the `with_previous_point` schema."""
    return with_previous_point(points_df).filter(col("prev_date").isNotNull())


def find_runs(points_df: DataFrame, state: Column) -> DataFrame:
    """Group consecutive points with the same ``state`` into runs (gaps and islands).

    Returns one row per run: ``state``, ``first_date``, ``last_date``, the number of ``points``, and
    ``next_date``, the start of the next run. Missing days do not break a run.
    """
    state_changed = ~col("state").eqNullSafe(lag("state").over(date_window()))
    numbered_df = (
        points_df.withColumn("state", state)
        .withColumn("changes", state_changed)
        .withColumn("run_no", count_if("changes").over(date_window()))
    )
    runs_df = numbered_df.groupBy(*SERIES_KEY, "run_no").agg(
        F.max("state").alias("state"),
        F.min("RecordDate").alias("first_date"),
        F.max("RecordDate").alias("last_date"),
        count("*").alias("points"),
    )
    next_run_start = lead("first_date").over(
        Window.partitionBy(SERIES_KEY).orderBy("run_no")
    )
    return runs_df.withColumn("next_date", next_run_start).drop("run_no")


def fill_calendar(daily_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Zero-fill the missing days between each key's first and last ``RecordDate``.

    ``daily_df`` must have one row per key and day, and all other columns must be numeric.
    """
    value_cols = [
        name for name in daily_df.columns if name not in (*keys, "RecordDate")
    ]
    next_date = lead("RecordDate").over(Window.partitionBy(*keys).orderBy("RecordDate"))
    intervals_df = daily_df.withColumn(
        "until", coalesce(date_sub(next_date, 1), "RecordDate")
    )
    calendar_df = intervals_df.withColumn(
        "day", explode(sequence("RecordDate", "until"))
    )
    is_recorded = col("day") == col("RecordDate")
    return calendar_df.select(
        *keys,
        col("day").alias("RecordDate"),
        *[when(is_recorded, col(name)).otherwise(0).alias(name) for name in value_cols],
    )

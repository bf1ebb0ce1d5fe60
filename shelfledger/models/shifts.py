"""Segment stock time series at level shifts and classify each segment."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    max_by,
    median,
    min_by,
    when,
)

from shelfledger.functions.numbers import row_median
from shelfledger.operators.cleaning import parse_dated_quantities, latest_entry_per_day
from shelfledger.operators.series import date_window
from shelfledger.schema import SERIES_KEY
from shelfledger.sources.tables import STOCK_LOGS

# Each pair is (multiple of the series' typical step, fraction of its level); a change must exceed
# both. Stock falls with every sale but rarely rises on its own, so increases use lower thresholds.
TYPING_ERROR_THRESHOLDS = (3, 0.4)
DELIVERY_THRESHOLDS = (1.5, 0.08)
WRITE_OFF_THRESHOLDS = (5, 0.5)


def level_shift_segments(
    spark: SparkSession, data_dir: str, max_error_run: int = 3
) -> DataFrame:
    """Segment each stock log series, distinguishing level shifts from runs of typing errors."""
    readings = latest_entry_per_day(
        parse_dated_quantities(STOCK_LOGS.read(spark, data_dir))
    )
    return segment_series(readings, max_error_run)


def segment_series(points: DataFrame, max_error_run: int) -> DataFrame:
    """Return one row per segment, with ``kind`` describing how the segment starts.

    * ``opening``: the first non-outlier reading of the series;
    * ``delivery``, ``write_off``: a sustained increase or decrease well above the typical step;
    * ``typing_error``: a transient run of up to ``max_error_run`` outliers;
    * ``resumed``: a return to the previous level after typing errors;
    * ``unconfirmed``: trailing outliers that later readings may still confirm.

    Every point belongs to exactly one segment. ``shift`` is the segment's first reading minus
    ``level_before``, the last non-outlier reading before the segment.
    """
    value = col("OnHand")
    level_before = col("level_before")
    is_outlier = col("stray")
    flagged = _flag_outliers(points, max_error_run).withColumns(
        {
            "level_before": expr("lag(trusted) IGNORE NULLS").over(date_window()),
            "level_after": expr("lead(trusted) IGNORE NULLS").over(date_window()),
            "after_stray": F.lag("stray", 1, False).over(date_window()),
        }
    )
    kind = (
        when(is_outlier & col("after_stray"), None)
        .when(is_outlier & col("level_after").isNull(), "unconfirmed")
        .when(is_outlier, "typing_error")
        .when(level_before.isNull(), "opening")
        .when(
            _exceeds_threshold(
                value - level_before, level_before, *DELIVERY_THRESHOLDS
            ),
            "delivery",
        )
        .when(
            _exceeds_threshold(
                level_before - value, level_before, *WRITE_OFF_THRESHOLDS
            ),
            "write_off",
        )
        .when(col("after_stray"), "resumed")
    )
    return (
        flagged.withColumn("kind", kind)
        .withColumn("segment_no", count("kind").over(date_window()).cast("int"))
        .groupBy(*SERIES_KEY, "segment_no")
        .agg(
            F.max("kind").alias("kind"),
            F.min("RecordDate").alias("first_date"),
            F.max("RecordDate").alias("last_date"),
            count("*").alias("readings"),
            min_by("level_before", "RecordDate").alias("level_before"),
            min_by("OnHand", "RecordDate").alias("first_value"),
            max_by("OnHand", "RecordDate").alias("last_value"),
        )
        .withColumn("shift", col("first_value") - level_before)
    )


def _flag_outliers(points: DataFrame, max_error_run: int) -> DataFrame:
    """Add ``usual_step``, the outlier flag ``stray`` and ``trusted`` (the value if not an outlier).

    A rolling median tracks trends and sustained shifts exactly but ignores short spikes. A series'
    typical step is the median decrease of its rolling median, capped at a tenth of the peak so that
    a write-off is not treated as typical when it is the only decrease. The step is at least one
    unit and at least the noise around the rolling median, which is zero unless the readings are
    approximate counts.
    """
    offsets = range(-max_error_run, max_error_run + 1)
    neighbors = {
        f"near_{i}": F.lag("OnHand", lag).over(date_window())
        for i, lag in enumerate(offsets)
    }
    level = col("level")
    full_series_window = Window.partitionBy(SERIES_KEY)
    decrease = F.lag("level").over(date_window()) - level
    typical_step = least(
        median(when(col("fall") > 0, col("fall"))).over(full_series_window),
        F.max(F.abs(level)).over(full_series_window) / 10,
    )
    noise = 8 * median(F.abs(col("OnHand") - level)).over(full_series_window)
    return (
        points.withColumns(neighbors)
        .select(*points.columns, row_median(neighbors).alias("level"))
        .withColumn("fall", decrease)
        .withColumn("usual_step", greatest(typical_step, noise, lit(1.0)))
        .withColumn(
            "stray",
            _exceeds_threshold(
                F.abs(col("OnHand") - level), level, *TYPING_ERROR_THRESHOLDS
            ),
        )
        .withColumn("trusted", when(~col("stray"), col("OnHand")))
    )


def _exceeds_threshold(
    change: Column, level: Column, num_steps: float, fraction: float
) -> Column:
    return change > greatest(num_steps * col("usual_step"), fraction * F.abs(level))

"""Audits that reconcile stock records against each other."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    greatest,
    lag,
    lit,
    nullifzero,
    sequence,
    when,
)

from shelfledger.functions.dates import business_day, closing_time, month_start
from shelfledger.functions.numbers import finite_or_zero, null_to_zero, total
from shelfledger.operators.balances import CHANGE_ORDER, get_latest_changes
from shelfledger.operators.cleaning import parse_readings
from shelfledger.operators.dedup import union_all
from shelfledger.operators.series import (
    date_window,
    series_window,
    filter_valid_records,
)
from shelfledger.schema import KEY, SERIES_KEY
from shelfledger.sources.tables import (
    BALANCE_CHANGES,
    INVOICE_LINES,
    PURCHASE_LINES,
    STOCK_HISTORY,
    STOCK_LOGS,
)

NOON = 12

# Differences up to this size are floating-point noise.
TOLERANCE = 1e-6


def log_history_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the manually entered log with the captured history, per warehouse and month."""
    return reconcile_log(
        STOCK_LOGS.read(spark, data_dir), STOCK_HISTORY.read(spark, data_dir)
    )


def reconcile_log(logs: DataFrame, history: DataFrame) -> DataFrame:
    """Count keys that match, differ or exist in only one source, and sum the absolute differences.

    Zeros are excluded from both sources because the log has none. A single aggregation reduces
    each source to one value per key and aligns the two, avoiding a join.
    """
    on_hand = col("OnHand")
    logged = col("logged")
    captured = col("captured")
    sources = [
        parse_readings(logs).select(*KEY, on_hand.alias("logged")),
        filter_valid_records(history).select(*KEY, on_hand.alias("captured")),
    ]
    aligned = (
        union_all(sources, allow_missing=True)
        .groupBy(KEY)
        .agg(
            F.max(logged).alias("logged"), nullifzero(F.max(captured)).alias("captured")
        )
        .filter(logged.isNotNull() | captured.isNotNull())
    )
    return aligned.groupBy("WhsCode", month_start("RecordDate")).agg(
        count_if(logged == captured).alias("agreeing"),
        count_if(logged != captured).alias("differing"),
        count_if(captured.isNull()).alias("log_only"),
        count_if(logged.isNull()).alias("history_only"),
        total(F.abs(logged - captured)).alias("unit_gap"),
    )


def working_hours_drift(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 2, 1),
    last_day: date = date(2025, 2, 28),
) -> DataFrame:
    """Measure the drift between a noon snapshot and the nightly snapshot."""
    return drift_after_noon(BALANCE_CHANGES.read(spark, data_dir), first_day, last_day)


def drift_after_noon(changes: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Count items whose stock changed from noon to close, and sum the drift, per warehouse and day.

    Each series is reduced to its latest change per morning and afternoon. Afternoon stock is then
    compared with the previous row, so days without changes need no processing.
    """
    start = lit(first_day)
    end = lit(last_day)
    changed_at = col("changed_at")
    day = business_day(changed_at)
    half_day_changes = changes.filter(changed_at <= closing_time(last_day)).select(
        *SERIES_KEY,
        greatest(day, start).alias("RecordDate"),
        ((day >= start) & (business_day(changed_at, NOON) > day)).alias("afternoon"),
        *CHANGE_ORDER,
        when(col("removed"), 0.0)
        .otherwise(finite_or_zero(col("OnHand")))
        .alias("stock"),
    )
    noon_stock = null_to_zero(
        lag("stock").over(series_window("RecordDate", "afternoon"))
    )
    drift = (
        get_latest_changes(half_day_changes, [*KEY, "afternoon"])
        .withColumn("gap", F.abs(col("stock") - noon_stock))
        .filter("afternoon")
        .select("WhsCode", "RecordDate", "gap")
    )
    all_dates = explode(sequence(start, end)).alias("RecordDate")
    date_spine = changes.select("WhsCode").distinct().select("WhsCode", all_dates)
    return (
        union_all([drift, date_spine], allow_missing=True)
        .groupBy("WhsCode", "RecordDate")
        .agg(
            count_if(col("gap") > 0).alias("items_moved"),
            total("gap").alias("unit_gap"),
        )
    )


def stock_movement_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stock changes not explained by sales and receipts, such as shrinkage or data errors."""
    tables = (STOCK_HISTORY, INVOICE_LINES, PURCHASE_LINES)
    return find_unexplained_changes(*(table.read(spark, data_dir) for table in tables))


def find_unexplained_changes(
    history: DataFrame, sales: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Return consecutive points whose stock change differs from receipts minus sales between them.

    Points, receipts and sales are unioned into one timeline per series. Movements between two
    points are computed as differences of running totals, avoiding a range join.
    """
    quantity = col("quantity")
    events = [
        filter_valid_records(history).select(*KEY, "OnHand"),
        purchases.select(
            *SERIES_KEY, col("received_on").alias("RecordDate"), quantity.alias("came")
        ),
        sales.select(
            *SERIES_KEY, col("sold_on").alias("RecordDate"), quantity.alias("went")
        ),
    ]
    daily_totals = (
        union_all(events, allow_missing=True)
        .dropna(subset=KEY)
        .groupBy(KEY)
        .agg(
            F.max("OnHand").alias("OnHand"),
            *[total(c).alias(c) for c in ("came", "went")],
        )
    )
    window = date_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running_totals = daily_totals.withColumns(
        {c: F.sum(c).over(window) for c in ("came", "went")}
    )

    def diff_from_previous(column: str) -> Column:
        return col(column) - lag(column).over(date_window())

    unexplained = col("stock_change") - col("received") + col("sold")
    return (
        running_totals.filter(col("OnHand").isNotNull())
        .select(
            *KEY,
            lag("RecordDate").over(date_window()).alias("prev_date"),
            diff_from_previous("OnHand").alias("stock_change"),
            diff_from_previous("came").alias("received"),
            diff_from_previous("went").alias("sold"),
        )
        .withColumn("unexplained", unexplained)
        .filter(F.abs("unexplained") > TOLERANCE)
    )

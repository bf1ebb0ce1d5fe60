"""Predict near-term stockouts from stock levels, sales and open purchase orders."""

import logging
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    date_add,
    datediff,
    explode,
    least,
    lit,
    log1p,
    max_by,
    sequence,
    sqrt,
)

from shelfledger.functions.numbers import clamp, null_to_zero
from shelfledger.models.fitting import area_under_roc, fit_probability
from shelfledger.operators.dedup import union_all
from shelfledger.operators.series import (
    series_window,
    daily_points,
    filter_valid_records,
)
from shelfledger.reports.planning import LEAD_DAYS
from shelfledger.reports.sales import demand_lines
from shelfledger.schema import SERIES_KEY
from shelfledger.sources.tables import INVOICE_LINES, PURCHASE_LINES, STOCK_HISTORY
from shelfledger.workspace import truncate_lineage

log = logging.getLogger(__name__)

# Dates are bucketed into periods of this length, counting back from the report date.
PERIOD_DAYS = 31
WORKDAYS_PER_PERIOD = 22

# Maximum age of an example's stock reading, to allow for periods ending on a weekend or holiday.
FRESH_DAYS = 3

# Typical delivery delay, and the days overdue after which an order is assumed never to arrive.
USUAL_DELAY_DAYS = 7
MAX_WAIT_DAYS = 45


def stockout_classifier(
    spark: SparkSession, data_dir: str, report_date: date = date(2024, 12, 31)
) -> DataFrame:
    """Score the one-month stockout ``risk`` of each product in stock on the report date.

    ``ran_out`` holds the actual outcome and is used only to evaluate the model.
    """
    tables = (STOCK_HISTORY, INVOICE_LINES, PURCHASE_LINES)
    history, sales, purchases = (table.read(spark, data_dir) for table in tables)
    in_next_period = col("RecordDate").between(
        report_date + timedelta(days=1), report_date + timedelta(days=PERIOD_DAYS)
    )
    outcomes = (
        daily_points(history.filter(in_next_period))
        .groupBy(SERIES_KEY)
        .agg((F.min("OnHand") <= 0).alias("ran_out"))
    )
    risks = predict_stockout_risks(history, sales, purchases, report_date)
    scored = truncate_lineage(
        risks.join(outcomes, SERIES_KEY, "left").fillna({"ran_out": False})
    )
    auc = area_under_roc(scored, "risk", "ran_out")
    log.info("area under the ROC curve in the month after %s: %s", report_date, auc)
    return scored


def predict_stockout_risks(
    history: DataFrame, sales: DataFrame, purchases: DataFrame, report_date: date
) -> DataFrame:
    """Return ``stock`` and ``risk`` per series, using only data up to the report date.

    Each earlier period provides a training example: features as of the period end, labeled by
    whether the series had a stockout in the following period.
    """
    features = _build_features()
    in_stock = (col("stock") > 0) & (datediff("period_end", "stock_date") <= FRESH_DAYS)
    periods = _with_demand_and_outcome(
        _aggregate_periods(history, sales, purchases, report_date)
    ).filter(in_stock)
    examples = truncate_lineage(
        periods.withColumns(features).select(
            *SERIES_KEY, "stock", "stock_date", "ran_out", *features
        )
    )
    risk = fit_probability(
        examples.filter(col("ran_out").isNotNull()), list(features), "ran_out"
    )
    current = examples.filter(col("stock_date") == report_date)
    return current.select(*SERIES_KEY, "stock", risk.alias("risk"))


def _aggregate_periods(
    history: DataFrame, sales: DataFrame, purchases: DataFrame, report_date: date
) -> DataFrame:
    """Aggregate stock, sales and the next due date per series and ``period`` (0 is the latest)."""

    def to_period(day: Column | str) -> Column:
        return ceil(datediff(day, lit(report_date)) / PERIOD_DAYS).cast("int")

    points = daily_points(
        filter_valid_records(history).filter(col("RecordDate") <= report_date)
    )
    stock = points.withColumn("period", to_period("RecordDate"))
    demand = demand_lines(sales).filter(col("sold_on") <= report_date)
    period_sales = demand.select(
        *SERIES_KEY, to_period("sold_on").alias("period"), "quantity"
    )

    due_on = coalesce("due_on", date_add("ordered_on", LEAD_DAYS))
    open_until = least("received_on", date_add(due_on, MAX_WAIT_DAYS))
    first_period = to_period("ordered_on")
    last_period = least(to_period(open_until) - 1, lit(0))
    open_orders = purchases.filter(
        (col("quantity") > 0) & (first_period <= last_period)
    ).select(
        *SERIES_KEY,
        explode(sequence(first_period, last_period)).alias("period"),
        due_on.alias("due_on")
    )
    return (
        union_all([stock, period_sales, open_orders], allow_missing=True)
        .groupBy(*SERIES_KEY, "period")
        .agg(
            max_by("OnHand", "RecordDate").alias("stock"),
            F.max("RecordDate").alias("stock_date"),
            F.min("OnHand").alias("lowest"),
            count_if(col("OnHand") > 0).alias("days_in_stock"),
            F.sum("quantity").alias("units"),
            F.sum(F.pow("quantity", 2)).alias("squares"),
            F.min("due_on").alias("next_due"),
        )
        .withColumn(
            "period_end", date_add(lit(report_date), col("period") * PERIOD_DAYS)
        )
    )


def _with_demand_and_outcome(periods: DataFrame) -> DataFrame:
    """Add expected demand per in-stock period, its standard deviation and the next-period label."""

    def rolling_in_stock_rate(column: str, lookback_periods: int) -> Column:
        window = series_window("period").rangeBetween(1 - lookback_periods, 0)
        daily_rate = null_to_zero(F.sum(column).over(window)) / (
            F.sum("days_in_stock").over(window) + 1
        )
        return daily_rate * WORKDAYS_PER_PERIOD

    return periods.withColumns(
        {
            "demand": rolling_in_stock_rate("units", 3),
            "spread": sqrt(rolling_in_stock_rate("squares", 6)),
            "ran_out": F.min("lowest").over(series_window("period").rangeBetween(1, 1))
            <= 0,
        }
    )


def _build_features() -> dict[str, Column]:
    stock, demand = col("stock"), col("demand")
    days_to_delivery = datediff("next_due", "period_end") + USUAL_DELAY_DAYS
    exposure_fraction = clamp(
        coalesce(days_to_delivery / PERIOD_DAYS, lit(1.0)), 0.1, 1
    )

    def excess_demand(fraction: Column) -> Column:
        """Return demand over a fraction of the period minus stock, in standard deviations."""
        return clamp(
            (demand * fraction - stock) / (col("spread") * sqrt(fraction) + 1), -4, 4
        )

    return {
        "cover": clamp(log1p(stock) - log1p(demand), -2, 2),
        "exposed": exposure_fraction,
        "excess_in_period": excess_demand(lit(1.0)),
        "excess_until_delivery": excess_demand(exposure_fraction),
        "sales_trend": clamp(log1p(null_to_zero("units")) - log1p(demand), -2, 2),
        "lately_out": (col("lowest") <= 0).cast("double"),
    }

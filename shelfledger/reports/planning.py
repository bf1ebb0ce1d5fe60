"""Purchasing reports: stock on hand, days of cover and order proposals as of a report date."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    floor,
    greatest,
    lead,
    least,
    lit,
    when,
)

from shelfledger.functions.numbers import clamp, clamp_non_negative, null_to_zero, total
from shelfledger.operators.dedup import union_all
from shelfledger.operators.series import series_window, latest_points
from shelfledger.reports.sales import demand_lines
from shelfledger.schema import SERIES_KEY
from shelfledger.sources.tables import (
    INVOICE_LINES,
    ITEM_MASTER,
    PURCHASE_LINES,
    STOCK_HISTORY,
)

REPORT_DATE = date(2025, 1, 31)

# Imports take about four months by sea; the sales rate uses a three-month lookback.
LEAD_DAYS = 120
SALES_DAYS = 90


def stock_as_of(history: DataFrame, report_date: date) -> DataFrame:
    """Return the latest ``stock`` and ``stock_date`` of each series as of the report date."""
    return latest_points(history, report_date).select(
        *SERIES_KEY, col("OnHand").alias("stock"), col("RecordDate").alias("stock_date")
    )


def recent_sales(sales: DataFrame, report_date: date) -> DataFrame:
    """Filter invoice lines to the `SALES_DAYS` window ending on the report date."""
    lookback_start = report_date - timedelta(days=SALES_DAYS - 1)
    return sales.filter(col("sold_on").between(lookback_start, report_date))


def units_sold(sales: DataFrame, report_date: date) -> DataFrame:
    """Sum recent ``units_sold`` per series, net of returns, keeping only positive totals."""
    sales_by_series = recent_sales(sales, report_date).groupBy(SERIES_KEY)
    return sales_by_series.agg(F.sum("quantity").alias("units_sold")).filter(
        col("units_sold") > 0
    )


def stock_with_recent_sales(
    history: DataFrame, sales: DataFrame, report_date: date
) -> DataFrame:
    """Inner join ``stock`` and recent ``units_sold`` on the series key."""
    stock = stock_as_of(history, report_date).drop("stock_date")
    return stock.join(units_sold(sales, report_date), SERIES_KEY)


def open_orders(purchases: DataFrame, report_date: date) -> DataFrame:
    """Return the purchase lines ordered but not yet received as of the report date."""
    received_on = col("received_on")
    is_outstanding = received_on.isNull() | (received_on > report_date)
    return purchases.filter((col("ordered_on") <= report_date) & is_outstanding)


def stockout_risk(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    lead_days: int = LEAD_DAYS,
) -> DataFrame:
    """Flag the products whose stock on hand alone does not cover the lead time."""
    history = STOCK_HISTORY.read(spark, data_dir)
    sales = INVOICE_LINES.read(spark, data_dir)
    return with_days_of_cover(
        stock_with_recent_sales(history, sales, report_date), lead_days
    )


def with_days_of_cover(stock_and_sales: DataFrame, lead_days: int) -> DataFrame:
    """Add ``days_cover`` at the recent sales rate, and ``at_risk`` if it is below the lead time."""
    stock, sold = col("stock"), col("units_sold")
    return stock_and_sales.withColumns(
        {
            "days_cover": SALES_DAYS * clamp_non_negative(stock) / sold,
            "at_risk": SALES_DAYS * stock < lead_days * sold,
        }
    )


def replenishment_plan(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    lead_days: int = LEAD_DAYS,
) -> DataFrame:
    """Propose order quantities so that stock and open orders cover lead-time demand."""
    tables = (STOCK_HISTORY, INVOICE_LINES, PURCHASE_LINES, ITEM_MASTER)
    history, sales, purchases, items = (table.read(spark, data_dir) for table in tables)
    stock_and_sales = stock_with_recent_sales(history, sales, report_date)
    return propose_orders(
        stock_and_sales, open_orders(purchases, report_date), items, lead_days
    )


def with_open_units(stock: DataFrame, orders: DataFrame) -> DataFrame:
    """Add ``open_units``, the total quantity on order for each series."""
    on_order = orders.groupBy(SERIES_KEY).agg(F.sum("quantity").alias("open_units"))
    return stock.join(on_order, SERIES_KEY, "left").fillna({"open_units": 0})


def packs_needed(lead_days: int, pack_size: Column | int = 1) -> Column:
    """Return lead-time demand minus stock and open orders, rounded up to whole packs."""
    # Scale by SALES_DAYS so that floating-point error cannot round an exact pack count up.
    scaled_shortfall = lead_days * col("units_sold") - SALES_DAYS * (
        col("stock") + col("open_units")
    )
    return ceil(scaled_shortfall / (SALES_DAYS * pack_size))


def propose_orders(
    stock_and_sales: DataFrame, orders: DataFrame, items: DataFrame, lead_days: int
) -> DataFrame:
    """Compute ``order_units``, in whole packs, for each series with uncovered lead-time demand."""
    pack_size = greatest("pack_size", lit(1)).cast("bigint")
    order_units = (packs_needed(lead_days, pack_size) * pack_size).alias("order_units")
    return (
        with_open_units(stock_and_sales, orders)
        .filter(packs_needed(lead_days) > 0)
        .join(items, "ItemCode", "left")
        .select(
            *SERIES_KEY,
            "supplier_code",
            "stock",
            "units_sold",
            "open_units",
            order_units,
        )
    )


def projected_stockout_dates(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    lead_days: int = LEAD_DAYS,
) -> DataFrame:
    """Project each product's stock-out date from its sales rate and open orders."""
    tables = (STOCK_HISTORY, INVOICE_LINES, PURCHASE_LINES)
    history, sales, purchases = (table.read(spark, data_dir) for table in tables)
    stock_and_sales = stock_with_recent_sales(history, sales, report_date)
    return project_balances(
        stock_and_sales, open_orders(purchases, report_date), report_date, lead_days
    )


def project_balances(
    stock_and_sales: DataFrame, orders: DataFrame, report_date: date, lead_days: int
) -> DataFrame:
    """Return the first date and the number of days with a negative balance within the lead time.

    An order arrives on its due date or, if it has none, one lead time after it was placed. Overdue
    orders arrive the day after the report date. The balance declines linearly between arrivals, so
    the zero crossing is computed directly without generating a row per day.
    """
    expected_on = coalesce("due_on", date_add("ordered_on", lead_days))
    arrival_day = greatest(datediff(expected_on, lit(report_date)), lit(1)).alias("day")
    arrivals = orders.select(*SERIES_KEY, arrival_day, "quantity").filter(
        col("day") <= lead_days
    )
    timeline = (
        union_all(
            [stock_and_sales.withColumn("day", lit(1)), arrivals], allow_missing=True
        )
        .groupBy(*SERIES_KEY, "day")
        .agg(*[F.sum(name).alias(name) for name in ("stock", "units_sold", "quantity")])
    )
    ordered_window = series_window("day")
    segments = timeline.select(
        *SERIES_KEY,
        "day",
        (lead("day", 1, lead_days + 1).over(ordered_window) - 1).alias("last_day"),
        *[
            F.sum(name).over(ordered_window).alias(name)
            for name in ("stock", "units_sold", "quantity")
        ],
    ).filter(col("units_sold").isNotNull())

    days_covered = (
        SALES_DAYS * (col("stock") + null_to_zero("quantity")) / col("units_sold")
    )
    shortage_start = greatest(
        "day", floor(clamp(days_covered, 0, lead_days)).cast("int") + 1
    )
    shortage_days = clamp_non_negative(col("last_day") - shortage_start + 1)
    stockout_day = F.min(when(shortage_days > 0, shortage_start))
    return segments.groupBy(*SERIES_KEY, "stock", "units_sold").agg(
        date_add(lit(report_date), stockout_day).alias("stockout_date"),
        F.sum(shortage_days).cast("int").alias("short_days"),
    )


def slow_moving_stock(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    idle_days: int = 120,
) -> DataFrame:
    """List stock that has never sold or has not sold for at least ``idle_days``."""
    history = STOCK_HISTORY.read(spark, data_dir)
    sales = INVOICE_LINES.read(spark, data_dir)
    in_stock = with_idle_days(
        stock_as_of(history, report_date).filter("stock > 0"), sales, report_date
    )
    return in_stock.filter(col("idle_days").isNull() | (col("idle_days") >= idle_days))


def with_idle_days(stock: DataFrame, sales: DataFrame, report_date: date) -> DataFrame:
    """Add the ``last_sold`` date and ``idle_days`` since then; both are null if never sold."""
    last_sales = (
        demand_lines(sales)
        .filter(col("sold_on") <= report_date)
        .groupBy(SERIES_KEY)
        .agg(F.max("sold_on").alias("last_sold"))
    )
    idle_days = datediff(lit(report_date), "last_sold")
    return stock.join(last_sales, SERIES_KEY, "left").withColumn("idle_days", idle_days)


def stock_ageing(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Split stock into age bands by receipt date, assuming first in, first out (FIFO)."""
    in_stock = stock_as_of(STOCK_HISTORY.read(spark, data_dir), report_date).filter(
        "stock > 0"
    )
    return age_stock(in_stock, PURCHASE_LINES.read(spark, data_dir), report_date)


def age_stock(stock: DataFrame, purchases: DataFrame, report_date: date) -> DataFrame:
    """Return units per age band, plus ``units_unmatched`` for stock with no matching receipt.

    Under FIFO the remaining units are the newest, so stock up to a given age equals receipts up to
    that age, capped at the stock on hand. This avoids sorting individual receipts.
    """
    age = datediff(lit(report_date), "received_on")
    quantity = col("quantity")
    receipt_totals = (
        purchases.filter((quantity > 0) & (col("received_on") <= report_date))
        .groupBy(SERIES_KEY)
        .agg(
            F.sum(when(age <= 90, quantity)).alias("to_90"),
            F.sum(when(age <= 180, quantity)).alias("to_180"),
            F.sum(quantity).alias("ever"),
        )
    )
    within_90d, within_180d, matched = (
        least("stock", null_to_zero(n)) for n in ("to_90", "to_180", "ever")
    )
    return stock.join(receipt_totals, SERIES_KEY, "left").select(
        *SERIES_KEY,
        "stock",
        within_90d.alias("units_0_90"),
        (within_180d - within_90d).alias("units_91_180"),
        (matched - within_180d).alias("units_over_180"),
        (col("stock") - matched).alias("units_unmatched"),
    )


def supplier_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure actual lead times per supplier, to validate the lead time assumed in planning."""
    return lead_time_statistics(PURCHASE_LINES.read(spark, data_dir))


def lead_time_statistics(purchases: DataFrame) -> DataFrame:
    """Compute each supplier's mean, median and 90th percentile lead time, and late line count.

    The percentiles are exact. They come from a histogram of lead times in days, which stays small
    regardless of how many lines a supplier has.
    """
    lead_time = datediff("received_on", "ordered_on")
    histogram = (
        purchases.filter(lead_time >= 0)
        .groupBy("supplier_code", lead_time.alias("days"))
        .agg(
            count("*").alias("lines"),
            count_if(col("received_on") > col("due_on")).alias("late"),
        )
    )
    supplier_window = Window.partitionBy("supplier_code")
    cumulative = histogram.withColumns(
        {
            "reached": F.sum("lines").over(supplier_window.orderBy("days")),
            "all_lines": F.sum("lines").over(supplier_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(
            when(col("reached") * 100 >= col("all_lines") * percent, col("days"))
        )

    return cumulative.groupBy("supplier_code").agg(
        total("lines").alias("line_count"),
        (F.sum(col("days") * col("lines")) / F.sum("lines")).alias("mean_days"),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
        total("late").alias("late_lines"),
    )

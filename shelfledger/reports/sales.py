"""Reports that combine sales and stock data."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    desc,
    lit,
    max_by,
    month,
    try_divide,
    when,
    year,
)

from shelfledger.functions.dates import month_start, week_number
from shelfledger.functions.numbers import clamp_non_negative, total
from shelfledger.operators.dedup import union_all
from shelfledger.operators.joins import asof_join_points
from shelfledger.operators.ranking import with_global_rank
from shelfledger.reports.levels import month_end_positions
from shelfledger.schema import SERIES_KEY
from shelfledger.sources.points import read_points
from shelfledger.sources.tables import INVOICE_LINES, STOCK_HISTORY

MONEY = "decimal(28,2)"


def line_revenue() -> Column:
    """Return the exact revenue of an invoice line, or null if it has no price."""
    return col("quantity") * col("unit_price")


def demand_lines(sales: DataFrame) -> DataFrame:
    """Filter to invoice lines with an item code and a positive quantity, excluding returns."""
    return sales.filter(col("ItemCode").isNotNull() & (col("quantity") > 0))


def stock_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each item's monthly sales and closing stock for the trend dashboard."""
    return monthly_trend(
        STOCK_HISTORY.read(spark, data_dir), INVOICE_LINES.read(spark, data_dir)
    )


def monthly_trend(history: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute closing stock, stock change, units sold and revenue per item and month.

    Only months with stock or sales are included. ``stock_change`` is null unless the previous
    calendar month also has a closing stock.
    """
    closing_stock = month_end_positions(history).select(
        "ItemCode", "month_start", "OnHand"
    )
    item_sales = sales.filter(col("ItemCode").isNotNull()).select(
        "ItemCode", month_start("sold_on"), "quantity", line_revenue().alias("revenue")
    )
    monthly_totals = (
        union_all([closing_stock, item_sales], allow_missing=True)
        .groupBy("ItemCode", "month_start")
        .agg(
            F.sum("OnHand").alias("closing_stock"),
            total("quantity").alias("units_sold"),
            total("revenue").cast(MONEY).alias("revenue"),
        )
    )
    month_index = year("month_start") * 12 + month("month_start")
    prev_month_window = (
        Window.partitionBy("ItemCode").orderBy(month_index).rangeBetween(-1, -1)
    )
    stock_change = col("closing_stock") - F.max("closing_stock").over(prev_month_window)
    return monthly_totals.withColumn("stock_change", stock_change).select(
        "ItemCode",
        "month_start",
        "closing_stock",
        "stock_change",
        "units_sold",
        "revenue",
    )


def stock_at_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latest stock level before each sale date and flag sales that exceed it."""
    points = read_points(spark, data_dir)
    return stock_before_sales(INVOICE_LINES.read(spark, data_dir), points)


def stock_before_sales(sales: DataFrame, points: DataFrame) -> DataFrame:
    """As-of join sales to daily points, returning one row per invoice line.

    The added columns are null if the series has no point before the sale date.
    """
    quantity = col("quantity")
    stock = col("point_value")
    return asof_join_points(sales, points, day="sold_on", row_id="line_id").select(
        "line_id",
        col("point_date").alias("stock_date"),
        stock.alias("stock_before"),
        when(stock.isNotNull(), (quantity > 0) & (quantity > stock)).alias("oversold"),
    )


def stock_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stock turnover per item, warehouse and year."""
    points = read_points(spark, data_dir)
    return yearly_turnover(points, INVOICE_LINES.read(spark, data_dir))


def yearly_turnover(points: DataFrame, sales: DataFrame) -> DataFrame:
    """Divide net units sold by mean stock for each series and year that has points.

    Negative stock is treated as 0.
    """
    yearly_stock = points.groupBy(*SERIES_KEY, year("RecordDate").alias("Year")).agg(
        count("*").alias("points"),
        avg(clamp_non_negative("OnHand")).alias("mean_stock"),
    )
    yearly_sales = sales.groupBy(*SERIES_KEY, year("sold_on").alias("Year")).agg(
        F.sum("quantity").alias("units_sold")
    )
    joined = yearly_stock.join(yearly_sales, [*SERIES_KEY, "Year"], "left").fillna(
        {"units_sold": 0}
    )
    return joined.withColumn("turns", try_divide("units_sold", "mean_stock"))


def abc_classes(
    spark: SparkSession, data_dir: str, a_share: float = 0.8, b_share: float = 0.95
) -> DataFrame:
    """Classify items as A, B or C by revenue, to prioritise stock monitoring."""
    return classify_by_revenue(INVOICE_LINES.read(spark, data_dir), a_share, b_share)


def classify_by_revenue(sales: DataFrame, a_share: float, b_share: float) -> DataFrame:
    """Rank items with positive revenue and assign their ABC classes.

    An item's class depends on the cumulative revenue share of the items ranked above it.
    """
    item_revenue = (
        sales.filter(col("ItemCode").isNotNull())
        .groupBy("ItemCode")
        .agg(F.sum(line_revenue()).cast(MONEY).alias("revenue"))
        .filter(col("revenue") > 0)
    )
    ranked = with_global_rank(
        item_revenue, [desc("revenue"), asc("ItemCode")], amount="revenue"
    )

    # Whole cents are exact as doubles, so a share on a class threshold compares equal to it.
    def to_cents(col_name: str) -> Column:
        return (col(col_name) * 100).cast("double")

    share = to_cents("amount_before") / to_cents("amount_total")
    return ranked.select(
        "ItemCode",
        "revenue",
        col("rank").alias("revenue_rank"),
        share.alias("share_before"),
        when(share < a_share, "A")
        .when(share < b_share, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def demand_smoothing(
    spark: SparkSession, data_dir: str, alpha: float = 0.2
) -> DataFrame:
    """Report each item's exponentially smoothed weekly demand as a replenishment baseline."""
    return smoothed_demand(INVOICE_LINES.read(spark, data_dir), alpha)


def smoothed_demand(sales: DataFrame, alpha: float) -> DataFrame:
    """Compute each item's smoothed demand level as of the last week with demand for any item.

    Smoothing starts at the item's first week. The recurrence
    ``level = alpha * demand + (1 - alpha) * level`` expands to a weighted sum in which the first
    week also gets the residual weight. This needs no sort and no rows for weeks without demand.
    """
    demand = demand_lines(sales)
    last_week = demand.agg(week_number(F.max("sold_on"))).scalar()
    weekly_demand = (
        demand.groupBy("ItemCode", week_number("sold_on").alias("week"))
        .agg(F.sum("quantity").alias("units"))
        .withColumn("age", last_week - col("week"))
        .withColumn("faded", col("units") * F.pow(lit(1 - alpha), "age"))
    )
    level = alpha * F.sum("faded") + (1 - alpha) * max_by("faded", "age")
    return weekly_demand.groupBy("ItemCode").agg(
        (F.max("age") + 1).cast("int").alias("weeks"), level.alias("weekly_demand")
    )

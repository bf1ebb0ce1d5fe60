"""Reorder points and safety stock, accounting for demand and lead-time variability."""

from datetime import date
from statistics import NormalDist

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, datediff, sqrt, var_pop

from shelfledger.functions.numbers import clamp_non_negative
from shelfledger.reports.planning import (
    LEAD_DAYS,
    REPORT_DATE,
    SALES_DAYS,
    recent_sales,
)
from shelfledger.reports.sales import demand_lines
from shelfledger.schema import SERIES_KEY
from shelfledger.sources.tables import INVOICE_LINES, PURCHASE_LINES


def reorder_points(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    service_level: float = 0.95,
) -> DataFrame:
    """Compute each product's reorder point, measured as stock plus open orders.

    Ordering at this level avoids a stock-out before delivery with probability ``service_level``.
    """
    demand = daily_demand(INVOICE_LINES.read(spark, data_dir), report_date)
    lead_times = item_lead_times(PURCHASE_LINES.read(spark, data_dir), report_date)
    return with_safety_stock(demand, lead_times, service_level)


def daily_demand(sales: DataFrame, report_date: date) -> DataFrame:
    """Compute the mean and variance of recent daily demand per series, including zero-sales days."""
    daily_totals = (
        demand_lines(recent_sales(sales, report_date))
        .filter(col("WhsCode").isNotNull())
        .groupBy(*SERIES_KEY, "sold_on")
        .agg(F.sum("quantity").alias("units"))
    )
    mean = F.sum("units") / SALES_DAYS
    variance = clamp_non_negative(
        F.sum(F.pow("units", 2)) / SALES_DAYS - F.pow(mean, 2)
    )
    return daily_totals.groupBy(SERIES_KEY).agg(
        mean.alias("daily_demand"), variance.alias("demand_variance")
    )


def item_lead_times(purchases: DataFrame, report_date: date) -> DataFrame:
    """Compute the mean and variance of each item's lead time in days, as of the report date."""
    lead_time = datediff("received_on", "ordered_on")
    return (
        purchases.filter((lead_time >= 0) & (col("received_on") <= report_date))
        .groupBy("ItemCode")
        .agg(
            avg(lead_time).alias("lead_days"), var_pop(lead_time).alias("lead_variance")
        )
    )


def with_safety_stock(
    demand: DataFrame, lead_times: DataFrame, service_level: float
) -> DataFrame:
    """Add ``safety_stock`` and ``reorder_point``, assuming normally distributed lead-time demand.

    Items with no deliveries yet default to the planning lead time.
    """
    demand_rate = col("daily_demand")
    lead_days = col("lead_days")
    stddev = sqrt(
        lead_days * col("demand_variance")
        + F.pow(demand_rate, 2) * col("lead_variance")
    )
    safety_stock = (NormalDist().inv_cdf(service_level) * stddev).alias("safety_stock")
    return (
        demand.join(lead_times, "ItemCode", "left")
        .fillna({"lead_days": LEAD_DAYS, "lead_variance": 0})
        .select(*SERIES_KEY, demand_rate, lead_days, safety_stock)
        .withColumn("reorder_point", demand_rate * lead_days + col("safety_stock"))
    )

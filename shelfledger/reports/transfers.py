"""Propose transfers between warehouses, which cover shortages faster than importing stock."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, last, lead, least, when

from shelfledger.functions.numbers import clamp_non_negative
from shelfledger.reports import planning
from shelfledger.reports.planning import LEAD_DAYS, REPORT_DATE
from shelfledger.schema import SERIES_KEY
from shelfledger.sources.tables import INVOICE_LINES, PURCHASE_LINES, STOCK_HISTORY


def transfer_proposals(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    lead_days: int = LEAD_DAYS,
) -> DataFrame:
    """Propose transfers from warehouses with a surplus to those with a projected shortage."""
    tables = (STOCK_HISTORY, INVOICE_LINES, PURCHASE_LINES)
    history, sales, purchases = (table.read(spark, data_dir) for table in tables)
    return allocate_surpluses(
        spare_units(history, sales, purchases, report_date, lead_days)
    )


def spare_units(
    history: DataFrame,
    sales: DataFrame,
    purchases: DataFrame,
    report_date: date,
    lead_days: int,
) -> DataFrame:
    """Compute each series' surplus over the lead time as ``spare``, in whole units.

    A negative value is a shortage. Open orders reduce a shortage, but only stock on hand can be
    transferred.
    """
    units_sold = planning.units_sold(sales, report_date)
    stock = planning.stock_as_of(history, report_date).join(
        units_sold, SERIES_KEY, "left"
    )
    positions = planning.with_open_units(
        stock, planning.open_orders(purchases, report_date)
    )
    surplus = least(
        -planning.packs_needed(lead_days), floor(clamp_non_negative("stock"))
    )
    return positions.fillna({"units_sold": 0}).select(
        *SERIES_KEY, surplus.alias("spare")
    )


def allocate_surpluses(positions: DataFrame) -> DataFrame:
    """Compute the ``units`` to transfer per item and route, filling the largest shortage first.

    An item's surpluses and shortages each get a running total, in descending order of size. Each
    interval between consecutive values of the merged totals is one transfer. An item therefore has
    fewer transfers than warehouses, and sources and destinations are never cross joined.
    """
    quantity = F.abs("spare")
    is_surplus = col("spare") > 0
    item_window = Window.partitionBy("ItemCode")

    def cumsum_if(condition: Column) -> Column:
        return F.sum(when(condition, quantity)).over(
            item_window.orderBy(quantity.desc(), "WhsCode")
        )

    boundaries = (
        positions.filter(quantity > 0)
        .withColumn(
            "end",
            when(is_surplus, cumsum_if(is_surplus)).otherwise(cumsum_if(~is_surplus)),
        )
        .groupBy("ItemCode", "end")
        .agg(
            F.max(when(is_surplus, col("WhsCode"))).alias("giver"),
            F.max(when(~is_surplus, col("WhsCode"))).alias("taker"),
        )
    )
    desc_window = item_window.orderBy(desc("end"))
    return boundaries.select(
        "ItemCode",
        last("giver", ignorenulls=True).over(desc_window).alias("from_warehouse"),
        last("taker", ignorenulls=True).over(desc_window).alias("to_warehouse"),
        (col("end") - lead("end", 1, 0).over(desc_window)).alias("units"),
    ).dropna()

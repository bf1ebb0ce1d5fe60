"""Audit of the purchase order lines used for replenishment planning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, least

from shelfledger.schema import SERIES_KEY
from shelfledger.sources.tables import PURCHASE_LINES

# Lines that match on all of these columns are treated as duplicates of one order.
ORDER_KEY = [*SERIES_KEY, "supplier_code", "ordered_on", "quantity"]


def duplicate_open_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders entered more than once, whose open duplicates can mask an upcoming shortage."""
    return count_surplus_open_lines(PURCHASE_LINES.read(spark, data_dir))


def count_surplus_open_lines(purchases: DataFrame) -> DataFrame:
    """Return each order's ``surplus_lines`` and ``surplus_units``, which will never be received.

    If any line of an order has been received, all of its open lines are surplus. Otherwise, all
    but one are.
    """
    line_count = count("*")
    surplus_count = least(count_if(col("received_on").isNull()), line_count - 1)
    orders = purchases.groupBy(ORDER_KEY).agg(
        F.min("po_line_id").alias("first_line_id"),
        line_count.alias("line_count"),
        surplus_count.alias("surplus_lines"),
        (surplus_count * col("quantity")).alias("surplus_units"),
    )
    return orders.filter(col("surplus_lines") > 0)

"""Audit of the delay between a stock count and its log entry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff

from shelfledger.functions.dates import month_start
from shelfledger.operators.cleaning import parse_raw_columns
from shelfledger.sources.tables import STOCK_LOGS


def logging_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report logging delays per warehouse, showing how long late data can alter a day's history."""
    return count_delays(STOCK_LOGS.read(spark, data_dir))


def count_delays(logs: DataFrame) -> DataFrame:
    """Count dated log entries per warehouse and month logged, bucketed by delay in days.

    ``postdated`` entries have a record date after the day they were logged, so it must be wrong.
    """
    logged_on = col("logged_at").cast("date")
    days_late = datediff(logged_on, "RecordDate").alias("delay")
    entries = parse_raw_columns(logs).select(
        "log_id", "WhsCode", month_start(logged_on), days_late
    )
    delay = col("delay")
    monthly_counts = (
        entries.filter(col("WhsCode").isNotNull())
        .distinct()
        .groupBy("WhsCode", "month_start")
        .agg(
            count(delay).alias("entries"),
            count_if(delay < 0).alias("postdated"),
            count_if(delay == 0).alias("same_day"),
            count_if(delay.between(1, 7)).alias("within_week"),
            count_if(delay > 7).alias("later"),
            F.max(delay).alias("longest_days"),
        )
    )
    return monthly_counts.filter(col("entries") > 0)

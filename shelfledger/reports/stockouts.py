"""Reports on past stock-outs and the resulting lost sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff

from shelfledger.functions.numbers import null_to_zero
from shelfledger.operators.dedup import union_all
from shelfledger.operators.series import day_range_window, find_runs
from shelfledger.reports.sales import demand_lines, line_revenue
from shelfledger.schema import SERIES_KEY
from shelfledger.sources.points import read_points
from shelfledger.sources.tables import INVOICE_LINES


def stockout_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each stock-out period per item and warehouse, with its restock date."""
    return find_stockout_episodes(read_points(spark, data_dir))


def find_stockout_episodes(points: DataFrame) -> DataFrame:
    """Find runs of points with stock at or below 0. Missing days do not start or end a run."""
    return (
        find_runs(points, col("OnHand") <= 0)
        .filter("state")
        .select(
            *SERIES_KEY,
            "first_date",
            "last_date",
            col("next_date").alias("restocked_on"),
            "points",
            (datediff("last_date", "first_date") + 1).alias("days_out"),
        )
    )


def lost_sales_estimate(
    spark: SparkSession, data_dir: str, prior_days: int = 28
) -> DataFrame:
    """Estimate the units and revenue lost in each stock-out."""
    episodes = stockout_episodes(spark, data_dir)
    return estimate_episode_losses(
        episodes, INVOICE_LINES.read(spark, data_dir), prior_days
    )


def estimate_episode_losses(
    episodes: DataFrame, sales: DataFrame, prior_days: int
) -> DataFrame:
    """Extrapolate the sales rate of the ``prior_days`` before each episode over its duration.

    Episodes are unioned with the series' daily sales and get their totals from a trailing window,
    which avoids a range join between episodes and sales.
    """
    daily_sales = (
        demand_lines(sales)
        .groupBy(*SERIES_KEY, col("sold_on").alias("RecordDate"))
        .agg(
            F.sum("quantity").alias("units"),
            F.sum(line_revenue()).cast("double").alias("money"),
        )
    )
    starts = episodes.select(
        *SERIES_KEY, col("first_date").alias("RecordDate"), "days_out"
    )
    lookback_window = day_range_window(-prior_days, -1)
    return (
        union_all([starts, daily_sales], allow_missing=True)
        .withColumns(
            {
                c: null_to_zero(F.sum(c).over(lookback_window))
                for c in ("units", "money")
            }
        )
        .filter(col("days_out").isNotNull())
        .select(
            *SERIES_KEY,
            col("RecordDate").alias("first_date"),
            "days_out",
            col("units").alias("prior_units"),
            (col("units") * col("days_out") / prior_days).alias("lost_units"),
            (col("money") * col("days_out") / prior_days).alias("lost_revenue"),
        )
    )

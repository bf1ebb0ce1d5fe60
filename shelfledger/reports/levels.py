"""Reports on stock level trends, derived from the stock history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    lead,
    least,
    lit,
    posexplode,
    regr_slope,
    row_number,
    sequence,
    struct,
    try_divide,
    unix_date,
    when,
)

from shelfledger.functions.dates import month_start
from shelfledger.functions.numbers import finite_or_zero, clamp_non_negative
from shelfledger.operators.dedup import deduplicate_by_key
from shelfledger.operators.series import (
    date_window,
    day_range_window,
    fill_calendar,
    find_runs,
    filter_valid_records,
    with_previous_point,
)
from shelfledger.schema import KEY, SERIES_KEY
from shelfledger.sources.points import read_points
from shelfledger.sources.tables import ITEM_MASTER, STOCK_HISTORY, WAREHOUSE_MASTER

UNKNOWN = "unknown"


def compact_unchanged_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the daily history into intervals of constant stock level."""
    intervals = find_runs(read_points(spark, data_dir), col("OnHand"))
    level = col("state").alias("OnHand")
    return intervals.select(
        *SERIES_KEY, "first_date", "last_date", "next_date", level, "points"
    )


def rolling_stock_levels(
    spark: SparkSession, data_dir: str, days: int = 28
) -> DataFrame:
    """Compute the rolling mean, minimum and maximum of each series, for trend charts."""
    return rolling_levels(read_points(spark, data_dir), days)


def rolling_levels(points: DataFrame, days: int) -> DataFrame:
    """Add statistics over a trailing window of ``days`` calendar days, including the current one."""
    trailing_window = day_range_window(1 - days, 0)
    return points.withColumns(
        {
            "points": count("*").over(trailing_window).cast("int"),
            "mean_stock": avg("OnHand").over(trailing_window),
            "min_stock": F.min("OnHand").over(trailing_window),
            "max_stock": F.max("OnHand").over(trailing_window),
        }
    )


def daily_stock_totals(
    spark: SparkSession, data_dir: str, max_age_days: int = 7
) -> DataFrame:
    """Return each warehouse's daily stock total, forward-filled over weekends and gaps."""
    return forward_filled_totals(read_points(spark, data_dir), max_age_days)


def forward_filled_totals(points: DataFrame, max_age_days: int) -> DataFrame:
    """Compute daily totals for each warehouse, from its first record to its last.

    Each value is forward-filled until the next record in its series, for at most ``max_age_days``
    after its own date. ``carried`` is the number of items with a forward-filled value.
    """
    day_before_next = date_sub(lead("RecordDate").over(date_window()), 1)
    totals = (
        points.withColumn(
            "until", least(day_before_next, date_add("RecordDate", max_age_days))
        )
        .select("WhsCode", "OnHand", posexplode(sequence("RecordDate", "until")))
        .toDF("WhsCode", "OnHand", "age", "RecordDate")
        .groupBy("WhsCode", "RecordDate")
        .agg(
            count("*").alias("item_count"),
            count_if(col("age") > 0).alias("carried"),
            F.sum("OnHand").alias("total_stock"),
        )
    )
    observed_date = when(col("carried") < col("item_count"), col("RecordDate"))
    return (
        fill_calendar(totals, ["WhsCode"])
        .withColumn(
            "last_recorded", F.max(observed_date).over(Window.partitionBy("WhsCode"))
        )
        .filter(col("RecordDate") <= col("last_recorded"))
        .drop("last_recorded")
    )


def top_stock_moves(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """List the items whose stock changed most in each warehouse and month."""
    return largest_moves(STOCK_HISTORY.read(spark, data_dir), top)


def largest_moves(history: DataFrame, top: int) -> DataFrame:
    """Return the ``top`` items per warehouse and month by absolute opening-to-closing change.

    Only each series' opening and closing values per month are shuffled. Each task then emits just
    its local ``top`` rows per group, so a large warehouse is never collected into one partition.
    """
    epoch_day = unix_date("RecordDate")
    monthly_changes = (
        filter_valid_records(history)
        .groupBy(*SERIES_KEY, month_start("RecordDate"))
        .agg(
            F.max(struct(-epoch_day, "OnHand"))["OnHand"].alias("opening"),
            F.max(struct(epoch_day, "OnHand"))["OnHand"].alias("closing"),
        )
        .withColumn("stock_change", col("closing") - col("opening"))
        .filter(col("stock_change") != 0)
    )
    group_keys = ["WhsCode", "month_start"]
    rank_window = Window.partitionBy(group_keys).orderBy(
        F.abs("stock_change").desc(), "ItemCode"
    )
    rank = row_number().over(rank_window).alias("move_rank")
    ranked = monthly_changes.select(
        *group_keys, rank, "ItemCode", "opening", "closing", "stock_change"
    )
    return ranked.filter(col("move_rank") <= top)


def depletion_trend(
    spark: SparkSession, data_dir: str, min_points: int = 5
) -> DataFrame:
    """Estimate each series' depletion rate since its last increase, to forecast stock-outs."""
    return fit_depletion(read_points(spark, data_dir), min_points)


def fit_depletion(points: DataFrame, min_points: int) -> DataFrame:
    """Fit a least-squares slope to each series since its last increase, and derive ``days_left``.

    Segments that are flat or have fewer than ``min_points`` points are excluded.
    """
    is_segment_start = col("prev_value").isNull() | (col("OnHand") > col("prev_value"))
    last_start = F.max(when(is_segment_start, col("RecordDate"))).over(
        Window.partitionBy(SERIES_KEY)
    )
    segments = (
        with_previous_point(points)
        .withColumn("since", last_start)
        .filter(col("RecordDate") >= col("since"))
        .groupBy(*SERIES_KEY, "since")
        .agg(
            count("*").alias("points"),
            F.max("OnHand").alias("opening"),
            F.min("OnHand").alias("stock"),
            regr_slope("OnHand", datediff("RecordDate", "since")).alias(
                "units_per_day"
            ),
        )
    )
    declining = segments.filter(
        (col("points") >= min_points) & (col("stock") < col("opening"))
    )
    days_left = try_divide(clamp_non_negative("stock"), F.abs("units_per_day"))
    return declining.withColumn("days_left", days_left).drop("opening")


def month_end_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-end stock value by area and item group, with subtotals."""
    tables = (STOCK_HISTORY, ITEM_MASTER, WAREHOUSE_MASTER)
    return value_positions(*(table.read(spark, data_dir) for table in tables))


def month_end_positions(history: DataFrame) -> DataFrame:
    """Return the latest valid record per series and month; a missing ``price`` defaults to 0."""
    price = finite_or_zero(col("AvgPrice")).alias("price")
    records = filter_valid_records(history).select(
        *KEY, month_start("RecordDate"), "OnHand", price
    )
    return deduplicate_by_key(
        records, [*SERIES_KEY, "month_start"], ["RecordDate", "OnHand", "price"]
    )


def value_positions(
    history: DataFrame, items: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """Roll up month-end positions, units and value by month, area and item group.

    Subtotal rows have a null group or area. Missing master data is reported as ``unknown``.
    """
    measures = {
        "positions": lit(1),
        "units": col("OnHand"),
        "stock_value": col("OnHand") * col("price"),
    }
    sums = [F.sum(name).alias(name) for name in measures]
    # Pre-aggregate so the warehouse join handles one row per warehouse, month and item group.
    details = (
        month_end_positions(history)
        .withColumns(measures)
        .join(items.select("ItemCode", "item_group"), "ItemCode", "left")
        .groupBy("month_start", "WhsCode", "item_group")
        .agg(*sums)
        .join(warehouses.select("WhsCode", "area"), "WhsCode", "left")
        .fillna(UNKNOWN, ["area", "item_group"])
    )
    dimensions = ["month_start", "area", "item_group"]
    return details.groupingSets(
        [dimensions, dimensions[:2], dimensions[:1]], *dimensions
    ).agg(*sums)

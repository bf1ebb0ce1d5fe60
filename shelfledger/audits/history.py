"""Audits of the captured history: completeness checks, conflict detection and sampling."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    row_number,
    sort_array,
    xxhash64,
)

from shelfledger.functions.dates import is_weekday, month_start, weekdays_between
from shelfledger.functions.literals import create_literal_df
from shelfledger.functions.numbers import is_finite, total
from shelfledger.operators.quality import column_profile
from shelfledger.operators.series import fill_calendar, consecutive_pairs
from shelfledger.schema import KEY, SERIES_KEY
from shelfledger.sources.parquet import read_captured_years
from shelfledger.sources.points import read_points
from shelfledger.sources.tables import STOCK_HISTORY

# 2**14 HyperLogLog registers give a standard error of about 0.8%.
SKETCH_BITS = 14


def history_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column per folder to detect missing data and changes in coverage."""
    return column_profile(STOCK_HISTORY.read(spark, data_dir), "folder")


def approx_coverage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct items, warehouses and keys, as a cheap check on a very large history."""
    return estimate_coverage(STOCK_HISTORY.read(spark, data_dir))


def estimate_coverage(history: DataFrame) -> DataFrame:
    """Return exact row counts and approximate distinct counts per ``folder`` and overall.

    The grand total row has a null folder and merges the per-folder sketches to avoid a second scan.
    """
    metrics = {
        "approx_items": ["ItemCode"],
        "approx_warehouses": ["WhsCode"],
        "approx_keys": KEY,
    }
    folder_sketches = history.groupBy("folder").agg(
        count("*").alias("row_count"),
        *[
            hll_sketch_agg(xxhash64(*cols), SKETCH_BITS).alias(n)
            for n, cols in metrics.items()
        ],
    )
    rollup_keys = array_distinct(array("folder", lit(None)))
    rollup_rows = folder_sketches.withColumn("folder", explode(rollup_keys))
    # This placeholder guarantees a grand total row even when there are no folders.
    total_placeholder = create_literal_df(
        history.sparkSession, [(None,)], "folder string"
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in metrics
    ]
    return (
        rollup_rows.unionByName(total_placeholder, allowMissingColumns=True)
        .groupBy("folder")
        .agg(total("row_count").alias("row_count"), *estimates)
    )


def merge_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report keys with conflicting values in the yearly folders, which merging would hide."""
    return find_conflicting_keys(read_captured_years(spark, data_dir))


def find_conflicting_keys(history: DataFrame) -> DataFrame:
    """Return the range, row count and folders of each key with multiple distinct finite values."""
    per_key = (
        history.filter(is_finite(col("OnHand")))
        .groupBy(KEY)
        .agg(
            F.min("OnHand").alias("lowest"),
            F.max("OnHand").alias("highest"),
            count("*").alias("row_count"),
            sort_array(collect_set("folder")).alias("folders"),
        )
    )
    return per_key.filter(col("lowest") < col("highest"))


def missing_record_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ranges of weekdays on which an item's stock was not recorded."""
    return find_weekday_gaps(read_points(spark, data_dir))


def find_weekday_gaps(points: DataFrame) -> DataFrame:
    """Return consecutive points with at least one weekday (Monday to Friday) between them."""
    gaps = consecutive_pairs(points).select(
        *SERIES_KEY,
        col("prev_date").alias("last_seen"),
        col("RecordDate").alias("next_seen"),
        weekdays_between("prev_date", "RecordDate").alias("missing_weekdays"),
    )
    return gaps.filter(col("missing_weekdays") > 0)


def daily_coverage_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect weekdays on which all or most of a warehouse's records are missing."""
    return coverage_by_day(read_points(spark, data_dir))


def coverage_by_day(points: DataFrame, lookback_days: int = 5) -> DataFrame:
    """Count items recorded per warehouse and weekday, including weekdays with no records.

    ``is_drop`` flags counts below half the maximum of the previous ``lookback_days`` weekdays.
    """
    counts = points.groupBy("WhsCode", "RecordDate").agg(count("*").alias("item_count"))
    lookback = (
        Window.partitionBy("WhsCode")
        .orderBy("RecordDate")
        .rowsBetween(-lookback_days, -1)
    )
    is_drop = coalesce(col("item_count") * 2 < col("usual_count"), lit(False))
    return (
        fill_calendar(counts, ["WhsCode"])
        .filter(is_weekday("RecordDate"))
        .withColumn("usual_count", F.max("item_count").over(lookback))
        .withColumn("is_drop", is_drop)
    )


def audit_sample(
    spark: SparkSession, data_dir: str, size: int = 10, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of records, stratified by warehouse and month."""
    return sample_per_month(read_points(spark, data_dir), size, seed)


def sample_per_month(points: DataFrame, size: int, seed: int) -> DataFrame:
    """Return the ``size`` points with the lowest key hashes per warehouse and month.

    The sample depends only on the keys and the seed. Each task shuffles only its local top ``size``
    rows per group, so the largest warehouse is never shuffled in full to a single partition.
    """
    hashed = points.select(
        "*", month_start("RecordDate"), xxhash64(lit(seed), *KEY).alias("lot")
    )
    window = Window.partitionBy("WhsCode", "month_start").orderBy(
        "lot", "ItemCode", "RecordDate"
    )
    sampled = hashed.withColumn("place", row_number().over(window)).filter(
        col("place") <= size
    )
    return sampled.select(points.columns)

"""Audits of mistyped, overused and retired item codes."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_distinct,
    inline,
    lit,
    spark_partition_id,
)

from shelfledger.functions.text import without_spaces
from shelfledger.operators.chains import final_successors
from shelfledger.operators.near_match import near_matches
from shelfledger.sources.tables import ITEM_MASTER, STOCK_LOGS

# Pre-merge sketches into this many groups so no single task merges one sketch per input split.
MERGE_GROUPS = 256


def unknown_item_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logged item codes missing from the item master and suggest corrections."""
    return suggest_codes(
        STOCK_LOGS.read(spark, data_dir), ITEM_MASTER.read(spark, data_dir)
    )


def suggest_codes(logs: DataFrame, items: DataFrame) -> DataFrame:
    """Return each unknown code with its ``log_count`` and the master codes within one edit."""
    entries = logs.select(without_spaces("ItemCode").alias("ItemCode"), "log_id")
    code_counts = (
        entries.filter(col("ItemCode") != "")
        .groupBy("ItemCode")
        .agg(count_distinct("log_id").alias("log_count"))
    )
    return near_matches(
        code_counts.join(items, "ItemCode", "left_anti"), items, "ItemCode"
    )


def approx_frequent_items(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find heavy hitters among the logged item codes, such as catch-all codes."""
    logs = STOCK_LOGS.read(spark, data_dir).filter(col("ItemCode").isNotNull())
    codes = logs.select(without_spaces("ItemCode").alias("ItemCode"))
    return find_frequent_values(codes, "ItemCode", min_share)


def find_frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return all values whose share of rows exceeds ``min_share``, and none below half of it.

    Builds fixed-size frequent-items sketches in one scan, so raw values are never shuffled. The
    sketches are sized to keep the error of ``approx_rows`` under a tenth of ``min_share``.
    """
    max_tracked = lit(math.ceil(40 / min_share))
    k = lit(math.ceil(2 / min_share))
    partial_sketches = (
        df.select(column, (spark_partition_id() % MERGE_GROUPS).alias("merge_group"))
        .groupBy("merge_group")
        .agg(
            call_function("approx_top_k_accumulate", col(column), max_tracked).alias(
                "sketch"
            ),
            count("*").alias("rows"),
        )
    )
    # Group by a constant so empty partitions emit nothing; an empty sketch cannot be merged.
    merged = partial_sketches.groupBy(lit("all")).agg(
        call_function("approx_top_k_combine", col("sketch"), max_tracked).alias(
            "sketch"
        ),
        F.sum("rows").alias("rows"),
    )
    top_k = call_function("approx_top_k_estimate", col("sketch"), k)
    return (
        merged.select("rows", inline(top_k))
        .filter(col("count") > 0.75 * min_share * col("rows"))
        .select(col("item").alias(column), col("count").alias("approx_rows"))
    )


def item_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each item to its final successor code, so history can be joined across years."""
    return final_successors(ITEM_MASTER.read(spark, data_dir))

"""Run window operations over ordered groups of any size using range partitioning.

Fixed time or date buckets cannot split skewed data that falls into a single bucket. Range
boundaries adapt to the data distribution, so they can.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lead,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from shelfledger.workspace import truncate_lineage

# Ranges are hash-partitioned across tasks, so each task needs several to balance the load.
RANGES_PER_TASK = 4


def with_range_id(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add a ``range_no`` that increases with ``order_by`` and identifies similarly sized ranges.

    The range boundaries are sampled, so materialize the result before reusing it.
    """
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = df.repartitionByRange(shuffle_partitions * RANGES_PER_TASK, *order_by)
    return partitioned.withColumn("range_no", spark_partition_id())


def with_previous_non_null(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    value: Column,
    last_copy_by: str | None = None,
) -> DataFrame:
    """Add ``output_col``, the last non-null ``value`` among the preceding rows of each group.

    ``keys`` must not be null. Each range is processed independently, and only its last value is
    carried forward.

    If ``last_copy_by`` is set, duplicates on ``keys`` and ``order_by`` are sorted by that column
    and only the last is kept. Duplicates share a range, so this needs no extra shuffle.
    """
    sort_cols = [*order_by, last_copy_by] if last_copy_by else order_by
    partitioned = truncate_lineage(
        with_range_id(df.withColumn(output_col, value), [*keys, *order_by])
    )
    previous = expr(f"lag({output_col}) IGNORE NULLS")
    sort_key = when(col(output_col).isNotNull(), struct(*sort_cols))
    # Only a group continuing from an earlier range has a carry-over: at most one row per range.
    carry_over = (
        partitioned.groupBy(*keys, "range_no")
        .agg(max_by(output_col, sort_key).alias(output_col))
        .withColumn(
            "handed_on", previous.over(Window.partitionBy(*keys).orderBy("range_no"))
        )
        .filter(col("handed_on").isNotNull())
        .drop(output_col)
    )
    range_window = Window.partitionBy(*keys, "range_no").orderBy(*sort_cols)
    lagged = partitioned.withColumn(output_col, previous.over(range_window))
    if last_copy_by:
        dedup_cols = ["range_no", *order_by]
        next_key = struct(
            *[lead(column).over(range_window).alias(column) for column in dedup_cols]
        )
        lagged = lagged.withColumn("is_last", next_key != struct(*dedup_cols)).filter(
            "is_last"
        )
    joined = lagged.join(broadcast(carry_over), [*keys, "range_no"], "left")
    return joined.select(
        *df.columns, coalesce(output_col, "handed_on").alias(output_col)
    )

"""Partition large tables by row count to keep per-task memory constant.

Spark sizes tasks by compressed bytes. A stock row takes about ten bytes compressed, but hundreds in
a task's hash tables and sort buffers, and grouping by day barely reduces the row count.
"""

from collections.abc import Callable, Sequence
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, expr, lit, pmod, xxhash64

Transform = Callable[[DataFrame], DataFrame]

ROWS_PER_TASK = 800_000

# Minimum row count that justifies a separate task or output file.
MIN_ROWS_PER_TASK = 40_000

# Groups are counted in this many hash buckets, which bounds the aggregation state and result size.
SLOTS = 16_384

# A bucket is skewed if it exceeds both this row count and this multiple of the mean bucket size.
FLOOD_ROWS = 10_000
SKEW_FACTOR = 8

# An aggregation justifies an extra shuffle if it reduces the row count by more than this factor.
REDUCTION_FACTOR = 2


class SkewSplit(NamedTuple):
    """A table's non-skewed groups (``calm``), their row count and any skewed ones (``flooded``)."""

    calm: DataFrame
    calm_rows: int
    flooded: DataFrame | None


def spread(rows: DataFrame, keys: Sequence[str], num_rows: int) -> DataFrame:
    """Repartition approximately ``num_rows`` rows by ``keys``, which must not be skewed.

    Subsequent aggregations and windows that include ``keys`` need no further shuffle.
    """
    spark = rows.sparkSession
    cores = spark.sparkContext.defaultParallelism
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if num_rows <= cores * ROWS_PER_TASK:
        # Coalesce small partitions only if the session has AQE partition coalescing enabled.
        if (
            spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled").lower()
            == "false"
        ):
            return rows.repartition(max(cores, shuffle_partitions), *keys)
        return rows.repartition(min(cores, num_rows // MIN_ROWS_PER_TASK + 1), *keys)
    num_partitions = cores * ceil(num_rows / (cores * ROWS_PER_TASK))
    # Spark eliminates a shuffle identical to the previous one, whose partitions it may coalesce.
    if num_partitions == shuffle_partitions:
        num_partitions += cores
    return rows.repartition(num_partitions, *keys)


def repartition_sorted(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], min_rows: int
) -> DataFrame:
    """Repartition at least ``min_rows`` rows by ``keys``, presorted for better shuffle compression.

    Spark would coalesce more of the smaller partitions into each task, so the partition count is
    pinned to the session setting. Inputs that may be too small for that many tasks are
    repartitioned without sorting.
    """
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if min_rows < shuffle_partitions * MIN_ROWS_PER_TASK:
        return rows.repartition(*keys)
    return rows.sortWithinPartitions(*keys, *order_by).repartition(
        shuffle_partitions, *keys
    )


def split_skewed_groups(rows: DataFrame, keys: Sequence[str]) -> SkewSplit:
    """Separate skewed groups from the rest using one scan of ``keys``. Groups stay intact."""
    bucket = pmod(xxhash64(*keys), lit(SLOTS))
    counts = dict(rows.groupBy(bucket).count().collect())
    threshold = max(FLOOD_ROWS, SKEW_FACTOR * sum(counts.values()) / SLOTS)
    non_skewed_count = sum(count for count in counts.values() if count <= threshold)
    if skewed_ids := [
        bucket_id for bucket_id, count in counts.items() if count > threshold
    ]:
        return SkewSplit(
            rows.filter(~bucket.isin(skewed_ids)),
            non_skewed_count,
            rows.filter(bucket.isin(skewed_ids)),
        )
    return SkewSplit(rows, non_skewed_count, None)


def group_sizes(column: str) -> list[Column]:
    """Return aggregates for a column's non-null count ``n_rows`` and approximate ``n_distinct``."""
    distinct_count = approx_count_distinct(column, 0.2)
    return [F.count(column).alias("n_rows"), distinct_count.alias("n_distinct")]


def split_reducible_groups(
    rows: DataFrame, keys: Sequence[str], sizes: DataFrame
) -> SkewSplit:
    """Separate the groups that aggregation would reduce significantly. Groups stay intact.

    ``sizes`` contains the ``keys`` and `group_sizes` of each group.
    """
    bucket_sql = f"pmod(xxhash64({', '.join(keys)}), {SLOTS})"
    counts = (
        sizes.groupBy(expr(bucket_sql))
        .agg(F.sum("n_rows"), F.sum("n_distinct"))
        .collect()
    )
    reducible_ids = {
        bucket_id
        for bucket_id, count, distinct in counts
        if count > REDUCTION_FACTOR * distinct
    }
    remaining_count = sum(
        count for bucket_id, count, _ in counts if bucket_id not in reducible_ids
    )
    if not reducible_ids:
        return SkewSplit(rows, remaining_count, None)
    is_reducible = expr(
        f"{bucket_sql} IN ({', '.join(map(str, sorted(reducible_ids)))})"
    )
    return SkewSplit(
        rows.filter(~is_reducible), remaining_count, rows.filter(is_reducible)
    )


def reduce_skewed_groups(
    rows: DataFrame, keys: Sequence[str], reducer: Transform
) -> DataFrame:
    """Apply ``reducer`` to the skewed groups and pass all other rows through without a shuffle.

    Intended for a pre-aggregation that only protects a later step from skew and would otherwise
    shuffle every row. ``rows`` is scanned up to three times, so it should be file-backed.
    """
    non_skewed, _, skewed = split_skewed_groups(rows, keys)
    return non_skewed if skewed is None else non_skewed.unionByName(reducer(skewed))


def transform_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Transform,
    skew_transform: Transform | None = None,
) -> DataFrame:
    """Apply a ``transform`` that handles each ``keys`` group independently, in small partitions.

    Non-skewed groups are first repartitioned with `spread`. Skewed groups go directly to
    ``transform``, or ``skew_transform`` if given, so that its first aggregation reduces them before
    any shuffle. ``rows`` is scanned up to three times, so it should be file-backed.
    """
    non_skewed, non_skewed_count, skewed = split_skewed_groups(rows, keys)
    result = transform(spread(non_skewed, keys, non_skewed_count))
    return (
        result
        if skewed is None
        else result.unionByName((skew_transform or transform)(skewed))
    )

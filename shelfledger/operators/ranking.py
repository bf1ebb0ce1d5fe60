"""Rank rows globally without moving them to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import get, lit, row_number, spark_partition_id

from shelfledger.functions.literals import array_literal
from shelfledger.functions.numbers import null_to_zero, total
from shelfledger.workspace import truncate_lineage


def with_global_rank(
    df: DataFrame, order_by: Sequence[Column], amount: str | None = None
) -> DataFrame:
    """Add a 1-based ``rank`` column according to ``order_by``, which must have no ties.

    If ``amount`` is set, also add ``amount_before``, that column's cumulative sum over all
    preceding rows, and ``amount_total``.

    Rows are range-partitioned and numbered within each partition. Only one count and one sum per
    partition are collected, to compute the offsets. The partitions are materialized first because
    their boundaries are sampled and would change if recomputed.
    """
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "range_no", spark_partition_id()
    )
    partitioned = truncate_lineage(partitioned)
    summary = partitioned.groupBy("range_no").agg(F.count("*"), total(amount or lit(0)))
    stats = {
        range_no: (count, subtotal) for range_no, count, subtotal in summary.collect()
    }
    counts, subtotals = zip(
        *(stats.get(i, (0, 0)) for i in range(max(stats, default=0) + 1))
    )

    def get_offset(values: Sequence, data_type: str) -> Column:
        prefix_sums = array_literal(map(str, accumulate(values, initial=0)), "string")
        return get(prefix_sums.cast(f"array<{data_type}>"), "range_no")

    range_window = Window.partitionBy("range_no").orderBy(*order_by)
    new_columns = {
        "rank": get_offset(counts, "bigint") + row_number().over(range_window)
    }
    if amount:
        sum_type = summary.dtypes[-1][1]
        preceding_sum = F.sum(amount).over(
            range_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        new_columns["amount_before"] = get_offset(subtotals, sum_type) + null_to_zero(
            preceding_sum
        )
        new_columns["amount_total"] = lit(str(sum(subtotals))).cast(sum_type)
    return partitioned.withColumns(new_columns).drop("range_no")

"""Split a table into batches by arrival time and find the dates that a batch affects."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit


def split_by_time(df: DataFrame, column: str, num_batches: int) -> list[DataFrame]:
    """Split ``df`` into ordered batches of equal duration by a non-null local timestamp column.

    Every row belongs to exactly one batch. An empty DataFrame produces an empty list.
    """
    if num_batches < 1:
        raise ValueError("there must be at least one batch")
    min_ts, max_ts = df.agg(F.min(column), F.max(column)).first()
    if min_ts is None:
        return []
    boundaries = [
        min_ts + (max_ts - min_ts) * i / num_batches for i in range(1, num_batches)
    ]
    batches, remaining = [], df
    for boundary in boundaries:
        is_earlier = col(column) < lit(boundary.isoformat()).cast("timestamp_ntz")
        batches.append(remaining.filter(is_earlier))
        remaining = df.filter(~is_earlier)
    return [*batches, remaining]


def count_by_day(df: DataFrame, column: str) -> dict[date | None, int]:
    """Return the row count per day. The collected result is bounded by the number of dates."""
    return dict(df.groupBy(column).count().collect())

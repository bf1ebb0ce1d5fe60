"""Deduplicate, union and diff DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from shelfledger.schema import KEY


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str] = KEY,
    order_by: str | Sequence[str] = "OnHand",
    descending: bool = True,
) -> DataFrame:
    """Keep the top-ranked row for each key according to ``order_by``.

    Null sorts below every value and NaN above, so null ranks first in ascending order. Null keys
    are grouped like any other value. Ties are broken by the remaining columns, so the result is
    deterministic across task retries.

    Uses an aggregation rather than a window to tolerate skew: partial aggregation reduces each task
    to one row per key before the shuffle, even for a key with billions of rows.
    """
    sort_cols = [order_by] if isinstance(order_by, str) else list(order_by)
    other_cols = [name for name in df.columns if name not in (*keys, *sort_cols)]
    agg_func = F.max if descending else F.min
    deduplicated = df.groupBy(*keys).agg(
        agg_func(struct(*sort_cols, *other_cols)).alias("_winner")
    )
    return deduplicated.select(
        [name if name in keys else f"_winner.{name}" for name in df.columns]
    )


def max_on_hand_per_key(df: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Return the maximum ``OnHand`` per key, for callers that need no other columns."""
    return df.groupBy(*keys).agg(F.max("OnHand").alias("OnHand"))


def union_all(dfs: Iterable[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Union the DataFrames by column name.

    Missing columns raise an error, or are filled with null if ``allow_missing`` is set.
    """
    return reduce(lambda left, right: left.unionByName(right, allow_missing), dfs)


def diff_by_key(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the changes from ``old`` to ``new``, which must have the same columns and unique keys.

    The result contains inserted and updated rows, plus removed rows with ``deleted`` set to true.
    """
    combined = union_all(
        [old.withColumn("deleted", lit(True)), new.withColumn("deleted", lit(False))]
    )
    # Partitioning by key also satisfies the grouping on all columns, so only one shuffle is needed.
    versions = combined.repartition(*keys).groupBy(new.columns)
    version_counts = versions.agg(
        count("*").alias("sides"), F.max("deleted").alias("deleted")
    )
    changed = version_counts.filter(col("sides") == 1).drop("sides")
    return deduplicate_by_key(changed, keys, "deleted", descending=False)

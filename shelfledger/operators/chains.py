"""Resolve item replacement chains to their final successor."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from shelfledger.operators.dedup import union_all
from shelfledger.operators.joins import salted_lookup_join
from shelfledger.sources.parquet import write_parquet
from shelfledger.workspace import output_folder


def final_successors(items: DataFrame) -> DataFrame:
    """Resolve each ``ItemCode`` to the end of its ``replaced_by`` chain.

    Returns ``final_code``, the number of ``hops`` and a ``status``: ``current`` (no successor),
    ``replaced`` (ends at a current code), ``unlisted`` (ends at a code missing from ``items``) or
    ``loop`` (reaches a cycle; the code and hops are null).

    Uses pointer jumping: in each iteration, an unresolved item adopts its target's pointer, which
    doubles the distance covered, so a chain of n links takes about log2(n) iterations. Every
    iteration resolves at least one item on each unresolved acyclic chain, so once an iteration
    resolves nothing, all remaining items lead to cycles.
    """
    has_successor = col("replaced_by").isNotNull()
    pointers = items.select(
        "ItemCode",
        coalesce("replaced_by", "ItemCode").alias("final_code"),
        has_successor.cast("bigint").alias("hops"),
        when(~has_successor, "current").alias("status"),
    )
    is_unresolved = col("status").isNull()
    resolved = [pointers.filter(~is_unresolved)]
    unresolved = pointers.filter(is_unresolved)
    num_unresolved = None
    while num_unresolved != 0:
        # A checkpoint would retain the joins' size estimate, whose digit count multiplies each
        # iteration until query planning stalls. Writing to Parquet resets it to the actual size.
        pointers = _advance_pointers(unresolved, union_all([*resolved, unresolved]))
        pointers = write_parquet(pointers, output_folder(items.sparkSession))
        resolved.append(pointers.filter(~is_unresolved))
        unresolved = pointers.filter(is_unresolved)
        num_unresolved, num_resolved = pointers.agg(
            count_if(is_unresolved), count("status")
        ).first()
        if not num_resolved:
            break
    cycles = unresolved.select("ItemCode", lit("loop").alias("status"))
    result = union_all([*resolved, cycles], allow_missing=True)
    return result.withColumn("hops", col("hops").cast("int"))


def _advance_pointers(unresolved: DataFrame, all_pointers: DataFrame) -> DataFrame:
    """Run one pointer-jumping step, advancing each unresolved item to its target's target."""
    lookup = all_pointers.select(
        col("ItemCode").alias("final_code"),
        struct("final_code", "hops", "status").alias("onward"),
    )
    # Entire product ranges can be replaced by one catch-all code, so the join key may be skewed.
    joined = salted_lookup_join(unresolved, lookup, ["final_code"], "ItemCode", "left")
    status = (
        when(col("onward").isNull(), "unlisted")
        .when(col("onward.status") == "current", "replaced")
        .otherwise(col("onward.status"))
    )
    return joined.select(
        "ItemCode",
        coalesce("onward.final_code", "final_code").alias("final_code"),
        (col("hops") + coalesce("onward.hops", lit(0))).alias("hops"),
        status.alias("status"),
    )

"""Distributed connected components, computed without collecting the graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, greatest, least, posexplode, when

from shelfledger.llm.documents import store


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest node in its component.

    Root nodes have no row of their own. In each iteration, a node's parent is the minimum of itself
    and its neighbours. The edge to the parent is redirected to the grandparent (pointer jumping),
    and every other edge is redirected to the parents of its endpoints. The edge count never grows
    and path lengths halve, until every component is a star.
    """
    node_pairs = input_edges.toDF("one", "other")
    while True:
        edges = store(
            node_pairs.filter(col("one") != col("other"))
            .select(
                greatest("one", "other").alias("high"),
                least("one", "other").alias("low"),
            )
            .distinct()
        )
        is_high = col("end") == 0
        nodes = store(
            edges.select("low", posexplode(array("high", "low")).alias("end", "node"))
            .groupBy("node")
            .agg(
                F.min("low").alias("parent"),
                (F.max(is_high) & (count("*") > 1)).alias("inner"),
            )
        )
        if nodes.filter("inner").isEmpty():
            return edges.toDF("node", "root")
        parents = nodes.drop("inner")
        is_parent_edge = col("low") == col("above_high")
        node_pairs = (
            edges.join(parents.toDF("high", "above_high"), "high")
            .join(parents.toDF("low", "above_low"), "low")
            .select(
                when(is_parent_edge, col("high"))
                .otherwise(col("above_high"))
                .alias("one"),
                col("above_low").alias("other"),
            )
        )

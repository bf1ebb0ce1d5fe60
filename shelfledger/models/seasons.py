"""Cluster items by their seasonal sales profile."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    col,
    get,
    when,
)

from shelfledger.functions.dates import MONTHS
from shelfledger.functions.numbers import total
from shelfledger.models.fitting import fit_clusters
from shelfledger.reports.sales import demand_lines
from shelfledger.sources.tables import INVOICE_LINES
from shelfledger.workspace import truncate_lineage

log = logging.getLogger(__name__)


def season_clusters(
    spark: SparkSession, data_dir: str, year: int = 2024, groups: int = 6
) -> DataFrame:
    """Cluster items by monthly sales distribution, so that seasonal goods are ordered in time."""
    return cluster_by_season(
        monthly_shares(INVOICE_LINES.read(spark, data_dir), year), groups
    )


def monthly_shares(sales: DataFrame, year: int) -> DataFrame:
    """Compute each item's annual ``units``, ``peak_month`` and share of units sold per month."""
    month = F.month("sold_on")
    monthly_units = array(
        [total(when(month == n, col("quantity"))) for n in range(1, 13)]
    )
    items = (
        demand_lines(sales)
        .filter(col("sold_on").between(f"{year}-01-01", f"{year}-12-31"))
        .groupBy("ItemCode")
        .agg(F.sum("quantity").alias("units"), monthly_units.alias("by_month"))
    )
    return items.select(
        "ItemCode",
        "units",
        array_position("by_month", array_max("by_month"))
        .cast("int")
        .alias("peak_month"),
        *[
            (get("by_month", i) / col("units")).alias(name)
            for i, name in enumerate(MONTHS)
        ],
    )


def cluster_by_season(shares: DataFrame, n_clusters: int) -> DataFrame:
    """Assign each item the ``cluster_no`` of the nearest centroid; 0 is the largest cluster."""
    shares = truncate_lineage(shares)
    clusters = fit_clusters(shares, MONTHS, n_clusters)
    for cluster_no, cluster in enumerate(clusters):
        profile = ", ".join(
            f"{name[:3]} {share:.0%}" for name, share in cluster.centre.items()
        )
        log.info("season group %d has %d items: %s", cluster_no, cluster.size, profile)
    distances = array([cluster.distance() for cluster in clusters]).cast(
        "array<double>"
    )
    nearest_cluster = (
        array_position("distances", array_min("distances")).cast("int") - 1
    )
    return shares.withColumn("distances", distances).select(
        "ItemCode", "units", "peak_month", nearest_cluster.alias("cluster_no")
    )

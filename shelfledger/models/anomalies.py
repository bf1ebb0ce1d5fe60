"""Rank stock series by anomaly score: their distance from clusters of normal series."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    asc,
    avg,
    col,
    count,
    count_if,
    desc,
    get,
    greatest,
    lit,
    stddev_pop,
    struct,
)

from shelfledger.functions.dates import weekdays_between
from shelfledger.functions.jumps import STANDARD_RULE
from shelfledger.functions.numbers import null_to_zero, signed_log, total
from shelfledger.models.fitting import Cluster, fit_clusters
from shelfledger.operators.ranking import with_global_rank
from shelfledger.operators.series import with_previous_point
from shelfledger.schema import SERIES_KEY
from shelfledger.sources.points import read_points
from shelfledger.workspace import truncate_lineage

log = logging.getLogger(__name__)

FEATURES = (
    "jumps",
    "rises",
    "falls",
    "out_of_stock",
    "negative",
    "unrecorded",
    "volatility",
)

# Rates are smoothed by adding this many event-free days to every series, so that one event in a
# very short series does not look extreme.
PRIOR_DAYS = 10

# A cluster with less than this share of the series is itself anomalous, so it is not a baseline.
MIN_NORMAL_SHARE = 0.1


def series_anomaly_scores(
    spark: SparkSession, data_dir: str, groups: int = 6
) -> DataFrame:
    """Score and rank stock series using unsupervised anomaly detection."""
    return score_series(extract_series_features(read_points(spark, data_dir)), groups)


def extract_series_features(points: DataFrame) -> DataFrame:
    """Compute the number of ``points`` and the size-independent `FEATURES` of each series.

    ``volatility`` is the mean absolute change on a log scale; the others are fractions of days.
    """
    value = col("OnHand")
    previous = col("prev_value")
    days = count("*") + PRIOR_DAYS
    missing_days = total(weekdays_between("prev_date", "RecordDate"))
    feature_exprs = {
        "jumps": count_if(STANDARD_RULE.jumps(value, previous)) / days,
        "rises": count_if(value > previous) / days,
        "falls": count_if(value < previous) / days,
        "out_of_stock": count_if(value == 0) / days,
        "negative": count_if(value < 0) / days,
        "unrecorded": missing_days / (missing_days + days),
        "volatility": total(F.abs(signed_log(value) - signed_log(previous))) / days,
    }
    feature_cols = [feature_exprs[name].alias(name) for name in FEATURES]
    return (
        with_previous_point(points)
        .groupBy(SERIES_KEY)
        .agg(count("*").alias("points"), *feature_cols)
    )


def score_series(features: DataFrame, groups: int) -> DataFrame:
    """Add ``anomaly_score``, ``anomaly_rank`` and ``main_reason``, the top contributing feature.

    Features are standardised and clustered with k-means. The score is the distance, in standard
    deviations, to the nearest large cluster (the cluster-based outlier factor of He, Xu and Deng,
    2003), so that a few series with the same fault cannot mask one another.
    """
    features = truncate_lineage(features)
    means = array([null_to_zero(avg(name)) for name in FEATURES])
    stddevs = array([stddev_pop(name) for name in FEATURES])
    z_scores = {
        f"{name}_z": (col(name) - mean) / (stddev or 1.0)
        for name, mean, stddev in zip(FEATURES, *features.agg(means, stddevs).first())
    }
    standardised = features.withColumns(z_scores)

    normal_clusters = _select_large_clusters(
        fit_clusters(standardised, list(z_scores), groups)
    )
    log.info("learned %d kinds of normal series", len(normal_clusters))
    distances = [
        struct(
            cluster.distance().alias("distance"),
            array(cluster.offsets()).alias("offsets"),
        )
        for cluster in normal_clusters or [Cluster(0, dict.fromkeys(z_scores, 0.0))]
    ]
    contributions = [
        struct(F.abs(get("nearest.offsets", i)).alias("size"), lit(name).alias("trait"))
        for i, name in enumerate(FEATURES)
    ]
    scored = standardised.withColumn("nearest", array_min(array(distances))).select(
        *features.columns,
        col("nearest.distance").alias("anomaly_score"),
        greatest(*contributions)["trait"].alias("main_reason"),
    )
    ranked = with_global_rank(scored, [desc("anomaly_score"), *map(asc, SERIES_KEY)])
    rank = col("rank").alias("anomaly_rank")
    return ranked.select(
        *SERIES_KEY, "anomaly_score", rank, "main_reason", "points", *FEATURES
    )


def _select_large_clusters(clusters: list[Cluster]) -> list[Cluster]:
    """Return the largest cluster and any others with at least `MIN_NORMAL_SHARE` of the rows."""
    min_size = MIN_NORMAL_SHARE * sum(cluster.size for cluster in clusters)
    return clusters[:1] + [
        cluster for cluster in clusters[1:] if cluster.size >= min_size
    ]

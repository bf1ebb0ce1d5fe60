"""Fit MLlib models and return them as native column expressions.

Scoring then needs no vector columns and stays in generated code. Fitting makes many passes over its
input, so callers should pass DataFrames with truncated lineage.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, exp, lit, sqrt

# Round fitted parameters to this many decimals so they do not depend on task completion order.
DECIMALS = 6


def fit_probability(
    examples: DataFrame,
    features: Sequence[str],
    label_col: str,
    reg_param: float = 0.001,
) -> Column:
    """Fit logistic regression on ``features`` and return the probability ``label_col`` is true.

    If either class has no examples, no classifier can be fitted and the probability is constant:
    the fraction of positive examples, with Laplace smoothing towards 0.5.
    """
    n_positive, n_negative = _count_classes(examples, label_col)
    if not (n_positive and n_negative):
        return lit((n_positive + 1) / (n_positive + n_negative + 2))
    labelled = examples.select(*features, col(label_col).cast("double").alias("label"))
    model = LogisticRegression(regParam=reg_param, tol=1e-5).fit(
        _assemble_features(labelled, features)
    )
    weights = model.coefficients.toArray().round(DECIMALS).tolist()
    terms = (weight * col(name) for name, weight in zip(features, weights))
    return 1 / (1 + exp(-sum(terms, lit(round(model.intercept, DECIMALS)))))


def area_under_roc(scored: DataFrame, score_col: str, label_col: str) -> float | None:
    """Return the area under the ROC curve, or None unless both classes are present."""
    labelled = scored.filter(col(label_col).isNotNull())
    if not all(_count_classes(labelled, label_col)):
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=score_col)
    return evaluator.evaluate(
        labelled.select(score_col, col(label_col).cast("double").alias("label"))
    )


@dataclass(frozen=True)
class Cluster:
    """A fitted cluster with its row count and centroid."""

    size: int
    centre: dict[str, float]

    def offsets(self) -> list[Column]:
        """Return a row's signed offset from the centroid for each feature."""
        return [col(name) - mean for name, mean in self.centre.items()]

    def distance(self) -> Column:
        return sqrt(sum(F.pow(offset, 2) for offset in self.offsets()))


def fit_clusters(
    df: DataFrame, features: Sequence[str], k: int, seed: int = 0
) -> list[Cluster]:
    """Fit ``k`` k-means clusters, largest first, or fewer if there are too few distinct rows."""
    if df.isEmpty():
        return []
    model = KMeans(k=k, seed=seed, maxIter=60, tol=1e-3).fit(
        _assemble_features(df, features)
    )
    clusters = [
        Cluster(size, dict(zip(features, centroid.round(DECIMALS).tolist())))
        for size, centroid in zip(model.summary.clusterSizes, model.clusterCenters())
    ]
    return sorted(clusters, key=lambda cluster: -cluster.size)


def _assemble_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(df)


def _count_classes(df: DataFrame, label_col: str) -> tuple[int, int]:
    return tuple(df.agg(count_if(label_col), count_if(~col(label_col))).first())

"""Cluster cities by the product mix that their individual customers buy."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidyard.errors import JobError
from bidyard.operators.sales import CITY_KEY, SHOP_CATEGORIES
from bidyard.scratch import materialize

SHARE_COLUMNS = [f"{name.lower()}_share" for name in SHOP_CATEGORIES]

# K-means can produce an empty cluster, in which case the fit is retried with the next seed.
SEEDS = range(1, 11)


def compute_category_shares(purchases: DataFrame) -> DataFrame:
    """Compute each shop category's share of order lines per city, ignoring all other categories."""
    category = F.col("category_name")
    share_exprs = [
        (F.count_if(category == name) / F.count("*")).alias(share_column)
        for name, share_column in zip(SHOP_CATEGORIES, SHARE_COLUMNS, strict=True)
    ]
    return (
        purchases.where(category.isin(*SHOP_CATEGORIES))
        .groupBy(*CITY_KEY)
        .agg(*share_exprs)
    )


def segment_cities(shares: DataFrame, num_segments: int) -> DataFrame:
    """Add a k-means `segment` to the output of `compute_category_shares`. Segment 0 has the highest bike share."""
    shares = materialize(shares)
    features = array_to_vector(F.array(SHARE_COLUMNS)).alias("features")
    # Small cities often have identical feature vectors, so cluster distinct vectors weighted by city count.
    weighted_features = materialize(
        shares.groupBy(SHARE_COLUMNS).count().sortWithinPartitions(SHARE_COLUMNS)
    ).select(features, "count")
    num_segments = min(num_segments, weighted_features.count())
    if num_segments < 2:
        return shares.withColumn("segment", F.lit(0))

    model = _fit_kmeans(weighted_features, num_segments)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = [
        sorted(centroids, reverse=True).index(centroid) for centroid in centroids
    ]
    clustered = model.transform(shares.select("*", features))
    return clustered.select(
        *shares.columns, F.get(F.lit(segment_ids), "prediction").alias("segment")
    )


def _fit_kmeans(weighted_features: DataFrame, num_segments: int) -> KMeansModel:
    for seed in SEEDS:
        model = KMeans(
            k=num_segments, weightCol="count", seed=seed, maxIter=100, tol=1e-6
        ).fit(weighted_features)
        if all(model.summary.clusterSizes):
            return model
    raise JobError(
        f"K-means left one of {num_segments} segments empty from every start. Ask for fewer segments."
    )

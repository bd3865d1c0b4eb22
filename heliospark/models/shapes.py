"""K-means clustering of ejections by standardised speed and half-angle."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliospark.models.ejections import plausible_half_angle, plausible_speed
from heliospark.storage.scratch import materialize

_SHAPE_COLUMNS = ("speed", "half_angle")

# k-means|| initialisation can yield too few centres on very small datasets; random cannot.
_INIT_MODES = ("k-means||", "random", "random", "random")


def cluster_shapes(analyses: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Assign each plausible analysis a `cluster`, numbered from 0 by ascending mean speed.

    Duplicate shapes are aggregated into one weighted point before fitting. There are fewer
    clusters than `num_clusters` only if there are fewer distinct shapes.
    """
    valid_df = analyses.select(
        "analysis_link",
        plausible_speed().alias("speed"),
        plausible_half_angle().alias("half_angle"),
    ).dropna()
    features = _standardise_features(valid_df)
    points = materialize(valid_df.groupBy(*_SHAPE_COLUMNS).count()).withColumn(
        "features", features
    )
    num_clusters = min(num_clusters, points.count())
    if num_clusters < 2:
        return valid_df.withColumn("cluster", F.lit(0))

    clustered = _fit_kmeans(points, num_clusters).transform(
        valid_df.withColumn("features", features)
    )
    ids_by_speed = [
        row.cluster
        for row in compute_cluster_centres(clustered).orderBy(*_SHAPE_COLUMNS).collect()
    ]
    speed_rank = F.array_position(F.lit(ids_by_speed), F.col("cluster")) - 1
    return clustered.select(*valid_df.columns, speed_rank.cast("int").alias("cluster"))


def compute_cluster_centres(clustered: DataFrame) -> DataFrame:
    """Return each cluster's size, mean speed (km/s) and mean half-angle (degrees)."""
    means = (F.avg(name).alias(name) for name in _SHAPE_COLUMNS)
    return clustered.groupBy("cluster").agg(F.count("*").alias("analyses"), *means)


def _standardise_features(df: DataFrame) -> Column:
    """Build a feature vector with mean 0 and variance 1 over `df`; constant features become 0."""
    stats = df.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in _SHAPE_COLUMNS)
    ).first()
    scaled = (
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(_SHAPE_COLUMNS, stats)
    )
    return array_to_vector(F.array(*scaled))


def _fit_kmeans(points: DataFrame, num_clusters: int) -> KMeansModel:
    for seed, init_mode in enumerate(_INIT_MODES):
        model = KMeans(
            k=num_clusters,
            initMode=init_mode,
            seed=seed,
            maxIter=100,
            tol=0.005,
            weightCol="count",
            predictionCol="cluster",
        ).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            break
    return model

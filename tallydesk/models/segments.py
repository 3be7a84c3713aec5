"""Agent segmentation by k-means clustering on behavioral features."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydesk.functions.expressions import aliased_exprs, select_with_pushdown_barrier
from tallydesk.session import parallel_map
from tallydesk.sources.workspace import materialize

AGENT_FEATURES = {
    "call_share": "avg(int(is_call))",
    "avg_work_minutes": "avg(work_seconds) / 60",
    "delayed_share": "avg(int(delay_seconds > 0))",
}

# A feature whose standard deviation is below this is constant up to floating-point error.
_CONSTANT_FEATURE_TOLERANCE = 1e-12


def compute_agent_features(
    interactions: DataFrame, min_interactions: int = 10
) -> DataFrame:
    """Compute `AGENT_FEATURES` for agents with at least ``min_interactions`` valid interactions.

    An interaction is valid if its start, resolution and end timestamps are in order.
    """
    return (
        select_with_pushdown_barrier(
            interactions, "agent_id", "is_call", "work_seconds", "delay_seconds"
        )
        .filter("agent_id IS NOT NULL AND work_seconds >= 0 AND delay_seconds >= 0")
        .groupBy("agent_id")
        .agg(*aliased_exprs(size="count(*)", **AGENT_FEATURES))
        .filter(f"size >= {min_interactions:d}")
        .drop("size")
    )


def cluster_agents(
    interactions: DataFrame,
    num_segments: int = 4,
    num_restarts: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Return the output of `compute_agent_features` with a ``segment`` assigned by k-means.

    Features are scaled to unit variance, and the restart with the lowest training cost is used.
    Segments are numbered by ascending call share.
    """
    features = materialize(compute_agent_features(interactions))
    stddevs = features.selectExpr(
        *(f"coalesce(stddev_pop({name}), 0)" for name in AGENT_FEATURES)
    ).first()
    scaled_cols = [
        F.col(name) / stddev
        for name, stddev in zip(AGENT_FEATURES, stddevs)
        if stddev > _CONSTANT_FEATURE_TOLERANCE
    ]
    if not scaled_cols:
        return features.withColumn("segment", F.lit(0))
    feature_vectors = features.withColumn(
        "features", array_to_vector(F.array(*scaled_cols))
    )

    def fit_kmeans(restart: int) -> KMeansModel:
        return KMeans(k=num_segments, seed=seed + restart, maxIter=50, tol=0.01).fit(
            feature_vectors
        )

    models = parallel_map(interactions.sparkSession, fit_kmeans, range(num_restarts))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    segment_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    clustered = best_model.transform(feature_vectors).withColumn(
        "segment", segment_ids[F.col("prediction")]
    )
    return clustered.drop("features", "prediction")

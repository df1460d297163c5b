"""K-means clustering of funds into peer groups by size, shareholder count, valuation and yield."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.operators.frames import run_in_parallel
from fundlake.plans.warehouse import open_models
from fundlake.storage.scratch import materialize

NUM_PEER_GROUPS = 5
FEATURES = (
    "net_worth",
    "shareholder_count",
    "price_to_book_ratio",
    "dividend_yield_12m",
)

# K-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
_SEEDS = (1, 2, 3)
_MAX_ITERATIONS = 30

# In standard deviations: centroids that move less than this have converged.
_CONVERGENCE_TOLERANCE = 0.01

_CONSTANT_FEATURE_THRESHOLD = 1e-12


def standardise_features(indicators: DataFrame) -> DataFrame:
    """Return z-scores of the log features, for funds whose features are all positive."""
    log_features = materialize(
        indicators.where(
            " AND ".join(f"{feature} > 0" for feature in FEATURES)
        ).selectExpr(
            "ticker", "cnpj", *(f"ln({feature}) AS {feature}" for feature in FEATURES)
        )
    )
    moments = ", ".join(
        f"struct(avg({feature}) AS mean, stddev_pop({feature}) AS spread) AS {feature}"
        for feature in FEATURES
    )
    z_scores = (
        f"""if(overall.{feature}.spread < {_CONSTANT_FEATURE_THRESHOLD}, 0D,
               ({feature} - overall.{feature}.mean) / overall.{feature}.spread) AS {feature}"""
        for feature in FEATURES
    )
    global_stats = log_features.selectExpr(f"struct({moments})").scalar()
    return log_features.withColumn("overall", global_stats).selectExpr(
        "ticker", "cnpj", *z_scores
    )


def cluster_funds(indicators: DataFrame, k: int = NUM_PEER_GROUPS) -> DataFrame:
    """Return each fund's k-means cluster and its distance from the mean of the cluster's funds."""
    points = materialize(standardise_features(indicators))
    # There cannot be more clusters than distinct points.
    k = min(k, points.select(*FEATURES).distinct().count())
    if k < 2:
        return points.selectExpr("ticker", "cnpj", "0 AS cluster_id", "0D AS distance")
    points = points.withColumn("features", array_to_vector(F.array(*FEATURES)))

    def fit(seed: int) -> KMeansModel:
        params = {
            "maxIter": _MAX_ITERATIONS,
            "tol": _CONVERGENCE_TOLERANCE,
            "initSteps": k,
        }
        return KMeans(k=k, seed=seed, predictionCol="cluster_id", **params).fit(points)

    models = run_in_parallel(indicators.sparkSession, fit, _SEEDS)
    best_model = min(
        models, key=lambda m: (m.summary.clusterSizes.count(0), m.summary.trainingCost)
    )
    clustered = best_model.transform(points)
    centroids = clustered.groupBy("cluster_id").agg(
        *(F.expr(f"avg({feature}) AS centre_{feature}") for feature in FEATURES)
    )
    squared_distance = " + ".join(
        f"pow({feature} - centre_{feature}, 2)" for feature in FEATURES
    )
    # Safe to broadcast: there is only one row per cluster.
    return clustered.join(F.broadcast(centroids), "cluster_id").selectExpr(
        "ticker", "cnpj", "cluster_id", f"sqrt({squared_distance}) AS distance"
    )


def fund_peer_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster funds into five peer groups using the dashboard indicators."""
    return cluster_funds(open_models(spark, source_dir)["fund_indicators"])

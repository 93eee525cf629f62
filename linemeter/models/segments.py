"""Customer segmentation by k-means clustering on mean calls and mean charge."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linemeter.models.features import FeatureScaler, fit_scalers, log_scale
from linemeter.operators.customers import mean_usage
from linemeter.storage.parquet import ParquetTable
from linemeter.storage.workspace import cached, materialize

# One row per segment. Each array has an entry for calls and one for the charge.
MODEL_SCHEMA = "segment_no INT, centre ARRAY<DOUBLE>, means ARRAY<DOUBLE>, deviations ARRAY<DOUBLE>"

_MAX_KMEANS_RUNS = 6


def _levels() -> list[Column]:
    return [log_scale(F.col("avg_calls")), log_scale(F.col("avg_charge"))]


def _scaled_features(scalers: list[FeatureScaler]) -> list[Column]:
    return [scaler.apply(feature) for scaler, feature in zip(scalers, _levels())]


def _nearest_centroid(point: list[Column], centroids: dict[int, list[float]]) -> Column:
    candidates = (
        F.struct(
            sum((x - c) * (x - c) for x, c in zip(point, centroid)).alias("distance"),
            F.lit(cluster_id).alias("number"),
        )
        for cluster_id, centroid in centroids.items()
    )
    return (
        F.array_min(F.array(*candidates))["number"]
        if centroids
        else F.lit(None).cast("int")
    )


def segment_customers(
    calls: DataFrame, charges: DataFrame, model_path: str, num_segments: int = 4
) -> DataFrame:
    """Fit and save the segments, then assign a ``segment_no`` to each customer with both means.

    Segments are numbered by ascending mean charge.
    """
    usage = materialize(mean_usage(calls, charges).dropna())
    if not usage.isEmpty():
        scalers = fit_scalers(usage, _levels())
        centroids = _fit_centroids(
            usage.select(F.array(*_scaled_features(scalers)).alias("point")),
            num_segments,
        )
        model_df = (
            usage.groupBy(
                _nearest_centroid(
                    _scaled_features(scalers), dict(enumerate(centroids))
                ).alias("index")
            )
            .agg(F.avg("avg_charge").alias("charge"))
            .select(
                F.row_number()
                .over(Window.orderBy("charge", "index"))
                .alias("segment_no"),
                F.get(F.lit(centroids), F.col("index")).alias("centre"),
                F.lit([scaler.mean for scaler in scalers]).alias("means"),
                F.lit([scaler.deviation for scaler in scalers]).alias("deviations"),
            )
        )
        ParquetTable(usage.sparkSession, model_path, MODEL_SCHEMA).replace(model_df)
    return assign_segments(usage, model_path)


def _fit_centroids(points: DataFrame, num_segments: int) -> list[list[float]]:
    """Return the lowest-cost k-means centroids from up to ``_MAX_KMEANS_RUNS`` seeds.

    Stops at the first run that finds ``num_segments`` clusters and is no worse than a quantile
    split.
    """
    models = []
    with cached(points):
        vectors = points.select(array_to_vector(F.col("point")).alias("features"))
        baseline_cost = _quantile_split_cost(points, num_segments)
        for seed in range(_MAX_KMEANS_RUNS):
            # The default solver fails on fewer distinct points than segments.
            kmeans = KMeans(
                k=num_segments, seed=seed, maxIter=100, tol=0.002, solver="row"
            )
            models.append(kmeans.fit(vectors))
            if (
                len(models[-1].clusterCenters()) == num_segments
                and _training_cost(models[-1]) <= baseline_cost
            ):
                break
    return [
        centroid.tolist()
        for centroid in min(models, key=_training_cost).clusterCenters()
    ]


def _training_cost(fit: KMeansModel) -> float:
    return fit.summary.trainingCost


def _quantile_split_cost(points: DataFrame, num_segments: int) -> float:
    """Return the within-cluster sum of squares when bucketing points by quantiles of ``x + y``."""
    x, y = F.col("point")[0], F.col("point")[1]
    quantiles = [i / num_segments for i in range(1, num_segments)]
    boundaries = points.agg(F.percentile_approx(x + y, quantiles)).first()[0]
    buckets = points.groupBy(
        sum((x + y > boundary).cast("int") for boundary in boundaries)
    )
    costs = buckets.agg((F.count("*") * (F.var_pop(x) + F.var_pop(y))).alias("cost"))
    return costs.agg(F.sum("cost")).first()[0]


def assign_segments(usage: DataFrame, model_path: str) -> DataFrame:
    """Add the nearest ``segment_no`` by ``avg_calls`` and ``avg_charge``; null if none is saved."""
    model_rows = (
        ParquetTable(usage.sparkSession, model_path, MODEL_SCHEMA).read().collect()
    )
    scalers = (
        list(map(FeatureScaler, model_rows[0].means, model_rows[0].deviations))
        if model_rows
        else []
    )
    centroids = {row.segment_no: row.centre for row in model_rows}
    return usage.withColumn(
        "segment_no", _nearest_centroid(_scaled_features(scalers), centroids)
    )

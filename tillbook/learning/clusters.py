"""K-means clustering of customers by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, replace
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.files import HadoopFiles
from tillbook.plans.customers import RECENCY_DATE, rfm_base
from tillbook.workspace import resolve_output_folder, stage

N_CLUSTERS = 5

# k-means can produce an empty cluster, in which case the fit is retried with the next seed.
_SEEDS = range(10)

# Frequency and spend are long-tailed, so they are log-transformed before clustering.
_FEATURE_EXPRESSIONS = {
    "z_recency": "recency_days",
    "z_frequency": "ln(frequency)",
    "z_monetary": "ln(monetary)",
}


@dataclass(frozen=True)
class ClusterModel:
    """Feature means and standard deviations, and cluster centres in ascending order of spend."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    def standardise(self, rfm: DataFrame) -> DataFrame:
        """Return z-scores for customers with non-null recency and positive spend."""
        feature_stats = zip(
            _FEATURE_EXPRESSIONS.items(), self.means, self.deviations, strict=True
        )
        return _filter_scorable(rfm).select(
            "customer_id",
            *(
                ((F.expr(expr) - mean) / stddev if stddev else F.lit(0.0)).alias(name)
                for (name, expr), mean, stddev in feature_stats
            ),
        )

    def assign(self, rfm: DataFrame) -> DataFrame:
        """Return z-scores and the nearest ``cluster`` (1-based) for existing or new customers."""

        def squared_distance(centre: list[float]) -> Column:
            return sum(
                (F.col(name) - coord) ** 2
                for name, coord in zip(_FEATURE_EXPRESSIONS, centre, strict=True)
            )

        distances = F.array(*map(squared_distance, self.centres)).cast("array<double>")
        nearest = F.array_position(distances, F.array_min(distances)).cast("int")
        return self.standardise(rfm).withColumn("cluster", nearest)

    def save(self, spark: SparkSession, path: str) -> None:
        HadoopFiles(spark).write_text(path, json.dumps(asdict(self), indent=2))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ClusterModel:
        return cls(**json.loads(HadoopFiles(spark).read_text(path)))


def fit_clusters(rfm: DataFrame, k: int = N_CLUSTERS) -> ClusterModel:
    """Fit the feature scaling and ``k`` cluster centres on staged RFM data."""
    scaler = _fit_scaling(rfm)
    points = scaler.standardise(rfm).select(
        F.array(*_FEATURE_EXPRESSIONS).alias("point")
    )

    distinct_points = [point for (point,) in points.distinct().take(k + 1)]
    if len(distinct_points) <= k:
        return _sort_centres_by_spend(replace(scaler, centres=distinct_points), rfm)
    vectors = points.select(array_to_vector("point").alias("features"))
    for seed in _SEEDS:
        kmeans_model = KMeans(k=k, seed=seed, maxIter=100, tol=5e-3).fit(vectors)
        centres = [centre.tolist() for centre in kmeans_model.clusterCenters()]
        model = _sort_centres_by_spend(replace(scaler, centres=centres), rfm)
        if len(model.centres) == k:
            return model
    raise RuntimeError(f"k-means did not find {k} clusters")


def _filter_scorable(rfm: DataFrame) -> DataFrame:
    return rfm.filter(F.col("recency_days").isNotNull() & (F.col("monetary") > 0))


def _fit_scaling(rfm: DataFrame) -> ClusterModel:
    features = [F.expr(expr) for expr in _FEATURE_EXPRESSIONS.values()]
    stddev_exprs = (
        F.when(F.min(col) < F.max(col), F.stddev_pop(col)) for col in features
    )
    means, stddevs = (
        _filter_scorable(rfm)
        .agg(F.array(*map(F.avg, features)), F.array(*stddev_exprs))
        .first()
    )
    return ClusterModel(means, [stddev or 0.0 for stddev in stddevs], centres=[])


def _sort_centres_by_spend(model: ClusterModel, rfm: DataFrame) -> ClusterModel:
    """Sort the centres by each cluster's mean standardised spend, dropping empty clusters."""
    stats = (
        model.assign(rfm)
        .groupBy("cluster")
        .agg(F.avg("z_monetary").alias("spend"))
        .collect()
    )
    stats.sort(key=lambda row: (row["spend"], row["cluster"]))
    return replace(model, centres=[model.centres[row["cluster"] - 1] for row in stats])


def rfm_clusters(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date = RECENCY_DATE,
) -> DataFrame:
    """Fit and save five customer clusters, as an alternative to the five fixed segments."""
    rfm = stage(rfm_base(spark, source, as_of).drop("customer_name", "segment"))
    path = f"{resolve_output_folder(spark, output)}/rfm_clusters/model.json"
    fit_clusters(rfm).save(spark, path)
    return ClusterModel.load(spark, path).assign(rfm)

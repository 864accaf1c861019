"""Client segmentation by payment behaviour, using k-means clustering."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytide.functions.numbers import zero_if_null
from paytide.reports.payments import filter_known_clients, totals
from paytide.runtime import materialize, run_concurrently
from paytide.schemas import Table
from paytide.sources.folders import VersionedFolder

FEATURES = ("log_count", "log_mean_amount", "failed_share", "wave_share")
CENTROIDS = Table.of(
    "segment_centres",
    segment="int",
    n_clients="bigint",
    **dict.fromkeys(FEATURES, "double"),
)

# K-means can converge to a poor local optimum, so try several seeds and keep the lowest-cost fit.
_SEEDS = (1, 2, 3)


def build_client_features(payments: DataFrame) -> DataFrame:
    """Compute ``n_payments`` and the four ``FEATURES`` per client, over payments of any status."""
    n_payments = F.col("n_payments")
    mean_amount = F.col("mean_amount").cast("double")
    return totals(filter_known_clients(payments), "client_id").select(
        "client_id",
        n_payments,
        F.log1p(n_payments).alias("log_count"),
        F.log1p(F.greatest(mean_amount, F.lit(0.0))).alias("log_mean_amount"),
        (F.col("n_failed") / n_payments).alias("failed_share"),
        (F.col("n_wave") / n_payments).alias("wave_share"),
    )


def segment_clients(
    payments: DataFrame, model_folder: str, n_segments: int = 5
) -> DataFrame:
    """Assign each client a 0-based ``segment``, and save each segment's size and feature means."""
    clients = materialize(build_client_features(payments))
    n_clients, *feature_stats = clients.agg(
        F.count("*"), *(F.struct(F.avg(name), F.stddev_pop(name)) for name in FEATURES)
    ).first()
    if n_clients == 0:
        segmented = clients.withColumn("segment", F.lit(0))
    else:
        scaled_features = (
            _standardise(name, *stats)
            for name, stats in zip(FEATURES, feature_stats, strict=True)
        )
        training_df = clients.withColumn(
            "features", array_to_vector(F.array(*scaled_features))
        )
        models = run_concurrently(
            payments.sparkSession,
            *(
                partial(_build_kmeans(n_segments, seed).fit, training_df)
                for seed in _SEEDS
            ),
        )
        segmented = min(models, key=lambda model: model.summary.trainingCost).transform(
            training_df
        )

    means = (F.avg(name).alias(name) for name in FEATURES)
    centroids = segmented.groupBy("segment").agg(
        F.count("*").alias("n_clients"), *means
    )
    VersionedFolder(payments.sparkSession, model_folder, CENTROIDS).replace(centroids)
    return segmented.select("client_id", "n_payments", "segment")


def _build_kmeans(k: int, seed: int) -> KMeans:
    return KMeans(k=k, seed=seed, maxIter=50, tol=0.02, predictionCol="segment")


def _standardise(name: str, mean: float, stddev: float) -> Column:
    return zero_if_null(F.try_divide(F.col(name) - mean, F.lit(stddev)))

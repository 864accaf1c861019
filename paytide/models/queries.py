"""Predefined queries that run the models on a directory of tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from paytide import trial
from paytide.models import forecast, outliers, segments, sequences
from paytide.runtime import new_scratch_path
from paytide.schemas import PAYMENT_REVIEWS, PAYMENTS
from paytide.sources.warehouse import read_table, read_tables


def payment_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the outlier model and return each payment's outlier score."""
    payments = read_table(spark, data_dir, PAYMENTS)
    return outliers.fit_and_score(payments, new_scratch_path(spark, "outlier-model"))


def client_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster clients into five segments and return each client's segment."""
    payments = read_table(spark, data_dir, PAYMENTS)
    return segments.segment_clients(
        payments, new_scratch_path(spark, "segment-centres")
    )


def client_sequence_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Markov chain per client and score how far each payment deviates from it."""
    payments = read_table(spark, data_dir, PAYMENTS)
    return sequences.score_sequences(
        payments, new_scratch_path(spark, "sequence-model")
    )


def daily_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next two weeks of successful payment counts for each main method."""
    return forecast.forecast_daily_volume(read_table(spark, data_dir, PAYMENTS))

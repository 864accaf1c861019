"""Commands for model training and scoring."""

from __future__ import annotations

from paytide.cli.options import Invocation, command
from paytide.models import fraud, outliers, segments, sequences
from paytide.schemas import PAYMENT_REVIEWS, PAYMENTS


@command("--data", "--warehouse", "--since", "--model", "--save")
def train_fraud(job: Invocation) -> None:
    """Train the fraud model on payment_reviews for payments before --since, and score the rest."""
    tables = job.warehouse.read(PAYMENTS), job.input(PAYMENT_REVIEWS)
    scores, _ = fraud.train_and_score(*tables, job.args.since, job.args.model)
    job.present(scores)


@command("--warehouse", "--since", "--model", "--save")
def score_fraud(job: Invocation) -> None:
    """Score recent payments with a saved fraud model."""
    payments = job.warehouse.read(PAYMENTS)
    job.present(fraud.score_with_saved_model(payments, job.args.model, job.args.since))


@command("--warehouse", "--model", "--save")
def train_outliers(job: Invocation) -> None:
    """Train the outlier detection model and score all payments."""
    job.present(outliers.fit_and_score(job.warehouse.read(PAYMENTS), job.args.model))


@command("--warehouse", "--since", "--model", "--save")
def score_outliers(job: Invocation) -> None:
    """Score recent payments with a saved outlier model."""
    payments = job.warehouse.read(PAYMENTS)
    job.present(
        outliers.score_with_saved_model(payments, job.args.model, job.args.since)
    )


@command("--warehouse", "--model", "--save")
def segment_clients(job: Invocation) -> None:
    """Cluster clients into segments and save the centroids."""
    job.present(segments.segment_clients(job.warehouse.read(PAYMENTS), job.args.model))


@command("--warehouse", "--model", "--save")
def score_sequences(job: Invocation) -> None:
    """Model each client's typical payment sequence and flag deviations."""
    job.present(sequences.score_sequences(job.warehouse.read(PAYMENTS), job.args.model))

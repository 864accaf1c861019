"""Detect anomalies in each client's payment sequence using Markov chains.

A payment is encoded as one of 48 states by method, amount bucket, time of day and outcome. Each
client has a Markov chain over these states. Where a client's data is sparse, its transition
probabilities are smoothed towards its overall state frequencies, which are in turn smoothed
towards the marketplace-wide chain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paytide.domain import FAILED, MAIN_METHODS
from paytide.operators.joins import join_lookup
from paytide.operators.sequences import with_previous_row
from paytide.reports.payments import filter_known_clients
from paytide.runtime import materialize
from paytide.schemas import Table
from paytide.sources.folders import VersionedFolder

CLIENT_TRANSITIONS = Table.of(
    "client_chains",
    client_id="string",
    previous_state="string",
    state="string",
    n="bigint",
    n_others="bigint",
    probability="double",
)
START_STATE = "start"

# Inclusive upper bounds of the amount buckets, and the hour at which night ends.
_AMOUNT_BUCKETS = {"small": 10_000, "medium": 50_000, "large": 250_000}
_NIGHT_END_HOUR = 6
_N_STATES = (len(MAIN_METHODS) + 1) * (len(_AMOUNT_BUCKETS) + 1) * 2 * 2

# Smoothing pseudocount: the prior carries the weight of this many observations.
_PRIOR_WEIGHT = 10.0
_TRANSITION_KEYS = ["client_id", "previous_state", "state"]


def score_sequences(
    payments: DataFrame,
    model_folder: str,
    min_history: int = 5,
    max_probability: float = 0.002,
) -> DataFrame:
    """Fit and save the per-client Markov chains, then score each payment against them.

    ``is_departure`` is true if a payment's ``probability`` is below ``max_probability`` and its
    client has at least ``min_history`` other payments. ``surprise`` is the surprisal in bits.
    """
    transitions = materialize(build_payment_transitions(payments))
    model_store = VersionedFolder(
        payments.sparkSession, model_folder, CLIENT_TRANSITIONS
    )
    model_store.replace(fit_markov_chains(transitions))
    probability = F.col("probability")
    is_anomaly = (probability < max_probability) & (F.col("n_others") >= min_history)
    return join_lookup(transitions, model_store.read(), _TRANSITION_KEYS).select(
        "transaction_id",
        "client_id",
        "txn_ts",
        "previous_state",
        "state",
        probability,
        (-F.log2(probability)).alias("surprise"),
        is_anomaly.alias("is_departure"),
    )


def build_payment_transitions(payments: DataFrame) -> DataFrame:
    """Return the ``state`` and ``previous_state`` of each payment from a known client."""
    states = filter_known_clients(payments).select(
        "transaction_id", "client_id", "txn_ts", _payment_state().alias("state")
    )
    lagged = with_previous_row(
        states, ["client_id"], ["txn_ts", "transaction_id"], ["state"]
    )
    previous_state = F.coalesce("previous.state", F.lit(START_STATE))
    return lagged.withColumn("previous_state", previous_state).drop("previous")


def fit_markov_chains(transitions: DataFrame) -> DataFrame:
    """Estimate the leave-one-out ``probability`` of each observed client transition.

    Excluding the payment itself stops a one-off from inflating its own probability. A client has
    at most 49 x 48 distinct transitions, which bounds its windows and the broadcast table.
    """

    def leave_one_out_count(*keys: str) -> Column:
        return F.sum("n").over(Window.partitionBy(*keys)) - 1

    def smooth(n_matching: Column, n_total: Column, prior: Column) -> Column:
        return (n_matching + _PRIOR_WEIGHT * prior) / (n_total + _PRIOR_WEIGHT)

    n_matching = F.col("n") - 1
    market_df = transitions.groupBy("previous_state", "state").agg(
        F.count("*").alias("n")
    )
    market_prior = smooth(
        n_matching, leave_one_out_count("previous_state"), F.lit(1 / _N_STATES)
    )
    market_df = market_df.withColumn("in_market", market_prior).drop("n")

    client_counts = transitions.groupBy(*_TRANSITION_KEYS).agg(F.count("*").alias("n"))
    client_prior = smooth(
        leave_one_out_count("client_id", "state"),
        leave_one_out_count("client_id"),
        F.col("in_market"),
    )
    return client_counts.join(
        F.broadcast(market_df), ["previous_state", "state"]
    ).select(
        *_TRANSITION_KEYS,
        "n",
        leave_one_out_count("client_id").alias("n_others"),
        smooth(
            n_matching, leave_one_out_count("client_id", "previous_state"), client_prior
        ).alias("probability"),
    )


def _payment_state() -> Column:
    method = F.when(F.col("method").isin(*MAIN_METHODS), F.col("method")).otherwise(
        "OTHER"
    )
    buckets = (
        F.when(F.col("amount") <= limit, label)
        for label, limit in _AMOUNT_BUCKETS.items()
    )
    return F.concat_ws(
        "/",
        method,
        F.coalesce(*buckets, F.lit("huge")),
        F.when(F.hour("txn_ts") < _NIGHT_END_HOUR, "night").otherwise("day"),
        F.when(F.col("status") == FAILED, "failed").otherwise("ok"),
    )

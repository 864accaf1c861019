"""Graph analytics on clients and the phone numbers they pay from.

Only valid phone numbers create edges, so placeholder values do not connect unrelated clients.
There is no pairwise self-join of clients: all work is linear in the number of distinct edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytide.domain import CRITICAL, PHONE_PATTERN
from paytide.operators.components import connected_components
from paytide.operators.rows import union_by_name
from paytide.operators.skew import HotKeys
from paytide.reports.anomalies import is_open, with_anomaly_counts
from paytide.reports.payments import filter_known_clients
from paytide.runtime import materialize, run_concurrently

# Without hot keys, an iteration adds only two windows to the plan, so several share a checkpoint.
_CHECKPOINT_INTERVAL = 5


def shared_phone_rings(payments: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Assign each client to a ring: a connected component of the shared-phone graph.

    Each ring is identified by its minimum client ID and includes counts of its clients, phones
    and flagged payments.
    """
    usage = _aggregate_phone_usage(payments, anomalies)
    phone_edges = usage.filter(F.col("phone").isNotNull())
    # Use each phone's minimum client ID as its owner, and connect its other clients to that owner.
    with_owner = HotKeys.of(phone_edges, ["phone"]).with_totals(
        phone_edges, owner=F.min("client_id")
    )
    client_edges = with_owner.filter(F.col("client_id") != F.col("owner")).select(
        "client_id", "owner"
    )
    components = connected_components(client_edges.toDF("source", "target")).toDF(
        "client_id", "component"
    )

    phone_owners = phone_edges.groupBy("phone").agg(
        F.min("client_id").alias("client_id")
    )
    members = union_by_name([usage.drop("phone"), phone_owners, components]).groupBy(
        "client_id"
    )
    members = materialize(
        members.agg(
            F.coalesce(F.max("component"), "client_id").alias("component"),
            F.count("phone").alias("n_phones"),
            F.sum("n_flagged").alias("n_flagged"),
        )
    )
    rings = HotKeys.of(members, ["component"]).with_totals(
        members,
        ring_id=F.min("client_id"),
        ring_clients=F.count("*"),
        ring_phones=F.sum("n_phones"),
        ring_flagged=F.sum("n_flagged"),
    )
    return rings.select(
        "client_id", "ring_id", "ring_clients", "ring_phones", "ring_flagged"
    )


def client_risk_spread(
    payments: DataFrame, anomalies: DataFrame, n_iterations: int = 10
) -> DataFrame:
    """Propagate risk scores (0 to 1) from clients with open critical anomalies via shared phones.

    Those clients are the seeds and start at 1. Each iteration sets a phone's score to the mean of
    its clients, then a client's score to half its seed value plus half the mean of its phones.
    """
    usage = _aggregate_phone_usage(
        payments, anomalies.filter((F.col("severity") == CRITICAL) & is_open())
    )
    phone_edges = usage.filter(F.col("phone").isNotNull())
    hot_clients, hot_phones = run_concurrently(
        payments.sparkSession,
        lambda: HotKeys.of(usage, ["client_id"]),
        lambda: HotKeys.of(phone_edges, ["phone"]),
    )
    is_seed = F.max("n_flagged") > 0
    with_user_counts = hot_phones.with_totals(phone_edges, n_users=F.count("*"))
    clients = union_by_name([with_user_counts, usage.filter(F.col("phone").isNull())])
    clients = hot_clients.with_totals(
        clients, most_flagged=F.max("n_flagged"), most_users=F.max("n_users")
    )
    # Most clients share no phone. They keep their seed value, so exclude them from the iterations.
    connected = clients.filter(F.col("phone").isNotNull() & (F.col("most_users") > 1))
    seed_score = (F.col("most_flagged") > 0).cast("double")
    scores = connected.select(
        "client_id", "phone", seed_score.alias("seed"), seed_score.alias("score")
    )
    for iteration in range(n_iterations):
        if (
            hot_clients
            or hot_phones
            or (iteration and iteration % _CHECKPOINT_INTERVAL == 0)
        ):
            scores = materialize(scores)
        scores = hot_phones.with_totals(scores, score=F.avg("score"))
        scores = hot_clients.with_totals(
            scores, score=F.avg((F.col("seed") + F.col("score")) / 2)
        )

    return (
        union_by_name([usage, scores])
        .groupBy("client_id")
        .agg(
            is_seed.alias("is_seed"),
            F.coalesce(F.max("score"), is_seed.cast("double")).alias("score"),
        )
    )


def _aggregate_phone_usage(payments: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Count flagged payments per client and phone, treating invalid phone numbers as null."""
    valid_phone = F.when(F.col("phone").rlike(PHONE_PATTERN), F.col("phone")).alias(
        "phone"
    )
    by_client_phone = with_anomaly_counts(
        filter_known_clients(payments), anomalies
    ).groupBy("client_id", valid_phone)
    return materialize(
        by_client_phone.agg(F.count_if(F.col("n_anomalies") > 0).alias("n_flagged"))
    )

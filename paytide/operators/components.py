"""Connected components by randomised contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each
iteration relabels every node to the node with the smallest hash in its neighbourhood and drops the
resulting self-loops. The graph shrinks by a constant factor per iteration regardless of its shape,
so a long chain takes a logarithmic number of iterations and converged components add no further
cost. This implementation uses two-hop neighbourhoods, so a star graph contracts in one iteration.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytide.operators.joins import join_lookup
from paytide.runtime import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of undirected ``(source, target)`` edges.

    Edges must not contain self-loops or nulls. Returns ``(node, component)``, where the component
    label is one of its nodes, chosen deterministically.
    """
    mappings = []
    for iteration in count():
        edges = materialize(edges)
        max_nodes = 2 * edges.count()
        if max_nodes == 0:
            break
        mapping = materialize(_find_representatives(edges, iteration, max_nodes))
        mappings.append((mapping, max_nodes))
        edges = _contract_edges(edges, mapping, max_nodes)

    labels = edges.toDF("node", "leader")
    for mapping, n_nodes in reversed(mappings):
        labels = _relabel_nodes(mapping, "leader", labels, max_nodes)
        max_nodes = n_nodes
    return labels.select("node", F.col("leader").alias("component"))


def _find_representatives(
    edges: DataFrame, iteration: int, max_nodes: int
) -> DataFrame:
    """Map each node to its ``leader``: the node with the smallest hash within two hops."""

    def rank_node(column: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(iteration), column).alias("rank"),
            F.col(column).alias("node"),
        )

    directed_edges = edges.union(edges.select("target", "source"))
    min_node = F.min(F.least(rank_node("source"), rank_node("target"))).alias("best")
    candidates = join_lookup(
        directed_edges,
        directed_edges.groupBy("source").agg(min_node),
        ["source"],
        table_rows=max_nodes,
    )
    return candidates.groupBy(F.col("target").alias("node")).agg(
        F.min("best")["node"].alias("leader")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame, max_nodes: int) -> DataFrame:
    for endpoint in ("source", "target"):
        edges = _relabel_nodes(edges, endpoint, mapping, max_nodes)
    endpoints = F.least("source", "target"), F.greatest("source", "target")
    non_loop_edges = edges.filter(F.col("source") != F.col("target"))
    return non_loop_edges.select(*endpoints).toDF("source", "target").distinct()


def _relabel_nodes(
    df: DataFrame, column: str, mapping: DataFrame, max_nodes: int
) -> DataFrame:
    """Replace the nodes in ``column`` with their representatives. Unmapped nodes are unchanged."""
    lookup_df = mapping.select(
        F.col("node").alias(column), F.col("leader").alias("_name")
    )
    joined = join_lookup(df, lookup_df, [column], table_rows=max_nodes)
    return joined.withColumn(column, F.coalesce("_name", column)).drop("_name")

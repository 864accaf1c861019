"""Approximate nearest neighbour search by Euclidean distance, using cross-polytope LSH.

Queries and vectors are joined by bucket. Each task reranks its candidates by exact distance and
emits only the top k per query. Skewed buckets are split into blocks, never truncated. No broadcast
grows with the number of vectors or queries. Each hash table shuffles a copy of the vectors, so
tables are searched a few at a time; adding tables increases runtime but not peak disk usage.

A *vectors* DataFrame has an integer ``vec_id`` and an ``embedding``; other columns are ignored.
Rows are excluded if the id is null, or the embedding is null, is all zeros, differs from the most
common dimension, or contains a null or non-finite component.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paytide.llm.batches import Batches, to_list_array, map_batches, with_arrow_columns
from paytide.llm.blocks import JoinSide, cogroup_in_blocks
from paytide.llm.corpus import bounded_sample
from paytide.llm.cross_polytope import CrossPolytopeHash, bits_per_polytope
from paytide.operators.rows import union_by_name
from paytide.runtime import materialize, materialize_with_cleanup, release_shuffles

_PAIR_SCHEMA = "query_id bigint, vec_id bigint, score double"
# Maximum number of elements in a block of vectors or a distance matrix.
_BLOCK_CELLS = 1 << 18


@dataclass(frozen=True)
class VectorIndex:
    """A materialized table of ``n_rows`` vectors and the ``buckets`` assigned by ``hashing``."""

    rows: DataFrame
    n_rows: int
    hashing: CrossPolytopeHash


def build_index(
    vectors: DataFrame, n_tables: int = 16, rows_per_bucket: int = 256, seed: int = 0
) -> VectorIndex:
    """Index all valid vectors in hash tables with about ``rows_per_bucket`` rows in each bucket."""
    valid_vectors = _filter_valid_vectors(vectors)
    dimension_counts = valid_vectors.groupBy(
        F.size("embedding").alias("dimension")
    ).count()
    dimension, n_rows = dimension_counts.orderBy(
        F.desc("count"), "dimension"
    ).first() or (1, 0)
    n_bits = max(
        bits_per_polytope(dimension), round(math.log2(max(n_rows / rows_per_bucket, 1)))
    )
    hashing = CrossPolytopeHash(dimension, n_bits, n_tables, seed)
    hashed = with_arrow_columns(
        valid_vectors.filter(F.size("embedding") == dimension).distinct(),
        lambda embeddings: [
            _matrix_to_list_array(hashing.buckets(_to_matrix(embeddings)))
        ],
        F.col("embedding"),
        buckets="array<bigint>",
    )
    return VectorIndex(materialize(hashed), n_rows, hashing)


def tune_probes(
    index: VectorIndex, k: int = 10, target_recall: float = 0.98, sample_size: int = 200
) -> int:
    """Return the number of probes per table needed for recall at ``k`` to reach ``target_recall``.

    Recall is measured on at most ``sample_size`` indexed vectors, using a brute-force search of the
    full index as ground truth.
    """
    hashing = index.hashing
    sampled_rows = bounded_sample(index.rows, sample_size, index.n_rows, "vec_id")
    sample = sampled_rows.select("vec_id", "embedding").toArrow()
    # At most ``sample_size * k`` pairs are broadcast.
    ground_truth = F.broadcast(_brute_force_search(index, sample, k)).join(
        index.rows, "vec_id"
    )
    ground_truth = (
        ground_truth.groupBy("query_id", "vec_id")
        .agg(F.min("buckets").alias("buckets"))
        .toArrow()
    )
    if not ground_truth.num_rows:
        return hashing.n_buckets
    queries = _to_matrix(sample["embedding"])
    query_indices = pc.index_in(ground_truth["query_id"], sample["vec_id"]).to_numpy()
    neighbour_buckets = (
        pc.list_flatten(ground_truth["buckets"])
        .to_numpy()
        .reshape(ground_truth.num_rows, -1)
    )

    def compute_recall(n_probes: int) -> float:
        n_chunks = min(len(queries), 1 + queries.size * n_probes // _BLOCK_CELLS)
        chunks = np.array_split(queries, n_chunks)
        probes = chain.from_iterable(
            hashing.probes(chunk, n_probes) for chunk in chunks
        )
        hits = (
            np.isin(neighbour_buckets[query_indices == i], probed).any(axis=1)
            for i, probed in enumerate(probes)
        )
        return sum(map(np.sum, hits)) / ground_truth.num_rows

    n_probes = 1
    while n_probes < hashing.n_buckets and compute_recall(n_probes) < target_recall:
        n_probes = math.ceil(n_probes * 1.4)
    return min(n_probes, hashing.n_buckets)


def find_nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 10,
    n_probes: int | None = None,
    tables_per_pass: int = 4,
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours as ``(query_id, rank, vec_id, score)``.

    ``score`` is the exact distance in double precision, with ties broken by the smaller ``vec_id``.
    A query never matches its own id. Rows that share an id are deduplicated, keeping the smallest
    distance. Queries with fewer than ``k`` results are retried with more probes until they have
    ``k`` or every bucket has been searched. If omitted, ``n_probes`` is chosen by ``tune_probes``.
    ``tables_per_pass`` limits how many copies of the vectors are shuffled at once and does not
    affect the result.
    """
    if tables_per_pass < 1:
        raise ValueError("A pass must search at least one table")
    hashing, n_probes = index.hashing, n_probes or tune_probes(index, k)
    queries = (
        _filter_valid_vectors(queries)
        .filter(F.size("embedding") == hashing.dimension)
        .distinct()
    )
    results = materialize_with_cleanup(
        lambda: _search(index, queries, k, n_probes, tables_per_pass)
    )
    completed_ids = results.filter(F.col("rank") == k).select("query_id")
    incomplete_queries = queries.join(
        completed_ids.toDF("vec_id"), "vec_id", "left_anti"
    )
    if n_probes >= hashing.n_buckets or incomplete_queries.isEmpty():
        return results
    retry_results = find_nearest_neighbours(
        index, incomplete_queries, k, 8 * n_probes, tables_per_pass
    )
    return results.join(completed_ids, "query_id", "left_semi").unionByName(
        retry_results
    )


def _search(
    index: VectorIndex, queries: DataFrame, k: int, n_probes: int, tables_per_pass: int
) -> DataFrame:
    hashing = index.hashing
    query_probes = with_arrow_columns(
        queries,
        lambda embeddings: [
            _matrix_to_list_array(hashing.probes(_to_matrix(embeddings), n_probes))
        ],
        F.col("embedding"),
        batch_bytes=max(16 * _BLOCK_CELLS // n_probes, 1),
        buckets="array<bigint>",
    )
    query_probes = materialize(query_probes)
    results = []
    for start in range(0, hashing.n_tables, tables_per_pass):
        tables = range(start, start + tables_per_pass)
        results.append(materialize(_search_tables(index, query_probes, tables, k)))
        release_shuffles(queries.sparkSession)
    return _select_top_k(union_by_name(results), k)


def _search_tables(
    index: VectorIndex, query_probes: DataFrame, tables: range, k: int
) -> DataFrame:
    """Return each query's ``k`` nearest neighbours from its probed buckets in the given tables."""
    table_id = F.shiftright("bucket", index.hashing.n_bits)
    row_weight = F.lit(index.hashing.dimension / _BLOCK_CELLS)

    def build_join_side(df: DataFrame) -> JoinSide:
        exploded = df.select(
            "vec_id", "embedding", F.explode("buckets").alias("bucket")
        )
        filtered = exploded.filter(table_id.between(tables[0], tables[-1]))
        return JoinSide(filtered, F.struct("vec_id", "embedding"), row_weight)

    pairs = cogroup_in_blocks(
        "bucket",
        build_join_side(index.rows),
        build_join_side(query_probes),
        partial(_rerank, k),
        _PAIR_SCHEMA,
    )
    return _select_top_k(pairs, k)


def _brute_force_search(index: VectorIndex, queries: pa.Table, k: int) -> DataFrame:
    def search_partition(batches: Batches) -> Batches:
        for batch in batches:
            yield from _rerank(k, pa.table(batch), queries).to_batches()

    return _select_top_k(
        map_batches(index.rows.drop("buckets"), search_partition, _PAIR_SCHEMA), k
    )


def _select_top_k(pairs: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy("score", "vec_id")
    # Use dense_rank because a pair may appear in several tables. Spark applies this limit before
    # the shuffle.
    top_pairs = pairs.withColumn("place", F.dense_rank().over(rank_window)).filter(
        f"place <= {k}"
    )
    distinct_pairs = top_pairs.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    rank = F.row_number().over(rank_window).alias("rank")
    return distinct_pairs.select("query_id", rank, "vec_id", "score")


def _rerank(k: int, stored: pa.Table, queries: pa.Table) -> pa.Table:
    """Return each query's ``k`` nearest vectors in ``stored`` by exact distance."""
    query_ids = queries["vec_id"].to_numpy()
    ids = stored["vec_id"].to_numpy()
    results = [(query_ids[:0], ids[:0], np.zeros(0))]
    if len(ids):
        vectors = _to_matrix(stored["embedding"])
        chunk_size = max(_BLOCK_CELLS // len(ids), 1)
        for start in range(0, len(query_ids), chunk_size):
            query_chunk = _to_matrix(queries["embedding"][start : start + chunk_size])
            results.append(
                _compute_knn(
                    k, query_ids[start : start + chunk_size], query_chunk, ids, vectors
                )
            )
    columns = map(np.concatenate, zip(*results, strict=True))
    return pa.table(list(columns), ["query_id", "vec_id", "score"])


def _compute_knn(
    k: int,
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the exact ``k`` nearest neighbours of each query.

    Selects candidates with a matrix product, allowing for rounding error, then computes exact
    distances for those candidates only.
    """
    squared_norms = (queries**2).sum(axis=1)[:, None] + (vectors**2).sum(axis=1)
    is_not_self = query_ids[:, None] != ids
    squared_distances = np.where(
        is_not_self, squared_norms - 2 * queries @ vectors.T, np.inf
    )
    error_bound = squared_norms * (4 * (vectors.shape[1] + 2) * np.finfo(float).eps)
    kth = min(k, len(ids)) - 1
    threshold = np.partition(squared_distances + error_bound, kth, axis=1)[:, kth, None]
    row, column = np.nonzero(
        is_not_self & ~(squared_distances - error_bound > threshold)
    )

    scores = np.empty(len(row))
    chunk_size = max(_BLOCK_CELLS // vectors.shape[1], 1)
    for start in range(0, len(row), chunk_size):
        chunk = slice(start, start + chunk_size)
        scores[chunk] = np.sqrt(
            ((queries[row[chunk]] - vectors[column[chunk]]) ** 2).sum(axis=1)
        )
    order = np.lexsort((ids[column], scores, row))
    top_k = order[np.arange(len(row)) - np.searchsorted(row, row) < k]
    return query_ids[row[top_k]], ids[column[top_k]], scores[top_k]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    is_nonzero = F.exists("embedding", lambda x: x != 0)
    vectors_with_id = vectors.select(
        F.col("vec_id").cast("bigint"), "embedding"
    ).dropna(subset=["vec_id"])
    return vectors_with_id.filter(is_finite & is_nonzero)


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(embeddings)
        .to_numpy()
        .astype(np.float64)
        .reshape(len(embeddings), -1)
    )


def _matrix_to_list_array(values: np.ndarray) -> pa.ListArray:
    return to_list_array(values.ravel(), np.full(len(values), values[0].size))

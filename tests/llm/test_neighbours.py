"""Tests that cross-polytope LSH search has high recall and returns exact distances."""

from __future__ import annotations

import math

import numpy as np
import pytest

from paytide.llm import neighbours
from paytide.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from paytide.llm.neighbours import build_index, find_nearest_neighbours
from paytide.llm.queries import embedding_neighbours
from tests.compare import collect_values
from tests.llm.corpora import get_sample_dir, read_sample_rows, with_conflicting_columns

RESULT_COLUMNS = ("query_id", "rank", "vec_id", "score")


def create_embeddings_df(spark, rows):
    return spark.createDataFrame(
        rows, "vec_id bigint, embedding array<double>"
    ).coalesce(2)


def test_fast_transform_matches_hadamard_matrix():
    h2 = np.array([[1, 1], [1, -1]])
    assert np.allclose(
        hadamard_transform(np.eye(8)), np.kron(h2, np.kron(h2, h2)) / 8**0.5
    )


@pytest.mark.parametrize("n_bits", [4, 5, 9])
def test_probes_start_at_query_bucket_and_cover_all_buckets(n_bits):
    hasher = CrossPolytopeHash(dimension=5, n_bits=n_bits, n_tables=3)
    points = np.random.default_rng(0).normal(size=(20, 5))
    probes = hasher.probes(points, hasher.n_buckets)
    assert np.array_equal(probes[:, :, 0], hasher.buckets(points * 1e200))
    assert sorted(probes[0].ravel()) == list(range(3 * hasher.n_buckets))


def test_query_recall_is_at_least_90_percent(spark):
    points = {
        row["vec_id"]: row["embedding"]
        for row in read_sample_rows("embeddings", "sf0.1")
    }
    actual = sorted(
        collect_values(
            embedding_neighbours(spark, get_sample_dir("sf0.1")), *RESULT_COLUMNS
        )
    )
    query_ids = [vec_id for vec_id in points if vec_id % 100 == 0]
    n_true_positives = 0
    for query_id in query_ids:
        distances = {
            i: math.dist(points[query_id], points[i]) for i in points if i != query_id
        }
        _, ranks, ids, scores = zip(
            *(row for row in actual if row[0] == query_id), strict=True
        )
        assert ranks == tuple(range(1, 11))
        assert list(scores) == pytest.approx(
            sorted(distances[i] for i in ids), rel=1e-12
        )
        n_true_positives += len(
            set(ids) & set(sorted(distances, key=distances.get)[:10])
        )
    assert len(actual) == 10 * len(query_ids)
    assert n_true_positives >= 0.9 * len(actual)


def test_skips_invalid_vectors_and_searches_exhaustively_when_results_are_too_few(
    spark,
):
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (2, [0.0, 1.0]),
        (1, [0.0, -1.0]),
        (3, [-9.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    rows = [
        *valid_rows,
        (3, [-4.0, 0.0]),
        (None, [1.0, 0.0]),
        *enumerate(invalid_vectors, 10),
    ]
    embeddings_df = with_conflicting_columns(create_embeddings_df(spark, rows))
    queries_df = embeddings_df.filter("vec_id = 0 OR vec_id >= 10")
    result_df = find_nearest_neighbours(
        build_index(embeddings_df, n_tables=2), queries_df, n_probes=1
    )
    tied_score = math.sqrt(2)
    assert sorted(collect_values(result_df, *RESULT_COLUMNS)) == [
        (0, 1, 1, tied_score),
        (0, 2, 2, tied_score),
        (0, 3, 3, 5),
    ]


def test_splitting_skewed_bucket_preserves_smallest_ids(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_BLOCK_CELLS", 60)
    embeddings_df = create_embeddings_df(
        spark, [(max(i, 0), [3.0, 4.0]) for i in range(-20, 200)]
    )
    queries_df = embeddings_df.filter("vec_id IN (1, 99)")
    result_df = find_nearest_neighbours(
        build_index(embeddings_df, n_tables=2), queries_df, k=3
    )
    assert sorted(collect_values(result_df, "query_id", "rank", "vec_id")) == [
        *((1, rank, vec_id) for rank, vec_id in enumerate([0, 2, 3], 1)),
        *((99, rank, vec_id) for rank, vec_id in enumerate([0, 1, 2], 1)),
    ]


def test_multi_pass_search_finds_nearest_in_probed_buckets_of_all_tables(spark):
    points = np.random.default_rng(1).normal(size=(400, 8))
    embeddings_df = create_embeddings_df(spark, list(enumerate(points.tolist())))
    index = build_index(embeddings_df, n_tables=3)
    result_df = find_nearest_neighbours(
        index, embeddings_df.filter("vec_id < 40"), 3, n_probes=1, tables_per_pass=2
    )
    buckets = index.hashing.buckets(points)
    expected = []
    for query_id in range(40):
        candidate_ids = np.flatnonzero((buckets == buckets[query_id]).any(axis=1))
        nearest_ids = candidate_ids[
            np.argsort(np.linalg.norm(points[candidate_ids] - points[query_id], axis=1))
        ]
        expected += [(query_id, rank, nearest_ids[rank]) for rank in (1, 2, 3)]
    assert sorted(collect_values(result_df, "query_id", "rank", "vec_id")) == expected


def test_empty_input_returns_no_neighbours(spark):
    assert (
        find_nearest_neighbours(
            build_index(create_embeddings_df(spark, [])),
            create_embeddings_df(spark, []),
        ).collect()
        == []
    )

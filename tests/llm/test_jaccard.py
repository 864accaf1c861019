"""Tests that the prefix-tree similarity join matches a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paytide.llm import jaccard
from paytide.llm.jaccard import find_similar_documents
from paytide.llm.prefix_tree import find_similar_sets
from tests.compare import collect_values
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, generate_random_text


def meets_jaccard_threshold(left: set, right: set, percent: int) -> bool:
    overlap = len(left & right)
    return overlap > 0 and 100 * overlap >= percent * (len(left) + len(right) - overlap)


def compare_all_pairs(rows, n: int, percent: int) -> Counter:
    tokenized_texts = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {tuple(w[i : i + n]) for i in range(max(len(w) - n + 1, bool(w)))}
        for w in tokenized_texts
    ]
    links = [
        [
            j
            for j, right in enumerate(shingle_sets)
            if i != j and meets_jaccard_threshold(left, right, percent)
        ]
        for i, left in enumerate(shingle_sets)
    ]
    results = Counter()
    for i, (doc_id, _) in enumerate(rows):
        visited, frontier = set(), {i}
        while frontier:
            visited |= frontier
            frontier = {j for node in frontier for j in links[node]} - visited
        component_id = min(
            (rows[j][0] for j in visited if rows[j][0] is not None), default=None
        )
        results[doc_id, len(shingle_sets[i]), component_id, len(links[i])] += 1
    return results


def generate_near_duplicates(n_docs: int) -> list[tuple[int, str]]:
    """Generate texts by successive random edits, so many pairs are near the similarity threshold."""
    rng = random.Random(1)
    texts = [
        generate_random_text(seed, length).split()
        for seed, length in enumerate([12, 40, 90, 200], 20)
    ]
    while len(texts) < n_docs:
        words = list(rng.choice(texts))
        position = rng.choice([0, len(words), rng.randrange(len(words))])
        words[position : position + rng.randrange(2)] = rng.choices(
            "xyZ", k=rng.randrange(3)
        )
        texts.append(words)
    return list(
        zip(rng.sample(range(100, 999), n_docs), map(" ".join, texts), strict=True)
    )


@settings(deadline=None, max_examples=300, database=None)
@given(
    sets=st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=14),
    percent=st.sampled_from([1, 50, 80, 100]),
)
def test_prefix_tree_does_not_prune_similar_sets(sets, percent):
    build_ids = range(0, len(sets) * 2 // 3)
    probe_ids = range(len(sets) // 3, len(sets))
    actual = find_similar_sets(
        [np.array(sorted(tokens)) for tokens in sets], build_ids, probe_ids, percent
    )
    assert sorted((i, j) for i, matches in actual for j in matches) == [
        (i, j)
        for i in build_ids
        for j in probe_ids
        if i != j and meets_jaccard_threshold(sets[i], sets[j], percent)
    ]


@pytest.mark.parametrize(("n", "percent"), [(5, 80), (2, 93)])
def test_links_and_components_match_brute_force_across_blocks(
    spark, monkeypatch, request, n, percent
):
    monkeypatch.setattr(jaccard, "_BLOCK_SETS", 20)
    if n == 5:
        request.getfixturevalue("as_if_large")
    boundary_rows = [
        (20, generate_random_text(30, 8)),
        (21, generate_random_text(30, 9)),
        (22, generate_random_text(30, 7)),
    ]
    rows = (
        EDGE_CASE_DOCUMENTS
        + boundary_rows
        + generate_near_duplicates(250)
        + [(23, generate_random_text(7, 28_000))]
    )
    result_df = find_similar_documents(
        documents(spark, rows, clashing=True), n, percent
    )
    actual = collect_values(
        result_df, "doc_id", "n_shingles", "component_id", "n_links"
    )
    assert Counter(actual) == compare_all_pairs(rows, n, percent)

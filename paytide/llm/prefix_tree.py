"""Jaccard similarity join between two blocks of sets, using a prefix tree.

Stored sets are indexed as tree paths with their tokens in a global order, so sets with a common
prefix share nodes. All probe sets traverse the tree together: overlap with a prefix is computed
once for the whole subtree, and a probe is pruned when its remaining tokens, or those of the paths
in the subtree, are too few to reach the threshold.

Sets of sizes ``a`` and ``b`` with overlap ``o`` meet ``threshold_pct`` if and only if
``(100 + threshold_pct) * o >= threshold_pct * (a + b)``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import groupby
from typing import NamedTuple

import numpy as np

from paytide.llm.batches import lengths_to_offsets


class _Path(NamedTuple):
    """A set's index, its size, and the tokens it shares with any other set in the block."""

    member: int
    size: int
    tokens: np.ndarray


@dataclass
class _Node:
    """A node for the sets sharing a prefix of ``depth`` tokens that ends with ``edge``.

    ``smallest`` and ``reach`` are pruning bounds over these sets: the minimum set size, and the
    maximum of ``(100 + threshold_pct) * path length - threshold_pct * size``.
    """

    edge: np.ndarray
    depth: int
    smallest: int
    reach: int
    ends: list[_Path]
    children: list[_Node] = field(default_factory=list)


def find_similar_sets(
    sets: Sequence[np.ndarray],
    stored_indices: Sequence[int],
    probe_indices: Sequence[int],
    threshold_pct: int,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(stored index, similar probe indices)`` for each stored set that has matches.

    ``sets`` are non-empty arrays sorted in ascending order. ``stored_indices`` and
    ``probe_indices`` index into ``sets`` and may overlap. Self-matches are excluded.
    """
    paths = _build_paths(sets, threshold_pct)
    stored_paths, probe_paths = (
        [paths[i] for i in side if i in paths]
        for side in (stored_indices, probe_indices)
    )
    if not stored_paths or not probe_paths:
        return
    probe_ids, sizes, probe_tokens = zip(*probe_paths, strict=True)
    probe_ids = np.array(probe_ids)
    scaled_sizes = threshold_pct * np.array(sizes)
    lengths = np.array([len(tokens) for tokens in probe_tokens])
    n_tokens = 1 + max(path.tokens[-1] for path in paths.values())
    probe_positions = np.repeat(np.arange(len(probe_paths)), lengths)
    tokens = np.concatenate(probe_tokens)
    has_token = np.zeros((n_tokens, len(probe_paths)), bool)
    has_token[tokens, probe_positions] = True
    sort_keys = probe_positions * n_tokens + tokens
    end_offsets = np.cumsum(lengths)

    all_probes = np.arange(len(probe_paths))
    stack = [
        (
            _build_tree(stored_paths, threshold_pct),
            all_probes,
            np.zeros_like(all_probes),
        )
    ]
    while stack:
        node, active_probes, overlap = stack.pop()
        n_remaining = lengths[active_probes]
        if node.depth:
            overlap = overlap + has_token[node.edge][:, active_probes].sum(axis=0)
            n_remaining = end_offsets[active_probes] - np.searchsorted(
                sort_keys, active_probes * n_tokens + node.edge[-1], "right"
            )
        margin = (100 + threshold_pct) * overlap - scaled_sizes[active_probes]
        for path in node.ends:
            matches = probe_ids[active_probes[margin >= threshold_pct * path.size]]
            if len(matches := matches[matches != path.member]):
                yield path.member, matches
        can_match = (
            margin + (100 + threshold_pct) * n_remaining
            >= threshold_pct * node.smallest
        ) & (margin + node.reach >= (100 + threshold_pct) * node.depth)
        if can_match.any():
            active_probes, overlap = active_probes[can_match], overlap[can_match]
            stack.extend((child, active_probes, overlap) for child in node.children)


def _build_paths(sets: Sequence[np.ndarray], threshold_pct: int) -> dict[int, _Path]:
    """Build a path for each set with enough shared tokens to reach the threshold.

    Shared tokens are remapped to dense ids that preserve their order.
    """
    _, codes, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    token_ids = np.where(counts > 1, np.cumsum(counts > 1) - 1, -1)[codes]
    encoded_sets = np.split(
        token_ids, lengths_to_offsets([len(tokens) for tokens in sets])[1:-1]
    )
    paths = (
        _Path(i, len(encoded), encoded[encoded >= 0])
        for i, encoded in enumerate(encoded_sets)
    )
    return {
        path.member: path
        for path in paths
        if 100 * len(path.tokens) >= threshold_pct * path.size
    }


def _build_tree(paths: list[_Path], threshold_pct: int) -> _Node:
    roots: list[_Node] = []
    stack = [
        (sorted(paths, key=lambda path: path.tokens.astype(">u4").tobytes()), 0, roots)
    ]
    while stack:
        subtree_paths, start, siblings = stack.pop()
        # The paths are sorted, so the common prefix of the first and last is shared by all.
        first = subtree_paths[0].tokens
        last = subtree_paths[-1].tokens
        min_length = min(len(first), len(last))
        mismatches = np.flatnonzero(first[start:min_length] != last[start:min_length])
        depth = start + mismatches[0] if len(mismatches) else min_length
        node = _Node(
            edge=first[start:depth],
            depth=depth,
            smallest=min(path.size for path in subtree_paths),
            reach=max(
                (100 + threshold_pct) * len(path.tokens) - threshold_pct * path.size
                for path in subtree_paths
            ),
            ends=[path for path in subtree_paths if len(path.tokens) == depth],
        )
        siblings.append(node)
        branches = groupby(
            subtree_paths[len(node.ends) :],
            key=lambda path, position=depth: path.tokens[position],
        )
        stack.extend((list(branch), depth, node.children) for _, branch in branches)
    return roots[0]

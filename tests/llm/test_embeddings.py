"""Tests for cover trees and near-duplicate embeddings against all-pairs cosine similarity."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tallydesk.llm.cover_tree import CoverTree, cosine_to_euclidean, find_close_pairs
from tallydesk.llm.embeddings import (
    PartitionConfig,
    cluster_near_duplicates,
    find_similar_pairs,
)
from tests.llm.corpus import make_dataframe, reference_components, with_clashing_columns

VECTORS_SCHEMA = "vec_id long, embedding array<float>, label int"
FINE_GRAINED_LAYOUT = PartitionConfig(cell_size=12, max_pivots=20, block_size=16)


def random_unit_vectors(count, dimensions, seed):
    """Generate unit vectors, about a third each scattered, loosely and tightly clustered."""
    rng = np.random.default_rng(seed)
    noise_scales = rng.choice([3.0, 0.2, 0.01], (count, 1))
    centers = np.random.default_rng(0).normal(size=(3, dimensions))[
        rng.integers(3, size=count)
    ]
    points = centers + noise_scales * rng.normal(size=(count, dimensions))
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def reference_similar_pairs(rows, min_cosine=0.98):
    vectors = [
        (i, np.array(v, float), label)
        for i, v, label in rows
        if v and label is not None
    ]
    valid_vectors = [
        row for row in vectors if np.isfinite(row[1]).all() and row[1].any()
    ]
    unit_vectors = [
        (i, v / np.linalg.norm(v), (label, len(v))) for i, v, label in valid_vectors
    ]
    pairs = combinations(unit_vectors, 2)
    return [
        (a, b)
        for (a, u, group_a), (b, v, group_b) in pairs
        if group_a == group_b and u @ v >= min_cosine
    ]


def reference_clusters(rows):
    edges = reference_similar_pairs(rows)
    degrees = Counter(node for edge in edges for node in edge)
    roots = reference_components([row[0] for row in rows], edges)
    return sorted((i, degrees[i], root, i == root) for i, root in roots.items())


def collect_leaves(tree, node):
    if tree.fanouts[node] == 1:
        return [tree.centers[node]]
    return [
        point
        for child in tree.children(np.array([node]))
        for point in collect_leaves(tree, child)
    ]


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    points = random_unit_vectors(200, 4, seed=1)
    tree = CoverTree(points)
    assert sorted(collect_leaves(tree, 0)) == list(range(200))
    for node in np.flatnonzero(tree.fanouts > 1):
        children = tree.children(np.array([node]))
        centers = points[tree.centers[children]]
        child_scale = 2 ** (np.ceil(np.log2(tree.radii[node])) - 1)
        assert tree.centers[children[0]] == tree.centers[node]
        assert (
            cosine_to_euclidean(points[collect_leaves(tree, node)] @ centers[0]).max()
            <= tree.radii[node] + 1e-7
        )
        assert tree.radii[children].max() <= child_scale
        assert (
            cosine_to_euclidean(centers @ centers.T)[
                np.triu_indices(len(centers), 1)
            ].min()
            > child_scale
        )


@pytest.mark.parametrize(
    ("dimensions", "min_cosine"), [(1, 0.5), (3, 0.98), (16, 0.9), (64, -0.1)]
)
def test_dual_tree_traversal_finds_each_close_pair_once(dimensions, min_cosine):
    left = random_unit_vectors(150, dimensions, seed=2)
    right = random_unit_vectors(170, dimensions, seed=3)
    batches = find_close_pairs(CoverTree(left), CoverTree(right), min_cosine)
    actual = sorted(
        pair
        for left_indices, right_indices, _ in batches
        for pair in zip(left_indices, right_indices)
    )
    assert actual == list(zip(*np.nonzero(left @ right.T >= min_cosine)))


@pytest.mark.parametrize("layout", [PartitionConfig(), FINE_GRAINED_LAYOUT])
def test_clusters_of_edge_case_vectors_match_brute_force(spark, layout):
    points = random_unit_vectors(400, 4, seed=4).astype(np.float32).tolist()
    labelled = [(point, int(i % 5 == 0)) for i, point in enumerate(points)]
    labelled += [labelled[1]] * 30 + [([2 * value for value in points[1]], 0)]
    invalid_vectors = [None, [], [0.0] * 4, [1.0, None], [np.nan, 1.0], [np.inf, 1.0]]
    labelled += [(vector, 0) for vector in [*invalid_vectors, [1.0, 2.0]]] * 2 + [
        (points[1], None)
    ] * 2
    rows = [(vec_id, *row) for vec_id, row in enumerate(labelled)]
    vectors = with_clashing_columns(make_dataframe(spark, rows, VECTORS_SCHEMA))
    assert sorted(
        cluster_near_duplicates(vectors, 0.98, layout).collect()
    ) == reference_clusters(rows)


def test_similar_pairs_match_brute_force(spark):
    rows = [
        (n, point, 0)
        for n, point in enumerate(
            random_unit_vectors(150, 3, 5).astype(np.float32).tolist()
        )
    ]
    actual = find_similar_pairs(
        make_dataframe(spark, rows, VECTORS_SCHEMA), 0.9, FINE_GRAINED_LAYOUT
    ).collect()
    assert sorted(tuple(sorted(row[:2])) for row in actual) == reference_similar_pairs(
        rows, 0.9
    )


def test_clustering_includes_duplicate_rows_and_null_ids(spark):
    rows = [
        (3, [1.0, 0.0], 0),
        (3, [1.0, 0.0], 0),
        (None, [1.0, 0.01], 0),
        (None, None, 0),
    ]
    assert Counter(
        map(
            tuple,
            cluster_near_duplicates(
                make_dataframe(spark, rows, VECTORS_SCHEMA)
            ).collect(),
        )
    ) == {
        (3, 2, 3, True): 2,
        (None, 2, 3, False): 1,
        (None, 0, None, True): 1,
    }


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(make_dataframe(spark, [], VECTORS_SCHEMA)).isEmpty()

"""Tests that LSH finds the same near-duplicate vectors as an all-pairs comparison."""

import math

import numpy as np
import pytest

from tests.builders import collect_rows
from tests.comparing import assert_same_rows
from tests.llm import plain
from voltledger.llm.embeddings import near_duplicate_vectors


@pytest.fixture
def vectors(frames, with_clashes):
    return lambda rows: with_clashes(
        frames.of("vec_id long, embedding array<double>", rows)
    )


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def test_large_cluster_link_counts_are_exact_across_cliques_and_tiles(
    vectors, no_broadcast
):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(80, 48))
    cluster_specs = [(0, 0.0, 10), (0, 0.05, 50), (0, 0.25, 30), (1, 0.22, 40)]
    clusters = [
        centroids[c] + rng.normal(scale=noise, size=(n, 48))
        for c, noise, n in cluster_specs
    ]
    matrix = rng.permutation(np.vstack([centroids, 3 * centroids[2:9], *clusters]))
    cosines = normalize_rows(matrix) @ normalize_rows(matrix).T
    ids = range(len(matrix))
    components = plain.classes(ids, lambda left, right: cosines[left, right] >= 0.95)
    vectors_df = vectors(enumerate(matrix.tolist()))
    actual = near_duplicate_vectors(
        vectors_df, recall=1 - 1e-7, slice_items=16
    ).collect()
    expected = [
        (vec_id, n_links, min_id, vec_id == min_id)
        for vec_id, (min_id, n_links) in enumerate(components)
    ]
    assert_same_rows(actual, expected)


def test_high_recall_and_no_false_positives_near_threshold(vectors):
    base, orthogonal = np.random.default_rng(2).normal(size=(2, 1000, 64))
    base = normalize_rows(base)
    orthogonal = normalize_rows(
        orthogonal - base * (base * orthogonal).sum(axis=1, keepdims=True)
    )
    cosine = np.where(np.arange(1000) % 2, 0.950001, 0.949999)[:, None]
    matrix = np.vstack([base, cosine * base + np.sqrt(1 - cosine**2) * orthogonal])
    vectors_df = vectors(enumerate(matrix.tolist()))
    actual = collect_rows(near_duplicate_vectors(vectors_df), "vec_id", "n_links")
    assert not any(n_links for vec_id, n_links in actual if vec_id % 2 == 0)
    assert sum(n_links for _, n_links in actual) >= 0.99 * 1000


def test_edge_case_vectors_and_ids(vectors):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ] * 2
    rows = [
        (20, [1e200, 0.0]),
        (20, [1e200, 0.0]),
        (None, [1e-200, 0.0]),
        (21, [1.0, 0.0, 0.0]),
    ]
    expected = [
        (20, 2, 20, True),
        (20, 2, 20, False),
        (None, 2, 20, False),
        (21, 0, 21, True),
    ]
    actual = near_duplicate_vectors(
        vectors([*enumerate(invalid_vectors), *rows])
    ).collect()
    assert_same_rows(
        actual, [*((n, 0, n, True) for n in range(len(invalid_vectors))), *expected]
    )


def test_empty_input_returns_no_rows(vectors):
    assert near_duplicate_vectors(vectors([])).collect() == []

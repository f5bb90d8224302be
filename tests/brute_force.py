"""Slow, simple reference implementations used to validate the distributed algorithms."""

import math

import numpy as np


def haversine_km(a, b):
    """Great-circle distance between two (latitude, longitude) pairs."""
    lat1, lon1, lat2, lon2 = map(math.radians, (*a, *b))
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon1 - lon2) / 2) ** 2
    return 12742 * math.asin(
        math.sqrt(min(1, math.sin((lat1 - lat2) / 2) ** 2 + lon_term))
    )


def min_mean_distance(points, weights):
    """Minimize weighted mean distance by coarse-to-fine grid search, which relies on convexity."""
    coords = points[:, 0] + 1j * points[:, 1]
    norm_weights = weights / weights.sum()
    best = norm_weights @ coords
    radius = np.abs(coords - best).max()
    for _ in range(60):
        offsets = np.linspace(-radius, radius, 15)
        candidates = best + (offsets[:, None] + 1j * offsets).ravel()
        mean_distances = np.abs(candidates[:, None] - coords) @ norm_weights
        best = candidates[mean_distances.argmin()]
        radius = radius * 0.6
    return mean_distances.min()


def best_kmeans_cost(points, weights, k, n_init=60):
    """Return the lowest cost over ``n_init`` runs of Lloyd's algorithm with k-means++ seeding."""
    rng, costs = np.random.default_rng(1), []

    def squared_distances(centroids):
        return ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)

    for _ in range(n_init):
        centroids = [rng.choice(points)]
        while len(centroids) < k:
            sampling_weights = weights * squared_distances(centroids).min(axis=1)
            centroids.append(
                rng.choice(points, p=sampling_weights / sampling_weights.sum())
            )
        for _ in range(15):
            labels = squared_distances(centroids).argmin(axis=1)
            centroids = [
                np.average(points[labels == i], 0, weights[labels == i])
                for i in set(labels)
            ]
        costs.append(weights @ squared_distances(centroids).min(axis=1))
    return min(costs)


def exact_page_rank(edge_weights):
    """Solve PageRank exactly for a Counter of edges, returning (node, in-weight, out-weight, score)."""
    nodes = sorted({node for edge in edge_weights for node in edge})
    adjacency = np.array(
        [[edge_weights[source, target] for target in nodes] for source in nodes]
    )
    transitions = np.where(adjacency.any(axis=1, keepdims=True), adjacency, 1.0)
    transitions /= transitions.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), 0.15 / len(nodes))
    scores = np.linalg.solve(np.eye(len(nodes)) - 0.85 * transitions.T, teleport)
    return list(
        zip(
            nodes, adjacency.sum(0).tolist(), adjacency.sum(1).tolist(), scores.tolist()
        )
    )

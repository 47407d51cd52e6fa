"""Hierarchical k-means tree with best-bin-first leaf traversal (Muja and Lowe, 2009)."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_ITERATIONS = 10


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree rooted at node 0. Leaves are numbered separately, so that nearby leaves have close ids.

    A node's margin estimates how much its best vector outscores its centroid in inner product with a unit query.
    """

    centres: np.ndarray
    margins: np.ndarray
    children: list[list[int]]
    leaf_numbers: list[int]

    @classmethod
    def fit(cls, sample: np.ndarray, branching: int, leaf_size: int) -> KMeansTree:
        """Split the sample with k-means until each leaf has at most `leaf_size` vectors or only identical ones."""
        rng = np.random.default_rng(0)
        stack = [(sample, None)]
        centroids, margins, children = [], [], []
        while stack:
            vectors, parent = stack.pop()
            if parent is not None:
                children[parent].append(len(children))
            if len(vectors) > leaf_size:
                labels = _kmeans(
                    vectors, min(branching, -(-len(vectors) // leaf_size)), rng
                )
                clusters = [vectors[labels == label] for label in np.unique(labels)]
                stack += [
                    (cluster, len(children))
                    for cluster in clusters
                    if len(clusters) > 1
                ]
            centroids.append(vectors.mean(axis=0))
            margins.append(
                np.sqrt(2 * np.log(len(vectors)) * vectors.var(axis=0).mean())
            )
            children.append([])
        leaf_numbers = (
            np.cumsum([not child_ids for child_ids in children]) - 1
        ).tolist()
        return cls(np.array(centroids), np.array(margins), children, leaf_numbers)

    @property
    def leaf_count(self) -> int:
        return self.leaf_numbers[-1] + 1

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by following the nearest centroid at each level."""
        leaves = np.empty(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            if not self.children[node]:
                leaves[rows] = self.leaf_numbers[node]
            elif len(rows):
                nearest = _nearest_centroids(
                    vectors[rows], self.centres[self.children[node]]
                )
                stack += [
                    (child, rows[nearest == i])
                    for i, child in enumerate(self.children[node])
                ]
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves best-first by estimated inner product, keeping unexplored branches in a priority queue."""
        query_norm = np.linalg.norm(query)
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if child_ids := self.children[node]:
                priorities = (
                    self.centres[child_ids] @ query
                    + query_norm * self.margins[child_ids]
                )
                for entry in zip((-priorities).tolist(), child_ids):
                    heapq.heappush(queue, entry)
            else:
                yield self.leaf_numbers[node]


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (vectors @ centroids.T - (centroids**2).sum(axis=1) / 2).argmax(axis=1)


def _kmeans(
    vectors: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Return each vector's cluster label, using Lloyd's algorithm with k-means++ initialization."""
    seeds, distances = [], np.ones(len(vectors))
    while len(seeds) < num_clusters and distances.any():
        seeds.append(vectors[rng.choice(len(vectors), p=distances / distances.sum())])
        seed_distances = ((vectors - seeds[-1]) ** 2).sum(axis=1)
        distances = (
            np.minimum(distances, seed_distances) if len(seeds) > 1 else seed_distances
        )
    centroids = np.array(seeds)
    for _ in range(_ITERATIONS):
        membership = np.eye(len(centroids))[_nearest_centroids(vectors, centroids)].T
        membership = membership[membership.any(axis=1)]
        centroids = membership @ vectors / membership.sum(axis=1, keepdims=True)
    return _nearest_centroids(vectors, centroids)

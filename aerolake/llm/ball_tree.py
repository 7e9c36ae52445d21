"""Exact maximum inner product search by branch and bound on a ball tree (Ram and Gray, 2012)."""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np

NO_SCORE = np.iinfo(np.int64).min

# Relative tolerance added to the bounds so floating-point error never prunes a valid candidate.
_BOUND_TOLERANCE = 1e-9


@dataclass(frozen=True)
class BallTree:
    """A ball tree over integer vectors, which are stored in tree order. Node 0 is the root.

    Each row of ``nodes`` holds the node's vector range and its left child, or 0 for a leaf. The
    right child follows the left. Each row of ``balls`` holds the node's centroid, then its radius.
    """

    ids: np.ndarray
    vectors: np.ndarray
    nodes: np.ndarray
    balls: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, leaf_size: int) -> BallTree:
        """Build the tree, splitting each node at the median along the axis of two distant pivots."""
        order = np.argsort(ids, kind="stable")
        nodes = [[0, len(ids), 0]]
        balls = []
        for node in nodes:
            start, end, _ = node
            points = vectors[order[start:end]].astype(float)
            centroid = points.mean(axis=0)
            distances = np.linalg.norm(points - centroid, axis=1)
            balls.append(np.append(centroid, distances.max()))
            if end - start > leaf_size:
                left_pivot = points[distances.argmax()]
                right_pivot = points[
                    np.linalg.norm(points - left_pivot, axis=1).argmax()
                ]
                projection_order = np.argsort(
                    points @ (right_pivot - left_pivot), kind="stable"
                )
                order[start:end], node[2] = order[start:end][projection_order], len(
                    nodes
                )
                middle = (start + end) // 2
                nodes += [[start, middle, 0], [middle, end, 0]]
        return cls(ids[order], vectors[order], np.array(nodes), np.array(balls))

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, min_scores: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``k`` scores and ids at or above its minimum score, best first.

        Self-matches are excluded and empty slots hold ``NO_SCORE``. All queries share one best-first
        traversal; a branch is pruned for a query when its bound is below the current k-th score.
        """
        top_k = _TopKCandidates(len(queries), k, min_scores)
        points = queries.astype(float)
        norms = np.linalg.norm(points, axis=1)
        norm_bound = np.linalg.norm(self.balls[0, :-1]) + self.balls[0, -1]
        exact_dtype = _select_exact_dtype(norms.max(initial=0) * norm_bound)
        query_vectors = queries.astype(exact_dtype)
        vectors = self.vectors.astype(exact_dtype)

        heap = [(0.0, 0, np.arange(len(queries)), np.full(len(queries), np.inf))]
        while heap:
            _, node, active, bounds = heapq.heappop(heap)
            active = active[bounds >= top_k.floors[active]]
            if not len(active):
                continue
            start, end, left = self.nodes[node]
            if left:
                balls = self.balls[left : left + 2]
                margins = np.outer(
                    balls[:, -1] + _BOUND_TOLERANCE * norm_bound, norms[active]
                )
                for child, bounds in enumerate(
                    balls[:, :-1] @ points[active].T + margins, left
                ):
                    heapq.heappush(heap, (-bounds.mean(), child, active, bounds))
            else:
                scores = (query_vectors[active] @ vectors[start:end].T).astype(np.int64)
                scores[query_ids[active, None] == self.ids[start:end]] = NO_SCORE
                top_k.offer(active, scores, self.ids[start:end])
        top_k.scores[top_k.scores < min_scores[:, None]] = NO_SCORE
        return top_k.scores, top_k.ids


class _TopKCandidates:
    """The current top ``k`` candidates per query, and the minimum score for a new candidate."""

    def __init__(self, num_queries: int, k: int, min_scores: np.ndarray):
        self.scores = np.full((num_queries, k), NO_SCORE)
        self.ids = np.zeros((num_queries, k), np.int64)
        self.floors = min_scores.copy()

    def offer(self, active: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        meets_threshold = scores.max(axis=1) >= self.floors[active]
        active = active[meets_threshold]
        scores = scores[meets_threshold]
        ids = np.hstack([self.ids[active], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self.scores[active], scores])
        top_indices = np.lexsort((ids, ~scores))[:, : self.scores.shape[1]]
        self.scores[active] = np.take_along_axis(scores, top_indices, axis=1)
        self.ids[active] = np.take_along_axis(ids, top_indices, axis=1)
        self.floors[active] = np.maximum(self.floors[active], self.scores[active, -1])


def _select_exact_dtype(max_product: float) -> type:
    """Return the fastest dtype that represents inner products up to ``max_product`` exactly."""
    if max_product >= 2.0**63:
        raise OverflowError("inner products do not fit 64 bits; choose a smaller scale")
    return np.float64 if max_product < 2.0**52 else np.int64

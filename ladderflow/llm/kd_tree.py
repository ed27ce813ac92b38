"""A KD-tree for maximum inner product search over one shard's integer vectors."""

import heapq
import io
from dataclasses import dataclass

import numpy as np

# Scores are clipped to fit int64, leaving room for a lower sentinel that can be negated without overflow.
MAX_SCORE = 2**63 - 2
NO_SCORE = -MAX_SCORE - 1


@dataclass(frozen=True)
class KdTree:
    """A KD-tree stored as a complete binary tree: node ``n`` has children ``2n + 1`` and ``2n + 2``.

    Node ``n`` holds the points in row range ``spans[n]``; ``low[n]`` and ``high[n]`` are their tight bounding box.
    """

    ids: np.ndarray
    points: np.ndarray
    spans: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray, leaf_size: int) -> "KdTree":
        """Split at the median of the widest dimension until no leaf has more than ``leaf_size`` points."""
        num_nodes = 2 * 2 ** ((len(ids) - 1) // max(leaf_size, 2)).bit_length() - 1
        order = np.arange(len(ids))
        spans = np.zeros((num_nodes, 2), np.int64)
        low, high = np.zeros((2, num_nodes, points.shape[1]), np.int64)
        spans[0] = 0, len(ids)
        for node in range(num_nodes):
            start, end = spans[node]
            node_points = points[order[start:end]]
            low[node], high[node] = node_points.min(axis=0), node_points.max(axis=0)
            if 2 * node + 1 < num_nodes:
                half = (end - start) // 2
                split_dim = np.argmax(high[node] - low[node])
                order[start:end] = order[start:end][
                    np.argpartition(node_points[:, split_dim], half)
                ]
                spans[2 * node + 1], spans[2 * node + 2] = (start, start + half), (
                    start + half,
                    end,
                )
        min_dtype = np.min_scalar_type(-int(np.abs(points).max()) - 1)
        return cls(ids[order], points[order].astype(min_dtype), spans, low, high)

    def to_bytes(self) -> bytes:
        """Serialize the tree to bytes."""
        np.savez(buffer := io.BytesIO(), **vars(self))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> "KdTree":
        """Deserialize a tree produced by :meth:`to_bytes`."""
        return cls(**np.load(io.BytesIO(data)))

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, min_scores: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return each query's top ``k`` scores, their ids, and the total number of inner products computed.

        Scores below a query's minimum and the point with the query's own id are excluded. Ties go to the
        smaller id, and unused slots hold ``NO_SCORE``. All queries share one best-first traversal: the node
        with the highest upper bound is expanded next, for the queries whose k-th score it could still reach.
        """
        scores = np.full((len(queries), k), NO_SCORE)
        ids = np.zeros((len(queries), k), np.int64)
        positive = np.maximum(queries, 0).astype(float)
        negative = np.minimum(queries, 0).astype(float)
        max_abs_scores = (positive - negative) @ np.maximum(self.high[0], -self.low[0])
        # Floating-point products are exact as long as no sum exceeds 2 ** 53; Python integers are always exact.
        exact_dtype = float if max_abs_scores.max() < 2**52 else object
        tolerance = 0 if exact_dtype is float else max_abs_scores.max() * 1e-12
        thresholds, product_count = min_scores.copy(), 0

        heap = [(0.0, 0, np.arange(len(queries)), np.full(len(queries), np.inf))]
        while heap:
            _, node, active, bounds = heapq.heappop(heap)
            if not len(active := active[bounds >= thresholds[active]]):
                continue
            if 2 * node + 1 < len(self.spans):
                children = [2 * node + 1, 2 * node + 2]
                child_bounds = (
                    self.high[children] @ positive[active].T
                    + self.low[children] @ negative[active].T
                    + tolerance
                )
                for child, bounds in zip(children, np.maximum(child_bounds, NO_SCORE)):
                    heapq.heappush(heap, (-bounds.max(), child, active, bounds))
                continue

            leaf = slice(*self.spans[node])
            leaf_scores = queries[active].astype(exact_dtype) @ self.points[
                leaf
            ].T.astype(exact_dtype)
            leaf_scores = leaf_scores.clip(-MAX_SCORE, MAX_SCORE).astype(np.int64)
            product_count += leaf_scores.size
            leaf_scores[
                (leaf_scores < thresholds[active, None])
                | (query_ids[active, None] == self.ids[leaf])
            ] = NO_SCORE
            has_candidates = (leaf_scores > NO_SCORE).any(axis=1)
            active = active[has_candidates]
            leaf_scores = leaf_scores[has_candidates]
            all_scores = np.hstack([scores[active], leaf_scores])
            all_ids = np.hstack(
                [ids[active], np.broadcast_to(self.ids[leaf], leaf_scores.shape)]
            )
            top_k = np.lexsort((all_ids, -all_scores))[:, :k]
            scores[active], ids[active] = np.take_along_axis(
                all_scores, top_k, 1
            ), np.take_along_axis(all_ids, top_k, 1)
            thresholds[active] = np.maximum(thresholds[active], scores[active, -1])
        return scores, ids, product_count

"""An M-tree (Ciaccia, Patella and Zezula) for maximum inner product search over one shard.

The inner product is not a metric, so vectors are scaled uniformly and mapped onto the unit sphere
with one extra coordinate. A higher inner product with a query then means a shorter distance to the
normalized query (Bachrach et al., "Speeding Up the Xbox Recommender System"). Distances are used
only for pruning; scores are computed from the original vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Exceeds the rounding error of a distance on the unit sphere, so ties are never pruned.
_TOLERANCE = 1e-5


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


@dataclass(frozen=True)
class Page:
    """A tree node. Each entry has a vector, its distance to the node's pivot, and its subtree."""

    rows: np.ndarray
    parent_distances: np.ndarray
    radii: np.ndarray
    children: np.ndarray | None


class MetricTree:
    """A bulk-loaded M-tree. The last page is the root, with the first vector as its pivot."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, page_size: int) -> None:
        self.ids = ids
        self.vectors = vectors
        self.page_size = page_size
        norms = np.linalg.norm(vectors, axis=1)
        self.scale = norms.max() or 1.0
        extra_coordinate = np.sqrt(np.maximum(1 - (norms / self.scale) ** 2, 0))
        self._points = np.column_stack([vectors / self.scale, extra_coordinate])
        self._random = np.random.default_rng(0)
        self.pages: list[Page] = []
        self._load(np.arange(len(ids)), 0)

    def _load(self, rows: np.ndarray, centre: int) -> tuple[int, float]:
        """Build the subtree of `rows` around `centre`. Return its page id and covering radius."""
        distances = _cosine_to_euclidean(self._points[rows] @ self._points[centre])
        if len(rows) <= self.page_size:
            self.pages.append(Page(rows, distances, np.zeros(len(rows)), None))
        else:
            fanout = min(self.page_size, 2 * len(rows) // self.page_size)
            pivots = self._random.choice(len(rows), fanout, replace=False)
            similarity = self._points[rows] @ self._points[rows[pivots]].T
            # Jitter spreads duplicate vectors evenly across tied pivots, keeping the tree shallow.
            nearest = np.argmax(
                similarity + 1e-9 * self._random.random(similarity.shape), axis=1
            )
            nearest[pivots] = np.arange(fanout)
            subtrees = [
                self._load(rows[nearest == i], rows[pivot])
                for i, pivot in enumerate(pivots)
            ]
            children, radii = map(np.array, zip(*subtrees))
            self.pages.append(Page(rows[pivots], distances[pivots], radii, children))
        return len(self.pages) - 1, distances.max()


class BestFirstSearch:
    """Finds the top `k` `scores` and their `ids` for a batch of queries; empty slots score -inf.

    Each query has its own priority queue of pages, ordered by their distance lower bound, and
    stops when that exceeds the distance of its k-th best result. Pages are visited in batches of
    doubling size, so that all queries visiting the same page share one matrix product.
    """

    def __init__(
        self, tree: MetricTree, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> None:
        self._tree = tree
        self._query_ids = query_ids
        self._queries = queries
        norms = np.linalg.norm(queries, axis=1)
        self._scales = tree.scale * np.where(norms > 0, norms, 1)
        self.scores = np.full((len(queries), k), -np.inf)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.products = len(queries)
        self._bounds = np.full((len(queries), len(tree.pages)), np.inf)
        self._centre_distances = np.zeros_like(self._bounds)
        self._bounds[:, -1] = 0
        self._centre_distances[:, -1] = _cosine_to_euclidean(
            queries @ tree.vectors[0] / self._scales
        )

    def run(self) -> BestFirstSearch:
        """Visit pages until no queued page can improve a result."""
        all_queries = np.arange(len(self._queries))
        batch_size = 1
        while True:
            self._bounds[self._bounds > self._reach(all_queries)[:, None]] = np.inf
            cutoff = np.partition(self._bounds, batch_size - 1, axis=1)[
                :, [batch_size - 1]
            ]
            selected = np.isfinite(self._bounds) & (self._bounds <= cutoff)
            if not selected.any():
                return self
            for page_id in np.flatnonzero(selected.any(axis=0)):
                self._visit(page_id, np.flatnonzero(selected[:, page_id]))
            batch_size = min(2 * batch_size, len(self._tree.pages))

    def _reach(self, queries: np.ndarray) -> np.ndarray:
        return (
            _cosine_to_euclidean(self.scores[queries, -1] / self._scales[queries])
            + _TOLERANCE
        )

    def _visit(self, page_id: int, queries: np.ndarray) -> None:
        page = self._tree.pages[page_id]
        self._bounds[queries, page_id] = np.inf
        # Prune by the triangle inequality on stored distances, without reading the vectors.
        gaps = np.abs(
            self._centre_distances[queries, page_id][:, None] - page.parent_distances
        )
        is_candidate = gaps - page.radii <= self._reach(queries)[:, None]
        queries = queries[is_candidate.any(axis=1)]
        entry_mask = is_candidate.any(axis=0)
        rows = page.rows[entry_mask]
        scores = self._queries[queries] @ self._tree.vectors[rows].T
        self.products += scores.size
        if page.children is None:
            self._offer(queries, self._tree.ids[rows], scores)
        else:
            distances = _cosine_to_euclidean(scores / self._scales[queries, None])
            indices = np.ix_(queries, page.children[entry_mask])
            self._centre_distances[indices] = distances
            self._bounds[indices] = distances - page.radii[entry_mask]

    def _offer(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        scores[self._query_ids[queries, None] == ids] = -np.inf
        can_improve = (scores >= self.scores[queries, -1:]).any(axis=1)
        queries = queries[can_improve]
        scores = scores[can_improve]
        all_scores = np.hstack([self.scores[queries], scores])
        all_ids = np.hstack([self.ids[queries], np.broadcast_to(ids, scores.shape)])
        top_k = np.lexsort((all_ids, -all_scores))[:, : self.ids.shape[1]]
        self.scores[queries] = np.take_along_axis(all_scores, top_k, axis=1)
        self.ids[queries] = np.take_along_axis(all_ids, top_k, axis=1)

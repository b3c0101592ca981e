"""Vantage-point tree for maximum inner product search (MIPS) over one shard of vectors.

Inner products do not satisfy the triangle inequality. Scaling by the maximum norm and adding one coordinate
maps all vectors onto the unit sphere, where a query's nearest neighbour has the largest inner product
(Bachrach et al., 2014). Each node splits its vectors at the median distance from a vantage point (Yianilos, 1993).
"""

from typing import NamedTuple

import numpy as np

# Exceeds the floating-point error of a distance on the unit sphere, so pruning never drops a tied result.
_EPSILON = 1e-6
_NO_ID = np.iinfo(np.int64).max


class VantagePointTree(NamedTuple):
    """Array-backed binary tree rooted at node 0. Node ``n`` has near child ``2n + 1`` and far child ``2n + 2``."""

    ids: np.ndarray
    vectors: np.ndarray
    # Per internal node: the row index of its vantage point and its split radius.
    vantages: np.ndarray
    radii: np.ndarray


def build_tree(
    ids: np.ndarray, vectors: np.ndarray, leaf_size: int
) -> VantagePointTree:
    """Build a balanced tree that is independent of the input row order."""
    points = _project_to_unit_sphere(vectors)[0]
    order = np.argsort(ids, kind="stable")
    num_internal_nodes = (1 << ((len(ids) - 1) // leaf_size).bit_length()) - 1
    vantages = np.zeros(num_internal_nodes, np.int64)
    radii = np.zeros(num_internal_nodes)
    ranges = [(0, len(ids))]
    for node in range(num_internal_nodes):
        start, end = ranges[node]
        row_idx = order[start:end]
        mid = (start + end) // 2
        # Pick the row farthest from the parent's vantage point: boundary points give the widest distance spread.
        vantages[node] = row_idx[-1]
        distances = _cosine_to_euclidean(points[row_idx] @ points[row_idx[-1]])
        distance_order = np.argsort(distances, kind="stable")
        order[start:end], radii[node] = (
            row_idx[distance_order],
            distances[distance_order[mid - start]],
        )
        ranges += [(start, mid), (mid, end)]
    return VantagePointTree(
        ids[order], vectors[order], np.argsort(order)[vantages], radii
    )


class NearestNeighbourSearch:
    """Find the top ``count`` rows by inner product for each query, excluding rows with the query's own id.

    A branch is pruned if ``factor`` times its distance lower bound exceeds the distance of the worst current
    result. A factor of 1 gives exact search; a returned row is at most ``factor`` times as far as a missed one.
    """

    def __init__(
        self,
        tree: VantagePointTree,
        query_ids: np.ndarray,
        queries: np.ndarray,
        count: int,
        factor: float,
    ):
        self._tree = tree
        self._query_ids = query_ids
        self._queries = queries
        self._factor = factor
        points, max_norm = _project_to_unit_sphere(tree.vectors)
        norms = np.linalg.norm(queries, axis=1)
        self._directions = queries / norms[:, None]
        self._scales = norms * max_norm
        self._vantage_points = points[tree.vantages, :-1]
        self.ids = np.full((len(queries), count), _NO_ID)
        self.scores = np.full((len(queries), count), -np.inf)
        self.compared = 0
        # The first pass scans only each query's own leaf to get an initial search radius for pruning.
        for first_pass in (True, False):
            self._visit(
                0,
                0,
                len(tree.ids),
                np.arange(len(queries)),
                np.zeros(len(queries)),
                first_pass,
            )

    def _visit(
        self,
        node: int,
        start: int,
        end: int,
        query_idx: np.ndarray,
        min_dist: np.ndarray,
        first_pass: bool,
    ) -> None:
        radius = (
            0
            if first_pass
            else _cosine_to_euclidean(
                self.scores[query_idx, -1] / self._scales[query_idx]
            )
            + _EPSILON
        )
        within_radius = min_dist * self._factor <= radius
        query_idx = query_idx[within_radius]
        min_dist = min_dist[within_radius]
        if not len(query_idx):
            return
        if node >= len(self._tree.radii):
            self._scan(start, end, query_idx if first_pass else query_idx[min_dist > 0])
            return
        margin = (
            _cosine_to_euclidean(
                self._directions[query_idx] @ self._vantage_points[node]
            )
            - self._tree.radii[node]
        )
        mid = (start + end) // 2
        self._visit(
            2 * node + 1,
            start,
            mid,
            query_idx,
            np.maximum(min_dist, margin),
            first_pass,
        )
        self._visit(
            2 * node + 2, mid, end, query_idx, np.maximum(min_dist, -margin), first_pass
        )

    def _scan(self, start: int, end: int, query_idx: np.ndarray) -> None:
        ids = self._tree.ids[start:end]
        vectors = self._tree.vectors[start:end]
        self.compared += len(query_idx) * len(ids)
        threshold = self.scores[query_idx, -1] - _EPSILON * self._scales[query_idx]
        mask = (self._queries[query_idx] @ vectors.T >= threshold[:, None]) & (
            self._query_ids[query_idx, None] != ids
        )
        matched_query_idx, row_idx = np.nonzero(mask)
        if not len(row_idx):
            return
        # Matrix product rounding depends on position. Sum in a fixed order so equal vectors get identical scores.
        matched_query_idx = query_idx[matched_query_idx]
        scores = np.zeros(len(row_idx))
        for query_component, vector_component in zip(self._queries.T, vectors.T):
            scores += query_component[matched_query_idx] * vector_component[row_idx]
        self._keep_best(matched_query_idx, ids[row_idx], scores)

    def _keep_best(
        self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        updated_idx = np.unique(query_idx)
        k = self.ids.shape[1]
        query_idx = np.concatenate([np.repeat(updated_idx, k), query_idx])
        ids = np.append(self.ids[updated_idx], ids)
        scores = np.append(self.scores[updated_idx], scores)
        order = np.lexsort((ids, -scores, query_idx))
        top_k = order[
            np.searchsorted(query_idx[order], updated_idx)[:, None] + np.arange(k)
        ]
        self.ids[updated_idx], self.scores[updated_idx] = ids[top_k], scores[top_k]


def _project_to_unit_sphere(vectors: np.ndarray) -> tuple[np.ndarray, float]:
    norms = np.linalg.norm(vectors, axis=1)
    return (
        np.column_stack(
            [vectors / norms.max(), np.sqrt(1 - (norms / norms.max()) ** 2)]
        ),
        norms.max(),
    )


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))

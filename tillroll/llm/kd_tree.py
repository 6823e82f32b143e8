"""KD-tree for batched nearest-neighbour search over the integer vectors of one shard.

Every metric is expressed as a cost, so a smaller (cost, id) is always the better neighbour.
Costs and their lower bounds (floors) are matrices with one row per query.
"""

import math
from collections.abc import Iterator, Sequence
from heapq import heappop, heappush

import numpy as np

Neighbour = tuple[int, int]

UNBOUNDED = (math.inf, 0)

# Queries traverse the tree in batches of this size, so scanning a leaf is one matrix product.
_QUERY_BATCH_SIZE = 512


class InnerProduct:
    """Inner product similarity, negated so that a higher product has a lower cost."""

    sign = -1

    @staticmethod
    def costs(points: np.ndarray, queries: np.ndarray) -> np.ndarray:
        return queries @ -points.T

    @staticmethod
    def floors(low: np.ndarray, high: np.ndarray, queries: np.ndarray) -> np.ndarray:
        """Return cost lower bounds from the bounding box corner furthest along each query."""
        return np.maximum(queries, 0) @ (low - high).T - queries @ low.T


class SquaredDistance:
    """Squared Euclidean distance."""

    sign = 1

    @staticmethod
    def costs(points: np.ndarray, queries: np.ndarray) -> np.ndarray:
        return (
            (queries**2).sum(axis=1)[:, None]
            + (points**2).sum(axis=1)
            - 2 * queries @ points.T
        )

    @staticmethod
    def floors(low: np.ndarray, high: np.ndarray, queries: np.ndarray) -> np.ndarray:
        """Return cost lower bounds from the bounding box point closest to each query."""
        queries = queries[:, None]
        return ((np.clip(queries, low, high) - queries) ** 2).sum(axis=2)


METRICS = {"inner_product": InnerProduct, "squared_distance": SquaredDistance}


class TopKNeighbours:
    """Tracks the ``costs`` and ``ids`` of the top ``k`` neighbours, one row per query, best first.

    Each row is initially filled with the query's bound, so its last entry is always the pruning
    threshold. ``is_found`` distinguishes real neighbours from the remaining placeholders.
    """

    def __init__(self, bound_costs: np.ndarray, bound_ids: np.ndarray, k: int):
        self.costs = np.repeat(bound_costs[:, None], k, axis=1)
        self.ids = np.repeat(bound_ids[:, None], k, axis=1)
        self.is_found = np.zeros(self.ids.shape, bool)

    def admit(
        self, rows: np.ndarray, costs: np.ndarray, ids: np.ndarray | int
    ) -> np.ndarray:
        """Return whether each (cost, id) is no worse than the kth neighbour in its row."""
        kth_cost = self.costs[rows, -1]
        return (costs < kth_cost) | ((costs == kth_cost) & (ids <= self.ids[rows, -1]))

    def add(self, rows: np.ndarray, costs: np.ndarray, ids: np.ndarray) -> None:
        """Merge candidates into each row's top k. ``rows`` may contain repeated indices."""
        unique_rows = np.unique(rows)
        k = self.ids.shape[1]
        is_found = np.append(np.ones(len(rows), bool), self.is_found[unique_rows])
        costs = np.append(costs, self.costs[unique_rows])
        ids = np.append(ids, self.ids[unique_rows])
        rows = np.append(rows, np.repeat(unique_rows, k))
        order = np.lexsort((ids, costs, rows))
        top_k = order[np.searchsorted(rows[order], unique_rows)[:, None] + np.arange(k)]
        self.costs[unique_rows], self.ids[unique_rows] = costs[top_k], ids[top_k]
        self.is_found[unique_rows] = is_found[top_k]


class KdTree:
    """Splits points at the median of their widest axis until each leaf has at most ``leaf_size``.

    Each node stores the minimal bounding box and smallest id of its points, so large groups of
    identical vectors are pruned by id instead of being scanned. ``leaves_read`` counts a leaf
    once for each query that was compared with its points.
    """

    def __init__(
        self, ids: np.ndarray, points: np.ndarray, metric: str, leaf_size: int
    ):
        order = np.arange(len(ids))
        self._spans = [(0, len(ids))]
        self._left_child: list[int | None] = []
        self._first_id: list[int] = []
        lows, highs = [], []
        for start, stop in self._spans:
            rows = order[start:stop]
            node_points = points[rows]
            lows.append(node_points.min(axis=0))
            highs.append(node_points.max(axis=0))
            self._first_id.append(int(ids[rows].min()))
            if stop - start <= leaf_size:
                self._left_child.append(None)
                continue
            axis = np.argmax(highs[-1].astype(float) - lows[-1])
            order[start:stop] = rows[np.lexsort((ids[rows], node_points[:, axis]))]
            median = (start + stop) // 2
            self._left_child.append(len(self._spans))
            self._spans += [(start, median), (median, stop)]
        self._low = np.array(lows)
        self._high = np.array(highs)
        self._reach = np.abs(np.array([lows[0], highs[0]], float)).max(axis=0)
        self._ids = ids[order]
        self._points = points[order]
        self._metric = METRICS[metric]
        self.leaves_read = 0

    def search(
        self,
        query: np.ndarray,
        k: int,
        kth: Neighbour = UNBOUNDED,
        skip_id: int | None = None,
    ) -> list[Neighbour]:
        """Run :meth:`search_all` for a single query and return its (cost, id) neighbours."""
        top_k = self.search_all(
            query[None], k, [kth], None if skip_id is None else [skip_id]
        )
        return list(
            zip(
                map(int, top_k.costs[top_k.is_found]),
                top_k.ids[top_k.is_found].tolist(),
            )
        )

    def search_all(
        self,
        queries: np.ndarray,
        k: int,
        kth: Sequence[Neighbour],
        skip_ids: Sequence[int] | None = None,
    ) -> TopKNeighbours:
        """Find each query's top ``k`` neighbours no worse than its ``kth``, excluding its skip id.

        Arithmetic is exact and uses the fastest dtype that can represent every intermediate sum.
        """
        cost_limit = (
            int(((self._reach + np.abs(queries.astype(float))) ** 2).sum(axis=1).max())
            * 2
            + 1
        )
        dtype = (
            np.float64
            if cost_limit < 2**53
            else np.int64 if cost_limit < 2**63 else object
        )
        bound_costs = np.array(
            [max(-cost_limit, min(cost, cost_limit)) for cost, _ in kth], dtype
        )
        top_k = TopKNeighbours(
            bound_costs, np.array([vec_id for _, vec_id in kth], np.int64), k
        )
        queries = queries.astype(dtype)
        excluded_ids = None if skip_ids is None else np.asarray(skip_ids)
        for batch in self._convoys(queries, np.arange(len(queries)), node=0):
            for leaf, rows in self._best_first(queries, batch, top_k):
                self._read(leaf, queries, rows, excluded_ids, top_k)
        return top_k

    def _convoys(
        self, queries: np.ndarray, rows: np.ndarray, node: int
    ) -> Iterator[np.ndarray]:
        """Split the query indices ``rows`` into batches that descend into the same subtree."""
        if (left := self._left_child[node]) is None or len(rows) <= _QUERY_BATCH_SIZE:
            yield from (
                rows[start : start + _QUERY_BATCH_SIZE]
                for start in range(0, len(rows), _QUERY_BATCH_SIZE)
            )
        else:
            goes_left = np.less_equal(*self._floors([left, left + 1], queries[rows]))
            yield from self._convoys(queries, rows[goes_left], left)
            yield from self._convoys(queries, rows[~goes_left], left + 1)

    def _best_first(
        self, queries: np.ndarray, batch: np.ndarray, top_k: TopKNeighbours
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield leaves in order of their cost lower bound, each with its active query indices.

        A node is pruned for a query if its bounding box cannot improve on the current kth neighbour.
        """
        frontier = [
            (0, self._first_id[0], 0, batch, *self._floors([0], queries[batch]))
        ]
        while frontier:
            _, min_id, node, rows, min_costs = heappop(frontier)
            rows = rows[top_k.admit(rows, min_costs, min_id)]
            if not len(rows):
                continue
            if (left := self._left_child[node]) is None:
                yield node, rows
                continue
            for child, min_costs in enumerate(
                self._floors([left, left + 1], queries[rows]), left
            ):
                heappush(
                    frontier,
                    (min_costs.min(), self._first_id[child], child, rows, min_costs),
                )

    def _floors(self, nodes: list[int], queries: np.ndarray) -> np.ndarray:
        """Return bounding box cost lower bounds, with one row per node and one column per query."""
        low, high = (
            corners[nodes].astype(queries.dtype) for corners in (self._low, self._high)
        )
        return self._metric.floors(low, high, queries).T

    def _read(
        self,
        leaf: int,
        queries: np.ndarray,
        rows: np.ndarray,
        skip_ids: np.ndarray | None,
        top_k: TopKNeighbours,
    ) -> None:
        self.leaves_read += len(rows)
        span = slice(*self._spans[leaf])
        costs = self._metric.costs(
            self._points[span].astype(queries.dtype), queries[rows]
        )
        query_idx, point_idx = np.divmod(
            np.flatnonzero(costs <= top_k.costs[rows, -1:]), costs.shape[1]
        )
        rows = rows[query_idx]
        costs = costs[query_idx, point_idx]
        ids = self._ids[span][point_idx]
        is_candidate = top_k.admit(rows, costs, ids)
        if skip_ids is not None:
            is_candidate &= ids != skip_ids[rows]
        if is_candidate.any():
            top_k.add(rows[is_candidate], costs[is_candidate], ids[is_candidate])

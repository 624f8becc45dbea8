"""An M-tree (Ciaccia, Patella and Zezula, 1997) for maximum inner product search over integer vectors.

The inner product is not a metric, so indexed vectors are augmented with one coordinate that gives them
all the same norm. With that coordinate set to 0 for queries, maximising the inner product is equivalent
to minimising the Euclidean distance.
"""

import heapq
from dataclasses import dataclass

import numpy as np

PAGE_ENTRIES = 128
# To allow for floating-point error, prune only when a bound is exceeded by this fraction of the vector norm.
_TOLERANCE = 1e-6
_LONG = np.iinfo(np.int64)


@dataclass(frozen=True)
class Page:
    """A tree node. Each entry holds a vector's row index and its distance to the page's routing vector.

    Entries of an internal page also hold a child page and the covering radius of its subtree.
    """

    rows: np.ndarray
    parent_distances: np.ndarray
    radii: np.ndarray
    children: list[int]


class MTree:
    """A bulk-loaded M-tree over ``vectors`` and their ``ids``. Page 0 is the root."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, page_entries: int = PAGE_ENTRIES
    ):
        self.ids = ids
        self.vectors = vectors
        self.pages = []
        self.distances_computed = 0
        sq_norms = np.square(vectors, dtype=float).sum(axis=1)
        self._square = sq_norms.max()
        self.points = np.column_stack((vectors, np.sqrt(self._square - sq_norms)))
        self._load(np.arange(len(ids)), np.zeros(len(ids)), page_entries)

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query indices, ids and scores of each query's top ``k`` matches, excluding its own id.

        All queries share one best-first traversal. The page with the smallest lower bound for any query is
        visited next, but only for the queries whose current k-th best score it could still match.
        """
        sq_norm_sums = np.square(queries, dtype=float).sum(axis=1) + self._square
        slack = _TOLERANCE * np.sqrt(sq_norm_sums)
        # These sums bound every partial sum of an inner product, and doubles are exact for integers up to 2**53.
        is_exact = sq_norm_sums.max() < 2.0**52
        top_k = _TopKMatches(len(queries), k)
        search_radii = np.full(len(queries), np.inf)
        all_queries = np.arange(len(queries))
        zeros = np.zeros(len(queries))
        heap = [(0.0, 0, all_queries, zeros, zeros)]
        while heap:
            _, page_idx, active, parent_distances, lower_bounds = heapq.heappop(heap)
            page = self.pages[page_idx]
            is_active = lower_bounds <= search_radii[active]
            active = active[is_active]
            parent_distances = parent_distances[is_active]
            # Prune entries with the triangle inequality on stored distances before computing new ones.
            is_candidate = (
                np.abs(parent_distances[:, None] - page.parent_distances) - page.radii
                <= search_radii[active, None]
            )
            active = active[is_candidate.any(axis=1)]
            entries = np.flatnonzero(is_candidate.any(axis=0))
            if not len(active):
                continue
            rows = page.rows[entries]
            products = queries[active].astype(float) @ self.points[rows, :-1].T
            self.distances_computed += products.size
            distances = _distances(sq_norm_sums[active, None], products)
            lower_bounds = distances - page.radii[entries]
            in_range = lower_bounds <= search_radii[active, None]
            if page.children:
                for column in np.flatnonzero(in_range.any(axis=0)):
                    mask = in_range[:, column]
                    child_state = (
                        active[mask],
                        distances[mask, column],
                        lower_bounds[mask, column],
                    )
                    heapq.heappush(
                        heap,
                        (
                            child_state[-1].min(),
                            page.children[entries[column]],
                            *child_state,
                        ),
                    )
            else:
                query_idx, entry_idx = np.nonzero(
                    in_range & (query_ids[active, None] != self.ids[rows])
                )
                scores = (
                    products.astype(np.int64)
                    if is_exact
                    else _saturating_inner_products(queries[active], self.vectors[rows])
                )
                full, kth_scores = top_k.offer(
                    active[query_idx],
                    self.ids[rows[entry_idx]],
                    scores[query_idx, entry_idx],
                )
                search_radii[full] = np.where(
                    kth_scores == _LONG.min,
                    np.inf,
                    _distances(sq_norm_sums[full], kth_scores) + slack[full],
                )
        return top_k.matches()

    def _load(
        self, rows: np.ndarray, parent_distances: np.ndarray, capacity: int
    ) -> int:
        page_idx = len(self.pages)
        if len(rows) <= capacity:
            self.pages.append(Page(rows, parent_distances, np.zeros(len(rows)), []))
            return page_idx
        points = self.points[rows]
        groups = _partition_points(points, min(capacity, -(-2 * len(rows) // capacity)))
        pivots = [group[_nearest_to_centroid(points[group])] for group in groups]
        pivot_distances = [
            np.linalg.norm(points[group] - points[pivot], axis=1)
            for group, pivot in zip(groups, pivots)
        ]
        page = Page(
            rows[pivots],
            parent_distances[pivots],
            np.array([dists.max() for dists in pivot_distances]),
            [],
        )
        self.pages.append(page)
        page.children.extend(
            self._load(rows[group], dists, capacity)
            for group, dists in zip(groups, pivot_distances)
        )
        return page_idx


class _TopKMatches:
    """The running top ``k`` matches per query, ordered by descending score, then ascending id."""

    def __init__(self, n_queries: int, k: int):
        self._ids = np.zeros((n_queries, k), np.int64)
        self._scores = np.zeros((n_queries, k), np.int64)
        self._is_taken = np.zeros((n_queries, k), bool)

    def offer(
        self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge in new matches. Return the updated queries that now have ``k`` matches, and their k-th scores."""
        updated = np.unique(queries)
        query_idx, ranks = np.nonzero(self._is_taken[updated])
        existing = updated[query_idx], ranks
        queries = np.r_[existing[0], queries]
        ids = np.r_[self._ids[existing], ids]
        scores = np.r_[self._scores[existing], scores]
        order = np.lexsort((ids, ~scores, queries))
        ranks = np.arange(len(order)) - np.searchsorted(queries[order], queries[order])
        order = order[ranks < self._ids.shape[1]]
        ranks = ranks[ranks < self._ids.shape[1]]
        slots = queries[order], ranks
        self._ids[slots], self._scores[slots], self._is_taken[slots] = (
            ids[order],
            scores[order],
            True,
        )
        full = updated[self._is_taken[updated, -1]]
        return full, self._scores[full, -1]

    def matches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return (
            np.nonzero(self._is_taken)[0],
            self._ids[self._is_taken],
            self._scores[self._is_taken],
        )


def _partition_points(points: np.ndarray, max_groups: int) -> list[np.ndarray]:
    """Assign each point to the nearest of up to ``max_groups`` seeds, chosen by farthest-first traversal."""
    sq_norms = np.square(points).sum(axis=1)
    assignments = np.zeros(len(points), int)
    min_sq_distances = np.full(len(points), np.inf)
    seed = 0
    for group in range(max_groups):
        sq_distances = sq_norms + sq_norms[seed] - 2 * (points @ points[seed])
        assignments[sq_distances < min_sq_distances] = group
        min_sq_distances = np.minimum(min_sq_distances, sq_distances)
        seed = min_sq_distances.argmax()
    order = np.lexsort((min_sq_distances, assignments))
    sizes = np.bincount(assignments)
    if sizes.max() > 0.9 * len(points):
        # Duplicate points can't be separated by distance, so split evenly to keep the tree shallow.
        return np.array_split(order, max_groups)
    return np.split(order, np.cumsum(sizes[sizes > 0])[:-1])


def _nearest_to_centroid(points: np.ndarray) -> int:
    return np.linalg.norm(points - points.mean(axis=0), axis=1).argmin()


def _distances(sq_norm_sums: np.ndarray, products: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(sq_norm_sums - 2.0 * products, 0))


def _saturating_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products with arbitrary precision, then clip them to the int64 range."""
    return np.clip(
        left.astype(object) @ right.astype(object).T, _LONG.min, _LONG.max
    ).astype(np.int64)

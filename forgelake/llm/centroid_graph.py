"""The in-memory part of a vector index: balanced cluster centroids and a graph for nearest-neighbour search."""

from dataclasses import dataclass

import numpy as np

_NEAR_EDGES, _FAR_EDGES = 20, 3
_VALUES_PER_BATCH = 1 << 22


@dataclass(frozen=True)
class CentroidGraph:
    """A proximity graph over unit-length ``centroids``.

    Each centroid has ``edges`` to its nearest neighbours, to a few random centroids, and to the next centroid by index,
    which keeps the graph connected.
    """

    centroids: np.ndarray
    edges: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_clusters: int, seed: int) -> "CentroidGraph":
        """Partition a sample of unit vectors into ``n_clusters`` equal-sized clusters and link their centroids."""
        rng = np.random.default_rng(seed)
        centroids = normalize_vectors(
            np.array(_fit_balanced_centroids(sample, n_clusters, rng))
        ).astype(np.float32)
        k = min(_NEAR_EDGES + 1, n_clusters)
        batches = np.array_split(centroids, 1 + n_clusters**2 // _VALUES_PER_BATCH)
        knn_edges = np.concatenate(
            [
                np.argpartition(-batch @ centroids.T, k - 1)[:, :k].copy()
                for batch in batches
            ]
        )
        random_edges = rng.integers(n_clusters, size=(n_clusters, _FAR_EDGES))
        edges = np.sort(
            np.column_stack(
                [knn_edges, random_edges, np.roll(np.arange(n_clusters), -1)]
            )
        )
        # Replace duplicate edges with self-loops, which the search never follows.
        return cls(
            centroids,
            np.where(
                np.diff(edges, prepend=-1) == 0, np.arange(n_clusters)[:, None], edges
            ),
        )

    def __len__(self) -> int:
        return len(self.centroids)

    def wider(self, beam_width: int) -> int:
        """Return the next beam width to try, or the centroid count if its edges could reach every centroid anyway."""
        return (
            len(self)
            if 4 * beam_width * self.edges.shape[1] >= len(self)
            else 4 * beam_width
        )

    def search(
        self, vectors: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find each unit vector's ``beam_width`` nearest centroids and their squared distances by best-first search.

        All searches advance together, one centroid per step. The result is exact if the beam covers every centroid.
        """
        vectors = vectors.astype(np.float32)
        beam_width = min(beam_width, len(self))
        candidates = np.tile(
            np.linspace(0, len(self), beam_width, endpoint=False).astype(np.int64),
            (len(vectors), 1),
        )
        distances = np.maximum(0, 2 - 2 * vectors @ self.centroids[candidates[0]].T)
        frontier = np.ones(candidates.shape, bool)
        visited = np.zeros((len(vectors), len(self)), bool)
        visited[:, candidates[0]] = True
        while beam_width < len(self) and len(
            active_rows := np.flatnonzero(frontier.any(axis=1))
        ):
            nearest = np.where(
                frontier[active_rows], distances[active_rows], np.inf
            ).argmin(axis=1)
            frontier[active_rows, nearest] = False
            neighbours = self.edges[candidates[active_rows, nearest]]
            is_new = ~visited[active_rows[:, None], neighbours]
            visited[active_rows[:, None], neighbours] = True
            neighbour_distances = np.full(neighbours.shape, np.inf, np.float32)
            cosines = np.einsum(
                "ij,ij->i",
                self.centroids[neighbours[is_new]],
                vectors[active_rows[np.nonzero(is_new)[0]]],
            )
            neighbour_distances[is_new] = np.maximum(0, 2 - 2 * cosines)
            top_k = np.argpartition(
                np.hstack([distances[active_rows], neighbour_distances]), beam_width - 1
            )[:, :beam_width]
            for state, new_values in (
                (candidates, neighbours),
                (distances, neighbour_distances),
                (frontier, is_new),
            ):
                state[active_rows] = np.take_along_axis(
                    np.hstack([state[active_rows], new_values]), top_k, axis=1
                )
        order = np.argsort(distances, kind="stable")
        return np.take_along_axis(candidates, order, axis=1), np.take_along_axis(
            distances, order, axis=1
        )


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision, avoiding overflow. All-zero rows remain zero."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64)
    scaled = vectors / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(1, np.sqrt((scaled**2).sum(axis=1, keepdims=True)))


def _fit_balanced_centroids(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Fit centroids by bisecting k-means, splitting the points in proportion to each side's cluster count."""
    if n_clusters == 1:
        return [points.mean(axis=0)]
    n_left = n_clusters // 2
    direction = rng.standard_normal(points.shape[1], np.float32)
    split_index = len(points) * n_left // n_clusters
    for _ in range(6):
        left, right = np.split(
            points[np.argpartition(points @ direction, split_index)], [split_index]
        )
        direction = right.mean(axis=0) - left.mean(axis=0)
    return _fit_balanced_centroids(left, n_left, rng) + _fit_balanced_centroids(
        right, n_clusters - n_left, rng
    )

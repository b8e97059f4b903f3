"""Two-level routing of vectors to the nearest inverted lists of an index.

A few coarse centroids partition the space into regions by direction, and each region has fine
centroids for its lists. A vector is compared with every region, but only with the lists in the
nearest ones. List size can then stay constant as the table grows, without scoring every list.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

from hustings.llm.dimension_scan import top_k_per_query, l2_normalise

_CLUSTERING_STEPS = 8
_ROWS_AT_ONCE = 2048
_PAIRS_AT_ONCE = 1 << 20


class Router(NamedTuple):
    """A two-level centroid index over inverted lists, sorted by region.

    List ``numbers[i]`` has centroid ``centroids[i]`` and belongs to region ``region_of[i]``.
    """

    regions: np.ndarray
    region_of: np.ndarray
    numbers: np.ndarray
    centroids: np.ndarray

    @classmethod
    def of(
        cls, regions: np.ndarray, fine_centroids: Mapping[int, np.ndarray]
    ) -> "Router":
        """Build a router. A region missing from ``fine_centroids`` gets a single list."""
        centroids = [
            fine_centroids.get(region, regions[region : region + 1])
            for region in range(len(regions))
        ]
        region_ids = np.repeat(np.arange(len(regions)), list(map(len, centroids)))
        return cls(
            regions,
            region_ids,
            np.arange(len(region_ids)),
            np.vstack(centroids, dtype="f"),
        )

    def keeping(self, selection: np.ndarray) -> "Router":
        return Router(self.regions, *(field[selection] for field in self[1:]))

    def regions_by_nearness(self, vectors: np.ndarray) -> np.ndarray:
        return np.argsort(
            -l2_normalise(vectors) @ self.regions.T, axis=1, kind="stable"
        )

    def nearest(
        self, vectors: np.ndarray, num_regions: int, num_lists: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Find each vector's ``num_lists`` nearest lists in its ``num_regions`` nearest regions.

        For each batch of vectors, yields flattened list ids, nearest first, and per-vector offsets.
        """
        region_offsets = np.searchsorted(
            self.region_of, np.arange(len(self.regions) + 1)
        )
        max_pairs = max(
            np.sort(np.diff(region_offsets))[-num_regions:].sum(), len(self.regions)
        )
        batch_size = _PAIRS_AT_ONCE // max_pairs + 1
        for batch in np.split(vectors, range(batch_size, len(vectors), batch_size)):
            probes = self.regions_by_nearness(batch)[:, :num_regions]
            points = l2_normalise(batch)
            order = np.argsort(probes.ravel())
            probed_regions, starts = np.unique(probes.ravel()[order], return_index=True)
            candidates = []
            for region, rows in zip(
                probed_regions, np.split(order // probes.shape[1], starts[1:])
            ):
                region_slice = slice(region_offsets[region], region_offsets[region + 1])
                list_ids = self.numbers[region_slice]
                scores = points[rows] @ self.centroids[region_slice].T
                candidates.append(
                    (
                        rows.repeat(len(list_ids)),
                        np.tile(list_ids, len(rows)),
                        scores.ravel(),
                    )
                )
            query_rows, nearest_ids, *_ = top_k_per_query(
                *map(np.concatenate, zip(*candidates)), num_lists
            )
            yield nearest_ids, np.searchsorted(query_rows, np.arange(len(batch) + 1))


def fit_spherical_kmeans(points: np.ndarray, num_clusters: int) -> np.ndarray:
    centroids = points[:num_clusters].copy()
    for _ in range(_CLUSTERING_STEPS):
        sums = np.zeros_like(centroids)
        for batch in np.array_split(points, -(-len(points) // _ROWS_AT_ONCE)):
            np.add.at(sums, (batch @ centroids.T).argmax(axis=1), batch)
        update_mask = sums.any(axis=1)
        centroids[update_mask] = l2_normalise(sums[update_mask])
    return centroids

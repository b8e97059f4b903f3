"""Scan probed inverted lists of vectors, pruning candidates early on partial distances.

This is ADSampling (Gao and Long, SIGMOD 2023) over blocks of columns (Kuffo, Krippner and Boncz,
SIGMOD 2025). A candidate ``x`` has an inner product above ``s`` with a query ``q`` if and only if
its squared distance is below ``|q|² + |x|² - 2s``. After a random rotation, the fraction of a
squared distance that comes from the first ``d`` of ``D`` dimensions has the distribution
``Beta(d / 2, (D - d) / 2)``. So after each block, the hypothesis that the candidate is that close
is tested on the partial distance, and the candidate is pruned if it is rejected. Candidates that
pass every block are scored exactly, on the original vectors.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

BLOCK_DIMENSIONS = 16
# Well above float32 rounding error for vectors of norm at most 1, so that ties are not pruned.
_ROUNDING_TOLERANCE = 1e-4
_FIRST_TILE = 64
_LARGEST_TILE = 512
_QUERIES_AT_ONCE = 256
# Above this fraction of active pairs, a dense matrix product is faster than gathering them.
_DENSE_THRESHOLD = 0.05
_VALUES_AT_ONCE = 1 << 20


@dataclass(frozen=True)
class Segment:
    """Vectors of one inverted list. ``blocks`` stores them rotated and divided by the max norm."""

    ids: np.ndarray
    vectors: np.ndarray
    blocks: list[np.ndarray]

    @cached_property
    def longest(self) -> float:
        return l2_norms(self.vectors).max()

    @cached_property
    def squares(self) -> np.ndarray:
        """The squared norms of the scaled vectors stored in ``blocks``."""
        return ((l2_norms(self.vectors) / self.longest) ** 2).astype(np.float32)


def l2_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each vector, avoiding overflow and underflow when squaring."""
    max_abs = np.abs(vectors).max(axis=1, initial=0)
    return max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / l2_norms(vectors)[:, None]


def to_column_blocks(vectors: np.ndarray, rotation: np.ndarray) -> list[np.ndarray]:
    rotated = (vectors @ rotation).astype(np.float32)
    starts = range(0, len(rotation), BLOCK_DIMENSIONS)
    return [rotated[:, start : start + BLOCK_DIMENSIONS].copy() for start in starts]


def compute_pruning_thresholds(dimensions: int, deviations: float) -> np.ndarray:
    """Return the largest plausible cumulative fraction of a squared distance after each block."""
    starts = np.arange(0, dimensions, BLOCK_DIMENSIONS)
    if deviations == np.inf:
        return np.ones(len(starts), np.float32)
    mean = np.minimum(starts + BLOCK_DIMENSIONS, dimensions) / dimensions
    stddev = np.sqrt(2 * mean * (1 - mean) / (dimensions + 2))
    return np.minimum(mean + deviations * stddev, 1).astype(np.float32)


@dataclass(frozen=True)
class Scan:
    """A top-``k`` search with a pruning margin of ``deviations`` standard deviations."""

    rotation: np.ndarray
    k: int
    deviations: float

    def __call__(
        self,
        segments: list[Segment],
        ids: np.ndarray,
        queries: np.ndarray,
        min_scores: np.ndarray,
        probe_mask: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield query ids, candidate ids and scores for each query's top ``k`` candidates.

        Candidates must reach the query's entry in ``min_scores``. ``probe_mask`` marks which
        segments each query probes. Results from one segment raise the query's minimum score for
        the next.
        """
        order = np.lexsort((ids, probe_mask.argmax(axis=1)))
        for start in range(0, len(ids), _QUERIES_AT_ONCE):
            batch = order[start : start + _QUERIES_AT_ONCE]
            yield self._best(
                segments,
                ids[batch],
                queries[batch],
                min_scores[batch],
                probe_mask[batch],
            )

    def _best(
        self,
        segments: list[Segment],
        ids,
        queries,
        min_scores: np.ndarray,
        probe_mask: np.ndarray,
    ):
        query_blocks = to_column_blocks(l2_normalise(queries), self.rotation)
        query_norms = l2_norms(queries)
        thresholds = compute_pruning_thresholds(len(self.rotation), self.deviations)

        top_k = (np.empty(0, np.intp), np.empty(0, np.int64), np.empty(0))
        for segment_idx in np.flatnonzero(probe_mask.any(axis=0)):
            segment, probing_queries = segments[segment_idx], np.flatnonzero(
                probe_mask[:, segment_idx]
            )
            probing_blocks = [block[probing_queries] for block in query_blocks]
            scales = query_norms[probing_queries] * segment.longest
            for tile in _iter_tiles(
                len(segment.ids),
                all_barred=np.isfinite(min_scores[probing_queries]).all(),
            ):
                scaled_min_scores = np.clip(
                    min_scores[probing_queries] / scales, -2, 2
                ).astype(np.float32)
                sq_radii = (1 + _ROUNDING_TOLERANCE - 2 * scaled_min_scores)[
                    :, None
                ] + segment.squares[tile]
                blocks = [block[tile] for block in segment.blocks]
                probing_idx, row_idx = prune_candidates(
                    probing_blocks, blocks, sq_radii, thresholds
                )
                query_idx = probing_queries[probing_idx]
                candidate_ids = segment.ids[tile][row_idx]
                scores = _inner_products(
                    queries, segment.vectors[tile], query_idx, row_idx
                )
                is_eligible = (scores >= min_scores[query_idx]) & (
                    candidate_ids != ids[query_idx]
                )
                tile_results = (
                    query_idx[is_eligible],
                    candidate_ids[is_eligible],
                    scores[is_eligible],
                )
                *top_k, ranks = top_k_per_query(
                    *map(np.concatenate, zip(top_k, tile_results)), self.k
                )
                is_kth = ranks == self.k - 1
                min_scores[top_k[0][is_kth]] = top_k[2][is_kth]
        return ids[top_k[0]], top_k[1], top_k[2]


def prune_candidates(
    query_blocks: list[np.ndarray],
    blocks: list[np.ndarray],
    sq_radii: np.ndarray,
    thresholds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and row indices of pairs whose partial distances pass every threshold."""
    steps = zip(query_blocks, blocks, thresholds)
    sq_dists = np.zeros_like(sq_radii)
    active = np.ones(sq_radii.shape, bool)
    for queries, rows, threshold in steps:
        sq_dists -= (2 * queries) @ rows.T
        sq_dists += _squared_norms(queries)[:, None]
        sq_dists += _squared_norms(rows)
        active &= sq_dists <= threshold * sq_radii
        if np.count_nonzero(active) <= _DENSE_THRESHOLD * active.size:
            break

    (query_idx, row_idx), sq_dists, sq_radii = (
        np.nonzero(active),
        sq_dists[active],
        sq_radii[active],
    )
    for queries, rows, threshold in steps:
        sq_dists += _squared_norms(queries[query_idx] - rows[row_idx])
        active = sq_dists <= threshold * sq_radii
        query_idx = query_idx[active]
        row_idx = row_idx[active]
        sq_dists = sq_dists[active]
        sq_radii = sq_radii[active]
    return query_idx, row_idx


def top_k_per_query(
    query_idx: np.ndarray, candidate_ids: np.ndarray, scores: np.ndarray, k: int
):
    """Return the arrays filtered to each query's top ``k``, plus ranks. Smaller ids win ties."""
    order = np.lexsort((candidate_ids, -scores, query_idx))
    ranks = np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
    top_idx = order[ranks < k]
    return query_idx[top_idx], candidate_ids[top_idx], scores[top_idx], ranks[ranks < k]


def _iter_tiles(num_rows: int, all_barred: bool) -> Iterator[slice]:
    """Yield row slices, starting small unless every query already has a finite minimum score."""
    start = 0
    size = _LARGEST_TILE if all_barred else _FIRST_TILE
    while start < num_rows:
        yield slice(start, start + size)
        start = start + size
        size = min(2 * size, _LARGEST_TILE)


def _inner_products(
    queries, vectors, query_idx: np.ndarray, row_idx: np.ndarray
) -> np.ndarray:
    scores = np.empty(len(query_idx))
    batch_size = _VALUES_AT_ONCE // queries.shape[1] + 1
    for start in range(0, len(query_idx), batch_size):
        batch = slice(start, start + batch_size)
        scores[batch] = (queries[query_idx[batch]] * vectors[row_idx[batch]]).sum(
            axis=1
        )
    return scores


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)

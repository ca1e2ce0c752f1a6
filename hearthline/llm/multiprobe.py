"""P-stable locality-sensitive hashing with multi-probe lookups (Datar et al., SoCG 2004; Lv et al., VLDB 2007).

Each table hashes a vector by quantizing several Gaussian projections into fixed-width slots. A neighbour outside
the query's bucket most likely lies across the slot edges nearest to the query, so buckets are probed in ascending
order of the sum of squared distances to the edges crossed.
"""

from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np

# Tuning grid: projections per table, and slot widths as multiples of the neighbour distance.
_PROJECTIONS = (2, 3, 4, 6, 8, 10, 12, 16, 20, 24, 32)
_WIDTH_FACTORS = (2.0, 3.0, 4.5)
# A probe costs about as much as checking this many candidates.
_PROBE_COST = 4
_MAX_SLOT = 2.0**62


def perturbations(projections: int, count: int) -> np.ndarray:
    """Return the ``count`` best perturbation sets as 0/1 masks over a query's edges, ordered nearest to farthest.

    Sets are popped from a min-heap by expected score, each generating shift and expand successors. Edges ``i`` and
    ``2 * projections - 1 - i`` bound the same slot, so no set may contain both.
    """
    n_edges = 2 * projections
    expected_scores = ((np.arange(n_edges) + 1) / (n_edges + 1)) ** 2
    valid_sets = [()]
    heap = [(expected_scores[0], (0,))] if n_edges else []
    while heap and len(valid_sets) < count:
        score, edge_set = heappop(heap)
        last = edge_set[-1]
        is_valid = n_edges - 1 - last not in edge_set
        if is_valid:
            valid_sets.append(edge_set)
        if last + 1 < n_edges:
            heappush(
                heap,
                (
                    score - expected_scores[last] + expected_scores[last + 1],
                    (*edge_set[:-1], last + 1),
                ),
            )
            if is_valid:
                heappush(
                    heap, (score + expected_scores[last + 1], (*edge_set, last + 1))
                )
    masks = np.zeros((len(valid_sets), n_edges), np.int64)
    for mask, edge_set in zip(masks, valid_sets):
        mask[list(edge_set)] = 1
    return masks


class HashFamily(NamedTuple):
    """Hash functions for all tables. A bucket id is ``salt + sum(slots * factors)``, wrapping on overflow."""

    directions: np.ndarray
    shifts: np.ndarray
    factors: np.ndarray
    salts: np.ndarray
    edge_sets: np.ndarray
    probes: int

    def _positions(self, vectors: np.ndarray) -> np.ndarray:
        projected = (vectors @ self.directions).reshape(
            len(vectors), *self.shifts.shape
        )
        return np.clip(projected + self.shifts, -_MAX_SLOT, _MAX_SLOT)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket id of each vector in each table."""
        return (np.floor(self._positions(vectors)).astype(np.int64) * self.factors).sum(
            axis=2
        ) + self.salts

    def probe_sequence(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's top ``probes`` buckets across all tables, best first."""
        lower_distances = self._positions(vectors) % 1
        edge_distances = np.concatenate((lower_distances, 1 - lower_distances), axis=2)
        edge_order = np.argsort(edge_distances, axis=2)
        hash_deltas = np.take_along_axis(
            np.hstack((-self.factors, self.factors))[None], edge_order, axis=2
        )
        scores = (
            np.take_along_axis(edge_distances, edge_order, axis=2) ** 2
            @ self.edge_sets.T
        )
        buckets = self.buckets(vectors)[:, :, None] + hash_deltas @ self.edge_sets.T
        top_indices = np.argsort(scores.reshape(len(vectors), -1), axis=1)[
            :, : self.probes
        ]
        return np.take_along_axis(
            buckets.reshape(len(vectors), -1), top_indices, axis=1
        )


def sample_hash_family(
    dimension: int,
    tables: int,
    projections: int,
    width: float,
    probes: int,
    seed: int = 0,
) -> HashFamily:
    rng = np.random.default_rng(seed)
    directions = rng.standard_normal((dimension, tables * projections)) / width
    factors = rng.integers(-(2**63), 2**63, (tables, projections + 1), np.int64)
    shifts = rng.random((tables, projections))
    edge_sets = perturbations(projections, probes)
    return HashFamily(
        directions, shifts, factors[:, 1:], factors[:, 0], edge_sets, probes
    )


def _probes_needed(sequence: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    """Return the number of probes needed to reach each bucket, or infinity if it is not in the sequence."""
    order = np.argsort(sequence)
    positions = order[np.searchsorted(sequence[order], buckets) % len(order)]
    return np.where(sequence[positions] == buckets, positions + 1, np.inf)


def tune_hash_family(
    queries: np.ndarray,
    neighbours: list[np.ndarray],
    sample: np.ndarray,
    n_rows: int,
    tables: int,
    recall: float,
    max_probes: int,
) -> HashFamily:
    """Return the lowest-cost hash family that achieves ``recall`` on the true ``neighbours`` of the ``queries``.

    Candidate counts are estimated from a ``sample`` of the ``n_rows`` rows. If no family reaches the target recall
    within ``max_probes``, falls back to a single bucket for all rows.
    """
    dimension = sample.shape[1]
    distances = np.array(
        [
            np.linalg.norm(row - query)
            for query, query_neighbours in zip(queries, neighbours)
            for row in query_neighbours
        ]
    )
    best_family = sample_hash_family(dimension, 1, 0, 1.0, 1)
    best_cost = np.inf
    if not distances.any():
        return best_family
    radius = np.quantile(distances[distances > 0], 0.9)
    for factor in _WIDTH_FACTORS:
        for projections in _PROJECTIONS:
            family = sample_hash_family(
                dimension, tables, projections, factor * radius, max_probes
            )
            sequences = family.probe_sequence(queries)
            probes_by_table = [
                _probes_needed(sequence, family.buckets(query_neighbours))
                for sequence, query_neighbours in zip(sequences, neighbours)
            ]
            probes = max(
                np.quantile(
                    np.concatenate(probes_by_table).min(axis=1), recall, method="higher"
                ),
                tables,
            )
            if np.isinf(probes):
                break
            sample_buckets = family.buckets(sample)
            candidate_share = tables * np.mean(
                [
                    np.mean(_probes_needed(sequence, sample_buckets) <= probes)
                    for sequence in sequences
                ]
            )
            cost = candidate_share * n_rows + _PROBE_COST * probes
            if cost < best_cost:
                best_family = family._replace(probes=int(probes))
                best_cost = cost
    return best_family

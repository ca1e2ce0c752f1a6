"""T-occurrence search over the records of one task, using DivideSkip (Li, Lu and Lu, ICDE 2008).

A token may represent several set elements, so posting lists are weighted. Each list is stored as the boundaries of
its runs of consecutive record ids, which lets the merge process a cluster of near-duplicates in a few steps.
"""

import math
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush

import numpy as np

from hearthline.llm.arrays import concat_ranges

# The paper's coefficient that controls how much of the required overlap is allocated to the long posting lists.
_MU = 0.0085
_PROBE_BATCH_SIZE = 1 << 20


def merge_skip(
    posting_lists: Sequence[list[int]],
    weights: Sequence[int],
    threshold: int,
    stop: int,
) -> Iterator[tuple]:
    """Yield ``(start, end, weight)`` runs of records below ``stop`` whose total list weight is at least ``threshold``.

    The heap holds the next run boundary of each posting list. Lists are popped until their combined weight could
    reach the threshold. No record before the last popped boundary can qualify, so all popped lists skip ahead to it
    by binary search.
    """
    heap = [(bounds[0], list_id, 0) for list_id, bounds in enumerate(posting_lists)]
    heapify(heap)
    record = weight = 0
    while heap:
        if weight >= threshold:
            yield record, min(heap[0][0], stop), weight
        popped, max_weight = [], weight
        while heap and (not popped or max_weight < threshold or heap[0][0] == record):
            record, list_id, is_in_run = heappop(heap)
            popped.append(list_id)
            if is_in_run:
                weight -= weights[list_id]
            else:
                max_weight += weights[list_id]
        if max_weight < threshold or record >= stop:
            return
        for list_id in popped:
            position = bisect_right(posting_lists[list_id], record)
            if position < len(posting_lists[list_id]):
                weight += position % 2 * weights[list_id]
                heappush(
                    heap, (posting_lists[list_id][position], list_id, position % 2)
                )


class InvertedIndex:
    """Maps each token to the records that contain it. Record ``i`` has ``tokens[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray) -> None:
        self.tokens, list_ids = np.unique(tokens[: offsets[-1]], return_inverse=True)
        # All posting lists share one sorted array, each in its own value range of width ``stretch``.
        self.stretch = len(offsets)
        postings = list_ids * self.stretch + np.repeat(
            np.arange(len(offsets) - 1), np.diff(offsets)
        )
        self.bounds = np.setxor1d(postings, postings + 1, assume_unique=True)
        self.starts = np.searchsorted(
            self.bounds, np.arange(len(self.tokens) + 1) * self.stretch
        )
        self.lengths = np.bincount(list_ids)

    def _lists(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the posting list ids for ``tokens`` and a mask of the tokens present in the index."""
        list_ids = np.searchsorted(self.tokens, tokens)
        is_indexed = list_ids < np.searchsorted(self.tokens, tokens, side="right")
        return list_ids[is_indexed], is_indexed

    def _runs(self, list_id: int) -> list[int]:
        return (
            self.bounds[self.starts[list_id] : self.starts[list_id + 1]]
            - list_id * self.stretch
        ).tolist()

    def _probe(
        self, list_ids: np.ndarray, weights: np.ndarray, records: np.ndarray
    ) -> np.ndarray:
        """Sum the weights of the posting lists that contain each record, using binary search."""
        overlaps = np.zeros(len(records), np.int64)
        step = _PROBE_BATCH_SIZE // (len(records) + 1) + 1
        for start in range(0, len(list_ids), step):
            postings = list_ids[start : start + step, None] * self.stretch + records
            overlaps += weights[start : start + step] @ (
                np.searchsorted(self.bounds, postings, side="right") & 1
            )
        return overlaps

    def has_any(self, tokens: np.ndarray, stop: int) -> np.ndarray:
        """Return a mask of the records below ``stop`` that contain any of the tokens."""
        list_ids, _ = self._lists(tokens)
        return self._probe(list_ids, np.ones_like(list_ids), np.arange(stop)) > 0

    def search(
        self, tokens: np.ndarray, weights: np.ndarray, min_overlap: np.ndarray
    ) -> np.ndarray:
        """Return the records ``i`` whose weighted token overlap with the query is at least ``min_overlap[i]``.

        All values in ``min_overlap`` must be positive.
        """
        list_ids, is_indexed = self._lists(tokens)
        longest_first = np.argsort(-self.lengths[list_ids], kind="stable")
        list_ids, weights = list_ids[longest_first], weights[is_indexed][
            longest_first
        ].astype(np.int64)
        threshold = int(min_overlap.min())
        if weights.sum() < threshold:
            return np.zeros(0, np.int64)
        long_budget = min(
            threshold - 1, threshold / (_MU * math.log2(self.lengths[list_ids[0]]) + 1)
        )
        n_long = np.searchsorted(np.cumsum(weights), long_budget, side="right")
        long_weight = int(weights[:n_long].sum())

        short_lists = [self._runs(list_id) for list_id in list_ids[n_long:].tolist()]
        runs = merge_skip(
            short_lists,
            weights[n_long:].tolist(),
            threshold - long_weight,
            len(min_overlap),
        )
        starts, ends, short_weights = np.array(list(runs), np.int64).reshape(-1, 3).T
        candidates = concat_ranges(starts, ends - starts)
        missing = min_overlap[candidates] - np.repeat(short_weights, ends - starts)
        candidates = candidates[missing <= long_weight]
        missing = missing[missing <= long_weight]
        return candidates[
            self._probe(list_ids[:n_long], weights[:n_long], candidates) >= missing
        ]

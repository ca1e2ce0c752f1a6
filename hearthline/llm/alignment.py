"""Smith-Waterman local alignment of two word sequences, computed row by row in linear memory."""

from typing import NamedTuple

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1


class Alignment(NamedTuple):
    """An optimal local alignment: its score and the word span ``[start, end)`` it covers in the passage."""

    score: int
    start: int
    end: int


def _find_max_score_cell(
    query: np.ndarray, passage: np.ndarray
) -> tuple[int, int, int]:
    """Return the maximum score in the matrix, and the row and column of its first occurrence."""
    gap_penalties = GAP * np.arange(len(passage) + 1)
    row = np.zeros_like(gap_penalties)
    best = (0, 0, 0)
    for row_idx, word in enumerate(query, 1):
        row[1:] = np.maximum(
            row[:-1] + np.where(passage == word, MATCH, MISMATCH), row[1:] + GAP
        )
        # Subtracting the gap penalties turns the horizontal gap recurrence into a cumulative maximum.
        row = np.maximum.accumulate(np.maximum(row, 0) - gap_penalties) + gap_penalties
        col_idx = int(row.argmax())
        if row[col_idx] > best[0]:
            best = int(row[col_idx]), row_idx, col_idx
    return best


def align(query: np.ndarray, passage: np.ndarray) -> Alignment:
    """Find the best local alignment, using a forward pass to locate its end and a reverse pass for its start."""
    score, query_end, end = _find_max_score_cell(query, passage)
    _, _, length = _find_max_score_cell(query[:query_end][::-1], passage[:end][::-1])
    return Alignment(score, end - length, end)

"""Smith-Waterman local alignment of two sequences of hashed words."""

from __future__ import annotations

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1


def best_local_score(query: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score and its end offsets in ``query`` and ``passage``.

    Ties resolve to the first alignment. Only one dynamic programming row is kept in memory.
    """
    row = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    gap_penalties = GAP * np.arange(len(row))
    for query_end, word in enumerate(query.tolist(), 1):
        row[1:] = np.maximum(
            np.maximum(
                row[:-1] + np.where(passage == word, MATCH, MISMATCH), row[1:] + GAP
            ),
            0,
        )
        # The gap penalty is linear, so a cumulative maximum finds the best horizontal gap.
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        passage_end = int(row.argmax())
        if row[passage_end] > best[0]:
            best = int(row[passage_end]), query_end, passage_end
    return best


def align(
    query: np.ndarray, passage: np.ndarray, min_score: float
) -> tuple[int, int, int] | None:
    """Return ``(score, start, end)`` for the best local alignment, which spans ``passage[start:end]``.

    Return None if the score is zero or below ``min_score``.
    """
    score, query_end, end = best_local_score(query, passage)
    if not score or score < min_score:
        return None
    return (
        score,
        end - best_local_score(query[:query_end][::-1], passage[:end][::-1])[2],
        end,
    )

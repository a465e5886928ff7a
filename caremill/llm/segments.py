"""Find all maximal-scoring segments of a sequence in linear time (Ruzzo and Tompa, ISMB 1999)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Segment(NamedTuple):
    start: int
    end: int
    score: float


class _Candidate(NamedTuple):
    start: int
    end: int
    total_before: float
    total_after: float
    # Index of the nearest earlier candidate with a lower ``total_before``, or -1. These pointers keep the scan linear.
    lower: int


def find_maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Return, in order of position, the best positive-scoring segment and recursively those to its left and right."""
    prefix_sums = np.concatenate([[0], np.cumsum(scores)])
    positive_indices = np.flatnonzero(scores > 0)
    candidates: list[_Candidate] = []
    for start, total_before, total_after in zip(
        positive_indices.tolist(),
        prefix_sums[positive_indices].tolist(),
        prefix_sums[positive_indices + 1].tolist(),
    ):
        end, lower = start + 1, len(candidates) - 1
        while True:
            while lower >= 0 and candidates[lower].total_before >= total_before:
                lower = candidates[lower].lower
            if lower < 0 or candidates[lower].total_after >= total_after:
                break
            merged = candidates[lower]
            del candidates[lower:]
            start = merged.start
            total_before = merged.total_before
            lower = merged.lower
        candidates.append(_Candidate(start, end, total_before, total_after, lower))
    return [
        Segment(
            candidate.start,
            candidate.end,
            candidate.total_after - candidate.total_before,
        )
        for candidate in candidates
    ]

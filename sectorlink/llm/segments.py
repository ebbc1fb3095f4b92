"""Maximal scoring segments of a sequence, and the statistical significance of their scores."""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class Segment(NamedTuple):
    """The items from ``start`` (inclusive) to ``end`` (exclusive), with their total score."""

    start: int
    end: int
    score: float


class _CandidateSegment(NamedTuple):
    start: int
    end: int
    before: float
    after: float
    # Index of the nearest earlier candidate that starts at a lower prefix sum, or -1 if none.
    lower: int


def maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Find the top-scoring segment and, recursively, those to its left and right, in linear time.

    Implements Ruzzo and Tompa, "A linear time algorithm for finding all maximal scoring
    subsequences" (1999). Only the positive scores need to be iterated over.
    """
    prefix_sums = np.cumulative_sum(scores, include_initial=True)
    candidates: list[_CandidateSegment] = []
    for position in np.flatnonzero(scores > 0).tolist():
        start = position
        sum_before = prefix_sums[position]
        sum_after = prefix_sums[position + 1]
        previous_index = len(candidates) - 1
        while previous_index >= 0:
            previous = candidates[previous_index]
            if previous.before < sum_before:
                if previous.after >= sum_after:
                    break
                start = previous.start
                sum_before = previous.before
                del candidates[previous_index:]
            previous_index = previous.lower
        candidates.append(
            _CandidateSegment(
                start, position + 1, sum_before, sum_after, previous_index
            )
        )
    return [Segment(c.start, c.end, float(c.after - c.before)) for c in candidates]


class ExtremeValues(NamedTuple):
    """Null distribution of segment scores in signal-free sequences (Karlin and Altschul, 1990).

    Among n items, ``rate * n * exp(-decay * s)`` segments are expected to score at least s, so the
    maximum score follows a Gumbel distribution.
    """

    rate: float
    decay: float

    @classmethod
    def fit(cls, scores: Sequence[float], n_items: int) -> "ExtremeValues":
        """Fit to all segment scores of signal-free sequences, plus one pseudo-segment of score 1."""
        n_segments = len(scores) + 1
        return cls(n_segments / (n_items + 1), n_segments / (math.fsum(scores) + 1))

    def surprise(self, score: float, n_items: int) -> float:
        """Return the negative log of the E-value, the number of segments this good due to chance."""
        return self.decay * score - math.log(self.rate * n_items)

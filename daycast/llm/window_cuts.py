"""Choose cut points that split a token stream into windows, using dynamic programming."""

from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from daycast.llm.ragged import concat_ranges


@dataclass(frozen=True)
class CutPenalties:
    """Penalties for cutting inside a document, measured in padding tokens. Document boundaries have no penalty.

    A sentence longer than ``long_sentence`` tokens may also be cut every ``long_sentence`` tokens.
    """

    between_sentences: int = 32
    inside_sentence: int = 128
    long_sentence: int = 64


def find_candidate_cuts(
    document_ends: np.ndarray,
    sentence_ends: np.ndarray,
    window_size: int,
    penalties: CutPenalties,
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate cut positions, starting at 0 and at most ``window_size`` apart, and their penalties."""
    penalty_at = np.full(document_ends[-1] + 1, -1, np.int32)
    penalty_at[sentence_ends] = penalties.between_sentences
    penalty_at[document_ends] = penalty_at[0] = 0

    boundaries = np.flatnonzero(penalty_at >= 0)
    stride = min(penalties.long_sentence, window_size)
    counts = (np.diff(boundaries) - 1) // stride
    mid_sentence_cuts = np.repeat(boundaries[:-1], counts) + stride * concat_ranges(
        np.ones_like(counts), counts
    )
    penalty_at[mid_sentence_cuts] = penalties.inside_sentence
    positions = np.flatnonzero(penalty_at >= 0)
    return positions, penalty_at[positions]


def find_optimal_cuts(
    positions: Sequence[int], penalties: Sequence[int], window_size: int
) -> list[int]:
    """Return the cut positions, including the first and last, that minimize total padding plus penalties.

    A window from ``p`` to ``q`` is padded by ``window_size - (q - p)``, so the best predecessor of ``q`` is the
    ``p`` within one window that minimizes ``cost(p) + p``. A monotonic queue keeps that minimum at its front,
    and each position is pushed and popped at most once. Ties go to the later start.
    """
    predecessors = {}
    queue = deque([(positions[0], positions[0])])
    for position, penalty in zip(positions[1:], penalties[1:]):
        while queue[0][1] < position - window_size:
            queue.popleft()
        min_score, predecessors[position] = queue[0]
        score = min_score + window_size + penalty
        while queue[-1][0] >= score:
            queue.pop()
        queue.append((score, position))

    cuts = [positions[-1]]
    while cuts[-1] in predecessors:
        cuts.append(predecessors[cuts[-1]])
    return cuts[::-1]

"""Vectorized Smith-Waterman local alignment for batches of short word sequence pairs."""

from typing import NamedTuple

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1


class Alignments(NamedTuple):
    """The best local alignment score for each pair, with its start and end offsets in the passage."""

    scores: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def align(
    queries: np.ndarray, passages: np.ndarray, min_scores: np.ndarray
) -> tuple[np.ndarray, Alignments]:
    """Return the indices and alignments of the pairs that meet their minimum score.

    Row n of each matrix holds the words of pair n. Queries and passages must use different padding values.
    """
    scores, query_ends, passage_ends = _find_best_alignment_ends(queries, passages)
    matches = np.flatnonzero(scores >= min_scores)
    # Recover each alignment's start by aligning the reversed prefixes from its end position.
    _, _, lengths = _find_best_alignment_ends(
        _reverse_prefixes(queries[matches], query_ends[matches], 0),
        _reverse_prefixes(passages[matches], passage_ends[matches], 1),
    )
    return matches, Alignments(
        scores[matches], passage_ends[matches] - lengths, passage_ends[matches]
    )


def _find_best_alignment_ends(
    queries: np.ndarray, passages: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each pair's best score and the exclusive query and passage end offsets where it first occurs."""
    num_pairs, width = passages.shape
    best_scores, query_ends, passage_ends = np.zeros((3, num_pairs), np.int64)
    dp_row = np.zeros((num_pairs, width + 1), np.int16)
    gap_costs = -GAP * np.arange(width + 1, dtype=np.int16)
    for position, words in enumerate(queries.T, start=1):
        substitution_scores = (passages == words[:, None]) * np.int16(
            MATCH - MISMATCH
        ) + np.int16(MISMATCH)
        dp_row[:, 1:] = np.maximum(
            dp_row[:, :-1] + substitution_scores, dp_row[:, 1:] + GAP
        ).clip(0)
        # The gap penalty is linear, so a cumulative maximum offset by gap cost handles all horizontal gaps in one pass.
        dp_row = np.maximum.accumulate(dp_row + gap_costs, axis=1) - gap_costs
        improved = np.flatnonzero(dp_row.max(axis=1) > best_scores)
        passage_ends[improved] = dp_row[improved].argmax(axis=1)
        best_scores[improved], query_ends[improved] = (
            dp_row[improved, passage_ends[improved]],
            position,
        )
    return best_scores, query_ends, passage_ends


def _reverse_prefixes(
    words: np.ndarray, ends: np.ndarray, pad_value: int
) -> np.ndarray:
    indices = ends[:, None] - 1 - np.arange(ends.max(initial=0))
    return np.where(
        indices >= 0, np.take_along_axis(words, indices.clip(0), axis=1), pad_value
    )

"""Weighted word shingles, probability Jaccard similarity, and ProbMinHash signatures (Ertl, 2020).

Shingles are weighted by occurrence count. For texts with no repeated shingles, probability Jaccard
reduces to ordinary Jaccard similarity.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np

from pulsegate.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    count_hashes_by_segment,
    mix64,
    offsets_to_segment_ids,
    concat_ranges,
    rolling_hashes,
)
from pulsegate.llm.texts import TextBatch

_HALF_WORD_BITS = np.uint64(32)
_LOW_32_MASK = np.uint64(2**32 - 1)
_COLUMN_BATCH_SIZE = 1024


class ShingleBag(NamedTuple):
    """The distinct shingle hashes of one text, sorted ascending, with their weights."""

    hashes: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class ShingleBatch:
    """Concatenated shingle bags for a batch of texts, with per-text offsets in `bounds`."""

    hashes: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: TextBatch, shingle_size: int) -> Self:
        """Build shingles of `shingle_size` words. A shorter text yields one shingle, or none if it has no words."""
        words = texts.words
        word_counts = np.diff(words.bounds)
        window_hashes = rolling_hashes(
            np.insert(words.hashes, np.repeat(words.bounds[1:], shingle_size - 1), 0),
            shingle_size,
        )
        shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
        indices = concat_ranges(
            words.bounds[:-1] + np.arange(len(texts)) * (shingle_size - 1),
            shingle_counts,
        )
        return cls(
            *count_hashes_by_segment(
                offsets_to_segment_ids(sizes_to_offsets(shingle_counts)),
                mix64(window_hashes[indices]),
                len(texts),
            )
        )

    def bags(self) -> list[ShingleBag]:
        """Split the batch into one `ShingleBag` per text."""
        return [
            ShingleBag(self.hashes[start:end], self.weights[start:end])
            for start, end in pairwise(self.bounds.tolist())
        ]


def compute_signatures(shingles: ShingleBatch, num_slots: int) -> np.ndarray:
    """Compute each text's ProbMinHash signature: the shingle with the earliest arrival in each slot.

    Each shingle is a Poisson process, seeded by its hash and with its weight as the rate, whose arrivals go
    to random slots. Two texts match in a slot with probability equal to their probability Jaccard similarity.
    A shingle is pruned once its arrival time exceeds all of its text's slot minima, as it can no longer lower any.
    """
    # Pack the float32 arrival time (whose bits preserve sort order) above the low 32 bits of the shingle hash.
    min_arrivals = np.full(
        (len(shingles.bounds) - 1, num_slots), np.iinfo(np.uint64).max, np.uint64
    )
    hashes = shingles.hashes
    text_ids = offsets_to_segment_ids(shingles.bounds)
    inverse_weights = 1 / shingles.weights.astype(np.float32)
    last_times = np.zeros(len(hashes), np.float32)
    num_draws = 0
    while len(hashes):
        batch_size = max(1, num_draws // 3)
        random_bits = mix64(
            hashes
            + GOLDEN_RATIO_64
            * np.arange(num_draws + 1, num_draws + batch_size + 1, dtype=np.uint64)[
                :, None
            ]
        )
        uniform = (
            (random_bits >> _HALF_WORD_BITS).astype(np.uint32).astype(np.float32) + 0.5
        ) / np.float32(2**32)
        intervals = -np.log(uniform) * inverse_weights
        times = last_times + (
            np.cumsum(intervals, axis=0) if batch_size > 1 else intervals
        )
        arrivals = (
            times.view(np.uint32).astype(np.uint64) << _HALF_WORD_BITS
            | hashes & _LOW_32_MASK
        )
        flat_indices = text_ids * num_slots + (
            (random_bits & _LOW_32_MASK) * np.uint64(num_slots) >> _HALF_WORD_BITS
        ).view(np.int64)
        np.minimum.at(min_arrivals.ravel(), flat_indices.ravel(), arrivals.ravel())
        active = np.flatnonzero(arrivals[-1] < min_arrivals.max(axis=1)[text_ids])
        hashes = hashes[active]
        text_ids = text_ids[active]
        inverse_weights = inverse_weights[active]
        last_times = times[-1][active]
        num_draws += batch_size
    return min_arrivals & _LOW_32_MASK


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return a signed 64-bit LSH key per text and band. Texts share a key when all slots in the band match."""
    keys = mix64(np.arange(1, num_bands + 1, dtype=np.uint64))
    for slot in np.moveaxis(signatures.reshape(len(signatures), num_bands, -1), 2, 0):
        keys = mix64(keys + slot)
    return keys.view(np.int64)


def probability_jaccard(left: ShingleBag, right: ShingleBag) -> float:
    """Compute the exact similarity: the sum over shared shingles d of 1 / sum over e of max(a_e / a_d, b_e / b_d)."""
    indices = right.hashes.searchsorted(left.hashes) % len(right.hashes)
    is_shared = right.hashes[indices] == left.hashes
    a = left.weights[is_shared]
    b = right.weights[indices[is_shared]]
    # After sorting by a / b, the max comes from the right bag up to d and from the left bag after it.
    order = np.argsort(a / b)
    a, b = a[order], b[order]
    left_sums = left.weights.sum() - a.cumsum()
    right_sums = right.weights.sum() - b.sum() + b.cumsum()
    return float((1 / (left_sums / a + right_sums / b)).sum())


def similarity_upper_bounds(
    row_bags: Sequence[ShingleBag], column_bags: Sequence[ShingleBag]
) -> np.ndarray:
    """Compute pairwise similarity upper bounds using matrix products. The bound is tight for equal weights.

    If s and t are the fractions of each text's weight on shared shingles, the similarity is at most
    1 / (1/s + 1/t - 1). If `row_bags` is `column_bags`, the diagonal is not meaningful.
    """
    postings = (
        [_Postings(column_bags)]
        if row_bags is column_bags
        else [_Postings(row_bags), _Postings(column_bags)]
    )
    left, right = postings[0], postings[-1]
    if left is right:
        shared_hashes = np.unique(left.hashes[1:][left.hashes[1:] == left.hashes[:-1]])
    else:
        candidates = right.hashes.take(
            right.hashes.searchsorted(left.hashes), mode="clip"
        )
        shared_hashes = np.unique(left.hashes[candidates == left.hashes])
    row_overlap, column_overlap = np.zeros(
        (2, len(row_bags), len(column_bags)), np.float32
    )
    for start in range(0, len(shared_hashes), _COLUMN_BATCH_SIZE):
        dense = [
            side.dense(shared_hashes[start : start + _COLUMN_BATCH_SIZE])
            for side in postings
        ]
        product = dense[0] @ np.sign(dense[-1]).T
        row_overlap += product
        column_overlap += (
            product.T if left is right else np.sign(dense[0]) @ dense[-1].T
        )
    overlap_product = row_overlap * column_overlap
    return overlap_product / np.maximum(
        row_overlap + column_overlap - overlap_product, 1e-9
    )


class _Postings:
    """An inverted index of (shingle hash, bag index, weight normalised per bag) entries, sorted by hash."""

    def __init__(self, bags: Sequence[ShingleBag]):
        hashes, weights = (np.concatenate(arrays) for arrays in zip(*bags, strict=True))
        bag_ids = offsets_to_segment_ids(
            sizes_to_offsets([len(bag.hashes) for bag in bags])
        )
        order = np.argsort(hashes)
        self.bag_count = len(bags)
        self.hashes = hashes[order]
        self.owners = bag_ids[order]
        self.shares = weights[order] / np.bincount(bag_ids, weights)[self.owners]

    def dense(self, query_hashes: np.ndarray) -> np.ndarray:
        """Return the normalised weights of `query_hashes`, one row per bag. The hashes must be sorted ascending."""
        window = slice(
            self.hashes.searchsorted(query_hashes[0]),
            self.hashes.searchsorted(query_hashes[-1], "right"),
        )
        indices = query_hashes.searchsorted(self.hashes[window])
        is_match = query_hashes[indices] == self.hashes[window]
        matrix = np.zeros((self.bag_count, len(query_hashes)), np.float32)
        matrix[self.owners[window][is_match], indices[is_match]] = self.shares[window][
            is_match
        ]
        return matrix

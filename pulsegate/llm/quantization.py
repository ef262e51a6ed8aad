"""An inverted-file index with product-quantised residuals (IVF-PQ; Jégou et al., 2011) for unit vectors.

Each vector is assigned to the inverted list of its nearest coarse centroid. Its residual is split into
subvectors, each stored as the one-byte index of its nearest codeword.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

from pulsegate.policy import SEED

NUM_CODEWORDS = 256
SUBSPACE_DIMENSIONS = 4
# If the sample size limit would allow too few lists, train each centroid on fewer vectors instead.
SAMPLES_PER_CENTROID = 32
MIN_SAMPLES_PER_CENTROID = 4
KMEANS_ITERATIONS = 8
CALIBRATION_PAIRS = 4096
HOLDOUT_ONE_IN = 5
_MAX_CELLS_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class Quantizer:
    """Coarse `centroids` (lists x dimensions), `codebooks` (subspaces x codewords x 4) and the number of lists to probe."""

    centroids: np.ndarray
    codebooks: np.ndarray
    probes: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, lists: int, threshold: float, recall: float
    ) -> Self:
        """Train on a shuffled sample, calibrating the probe count to reach `recall` at cosine similarity `threshold`."""
        rng = np.random.default_rng(SEED)
        # Training vectors are unusually close to their centroids, so calibrate the probes on a holdout set.
        holdout, train = np.split(
            l2_normalize(sample).astype(np.float32), [len(sample) // HOLDOUT_ONE_IN]
        )
        centroids = _kmeans(train, lists, rng)
        pq_sample = train[: NUM_CODEWORDS * SAMPLES_PER_CENTROID]
        residuals = _split_subspaces(
            pq_sample - centroids[_find_nearest_centroids(pq_sample, centroids)[:, 0]]
        )
        codebooks = np.stack(
            [_kmeans(subvectors, NUM_CODEWORDS, rng) for subvectors in residuals]
        )
        num_probes = (
            _calibrate_num_probes(holdout, centroids, threshold, recall, rng)
            if len(holdout)
            else len(centroids)
        )
        return cls(centroids, codebooks, num_probes)

    def encode(
        self, unit_vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's lists to probe (assigned list first), PQ codes and reconstruction error."""
        unit_vectors = unit_vectors.astype(np.float32)
        list_ids = _find_nearest_centroids(unit_vectors, self.centroids, self.probes)
        codes, squared_errors = [], 0
        for subvectors, codebook in zip(
            _split_subspaces(unit_vectors - self.centroids[list_ids[:, 0]]),
            self.codebooks,
            strict=True,
        ):
            codes.append(_find_nearest_centroids(subvectors, codebook)[:, 0])
            squared_errors += np.square(subvectors - codebook[codes[-1]]).sum(axis=1)
        return (
            list_ids.astype(np.int32),
            np.stack(codes, axis=1).astype(np.uint8),
            np.sqrt(squared_errors),
        )

    def squared_distances(
        self, list_id: int, codes: np.ndarray, queries: np.ndarray
    ) -> np.ndarray:
        """Compute squared distances from a list's encoded vectors (rows) to exact queries (columns) using lookup tables."""
        residuals = _split_subspaces(
            queries.astype(np.float32) - self.centroids[list_id]
        )
        distances = np.zeros((len(codes), len(queries)), np.float32)
        for subvectors, codebook, code in zip(
            residuals, self.codebooks, codes.T, strict=True
        ):
            table = (
                np.square(codebook).sum(axis=1)[:, None]
                - 2 * codebook @ subvectors.T
                + np.square(subvectors).sum(axis=1)
            )
            distances += table[code]
        return distances


def choose_num_lists(num_vectors: int, max_sample_size: int) -> int:
    """Return sqrt(`num_vectors`) as the list count, capped so that each centroid has enough training samples."""
    return max(
        min(
            math.isqrt(num_vectors),
            num_vectors // SAMPLES_PER_CENTROID,
            max_sample_size // MIN_SAMPLES_PER_CENTROID,
        ),
        1,
    )


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale finite, non-zero vectors to unit length in double precision, avoiding overflow and underflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _split_subspaces(vectors: np.ndarray) -> np.ndarray:
    padded = np.pad(vectors, [(0, 0), (0, -vectors.shape[1] % SUBSPACE_DIMENSIONS)])
    return np.ascontiguousarray(
        padded.reshape(len(vectors), -1, SUBSPACE_DIMENSIONS).transpose(1, 0, 2)
    )


def _iter_centroid_distances(
    points: np.ndarray, centroids: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield (slice, scores) per bounded batch of points. Scores rank centroids by distance but are not true distances."""
    half_squared_norms = np.square(centroids).sum(axis=1) / 2
    batch_size = max(_MAX_CELLS_PER_BATCH // len(centroids), 1)
    for start in range(0, len(points), batch_size):
        batch = slice(start, start + batch_size)
        yield batch, half_squared_norms - points[batch] @ centroids.T


def _find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int = 1
) -> np.ndarray:
    """Return the indices of each point's `k` nearest centroids, nearest first."""
    nearest = np.empty((len(points), k), np.intp)
    for batch, scores in _iter_centroid_distances(points, centroids):
        top_k = (
            scores.argmin(axis=1)[:, None]
            if k == 1
            else scores.argpartition(k - 1)[:, :k]
        )
        nearest[batch] = np.take_along_axis(
            top_k, np.take_along_axis(scores, top_k, axis=1).argsort(), axis=1
        )
    return nearest


def _compute_probe_ranks(
    points: np.ndarray, centroids: np.ndarray, target_lists: np.ndarray
) -> np.ndarray:
    """Return the worst-case number of lists each point probes before its entry in the column vector `target_lists`."""
    probe_counts = [
        (scores <= np.take_along_axis(scores, target_lists[batch], axis=1)).sum(axis=1)
        for batch, scores in _iter_centroid_distances(points, centroids)
    ]
    return np.concatenate(probe_counts) - 1


def _kmeans(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[rng.permutation(len(points))[:num_clusters]]
    for _ in range(KMEANS_ITERATIONS):
        nearest = _find_nearest_centroids(points, centroids)[:, 0]
        sizes = np.bincount(nearest, minlength=len(centroids))
        sums = np.stack(
            [np.bincount(nearest, column, len(centroids)) for column in points.T],
            axis=1,
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _calibrate_num_probes(
    unit_vectors: np.ndarray,
    centroids: np.ndarray,
    threshold: float,
    recall: float,
    rng: np.random.Generator,
) -> int:
    """Return the probe count that finds `recall` of synthetic pairs exactly at `threshold`, in either direction."""
    midpoints = unit_vectors[rng.integers(len(unit_vectors), size=CALIBRATION_PAIRS)]
    tangents = rng.standard_normal(midpoints.shape, np.float32)
    tangents -= midpoints * (midpoints * tangents).sum(axis=1, keepdims=True)
    tangents /= np.maximum(np.linalg.norm(tangents, axis=1, keepdims=True), 1e-6)
    half_angle = math.acos(threshold) / 2
    pair = [
        math.cos(half_angle) * midpoints + sign * math.sin(half_angle) * tangents
        for sign in (1, -1)
    ]
    ranks = [
        _compute_probe_ranks(
            queries, centroids, _find_nearest_centroids(targets, centroids)
        )
        for queries, targets in (pair, pair[::-1])
    ]
    return int(np.quantile(np.minimum(*ranks), recall, method="higher")) + 1

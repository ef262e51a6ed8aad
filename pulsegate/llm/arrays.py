"""NumPy and Arrow steps that work on many rows of unequal length at once, inside a task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in chunks that keep the arrays derived from them near the processor's cache.
CHUNK_BYTES = 1 << 18
ROW_OVERHEAD_BYTES = 256

# 2**64 divided by the golden ratio, and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers so that every bit depends on every other."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= MIX_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= MIX_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A hash, yet to be mixed, of each run of `width` consecutive values."""
    count = max(len(values) - width + 1, 0)
    hashes = values[:count].astype(np.uint64)
    for shift in range(1, width):
        hashes *= GOLDEN_RATIO_64
        hashes += values[shift : shift + count]
    return hashes


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Probabilities from log odds, without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    """Where each of several consecutive runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """For each place within `bounds`, the number of its run."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after the other."""
    bounds = sizes_to_offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def count_hashes_by_segment(
    owners: np.ndarray, hashes: np.ndarray, owner_count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each owner's distinct hashes, cut to 48 bits and ascending, their counts, and the owners' bounds.

    A chunk has fewer than 2**16 owners, so owner and hash fit in one sort key.
    """
    keys, counts = np.unique(
        owners.astype(np.uint64) << np.uint64(48) | hashes >> np.uint64(16),
        return_counts=True,
    )
    bounds = np.searchsorted(
        keys, np.arange(owner_count + 1, dtype=np.uint64) << np.uint64(48)
    )
    return keys & np.uint64(2**48 - 1), counts, bounds


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows into runs whose sizes sum to at most `limit`; a larger row stands alone."""
    bounds, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def iter_text_slices(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Cut a column into runs of whole texts of about `limit` bytes."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return slice_by_size(sizes.astype(np.int64) + ROW_OVERHEAD_BYTES, limit)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold about `limit` bytes in their `text` column."""
    for batch in batches:
        for part in iter_text_slices(batch["text"], limit):
            yield batch[part]


def to_list_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """An Arrow column of lists from their values and bounds."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """An Arrow column with one list per row of a matrix."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def list_array_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A matrix from a non-empty Arrow column of equally long lists."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """An Arrow column whose cells are the bytes of consecutive runs of `values`."""
    offsets = pa.py_buffer(bounds.astype(np.int64) * values.itemsize)
    cells = pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values)]
    )
    return cells.cast(pa.binary())


def get_bytes_and_offsets(cells: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text or binary column and each cell's bounds in them; null counts as empty."""
    cells = cells.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = cells.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        cells.offset : cells.offset + len(cells) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


class HashIndex:
    """Numbers distinct, evenly spread 64-bit hashes in ascending order, and finds many at once.

    A key's leading bits lead straight to the few entries that share them, which beats a binary search.
    """

    def __init__(self, keys: np.ndarray):
        self.keys = np.unique(keys)
        bits = len(self.keys).bit_length() + 3
        self.shift = np.uint64(64 - bits)
        self.bounds = sizes_to_offsets(
            np.bincount(self._buckets(self.keys), minlength=1 << bits)
        ).astype(np.int32)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ascending places of the hashes that are keys, and the numbers of those keys."""
        buckets = self._buckets(hashes)
        numbers = np.full(len(hashes), -1)
        entries = self.bounds[buckets]
        ends = self.bounds[1:][buckets]
        waiting = np.flatnonzero(entries < ends)
        entries = entries[waiting].astype(np.intp)
        while len(waiting):
            found = self.keys[entries] == hashes[waiting]
            numbers[waiting[found]] = entries[found]
            going_on = np.flatnonzero(~found & (entries + 1 < ends[waiting]))
            waiting = waiting[going_on]
            entries = entries[going_on] + 1
        places = np.flatnonzero(numbers >= 0)
        return places, numbers[places]

    def _buckets(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> self.shift).view(np.int64)

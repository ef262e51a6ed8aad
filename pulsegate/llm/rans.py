"""A static range asymmetric numeral system (rANS) codec for blocks of token ids.

Token n of a block is assigned to lane n mod `num_lanes`. Each lane has its own 64-bit state. All lanes
advance in one vectorised step and emit 32-bit words into a single interleaved stream. Block layout
(little-endian):

    header       "rANS", token count (8 bytes), lane count (4), steps between checkpoints (4)
    checkpoints  each: word offset (8), CRC-32 of the ids up to the next checkpoint (4), lane states
    words        the interleaved stream
    trailer      CRC-32 of all the above (4)

Decoding may start at any checkpoint.
"""

import struct
import zlib
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np

from pulsegate.llm.arrays import sizes_to_offsets
from pulsegate.llm.tokenizing import ID_TYPE

MAGIC = b"rANS"
HEADER = struct.Struct("<4sQII")
TRAILER = struct.Struct("<I")
MAX_LANES = 1024
CHECKPOINT_INTERVAL = 512

# Renormalisation keeps each state in [2**31, 2**63).
STATE_LOWER_BOUND = np.uint64(1 << 31)
WORD_BITS = np.uint64(32)


class CorruptBlockError(ValueError):
    """Raised when a block is corrupt or is decoded with the wrong frequency table."""


@dataclass(frozen=True)
class FrequencyTable:
    """Quantised token frequencies as slot counts. They sum to a power of two, and every observed id gets at least one."""

    slots: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> Self:
        """Build a table by allocating slots in proportion to token counts."""
        observed_ids = np.flatnonzero(counts)
        remaining_slots = (1 << max(16, len(observed_ids).bit_length() + 4)) - len(
            observed_ids
        )
        cumulative_slots = (
            sizes_to_offsets(counts[observed_ids]) * remaining_slots // counts.sum()
        )
        frequencies = np.zeros(len(counts), np.uint64)
        frequencies[observed_ids] = 1 + np.diff(cumulative_slots)
        return cls(frequencies)

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        """Deserialise a table written by `to_bytes`."""
        return cls(np.frombuffer(zlib.decompress(data), "<u4").astype(np.uint64))

    def to_bytes(self) -> bytes:
        """Serialise the slot counts as zlib-compressed 32-bit integers."""
        return zlib.compress(self.slots.astype("<u4").tobytes())

    @cached_property
    def bits(self) -> np.uint64:
        """The precision in bits: log2 of the total slot count."""
        return np.uint64(int(self.slots.sum()).bit_length() - 1)

    @cached_property
    def first_slots(self) -> np.ndarray:
        """The first slot (exclusive cumulative frequency) of each token id."""
        return np.cumsum(self.slots) - self.slots

    @cached_property
    def owners(self) -> np.ndarray:
        """The lookup table from slot to token id."""
        return np.repeat(
            np.arange(len(self.slots), dtype=ID_TYPE), self.slots.astype(np.intp)
        )


def encode_block(ids: np.ndarray, table: FrequencyTable) -> bytes:
    """Compress token ids into a block. Every id must have a non-zero frequency in `table`."""
    ids = np.ascontiguousarray(ids, ID_TYPE)
    num_lanes = min(MAX_LANES, len(ids) // CHECKPOINT_INTERVAL + 1)
    segment_size = num_lanes * CHECKPOINT_INTERVAL
    checkpoints = np.zeros(-(-len(ids) // segment_size), _checkpoint_dtype(num_lanes))
    states = np.full(num_lanes, STATE_LOWER_BOUND)
    streams = []
    # rANS is last-in, first-out, so encode in reverse order.
    for index in reversed(range(len(checkpoints))):
        segment = ids[index * segment_size : (index + 1) * segment_size]
        streams.insert(0, _encode_segment(segment, states, table))
        checkpoints[index] = (0, zlib.crc32(segment), states)
    checkpoints["words_before"] = sizes_to_offsets([len(words) for words in streams])[
        :-1
    ]
    body = b"".join(
        [
            HEADER.pack(MAGIC, len(ids), num_lanes, CHECKPOINT_INTERVAL),
            checkpoints.tobytes(),
            *streams,
        ]
    )
    return body + TRAILER.pack(zlib.crc32(body))


def decode_block(
    block: bytes, table: FrequencyTable, start: int = 0, stop: int | None = None
) -> np.ndarray:
    """Decode the token ids in [`start`, `stop`) from the nearest preceding checkpoint, verifying checksums."""
    body = memoryview(block)[: -TRAILER.size]
    if not block.startswith(MAGIC) or block[-TRAILER.size :] != TRAILER.pack(
        zlib.crc32(body)
    ):
        raise CorruptBlockError("The block's bytes do not match its checksum.")
    _, num_tokens, num_lanes, checkpoint_interval = HEADER.unpack_from(body)
    segment_size = num_lanes * checkpoint_interval
    stop = num_tokens if stop is None else min(stop, num_tokens)
    checkpoints = np.frombuffer(
        body, _checkpoint_dtype(num_lanes), -(-num_tokens // segment_size), HEADER.size
    )
    words = np.frombuffer(body[HEADER.size + checkpoints.nbytes :], "<u4")
    ids = np.empty(num_tokens, ID_TYPE)
    for index in range(start // segment_size, -(-stop // segment_size)):
        word_offset, checksum, states = checkpoints[index]
        segment = ids[index * segment_size : (index + 1) * segment_size]
        _decode_segment(words[word_offset:], states.copy(), table, segment)
        if zlib.crc32(segment) != checksum:
            raise CorruptBlockError("The decoded ids do not match their checksum.")
    return ids[start:stop]


def _checkpoint_dtype(num_lanes: int) -> np.dtype:
    return np.dtype(
        [("words_before", "<u8"), ("checksum", "<u4"), ("states", "<u8", (num_lanes,))]
    )


def _encode_segment(
    ids: np.ndarray, states: np.ndarray, table: FrequencyTable
) -> np.ndarray:
    """Encode `ids`, updating `states` in place, and return the emitted words in decoding order."""
    emitted = []
    renorm_shift = np.uint64(63) - table.bits
    for start in reversed(range(0, len(ids), len(states))):
        symbols = ids[start : start + len(states)].astype(np.intp)
        state = states[: len(symbols)]
        frequencies = table.slots[symbols]
        overflow_lanes = (state >= frequencies << renorm_shift).nonzero()[0]
        emitted.append(state[overflow_lanes].astype("<u4"))
        state[overflow_lanes] >>= WORD_BITS
        quotient, remainder = np.divmod(state, frequencies)
        state[:] = (quotient << table.bits) + remainder + table.first_slots[symbols]
    return np.concatenate(emitted[::-1])


def _decode_segment(
    words: np.ndarray, states: np.ndarray, table: FrequencyTable, ids: np.ndarray
) -> None:
    """Decode one segment into `ids`, updating `states` in place."""
    offset, mask = 0, np.uint64(len(table.owners) - 1)
    for start in range(0, len(ids), len(states)):
        state = states[: len(ids) - start]
        slot = state & mask
        ids[start : start + len(state)] = symbols = table.owners[
            slot.view(np.int64)
        ].astype(np.intp)
        state[:] = (
            table.slots[symbols] * (state >> table.bits)
            + slot
            - table.first_slots[symbols]
        )
        underflow_lanes = (state < STATE_LOWER_BOUND).nonzero()[0]
        if offset + len(underflow_lanes) > len(words):
            raise CorruptBlockError("The block ends before its last id.")
        state[underflow_lanes] = (
            state[underflow_lanes] << WORD_BITS
            | words[offset : offset + len(underflow_lanes)]
        )
        offset += len(underflow_lanes)

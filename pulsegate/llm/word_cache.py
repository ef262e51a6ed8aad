"""A word-level token cache that calls the tokenizer only on cache misses.

Byte-level tokenizers split a text into words before encoding it, so a word always maps to the same
token ids. These are cached in a fixed-size hash table keyed by the word's bytes, with lookups
vectorized over a whole chunk of texts.
"""

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from pulsegate.llm.arrays import (
    GOLDEN_RATIO_64,
    MIX_MULTIPLIERS,
    to_binary_array,
    sizes_to_offsets,
    get_bytes_and_offsets,
    mix64,
    concat_ranges,
)

SLOT_BITS = 19
MAX_KEY_BYTES = 23
REMEMBERED_IDS = 4 << 20
WORDS_PER_TOKENIZER_INPUT = 64

# Punctuation is cached separately from the preceding word, which would otherwise need an entry per variant.
SPLIT_PUNCTUATION = '.,!?;:)]"*#%&$'

# Used to detect whether a tokenizer's output depends on context across word boundaries.
PROBE_TEXT = (
    "It's  one of the Überprüfungen.\nOf 12 345, (a) \n\n b\tc:\n- É ß,  x !\n\nend \n"
    + " s".join(SPLIT_PUNCTUATION)
)

# A space or line feed followed by Latin letters, whose length no normaliser changes.
_PLAIN_WORD_PATTERN = r"^[ \n](?:[A-Za-z]|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF])+$"
# How byte-level vocabularies represent space and line feed.
_BYTE_LEVEL_WHITESPACE = "ĠĊ"
_IS_SPLIT_PUNCTUATION = np.isin(np.arange(256), list(SPLIT_PUNCTUATION.encode()))
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class WordCache:
    """Caching tokenizer wrapper with identical output. Falls back to encoding whole texts if tokens may span words."""

    def __init__(self, definition: str):
        # Spark already runs one task on each core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", "") or ""
        self._letter_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, token_id in vocabulary.items():
            self._letter_bytes[token_id] = len(
                token.removesuffix(suffix).lstrip(_BYTE_LEVEL_WHITESPACE)
            )

        # Each slot holds three uint64s of key, then one that packs the word's offset in `_ids` and its token count.
        self._slots = np.zeros((1 << SLOT_BITS, 4), np.uint64)
        self._ids = np.zeros(0, np.uint32)
        self._id_count = 0
        probes = pa.array(
            [PROBE_TEXT, " ".join(reversed(PROBE_TEXT.split(" ")))], pa.binary()
        )
        self.by_word = all(
            map(np.array_equal, self._encode_by_word(probes), self._ask_singly(probes))
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each."""
        return (
            self._encode_by_word(texts)
            if self.by_word
            else self._ask_singly(to_binary_array(*get_bytes_and_offsets(texts)))
        )

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._id_count > REMEMBERED_IDS:
            self._slots[:], self._id_count = 0, 0
        data, text_offsets = get_bytes_and_offsets(texts)
        word_offsets = _find_word_offsets(data, text_offsets)
        key0, key1, key2 = keys = _build_cache_keys(data, word_offsets)
        slots = (
            mix64(key0 + key1 * GOLDEN_RATIO_64 + key2 * MIX_MULTIPLIERS[0])
            >> np.uint64(64 - SLOT_BITS)
        ).view(np.int64)
        entries = self._slots.take(slots, axis=0)
        key_mismatch = (
            (entries[:, 0] != key0) | (entries[:, 1] != key1) | (entries[:, 2] != key2)
        )
        misses = np.flatnonzero(key_mismatch | (np.diff(word_offsets) > MAX_KEY_BYTES))
        entries[misses, :3] = keys[:, misses].T
        entries[misses, 3] = self._learn(
            to_binary_array(data, word_offsets).take(misses)
        )
        self._slots[slots[misses]] = entries[misses]
        packed_spans = entries[:, 3].view(np.int64)
        counts = packed_spans & (2**32 - 1)
        tokens_per_text = np.diff(
            sizes_to_offsets(counts)[word_offsets.searchsorted(text_offsets)]
        )
        return self._ids[concat_ranges(packed_spans >> 32, counts)], tokens_per_text

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Tokenize the words, store their token ids, and return each word's span packed as `offset << 32 | count`."""
        dict_encoded = words.dictionary_encode()
        is_plain = pc.match_substring_regex(
            dict_encoded.dictionary, _PLAIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        packed_spans = np.zeros(len(is_plain), np.int64)
        for mask, tokenize in (
            (is_plain, self._ask_in_runs),
            (~is_plain, self._ask_singly),
        ):
            token_ids, counts = tokenize(dict_encoded.dictionary.filter(mask))
            start, self._id_count = self._id_count, self._id_count + len(token_ids)
            if self._id_count > len(self._ids):
                self._ids = np.resize(self._ids, self._id_count * 5 // 4)
            self._ids[start : self._id_count] = token_ids
            packed_spans[mask] = (start + sizes_to_offsets(counts)[:-1]) << 32 | counts
        return packed_spans[dict_encoded.indices.to_numpy()]

    def _ask_in_runs(self, plain_words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize many words as one text, which is twice as fast, and split the result by counting letter bytes."""
        data, offsets = get_bytes_and_offsets(plain_words)
        token_ids, _ = self._ask_singly(
            to_binary_array(
                data, np.append(offsets[:-1:WORDS_PER_TOKENIZER_INPUT], offsets[-1])
            )
        )
        letter_offsets = offsets - np.arange(len(offsets))
        return token_ids, np.diff(
            sizes_to_offsets(self._letter_bytes[token_ids])
            .searchsorted(letter_offsets)
            .clip(0, len(token_ids))
        )

    def _ask_singly(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        strings = [text.decode(errors="replace") for text in texts.to_pylist()]
        id_lists = [
            encoded.ids
            for encoded in self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(id_lists), np.uint32), np.fromiter(
            map(len, id_lists), np.int64
        )


def _find_word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Split UTF-8 before a space or line feed that follows known non-whitespace, and between a letter and punctuation."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & (
        data[:-1] > ord(" ")
    )
    # Non-ASCII whitespace is either two bytes starting with C2, or three bytes starting with E1 to E3.
    is_boundary[2:] &= data[:-1] != 0xC2
    is_boundary[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    punct_offsets = np.flatnonzero(_IS_SPLIT_PUNCTUATION.take(data[2:])) + 2
    prev_byte = data[punct_offsets - 1] | 0x20
    lead_byte = data[punct_offsets - 2]
    # All characters starting with C3 are letters, except the multiplication and division signs.
    is_boundary[punct_offsets] = ((prev_byte >= ord("a")) & (prev_byte <= ord("z"))) | (
        (lead_byte == 0xC3) & (prev_byte != 0xB7)
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _build_cache_keys(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Pack each word's zero-padded leading bytes, followed by its length, into three rows of 64-bit integers."""
    padded = np.append(data, np.zeros(24, np.uint8))
    sizes = np.diff(offsets)
    uint64_windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
    key_sizes = np.minimum(sizes, MAX_KEY_BYTES)
    keys = np.array(
        [
            uint64_windows[offsets[:-1] + pos]
            & _PREFIX_BYTE_MASKS.take(key_sizes - pos, mode="clip")
            for pos in (0, 8, 16)
        ]
    )
    keys[2] |= np.minimum(sizes, MAX_KEY_BYTES + 1).view(np.uint64) << np.uint64(56)
    return keys

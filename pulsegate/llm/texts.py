"""Flat array representations of the characters and words in a batch of texts.

A word is a run of letters, marks and digits, compared in lower case. In scripts written without
spaces, each character is a word.
"""

import sys
from dataclasses import dataclass
from enum import IntEnum
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import regex

from pulsegate.llm.arrays import (
    CHUNK_BYTES,
    MIX_MULTIPLIERS,
    sizes_to_offsets,
    mix64,
    offsets_to_segment_ids,
)


class CharClass(IntEnum):
    """Character classes used for word segmentation and text features."""

    SYMBOL = 0
    SPACE = 1
    LINE_END = 2
    SENTENCE_END = 3
    PUNCTUATION = 4
    DIGIT = 5
    MARK = 6
    LETTER = 7
    CAPITAL = 8


# Regex for each character class. Later entries override earlier ones.
CHAR_CLASS_PATTERNS = {
    CharClass.SPACE: r"\s",
    CharClass.LINE_END: r"\n",
    CharClass.SENTENCE_END: r"\p{Sentence_Terminal}",
    CharClass.PUNCTUATION: r"[,;:()\p{Quotation_Mark}\p{Dash}]",
    CharClass.DIGIT: r"\p{N}",
    CharClass.MARK: r"\p{M}",
    CharClass.LETTER: r"\p{L}",
    CharClass.CAPITAL: r"[\p{Lu}\p{Lt}]",
}
UNSPACED_SCRIPTS = r"[\p{Han}\p{Hiragana}\p{Katakana}]"
_SINGLE_CHAR_WORD_FLAG = np.uint32(1 << 31)


@dataclass(frozen=True)
class WordBatch:
    """The words of a batch in order: their hashes, their spans in `TextBatch.codes`, and per-text offsets."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return offsets_to_segment_ids(self.bounds)


class TextBatch:
    """Texts stored as one code point array, with a newline before and after each. Nulls are treated as empty.

    `bounds[n]` is the offset of the newline before text n.
    """

    def __init__(self, column: pa.Array):
        strings = [
            (raw or b"").decode(errors="replace")
            for raw in column.cast(pa.large_binary()).to_pylist()
        ]
        self.codes = np.frombuffer(
            "\n".join(["", *strings, ""]).encode("utf-32-le"), "<u4"
        ).astype(np.intp)
        self.bounds = sizes_to_offsets([len(string) + 1 for string in strings])

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @cached_property
    def kinds(self) -> np.ndarray:
        """The `CharClass` of each character."""
        return _build_character_tables()[0].take(self.codes)

    @cached_property
    def folded(self) -> np.ndarray:
        """The case-folded code of each character, or 0 for non-word characters."""
        return _build_character_tables()[1].take(self.codes)

    @cached_property
    def words(self) -> WordBatch:
        """The words of all texts in the batch."""
        is_word_char = self.folded != 0
        is_joinable = is_word_char & (self.folded < _SINGLE_CHAR_WORD_FLAG)
        is_boundary = ~(is_joinable[1:] & is_joinable[:-1])
        starts = np.flatnonzero(is_word_char[1:] & is_boundary) + 1
        ends = np.flatnonzero(is_word_char[:-1] & is_boundary) + 1
        return WordBatch(
            self.hash_spans(starts, ends),
            starts,
            ends,
            np.searchsorted(starts, self.bounds),
        )

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a position-independent hash of the case-folded characters in each span."""
        inverse_powers = _get_hash_powers(len(self.codes))[1]
        return mix64(
            (self._running_hash[ends - 1] - self._running_hash[starts - 1])
            * inverse_powers[starts]
        )

    @cached_property
    def _running_hash(self) -> np.ndarray:
        terms = self.folded * _get_hash_powers(len(self.codes))[0]
        return np.cumsum(terms, out=terms)


@cache
def _build_character_tables() -> tuple[np.ndarray, np.ndarray]:
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    all_chars = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    char_classes = np.zeros(len(code_points), np.uint8)
    for char_class, pattern in CHAR_CLASS_PATTERNS.items():
        for match in regex.finditer(f"{pattern}+", all_chars):
            char_classes[match.start() : match.end()] = char_class
    folded = np.where(char_classes >= CharClass.DIGIT, code_points, 0)
    uppercase = np.flatnonzero(char_classes == CharClass.CAPITAL)
    folded[uppercase] = [ord(chr(code_point).lower()[0]) for code_point in uppercase]
    for match in regex.finditer(f"{UNSPACED_SCRIPTS}+", all_chars):
        folded[match.start() : match.end()] = (
            code_points[match.start() : match.end()] | _SINGLE_CHAR_WORD_FLAG
        )
    return char_classes, folded


def _get_hash_powers(count: int) -> np.ndarray:
    """Return the first `count` powers of the hash base and of its inverse, modulo 2**64."""
    return (
        _get_chunk_hash_powers()[:, :count]
        if count <= CHUNK_BYTES
        else _compute_hash_powers(count)
    )


@cache
def _get_chunk_hash_powers() -> np.ndarray:
    return _compute_hash_powers(CHUNK_BYTES)


def _compute_hash_powers(count: int) -> np.ndarray:
    bases = np.array(
        [[MIX_MULTIPLIERS[0]], [pow(int(MIX_MULTIPLIERS[0]), -1, 2**64)]], np.uint64
    )
    return np.cumprod(np.broadcast_to(bases, (2, count)), axis=1)

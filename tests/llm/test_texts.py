"""Tests for executor-side helpers and word tokenization."""

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from pulsegate.llm.arrays import CHUNK_BYTES, HashIndex, slice_by_size, mix64
from pulsegate.llm.texts import TextBatch
from pulsegate.llm.worker import kept, evict_unused

SINGLE_CHAR_SCRIPTS = r"\p{Han}\p{Hiragana}\p{Katakana}"
WORD_PATTERN = regex.compile(
    rf"[{SINGLE_CHAR_SCRIPTS}]|(?:(?![{SINGLE_CHAR_SCRIPTS}])[\p{{L}}\p{{M}}\p{{N}}])+"
)


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("aAbÉé1 .\n\x00_漢か😀́"), min_size=1))
def test_word_splitting_and_hashing_match_reference_regex(texts):
    words = TextBatch(pa.array(texts, pa.string())).words
    expected = [
        [word.lower() for word in WORD_PATTERN.findall(text or "")] for text in texts
    ]
    assert np.diff(words.bounds).tolist() == [
        len(text_words) for text_words in expected
    ]
    pairs = set(zip(sum(expected, []), words.hashes.tolist(), strict=True))
    assert len(pairs) == len({word for word, _ in pairs}) == len(set(words.hashes))


def test_word_hash_is_unchanged_at_end_of_long_text():
    long, short = (
        TextBatch(pa.array([text])).words
        for text in ("ab " * CHUNK_BYTES + "End", "end")
    )
    assert long.hashes[-1] == short.hashes[0]


def test_invalid_utf8_bytes_separate_words():
    # The invalid bytes are synthetic test data.
    assert len(TextBatch(pa.array([b"ab\xff\xfecd"])).words.hashes) == 2


def test_slices_cover_all_rows_and_only_single_row_slices_exceed_limit():
    sizes = np.array([3, 4, 20, 1, 1, 8, 2])
    assert [sizes[row_slice].tolist() for row_slice in slice_by_size(sizes, 10)] == [
        [3, 4],
        [20],
        [1, 1, 8],
        [2],
    ]


def test_hash_index_finds_exactly_the_indexed_keys():
    hashes = mix64(np.arange(30_000, dtype=np.uint64))
    index = HashIndex(hashes[::3])
    query_indices, key_indices = index.find(hashes)
    assert (
        query_indices.tolist() == list(range(0, 30_000, 3))
        and (index.keys[key_indices] == hashes[::3]).all()
    )
    assert len(HashIndex(hashes[:0]).find(hashes)[0]) == 0


def test_worker_cache_evicts_only_unused_objects():
    cached = kept(list, "ab")
    evict_unused()
    assert kept(list, "ab") is cached
    evict_unused()
    evict_unused()
    assert kept(list, "ab") is not cached

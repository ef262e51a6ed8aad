"""Tests for benchmark contamination detection, using synthetic items and documents."""

import random

import numpy as np
import pytest

from pulsegate.llm import decontamination, queries
from pulsegate.llm.alignment import align
from pulsegate.llm.decontamination import find_contamination
from tests.llm.brute_force import local_alignment_score
from tests.llm.made_up import (
    make_documents,
    replace_random_words,
    tokenize_words,
    random_sentence,
)

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def test_alignment_scores_and_spans_match_brute_force():
    rng = np.random.default_rng(1)
    items = rng.integers(2, 7, (200, 12))
    passages = rng.integers(2, 7, (200, 30))
    expected = np.array(
        [local_alignment_score(*pair) for pair in zip(items, passages, strict=True)]
    )
    match_indices, alignments = align(items, passages, np.full(200, 10))
    assert (
        20 < len(match_indices) < 200
        and match_indices.tolist() == np.flatnonzero(expected >= 10).tolist()
    )
    for i, score, start, end in zip(match_indices, *alignments, strict=True):
        assert (
            score
            == expected[i]
            == local_alignment_score(items[i], passages[i, start:end])
        )


@pytest.mark.parametrize(
    "block_chars", [decontamination.BLOCK_CHARS, 1500], ids=["one block", "many blocks"]
)
def test_detects_edited_copies_with_same_scores_as_brute_force(
    spark, monkeypatch, block_chars
):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", block_chars)
    rng = random.Random(2)
    items, texts = [random_sentence(rng, 40) for _ in range(10)], [
        random_sentence(rng, 80) for _ in range(10)
    ]
    for item in items:
        words = item.split(" ")
        with_deletions = " ".join(word for i, word in enumerate(words) if i % 5)
        with_insertions = " ".join(
            word if i % 4 else f"{word} well," for i, word in enumerate(words)
        )
        copies = [
            item.upper(),
            replace_random_words(rng, item, 10),
            with_deletions,
            with_insertions,
            " ".join(words[20:] + words[:20]),
        ]
        texts += [
            f"{random_sentence(rng, 30)} {copy} {random_sentence(rng, 9)}"
            for copy in [*copies, " ".join(words[:9])]
        ]
    scores = {
        (doc_id, item_id): local_alignment_score(
            tokenize_words(item), tokenize_words(text)
        )
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    }
    matches = find_contamination(
        make_documents(spark, enumerate(texts)),
        make_documents(spark, enumerate(items), ITEMS_SCHEMA),
    ).collect()
    assert len(matches) == 50
    assert {(row.doc_id, row.item_id): row.score for row in matches} == {
        key: score for key, score in scores.items() if score >= 26
    }
    exact_matches = [row for row in matches if row.similarity == 1]
    spans = {texts[row.doc_id][row.span_start : row.span_end] for row in exact_matches}
    assert spans == {item.upper()[:-1] for item in items}


def test_flags_sample_documents_sharing_a_10_gram_with_benchmark(spark, sample_tables):
    def extract_ngrams(text):
        words = tokenize_words(text)
        return set(zip(*(words[offset:] for offset in range(10)), strict=False))

    items = queries.read_corpus_table(spark, sample_tables, "benchmark").collect()
    rows = queries.read_corpus_table(spark, sample_tables, "documents").collect()
    benchmark_ngrams = set().union(*(extract_ngrams(item.text) for item in items))
    report_df = queries.flag_benchmark_leaks(spark, sample_tables).select(
        "doc_id", "contaminated"
    )
    assert dict(report_df.collect()) == {
        row.doc_id: not benchmark_ngrams.isdisjoint(extract_ngrams(row.text))
        for row in rows
    }

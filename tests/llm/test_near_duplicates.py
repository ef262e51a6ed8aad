"""Tests for ProbMinHash, connected components and near-duplicate clustering against brute force on synthetic data."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from pulsegate.llm import near_duplicates
from pulsegate.llm.components import connected_components
from pulsegate.llm.near_duplicates import cluster_near_duplicates
from pulsegate.llm.probminhash import (
    ShingleBatch,
    probability_jaccard,
    compute_signatures,
    similarity_upper_bounds,
)
from pulsegate.llm.texts import TextBatch
from pulsegate.sources.tables import create_small_table
from tests.llm.brute_force import smallest_connected
from tests.llm.made_up import (
    make_documents,
    replace_random_words,
    tokenize_words,
    random_sentence,
)


def shingle_counts(text, width=5):
    words = tokenize_words(text)
    return Counter(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def similarity(a, b):
    weight_pair_counts = Counter((a[shingle], b[shingle]) for shingle in a | b)
    return sum(
        count_i
        / sum(
            count_j * max(x_j / x_i, y_j / y_i)
            for (x_j, y_j), count_j in weight_pair_counts.items()
        )
        for (x_i, y_i), count_i in weight_pair_counts.items()
        if x_i and y_i
    )


@pytest.fixture(scope="module")
def repetitive_texts():
    rng = random.Random(1)
    weights = [[rng.random() for _ in range(5)] for _ in range(25)]
    texts = [
        " ".join(rng.choices("abcde", word_weights, k=rng.randint(1, 90)))
        for word_weights in weights
    ]
    return [shingle_counts(text, 2) for text in texts], ShingleBatch.of(
        TextBatch(pa.array(texts)), 2
    )


def test_exact_similarities_and_upper_bounds_agree_with_brute_force(repetitive_texts):
    counts, shingles = repetitive_texts
    bags = shingles.bags()
    self_bounds = similarity_upper_bounds(bags, bags)
    cross_bounds = similarity_upper_bounds(list(bags), bags)
    for i, j in combinations(range(len(bags)), 2):
        expected = similarity(counts[i], counts[j])
        assert probability_jaccard(bags[i], bags[j]) == pytest.approx(expected)
        assert (
            expected - 1e-5
            <= self_bounds[i, j]
            == pytest.approx(cross_bounds[i, j], abs=1e-5)
        )


def test_signature_collision_rate_approximates_similarity(repetitive_texts):
    counts, shingles = repetitive_texts
    signatures = compute_signatures(shingles, 4000)
    for i, j in combinations(range(len(counts)), 2):
        expected = similarity(counts[i], counts[j])
        assert (signatures[i] == signatures[j]).mean() == pytest.approx(
            expected, abs=0.04
        )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(2)
    path = rng.sample(range(60), 60)
    edges = [*zip(path, path[1:]), *((999, leaf) for leaf in range(100, 400)), (7, 7)]
    edges += [(rng.randrange(400, 700), rng.randrange(400, 700)) for _ in range(150)]
    result_df = connected_components(
        create_small_table(spark, edges, "node BIGINT, other BIGINT")
    )
    roots = smallest_connected(range(1000), edges)
    assert dict(result_df.collect()) == {
        node: root for node, root in roots.items() if node != root
    }


@pytest.mark.parametrize(
    "block_bytes",
    [near_duplicates.BLOCK_BYTES, 20_000],
    ids=["one block", "many blocks"],
)
def test_clusters_match_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(near_duplicates, "MIN_SETTLED_TEXTS", 8)
    rng = random.Random(3)
    texts = [random_sentence(rng, 100)]
    for _ in range(25):
        texts.append(replace_random_words(rng, texts[-1], 2))
    # One large group with similarities on both sides of the threshold, some loosely related groups, and unrelated texts.
    for size, max_edits in [(160, 3), *[(4, 3)] * 12, *[(1, 1)] * 30]:
        base = random_sentence(rng, 110)
        texts += [
            replace_random_words(rng, base, rng.randint(1, max_edits))
            for _ in range(size)
        ]
    texts += [texts[40]] * 30 + [texts[-1] + " go on" * 60, texts[-2].upper()]
    rng.shuffle(texts)

    bags = [shingle_counts(text) for text in texts]
    pairs = combinations(range(len(texts)), 2)
    candidate_pairs = ((a, b) for a, b in pairs if len(bags[a].keys() & bags[b]) > 50)
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if similarity(bags[a], bags[b]) >= 0.8 - 1e-12
    ]
    expected = smallest_connected(range(len(texts)), edges)
    assert 60 < len(set(expected.values())) < 200
    result_df = cluster_near_duplicates(make_documents(spark, enumerate(texts))).select(
        "doc_id", "class_id", "kept"
    )
    assert sorted(result_df.collect()) == [
        (doc_id, root, doc_id == root) for doc_id, root in expected.items()
    ]


def test_guest_rows_with_same_label_keep_edges_to_different_clusters():
    rng = random.Random(5)
    texts = [random_sentence(rng, 50), random_sentence(rng, 50)] * 2
    tile = {
        "tile": [0] * 4,
        "is_guest": [False, False, True, True],
        "label": [1, 2, 9, 9],
        "text": texts,
    }
    (edges,) = near_duplicates._find_tile_edges(
        near_duplicates.SimilarityConfig(), [pa.record_batch(tile)]
    )
    assert set(zip(*edges.to_pydict().values(), strict=True)) == {(9, 1), (9, 2)}

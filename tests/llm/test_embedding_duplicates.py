"""Tests for embedding deduplication against brute-force comparison of synthetic vectors."""

import math

import numpy as np
import pytest

from pulsegate.llm import embedding_duplicates
from pulsegate.llm.embedding_duplicates import SearchConfig, cluster_embeddings
from pulsegate.llm.quantization import Quantizer, choose_num_lists, l2_normalize
from pulsegate.sources.tables import create_small_table
from tests.llm.brute_force import smallest_connected
from tests.llm.made_up import make_documents, sorted_rows

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def rotate_vectors(rng, unit_vectors, cosine):
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal = l2_normalize(
        orthogonal
        - unit_vectors * (unit_vectors * orthogonal).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def adjacency_matrix(vectors):
    unit_vectors = l2_normalize(vectors)
    return (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )


def test_distance_estimates_are_within_quantization_error():
    rng = np.random.default_rng(1)
    unit_vectors = l2_normalize(rng.normal(size=(1500, 30)))
    quantizer = Quantizer.fit(unit_vectors[:1000], lists=1, threshold=0.9, recall=0.99)
    _, codes, errors = quantizer.encode(unit_vectors[1000:])
    estimated = np.sqrt(quantizer.squared_distances(0, codes, unit_vectors[:50]))
    exact = np.linalg.norm(unit_vectors[1000:, None] - unit_vectors[:50], axis=2)
    assert (
        errors.mean() < 0.45
        and (np.abs(estimated - exact) <= errors[:, None] + 1e-4).all()
    )


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(2)
    base = l2_normalize(rng.normal(size=(4000, 64)))
    vectors = np.float32(
        [
            *base,
            *rotate_vectors(rng, base[:1000], 0.9001),
            *rotate_vectors(rng, base[1000:1500], 0.8999),
        ]
    )
    df = create_small_table(
        spark, enumerate(vectors.tolist()), "vec_id BIGINT, embedding ARRAY<FLOAT>"
    )
    # Cap the training sample so that most vectors fall outside it, as they would in a large table.
    actual = (
        cluster_embeddings(df, SearchConfig(max_sample_values=1500 * 64))
        .orderBy("vec_id")
        .toPandas()
    )
    expected = adjacency_matrix(vectors).sum(axis=1)
    assert (
        actual.n_links <= expected
    ).all() and actual.n_links.sum() >= 0.95 * expected.sum() == 1900
    assert (actual.kept == (actual.vec_id == actual.component_id)).all() and (
        ~actual.kept
    ).sum() == actual.n_links.sum() / 2


def test_list_count_scales_to_a_billion_vectors_and_recall_holds_with_small_sample():
    assert choose_num_lists(
        10**9, SearchConfig().max_sample_values // 64
    ) == math.isqrt(10**9)
    rng = np.random.default_rng(4)
    sample, holdout = np.split(l2_normalize(rng.normal(size=(8000, 64))), 2)
    quantizer = Quantizer.fit(
        sample, choose_num_lists(10**9, len(sample)), threshold=0.9, recall=0.99
    )
    holdout_lists, rotated_lists = (
        quantizer.encode(vectors)[0]
        for vectors in (holdout, rotate_vectors(rng, holdout, 0.9))
    )
    is_candidate = (holdout_lists == rotated_lists[:, :1]).any(axis=1) | (
        rotated_lists == holdout_lists[:, :1]
    ).any(axis=1)
    assert (
        len(quantizer.centroids) == 1000
        and quantizer.probes < 50
        and is_candidate.mean() > 0.97
    )


def test_tiled_dense_cluster_matches_brute_force_counts_and_components(
    spark, monkeypatch
):
    monkeypatch.setattr(embedding_duplicates, "INDEXED_PER_TILE", 40)
    monkeypatch.setattr(embedding_duplicates, "QUERIES_PER_TILE", 150)
    rng = np.random.default_rng(3)
    base = l2_normalize(rng.normal(size=(300, 18)))
    cluster = rotate_vectors(
        rng, np.repeat(base[:1], 200, axis=0), rng.uniform(0.9, 1, (200, 1))
    )
    vectors = rng.permutation(
        np.vstack(
            [base, cluster, 3 * cluster[:20], cluster[:5], cluster[:5], base[7:9]]
        )
    )
    adjacency = adjacency_matrix(vectors)
    components = smallest_connected(
        range(len(vectors)), zip(*adjacency.nonzero(), strict=True)
    )
    result_df = cluster_embeddings(
        create_small_table(spark, enumerate(vectors.tolist()), SCHEMA),
        SearchConfig(recall=1.0),
    )
    assert sorted(result_df.collect()) == [
        (vec_id, adjacency[vec_id].sum(), root, vec_id == root)
        for vec_id, root in components.items()
    ]


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [*enumerate(invalid_vectors * 2), (22, [-1.0, -1.0])]
    rows += [(20, [1e300, 1e300]), (21, [1e-300, 1e-300]), (None, [2.0, 2.1])]
    rows += [(30, [1.0, 1.0, 0.0]), (30, [1.0, 1.0, 0.0]), (40, [2.0]), (41, [5.0])]
    expected = [(vec_id, 0, vec_id, True) for vec_id in [*range(12), 22]] + [
        (30, 1, 30, True)
    ] * 2
    expected += [
        (20, 2, 20, True),
        (21, 2, 20, False),
        (None, 2, 20, False),
        (40, 1, 40, True),
        (41, 1, 40, False),
    ]
    assert sorted_rows(
        cluster_embeddings(make_documents(spark, rows, SCHEMA))
    ) == sorted_rows(expected)


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0])]])
def test_handles_too_few_vectors_to_build_index(spark, rows):
    assert cluster_embeddings(create_small_table(spark, rows, SCHEMA)).collect() == [
        (1, 0, 1, True)
    ] * len(rows)

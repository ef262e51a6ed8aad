"""Held-out accuracy tests for the toxicity, quality and language models. All texts and "insults" are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from pulsegate.llm import queries
from pulsegate.llm.additive import AdditiveModel
from pulsegate.llm.factorization import FactorizationMachine
from pulsegate.llm.frames import sample_labelled_documents
from pulsegate.llm.language import (
    LanguageFilters,
    filter_by_language_score,
    with_language,
)
from pulsegate.llm.quality import FEATURES, QualityModel, extract_text_features
from pulsegate.llm.texts import TextBatch
from pulsegate.llm.toxicity import ToxicityModel
from pulsegate.sources.tables import create_small_table
from tests import brute_force
from tests.llm.made_up import make_documents, sorted_rows, random_sentence, words

LABELS_SCHEMA = "doc_id BIGINT, label INT"
LANGUAGE_SCHEMA = "doc_id BIGINT, text STRING, lang STRING"


@pytest.mark.parametrize(
    ("query", "label", "threshold", "accuracy"),
    [
        (queries.score_toxicity, "toxic", 0.5, 0.95),
        (queries.score_quality, "quality", 0.3, 0.97),
    ],
)
def test_classifiers_meet_held_out_accuracy(
    spark, sample_tables, query, label, threshold, accuracy
):
    scored_pdf = query(spark, sample_tables).toPandas()
    assert list(scored_pdf.columns) == ["doc_id", "held_out", "score", "predicted"]
    assert (
        len(scored_pdf)
        == queries.read_corpus_table(spark, sample_tables, "documents").count()
    )
    assert list(scored_pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scored_pdf.doc_id
    ]
    assert (
        scored_pdf.score.between(0, 1).all()
        and (scored_pdf.predicted == (scored_pdf.score >= threshold)).all()
    )
    held_out_pdf = scored_pdf[scored_pdf.held_out].merge(
        queries.read_corpus_table(spark, sample_tables, "labels").toPandas()
    )
    assert (held_out_pdf.predicted == held_out_pdf[label]).mean() >= accuracy


def test_factorization_machine_matches_explicit_pairwise_sum():
    rng = np.random.default_rng(1)
    model = FactorizationMachine(0.3, rng.normal(size=9), rng.normal(size=(4, 9)))
    features = rng.random((20, 9)) < 0.4
    pair_weights = np.triu(model.factors.T @ model.factors, 1)
    log_odds = (
        0.3
        + features @ model.weights
        + ((features @ pair_weights) * features).sum(axis=1)
    )
    assert model.probabilities(*features.nonzero(), 20) == pytest.approx(
        1 / (1 + np.exp(-log_odds))
    )


def test_toxicity_model_learns_term_interactions(spark):
    rng = random.Random(2)
    vocabulary, rows, labels = words(rng, 60), [], []
    for doc_id in range(1500):
        # Each "insult" is toxic for only one of the two "groups", so no single term correlates with the label.
        insult, group = rng.randrange(2), rng.randrange(2)
        tokens = [
            *rng.choices(vocabulary, k=8),
            ("qix", "wug")[insult],
            ("jyf", "hec")[group],
        ]
        rows.append((doc_id, " ".join(rng.sample(tokens, len(tokens)))))
        labels.append((doc_id, int(insult == group)))
    model = ToxicityModel.fit(
        make_documents(spark, rows),
        create_small_table(spark, labels[:1200], LABELS_SCHEMA),
    )
    test_batch = TextBatch(pa.array([text for _, text in rows[1200:]]))
    test_labels = [label for _, label in labels[1200:]]
    assert ((model.scores(test_batch).to_numpy() >= 0.5) == test_labels).mean() > 0.98
    linear_model = FactorizationMachine(
        model.machine.bias, model.machine.weights, 0 * model.machine.factors
    )
    assert (
        brute_force.roc_auc(
            test_labels,
            ToxicityModel(model.terms, linear_model).scores(test_batch).to_numpy(),
        )
        < 0.65
    )
    assert (
        model.scores(TextBatch(pa.array(["qix " + "zz " * 300_000 + "jyf"])))[0].as_py()
        > 0.5
    )


def test_toxic_term_seen_only_with_more_frequent_term_raises_score(spark):
    rng = random.Random(8)
    rows = [
        (i, random_sentence(rng, 30) + " qixqix" * (i < 40) + " wugwug" * (i < 20))
        for i in range(300)
    ]
    labels_df = create_small_table(
        spark, [(i, int(i < 40)) for i in range(300)], LABELS_SCHEMA
    )
    scores = ToxicityModel.fit(make_documents(spark, rows), labels_df).scores(
        TextBatch(pa.array(["wugwug", random_sentence(rng, 3000)]))
    )
    assert scores[0].as_py() > 50 * scores[1].as_py()


def test_distinguishes_repeated_stem_from_single_mention_in_unseen_word_forms(spark):
    rng = random.Random(9)

    def make_text_with_stem(stem: str, count: int) -> str:
        return " ".join(
            [random_sentence(rng, 40), *(stem + suffix for suffix in words(rng, count))]
        )

    # The non-toxic stem shares a prefix with the "insult", so short stems cannot distinguish them.
    cases = [("qixwug", 3), ("qixwug", 1), ("qixwuz", 3)]
    rows = [(i, make_text_with_stem(*cases[i % 3])) for i in range(450)]
    labels_df = create_small_table(
        spark, [(i, int(i % 3 == 0)) for i, _ in rows], LABELS_SCHEMA
    )
    model = ToxicityModel.fit(make_documents(spark, rows), labels_df)
    test_texts = [make_text_with_stem(*case) for case in cases * 10]
    scores = model.scores(TextBatch(pa.array(test_texts))).to_numpy()
    assert list(scores >= 0.5) == [True, False, False] * 10
    assert model.scores(TextBatch(pa.array(test_texts[3:4])))[0].as_py() == scores[3]


def test_additive_model_selects_required_interaction_term():
    features = np.random.default_rng(3).random((6000, 6))
    labels = (
        ((features[:, 1] > 0.5) ^ (features[:, 4] > 0.5)) & (features[:, 0] > 0.2)
    ).astype(int)
    model = AdditiveModel.fit(features[:5000], labels[:5000])
    assert model.terms[6].features == (1, 4)
    assert (
        brute_force.roc_auc(labels[5000:], model.probabilities(features[5000:])) > 0.98
    )
    main_effects_model = AdditiveModel(model.intercept, model.terms[:6])
    assert (
        brute_force.roc_auc(
            labels[5000:], main_effects_model.probabilities(features[5000:])
        )
        < 0.75
    )


def test_text_features_match_expected_values_regardless_of_batch():
    text = "Go go on!!\ngo on"
    batch_features = extract_text_features(
        TextBatch(pa.array(["on go", None, text, "on"]))
    )
    assert (
        batch_features[2] == extract_text_features(TextBatch(pa.array([text])))[0]
    ).all() and np.isfinite(batch_features).all()
    expected = {
        "words": 5,
        "capital_share": 1 / 17,
        "words_per_line": 2.5,
        "finished_line_share": 0.5,
        "doubled_symbol_share": 1 / 17,
        "doubled_word_share": 0.2,
        "distinct_word_share": 0.4,
        "repeated_pair_share": 0.2,
    }
    assert {
        name: batch_features[2, FEATURES.index(name)] for name in expected
    } == pytest.approx(expected)


def test_training_sample_is_bounded_and_handles_conflicting_or_invalid_labels(spark):
    docs_df = make_documents(
        spark, [(1, "b"), (1, "a"), (2, None), (3, "c"), (4, "d"), (None, "e")]
    )
    labels_df = create_small_table(
        spark, [(1, 0), (1, 1), (2, 0), (3, None), (4, 7), (None, 1)], LABELS_SCHEMA
    )
    assert sorted_rows(sample_labelled_documents(docs_df, labels_df, 10)) == [
        (1, 1, "a"),
        (2, 0, None),
    ]
    assert sample_labelled_documents(docs_df, labels_df, 1).count() == 1


@pytest.mark.parametrize("kind", [ToxicityModel, QualityModel])
def test_scoring_handles_edge_case_rows_and_empty_tables(spark, kind):
    rng = random.Random(4)
    rows = [(i, random_sentence(rng, 12) + " QIX!!" * 9 * (i % 2)) for i in range(40)]
    rows += [
        (40, None),
        (41, ""),
        (42, "?"),
        (None, rows[1][1]),
        rows[1],
        (43, random_sentence(rng, 80_000)),
    ]
    docs_df = make_documents(spark, rows)
    labels_df = create_small_table(
        spark, [(i, i % 2) for i in range(41)], LABELS_SCHEMA
    )
    scored_df = kind.fit(docs_df, labels_df).with_score(docs_df)
    assert scored_df.columns == docs_df.columns
    scores = scored_df.select("doc_id", "score").collect()
    scores_by_id = dict(scores)
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert (
        scores_by_id[40] == scores_by_id[41]
        and scores_by_id[None] == scores_by_id[1] > 0.5 > scores_by_id[0]
    )

    untrained_model = kind.fit(docs_df.limit(0), labels_df)
    assert {row.score for row in untrained_model.with_score(docs_df).collect()} == {0.5}
    assert untrained_model.with_score(docs_df.limit(0)).isEmpty()
    single_class_model = kind.fit(docs_df, labels_df.where("doc_id IN (1, 3)"))
    assert single_class_model.scores(TextBatch(pa.array(["any"])))[
        0
    ].as_py() == pytest.approx(0.75)


def test_language_identification_meets_held_out_accuracy(spark, sample_tables):
    scored_pdf = queries.identify_languages(spark, sample_tables).toPandas()
    assert list(scored_pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in scored_pdf.doc_id
    ]
    held_out_pdf = scored_pdf[scored_pdf.held_out].merge(
        queries.read_corpus_table(spark, sample_tables, "documents").toPandas()
    )
    assert (
        held_out_pdf.lang_pred == held_out_pdf.lang
    ).mean() >= 0.98 and scored_pdf.score.between(0, 1).all()


@pytest.fixture(scope="module")
def eleven_languages(spark):
    """Return filters for more languages than fit in one byte per slot, and a sample sentence in each language."""
    rng = random.Random(5)
    letters = "abcdefghijklmnopqrstuvwxyzäéñжш"
    syllables_by_lang = {
        f"l{i:02}": ["".join(rng.choices(letters, k=2)) for _ in range(8)]
        for i in range(11)
    }
    rows = [
        (i, random_sentence(rng, 40, syllables), lang)
        for i in range(12)
        for lang, syllables in syllables_by_lang.items()
    ]
    rows += [(None, None, "xx"), (1, "no language", None), (2, "unknown", "und")]
    filters = LanguageFilters.fit(make_documents(spark, rows, LANGUAGE_SCHEMA))
    return filters, {
        lang: random_sentence(rng, 10, syllables)
        for lang, syllables in syllables_by_lang.items()
    }


def test_language_identification_handles_many_languages_and_edge_cases(
    spark, eleven_languages
):
    filters, sentences = eleven_languages
    mixed_text = sentences["l00"] * 2000 + sentences["l09"] * 6000
    valid_rows = [(1, text, lang) for lang, text in sentences.items()] + [
        (None, mixed_text, "l09")
    ]
    rejected_rows = [
        (2, None, "und"),
        (3, "", "und"),
        (4, "12 + 3 😀", "und"),
        (5, "Ωμέγα", "l00"),
    ]
    docs_df = make_documents(spark, valid_rows + rejected_rows, LANGUAGE_SCHEMA)
    predictions = with_language(docs_df, filters).collect()
    assert filters.languages == tuple(sentences) and len(predictions) == 16
    assert [row.lang_pred for row in predictions] == [row.lang for row in predictions]
    assert {row.score for row in predictions if row.doc_id in (2, 3, 4, 5)} == {0}
    assert min(row.score for row in predictions if row.doc_id in (1, None)) > 0.5
    filtered_df = filter_by_language_score(docs_df, filters)
    assert filtered_df.columns == docs_df.columns and sorted_rows(
        filtered_df.select("doc_id", "text", "lang")
    ) == sorted_rows(valid_rows)


def test_saturated_filter_false_positives_do_not_bias_prediction(eleven_languages):
    filters, sentences = eleven_languages
    planes = filters.planes.copy()
    planes[0] |= np.random.default_rng(6).random(planes.shape[1]) < 0.8
    mostly_unknown_text = sentences["l03"] * 10 + random_sentence(
        random.Random(7), 300, list("αβγδεζηθικλμνξοπρστυφχψω")
    )
    assert (
        LanguageFilters(filters.languages, planes)
        .identify(TextBatch(pa.array([mostly_unknown_text])))[0][0]
        .as_py()
        == "l03"
    )


def test_untrained_language_filter_rejects_only_texts_without_letters(spark):
    docs_df = make_documents(
        spark, [(1, "word", None), (2, "12", None)], LANGUAGE_SCHEMA
    )
    filters = LanguageFilters.fit(docs_df)
    assert (
        sorted_rows(with_language(docs_df, filters).select("lang_pred", "score"))
        == [("und", 0)] * 2
    )
    assert [
        row.doc_id for row in filter_by_language_score(docs_df, filters).collect()
    ] == [1]

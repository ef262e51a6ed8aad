"""Document quality scoring with an additive model over simple full-text statistics.

The features need no word lists, so they are language-agnostic. Each lookup table in the fitted model
shows how one feature or feature pair affects the score.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pulsegate.llm.additive import AdditiveModel
from pulsegate.llm.arrays import (
    count_hashes_by_segment,
    matrix_to_list_array,
    mix64,
    offsets_to_segment_ids,
    rolling_hashes,
)
from pulsegate.llm.frames import sample_labelled_documents, apply_text_udf
from pulsegate.llm.texts import CharClass, TextBatch

MAX_TRAINING_ROWS = 20_000

# Output columns of `extract_text_features`. Model terms refer to them by index.
FEATURES = (
    *(f"{char_class.name.lower()}_share" for char_class in CharClass),
    "words",
    "word_length",
    "short_word_share",
    "long_word_share",
    "words_per_line",
    "finished_line_share",
    "doubled_symbol_share",
    "doubled_word_share",
    "distinct_word_share",
    "word_concentration",
    "repeated_pair_share",
    "repeated_phrase_share",
)


@dataclass(frozen=True)
class QualityModel:
    """An additive model over `FEATURES`."""

    additive: AdditiveModel

    @classmethod
    def fit(
        cls, documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
    ) -> Self:
        """Train on at most `max_rows` documents that `labels` (`doc_id`, `label`) marks as good (1) or poor (0).

        See `sample_labelled_documents` for label edge cases. If either class is missing, all texts get the smoothed base rate.
        """
        features = apply_text_udf(
            documents.sparkSession,
            lambda texts: matrix_to_list_array(extract_text_features(texts)),
            "array<double>",
        )
        sample = sample_labelled_documents(documents, labels, max_rows).select(
            "doc_id", "label", features.alias("features")
        )
        table = sample.toArrow().sort_by("doc_id")
        feature_matrix = (
            table["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(table), len(FEATURES))
        )
        return cls(AdditiveModel.fit(feature_matrix, table["label"].to_numpy()))

    def with_score(self, documents: DataFrame) -> DataFrame:
        """Add or replace `score`, the probability that each row's full `text` is of good quality.

        Null text is treated as empty. Rows are scored independently, so identical texts tie. Other columns are preserved.
        """
        return documents.withColumn(
            "score", apply_text_udf(documents.sparkSession, self.scores, "double")
        )

    def scores(self, texts: TextBatch) -> pa.Array:
        """Return the quality score of each text in the batch."""
        return pa.array(self.additive.probabilities(extract_text_features(texts)))


def extract_text_features(texts: TextBatch) -> np.ndarray:
    """Return one row of `FEATURES` per text. Ratios with a zero denominator are 0."""
    char_classes, words = texts.kinds, texts.words

    def sum_by_text(
        text_ids: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_ids, weights, len(texts))

    def count_repeated_ngrams(ngram_size: int) -> np.ndarray:
        ngrams = rolling_hashes(words.hashes, ngram_size)
        within_text = words.owners[: len(ngrams)] == words.owners[ngram_size - 1 :]
        _, counts, offsets = count_hashes_by_segment(
            words.owners[: len(ngrams)][within_text],
            mix64(ngrams[within_text]),
            len(texts),
        )
        return sum_by_text(offsets_to_segment_ids(offsets), counts - 1)

    # Count the trailing newline separator as part of each text so that every line is terminated.
    text_ids = offsets_to_segment_ids(texts.bounds)
    next_classes = char_classes[1:]
    class_counts = np.bincount(
        text_ids * len(CharClass) + next_classes, minlength=len(texts) * len(CharClass)
    ).reshape(-1, len(CharClass))
    char_counts = np.diff(texts.bounds)
    line_counts = class_counts[:, CharClass.LINE_END]
    punctuated_lines = sum_by_text(
        text_ids[
            (next_classes == CharClass.LINE_END)
            & (char_classes[:-1] == CharClass.SENTENCE_END)
        ]
    )
    repeated_symbols = sum_by_text(
        text_ids[
            (texts.codes[1:] == texts.codes[:-1]) & (next_classes < CharClass.DIGIT)
        ]
    )

    word_counts = np.diff(words.bounds)
    word_lengths = words.ends - words.starts
    inv_word_counts = 1 / np.maximum(word_counts, 1)
    _, term_counts, distinct_offsets = count_hashes_by_segment(
        words.owners, words.hashes, len(texts)
    )
    repeats_previous = (words.hashes[1:] == words.hashes[:-1]) & (
        words.owners[1:] == words.owners[:-1]
    )
    features = {
        f"{char_class.name.lower()}_share": class_counts[:, char_class] / char_counts
        for char_class in CharClass
    } | {
        "words": word_counts,
        "word_length": sum_by_text(words.owners, word_lengths) * inv_word_counts,
        "short_word_share": sum_by_text(words.owners, word_lengths <= 3)
        * inv_word_counts,
        "long_word_share": sum_by_text(words.owners, word_lengths >= 20)
        * inv_word_counts,
        "words_per_line": word_counts / line_counts,
        "finished_line_share": punctuated_lines / line_counts,
        "doubled_symbol_share": repeated_symbols / char_counts,
        "doubled_word_share": sum_by_text(words.owners[1:], repeats_previous)
        * inv_word_counts,
        "distinct_word_share": np.diff(distinct_offsets) * inv_word_counts,
        "word_concentration": sum_by_text(
            offsets_to_segment_ids(distinct_offsets), term_counts * (term_counts - 1.0)
        )
        * inv_word_counts**2,
        "repeated_pair_share": count_repeated_ngrams(2) * inv_word_counts,
        "repeated_phrase_share": count_repeated_ngrams(5) * inv_word_counts,
    }
    return np.column_stack([features[name] for name in FEATURES])

"""Language identification using bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters are stored side by side, one
bit per language in every slot, so AND-ing an n-gram's slots gives a bitmask of all matching languages.
The predicted language is the one that matches the most n-grams in the text, after correcting for each
filter's false positive rate.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegate.llm.arrays import (
    count_hashes_by_segment,
    mix64,
    offsets_to_segment_ids,
    iter_text_chunks,
    rolling_hashes,
)
from pulsegate.llm.frames import map_batches, apply_text_udf
from pulsegate.llm.texts import CharClass, TextBatch
from pulsegate.operators.shaping import with_expressions, aggregate_by
from pulsegate.sources.storage import stored
from pulsegate.sources.tables import create_small_table

UNDETERMINED = "und"
NGRAM_ORDERS = (3, 5)
SLOT_BITS = 20

# Size limits for the training sample.
MAX_LANGUAGES = 512
MAX_DOCUMENTS_PER_LANGUAGE = 2500

# An n-gram needs this frequency in a language to enter its filter, which also bounds the fill ratio. It must
# not be much rarer there than in any other language, or foreign quotations would contaminate the filter.
MIN_NGRAM_FREQUENCY = 5e-6
MIN_RELATIVE_FREQUENCY = 0.25

# A text scoring below this matches none of the trained languages.
MIN_SCORE = 0.1

_SLOT_SHIFTS = (0, SLOT_BITS)
_TRAINING_CHUNK_BYTES = 1 << 19
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters ordered by language frequency. Bit b of `planes[p, slot]` belongs to language 8 * p + b."""

    languages: tuple[str, ...]
    planes: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        max_documents: int = MAX_DOCUMENTS_PER_LANGUAGE,
        max_languages: int = MAX_LANGUAGES,
    ) -> Self:
        """Train on `text` and `lang`, using a hash-based sample of up to about `max_documents` rows per language.

        The sample covers the `max_languages` most frequent values of `lang`. Rows with a null text, or a
        null or undetermined language, are ignored.
        """
        spark = documents.sparkSession
        labelled = documents.selectExpr(
            "doc_id", "string(text) AS text", "string(lang) AS lang"
        ).filter(f"text IS NOT NULL AND lang != '{UNDETERMINED}'")
        language_counts = (
            labelled.groupBy("lang")
            .count()
            .orderBy(F.desc("count"), "lang")
            .take(max_languages)
        )
        lookup_rows = [
            (lang, language_id, size)
            for language_id, (lang, size) in enumerate(language_counts)
        ]
        language_lookup = F.broadcast(
            create_small_table(
                spark, lookup_rows, "lang STRING, language INT, size BIGINT"
            )
        )
        sample = labelled.join(language_lookup, "lang").filter(
            f"pmod(xxhash64(doc_id, text), size) < {max_documents}"
        )
        partial_counts = map_batches(
            sample.select("language", "text"),
            _count_ngrams,
            "language INT, gram LONG, n LONG",
        )
        bitmasks = _build_filter_bitmasks(
            stored(aggregate_by(partial_counts, ["language", "gram"], n="sum(n)"))
        ).toArrow()
        planes = np.zeros((-(-len(language_counts) // 8), 1 << SLOT_BITS), np.uint8)
        planes.reshape(-1).view("<i8")[bitmasks["word_no"].to_numpy()] = bitmasks[
            "word"
        ].to_numpy()
        return cls(tuple(lang for lang, _ in language_counts), planes)

    def column(self, spark: SparkSession) -> Column:
        """Return a struct column of `lang_pred`, `score` and `has_letter` computed from each row's full `text`."""
        return apply_text_udf(
            spark, self.identify, "lang_pred STRING, score DOUBLE, has_letter BOOLEAN"
        )

    def identify(self, texts: TextBatch) -> pa.StructArray:
        """Predict each text's language, scored by its n-gram hit rate corrected for false positives."""
        has_letter = (
            np.maximum.reduceat(texts.kinds, texts.bounds[:-1]) >= CharClass.LETTER
        )
        predicted_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            corrected_rates = (self._hit_rates(texts) - self.false_positive_rates) / (
                1 - self.false_positive_rates
            )
            predicted_ids[has_letter] = corrected_rates.clip(0, 1).argmax(axis=1)[
                has_letter
            ]
            scores[has_letter] = corrected_rates.max(axis=1).clip(0, 1)[has_letter]
        predictions = pa.array([*self.languages, UNDETERMINED]).take(predicted_ids)
        return pa.StructArray.from_arrays(
            [predictions, scores, has_letter], ["lang_pred", "score", "has_letter"]
        )

    @cached_property
    def false_positive_rates(self) -> np.ndarray:
        """The probability that each language's filter matches an n-gram that was never added to it."""
        set_bit_counts = np.concatenate(
            [np.bincount(plane, minlength=256) @ _BYTE_TO_BITS for plane in self.planes]
        )
        return (set_bit_counts[: len(self.languages)] / self.planes.shape[1]) ** len(
            _SLOT_SHIFTS
        )

    def _hit_rates(self, texts: TextBatch) -> np.ndarray:
        text_indices, ngram_hashes = _hash_ngrams(texts)
        first_slots, second_slots = (
            (ngram_hashes.view(np.int64) >> (16 + shift)) & (self.planes.shape[1] - 1)
            for shift in _SLOT_SHIFTS
        )
        # Count identical masks first, so only 256 masks per text need to be unpacked into bits.
        keys_by_plane = (
            text_indices << 8 | plane[first_slots] & plane[second_slots]
            for plane in self.planes
        )
        mask_counts = [
            np.bincount(keys, minlength=len(texts) << 8) for keys in keys_by_plane
        ]
        hits = np.hstack(
            [counts.reshape(-1, 256) @ _BYTE_TO_BITS for counts in mask_counts]
        )
        return hits[:, : len(self.languages)] / np.maximum(
            mask_counts[0].reshape(-1, 256).sum(axis=1, keepdims=True), 1
        )


def with_language(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add or replace the `lang_pred` and `score` columns. Other columns pass through.

    A text that is null or has no letters gets `und` with score 0, as does every text if no languages were
    trained. Ties go to the language with more training rows, then to the first by name. Rows are processed
    independently, so duplicate rows get the same result.
    """
    prediction = filters.column(documents.sparkSession)
    return documents.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def filter_by_language_score(
    documents: DataFrame, filters: LanguageFilters, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows that contain a letter and reach `min_score`. The score is ignored if no languages were trained."""
    prediction = filters.column(documents.sparkSession)
    return documents.filter(
        prediction["has_letter"]
        & (prediction["score"] >= (min_score if filters.languages else 0))
    )


def _hash_ngrams(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each letter n-gram. Either end of an n-gram may be a word boundary."""
    is_letter = texts.kinds >= CharClass.MARK
    letters = texts.folded * is_letter
    text_indices = offsets_to_segment_ids(texts.bounds)
    ngrams = []
    for order in NGRAM_ORDERS:
        hashes = rolling_hashes(letters, order)
        is_within_word = np.logical_and.reduce(
            [is_letter[shift : shift + len(hashes)] for shift in range(1, order - 1)]
        )
        positions = np.flatnonzero(is_within_word)
        ngrams.append((text_indices[positions], mix64(hashes[positions])))
    return tuple(np.concatenate(parts) for parts in zip(*ngrams, strict=True))


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, _TRAINING_CHUNK_BYTES):
        languages, language_indices = np.unique(
            chunk["language"].to_numpy(), return_inverse=True
        )
        text_indices, ngram_hashes = _hash_ngrams(TextBatch(chunk["text"]))
        unique_hashes, counts, offsets = count_hashes_by_segment(
            language_indices[text_indices], ngram_hashes, len(languages)
        )
        yield pa.record_batch(
            {
                "language": languages[offsets_to_segment_ids(offsets)],
                "gram": unique_hashes.view(np.int64),
                "n": counts,
            }
        )


def _build_filter_bitmasks(counts: DataFrame) -> DataFrame:
    """Return the non-zero 64-bit words of the Bloom filters. The result size is bounded by the filter size."""
    totals = F.broadcast(aggregate_by(counts, ["language"], total="sum(n)"))
    frequent_ngrams = with_expressions(
        counts.join(totals, "language"), share="n / total"
    ).filter(f"share >= {MIN_NGRAM_FREQUENCY}D")
    selected_ngrams = with_expressions(
        frequent_ngrams, top="max(share) OVER (PARTITION BY gram)"
    ).filter(f"share >= {MIN_RELATIVE_FREQUENCY}D * top")
    slot_exprs = ", ".join(
        f"shiftright(gram, {shift}) & {(1 << SLOT_BITS) - 1}" for shift in _SLOT_SHIFTS
    )
    bits = with_expressions(
        with_expressions(selected_ngrams, slot=f"explode(array({slot_exprs}))"),
        bit=f"(shiftleft(language DIV 8, {SLOT_BITS}) + slot) * 8 + language % 8",
    )
    return aggregate_by(
        with_expressions(bits, word_no="bit DIV 64"),
        ["word_no"],
        word="bit_or(shiftleft(1L, int(bit % 64)))",
    )

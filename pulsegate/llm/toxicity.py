"""Toxicity scoring with a factorization machine over hashed terms.

Abuse often comes from a combination of terms that are harmless alone, such as an insult next to the
mention of a group. The model's pairwise part learns these interactions, and its linear part single-term effects.

Each text is represented as a set of terms, so one abusive sentence is not diluted by a long document. Terms
are words and their prefix stems of several lengths, which match inflected forms in any language. A frequently
repeated term adds a second feature, which distinguishes a sustained topic from a passing mention.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegate.llm.arrays import (
    HashIndex,
    to_list_array,
    sizes_to_offsets,
    count_hashes_by_segment,
    offsets_to_segment_ids,
    iter_text_chunks,
)
from pulsegate.llm.factorization import FactorizationMachine, Prior
from pulsegate.llm.frames import sample_labelled_documents, map_batches, apply_text_udf
from pulsegate.llm.texts import TextBatch
from pulsegate.operators.shaping import with_expressions, aggregate_by
from pulsegate.sources.storage import stored

MAX_TRAINING_ROWS = 30_000
MAX_TERMS = 2048
MIN_TERM_ROWS = 2
STEM_LENGTHS = range(3, 8)

# A word or stem counts as repeated if it occurs more than once in a text, and at least once per this many words.
WORDS_PER_REPEAT = 200

# A term's regularization grows with the noise in its count. The weight penalty decreases once its evidence exceeds
# the maximum expected by chance across many terms, leaving interactions to explain what single terms cannot.
WEIGHT_PENALTY, FACTOR_PENALTY = 0.3, 1.0
EVIDENCE_NOISE_LEVEL = 15.0

# Insults tend to co-occur, so with few toxic rows a sparse fit would select only some of them. Until there are a
# few hundred such rows, a term with strong evidence is shrunk toward a fraction of its log odds ratio instead of 0.
OWN_SHARE, FADING_ROWS = 0.5, 300

_COUNTING_CHUNK_BYTES = 1 << 20

# A term is the upper 48 bits of a hash. The lowest of these bits flags a repeated term.
_SPARE_BITS = np.uint64(16)
_REPEATED_TERM_FLAG = np.uint64(1) << _SPARE_BITS


@dataclass(frozen=True)
class ToxicityModel:
    """A vocabulary of hashed terms and the factorization machine trained on it."""

    terms: HashIndex
    machine: FactorizationMachine

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_rows: int = MAX_TRAINING_ROWS,
        max_terms: int = MAX_TERMS,
    ) -> Self:
        """Train on at most `max_rows` documents that `labels` (`doc_id`, `label`) marks as toxic (1) or not (0).

        The vocabulary is the `max_terms` terms most associated with either label. See `sample_labelled_documents`
        for label edge cases. Unless both classes are present, every text gets the smoothed base rate.
        """
        sample_df = stored(sample_labelled_documents(documents, labels, max_rows))
        term_stats = _select_informative_terms(sample_df, max_terms)
        hashes = term_stats["term"].to_numpy().view(np.uint64)
        terms = HashIndex(hashes)
        prior = _build_prior(term_stats.take(np.argsort(hashes)))
        features = apply_text_udf(
            documents.sparkSession, partial(_build_term_id_lists, terms), "array<int>"
        )
        table = (
            sample_df.select("doc_id", "label", features.alias("features"))
            .toArrow()
            .sort_by("doc_id")
        )
        term_ids = pc.list_flatten(table["features"])
        sizes = pc.list_value_length(table["features"])
        offsets = sizes_to_offsets(sizes.to_numpy())
        return cls(
            terms,
            FactorizationMachine.fit(
                term_ids.to_numpy(), offsets, table["label"].to_numpy(), prior
            ),
        )

    def with_score(self, documents: DataFrame) -> DataFrame:
        """Add or replace the `score` column with the probability that each row's full `text` is toxic.

        Null and empty texts have no terms and are scored by the bias alone. Rows are scored independently, so
        identical texts get the same score. Other columns pass through.
        """
        return documents.withColumn(
            "score", apply_text_udf(documents.sparkSession, self.scores, "double")
        )

    def scores(self, texts: TextBatch) -> pa.Array:
        """Return the toxicity score of each text in the batch."""
        return pa.array(
            self.machine.probabilities(
                *_match_vocabulary_terms(self.terms, texts), len(texts)
            )
        )


def _extract_term_occurrences(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every word and stem."""
    words = texts.words
    text_indices = [words.owners]
    hashes = [words.hashes]
    lengths = words.ends - words.starts
    for length in STEM_LENGTHS:
        word_indices = np.flatnonzero(lengths >= length)
        text_indices.append(words.owners[word_indices])
        hashes.append(
            ~texts.hash_spans(
                words.starts[word_indices], words.starts[word_indices] + length
            )
        )
    return np.concatenate(text_indices), np.concatenate(hashes) & ~(
        2 * _REPEATED_TERM_FLAG - 1
    )


def _distinct_terms(
    texts: TextBatch, text_indices: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate occurrences into sorted (text index, term) pairs, adding a flagged copy of each repeated term."""
    unique_hashes, counts, offsets = count_hashes_by_segment(
        text_indices, hashes, len(texts)
    )
    row_indices = offsets_to_segment_ids(offsets)
    is_repeated = (counts > 1) & (
        counts * WORDS_PER_REPEAT >= np.diff(texts.words.bounds)[row_indices]
    )
    terms = np.repeat(unique_hashes << _SPARE_BITS, 1 + is_repeated)
    terms[np.cumsum(1 + is_repeated)[is_repeated] - 1] |= _REPEATED_TERM_FLAG
    return np.repeat(row_indices, 1 + is_repeated), terms


def _match_vocabulary_terms(
    terms: HashIndex, texts: TextBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, term id) pairs for terms in the vocabulary."""
    text_indices, hashes = _extract_term_occurrences(texts)
    candidates, _ = HashIndex(terms.keys & ~_REPEATED_TERM_FLAG).find(hashes)
    row_indices, candidate_terms = _distinct_terms(
        texts, text_indices[candidates], hashes[candidates]
    )
    match_indices, term_ids = terms.find(candidate_terms)
    return row_indices[match_indices], term_ids


def _build_term_id_lists(terms: HashIndex, texts: TextBatch) -> pa.Array:
    row_indices, term_ids = _match_vocabulary_terms(terms, texts)
    return to_list_array(
        term_ids.astype(np.int32), row_indices.searchsorted(np.arange(len(texts) + 1))
    )


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, _COUNTING_CHUNK_BYTES):
        texts = TextBatch(chunk["text"])
        row_indices, document_terms = _distinct_terms(
            texts, *_extract_term_occurrences(texts)
        )
        terms, counts, offsets = count_hashes_by_segment(
            chunk["label"].to_numpy()[row_indices], document_terms, 2
        )
        yield pa.record_batch(
            {
                "term": (terms << _SPARE_BITS).view(np.int64),
                "n": counts,
                "toxic": counts * offsets_to_segment_ids(offsets),
            }
        )


def _select_informative_terms(sample: DataFrame, max_terms: int) -> pa.Table:
    """Return the top terms by likelihood-ratio statistic (`evidence`), with document frequency `n` and `own_weight`."""
    n_rows, n_toxic = sample.selectExpr("count(1)", "count_if(label = 1)").first()
    counts_df = map_batches(
        sample.select("label", "text"),
        _count_terms,
        "term BIGINT, n BIGINT, toxic BIGINT",
    )
    terms_df = aggregate_by(counts_df, ["term"], n="sum(n)", toxic="sum(toxic)").filter(
        f"n >= {MIN_TERM_ROWS}"
    )

    def log_likelihood(positives: str, total: str) -> str:
        """Build the SQL for the log likelihood of a group's labels under its observed positive rate."""
        class_counts = (f"({positives})", f"({total} - ({positives}))")
        return " + ".join(
            f"IF({count} > 0, {count} * ln(try_divide({count}, {total})), 0)"
            for count in class_counts
        )

    split_log_likelihood = f"{log_likelihood('toxic', 'n')} + {log_likelihood(f'{n_toxic} - toxic', f'{n_rows} - n')}"
    scored_df = with_expressions(
        terms_df,
        evidence=f"2 * ({split_log_likelihood} - ({log_likelihood(str(n_toxic), str(n_rows))}))",
    )
    top_terms_df = scored_df.orderBy(F.desc("evidence"), "term").limit(
        max_terms if 0 < n_toxic < n_rows else 0
    )
    odds_without_term = (
        f"({n_toxic} - toxic + 0.5D) / ({n_rows - n_toxic} - n + toxic + 0.5D)"
    )
    odds_ratio = f"(toxic + 0.5D) / (n - toxic + 0.5D) / ({odds_without_term})"
    marginal_weight = f"{OWN_SHARE}D * exp(-{n_toxic} / {FADING_ROWS}) * ln({odds_ratio}) AS own_weight"
    return top_terms_df.selectExpr("term", "n", "evidence", marginal_weight).toArrow()


def _build_prior(terms: pa.Table) -> Prior:
    noise = np.sqrt(terms["n"].to_numpy())
    evidence_scale = (
        np.maximum(terms["evidence"].to_numpy() / EVIDENCE_NOISE_LEVEL, 1) ** 1.5
    )
    weights = (1 - 1 / evidence_scale) * terms["own_weight"].to_numpy()
    return Prior(
        weights, WEIGHT_PENALTY * noise / evidence_scale, FACTOR_PENALTY * noise
    )

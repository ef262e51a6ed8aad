"""Detect benchmark contamination in training documents, including edited or paraphrased items.

Uses seed-and-extend matching. Seeds are an item's rare word trigrams, based on corpus word frequencies.
They are hash-joined with the trigrams of every document, and the passage around each hit is aligned
with the item using Smith-Waterman. The benchmark is indexed in size-bounded blocks that are shipped to
the executors, so the corpus text is never shuffled.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegate.llm.alignment import MATCH, align
from pulsegate.llm.arrays import (
    HashIndex,
    slice_by_size,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    iter_text_chunks,
    rolling_hashes,
)
from pulsegate.llm.frames import (
    broadcast_if_small,
    select_id_and_text,
    map_batches,
    document_join_condition,
    text_hash,
)
from pulsegate.llm.texts import TextBatch
from pulsegate.operators.shaping import aggregate_by, union_all
from pulsegate.sources.storage import stored
from pulsegate.sources.tables import create_small_table

SEED_WORDS = 3
BLOCK_CHARS = 8 << 20

# Long items are split into overlapping windows to bound the cost of each alignment.
STRETCH_WORDS = 128
STRETCH_STEP = 64

# Hits in the same PASSAGE_STEP-word bucket share a passage, extended by PASSAGE_REACH item lengths on each side.
PASSAGE_STEP = 32
PASSAGE_REACH = 1.5
PAIRS_AT_ONCE = 2048

_SCAN_BYTES = 1 << 19
_LEAK_SCHEMA = (
    "doc_id BIGINT, text_hash BIGINT, item_id BIGINT, "
    "score BIGINT, similarity DOUBLE, span_start BIGINT, span_end BIGINT"
)


@dataclass(frozen=True)
class ContaminationConfig:
    """Contamination thresholds. A word match scores 2; a substitution, insertion or deletion scores -1.

    The minimum alignment score is `share` of an exact match's score, clamped between the scores of
    `least_words` and `enough_words` matching words. Items of `shortest_item` to `least_words` words must
    match in full. Shorter items are ignored because matching them is not evidence of contamination.

    A trigram is a seed if its probability, assuming independent words, is at most `seed_chance`.
    The rarer half of an item's trigrams are always seeds, so every item is detectable.
    """

    share: float = 0.45
    least_words: int = 8
    enough_words: int = 13
    shortest_item: int = 6
    seed_chance: float = 1e-7


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return the best alignment for each matching pair of document and benchmark item (`item_id`, `text`).

    Returns `doc_id`, `text_hash`, `item_id`, `score`, `similarity` (the score divided by that of an exact
    match of the item or its window), and `span_start` and `span_end` as code point offsets in the document.
    Ties are broken by the earliest span. Case and punctuation are ignored.

    Null and empty texts never match on either side. Null ids are preserved, rows are deduplicated by id
    and text, and other columns are ignored. The result is empty if either input is empty.
    """
    texts = select_id_and_text(documents)
    texts = texts.withColumn("text_hash", text_hash(texts))
    match_dfs = [create_small_table(documents.sparkSession, [], _LEAK_SCHEMA)]
    for block in _iter_benchmark_blocks(benchmark):
        items = TextBatch(block["text"])
        index = SeedIndex.build(
            block["item_id"],
            items,
            _compute_word_frequencies(texts, items.words.hashes),
            config,
        )
        match_dfs.append(stored(map_batches(texts, index.scan, _LEAK_SCHEMA)))
    best_match_expr = "max_by(struct(score, similarity, span_start, span_end), struct(score, -span_start, similarity))"
    matches = aggregate_by(
        union_all(match_dfs), ["doc_id", "text_hash", "item_id"], best=best_match_expr
    )
    return matches.select("doc_id", "text_hash", "item_id", "best.*")


def build_contamination_report(
    documents: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items` matched, and the best `find_contamination` match for each row.

    Match columns are null for uncontaminated rows. Ties are broken by the smallest `item_id`.
    """
    match_cols = ["item_id", "score", "similarity", "span_start", "span_end"]
    best_match_expr = (
        f"min_by(struct({', '.join(match_cols)}), struct(-score, item_id))"
    )
    matches = find_contamination(documents, benchmark, config)
    summary_df = stored(
        aggregate_by(
            matches, ["doc_id", "text_hash"], n_items="count(1)", best=best_match_expr
        )
    )
    texts = select_id_and_text(documents)
    keys = texts.select("doc_id", text_hash(texts).alias("own_hash"))
    join_condition = keys["doc_id"].eqNullSafe(summary_df["doc_id"]) & (
        keys["own_hash"] == summary_df["text_hash"]
    )
    return keys.join(
        broadcast_if_small(summary_df, "128"), join_condition, "left"
    ).select(
        keys["doc_id"],
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        *(f"best.{name}" for name in match_cols),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the documents matched by `find_contamination`, preserving all columns."""
    contaminated_keys = stored(
        find_contamination(documents, benchmark, config)
        .select("doc_id", "text_hash")
        .distinct()
    )
    return documents.join(
        broadcast_if_small(contaminated_keys),
        document_join_condition(documents, contaminated_keys),
        "left_anti",
    )


@dataclass(frozen=True)
class SeedIndex:
    """Inverted index over one benchmark block, mapping each seed to the item windows that contain it."""

    words: np.ndarray
    item_ids: pa.Array
    starts: np.ndarray
    lengths: np.ndarray
    min_scores: np.ndarray
    seeds: HashIndex
    holders: np.ndarray
    holder_bounds: np.ndarray

    @classmethod
    def build(
        cls,
        item_ids: pa.Array,
        items: TextBatch,
        word_frequencies: np.ndarray,
        config: ContaminationConfig,
    ) -> Self:
        """Build the index from benchmark items and the relative corpus frequency of each of their words."""
        words = items.words
        sizes = np.diff(items.words.bounds)
        window_counts = (sizes >= config.shortest_item) * (
            1 - np.minimum(STRETCH_WORDS - sizes, 0) // STRETCH_STEP
        )
        item_indices = offsets_to_segment_ids(sizes_to_offsets(window_counts))
        lengths = np.minimum(sizes, STRETCH_WORDS)[item_indices]
        starts = words.bounds[item_indices] + np.minimum(
            concat_ranges(0 * window_counts, window_counts) * STRETCH_STEP,
            sizes[item_indices] - lengths,
        )
        required_words = np.minimum(
            np.clip(config.share * lengths, config.least_words, config.enough_words),
            lengths,
        )

        ngram_counts = np.maximum(lengths - SEED_WORDS + 1, 0)
        positions = concat_ranges(starts, ngram_counts)
        window_ids = offsets_to_segment_ids(sizes_to_offsets(ngram_counts))
        ngram_probs = np.prod(
            [word_frequencies[positions + shift] for shift in range(SEED_WORDS)], axis=0
        )
        rarest_first = np.lexsort((ngram_probs, window_ids))
        is_seed = ngram_probs <= config.seed_chance
        is_seed[
            rarest_first[
                2 * concat_ranges(0 * starts, ngram_counts) < ngram_counts[window_ids]
            ]
        ] = True

        seed_hashes = rolling_hashes(words.hashes, SEED_WORDS)[positions[is_seed]]
        seeds = HashIndex(seed_hashes)
        seed_ids, postings = np.divmod(
            np.unique(seeds.find(seed_hashes)[1] << 32 | window_ids[is_seed]), 1 << 32
        )
        posting_offsets = np.searchsorted(seed_ids, np.arange(len(seeds.keys) + 1))
        return cls(
            words.hashes,
            item_ids.take(item_indices),
            starts,
            lengths,
            MATCH * required_words,
            seeds,
            postings,
            posting_offsets,
        )

    def scan(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Scan batches of `doc_id`, `text_hash` and `text`, yielding alignments that meet the score threshold."""
        for chunk in iter_text_chunks(batches, _SCAN_BYTES):
            texts = TextBatch(chunk["text"])
            for window_ids, anchors in self._seeded_passages(texts):
                row_indices, match_cols = self._leaks(texts, window_ids, anchors)
                if len(row_indices):
                    yield pa.record_batch(
                        {
                            name: chunk[name].take(row_indices)
                            for name in ("doc_id", "text_hash")
                        }
                        | match_cols
                    )

    def _seeded_passages(
        self, texts: TextBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of candidate pairs: a window id and the word offset of a passage with a seed hit."""
        words = texts.words
        positions, seed_ids = self.seeds.find(rolling_hashes(words.hashes, SEED_WORDS))
        row_indices = np.searchsorted(words.bounds, positions, "right") - 1
        anchors = positions - (positions - words.bounds[row_indices]) % PASSAGE_STEP
        fan_out = self.holder_bounds[seed_ids + 1] - self.holder_bounds[seed_ids]
        fan_out *= positions + SEED_WORDS <= words.bounds[row_indices + 1]
        for hits in slice_by_size(fan_out, PASSAGE_STEP * PAIRS_AT_ONCE):
            window_ids = self.holders[
                concat_ranges(self.holder_bounds[seed_ids[hits]], fan_out[hits])
            ]
            pairs = np.unique(
                window_ids << 32 | np.repeat(anchors[hits], fan_out[hits])
            )
            for start in range(0, len(pairs), PAIRS_AT_ONCE):
                yield np.divmod(pairs[start : start + PAIRS_AT_ONCE], 1 << 32)

    def _leaks(
        self, texts: TextBatch, window_ids: np.ndarray, anchors: np.ndarray
    ) -> tuple[np.ndarray, dict]:
        words = texts.words
        lengths = self.lengths[window_ids]
        row_indices = np.searchsorted(words.bounds, anchors, "right") - 1
        margins = (PASSAGE_REACH * lengths).astype(np.int64)
        passage_starts = np.maximum(anchors - margins, words.bounds[row_indices])
        passage_lengths = (
            np.minimum(anchors + PASSAGE_STEP + margins, words.bounds[row_indices + 1])
            - passage_starts
        )
        items = _gather_padded(self.words, self.starts[window_ids], lengths, 0)
        passages = _gather_padded(words.hashes, passage_starts, passage_lengths, 1)
        matched, alignments = align(items, passages, self.min_scores[window_ids])
        text_starts = texts.bounds[row_indices[matched]] + 1
        return row_indices[matched], {
            "item_id": self.item_ids.take(window_ids[matched]),
            "score": alignments.scores,
            "similarity": alignments.scores / (MATCH * lengths[matched]),
            "span_start": words.starts[passage_starts[matched] + alignments.starts]
            - text_starts,
            "span_end": words.ends[passage_starts[matched] + alignments.ends - 1]
            - text_starts,
        }


def _gather_padded(
    values: np.ndarray, starts: np.ndarray, sizes: np.ndarray, pad_value: int
) -> np.ndarray:
    offsets = np.arange(sizes.max())
    return np.where(
        offsets < sizes[:, None],
        values.take(starts[:, None] + offsets, mode="clip"),
        pad_value,
    )


def _iter_benchmark_blocks(benchmark: DataFrame) -> Iterator[pa.RecordBatch]:
    """Yield benchmark items in blocks of about `BLOCK_CHARS` characters, collecting one block at a time."""
    items = (
        benchmark.selectExpr("bigint(item_id) AS item_id", "string(text) AS text")
        .filter("text != ''")
        .distinct()
    )
    num_blocks = -(
        -items.selectExpr("coalesce(sum(char_length(text)), 0)").first()[0]
        // BLOCK_CHARS
    )
    for block_id in range(num_blocks):
        block = items.filter(
            f"pmod(xxhash64(item_id, text), {num_blocks}) = {block_id}"
        ).toArrow()
        yield from filter(len, block.combine_chunks().to_batches())


def _compute_word_frequencies(texts: DataFrame, words: np.ndarray) -> np.ndarray:
    """Return the relative corpus frequency of each of the given words."""
    vocabulary = HashIndex(words)
    partial_counts = map_batches(
        texts.select("text"), partial(_count_words, vocabulary), "word BIGINT, n BIGINT"
    )
    totals = aggregate_by(partial_counts, ["word"], n="sum(n)").toArrow()
    counts = np.zeros(len(vocabulary.keys) + 1)
    counts[totals["word"].to_numpy()] = totals["n"].to_numpy()
    # Words absent from the corpus can never match, so give them frequency 1 to avoid displacing useful seeds.
    frequencies = np.where(counts > 0, counts / max(counts.sum(), 1), 1)
    return frequencies[vocabulary.find(words)[1]]


def _count_words(
    vocabulary: HashIndex, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count each vocabulary word in a partition. An extra last entry counts all out-of-vocabulary words."""
    counts = np.zeros(len(vocabulary.keys) + 1, np.int64)
    for chunk in iter_text_chunks(batches):
        hashes = TextBatch(chunk["text"]).words.hashes
        _, word_ids = vocabulary.find(hashes)
        np.add.at(counts, word_ids, 1)
        counts[-1] += len(hashes) - len(word_ids)
    yield pa.record_batch({"word": np.flatnonzero(counts), "n": counts[counts > 0]})

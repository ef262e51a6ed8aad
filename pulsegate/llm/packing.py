"""Document packing into fixed-capacity training sequences, splitting only documents that exceed the capacity.

Only the histogram of piece lengths is collected to the driver. The resulting plan assigns the n-th piece
of each length to a sequence, so packing is planned globally while tasks place pieces independently.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegate.functions.sql import quoted
from pulsegate.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    offsets_to_segment_ids,
    iter_text_chunks,
)
from pulsegate.llm.frames import broadcast_if_small, select_id_and_text, map_batches
from pulsegate.llm.packing_plan import PackingPattern, plan_sequences
from pulsegate.llm.tokenizing import Encoding
from pulsegate.operators.shaping import with_expressions, aggregate_by
from pulsegate.session import num_shuffle_partitions
from pulsegate.sources.storage import stored
from pulsegate.sources.tables import create_small_table

DEFAULT_SEQUENCE_LENGTH = 1024
PIECE_SCHEMA = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, token_ids BINARY"

# An allocation assigns pieces of one length, from `first_rank` on, to consecutive sequences starting at
# `first_sequence`, with `each` pieces per sequence.
_ALLOCATIONS_SCHEMA = "length BIGINT, shares ARRAY<STRUCT<first_rank BIGINT, first_sequence BIGINT, each BIGINT, offset BIGINT>>"


def tokenize_into_pieces(
    documents: DataFrame, encoding: Encoding, capacity: int = DEFAULT_SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize full texts into rows of `doc_id`, `piece`, `start`, `length` and `token_ids`.

    A document longer than `capacity` is split into pieces of that length; only the first may be
    shorter. Every row is treated as a document, even if its id is null or duplicated. A null or empty
    text yields only the end-of-text token. Other columns are ignored.
    """
    return map_batches(
        select_id_and_text(documents),
        partial(_tokenize_and_split, encoding, capacity),
        PIECE_SCHEMA,
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = DEFAULT_SEQUENCE_LENGTH
) -> DataFrame:
    """Assign a zero-based `sequence_id` and an `offset` within it to each row with `doc_id`, `piece` and `length`.

    Sequences are filled from 0 without gaps. Pieces of equal length are ordered by a hash of `doc_id`
    and `piece`, regardless of partitioning; duplicate pieces each get their own position. Existing
    `sequence_id` and `offset` columns are replaced, and other columns pass through. Empty input gives an
    empty result, and a length outside 1 to `capacity` raises `ValueError`.
    """
    payload = F.struct(
        *map(quoted, pieces.drop("sequence_id", "offset").columns)
    ).alias("carried")
    keyed_pieces = pieces.select(
        payload,
        F.col("length").cast("long"),
        F.xxhash64("doc_id", "piece").alias("lot"),
    )
    rows = stored(keyed_pieces.withColumn("row_no", F.monotonically_increasing_id()))
    # Bucket by hash range to avoid skew, since pieces of one length may make up most of the corpus.
    rows = with_expressions(
        rows,
        cell=f"shiftright(shiftrightunsigned(lot, 32) * {num_shuffle_partitions(rows.sparkSession)}, 32)",
    )
    bucket_counts = aggregate_by(rows, ["length", "cell"], pieces="count(1)")
    bucket_counts = stored(
        with_expressions(
            bucket_counts,
            before="sum(pieces) OVER (PARTITION BY length ORDER BY cell) - pieces",
        )
    )

    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    length_counts = dict(bucket_counts.groupBy(valid_length).sum("pieces").collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces have no length from 1 to {capacity}."
        )
    allocations = _build_allocations_by_length(
        rows.sparkSession, plan_sequences(length_counts, capacity)
    )

    ranked = with_expressions(
        rows.join(broadcast_if_small(bucket_counts), ["length", "cell"]),
        rank="before + row_number() OVER (PARTITION BY length, cell ORDER BY lot) - 1",
    )
    # Safe to broadcast: the plan has one row per length, so at most `capacity` rows.
    with_allocations = ranked.join(F.broadcast(allocations), "length")
    assignments = with_expressions(
        with_allocations,
        share="element_at(filter(shares, share -> share.first_rank <= rank), -1)",
    ).selectExpr(
        "row_no",
        "share.first_sequence + (rank - share.first_rank) DIV share.each AS sequence_id",
        "share.offset + (rank - share.first_rank) % share.each * length AS offset",
    )
    # Ranking does not use the tokens, so they avoid a shuffle if the assignments are small enough to broadcast.
    return rows.join(broadcast_if_small(stored(assignments)), "row_no").select(
        "carried.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its `token_ids` and the ordered `doc_ids` and `lengths` of its pieces."""
    grouped_pieces = aggregate_by(
        packed,
        ["sequence_id"],
        parts="sort_array(collect_list(struct(offset, doc_id, length, token_ids)))",
    )
    return grouped_pieces.selectExpr(
        "sequence_id",
        "aggregate(parts, X'', (ids, part) -> concat(ids, part.token_ids)) AS token_ids",
        "parts.doc_id AS doc_ids",
        "parts.length AS lengths",
    )


def _tokenize_and_split(
    encoding: Encoding, capacity: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        token_ids, token_offsets = encoding.encode(chunk["text"])
        piece_offsets = sizes_to_offsets(-(-np.diff(token_offsets) // capacity))
        doc_indices = offsets_to_segment_ids(piece_offsets)
        piece_indices = np.arange(len(doc_indices))
        remaining_pieces = piece_offsets[doc_indices + 1] - piece_indices - 1
        split_offsets = np.concatenate(
            [[0], token_offsets[doc_indices + 1] - remaining_pieces * capacity]
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(doc_indices),
                "piece": (piece_indices - piece_offsets[doc_indices]).astype(np.int32),
                "start": split_offsets[:-1] - token_offsets[doc_indices],
                "length": np.diff(split_offsets),
                "token_ids": to_binary_array(token_ids, split_offsets),
            }
        )


def _build_allocations_by_length(
    spark: SparkSession, patterns: Sequence[PackingPattern]
) -> DataFrame:
    allocations = defaultdict(list)
    allocated_counts = Counter()
    first_sequence = 0
    for lengths, num_sequences in patterns:
        offset = 0
        for length, pieces_per_sequence in Counter(lengths).items():
            allocations[length].append(
                (allocated_counts[length], first_sequence, pieces_per_sequence, offset)
            )
            allocated_counts[length] += pieces_per_sequence * num_sequences
            offset += pieces_per_sequence * length
        first_sequence += num_sequences
    return create_small_table(spark, allocations.items(), _ALLOCATIONS_SCHEMA)

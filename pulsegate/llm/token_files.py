"""Parallel reader and writer for a corpus stored as entropy-coded token ids.

A token directory contains `blocks/` and `manifest.json`. Each row of `blocks/` is one independent rANS
block of whole documents, with their ids and lengths. Consecutive blocks share a frequency table,
computed over all their tokens, so writing takes a single pass. Parquet is only the container: it stores
a shared table once, and lets Spark commit output safely when tasks are retried. The manifest is
written last and records each file's offset in the global token stream.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import accumulate, batched

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegate.llm.arrays import to_binary_array, sizes_to_offsets, iter_text_chunks
from pulsegate.llm.frames import select_id_and_text, map_batches, text_hash
from pulsegate.llm.rans import FrequencyTable, decode_block, encode_block
from pulsegate.llm.tokenizing import Encoding
from pulsegate.sources.storage import read_json, write_json
from pulsegate.sources.tables import create_small_table

FORMAT = "interleaved-rans-1"
MAX_BLOCK_TEXT_BYTES = 8 << 20
BLOCKS_PER_TABLE = 4
BLOCK_SCHEMA = (
    "file_no INT, start_in_file BIGINT, n_tokens BIGINT, doc_ids ARRAY<BIGINT>, lengths ARRAY<BIGINT>, "
    "frequencies BINARY, payload BINARY"
)

# Rows are large and already compressed. Small row groups keep reader memory usage low.
PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary#payload": "false",
}


@dataclass(frozen=True)
class _Block:
    doc_ids: pa.Array
    ids: np.ndarray
    bounds: np.ndarray


def write_token_files(documents: DataFrame, encoding: Encoding, path: str) -> None:
    """Tokenize each row's full text and write the token ids to a new directory, in ascending `doc_id` order.

    A null or empty text yields only the end-of-document token. Rows with a duplicate `doc_id` are all
    written, ordered by text hash, and null ids sort last. An empty input produces a directory with no
    blocks. Other columns are ignored.
    """
    texts_df = select_id_and_text(documents)
    sort_keys = [F.asc_nulls_last("doc_id"), "text_hash"]
    sorted_df = (
        texts_df.withColumn("text_hash", text_hash(texts_df))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    blocks_df = map_batches(sorted_df, partial(_encode_file, encoding), BLOCK_SCHEMA)
    blocks_df.write.options(**PARQUET_OPTIONS).parquet(f"{path}/blocks")

    spark = documents.sparkSession
    tokens_per_file = dict(
        sorted(_read_blocks(spark, path).groupBy("file_no").sum("n_tokens").collect())
    )
    *file_offsets, total_tokens = accumulate(tokens_per_file.values(), initial=0)
    manifest = {"format": FORMAT, "end_id": encoding.end_id, "n_tokens": total_tokens}
    write_json(
        spark,
        f"{path}/manifest.json",
        manifest
        | {"file_starts": list(zip(tokens_per_file, file_offsets, strict=True))},
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per document: `doc_id`, `start` (its global token offset), `n_tokens` and `token_ids`.

    A checksum mismatch in any block fails the job.
    """
    schema = "doc_id BIGINT, start BIGINT, n_tokens BIGINT, token_ids BINARY"
    return map_batches(
        _read_blocks_with_offsets(spark, path), _decode_documents, schema
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the range `[start, stop)` of the global token stream, as one row of `start` and `token_ids` per block.

    Only the segments between the checkpoints enclosing the range are decoded.
    """
    overlapping_df = _read_blocks_with_offsets(spark, path).filter(
        (F.col("start") < stop) & (F.expr("start + n_tokens") > start)
    )
    return map_batches(
        overlapping_df,
        partial(_decode_range, start, stop),
        "start BIGINT, token_ids BINARY",
    )


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")


def _read_blocks_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    manifest = read_json(spark, f"{path}/manifest.json")
    if manifest["format"] != FORMAT:
        raise ValueError(f"{path} has the format {manifest['format']}, not {FORMAT}.")
    # Small enough to broadcast: one row per task that wrote blocks.
    offsets_df = F.broadcast(
        create_small_table(
            spark, manifest["file_starts"], "file_no INT, file_start BIGINT"
        )
    )
    return (
        _read_blocks(spark, path)
        .join(offsets_df, "file_no")
        .withColumn("start", F.expr("file_start + start_in_file"))
    )


def _encode_file(
    encoding: Encoding, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    blocks = (
        # Copy the document ids so that the source batch and its texts can be freed.
        _Block(pa.concat_arrays([chunk["doc_id"]]), *encoding.encode(chunk["text"]))
        for chunk in iter_text_chunks(batches, MAX_BLOCK_TEXT_BYTES)
    )
    tokens_written = 0
    for block_group in batched(blocks, BLOCKS_PER_TABLE):
        vocab_size = max(int(block.ids.max()) for block in block_group) + 1
        table = FrequencyTable.from_counts(
            sum(np.bincount(block.ids, minlength=vocab_size) for block in block_group)
        )
        frequencies = table.to_bytes()
        for block in block_group:
            yield pa.record_batch(
                {
                    "file_no": pa.array([TaskContext.get().partitionId()], pa.int32()),
                    "start_in_file": [tokens_written],
                    "n_tokens": [len(block.ids)],
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(block.doc_ids)], block.doc_ids
                    ),
                    "lengths": [np.diff(block.bounds)],
                    "frequencies": [frequencies],
                    "payload": [encode_block(block.ids, table)],
                }
            )
            tokens_written += len(block.ids)


def _iter_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict, FrequencyTable]]:
    load_table = lru_cache(maxsize=1)(FrequencyTable.from_bytes)
    for batch in batches:
        for row_index in range(len(batch)):
            (block,) = batch.slice(row_index, 1).to_pylist()
            yield block, load_table(block["frequencies"])


def _decode_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block, table in _iter_blocks(batches):
        offsets = sizes_to_offsets(block["lengths"])
        yield pa.record_batch(
            {
                "doc_id": pa.array(block["doc_ids"], pa.int64()),
                "start": block["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "token_ids": to_binary_array(
                    decode_block(block["payload"], table), offsets
                ),
            }
        )


def _decode_range(
    start: int, stop: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block, table in _iter_blocks(batches):
        slice_start = max(start, block["start"])
        token_ids = decode_block(
            block["payload"], table, slice_start - block["start"], stop - block["start"]
        )
        yield pa.record_batch(
            {"start": [slice_start], "token_ids": [token_ids.tobytes()]}
        )

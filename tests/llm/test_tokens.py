"""Tests for tokenization, entropy coding, token files and packing. All texts and data corruption are synthetic."""

import os
import random
import zlib
from collections import Counter
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from pulsegate.llm import queries
from pulsegate.llm.packing import pack_pieces
from pulsegate.llm.packing_plan import best_fit, plan_sequences
from pulsegate.llm.rans import (
    CorruptBlockError,
    FrequencyTable,
    decode_block,
    encode_block,
)
from pulsegate.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from pulsegate.llm.tokenizing import ID_TYPE, Encoding
from pulsegate.llm.word_cache import WordCache
from pulsegate.sources.tables import create_small_table
from tests.llm.made_up import make_documents, sorted_rows, random_sentence

FRAGMENTS = [
    *"aZ1.'\n\t\r\x1c\x85\xa0 　é́Σİ漢😀",
    " ",
    "  ",
    "'s",
    " the",
    " Übergrößenträgerverbände",
    "×",
]
FRAGMENTS += ["\0", ",", "<|endoftext|>"]


def token_id_bytes(encoding, texts):
    tokenizer = Tokenizer.from_str(encoding.definition)
    encoded_texts = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [
        np.array([*encoded.ids, encoding.end_id], ID_TYPE).tobytes()
        for encoded in encoded_texts
    ]


def make_prefix_space_encoding():
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], queries.SEQUENCE_TOKENIZER_SPEC[0]))
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    return Encoding(tokenizer.to_str(), 2)


@pytest.mark.parametrize(
    "tokens", [queries.FILE_TOKENIZER_SPEC, queries.SEQUENCE_TOKENIZER_SPEC, None]
)
def test_word_cache_matches_full_text_tokenization(tokens, monkeypatch):
    monkeypatch.setattr("pulsegate.llm.word_cache.REMEMBERED_IDS", 40_000)
    encoding = Encoding.load(*tokens) if tokens else make_prefix_space_encoding()
    rng = random.Random(1)
    assert WordCache(encoding.definition).by_word == bool(tokens)
    for count in (2000, 2000, 0):
        texts = [
            None,
            "",
            *(
                "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 14)))
                for _ in range(count)
            ),
        ]
        ids, offsets = encoding.encode(pa.array(["skipped", *texts])[1:])
        assert [
            text_ids.tobytes() for text_ids in np.split(ids, offsets[1:-1])
        ] == token_id_bytes(encoding, texts)


@pytest.mark.parametrize(
    ("count", "id_count"), [(1, 1), (5000, 1), (513, 70_000), (1_200_001, 50_000)]
)
def test_blocks_decode_fully_and_by_range_and_compress_near_entropy(count, id_count):
    ids = (np.random.default_rng(count).zipf(1.2, count) % id_count).astype(ID_TYPE)
    counts = np.bincount(ids)
    table = FrequencyTable.from_counts(counts)
    block = encode_block(ids, table)
    assert np.array_equal(
        decode_block(block, FrequencyTable.from_bytes(table.to_bytes())), ids
    )
    assert np.array_equal(
        decode_block(block, table, count // 2, count // 2 + 9), ids[count // 2 :][:9]
    )
    assert len(block) <= 1.03 * -np.log2(counts[ids] / count).sum() / 8 + 150


def test_decode_rejects_corrupt_blocks_and_wrong_frequency_table():
    ids = np.random.default_rng(2).integers(50, size=3000).astype(ID_TYPE)
    table = FrequencyTable.from_counts(np.bincount(ids))
    block = encode_block(ids, table)
    for corrupt_block in (
        b"",
        block[:-1],
        block[:900] + bytes([block[900] ^ 1]) + block[901:],
    ):
        with pytest.raises(CorruptBlockError):
            decode_block(corrupt_block, table)
    with pytest.raises(CorruptBlockError):
        decode_block(block, FrequencyTable.from_counts(np.arange(1, 51)))


@pytest.fixture(scope="module")
def odd_rows():
    rng = random.Random(3)
    rows = [
        (doc_id, random_sentence(rng, rng.randint(1, 60)))
        for doc_id in rng.sample(range(-50, 200), 120)
    ]
    return [
        *rows,
        rows[0],
        (rows[1][0], "other"),
        (300, None),
        (301, ""),
        (None, "no id"),
        (302, random_sentence(rng, 30_000)),
    ]


def test_token_files_store_edge_case_rows_in_doc_id_order(
    spark, odd_rows, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    encoding = Encoding.load(*queries.FILE_TOKENIZER_SPEC)
    write_token_files(make_documents(spark, odd_rows), encoding, str(tmp_path))
    actual = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    doc_ids, texts = zip(*odd_rows, strict=True)
    assert sorted_rows((row.doc_id, row.token_ids) for row in actual) == sorted_rows(
        zip(doc_ids, token_id_bytes(encoding, texts))
    )
    assert [row.doc_id for row in actual] == [
        *sorted(doc_id for doc_id in doc_ids if doc_id is not None),
        None,
    ]
    assert [row.start for row in actual] == np.cumsum(
        [0, *(row.n_tokens for row in actual)]
    )[:-1].tolist()
    range_rows = (
        read_token_range(spark, str(tmp_path), 1000, 5000).orderBy("start").collect()
    )
    assert len(range_rows) > 1 and range_rows[0].start == 1000
    assert (
        b"".join(row.token_ids for row in range_rows)
        == b"".join(row.token_ids for row in actual)[4000:20_000]
    )


def test_empty_input_writes_empty_token_dataset(spark, tmp_path):
    write_token_files(
        make_documents(spark, []),
        Encoding.load(*queries.FILE_TOKENIZER_SPEC),
        str(tmp_path),
    )
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_sample_documents_round_trip_through_token_files(spark, tiny_tables):
    rows = (
        queries.read_corpus_table(spark, tiny_tables, "documents")
        .orderBy("doc_id")
        .collect()
    )
    expected, start = [], 0
    for row, id_bytes in zip(
        rows,
        token_id_bytes(
            Encoding.load(*queries.FILE_TOKENIZER_SPEC), [row.text for row in rows]
        ),
        strict=True,
    ):
        expected.append((row.doc_id, start, len(id_bytes) // 4, zlib.crc32(id_bytes)))
        start += len(id_bytes) // 4
    assert sorted(queries.encode_token_files(spark, tiny_tables).collect()) == expected


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 7) | st.just(10**12)),
    st.sampled_from([plan_sequences, best_fit]),
)
def test_packing_plan_assigns_each_piece_once_within_capacity(counts, planner):
    assigned_counts = Counter()
    for lengths, repeats in planner(counts, 40):
        assert 0 < sum(lengths) <= 40 and repeats > 0
        for length in lengths:
            assigned_counts[length] += repeats
    assert assigned_counts == counts


def test_exact_fit_packing_uses_fewer_sequences_than_best_fit():
    counts = {45: 60, 30: 60, 25: 60, 43: 10, 19: 30}
    assert sum(repeats for _, repeats in plan_sequences(counts, 100)) == 70
    assert sum(repeats for _, repeats in best_fit(counts, 100)) > 70


def test_sample_documents_pack_with_high_utilization(spark, sample_tables):
    pieces = queries.pack_sequences(spark, sample_tables).toPandas()
    assert list(pieces.columns) == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    sequence_lengths = pieces.groupby("sequence_id").length.sum()
    assert sequence_lengths.max() == 1024 and sequence_lengths.mean() > 0.99 * 1024


def test_packing_rejects_invalid_piece_lengths(spark):
    with pytest.raises(ValueError, match="2 pieces have no length from 1 to 8"):
        pack_pieces(
            create_small_table(
                spark,
                [(1, 0, 9), (2, 0, None), (3, 0, 8)],
                "doc_id INT, piece INT, length INT",
            ),
            8,
        )

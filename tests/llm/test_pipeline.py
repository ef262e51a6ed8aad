"""End-to-end tests for the corpus pipeline, using synthetic documents."""

import random

import pyarrow.parquet as pq

import corpus_pipeline
from pulsegate.__main__ import main
from pulsegate.llm.__main__ import JOBS
from pulsegate.llm.token_files import read_token_files
from pulsegate.sources.published import Published
from pulsegate.sources.tables import create_small_table
from tests.llm.made_up import (
    make_documents,
    replace_random_words,
    sorted_rows,
    random_sentence,
)

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"


def write_inputs(spark, data_dir, document_rows, benchmark_rows):
    documents_df = make_documents(spark, document_rows, SCHEMA)
    pq.write_table(documents_df.toArrow(), data_dir / "documents.parquet")
    pq.write_table(
        create_small_table(
            spark, benchmark_rows, "item_id BIGINT, text STRING"
        ).toArrow(),
        data_dir / "benchmark.parquet",
    )
    return documents_df


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    rng = random.Random(1)
    benchmark_item = random_sentence(rng, 30)
    boilerplate = random_sentence(rng, 6)
    texts = {doc_id: random_sentence(rng, 200) for doc_id in range(20)} | {
        20: random_sentence(rng, 40_000),
        None: random_sentence(rng, 50),
    }
    texts |= {30: None, 31: "", 32: "12 34", 33: "Ωμέγα ψηφίο"}
    texts |= {
        40: f"{random_sentence(rng, 50)}\n{boilerplate}",
        41: f"{boilerplate}\n{random_sentence(rng, 50)}",
    }
    texts |= {
        50: replace_random_words(rng, texts[3], 2),
        60: f"{random_sentence(rng, 40)} {replace_random_words(rng, benchmark_item, 4)}",
    }
    rows = [
        (
            doc_id,
            text,
            None if doc_id in (5, 33) else "aa",
            None,
            text and len(text) or None,
        )
        for doc_id, text in texts.items()
    ]
    input_df = write_inputs(spark, tmp_path, [*rows, rows[7]], [(1, benchmark_item)])

    pieces = corpus_pipeline.run_pipeline(
        spark, str(tmp_path), str(tmp_path / "out")
    ).collect()

    remaining_ids = [*texts, 7]
    for (stage_name, _), removed_ids in zip(
        corpus_pipeline.STAGES[:-1], [[30, 31, 32, 33], [], [7, 50], [60]], strict=True
    ):
        stage_df = Published(spark, str(tmp_path / "out"), stage_name).read()
        for doc_id in removed_ids:
            remaining_ids.remove(doc_id)
        assert stage_df.dtypes == input_df.dtypes and sorted_rows(
            stage_df.select("doc_id")
        ) == sorted_rows(zip(remaining_ids))
    final_docs = {row.doc_id: row for row in stage_df.collect()}
    assert (
        final_docs[40].text == texts[40]
        and final_docs[41].text == texts[41].split("\n")[1]
    )
    assert all(row.n_chars == len(row.text) for row in final_docs.values())
    assert {row.doc_id for row in pieces} == set(remaining_ids)
    assert all(
        len(row.token_ids) == 4 * row.length <= 4 * (1024 - row.offset)
        for row in pieces
    )


def test_empty_input_runs_all_stages_and_overwrites_previous_output(spark, tmp_path):
    write_inputs(spark, tmp_path, [], [(1, random_sentence(random.Random(2), 30))])
    output_dir = str(tmp_path / "out")
    Published(spark, output_dir, "packing").replace(spark.range(3))
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path), output_dir).isEmpty()
    assert Published(spark, output_dir, "packing").read().isEmpty()


def test_cli_rerun_overwrites_previous_output(spark, tmp_path):
    for doc_id in (1, 2):
        write_inputs(spark, tmp_path, [(doc_id, "some words", "aa", None, 10)], [])
        assert (
            main(
                [
                    "encode_token_files",
                    "--data",
                    str(tmp_path),
                    "--output",
                    str(tmp_path),
                ],
                spark,
                JOBS,
            )
            == 0
        )
    tokens_df = read_token_files(
        spark, Published(spark, str(tmp_path), "tokens").current()
    )
    assert [row.doc_id for row in tokens_df.collect()] == [2]

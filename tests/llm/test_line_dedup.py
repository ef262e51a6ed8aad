"""Tests for line deduplication against reference SQL and hand-computed results. All lines are synthetic."""

import random

import pyarrow.parquet as pq

from pulsegate.llm import line_dedup, queries
from pulsegate.llm.line_dedup import drop_repeated_lines, compute_keep_bitmaps
from pulsegate.llm.queries_sql import DEDUPLICATE_LINES
from tests.comparing import assert_same_rows, run_sql
from tests.llm.made_up import make_documents, sorted_rows


def test_sample_documents_match_reference_sql(spark, sample_tables):
    result_df = queries.deduplicate_lines(spark, sample_tables)
    assert_same_rows(result_df.toArrow(), run_sql(sample_tables, DEDUPLICATE_LINES))


def test_edge_case_rows_match_hand_computed_results(spark):
    unchanged_rows = [
        (1, "Ten chars.\nnine char\nTen chars.\nÉlan élevé\n😀😀😀😀😀", -1),
        (1, "ten chars.", None),
        (3, None, None),
        (4, "", 0),
    ]
    rows_with_duplicates = [
        (
            2,
            "\x0b TEN CHARS.\r\nnine char\nélan élevé\n\xa0ten chars.\n😀😀😀😀😀\n",
            0,
        ),
        (5, "ten chars.", 0),
        (5, "ten chars.", 0),
        (None, "ten chars.\nonly without id", 0),
    ]
    df = make_documents(
        spark,
        unchanged_rows + rows_with_duplicates,
        "doc_id BIGINT, text STRING, n_chars INT",
    )
    result_df = drop_repeated_lines(df, count_column="lost")
    assert (
        result_df.dtypes == [*df.dtypes, ("lost", "bigint")]
        and result_df.first().keep == "extra keep"
    )
    expected = [(*row, 0) for row in unchanged_rows] + [
        (5, "", 0, 1),
        (5, "", 0, 1),
        (None, "only without id", 15, 1),
    ]
    expected.append((2, "nine char\nélan élevé\n\xa0ten chars.\n😀😀😀😀😀\n", 39, 1))
    assert sorted_rows(
        result_df.select("doc_id", "text", "n_chars", "lost")
    ) == sorted_rows(expected)


def test_plan_range_partitions_by_hash_and_has_no_python_operators(
    spark, tiny_tables, monkeypatch, capsys
):
    monkeypatch.setattr(line_dedup, "stored", lambda df: df)
    compute_keep_bitmaps(
        queries.read_corpus_table(spark, tiny_tables, "documents")
    ).explain()
    plan = capsys.readouterr().out
    window_subplan = plan[plan.index("Window") :]
    assert window_subplan[window_subplan.index("Exchange") :].startswith(
        "Exchange rangepartitioning(high"
    )
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )

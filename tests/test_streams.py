"""Test that streaming jobs match batch results regardless of arrival order, micro-batch boundaries and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pulsegate.jobs import JOBS
from pulsegate.streaming import submissions
from pulsegate.streaming.exports import (
    read_loaded_records,
    read_quarantine,
    stream_load_exports,
)
from pulsegate.streaming.runner import TriggerOptions
from pulsegate.streaming.runs import stream_run_log_state
from tests import made_up
from tests.comparing import SQL, assert_matches_sql, assert_same_rows, run_sql
from tests.running import run_in_parallel

STREAMED_TABLES = ("export_lines", "submissions", "outcomes", "run_scores", "run_log")
STREAM_JOBS = [name for name, job in JOBS.items() if ".streaming." in job.__module__]


class IncrementalSource:
    """A source directory that receives the edge-case rows in random order, split into three batches."""

    def __init__(self, data_dir: Path):
        tables = made_up.awkward_tables()
        self.waiting = {
            name: random.Random(5).sample(tables[name], len(tables[name]))
            for name in STREAMED_TABLES
        }
        self.data_dir = made_up.write_tables(
            data_dir, **{n: rows for n, rows in tables.items() if n not in self.waiting}
        )
        for name in STREAMED_TABLES:
            (data_dir / f"{name}.parquet").mkdir()

    def deliver(self, batch_no: int) -> None:
        for name, rows in self.waiting.items():
            pq.write_table(
                made_up.to_arrow_table(name, rows[batch_no::3]),
                f"{self.data_dir}/{name}.parquet/{batch_no}.parquet",
            )


def delete_last_commit(output_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash after a batch is written but before it is committed."""
    (commits_dir,) = output_dir.glob("_progress/*/commits")
    last_batch_id = max(
        int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture(scope="module")
def interrupted_runs(spark, request, tmp_path_factory):
    """Return each job's result and output directory after three batches, with the first batch replayed."""
    root = tmp_path_factory.mktemp("streams")

    def run_job(name):
        source = IncrementalSource(root / f"{name}_in")
        output_dir = root / f"{name}_out"
        source.deliver(0)
        JOBS[name](spark, source.data_dir, output_dir)
        delete_last_commit(output_dir)
        source.deliver(1)
        source.deliver(2)
        return (
            JOBS[name](
                spark, source.data_dir, output_dir, TriggerOptions(files_per_batch=1)
            ),
            output_dir,
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("pulsegate.streaming.runs.MAX_CHANGE_SETS", 1)
        return run_in_parallel(request, run_job)


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_stream_matches_sql_with_out_of_order_data_and_batch_replay(
    spark, awkward_tables, interrupted_runs, name
):
    result_df, output_dir = interrupted_runs[name].result()
    assert_matches_sql(result_df, awkward_tables, name)
    if name == "stream_load_exports":
        assert_matches_sql(
            read_loaded_records(spark, output_dir),
            awkward_tables,
            "load_patient_exports",
        )
        rejected_df = read_quarantine(spark, output_dir).drop("file_path")
        assert_matches_sql(rejected_df, awkward_tables, "rejected_export_lines")


@pytest.mark.parametrize(
    "name",
    [
        "screen_form_stream",
        "stream_load_exports",
        "stream_operating_point",
        "stream_run_log_state",
    ],
)
def test_stream_without_input_returns_empty_result(spark, tmp_path, name):
    assert JOBS[name](
        spark, IncrementalSource(tmp_path / "in").data_dir, tmp_path / "out"
    ).isEmpty()


def test_stream_with_processing_time_trigger_runs_until_stopped(
    spark, awkward_tables, tmp_path
):
    source = IncrementalSource(tmp_path / "in")
    for batch_no in range(3):
        source.deliver(batch_no)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_run_log_state,
            spark,
            source.data_dir,
            tmp_path / "out",
            TriggerOptions(2, "1 second"),
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        query.processAllAvailable()
        was_running = not future.done()
        query.stop()
    assert was_running
    assert_matches_sql(future.result(), awkward_tables, "stream_run_log_state")


def test_csv_files_are_loaded_incrementally(spark, tmp_path):
    source_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    source_dir.mkdir()
    # Both exports contain synthetic data.
    (source_dir / "monday.csv").write_text("Patient ID,Heart Attack Risk\nA1,1\nA2,?\n")
    stream_load_exports(spark, source_dir, output_dir)
    (source_dir / "tuesday.csv").write_text("Heart Attack Risk,Patient ID\n0,B1\n")
    ledger_df = stream_load_exports(spark, source_dir, output_dir)
    assert sorted(ledger_df.drop("file_id").collect()) == [
        ("ok", 1, 0, 0),
        ("ok", 1, 1, 1),
    ]
    loaded_df = read_loaded_records(spark, output_dir).select("patient_id", "line_no")
    assert sorted(loaded_df.collect()) == [("A1", 2), ("B1", 2)]


@pytest.fixture(scope="module")
def late_model_runs(spark, request, tmp_path_factory):
    """Return each job's row count without model cards, then its result and output directory after cards and more data arrive."""
    root = tmp_path_factory.mktemp("late")

    def run_job(name):
        source = IncrementalSource(root / f"{name}_in")
        output_dir = root / f"{name}_out"
        made_up.write_tables(root / f"{name}_in", model_cards=[])
        source.deliver(0)
        initial_count = JOBS[name](spark, source.data_dir, output_dir).count()
        made_up.write_tables(
            root / f"{name}_in", model_cards=made_up.awkward_tables()["model_cards"]
        )
        source.deliver(1)
        if name == "stream_outcome_match":
            JOBS[name](spark, source.data_dir, output_dir)
        source.deliver(2)
        return initial_count, JOBS[name](spark, source.data_dir, output_dir), output_dir

    with pytest.MonkeyPatch.context() as patch:
        # One synthetic submission accounts for a fifth of all outcomes, so its salt count grows across restarts.
        patch.setattr(submissions, "OUTCOMES_PER_SALT", 20)
        return run_in_parallel(request, run_job)


@pytest.mark.parametrize(
    "name", ["screen_form_stream", "stream_daily_bands", "stream_outcome_match"]
)
def test_submissions_are_scored_once_model_is_available(
    spark, awkward_tables, late_model_runs, name
):
    initial_count, result_df, output_dir = late_model_runs[name].result()
    assert initial_count == 0
    assert_matches_sql(result_df, awkward_tables, name)
    if name == "screen_form_stream":
        unscored_sql = f"SELECT submission_id, model_id, status FROM ({SQL['score_submissions']}) WHERE status != 'scored'"
        assert_same_rows(
            submissions.read_unscored_submissions(spark, output_dir).toArrow(),
            run_sql(awkward_tables, unscored_sql),
        )


def test_headerless_line_is_written_once_and_ledger_writes_are_incremental(
    spark, tmp_path
):
    landing_dir = tmp_path / "export_lines.parquet"
    output_dir = tmp_path / "out"
    landing_dir.mkdir()

    def ingest_line(batch_no, file_id, line_no, text):
        line = (file_id, line_no, made_up.START, text)
        pq.write_table(
            made_up.to_arrow_table("export_lines", [line]),
            landing_dir / f"{batch_no}.parquet",
        )
        return stream_load_exports(spark, tmp_path, output_dir)

    for batch_no, line in enumerate(
        [(1, 2, "1"), (2, 1, "Heart Attack Risk"), (2, 2, "0")]
    ):
        ingest_line(batch_no, *line)
    assert (
        read_quarantine(spark, output_dir).count()
        == len(list(output_dir.glob("*/*/lines/route=waiting")))
        == 1
    )
    assert pq.read_table(*output_dir.glob("*/*-batch2/ledger"))[
        "file_id"
    ].to_pylist() == [2]
    assert sorted(ingest_line(3, 1, 1, "Heart Attack Risk").collect()) == [
        (1, "ok", 1, 1, 0),
        (2, "ok", 1, 0, 0),
    ]
    assert read_quarantine(spark, output_dir).isEmpty()

"""Test CSV sources, published outputs, input validation and the CLI. All CSV files are synthetic."""

import gzip
import re
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from pulsegate.__main__ import main
from pulsegate.jobs import JOBS
from pulsegate.plans import evaluation, ingest, quality, serving, tracking
from pulsegate.sources.csv_exports import SOURCE_ENV_VAR, read_export_lines
from pulsegate.sources.published import Published
from pulsegate.sources.storage import shared_folder
from pulsegate.sources.tables import read_patients
from tests import made_up
from tests.comparing import assert_matches_sql


def test_csv_load_uses_per_file_headers_and_overwrites_on_rerun(
    spark, tmp_path, monkeypatch
):
    source = tmp_path / "in"
    source.mkdir()
    windows_lines = [
        "\ufeffPatient ID,Age,Heart Attack Risk",
        "A1,61,1",
        'A2,"NA",0',
        "A3,5,yes",
        "",
    ]
    (source / "a.csv").write_bytes("\r\n".join(windows_lines).encode())
    (source / "b.CSV.gz").write_bytes(
        gzip.compress(b'heart_attack_risk,Country,patient_id\n0,"Est, Upper",B1')
    )
    (source / "c.csv").write_text("Patient ID\nC1\n")
    (source / "notes.txt").write_text("Heart Attack Risk\n1\n")
    monkeypatch.setenv(SOURCE_ENV_VAR, str(source))
    for _ in range(2):
        loaded_df = ingest.load_patient_exports(spark, output_dir=tmp_path)
    assert sorted(
        loaded_df.select(
            "patient_id", "line_no", "age", "country", "heart_attack_risk"
        ).collect()
    ) == [
        ("A1", 2, 61, None, 1),
        ("A2", 3, None, None, 0),
        ("B1", 2, None, "Est, Upper", 0),
    ]
    quarantined_rows = (
        Published(spark, tmp_path, "patient_exports")
        .read()
        .filter("route = 'quarantine'")
        .collect()
    )
    assert sorted(
        (Path(row.file_path).name, row.line_no, row.reason, row.line_text)
        for row in quarantined_rows
    ) == [
        ("a.csv", 4, "bad_label", "A3,5,yes"),
        ("c.csv", 2, "no_target", "C1"),
    ]


def test_single_csv_file_is_merged_into_patients_table(spark, tmp_path):
    (tmp_path / "clinic.csv").write_text(
        "Patient ID,Age,Heart Attack Risk\nA1,61,1\nA2,40,0\nA1,62,0\n"
    )
    with pytest.raises(FileNotFoundError, match="merge_exports_into_patients"):
        read_patients(spark, tmp_path)
    ingest.merge_exports_into_patients(spark, tmp_path / "clinic.csv", tmp_path)
    assert sorted(
        read_patients(spark, tmp_path).select("patient_id", "age").collect()
    ) == [("A1", 62), ("A2", 40)]


def test_csv_reports_include_file_path(spark, tmp_path):
    (tmp_path / "clinic.csv").write_text("Heart Attack Risk\n1\n")
    for report in (ingest.check_export_headers, ingest.infer_export_types):
        assert [
            Path(row.file_path).name for row in report(spark, tmp_path).collect()
        ] == ["clinic.csv"]


@pytest.mark.parametrize(
    ("name", "read_columns", "pushed_filter"),
    [
        (
            "frozen_threshold_report",
            "run_id:bigint,split_name:string,label:int,score:double",
            "EqualTo(split_name,",
        ),
        ("threshold_sweep", "run_id:bigint,label:int,score:double", "In(label, [0,1])"),
        (
            "stratified_split",
            "patient_id:string,heart_attack_risk:int",
            "In(heart_attack_risk, [0,1])",
        ),
    ],
)
def test_scans_use_column_pruning_and_predicate_pushdown(
    spark, tiny_tables, capsys, name, read_columns, pushed_filter
):
    JOBS[name](spark, tiny_tables).explain("formatted")
    plan = capsys.readouterr().out
    assert set(re.findall("ReadSchema: struct<(.*)>", plan)) == {read_columns}
    assert pushed_filter in plan


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, configure):
    (tmp_path / "export.txt").write_text(
        "".join(f"line {line_no}\n" for line_no in range(1, 1001))
    )
    configure("spark.sql.files.maxPartitionBytes", "700")
    lines_df = read_export_lines(spark, tmp_path / "export.txt").select(
        "line_no", "line_text"
    )
    assert sorted(lines_df.collect()) == [
        (line_no, f"line {line_no}") for line_no in range(1, 1001)
    ]
    assert "FileScan text" in lines_df._jdf.queryExecution().executedPlan().toString()
    configure("spark.sql.files.maxPartitionBytes", "900")
    with pytest.raises(Exception, match="changed while they were read"):
        lines_df.select("line_no").collect()


def test_fallback_to_source_env_var_is_logged(
    spark, awkward_tables, tmp_path, monkeypatch, caplog
):
    monkeypatch.setenv(SOURCE_ENV_VAR, awkward_tables)
    read_export_lines(spark, tmp_path / "mistyped")
    assert "mistyped does not exist" in caplog.text


def test_writer_lists_versions_only_once(spark, tmp_path, monkeypatch):
    table = Published(spark, tmp_path, "numbers")
    table.replace(spark.range(1))
    monkeypatch.setattr("pulsegate.sources.published.list_names", None)
    table.replace(spark.range(2))
    assert table.read().count() == 2


@pytest.mark.parametrize("source", ["absent", "."])
def test_missing_or_empty_source_error_mentions_env_var(
    spark, tmp_path, monkeypatch, source
):
    monkeypatch.delenv(SOURCE_ENV_VAR, raising=False)
    with pytest.raises(FileNotFoundError, match=SOURCE_ENV_VAR):
        ingest.load_patient_exports(spark, tmp_path / source)


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = Published(spark, tmp_path, "numbers")
    table.replace(spark.range(3))
    with pytest.raises(InterruptedError), table.new_version() as version_dir:
        spark.range(9).write.parquet(version_dir)
        raise InterruptedError
    assert table.read().count() == 3
    table.replace(spark.range(5))
    assert table.read().count() == 5


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_export_merge_is_order_independent_and_idempotent(
    spark, awkward_tables, tmp_path
):
    tables = made_up.awkward_tables()
    for batch_no, file_ids in enumerate([{0, 3}, {1, 2, 3}, {0}]):
        lines = [line for line in tables["export_lines"] if line[0] in file_ids]
        data_dir = made_up.write_tables(
            tmp_path / str(batch_no), patients=tables["patients"], export_lines=lines
        )
        merged_df = ingest.merge_exports_into_patients(spark, data_dir, tmp_path)
    assert_matches_sql(merged_df, awkward_tables, "merge_exports_into_patients")


def test_log_run_metrics_is_idempotent(spark, awkward_tables, tmp_path):
    tracking.log_run_metrics(spark, awkward_tables, tmp_path)
    assert_matches_sql(
        tracking.log_run_metrics(spark, awkward_tables, tmp_path),
        awkward_tables,
        "log_run_metrics",
    )


def test_quality_gate_writes_every_patient_once_and_unchanged(
    spark, awkward_tables, tmp_path
):
    quality.patient_quality_gate(spark, awkward_tables, tmp_path)
    patients_df = read_patients(spark, awkward_tables)
    stored_df = Published(spark, tmp_path, "gated_patients").read()
    assert (
        stored_df.count() == patients_df.count()
        and patients_df.exceptAll(stored_df.select(patients_df.columns)).isEmpty()
    )
    routes = (
        stored_df.selectExpr("route", "size(failed_fields) > 0").distinct().collect()
    )
    assert sorted(routes) == [("accepted", False), ("quarantine", True)]


def test_run_summary_is_written_in_rank_order_with_excluded_row_counts(
    spark, awkward_tables, tmp_path
):
    summary = evaluation.summarize_runs(spark, awkward_tables, tmp_path).collect()
    version_dir = Published(spark, tmp_path, "run_summary").current()
    ranking, exclusion_counts = (
        spark.read.csv(
            f"{version_dir}/{name}.csv", header=True, inferSchema=True
        ).collect()
        for name in ("runs_summary", "set_aside")
    )
    assert [row.run_rank for row in ranking] == list(range(1, len(summary) + 1))
    valid_counts = {
        row.run_id: row.all_rows - row.bad_label - row.bad_score
        for row in exclusion_counts
    }
    assert valid_counts == {row.run_id: row.test_rows for row in summary} | {6: 0}


def test_selected_run_and_threshold_are_published(spark, awkward_tables, tmp_path):
    (selected,) = (
        evaluation.select_and_freeze_threshold(spark, awkward_tables, tmp_path)
        .filter("is_chosen")
        .collect()
    )
    assert Published(spark, tmp_path, "frozen_choice").read().collect() == [
        (selected.run_id, 0.4, selected.threshold)
    ]


def test_rejected_submissions_are_stored_without_input_values(
    spark, awkward_tables, tmp_path
):
    result_df = serving.score_submissions(spark, awkward_tables, tmp_path)
    stored_df = Published(spark, tmp_path, "submission_results").read()
    assert set(stored_df.columns) == {*result_df.columns, "missing_fields", "route"}
    incomplete_rows = stored_df.filter(
        "route = 'refused' AND status = 'missing_fields'"
    ).collect()
    assert incomplete_rows
    assert all(
        row.missing_fields and row.missing_fields == sorted(row.missing_fields)
        for row in incomplete_rows
    )


def test_scoring_raises_on_missing_model_or_columns(spark, tmp_path):
    tables = made_up.awkward_tables()
    data_dir = made_up.write_tables(
        tmp_path, **tables | {"model_cards": tables["model_cards"][3:]}
    )
    with pytest.raises(LookupError, match="check_model_artifacts"):
        serving.score_patient_table(spark, data_dir)
    patients = made_up.to_arrow_table("patients", tables["patients"]).drop_columns(
        ["sex", "bmi", "heart_attack_risk"]
    )
    pq.write_table(patients, tmp_path / "patients.parquet")
    with pytest.raises(ValueError, match="lacks these columns: bmi, sex$"):
        serving.score_patient_table(spark, data_dir)


def test_cli_lists_and_runs_jobs_and_rejects_invalid_arguments(
    spark, awkward_tables, tmp_path, capsys, monkeypatch
):
    assert main([]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(JOBS)
    path_args = ["--data", awkward_tables, "--output", str(tmp_path)]
    assert (
        main(
            ["precision_floor_table", *path_args, "--floors", "0.5", "--show", "1"],
            spark,
        )
        == 0
    )
    assert "precision_floor" in capsys.readouterr().out
    stored_df = Published(spark, tmp_path, "precision_floor_table").read()
    assert {row.precision_floor for row in stored_df.collect()} == {0.5}
    monkeypatch.delenv(SOURCE_ENV_VAR, raising=False)
    assert main(["load_patient_exports", "--output", str(tmp_path)], spark) == 1
    for argv in (
        ["roc_auc"],
        ["roc_auc", *path_args, "--threshold", "0.3"],
        ["screen_form_stream", *path_args[:2]],
    ):
        with pytest.raises(SystemExit):
            main(argv, spark)

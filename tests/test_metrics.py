"""Test exact and approximate metrics against reference implementations."""

import numpy as np
import pandas as pd
import pytest

from pulsegate.operators import bootstrap, curves, metrics, sketches
from pulsegate.plans import evaluation
from pulsegate.sources.tables import create_small_table
from tests import brute_force
from tests.comparing import SQL, assert_same_rows, run_sql

RUN_GROUP_COLUMNS = ["run_id"]


def generate_scores(rows_per_run: int) -> pd.DataFrame:
    """Generate six runs: predictive, tied, tightly clustered, inverted, always near the precision floor, and imbalanced."""
    rng = np.random.default_rng(3)
    risk = rng.random(rows_per_run)
    runs = [
        (risk, risk**3),
        (risk.round(1), risk / 2),
        (0.4 + risk * 1e-12, risk**2),
        (1 - risk, risk / 2),
    ]
    runs += [(risk, 0.397), (risk, risk**400 / 3 + 0.0002)]
    labels = [
        (rng.random(rows_per_run) < probability) | (risk == risk.max())
        for _, probability in runs
    ]
    return pd.concat(
        pd.DataFrame(
            {"run_id": run_id, "label": labels[run_id].astype(int), "score": score}
        )
        for run_id, (score, _) in enumerate(runs)
    )


def test_tied_scores_share_one_threshold(spark):
    scores_df = create_small_table(
        spark, [(1, 0.5), (0, 0.5), (0, 0.2)], "label INT, score DOUBLE"
    )
    report = metrics.metrics_report(
        curves.threshold_curve(scores_df, []), [], [0.5, 0.99]
    ).first()
    assert (report.roc_auc, report.pr_auc) == (0.75, 0.5)
    assert (report.threshold_at_precision_50, report.recall_at_precision_50) == (0.5, 1)
    assert (report.threshold_at_precision_99, report.recall_at_precision_99) == (1, 0)
    assert report.precision_at_precision_99 == 1


def test_rejects_null_group_keys(spark):
    scores_df = create_small_table(
        spark, [(1, 1, 0.5), (None, 0, 0.5)], "run_id INT, label INT, score DOUBLE"
    )
    with pytest.raises(ValueError, match="nulls of run_id"):
        curves.threshold_curve(scores_df, RUN_GROUP_COLUMNS)


def test_rejects_precision_floors_with_colliding_names(spark, tiny_tables):
    with pytest.raises(ValueError, match="collide"):
        evaluation.summarize_runs(spark, tiny_tables, floors=[0.401, 0.404])


@pytest.fixture(scope="module")
def long_runs(spark):
    """Return the scores and full threshold curve for runs with more positives than sketch quantiles."""
    scores_df = spark.createDataFrame(generate_scores(60_000)).checkpoint()
    return scores_df, curves.threshold_curve(scores_df, RUN_GROUP_COLUMNS).checkpoint()


def test_pruning_shrinks_curve_and_preserves_operating_points(long_runs, monkeypatch):
    monkeypatch.setattr(curves, "MIN_ROWS_TO_PRUNE", 0)
    scores_df, full_df = long_runs
    pruned_df = curves.pruned_threshold_curve(scores_df, RUN_GROUP_COLUMNS, [0.3, 0.4])
    assert pruned_df.count() < full_df.count() / 3
    assert_same_rows(
        *(
            metrics.operating_points(df, RUN_GROUP_COLUMNS, [0.3, 0.4]).toArrow()
            for df in (pruned_df, full_df)
        )
    )


def test_approximate_metrics_are_within_tolerance_on_large_runs(long_runs):
    scores_df, full_df = long_runs
    exact = {
        row.run_id: row
        for row in metrics.metrics_report(full_df, RUN_GROUP_COLUMNS).collect()
    }
    auc_rows = metrics.ranking_metrics(
        sketches.approx_threshold_curve(scores_df, RUN_GROUP_COLUMNS), RUN_GROUP_COLUMNS
    ).collect()
    points = sketches.approx_best_thresholds(
        scores_df, RUN_GROUP_COLUMNS, 0.4
    ).collect()
    assert len(auc_rows) == len(points) == len(exact)
    for row in auc_rows:
        assert row.roc_auc == pytest.approx(exact[row.run_id].roc_auc, abs=3e-3)
        assert row.pr_auc == pytest.approx(exact[row.run_id].pr_auc, abs=3e-3)
    assert_near_optimal_recall(
        points,
        scores_df.toPandas(),
        {run_id: row.recall_at_precision_40 for run_id, row in exact.items()},
    )


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables"])
def test_approximate_jobs_are_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    auc_sql = f"SELECT areas.*, pr_auc FROM ({SQL['roc_auc']}) areas JOIN ({SQL['average_precision']}) USING (run_id)"
    estimated = (
        evaluation.approx_ranking_metrics(spark, data_dir)
        .orderBy("run_id")
        .toArrow()
        .to_pylist()
    )
    assert estimated == [
        pytest.approx(row, abs=3e-3)
        for row in run_sql(data_dir, f"{auc_sql} ORDER BY 1").to_pylist()
    ]

    scores_pdf = run_sql(
        data_dir, "FROM run_scores WHERE label IN (0, 1) AND isfinite(score)"
    ).to_pandas()
    best_recalls = {
        run_id: brute_force.recall_at_floor(pdf.label, pdf.score, 0.4)
        for run_id, pdf in scores_pdf.groupby("run_id")
    }
    assert_near_optimal_recall(
        evaluation.approx_floor_threshold(spark, data_dir).collect(),
        scores_pdf,
        best_recalls,
    )


def assert_near_optimal_recall(operating_points, scores_pdf, best_recalls):
    assert {row.run_id for row in operating_points} == set(best_recalls)
    for row in operating_points:
        run_pdf = scores_pdf[scores_pdf.run_id == row.run_id]
        assert row.row_count == len(run_pdf)
        assert row.precision >= 0.395 and row.recall >= best_recalls[row.run_id] - 0.01
        if row.found:
            assert (row.precision, row.recall) == brute_force.precision_and_recall(
                run_pdf.label, run_pdf.score, row.threshold
            )
        else:
            assert (row.threshold, row.precision, row.recall) == (1, 1, 0)


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables"])
def test_downsampled_curve_is_small_subset_approximating_full_curve(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    curves_pdf = evaluation.thinned_curves(spark, data_dir).toPandas()
    for run_id, full_pdf in (
        run_sql(data_dir, SQL["pr_curve"]).to_pandas().groupby("run_id")
    ):
        full_pdf = full_pdf.assign(
            false_positives=full_pdf.flagged - full_pdf.true_positives
        ).set_index("threshold")
        full_pdf["fpr"] = full_pdf.false_positives / (
            full_pdf.false_positives.max() or np.nan
        )
        sampled_pdf = curves_pdf[curves_pdf.run_id == run_id].set_index("threshold")
        assert len(sampled_pdf) <= 401 and sampled_pdf.index.is_unique
        assert {full_pdf.index.min(), full_pdf.index.max()} <= set(sampled_pdf.index)
        pd.testing.assert_frame_equal(
            sampled_pdf, full_pdf.loc[sampled_pdf.index, sampled_pdf.columns]
        )
        all_points, sampled_points = (
            pdf[["recall", "fpr"]].fillna(0).to_numpy()
            for pdf in (full_pdf, sampled_pdf)
        )
        assert (
            np.abs(all_points[:, None] - sampled_points).max(axis=2).min(axis=1).max()
            <= 0.005
        )


def test_bootstrap_intervals_match_naive_resampling(spark, monkeypatch):
    monkeypatch.setattr(bootstrap, "MIN_STRETCH_ROWS", 32)
    scores_pdf = generate_scores(150)
    scores_df = spark.createDataFrame(scores_pdf)
    intervals = bootstrap.compute_confidence_intervals(
        scores_df, RUN_GROUP_COLUMNS
    ).toArrow()
    assert_same_rows(
        intervals,
        bootstrap.compute_confidence_intervals(
            scores_df.repartition(5), RUN_GROUP_COLUMNS
        ).toArrow(),
    )

    metric_fns = {
        "roc_auc": brute_force.roc_auc,
        "recall_at_precision_40": lambda labels, scores: brute_force.recall_at_floor(
            labels, scores, 0.4
        ),
    }
    intervals_pdf = intervals.to_pandas()
    assert set(zip(intervals_pdf.run_id, intervals_pdf.metric_name)) == {
        (run_id, name) for run_id in range(5) for name in metric_fns
    }
    resample_indices = np.random.default_rng(4).integers(150, size=(3000, 150))
    for row in intervals_pdf.itertuples():
        labels, scores = (
            scores_pdf[scores_pdf.run_id == row.run_id][name].to_numpy()
            for name in ("label", "score")
        )
        metric_fn = metric_fns[row.metric_name]
        assert row.estimate == pytest.approx(metric_fn(labels, scores))
        quantiles = np.quantile(
            [metric_fn(labels[idx], scores[idx]) for idx in resample_indices],
            [0.003, 0.07, 0.93, 0.997],
        )
        assert (
            quantiles[0] <= row.low_bound <= quantiles[1]
            and quantiles[2] <= row.high_bound <= quantiles[3]
        )


def test_bootstrap_job_reports_exact_test_metrics(spark, sample_tables):
    intervals = evaluation.bootstrap_metric_intervals(spark, sample_tables).toArrow()
    eligible_runs_sql = f"""FROM ({SQL["frozen_threshold_report"]})
        WHERE least(true_positives + false_negatives, true_negatives + false_positives) >= 10"""
    expected_sql = f"""UNPIVOT (SELECT run_id, roc_auc, recall_at_precision_40 FROM ({SQL["summarize_runs"]})
        SEMI JOIN ({eligible_runs_sql}) USING (run_id)) ON roc_auc, recall_at_precision_40 INTO NAME metric_name VALUE estimate"""
    assert_same_rows(
        intervals.select(["run_id", "metric_name", "estimate"]),
        run_sql(sample_tables, expected_sql),
    )
    assert all(
        0 <= row["low_bound"] <= row["high_bound"] <= 1 for row in intervals.to_pylist()
    )

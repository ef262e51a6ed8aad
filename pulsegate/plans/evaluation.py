"""Evaluate scores from previous runs. Each job covers all runs and excludes rows with an invalid label or score."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pulsegate.fields import CATEGORICAL_FEATURES, COUNTRY, PATIENT_ID
from pulsegate.functions.decisions import is_default_positive, is_flagged
from pulsegate.functions.sql import double
from pulsegate.operators import curves, metrics, sketches
from pulsegate.operators.agreement import compute_flag_agreement
from pulsegate.operators.bootstrap import compute_confidence_intervals
from pulsegate.operators.calibration import fit_isotonic_steps, with_calibrated_risk
from pulsegate.operators.lookup import salted_join
from pulsegate.operators.ordering import range_boundaries
from pulsegate.operators.selection import choose_on_validation, rank_candidates
from pulsegate.operators.shaping import aggregate_by
from pulsegate.policy import FROZEN_THRESHOLD, PRECISION_FLOOR, REPORTED_FLOORS
from pulsegate.session import run_concurrently
from pulsegate.sources.published import Published, write_ranked_csv
from pulsegate.sources.storage import output_folder
from pulsegate.sources.tables import read_patients, read_table

BY_RUN = ["run_id"]

_JOINED_COLUMNS = ["run_id", PATIENT_ID, "label", "score"]


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's full precision-recall curve, with every distinct score as a threshold."""
    return curves.precision_recall_points(
        _build_threshold_curve(spark, data_dir), BY_RUN
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's ROC curve, dropping intermediate points that do not affect its shape."""
    return curves.roc_points(_read_scores(spark, data_dir), BY_RUN)


def thinned_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each run's curves to at most 401 exact points, dense enough for plotting."""
    return curves.downsample_curve(_build_threshold_curve(spark, data_dir), BY_RUN)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's precision, recall and predicted positive rate at the thresholds 0, 0.01, ..., 1."""
    return curves.sweep_points(_read_scores(spark, data_dir), BY_RUN)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under each run's ROC curve."""
    auc_df = metrics.ranking_metrics(_build_threshold_curve(spark, data_dir), BY_RUN)
    return auc_df.selectExpr(
        "run_id", "positives", "row_count - positives AS negatives", "roc_auc"
    )


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact average precision, with the positive rate as the random baseline."""
    auc_df = metrics.ranking_metrics(_build_threshold_curve(spark, data_dir), BY_RUN)
    return auc_df.selectExpr(
        "run_id", "row_count", "positives / row_count AS positive_rate", "pr_auc"
    )


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's ROC AUC and average precision to within 0.003, without shuffling the scores."""
    auc_df = metrics.ranking_metrics(
        sketches.approx_threshold_curve(_read_scores(spark, data_dir), BY_RUN), BY_RUN
    )
    return auc_df.selectExpr(
        "run_id", "positives", "row_count - positives AS negatives", *metrics.AREAS
    )


def precision_floor_table(
    spark: SparkSession, data_dir: str, floors: Sequence[float] = REPORTED_FLOORS
) -> DataFrame:
    """Find each run's lowest threshold that meets each precision floor, which maximizes recall."""
    return _operating_points(spark, data_dir, floors).select(
        "run_id",
        "precision_floor",
        "reachable",
        "threshold",
        "precision",
        "recall",
        "predicted_positive_rate",
    )


def approx_floor_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each run's near-optimal threshold at the precision floor, with its exact precision and recall."""
    return sketches.approx_best_thresholds(
        _read_scores(spark, data_dir), BY_RUN, PRECISION_FLOOR
    )


def confusion_at_floors(
    spark: SparkSession, data_dir: str, floors: Sequence[float] = REPORTED_FLOORS
) -> DataFrame:
    """Compute each run's confusion matrix at the threshold that meets each precision floor."""
    points_df = _operating_points(spark, data_dir, floors)
    confusion_df = metrics.confusion_cells(
        points_df, ["run_id", "precision_floor", "threshold"]
    )
    return confusion_df.select(
        "run_id", "precision_floor", "actual", "predicted", "threshold", "row_count"
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall and F1 per run and split at the default threshold."""
    group_cols = ["run_id", "split_name"]
    counts_df = metrics.confusion_counts(
        _read_scores(spark, data_dir), group_cols, is_default_positive("score")
    )
    return metrics.with_decision_metrics(counts_df).select(
        *group_cols,
        *metrics.CONFUSION_COUNTS,
        *metrics.DECISION_METRICS,
        "predicted_positive_rate",
    )


def summarize_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    floors: Sequence[float] = REPORTED_FLOORS,
) -> DataFrame:
    """Evaluate every run on its test split and rank the runs by recall at the highest precision floor.

    Publishes `run_summary` with the ranking as CSV and per-run invalid row counts in `set_aside.csv`.
    """
    metric_cols = metrics.metric_names(floors)
    test_df = read_table(spark, data_dir, "run_scores").filter("split_name = 'test'")
    report_df = metrics.metrics_report(
        curves.threshold_curve(curves.filter_valid_scores(test_df), BY_RUN),
        BY_RUN,
        floors,
    )
    enriched_df = report_df.join(
        read_table(spark, data_dir, "runs"), "run_id", "left"
    ).selectExpr(
        "run_id",
        "run_name",
        "model_family",
        "cfg_name",
        "row_count AS test_rows",
        *metric_cols,
    )
    summary_df = metrics.with_run_rank(
        enriched_df, "run_id", metrics.recall_name(max(floors))
    )
    invalid_counts_df = curves.count_invalid_scores(test_df, BY_RUN)
    with Published(spark, output_dir, "run_summary").new_version() as version_dir:
        run_concurrently(
            spark,
            [
                lambda: write_ranked_csv(
                    summary_df, "run_rank", f"{version_dir}/runs_summary.csv"
                ),
                lambda: write_ranked_csv(
                    invalid_counts_df, "run_id", f"{version_dir}/set_aside.csv"
                ),
            ],
        )
    return summary_df


def frozen_threshold_report(
    spark: SparkSession, data_dir: str, threshold: float = FROZEN_THRESHOLD
) -> DataFrame:
    """Evaluate each run's test split at the frozen threshold and, separately, at a threshold derived from that split."""
    test_df = _read_scores(spark, data_dir).filter("split_name = 'test'")
    curve_df = curves.pruned_threshold_curve(
        test_df, BY_RUN, [PRECISION_FLOOR], [threshold]
    )
    return metrics.metrics_report(
        curve_df, BY_RUN, [PRECISION_FLOOR], threshold
    ).selectExpr(
        "run_id",
        *metrics.CONFUSION_COUNTS,
        "precision AS frozen_precision",
        "recall AS frozen_recall",
        "predicted_positive_rate AS frozen_flagged_rate",
        f"precision >= {double(PRECISION_FLOOR)} AS floor_met",
        "threshold_at_precision_40 AS derived_threshold",
        "recall_at_precision_40 AS derived_recall",
        "precision_at_precision_40 AS derived_precision",
        "pred_pos_rate_at_precision_40 AS derived_flagged_rate",
    )


def risk_band_outcomes(
    spark: SparkSession, data_dir: str, threshold: float = FROZEN_THRESHOLD
) -> DataFrame:
    """Count patients and actual positives per run and risk band."""
    return metrics.band_counts(_read_scores(spark, data_dir), BY_RUN, threshold)


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's mean score with the observed risk in ten score bins."""
    return metrics.calibration_bins(_read_scores(spark, data_dir), BY_RUN)


def select_and_freeze_threshold(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select the best run and its threshold on the validation split, and evaluate every run once on the test split.

    Publishes the selected run, precision floor and threshold as `frozen_choice`, for use with `finalize_model`.
    """
    runs_df = choose_on_validation(_read_scores(spark, data_dir), PRECISION_FLOOR)
    best_run_df = runs_df.filter("is_chosen").selectExpr(
        "run_id", f"{double(PRECISION_FLOOR)} AS precision_floor", "threshold"
    )
    Published(spark, output_dir, "frozen_choice").replace(best_run_df)
    return runs_df


def recalibrate_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = FROZEN_THRESHOLD,
) -> DataFrame:
    """Fit an isotonic calibration per run on the validation split and measure the improvement on the test split.

    Publishes the mapping as `risk_steps`, which `with_calibrated_risk` applies to new scores, and the
    calibrated test rows as `calibrated_scores`.
    """
    scores_df = _read_scores(spark, data_dir)
    output_dir = output_folder(spark, output_dir)
    steps_df = Published(spark, output_dir, "risk_steps").replace(
        fit_isotonic_steps(scores_df.filter("split_name = 'val'"))
    )
    calibrated_df = with_calibrated_risk(
        scores_df.filter("split_name = 'test'"), steps_df
    )
    published_df = Published(spark, output_dir, "calibrated_scores").replace(
        calibrated_df
    )
    fit_summary_df = aggregate_by(
        steps_df,
        BY_RUN,
        val_rows="sum(row_count)",
        step_count="count(*)",
        risk_at_threshold=f"nvl(max(risk) FILTER (WHERE lowest_score <= {double(threshold)}), min(risk))",
    )
    test_metrics_df = aggregate_by(
        published_df,
        BY_RUN,
        test_rows="count(*)",
        positive_rate="avg(label)",
        mean_risk="avg(risk)",
        brier_before="avg(pow(score - label, 2))",
        brier_after="avg(pow(risk - label, 2))",
    )
    return fit_summary_df.join(test_metrics_df, BY_RUN, "left").fillna(0, ["test_rows"])


def rank_search_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the candidates of a cross-validated search by their mean average precision over the folds."""
    return rank_candidates(read_table(spark, data_dir, "fold_scores"))


def subgroup_performance(
    spark: SparkSession, data_dir: str, threshold: float = FROZEN_THRESHOLD
) -> DataFrame:
    """Compute each run's precision and recall by sex, diet and region, and check whether the precision floor is met."""
    patients_df = read_patients(spark, data_dir).select(
        PATIENT_ID, *CATEGORICAL_FEATURES
    )
    joined_df = salted_join(
        _read_scores(spark, data_dir).select(_JOINED_COLUMNS), patients_df, PATIENT_ID
    )
    unpivoted_df = joined_df.unpivot(
        ["run_id", "label", "score"],
        list(CATEGORICAL_FEATURES),
        "field_name",
        "group_value",
    )
    group_cols = ["run_id", "field_name", "group_value"]
    counts_df = metrics.confusion_counts(
        unpivoted_df.dropna(subset="group_value"),
        group_cols,
        is_flagged("score", threshold),
    )
    return metrics.with_decision_metrics(counts_df).selectExpr(
        *counts_df.columns,
        "precision",
        "recall",
        f"precision >= {double(PRECISION_FLOOR)} AS floor_met",
    )


def country_operating_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lowest threshold that meets the precision floor for each run and country."""
    group_cols = ["run_id", COUNTRY]
    patient_countries_df = (
        read_patients(spark, data_dir)
        .select(PATIENT_ID, COUNTRY)
        .filter(f"{COUNTRY} IS NOT NULL")
    )
    scores_df = _read_scores(spark, data_dir).select(_JOINED_COLUMNS)
    curve_df = curves.threshold_curve(
        salted_join(scores_df, patient_countries_df, PATIENT_ID),
        group_cols,
        range_boundaries(scores_df, "score"),
    )
    return metrics.operating_points(curve_df, group_cols, [PRECISION_FLOOR]).select(
        *group_cols,
        "row_count",
        "positives",
        "reachable",
        "threshold",
        "recall",
        "precision",
        "predicted_positive_rate",
    )


def run_flag_agreement(
    spark: SparkSession, data_dir: str, threshold: float = FROZEN_THRESHOLD
) -> DataFrame:
    """Compute pairwise run agreement on shared patients: those flagged by both, and positives detected by only one."""
    return compute_flag_agreement(_read_scores(spark, data_dir), threshold)


def bootstrap_metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for each run's test ROC AUC and recall at the precision floor.

    The intervals help distinguish real differences between runs from sampling noise.
    """
    return compute_confidence_intervals(
        _read_scores(spark, data_dir).filter("split_name = 'test'"), BY_RUN
    )


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.filter_valid_scores(read_table(spark, data_dir, "run_scores"))


def _operating_points(
    spark: SparkSession, data_dir: str, floors: Sequence[float]
) -> DataFrame:
    return metrics.operating_points(
        curves.pruned_threshold_curve(_read_scores(spark, data_dir), BY_RUN, floors),
        BY_RUN,
        floors,
    )


def _build_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.threshold_curve(_read_scores(spark, data_dir), BY_RUN)

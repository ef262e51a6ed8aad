"""Model selection across runs and hyperparameter search candidates."""

from pyspark.sql import DataFrame

from pulsegate.functions.decisions import is_flagged
from pulsegate.operators.curves import threshold_curve, filter_valid_scores
from pulsegate.operators.lookup import Lookup
from pulsegate.operators.metrics import (
    TIE_DECIMALS,
    confusion_counts,
    floor_metric_names,
    metrics_report,
    ranking_metrics,
    with_decision_metrics,
    with_run_rank,
)
from pulsegate.operators.ordering import desc_sort_keys, with_row_number
from pulsegate.operators.shaping import aggregate_by
from pulsegate.sources.storage import materialize


def choose_on_validation(scores_df: DataFrame, precision_floor: float) -> DataFrame:
    """Select each run's threshold and the best run using only the `val` split, then evaluate the thresholds on `test`."""
    curve_df = threshold_curve(scores_df.filter("split_name = 'val'"), ["run_id"])
    recall_col, threshold_col, precision_col, _ = floor_metric_names([precision_floor])
    val_metrics_df = metrics_report(curve_df, ["run_id"], [precision_floor]).selectExpr(
        "run_id",
        f"{threshold_col} AS threshold",
        f"{recall_col} AS val_recall",
        f"{precision_col} AS val_precision",
        "pr_auc",
    )
    ranked_runs_df = with_run_rank(val_metrics_df, "run_id", "val_recall")
    threshold_lookup = Lookup(ranked_runs_df.select("run_id", "threshold"), ["run_id"])
    test_df = threshold_lookup.attach(scores_df.filter("split_name = 'test'"), "inner")
    test_metrics_df = with_decision_metrics(
        confusion_counts(test_df, ["run_id"], is_flagged("score", "threshold"))
    )
    return ranked_runs_df.join(test_metrics_df, "run_id", "left").selectExpr(
        "run_id",
        "threshold",
        "val_recall",
        "val_precision",
        "pr_auc AS val_pr_auc",
        "coalesce(row_count, 0) AS test_rows",
        "precision AS test_precision",
        "recall AS test_recall",
        "predicted_positive_rate AS test_flagged_rate",
        "run_rank = 1 AS is_chosen",
    )


def rank_candidates(fold_scores_df: DataFrame) -> DataFrame:
    """Rank candidates by mean average precision. The mean is null unless the candidate was scored in every fold."""
    group_cols = ["candidate_id", "fold"]
    auc_df = ranking_metrics(
        threshold_curve(filter_valid_scores(fold_scores_df), group_cols), group_cols
    ).select(*group_cols, "pr_auc")
    folds_df = materialize(
        fold_scores_df.select(group_cols).distinct().join(auc_df, group_cols, "left")
    )
    fold_count = folds_df.select("fold").distinct().count()
    candidates_df = aggregate_by(
        folds_df,
        ["candidate_id"],
        scored_folds="int(count(pr_auc))",
        mean_pr_auc=f"IF(count(pr_auc) = {fold_count}, avg(pr_auc), NULL)",
        min_pr_auc="min(pr_auc)",
        max_pr_auc="max(pr_auc)",
    )
    rank_key = f"round(mean_pr_auc, {TIE_DECIMALS})"
    return with_row_number(
        candidates_df, [], [*desc_sort_keys(rank_key), "candidate_id"], "place"
    ).selectExpr(
        *candidates_df.columns,
        f"int(min(place) OVER (PARTITION BY {rank_key})) AS candidate_rank",
        "place = 1 AND mean_pr_auc IS NOT NULL AS is_best",
    )

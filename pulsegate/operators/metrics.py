"""Screening metrics: confusion counts, AUCs and precision-floor operating points.

Classification metrics are derived from four counts: `row_count`, `positives`, `flagged` and `true_positives`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pulsegate.functions.decisions import is_default_positive, is_flagged, risk_band
from pulsegate.functions.numbers import grid_index, safe_divide
from pulsegate.functions.sql import array, double, quoted, string
from pulsegate.operators.ordering import desc_sort_keys, with_row_number
from pulsegate.operators.shaping import with_expressions, aggregate_by
from pulsegate.policy import REPORTED_FLOORS, RISK_BANDS, SELECTION_METRIC

CONFUSION_COUNTS = (
    "true_positives",
    "false_positives",
    "false_negatives",
    "true_negatives",
)
DECISION_METRICS = ("accuracy", "precision", "recall", "f1")
AREAS = ("roc_auc", "pr_auc")

# AUCs equal to this many decimals are tied; smaller differences come from floating-point summation order.
TIE_DECIMALS = 9

# Maps each per-floor metric name prefix to the operating point field it reports.
_FLOOR_METRICS = {
    "recall": "recall",
    "threshold": "threshold",
    "precision": "precision",
    "pred_pos_rate": "predicted_positive_rate",
}

_GROUP_SIZES = {"row_count": "max(row_count)", "positives": "max(positives)"}
_CURVE_TOTALS = {
    **_GROUP_SIZES,
    "roc_auc": """try_divide(
        sum((tied_rows - tied_positives) * (true_positives - tied_positives / 2D)),
        double(max(positives)) * max(row_count - positives))""",
    "pr_auc": "try_divide(sum(tied_positives * (true_positives / flagged)), max(positives))",
}


def confusion_counts(
    scores_df: DataFrame, group_cols: Sequence[str], flag_condition: str
) -> DataFrame:
    """Compute the four base counts per group, flagging rows that match the SQL `flag_condition`."""
    return aggregate_by(
        scores_df,
        group_cols,
        row_count="count(*)",
        positives="count_if(label = 1)",
        flagged=f"count_if({flag_condition})",
        true_positives=f"count_if(label = 1 AND {flag_condition})",
    )


def with_decision_metrics(counts_df: DataFrame) -> DataFrame:
    """Add the remaining confusion matrix counts and derived metrics. Division by zero yields 0."""
    true_negatives = "row_count - positives - flagged + true_positives"
    return with_expressions(
        counts_df,
        false_positives="flagged - true_positives",
        false_negatives="positives - true_positives",
        true_negatives=true_negatives,
        accuracy=safe_divide(f"true_positives + {true_negatives}", "row_count"),
        precision=safe_divide("true_positives", "flagged"),
        recall=safe_divide("true_positives", "positives"),
        f1=safe_divide("2 * true_positives", "flagged + positives"),
        predicted_positive_rate=safe_divide("flagged", "row_count"),
    )


def ranking_metrics(curve_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute `roc_auc` (ties count as half) and `pr_auc` (non-interpolated average precision) per group."""
    return aggregate_by(curve_df, group_cols, **_CURVE_TOTALS)


def operating_points(
    curve_df: DataFrame, group_cols: Sequence[str], floors: Sequence[float]
) -> DataFrame:
    """Find the lowest threshold that meets each `precision_floor` per group, which maximizes recall.

    An unreachable floor reports threshold 1, recall 0 and precision 1. `flagged`, `true_positives`
    and `predicted_positive_rate` always describe the reported threshold.
    """
    points_df = _aggregate_operating_points(curve_df, group_cols, floors, _GROUP_SIZES)
    return points_df.selectExpr(
        *map(quoted, group_cols), "row_count", "positives", "inline(points)"
    )


def floor_metric_names(floors: Sequence[float]) -> dict[str, tuple[int, str]]:
    """Map metric names such as `recall_at_precision_40` to their floor index and operating point field."""
    percents = [round(100 * floor) for floor in floors]
    if len(set(percents)) < len(percents):
        raise ValueError(
            f"The floors {list(floors)} do not all differ in whole percent, so their names would collide."
        )
    return {
        f"{prefix}_at_precision_{percent}": (index, field)
        for index, percent in enumerate(percents)
        for prefix, field in _FLOOR_METRICS.items()
    }


def recall_name(floor: float) -> str:
    """Return the recall metric name for a precision floor."""
    return next(iter(floor_metric_names([floor])))


def metric_names(floors: Sequence[float] = REPORTED_FLOORS) -> list[str]:
    """Return the names of the metrics reported and logged for a run."""
    return [*DECISION_METRICS, *AREAS, *floor_metric_names(floors)]


def metrics_report(
    curve_df: DataFrame,
    group_cols: Sequence[str],
    floors: Sequence[float] = REPORTED_FLOORS,
    threshold: float | str | None = None,
) -> DataFrame:
    """Compute all metrics for each group in a single pass over its curve.

    Confusion counts and derived metrics are evaluated at `threshold` (a number or a curve column), or
    with the default decision rule if it is None. Per-floor metrics use thresholds selected from the curve itself.
    """
    metric_fields = floor_metric_names(floors)
    flag_condition = (
        is_default_positive("threshold")
        if threshold is None
        else is_flagged("threshold", threshold)
    )
    count_exprs = {
        count_col: _count_at(count_col, flag_condition)
        for count_col in ("flagged", "true_positives")
    }
    report_df = _aggregate_operating_points(
        curve_df, group_cols, floors, _CURVE_TOTALS | count_exprs
    )
    floor_exprs = {
        name: f"points[{index}].{field}"
        for name, (index, field) in metric_fields.items()
    }
    return with_decision_metrics(
        with_expressions(report_df, floor_exprs).drop("points")
    )


def with_run_rank(
    report_df: DataFrame,
    tie_break: str,
    metric: str = SELECTION_METRIC,
    decimals: int = TIE_DECIMALS,
) -> DataFrame:
    """Add `run_rank`, ordered by the selection metric, rounded average precision, then the `tie_break` column."""
    sort_keys = [
        *desc_sort_keys(metric),
        *desc_sort_keys(f"round(pr_auc, {decimals})"),
        tie_break,
    ]
    return with_expressions(
        with_row_number(report_df, [], sort_keys, "run_rank"),
        run_rank="CAST(run_rank AS INT)",
    )


def confusion_cells(counts_df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Unpivot the confusion matrix into four rows of `actual`, `predicted` and `row_count`, including zero counts."""
    return with_decision_metrics(counts_df).selectExpr(
        *map(quoted, id_cols),
        """stack(4, 0, 0, true_negatives, 0, 1, false_positives, 1, 0, false_negatives, 1, 1, true_positives)
        AS (actual, predicted, row_count)""",
    )


def band_counts(
    scores_df: DataFrame, group_cols: Sequence[str], threshold: float
) -> DataFrame:
    """Count rows and positives in each risk band, including empty bands."""
    bands_expr = array(
        f"""struct({name} AS risk_band, count_if(band = {name}) AS row_count,
        count_if(band = {name} AND label = 1) AS positives)"""
        for name in map(string, RISK_BANDS)
    )
    counts_df = aggregate_by(
        with_expressions(scores_df, band=risk_band("score", threshold)),
        group_cols,
        all_rows="count(*)",
        bands=bands_expr,
    )
    per_band_df = counts_df.selectExpr(
        *map(quoted, group_cols), "all_rows", "inline(bands)"
    )
    shares_df = with_expressions(
        per_band_df,
        share="row_count / all_rows",
        positive_rate="try_divide(positives, row_count)",
    )
    return shares_df.drop("all_rows")


def calibration_bins(
    scores_df: DataFrame, group_cols: Sequence[str], bins: int = 10
) -> DataFrame:
    """Compute mean score and positive rate per equal-width bin. Out-of-range scores go in the first or last bin."""
    return aggregate_by(
        with_expressions(
            scores_df,
            bin_no=f"least(greatest({grid_index('score', bins)}, 0), {bins - 1})",
        ),
        [*group_cols, "bin_no"],
        row_count="count(*)",
        positives="count_if(label = 1)",
        mean_score="avg(score)",
        positive_rate="avg(label)",
    )


def _count_at(count_col: str, condition: str) -> str:
    """Build a SQL aggregate for the cumulative count at the lowest threshold that satisfies `condition`."""
    return f"max(IF({condition}, {count_col}, 0))"


def _aggregate_operating_points(
    curve_df: DataFrame,
    group_cols: Sequence[str],
    floors: Sequence[float],
    agg_exprs: dict[str, str],
) -> DataFrame:
    """Aggregate a curve with `agg_exprs` and add a `points` array with one operating point per floor."""
    # Precision is not monotonic, so every point must be checked. Counts only increase as the
    # threshold decreases, so their maxima correspond to the lowest qualifying threshold.
    conditions = {
        f"_at_floor_{index}": f"try_divide(true_positives, flagged) >= {double(floor)}"
        for index, floor in enumerate(floors)
    }
    lowest_point_exprs = {
        name: f"""struct(min(IF({condition}, threshold, NULL)) AS threshold,
        {_count_at("flagged", condition)} AS flagged, {_count_at("true_positives", condition)} AS true_positives)"""
        for name, condition in (conditions | {"_at_one": "threshold >= 1D"}).items()
    }
    aggregated_df = aggregate_by(
        curve_df, group_cols, **agg_exprs, **lowest_point_exprs
    )
    return with_expressions(
        aggregated_df, points=array(map(_operating_point, floors, conditions))
    ).drop(*lowest_point_exprs)


def _operating_point(floor: float, lowest: str) -> str:
    reported_point = f"IF({lowest}.threshold IS NULL, _at_one, {lowest})"
    return f"""struct(
        {double(floor)} AS precision_floor,
        {lowest}.threshold IS NOT NULL AS reachable,
        nvl({lowest}.threshold, 1D) AS threshold,
        nvl(try_divide({lowest}.true_positives, {lowest}.flagged), 1D) AS precision,
        {safe_divide(f"{lowest}.true_positives", "positives")} AS recall,
        {reported_point}.flagged / row_count AS predicted_positive_rate,
        {reported_point}.flagged AS flagged,
        {reported_point}.true_positives AS true_positives)"""

"""Approximate ranking metrics and thresholds in two scans, without shuffling the scores.

The first scan builds a quantile sketch of each group's positive-class scores. The second computes exact
row counts at and between those quantiles. The result is a coarse curve of exact points, where recall
changes by at most `MAX_RECALL_GAP` between adjacent points unless the scores there are tied. Quantiles
adapt to the data, so small groups and tied or tightly clustered scores need no special handling.

On that curve, the ROC AUC error is at most half the gap. The average precision error is at most the gap
times 1 + ln(positives * negatives) / 4, which stays under 0.003 for up to a trillion rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegate.functions.sql import array_constant, double, quoted
from pulsegate.operators.curves import LABEL_COUNTS, small_threshold_curve
from pulsegate.operators.lookup import Lookup
from pulsegate.operators.metrics import operating_points
from pulsegate.operators.ordering import with_search_position
from pulsegate.operators.shaping import with_expressions, aggregate_by
from pulsegate.sources.storage import materialize

QUANTILES = 8190
SKETCH_ACCURACY = 32768
MAX_RECALL_GAP = 1 / QUANTILES + 2 / SKETCH_ACCURACY

# Maximum shortfall of an approximate threshold against the precision floor and the optimal recall.
PRECISION_TOLERANCE = 0.005
RECALL_TOLERANCE = 0.01


def approx_threshold_curve(
    scores_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Build a threshold curve with at most `2 * QUANTILES + 3` exact points per group."""
    probabilities = array_constant(
        [i / QUANTILES for i in range(QUANTILES + 1)], "double"
    )
    quantiles = F.array_distinct(
        F.percentile_approx("score", probabilities, SKETCH_ACCURACY)
    )
    positives_df = scores_df.filter("label = 1").coalesce(
        scores_df.sparkSession.sparkContext.defaultParallelism
    )
    quantile_lookup = Lookup(
        materialize(positives_df.groupBy(*group_cols).agg(quantiles.alias("marks"))),
        group_cols,
    )
    indexed_df = with_search_position(
        quantile_lookup.attach(scores_df),
        "passed",
        "score",
        F.col("marks"),
        QUANTILES + 1,
    )
    binned_df = with_expressions(
        indexed_df, cell="2 * passed - int(get(marks, passed - 1) <=> score)"
    )
    histogram_df = aggregate_by(
        binned_df, [*group_cols, "cell"], score="min(score)", **LABEL_COUNTS
    )
    return small_threshold_curve(histogram_df.drop("cell"), group_cols)


def approx_best_thresholds(
    scores_df: DataFrame, group_cols: Sequence[str], precision_floor: float
) -> DataFrame:
    """Find a threshold per group whose exact recall is within `RECALL_TOLERANCE` of the optimum at the precision floor.

    Use a point on the coarse curve that meets the floor if it is provably within tolerance. Otherwise
    the optimal threshold may lie between two points, so relax the floor by `PRECISION_TOLERANCE`.
    """
    points_df = operating_points(
        approx_threshold_curve(scores_df, group_cols),
        group_cols,
        [precision_floor, round(precision_floor - PRECISION_TOLERANCE, 12)],
    )
    point_expr = "struct(reachable AS found, threshold, precision, recall)"
    candidates_df = aggregate_by(
        points_df,
        [*group_cols, "row_count"],
        strict=f"max_by({point_expr}, precision_floor)",
        eased=f"min_by({point_expr}, precision_floor)",
    )
    is_within_tolerance = (
        f"strict.recall >= eased.recall - {double(RECALL_TOLERANCE - MAX_RECALL_GAP)}"
    )
    selected_df = with_expressions(
        candidates_df, chosen=f"IF({is_within_tolerance}, strict, eased)"
    )
    return selected_df.selectExpr(*map(quoted, group_cols), "row_count", "chosen.*")

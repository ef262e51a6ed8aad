"""Compute threshold curves from labelled scores.

`groups` lists the non-null key columns that identify a classifier; all groups are processed in one job.
Input scores are read from the `label` and `score` columns.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsegate.functions.numbers import grid_index, is_finite, safe_divide
from pulsegate.functions.sql import double, quoted
from pulsegate.operators.lookup import Lookup
from pulsegate.operators.ordering import Ordering, range_boundaries, with_range_no
from pulsegate.operators.shaping import with_expressions, aggregate_by
from pulsegate.sources.storage import materialize

IS_USABLE = f"label IN (0, 1) AND {is_finite('score')}"
LABEL_COUNTS = {"tied_rows": "count(*)", "tied_positives": "count_if(label = 1)"}
TIED_COUNTS = tuple(LABEL_COUNTS)

# Below this row count, a full shuffle is faster than the extra pass needed for pruning.
MIN_ROWS_TO_PRUNE = 4_000_000

_CURVE_NAMES = {
    "score": "threshold",
    "running_tied_rows": "flagged",
    "running_tied_positives": "true_positives",
    "total_tied_rows": "row_count",
    "total_tied_positives": "positives",
}


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Return the rows with a label of 0 or 1 and a finite score."""
    return scores.filter(IS_USABLE)


def count_invalid_scores(scores: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Count the rows `filter_valid_scores` drops per group: invalid labels, then invalid scores among the rest."""
    return aggregate_by(
        scores,
        groups,
        all_rows="count(*)",
        bad_label="count(*) - count_if(label IN (0, 1))",
        bad_score=f"count_if(label IN (0, 1)) - count_if({IS_USABLE})",
    )


def score_histogram(scores: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Return one row per group and distinct score, with its `tied_rows` and `tied_positives` counts.

    Pre-aggregated input may provide these two columns instead of `label`.
    """
    if set(TIED_COUNTS) <= set(scores.columns):
        return aggregate_by(
            scores, [*groups, "score"], **{name: f"sum({name})" for name in TIED_COUNTS}
        )
    return aggregate_by(scores, [*groups, "score"], **LABEL_COUNTS)


def threshold_curve(
    scores: DataFrame, groups: Sequence[str], borders: Sequence[float] | None = None
) -> DataFrame:
    """Compute cumulative counts using every distinct score as a `threshold`.

    Extends the score histogram with the `flagged` rows and `true_positives` at or above the threshold,
    and the group's `row_count` and `positives`. The scores are sampled first for range partitioning.
    If they are expensive to compute, materialize them or pass their `range_boundaries` as `borders`.
    """
    return _with_cumulative_counts(
        score_histogram(scores, groups),
        _descending_score_order(scores, groups, borders),
    )


def pruned_threshold_curve(
    scores: DataFrame,
    groups: Sequence[str],
    floors: Sequence[float],
    thresholds: Sequence[float] = (),
) -> DataFrame:
    """Compute a partial threshold curve that is exact at each precision floor's operating point and at `thresholds`.

    A first scan counts rows per score range. A range can contain a better threshold only if no threshold
    at or below its lower bound meets the floor, but its best-case precision (counting its positives and
    none of its negatives) does. Only these candidate ranges, usually a few, are shuffled by individual
    score. AUC computed from this curve is not exact.
    """
    row_count = _validate_and_count(scores, groups)
    borders = range_boundaries(scores, "score", row_count)
    if row_count < MIN_ROWS_TO_PRUNE:
        return threshold_curve(scores, groups, borders)
    borders = sorted({*borders, *thresholds, 1.0})
    range_keys = [*groups, "range_no"]
    bucketed = with_range_no(scores, "range_no", "score", borders)
    range_curve = small_threshold_curve(
        aggregate_by(bucketed, range_keys, score="min(score)", **LABEL_COUNTS), groups
    )
    asc_window = Window.partitionBy(*groups).orderBy("threshold")
    with_max_precision = range_curve.withColumn(
        "proven", F.max(F.col("true_positives") / F.col("flagged")).over(asc_window)
    )
    precision_bound = safe_divide(
        "true_positives", "flagged - tied_rows + tied_positives"
    )
    is_candidate = " OR ".join(
        f"proven < {floor} AND {precision_bound} >= {floor}"
        for floor in map(double, floors)
    )
    ranges = materialize(with_expressions(with_max_precision, is_open=is_candidate))
    pruned_ranges = ranges.filter("NOT is_open").selectExpr(
        *map(quoted, groups), "threshold AS score", *TIED_COUNTS
    )
    candidate_scores = Lookup(
        ranges.filter("is_open").select(range_keys), range_keys
    ).attach(bucketed, "semi")
    histogram = score_histogram(candidate_scores, groups).union(pruned_ranges)
    return _with_cumulative_counts(
        histogram, Ordering(groups, "score", borders, descending=True)
    )


def small_threshold_curve(histogram: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute the threshold curve of a score histogram known to have few rows per group."""
    return _with_cumulative_counts(
        histogram, Ordering(groups, "score", borders=[], descending=True)
    )


def with_rates(curve: DataFrame) -> DataFrame:
    """Add `false_positives`, `precision`, `recall` and `fpr`; a rate is null if its class has no rows."""
    return with_expressions(
        curve,
        false_positives="flagged - true_positives",
        precision="true_positives / flagged",
        recall="try_divide(true_positives, positives)",
        fpr="try_divide(flagged - true_positives, row_count - positives)",
    )


def precision_recall_points(curve: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Return the full precision-recall curve."""
    return with_rates(curve).select(
        *groups,
        "threshold",
        *TIED_COUNTS,
        "flagged",
        "true_positives",
        "precision",
        "recall",
    )


def roc_points(scores: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Return the ROC curve, including the origin and dropping intermediate points in runs of equal steps."""
    ordering = _descending_score_order(scores, groups)
    steps = ordering.with_neighbours(
        ordering.arrange(score_histogram(scores, groups)), TIED_COUNTS
    )
    is_intermediate = (
        "tied_rows <=> next_tied_rows AND tied_positives <=> next_tied_positives"
    )
    with_keep_flag = with_expressions(
        steps, kept=f"CAST(is_first OR NOT ({is_intermediate}) AS INT)"
    )
    corners = ordering.running_totals(with_keep_flag, [*TIED_COUNTS, "kept"]).filter(
        "kept = 1"
    )
    # Add the origin by duplicating the first corner and multiplying its counts by zero.
    points = corners.selectExpr(
        "*", "explode(IF(is_first, array(0, 1), array(1))) AS is_corner"
    )
    return with_rates(points.withColumnsRenamed(_CURVE_NAMES)).selectExpr(
        *map(quoted, groups),
        "running_kept * is_corner AS point_no",
        "IF(is_corner = 1, threshold, NULL) AS threshold",
        "true_positives * is_corner AS true_positives",
        "false_positives * is_corner AS false_positives",
        "recall * is_corner AS tpr",
        "fpr * is_corner AS fpr",
    )


def downsample_curve(
    curve: DataFrame, groups: Sequence[str], resolution: int = 200
) -> DataFrame:
    """Downsample a curve to its endpoints and the points where recall or fpr crosses a multiple of 1 / resolution.

    At most `2 * resolution + 1` of the original points are retained, and every dropped point is less
    than 1 / resolution from a retained one in both rates.
    """

    def crosses_gridline(cumulative: str, increment: str, total: str) -> str:
        to_grid_index = f"* {resolution} DIV greatest({total}, 1)"
        return f"({cumulative} - {increment}) {to_grid_index} < {cumulative} {to_grid_index}"

    downsampled = with_rates(curve).filter(
        f"""flagged IN (tied_rows, row_count)
        OR {crosses_gridline("true_positives", "tied_positives", "positives")}
        OR {crosses_gridline("false_positives", "(tied_rows - tied_positives)", "row_count - positives")}"""
    )
    return downsampled.select(
        *groups,
        "threshold",
        "true_positives",
        "false_positives",
        "precision",
        "recall",
        "fpr",
    )


def grid_histogram(scores: DataFrame, groups: Sequence[str], steps: int) -> DataFrame:
    """Count scores bucketed by the highest threshold k / steps that they meet. Supports streaming input."""
    bucketed = with_expressions(scores, step=grid_index("score", steps))
    return aggregate_by(bucketed, [*groups, "step"], **LABEL_COUNTS)


def grid_curve(histogram: DataFrame, groups: Sequence[str], steps: int) -> DataFrame:
    """Expand a grid histogram into one point per `step_no` from 0 to `steps`, including empty buckets.

    Each group has at most `steps + 2` histogram rows, so a plain window function is sufficient.
    """
    desc_window = Window.partitionBy(*groups).orderBy(F.desc("step"))
    unbounded_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative = histogram.withColumns(
        {
            "flagged": F.sum("tied_rows").over(desc_window),
            "true_positives": F.sum("tied_positives").over(desc_window),
            "row_count": F.sum("tied_rows").over(unbounded_window),
            "positives": F.sum("tied_positives").over(unbounded_window),
            "step_below": F.lead("step", default=-2).over(desc_window),
            "step_above": F.lag("step").over(desc_window),
        }
    )
    exploded = with_expressions(
        cumulative,
        step_no=f"explode(sequence(step_below + 1, IF(step_above IS NULL, {steps}, step)))",
    )
    points = with_expressions(
        exploded.filter("step_no >= 0"),
        threshold=f"step_no / {steps}D",
        flagged="IF(step_no <= step, flagged, 0)",
        true_positives="IF(step_no <= step, true_positives, 0)",
    )
    return points.select(
        *groups,
        "step_no",
        "threshold",
        "flagged",
        "true_positives",
        "row_count",
        "positives",
    )


def sweep_points(
    scores: DataFrame, groups: Sequence[str], steps: int = 100
) -> DataFrame:
    """Compute precision, recall and predicted positive rate over a uniform threshold grid from 0 to 1."""
    points = with_expressions(
        grid_curve(grid_histogram(scores, groups, steps), groups, steps),
        precision=safe_divide("true_positives", "flagged"),
        recall=safe_divide("true_positives", "positives"),
        predicted_positive_rate=safe_divide("flagged", "row_count"),
    )
    return points.drop("row_count", "positives")


def _validate_and_count(scores: DataFrame, groups: Sequence[str]) -> int:
    """Return the row count, raising `ValueError` if any group column present in `scores` contains nulls."""
    group_columns = [name for name in groups if name in scores.columns]
    row_count, *non_null_counts = scores.selectExpr(
        "count(*)", *(f"count({quoted(name)})" for name in group_columns)
    ).first()
    columns_with_nulls = [
        name
        for name, count in zip(group_columns, non_null_counts, strict=True)
        if count < row_count
    ]
    if columns_with_nulls:
        raise ValueError(
            f"Scores cannot be grouped by null; fill in or drop the nulls of {', '.join(columns_with_nulls)}."
        )
    return row_count


def _descending_score_order(
    scores: DataFrame, groups: Sequence[str], borders: Sequence[float] | None = None
) -> Ordering:
    if borders is None:
        borders = range_boundaries(scores, "score", _validate_and_count(scores, groups))
    return Ordering(groups, "score", borders, descending=True)


def _with_cumulative_counts(histogram: DataFrame, ordering: Ordering) -> DataFrame:
    points = ordering.running_totals(ordering.arrange(histogram), TIED_COUNTS)
    return points.withColumnsRenamed(_CURVE_NAMES).drop("_range")

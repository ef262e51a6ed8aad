"""Bootstrap intervals for ROC AUC and for recall at a precision floor.

No row is copied per replicate. Redrawing a group's rows is one multinomial draw, and that can be
made in two steps: first how many draws fall in each stretch of the group's curve, then where they
fall inside the stretch. Stretches are resampled in separate tasks, so a large group is spread over
the cluster. They are cut by exact counts and seeded by name, so partitioning changes nothing.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from pulsegate.functions.sql import array, double, quoted, string
from pulsegate.operators.curves import threshold_curve
from pulsegate.operators.metrics import metrics_report, recall_name
from pulsegate.operators.shaping import with_expressions, aggregate_by
from pulsegate.policy import PRECISION_FLOOR, SEED
from pulsegate.session import ship_package, num_shuffle_partitions
from pulsegate.sources.storage import materialize

REPLICATES = 500
MIN_CLASS_ROWS = 10
MIN_STRETCH_ROWS = 4096
MAX_STRETCHES = 8192

# The most counts that a task draws at a time.
_DRAW_BUDGET = 250_000

_STRETCH = ("group_key", "stretch")
_DRAWS_SCHEMA = (
    "group_key BIGINT, stretch BIGINT, drawn ARRAY<BIGINT>, drawn_above ARRAY<BIGINT>"
)
_TALLY_SCHEMA = "group_key BIGINT, replicate INT, positives BIGINT, negatives BIGINT, wins DOUBLE, caught BIGINT"


def compute_confidence_intervals(
    scores: DataFrame,
    groups: Sequence[str],
    floor: float = PRECISION_FLOOR,
    confidence: float = 0.95,
    replicates: int = REPLICATES,
    seed: int = SEED,
) -> DataFrame:
    """Two rows per group with enough of each class: `metric_name`, exact `estimate` and percentile bounds."""
    curve = materialize(
        with_expressions(
            threshold_curve(scores, groups).where(
                f"least(positives, row_count - positives) >= {MIN_CLASS_ROWS}"
            ),
            group_key=f"xxhash64({', '.join([str(seed), *map(quoted, groups)])})",
            stretch=f"(flagged - tied_rows) DIV greatest({MIN_STRETCH_ROWS}, row_count DIV {MAX_STRETCHES} + 1)",
        )
    )
    recall = recall_name(floor)
    tails = array(double(0.5 + side * confidence / 2) for side in (-1, 1))
    bounds = aggregate_by(
        _compute_replicate_counts(curve, floor, replicates).where(
            "positives > 0 AND negatives > 0"
        ),
        ["group_key"],
        recall_bounds=f"percentile(caught / positives, {tails})",
        area_bounds=f"percentile(wins / positives / negatives, {tails})",
    )
    return (
        metrics_report(curve, [*groups, "group_key"], [floor])
        .join(bounds, "group_key")
        .selectExpr(
            *map(quoted, groups),
            f"""stack(2, {string(recall)}, {recall}, recall_bounds[0], recall_bounds[1],
            'roc_auc', roc_auc, area_bounds[0], area_bounds[1]) AS (metric_name, estimate, low_bound, high_bound)""",
        )
    )


def _compute_replicate_counts(
    curve: DataFrame, floor: float, replicates: int
) -> DataFrame:
    """Per group and replicate: class sizes, pairs that the positive wins, and positives caught at the floor."""
    ship_package(curve.sparkSession)
    points = curve.selectExpr(
        *_STRETCH,
        "flagged",
        "tied_positives AS ones",
        "tied_rows - tied_positives AS zeros",
    )
    draws = (
        aggregate_by(points, _STRETCH, ones="sum(ones)", zeros="sum(zeros)")
        .groupBy("group_key")
        .applyInPandas(
            lambda stretches: _allocate_segment_draws(stretches, replicates),
            _DRAWS_SCHEMA,
        )
    )
    # The work is large for its bytes, so the number of tasks is fixed instead of left to coalescing.
    tasks = num_shuffle_partitions(curve.sparkSession)
    points, draws = (
        table.repartition(tasks, *_STRETCH).groupBy(*_STRETCH)
        for table in (points, draws)
    )
    tallies = points.cogroup(draws).applyInPandas(
        lambda own_points, own_draws: _resample_segment(own_points, own_draws, floor),
        _TALLY_SCHEMA,
    )
    return aggregate_by(
        tallies,
        ["group_key", "replicate"],
        positives="sum(positives)",
        negatives="sum(negatives)",
        wins="sum(wins)",
        caught="max(caught)",
    )


def _allocate_segment_draws(stretches: pd.DataFrame, replicates: int) -> pd.DataFrame:
    """Share one group's draws out among its stretches and the two classes."""
    stretches = stretches.sort_values("stretch")
    counts = stretches[["ones", "zeros"]].to_numpy()
    random = _create_rng(stretches["group_key"].iloc[0], -1)
    drawn = random.multinomial(
        counts.sum(), counts.ravel() / counts.sum(), size=replicates
    )
    drawn = drawn.T.reshape(len(stretches), 2 * replicates)
    return stretches[list(_STRETCH)].assign(
        drawn=list(drawn), drawn_above=list(drawn.cumsum(axis=0) - drawn)
    )


def _resample_segment(
    points: pd.DataFrame, draws: pd.DataFrame, floor: float
) -> pd.DataFrame:
    """Place one stretch's draws on its scores and tally every replicate."""
    group_key, stretch, drawn, drawn_above = draws.iloc[0]
    drawn, drawn_above = drawn.reshape(2, -1), drawn_above.reshape(2, -1, 1)
    counts = _merge_single_class_runs(
        points.sort_values("flagged")[["ones", "zeros"]].to_numpy()
    )
    random = _create_rng(group_key, stretch)
    replicates = drawn.shape[1]
    wins = np.empty(replicates)
    caught = np.empty(replicates, np.int64)
    at_once = max(1, _DRAW_BUDGET // len(counts))
    for start in range(0, replicates, at_once):
        some = slice(start, start + at_once)
        ones, zeros = (
            _sample_multinomial(random, drawn[side, some], counts[:, side])
            for side in (0, 1)
        )
        true_positives = drawn_above[0, some] + ones.cumsum(axis=1)
        flagged = true_positives + drawn_above[1, some] + zeros.cumsum(axis=1)
        wins[some] = (zeros * (true_positives - ones / 2)).sum(axis=1)
        caught[some] = (
            true_positives * (true_positives / np.maximum(flagged, 1) >= floor)
        ).max(axis=1)
    return pd.DataFrame(
        {
            "group_key": group_key,
            "replicate": np.arange(replicates, dtype=np.int32),
            "positives": drawn[0],
            "negatives": drawn[1],
            "wins": wins,
            "caught": caught,
        }
    )


def _merge_single_class_runs(counts: np.ndarray) -> np.ndarray:
    """Join neighbouring scores that hold one and the same class; neither metric can tell them apart."""
    classes = counts > 0
    starts_run = np.r_[True, (classes[1:] != classes[:-1]).any(axis=1)] | classes.all(
        axis=1
    )
    return np.add.reduceat(counts, np.flatnonzero(starts_run))


def _sample_multinomial(
    random: np.random.Generator, totals: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """For each total, that many draws spread over the places in proportion to their counts."""
    placed = np.zeros((len(totals), len(counts)), np.int64)
    held = np.flatnonzero(counts)
    if held.size:
        placed[:, held] = random.multinomial(totals, counts[held] / counts.sum())
    return placed


def _create_rng(*name: int) -> np.random.Generator:
    return np.random.default_rng([int(part) % 2**64 for part in name])

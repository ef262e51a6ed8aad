"""Calibration of scores to absolute risks by isotonic regression.

The pool adjacent violators algorithm (PAVA) gives the same steps regardless of merge order. Each task
therefore pools its own score range, and only the few remaining pools are shuffled for a final pass.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegate.operators.curves import score_histogram
from pulsegate.operators.lookup import Lookup
from pulsegate.operators.ordering import (
    range_boundaries,
    with_range_no,
    with_search_position,
)
from pulsegate.operators.shaping import with_expressions, aggregate_by
from pulsegate.session import ship_package

_POOL_SCHEMA = (
    "run_id BIGINT, range_no INT, score DOUBLE, tied_rows BIGINT, tied_positives BIGINT"
)


def fit_isotonic_steps(scores: DataFrame) -> DataFrame:
    """Fit a least-squares, non-decreasing step function from score to risk for each `run_id`.

    Returns one row per distinct `risk`, with the step's `lowest_score` and `row_count`.
    """
    ship_package(scores.sparkSession)
    binned_df = with_range_no(
        score_histogram(scores, ["run_id"]),
        "range_no",
        "score",
        range_boundaries(scores, "score"),
    )
    # The pools in a range have distinct fractions as rates, so n rows yield fewer than n ** (2/3) pools.
    pools_df = _pool_adjacent_violators(
        with_expressions(_pool_adjacent_violators(binned_df), range_no="0")
    )
    steps_df = with_expressions(pools_df, risk="tied_positives / tied_rows")
    return steps_df.selectExpr(
        "run_id", "score AS lowest_score", "tied_rows AS row_count", "risk"
    )


def with_calibrated_risk(scores: DataFrame, steps: DataFrame) -> DataFrame:
    """Add the `risk` of the last step at or below each `score`, defaulting to the first. Drop runs without steps."""
    run_steps_df = aggregate_by(
        steps, ["run_id"], steps="sort_array(collect_list(struct(lowest_score, risk)))"
    )
    mapping_df = run_steps_df.selectExpr(
        "run_id", "steps.lowest_score AS _borders", "steps.risk AS _risks"
    )
    joined_df = Lookup(mapping_df, ["run_id"]).attach(scores, "inner")
    indexed_df = with_search_position(
        joined_df, "_step", "score", F.col("_borders"), steps.count()
    )
    return with_expressions(indexed_df, risk="_risks[greatest(_step - 1, 0)]").drop(
        "_borders", "_risks", "_step"
    )


def _pool_adjacent_violators(pools: DataFrame) -> DataFrame:
    sorted_df = pools.repartition("run_id", "range_no").sortWithinPartitions(
        "run_id", "range_no", "score"
    )
    return sorted_df.select(
        "run_id", "range_no", "score", "tied_rows", "tied_positives"
    ).mapInArrow(_pool_partition, _POOL_SCHEMA)


def _pool_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    merged_pools = []
    for batch in batches:
        merged_pools = [_merge_violators(pa.concat_batches([*merged_pools, batch]))]
    yield from merged_pools


def _merge_violators(pools: pa.RecordBatch) -> pa.RecordBatch:
    run_id, range_no, score, row_counts, positives = (
        column.to_numpy() for column in pools.columns
    )
    while True:
        is_boundary = (
            (run_id[1:] != run_id[:-1])
            | (range_no[1:] != range_no[:-1])
            | (np.diff(positives / row_counts) > 0)
        )
        if is_boundary.all():
            return pa.record_batch(
                [run_id, range_no, score, row_counts, positives], schema=pools.schema
            )
        starts = np.flatnonzero(np.append(True, is_boundary))
        run_id = run_id[starts]
        range_no = range_no[starts]
        score = score[starts]
        row_counts = np.add.reduceat(row_counts, starts)
        positives = np.add.reduceat(positives, starts)

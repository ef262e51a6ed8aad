"""Pairwise agreement between runs' flags on the patients they have in common.

To avoid a self-join on the scores, each task builds binary patient-by-run matrices and
multiplies them to get the counts for all pairs of runs at once.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pulsegate.functions.decisions import is_flagged
from pulsegate.functions.sql import array
from pulsegate.operators.shaping import aggregate_by
from pulsegate.session import ship_package

PAIR_COUNTS = (
    "shared_patients",
    "both_flag",
    "only_a",
    "only_b",
    "neither_flags",
    "cases_only_a",
    "cases_only_b",
)

_COLUMNS = ("run_a", "run_b", *PAIR_COUNTS)


def compute_flag_agreement(scores: DataFrame, threshold: float) -> DataFrame:
    """Return `PAIR_COUNTS` for each pair of runs that share a patient, using each patient's latest score per run."""
    ship_package(scores.sparkSession)
    # Safe to collect: the list of runs is far smaller than the pairwise result.
    runs = sorted(run_id for (run_id,) in scores.select("run_id").distinct().collect())
    latest_exprs = {
        f"run_{index}": f"max(struct(scored_at, score, label)) FILTER (WHERE run_id = {run_id}L)"
        for index, run_id in enumerate(runs)
    }
    patients_df = aggregate_by(
        scores, ["patient_id"], score_count="count(*)", **latest_exprs
    )
    codes_expr = array(
        f"nvl(int({is_flagged(f'{run_col}.score', threshold)}) + 2 * {run_col}.label, -1)"
        for run_col in latest_exprs
    )
    counts_df = patients_df.selectExpr(
        f"CAST({codes_expr} AS ARRAY<TINYINT>) AS verdicts"
    ).mapInArrow(
        partial(_OUTPUT_COLUMNS, np.array(runs)),
        ", ".join(f"{name} BIGINT" for name in _COLUMNS),
    )
    return aggregate_by(
        counts_df, ["run_a", "run_b"], **{name: f"sum({name})" for name in PAIR_COUNTS}
    )


def _OUTPUT_COLUMNS(
    runs: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's pairwise counts from one code per patient and run: `flag + 2 * label`, or -1 if unscored."""
    for batch in batches:
        code_matrix = batch["verdicts"].flatten().to_numpy().reshape(-1, len(runs))
        flagged, unflagged, true_pos, false_neg = (
            1.0 * np.isin(code_matrix, codes) for codes in ([1, 3], [0, 2], [3], [2])
        )
        both = flagged.T @ flagged
        only_a = flagged.T @ unflagged
        neither = unflagged.T @ unflagged
        cases_only_a = true_pos.T @ false_neg
        shared = both + only_a + only_a.T + neither
        a, b = np.nonzero(np.triu(shared, k=1))
        count_matrices = (
            shared,
            both,
            only_a,
            only_a.T,
            neither,
            cases_only_a,
            cases_only_a.T,
        )
        yield pa.record_batch(
            [
                runs[a],
                runs[b],
                *(matrix[a, b].astype(np.int64) for matrix in count_matrices),
            ],
            list(_COLUMNS),
        )

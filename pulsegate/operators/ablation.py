"""Feature ablation: how screening degrades when one form input is missing."""

from pyspark.sql import DataFrame

from pulsegate.fields import INPUT_COLUMNS, LABEL, BLOOD_PRESSURE, PRESSURE_FEATURES
from pulsegate.functions.sql import string_literals
from pulsegate.operators.curves import LABEL_COUNTS
from pulsegate.operators.metrics import with_decision_metrics
from pulsegate.operators.ordering import range_boundaries, with_range_no
from pulsegate.operators.packed_ranking import coarser_borders, packed_metrics
from pulsegate.operators.patients import filter_labelled
from pulsegate.operators.scoring import SingleScorer
from pulsegate.operators.serving import screen_patients, with_decision
from pulsegate.operators.shaping import (
    with_expressions,
    ensure_parallelism,
    aggregate_by,
)
from pulsegate.policy import PRECISION_FLOOR, SEED, SELECTION_METRIC
from pulsegate.sources.storage import stored

ABLATED_FIELDS = ("none", *INPUT_COLUMNS)

_ABLATED_FEATURE_SETS = [
    (),
    *(
        PRESSURE_FEATURES if name == BLOOD_PRESSURE else (name,)
        for name in INPUT_COLUMNS
    ),
]
_CHANGE_AGGREGATES = {
    "total_change": "sum(abs(score - full_score))",
    "newly_flagged": "count_if(is_high_risk AND NOT was_high_risk)",
    "no_longer_flagged": "count_if(was_high_risk AND NOT is_high_risk)",
    "flagged": "count_if(is_high_risk)",
    "true_positives": "count_if(is_high_risk AND label = 1)",
}


def compute_ablation_effects(patients: DataFrame, scorer: SingleScorer) -> DataFrame:
    """Compute, per `field_name`, how labelled patients' scores, flags and metrics change when that input is null.

    Each patient is scored once per input within the task that reads the row. The first pass aggregates counts per
    score range, and the second shuffles packed scores for ranking; rescoring is cheaper than persisting the scores.
    """
    labelled_df = filter_labelled(patients).select(*INPUT_COLUMNS, LABEL)

    def sample_scores(df: DataFrame) -> DataFrame:
        return (
            _score_ablations(df, scorer)
            .select("score")
            .sample(1 / len(ABLATED_FIELDS), SEED)
            .filter("NOT isnan(score)")
        )

    patient_count = labelled_df.count()
    boundaries = coarser_borders(
        range_boundaries(labelled_df, "score", patient_count, sample_scores),
        patient_count,
    )
    rescored_df = _score_ablations(ensure_parallelism(labelled_df), scorer)
    binned_df = with_range_no(rescored_df, "range_no", "score", boundaries)
    counts_df = stored(
        aggregate_by(
            binned_df, ["field_no", "range_no"], **LABEL_COUNTS, **_CHANGE_AGGREGATES
        )
    )

    sum_exprs = {name: f"sum({name})" for name in _CHANGE_AGGREGATES}
    changes_df = with_decision_metrics(
        aggregate_by(
            counts_df,
            ["field_no"],
            row_count="sum(tied_rows)",
            positives="sum(tied_positives)",
            **sum_exprs,
        )
    )
    metrics_df = packed_metrics(
        rescored_df, counts_df, "field_no", boundaries, PRECISION_FLOOR
    )
    fields_df = patients.sparkSession.range(
        len(ABLATED_FIELDS), numPartitions=1
    ).selectExpr("int(id) AS field_no")
    return fields_df.join(
        changes_df.join(metrics_df, "field_no"), "field_no", "left"
    ).selectExpr(
        f"array({string_literals(ABLATED_FIELDS)})[field_no] AS field_name",
        "nvl(row_count, 0) AS patient_count",
        "total_change / row_count AS mean_abs_change",
        *(
            f"nvl({name}, 0) AS {name}"
            for name in ("newly_flagged", "no_longer_flagged", "precision", "recall")
        ),
        "roc_auc",
        SELECTION_METRIC,
    )


def _score_ablations(patients: DataFrame, scorer: SingleScorer) -> DataFrame:
    """Return one row per patient and `field_no`, with the ablated `score` and flag and their all-inputs baseline."""
    baseline_df = screen_patients(patients, scorer).selectExpr(
        *INPUT_COLUMNS,
        *PRESSURE_FEATURES,
        f"{LABEL} AS label",
        "risk_score AS full_score",
        "is_high_risk AS was_high_risk",
    )
    ablated_df = with_expressions(
        with_decision(
            scorer.score_without(baseline_df, _ABLATED_FEATURE_SETS, "field_no")
        ),
        score="risk_score",
    )
    return ablated_df.select(
        "field_no", "label", "score", "is_high_risk", "full_score", "was_high_risk"
    )

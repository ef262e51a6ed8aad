"""Evaluation of saved models on labelled patients, on past submissions and against later outcomes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegate.fields import INPUT_COLUMNS, LABEL, NUMERIC_FEATURES
from pulsegate.functions.decisions import risk_band
from pulsegate.functions.sql import array_constant
from pulsegate.operators.coefficients import select_numeric_terms
from pulsegate.operators.curves import threshold_curve
from pulsegate.operators.lookup import Lookup, iter_chunks
from pulsegate.operators.metrics import (
    AREAS,
    CONFUSION_COUNTS,
    metrics_report,
    with_decision_metrics,
)
from pulsegate.operators.ordering import range_boundaries
from pulsegate.operators.patients import (
    filter_labelled,
    with_blood_pressure,
    with_serving_blood_pressure,
)
from pulsegate.operators.registry import ModelRegistry
from pulsegate.operators.scoring import Scorer
from pulsegate.operators.shaping import (
    with_expressions,
    latest_per_key,
    ensure_parallelism,
    aggregate_by,
    union_all,
)
from pulsegate.operators.submissions import complete_records, select_deduplicated
from pulsegate.sources.storage import materialize

# A backtest scores every patient once per model, for at most this many models per pass.
MODELS_PER_PASS = 1000


def backtest(patients: DataFrame, scorer: Scorer) -> DataFrame:
    """Evaluate every model on all labelled patients, at its own threshold and precision floor."""
    models_df = scorer.models.table.select("model_id", "threshold", "precision_floor")
    labelled_df = filter_labelled(patients).select(*INPUT_COLUMNS, LABEL)
    model_batches = (
        [model_id for (model_id,) in chunk]
        for chunk in iter_chunks(models_df.select("model_id"), MODELS_PER_PASS)
    )
    curve_df = union_all(
        _compute_model_curves(labelled_df, scorer, model_ids)
        for model_ids in model_batches
    )
    threshold_lookup = Lookup(
        models_df.selectExpr("model_id", "threshold AS frozen"), ["model_id"]
    )
    metrics_df = metrics_report(
        threshold_lookup.attach(curve_df), ["model_id"], [], "frozen"
    )
    metric_cols = (*CONFUSION_COUNTS, "precision", "recall")
    evaluated_df = models_df.join(metrics_df, "model_id", "left").fillna(0, metric_cols)
    return evaluated_df.selectExpr(
        *models_df.columns,
        *metric_cols,
        "precision >= precision_floor AS floor_met",
        *AREAS,
    )


def count_band_transitions(
    submissions: DataFrame, scorer: Scorer, new_model_id: int
) -> DataFrame:
    """Count how screened submissions would move between risk bands if `new_model_id` scored them all."""
    records_df = with_expressions(
        complete_records(submissions), old_model_id="model_id"
    )
    exploded_df = with_expressions(
        records_df,
        model_id=f"explode(array_distinct(array(old_model_id, {new_model_id}L)))",
    )
    predicates = {"old": "model_id = old_model_id", "new": f"model_id = {new_model_id}"}
    pairs_df = aggregate_by(
        scorer.score(exploded_df),
        ["submission_id", "old_model_id"],
        **{
            f"{prefix}_score": f"max(IF({predicate}, risk_score, NULL))"
            for prefix, predicate in predicates.items()
        },
        **{
            f"{prefix}_threshold": f"max(IF({predicate}, threshold, NULL))"
            for prefix, predicate in predicates.items()
        },
    )
    banded_df = with_expressions(
        pairs_df.filter("old_threshold IS NOT NULL"),
        {
            f"{prefix}_band": risk_band(f"{prefix}_score", f"{prefix}_threshold")
            for prefix in predicates
        },
        new_model_id=f"{new_model_id}L",
    )
    return aggregate_by(
        banded_df,
        ["old_model_id", "old_band", "new_band", "new_model_id"],
        submission_count="count(*)",
        mean_old_score="avg(old_score)",
        mean_new_score="avg(new_score)",
    )


def compute_input_skew(submissions: DataFrame, registry: ModelRegistry) -> DataFrame:
    """Compute the imputation count and the standardised mean and standard deviation per model and numeric feature."""
    scaling_df = materialize(
        select_numeric_terms(registry.terms).join(
            registry.valid_cards(), "model_id", "semi"
        )
    )
    served_df = select_deduplicated(
        with_blood_pressure(complete_records(submissions)),
        "model_id",
        *NUMERIC_FEATURES,
    )
    values_df = served_df.unpivot(
        "model_id", list(NUMERIC_FEATURES), "field_name", "value"
    )
    joined_df = Lookup(scaling_df, ["model_id", "field_name"]).attach(
        values_df, "inner"
    )
    return aggregate_by(
        with_expressions(
            joined_df, standardized="(nvl(value, fill_value) - center) / spread"
        ),
        ["model_id", "field_name"],
        submission_count="count(*)",
        filled_count="count_if(value IS NULL)",
        mean_value="avg(standardized)",
        std_value="stddev_pop(standardized)",
    )


def get_latest_valid_labels(outcomes: DataFrame) -> DataFrame:
    """Return each submission's latest outcome among those with a label of 0 or 1."""
    return latest_per_key(
        outcomes.filter(f"{LABEL} IN (0, 1)"),
        ["submission_id"],
        ["confirmed_at", "outcome_id"],
    )


def compute_monthly_precision(screened: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Evaluate decisions against each submission's latest valid outcome, per model and submission month."""
    dated_df = with_expressions(
        screened, month_start="trunc(date(submitted_at), 'month')"
    )
    # Deduplicating by the id alone lets the join below reuse this shuffle.
    decision_cols = (
        "submission_id",
        "model_id",
        "month_start",
        "precision_floor",
        "is_high_risk",
    )
    decisions_df = dated_df.select(*decision_cols).dropDuplicates(["submission_id"])
    counts_df = aggregate_by(
        decisions_df.join(get_latest_valid_labels(outcomes), "submission_id", "left"),
        ["model_id", "month_start", "precision_floor"],
        scored_count="count(*)",
        all_flagged="count_if(is_high_risk)",
        row_count=f"count({LABEL})",
        positives=f"count_if({LABEL} = 1)",
        flagged=f"count_if(is_high_risk AND {LABEL} IS NOT NULL)",
        true_positives=f"count_if(is_high_risk AND {LABEL} = 1)",
    )
    return with_decision_metrics(counts_df).selectExpr(
        "model_id",
        "month_start",
        "scored_count",
        "all_flagged AS flagged",
        "scored_count - row_count AS without_outcome",
        *CONFUSION_COUNTS,
        "precision",
        "recall",
        "precision >= precision_floor AS floor_met",
    )


def _compute_model_curves(
    records: DataFrame, scorer: Scorer, model_ids: Sequence[int]
) -> DataFrame:
    def explode_by_model(patients: DataFrame) -> DataFrame:
        return with_serving_blood_pressure(patients).withColumn(
            "model_id", F.explode(array_constant(model_ids, "bigint"))
        )

    def score_records(df: DataFrame) -> DataFrame:
        return scorer.score(df).selectExpr(
            "model_id", f"{LABEL} AS label", "risk_score AS score"
        )

    # Score a sample first to estimate the range boundaries, so the full data is scored once and never persisted.
    boundaries = range_boundaries(
        explode_by_model(records),
        "score",
        records.count() * len(model_ids),
        score_records,
    )
    return threshold_curve(
        score_records(explode_by_model(ensure_parallelism(records))),
        ["model_id"],
        boundaries,
    )

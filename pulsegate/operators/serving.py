"""Screen patients and submitted records with saved models."""

from pyspark.sql import DataFrame

from pulsegate.fields import BLOOD_PRESSURE
from pulsegate.functions.decisions import is_flagged, risk_band, risk_percent
from pulsegate.functions.pressure import is_well_formed
from pulsegate.operators.patients import with_geography, with_serving_blood_pressure
from pulsegate.operators.scoring import Scorer, SingleScorer
from pulsegate.operators.shaping import with_expressions
from pulsegate.operators.submissions import (
    complete_records,
    select_deduplicated,
    parse_payloads,
    with_inputs,
)

_RESPONSE_STATUS = "CASE WHEN threshold IS NULL THEN 'no_model' WHEN status = 'ok' THEN 'scored' ELSE status END"


def with_decision(scored_df: DataFrame) -> DataFrame:
    """Derive `threshold_used`, `is_high_risk` and `risk_band` from the score and the model card's threshold."""
    return with_expressions(
        scored_df,
        threshold_used="threshold",
        is_high_risk=is_flagged("risk_score", "threshold"),
        risk_band=risk_band("risk_score", "threshold"),
    )


def screen_patients(patients_df: DataFrame, scorer: Scorer | SingleScorer) -> DataFrame:
    """Score and classify typed patient records."""
    return with_decision(scorer.score(with_serving_blood_pressure(patients_df)))


def screen_submissions(submissions_df: DataFrame, scorer: Scorer) -> DataFrame:
    """Score and classify complete submissions that reference a loadable model."""
    return with_decision(
        scorer.score(complete_records(submissions_df)).filter("threshold IS NOT NULL")
    )


def build_responses(submissions_df: DataFrame, scorer: Scorer) -> DataFrame:
    """Build one response per submission with a score or a failure status. Input values are never included."""
    decisions_df = with_expressions(
        with_decision(scorer.score(with_inputs(parse_payloads(submissions_df)))),
        status=_RESPONSE_STATUS,
    )
    result_cols = (
        "risk_score",
        "is_high_risk",
        "threshold_used",
        "precision_floor",
        "model_name",
    )
    masked_exprs = (
        f"IF(status = 'scored', {name}, NULL) AS {name}" for name in result_cols
    )
    return select_deduplicated(
        decisions_df, "model_id", "status", *masked_exprs, "missing_fields"
    )


def screen_forms(
    submissions_df: DataFrame, scorer: Scorer, countries_df: DataFrame
) -> DataFrame:
    """Score rows using the form's rules: derive geography from the country and warn on malformed blood pressure.

    Rows that cannot be scored have only their IDs and a `status` giving the reason.
    """
    forms_df = with_expressions(
        with_geography(with_inputs(parse_payloads(submissions_df)), countries_df),
        continent="derived_continent",
        hemisphere="derived_hemisphere",
    )
    result_exprs = {
        "risk_score": "risk_score",
        "risk_percent": risk_percent("risk_score"),
        "threshold_used": "threshold_used",
        "risk_band": "risk_band",
        "bp_warning": f"NOT {is_well_formed(BLOOD_PRESSURE)}",
    }
    masked_exprs = (
        f"IF(status = 'scored', {sql}, NULL) AS {name}"
        for name, sql in result_exprs.items()
    )
    decisions_df = with_expressions(
        with_decision(scorer.score(forms_df)), status=_RESPONSE_STATUS
    )
    return decisions_df.selectExpr("submission_id", "model_id", "status", *masked_exprs)

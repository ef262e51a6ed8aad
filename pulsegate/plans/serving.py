"""Batch scoring and audit jobs for saved models."""

from pyspark.sql import DataFrame, SparkSession

from pulsegate.fields import INPUT_COLUMNS, PATIENT_ID
from pulsegate.operators import auditing, serving
from pulsegate.operators.ablation import compute_ablation_effects
from pulsegate.operators.registry import ModelRegistry, current_model_id
from pulsegate.operators.relocation import relocation_effects
from pulsegate.operators.scoring import PARTIAL_SUMS
from pulsegate.operators.shaping import with_expressions
from pulsegate.sources.published import Published
from pulsegate.sources.tables import read_patients, read_table


def check_model_artifacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each saved model and its model card, reporting whether it can be served and, if not, why."""
    return ModelRegistry.read(spark, data_dir).report()


def score_submissions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each submission with its requested model, using that model's threshold.

    Invalid records are rejected with a reason and never fail the job. `submission_results` is
    published in a single pass, partitioned into `route=scored` and `route=refused`; the latter also
    lists the missing keys. Input values are never written.
    """
    scorer = ModelRegistry.read(spark, data_dir).scorer()
    responses_df = serving.build_responses(
        read_table(spark, data_dir, "submissions"), scorer
    )
    routed_df = with_expressions(
        responses_df, route="IF(status = 'scored', 'scored', 'refused')"
    )
    return (
        Published(spark, output_dir, "submission_results")
        .replace(routed_df, "route")
        .drop("missing_fields", "route")
    )


def score_patient_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each patient a risk band using the current model and publish the result as `patient_scores`."""
    scores_df = _screened_patients(spark, data_dir).select(
        PATIENT_ID,
        "model_id",
        "risk_score",
        "is_high_risk",
        "threshold_used",
        "risk_band",
    )
    return Published(spark, output_dir, "patient_scores").replace(scores_df)


def score_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each patient's log odds under the current model by term kind."""
    return _screened_patients(spark, data_dir).select(
        PATIENT_ID, "model_id", *PARTIAL_SUMS, "log_odds"
    )


def backtest_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest every loadable model on all labelled patients to check that it still meets its precision floor."""
    return auditing.backtest(
        read_patients(spark, data_dir), ModelRegistry.read(spark, data_dir).scorer()
    )


def served_precision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each model met its precision floor in each month, based on outcomes confirmed later."""
    scorer = ModelRegistry.read(spark, data_dir).scorer()
    screened_df = serving.screen_submissions(
        read_table(spark, data_dir, "submissions"), scorer
    )
    return auditing.compute_monthly_precision(
        screened_df, read_table(spark, data_dir, "outcomes")
    )


def model_swap_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the past submissions that would change risk band if rescored with the current model."""
    scorer = ModelRegistry.read(spark, data_dir).scorer()
    return auditing.count_band_transitions(
        read_table(spark, data_dir, "submissions"), scorer, current_model_id(scorer)
    )


def country_shift_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how geography alone affects predictions by rescoring all patients under each listed country."""
    scorer = ModelRegistry.read(spark, data_dir).current()
    return relocation_effects(
        _read_patient_inputs(spark, data_dir),
        read_table(spark, data_dir, "countries"),
        scorer,
    )


def input_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the current model's dependence on each input by rescoring the labelled patients without it."""
    return compute_ablation_effects(
        read_patients(spark, data_dir), ModelRegistry.read(spark, data_dir).current()
    )


def serving_input_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report imputation frequency and training-serving skew per model and feature."""
    return auditing.compute_input_skew(
        read_table(spark, data_dir, "submissions"), ModelRegistry.read(spark, data_dir)
    )


def _read_patient_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    required_columns = [PATIENT_ID, *INPUT_COLUMNS]
    return read_patients(spark, data_dir, required_columns).select(required_columns)


def _screened_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.screen_patients(
        _read_patient_inputs(spark, data_dir),
        ModelRegistry.read(spark, data_dir).current(),
    )

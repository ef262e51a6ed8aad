"""Tests for single-feature ablation scoring. All rows are synthetic."""

from pulsegate.operators.features import ALL_FEATURES
from pulsegate.operators.patients import with_serving_blood_pressure
from pulsegate.operators.registry import ModelRegistry
from pulsegate.operators.shaping import with_expressions
from pulsegate.sources.tables import read_patients


def test_omitted_feature_scores_same_as_null_feature(spark, awkward_tables):
    scorer = ModelRegistry.read(spark, awkward_tables).current()
    patients_df = with_serving_blood_pressure(read_patients(spark, awkward_tables))
    feature_names = [
        *ALL_FEATURES.numeric,
        *ALL_FEATURES.binary,
        *ALL_FEATURES.categorical,
    ]
    variants_df = with_expressions(
        patients_df, variant=f"explode(sequence(0, {len(feature_names)}))"
    )
    nulled_df = with_expressions(
        variants_df,
        {
            name: f"IF(variant = {i}, NULL, {name})"
            for i, name in enumerate(feature_names, 1)
        },
    )
    ablated_df = scorer.score_without(
        patients_df, [(), *((name,) for name in feature_names)], "variant"
    )
    actual, expected = (
        set(df.selectExpr("patient_id", "variant", "string(risk_score)").collect())
        for df in (ablated_df, scorer.score(nulled_df))
    )
    assert actual == expected

"""Compare logistic regression with a full-batch reference optimiser."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pulsegate.learning.spark_ml import (
    ScreeningEvaluator,
    build_classifier_pipeline,
    positive_probability,
)
from pulsegate.operators.patients import filter_labelled
from pulsegate.sources.tables import read_patients
from tests import brute_force


def collect_feature_matrix(features, patients_df):
    """Collect the patient IDs, feature matrix and labels to the driver."""
    features_pdf = features.transform(
        patients_df, ["patient_id", "heart_attack_risk"]
    ).toPandas()
    return (
        features_pdf.patient_id,
        np.stack(features_pdf.features),
        features_pdf.heart_attack_risk.to_numpy(),
    )


def test_spark_classifier_can_be_fitted_saved_and_evaluated(
    spark, awkward_tables, tmp_path
):
    patients_df = filter_labelled(read_patients(spark, awkward_tables))
    model = build_classifier_pipeline(DecisionTreeClassifier(maxDepth=3), "tree").fit(
        patients_df
    )
    model.save(str(tmp_path / "model"))
    predictions_df = PipelineModel.load(str(tmp_path / "model")).transform(patients_df)
    labels, scores = zip(
        *model.transform(patients_df)
        .select("heart_attack_risk", positive_probability())
        .collect()
    )
    assert ScreeningEvaluator().evaluate(predictions_df) == pytest.approx(
        brute_force.average_precision(labels, scores)
    )

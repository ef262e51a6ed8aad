"""Test dataset split invariants and feature fitting, persistence and reuse."""

import numpy as np
import pytest
from pulsegate.operators.features import FeatureOptions, FeatureSpec, FittedFeatures
from pulsegate.operators.patients import filter_labelled, with_blood_pressure
from pulsegate.operators.statistics import modes, numeric_statistics
from pulsegate.plans import preparation
from pulsegate.sources.tables import read_patients, create_small_table
from tests.comparing import assert_matches_sql


def get_feature_names(features):
    return [
        row.feature_name
        for row in sorted(features.layout.described(features.levels).collect())
    ]


def make_labeled_patients(spark, num_negatives, num_positives):
    df = spark.range(num_negatives + num_positives)
    return df.selectExpr(
        "'P' || id AS patient_id", f"int(id < {num_positives}) AS heart_attack_risk"
    )


def test_statistics_for_even_count_constant_and_all_null_columns(spark):
    rows = [(value, 0.1, None) for value in (1.0, 2.0, 3.0, 10.0, float("nan"))]
    df = create_small_table(spark, rows, "even DOUBLE, constant DOUBLE, empty DOUBLE")
    stats = {
        row[0]: tuple(row[1:]) for row in numeric_statistics(df, df.columns).collect()
    }
    stddev = np.std([1, 2, 3, 10, 2.5])
    assert stats["even"] == pytest.approx((4, 1, 2.5, 3.7, stddev, stddev))
    assert stats["constant"] == (5, 0, 0.1, 0.1, 0, 1)
    assert stats["empty"] == (0, 5, None, None, None, None)
    assert set(modes(df, ["even", "empty"]).collect()) == {
        ("even", 1, 1, 1),
        ("empty", None, 0, 5),
    }


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables"])
def test_approximate_medians_are_within_rank_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    patients_pdf = with_blood_pressure(
        filter_labelled(read_patients(spark, data_dir))
    ).toPandas()
    medians = preparation.approx_numeric_medians(spark, data_dir).collect()
    assert len(medians) == 13
    for column, observed_count, median in medians:
        values = patients_pdf[column][np.isfinite(patients_pdf[column])]
        assert observed_count == len(values)
        assert max((values < median).mean(), (values > median).mean()) <= 0.501


def test_custom_schema_features_match_hand_computed_values(spark):
    schema = "`a b` DOUBLE, c INT, flag INT, kind STRING, country STRING, heart_attack_risk INT"
    rows = [
        (1.0, 10, 1, "y", "A", 1),
        (3.0, 30, 0, "x", "B", 0),
        (9.0, 9, 1, "z", "B", 7),
    ]
    spec = FeatureSpec(["a b", "c"], ["flag"], ["kind", "country"])
    options = FeatureOptions.for_model("linear", smoothing=1)
    features = FittedFeatures.fit(
        create_small_table(spark, rows, schema), options, spec
    )
    assert get_feature_names(features) == [
        "a b",
        "c",
        "a b*c",
        "flag",
        "kind=y",
        "country_risk_index",
    ]
    unseen_df = create_small_table(
        spark, [(4.0, 50, None, "y", "A", None), (None, 0, 2, "z", "C", None)], schema
    )
    vectors = [row.features for row in features.transform(unseen_df, []).collect()]
    assert vectors == [[2, 3, 6, 0, 1, 0.75], [0, -2, 0, 2, 0, 0.5]]


def test_rejects_invalid_feature_specs_and_unknown_model_types(spark):
    df = create_small_table(
        spark, [(None, "A", 1)], "age DOUBLE, country STRING, heart_attack_risk INT"
    )
    with pytest.raises(ValueError, match="lacks these columns: bmi, sex"):
        FittedFeatures.fit(
            df, FeatureOptions(), FeatureSpec(["age", "bmi"], [], ["sex"])
        )
    with pytest.raises(ValueError, match="No labelled row has a value for age"):
        FittedFeatures.fit(df, FeatureOptions(), FeatureSpec(["age"], [], []))
    with pytest.raises(ValueError, match="Unknown model type"):
        FeatureOptions.for_model("forest")


@pytest.mark.parametrize(
    ("categories", "options", "expected"),
    [
        ([], {}, {}),
        ([], {"country_one_hot": True}, {}),
        (["country"], {}, {"country_risk_index": 0.25}),
        (["country"], {"country_index": False}, {"country=B": 1}),
        (
            ["country"],
            {"country_one_hot": True},
            {"country=B": 1, "country_risk_index": 0.25},
        ),
        (
            ["clinic", "country"],
            {"index_column": "clinic"},
            {"country=B": 1, "clinic_risk_index": 0.75},
        ),
    ],
)
def test_feature_spec_and_options_determine_column_encoding(
    spark, categories, options, expected
):
    schema = "age INT, country STRING, clinic STRING, heart_attack_risk INT"
    patients_df = create_small_table(
        spark, [(30, "A", "x", 1), (50, "B", "y", 0)], schema
    )
    spec = FeatureSpec(["age"], [], categories)
    features = FittedFeatures.fit(
        patients_df, FeatureOptions(smoothing=1, **options), spec
    )
    vector = (
        features.transform(
            create_small_table(spark, [(60, "B", "x", None)], schema), []
        )
        .first()
        .features
    )
    assert list(zip(get_feature_names(features), vector, strict=True)) == [
        ("age", 2),
        *expected.items(),
    ]


def test_feature_layout_and_encoding_support_high_cardinality(
    spark, awkward_tables, tmp_path
):
    single_patient_df = (
        filter_labelled(read_patients(spark, awkward_tables)).limit(1).drop("country")
    )
    single_patient_df.selectExpr(
        "*", "explode(transform(sequence(1, 110000), no -> 'C' || no)) AS country"
    ).write.parquet(str(tmp_path / "patients.parquet"))
    assert_matches_sql(
        preparation.feature_layouts(spark, tmp_path), tmp_path, "feature_layouts"
    )
    patients_df = read_patients(spark, tmp_path)
    features = FittedFeatures.fit(
        patients_df,
        FeatureOptions(country_index=False),
        FeatureSpec([], [], ["country"]),
    )
    category_indices = (
        features.encode(patients_df)
        .selectExpr("country", "level_places[0]")
        .orderBy("country")
        .toArrow()
    )
    assert category_indices[1].to_pylist() == list(range(110_000))

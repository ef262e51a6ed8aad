"""Jobs that split the labelled patients and fit and apply feature transformations."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pulsegate.fields import (
    BINARY_FEATURES,
    CATEGORICAL_FEATURES,
    COUNTRY,
    LABEL,
    NUMERIC_FEATURES,
    PATIENT_ID,
    BLOOD_PRESSURE,
)
from pulsegate.functions.sql import double, quoted, string, string_literals
from pulsegate.learning.artifacts import save_encoding, save_features
from pulsegate.operators import splits, statistics
from pulsegate.operators.country_risk import (
    COUNTRY_RISK_ENCODER,
    RISK_INDEX_COLUMN,
    OutOfFoldRisk,
)
from pulsegate.operators.curves import threshold_curve
from pulsegate.operators.features import (
    ALL_FEATURES,
    LAYOUTS,
    FeatureOptions,
    FeatureSpec,
    FittedFeatures,
    Layout,
)
from pulsegate.operators.levels import Levels, one_hot_arrays
from pulsegate.operators.metrics import AREAS, TIE_DECIMALS, ranking_metrics
from pulsegate.operators.patients import filter_labelled, with_blood_pressure
from pulsegate.operators.shaping import union_all
from pulsegate.operators.submissions import select_deduplicated, partial_records
from pulsegate.operators.target_encoding import TargetEncoder
from pulsegate.session import run_concurrently
from pulsegate.sources.published import Published
from pulsegate.sources.tables import read_patients, read_table

# A feature set that needs no laboratory values. Country is both one-hot encoded and target encoded.
QUESTIONNAIRE = FeatureSpec(
    numeric=("age", "bmi", "stress_level"),
    binary=("smoking", "family_history"),
    categorical=("diet", "country"),
)
QUESTIONNAIRE_OPTIONS = FeatureOptions.for_model(
    "linear", drop_first_level=False, country_one_hot=True, smoothing=50
)

COMPARED_SMOOTHINGS = (0, 5, 20, 100, 500)

RISK_INDEXES = (
    TargetEncoder("diet", LABEL, "diet_risk_index"),
    TargetEncoder(BLOOD_PRESSURE, LABEL, "pressure_risk_index"),
    TargetEncoder("age", "diabetes", "age_diabetes_index"),
)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically split each class of labelled patients into 70% train, 15% validation and 15% test."""
    return splits.with_split(read_patients(spark, data_dir)).select(
        PATIENT_ID, LABEL, "split_name"
    )


def split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size, positive rate and balanced class weights of each split."""
    return splits.split_sizes(read_patients(spark, data_dir))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the labelled patients to three stratified folds, without randomising their order."""
    return splits.with_fold(read_patients(spark, data_dir)).select(
        PATIENT_ID, LABEL, "fold"
    )


def fit_numeric_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's exact median for imputation, and its mean and standard deviation for scaling."""
    return statistics.numeric_statistics(
        with_blood_pressure(_read_training_data(spark, data_dir)), NUMERIC_FEATURES
    )


def approx_numeric_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each numeric feature's median in one scan, with a rank error of at most 0.025%."""
    return statistics.approx_medians(
        with_blood_pressure(_read_training_data(spark, data_dir)), NUMERIC_FEATURES
    )


def fit_binary_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each binary feature's mode for imputation."""
    modes_df = statistics.modes(_read_training_data(spark, data_dir), BINARY_FEATURES)
    return modes_df.selectExpr(
        "feature_name", "CAST(mode_value AS INT)", "mode_count", "missing_count"
    )


def fit_category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each categorical feature's sorted levels, which determine its one-hot columns."""
    return statistics.index_levels(
        _read_training_data(spark, data_dir), CATEGORICAL_FEATURES
    )


def fit_country_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each country's risk index: its positive rate, smoothed toward the global rate."""
    encoding = COUNTRY_RISK_ENCODER.fit(read_patients(spark, data_dir))
    risk_df = encoding.table.selectExpr(
        "value", "row_count", "positives", double(encoding.global_rate), "encoded"
    )
    return risk_df.toDF(
        COUNTRY, "patient_count", "positives", "global_rate", RISK_INDEX_COLUMN
    )


def apply_country_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the fitted country risk index to each submission, falling back to the global rate."""
    submissions_df = select_deduplicated(
        partial_records(read_table(spark, data_dir, "submissions"), [COUNTRY]), COUNTRY
    )
    encoding = COUNTRY_RISK_ENCODER.fit(read_patients(spark, data_dir))
    return encoding.apply(submissions_df, "is_fallback").select(
        "submission_id", COUNTRY, RISK_INDEX_COLUMN, "is_fallback"
    )


def target_encode_columns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    encoders: Sequence[TargetEncoder] = RISK_INDEXES,
) -> DataFrame:
    """Target-encode patient columns using the smoothed positive rate of each encoder's binary label.

    The fitted encodings are published as `target_encodings`, one directory per output column, for `load_encoding`.
    """
    patients_df = read_patients(spark, data_dir, needed=[PATIENT_ID])
    encodings = run_concurrently(
        spark, [partial(encoder.fit, patients_df) for encoder in encoders]
    )
    with Published(spark, output_dir, "target_encodings").new_version() as version_dir:
        run_concurrently(
            spark,
            [
                partial(save_encoding, enc, f"{version_dir}/{enc.encoder.output}")
                for enc in encodings
            ],
        )
    for encoding in encodings:
        patients_df = encoding.apply(patients_df)
    return patients_df.select(
        PATIENT_ID, *(quoted(encoder.output) for encoder in encoders)
    )


def out_of_fold_country_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each labelled patient's country risk index using only the other folds."""
    folds_df = splits.with_fold(read_patients(spark, data_dir))
    return (
        OutOfFoldRisk.fit(folds_df)
        .apply(folds_df)
        .select(PATIENT_ID, "fold", "peer_count", RISK_INDEX_COLUMN)
    )


def country_smoothing_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare smoothing strengths by ROC AUC and PR AUC, using the out-of-fold country risk index as the score."""
    oof_risk = OutOfFoldRisk.fit(splits.with_fold(read_patients(spark, data_dir)))
    curve = threshold_curve(
        oof_risk.as_scores(COMPARED_SMOOTHINGS, TIE_DECIMALS), ["smoothing"]
    )
    return ranking_metrics(curve, ["smoothing"]).selectExpr(
        "smoothing", "row_count AS patient_count", *AREAS
    )


def impute_and_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric and binary features for all patients, and standardise the numeric ones."""
    patients_df = read_patients(spark, data_dir)
    features = FittedFeatures.fit(
        patients_df, FeatureOptions(country_index=False), FeatureSpec(categorical=())
    )
    binary_exprs = (f"CAST({name} AS INT)" for name in BINARY_FEATURES)
    return features.standardize(patients_df).selectExpr(
        PATIENT_ID, *NUMERIC_FEATURES, *binary_exprs
    )


def one_hot_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode submissions using the fitted levels, with and without dropping each feature's first level."""
    names = [name for name in CATEGORICAL_FEATURES if name != COUNTRY]
    levels = Levels.fit(_read_training_data(spark, data_dir), names)
    indexed_df = levels.with_places(
        partial_records(read_table(spark, data_dir, "submissions"), names), names
    )
    blocks = one_hot_arrays(levels.sizes, zero="0", one="1")
    drop_first_blocks = (
        f"slice({block}, 2, {levels.sizes[name]})"
        for name, block in zip(names, blocks, strict=True)
    )
    return select_deduplicated(indexed_df, "level_places").selectExpr(
        "submission_id",
        f"concat({', '.join(blocks)}) AS all_levels",
        f"concat({', '.join(drop_first_blocks)}) AS drop_first",
        f"filter(array({string_literals(names)}), (name, field_no) -> level_places[field_no] = 0) AS unseen_fields",
    )


def linear_feature_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the served linear model's feature vectors, and publish the fitted state as `linear_features`."""
    return _build_feature_matrix(
        spark,
        data_dir,
        "linear_interactions",
        Published(spark, output_dir, "linear_features"),
    )


def tree_feature_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the tree models' feature vectors, and publish the fitted state as `tree_features`."""
    return _build_feature_matrix(
        spark, data_dir, "tree", Published(spark, output_dir, "tree_features")
    )


def custom_spec_features(
    spark: SparkSession,
    data_dir: str,
    spec: FeatureSpec = QUESTIONNAIRE,
    options: FeatureOptions = QUESTIONNAIRE_OPTIONS,
) -> DataFrame:
    """Build feature vectors from a custom feature spec and options, defaulting to the questionnaire-only set."""
    patients_df = read_patients(spark, data_dir, needed=[PATIENT_ID])
    return FittedFeatures.fit(patients_df, options, spec).transform(
        patients_df, [PATIENT_ID]
    )


def feature_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map vector positions to feature names for each layout, so that model weights can be interpreted."""
    levels = Levels.fit(_read_training_data(spark, data_dir), CATEGORICAL_FEATURES)
    return union_all(
        Layout.of(ALL_FEATURES, options, levels)
        .described(levels)
        .selectExpr(f"{string(name)} AS layout", "feature_no", "block", "feature_name")
        for name, options in LAYOUTS.items()
    )


def _read_training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_labelled(read_patients(spark, data_dir))


def _build_feature_matrix(
    spark: SparkSession, data_dir: str, layout: str, target: Published
) -> DataFrame:
    patients_df = read_patients(spark, data_dir)
    features = FittedFeatures.fit(patients_df, LAYOUTS[layout])
    with target.new_version() as version_dir:
        save_features(spark, features, version_dir)
    return features.transform(patients_df, [PATIENT_ID, LABEL])

"""Derived columns for patient records and validation against the form's rules."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from pulsegate.fields import (
    BINARY_FEATURES,
    COUNTRY,
    DEFAULT_CONTINENT,
    DEFAULT_HEMISPHERE,
    FORM_BOUNDS,
    FORM_CHOICES,
    INPUT_COLUMNS,
    LABEL,
    PATIENT_ID,
    BLOOD_PRESSURE,
    PRESSURE_FEATURES,
    TEXT_INPUTS,
)
from pulsegate.functions.numbers import finite_or_null, is_finite
from pulsegate.functions.pressure import (
    is_well_formed,
    parse_pressure_pair,
    unpack_pressure_pair,
    remove_spaces,
)
from pulsegate.functions.sql import (
    array,
    double,
    quoted,
    string,
    string_literals,
    total,
)
from pulsegate.operators.lookup import Lookup
from pulsegate.operators.ordering import asc_sort_keys, with_row_number
from pulsegate.operators.shaping import with_expressions, aggregate_by

IS_LABELLED = f"coalesce({LABEL} IN (0, 1), false)"


def filter_labelled(patients_df: DataFrame) -> DataFrame:
    """Keep patients whose label is 0 or 1. Other rows are never used for training."""
    return patients_df.filter(f"{LABEL} IN (0, 1)")


def class_sizes(patients_df: DataFrame) -> tuple[int, int]:
    """Return the negative and positive patient counts. Raises `ValueError` if either class is empty."""
    negatives, positives = patients_df.selectExpr(
        f"count_if({LABEL} = 0)", f"count_if({LABEL} = 1)"
    ).first()
    if not (negatives and positives):
        raise ValueError(
            f"Training needs both classes, but has {negatives} negative and {positives} positive rows."
        )
    return negatives, positives


def with_blood_pressure(
    df: DataFrame, pressure_expr: str = BLOOD_PRESSURE
) -> DataFrame:
    """Add `systolic_bp` and `diastolic_bp`. Both are null unless both parse as finite numbers."""
    parsed_df = with_expressions(df, _pair=parse_pressure_pair(pressure_expr))
    unpacked_df = with_expressions(
        parsed_df,
        dict(zip(PRESSURE_FEATURES, unpack_pressure_pair("_pair"), strict=True)),
    ).drop("_pair")
    both_finite = " AND ".join(map(is_finite, PRESSURE_FEATURES))
    return with_expressions(
        unpacked_df,
        {name: f"IF({both_finite}, {name}, NULL)" for name in PRESSURE_FEATURES},
    )


def with_serving_blood_pressure(df: DataFrame) -> DataFrame:
    """Parse blood pressure using the serving rules, which ignore spaces inside the numbers."""
    return with_blood_pressure(df, remove_spaces(BLOOD_PRESSURE))


def with_geography(df: DataFrame, countries_df: DataFrame) -> DataFrame:
    """Add `is_listed`, `derived_continent` and `derived_hemisphere` using the form's country lookup."""
    geography_df = countries_df.selectExpr(
        COUNTRY,
        "true AS is_listed",
        "continent AS derived_continent",
        "hemisphere AS derived_hemisphere",
    )
    return with_expressions(
        Lookup(geography_df, [COUNTRY]).attach(df),
        is_listed="is_listed IS NOT NULL",
        derived_continent=f"coalesce(derived_continent, {string(DEFAULT_CONTINENT)})",
        derived_hemisphere=f"coalesce(derived_hemisphere, {string(DEFAULT_HEMISPHERE)})",
    )


def label_counts(patients_df: DataFrame) -> DataFrame:
    """Rank label values by descending frequency, with each value's share of all patients and of labelled patients."""
    counts_df = aggregate_by(patients_df, [LABEL], patient_count="count(*)")
    ranked_df = with_row_number(
        with_expressions(counts_df, is_valid=IS_LABELLED),
        [],
        ["-patient_count", *asc_sort_keys(LABEL)],
        "label_rank",
    )
    total_count, valid_count = ranked_df.selectExpr(
        "sum(patient_count)", "sum(patient_count) FILTER (WHERE is_valid)"
    ).first()
    return ranked_df.selectExpr(
        "CAST(label_rank AS INT)",
        LABEL,
        "patient_count",
        f"patient_count / {double(total_count)} AS share",
        "is_valid",
        f"IF(is_valid, patient_count / {double(valid_count)}, NULL) AS labelled_share",
    )


def range_counts(
    df: DataFrame, bounds: Mapping[str, tuple[float, float]] = FORM_BOUNDS
) -> DataFrame:
    """Count each field's missing, below-range, above-range and in-range values in a single scan."""
    fields_expr = array(
        f"""struct({string(name)} AS field_name, {double(low)} AS low_bound, {double(high)} AS high_bound,
        count(*) - count({column}) AS missing_count,
        count_if({column} < {double(low)}) AS below_count,
        count_if({column} > {double(high)}) AS above_count,
        count({column}) AS observed_count)"""
        for name, (low, high) in bounds.items()
        for column in [quoted(name)]
    )
    values_df = df.selectExpr(
        *(f"{finite_or_null(quoted(name))} AS {quoted(name)}" for name in bounds)
    )
    counts_df = aggregate_by(values_df, [], fields=fields_expr).selectExpr(
        "inline(fields)"
    )
    return with_expressions(
        counts_df, within_count="observed_count - below_count - above_count"
    ).drop("observed_count")


def invalid_category_values(
    patients_df: DataFrame, countries_df: DataFrame
) -> DataFrame:
    """Return each categorical value not allowed by the form, with its patient count and lowest patient ID."""
    violations_expr = array(
        f"IF({condition}, struct({string(name)} AS field_name, {name} AS bad_value), NULL)"
        for name, condition in _invalid_category_conditions().items()
    )
    invalid_df = with_geography(patients_df, countries_df).filter(
        " OR ".join(_invalid_category_conditions().values())
    )
    violations_df = invalid_df.selectExpr(
        PATIENT_ID, f"inline({violations_expr})"
    ).filter("field_name IS NOT NULL")
    return aggregate_by(
        violations_df,
        ["field_name", "bad_value"],
        patient_count="count(*)",
        first_patient_id="min(patient_id)",
    )


def with_quality_checks(patients_df: DataFrame, countries_df: DataFrame) -> DataFrame:
    """Validate each record, adding the sorted `failed_fields`, an `accepted` flag and a `missing_inputs` count.

    Missing inputs do not fail validation because they are imputed during training.
    """
    failure_conditions = {
        LABEL: f"NOT {IS_LABELLED}",
        BLOOD_PRESSURE: f"{BLOOD_PRESSURE} IS NOT NULL AND NOT {is_well_formed(remove_spaces(BLOOD_PRESSURE))}",
        **{
            name: f"{finite_or_null(name)} NOT BETWEEN {low} AND {high}"
            for name, (low, high) in FORM_BOUNDS.items()
        },
        **{name: f"{name} NOT IN (0, 1)" for name in BINARY_FEATURES},
        **_invalid_category_conditions(),
    }
    failures_expr = array(
        f"IF({failure_conditions[name]}, {string(name)}, NULL)"
        for name in sorted(failure_conditions)
    )
    validated_df = with_expressions(
        with_geography(patients_df, countries_df),
        failed_fields=f"array_compact({failures_expr})",
        missing_inputs=total(
            f"int({name if name in TEXT_INPUTS else finite_or_null(name)} IS NULL)"
            for name in INPUT_COLUMNS
        ),
    )
    return validated_df.selectExpr(
        *map(quoted, patients_df.columns),
        "failed_fields",
        "missing_inputs",
        "size(failed_fields) = 0 AS accepted",
    )


def _invalid_category_conditions() -> dict[str, str]:
    """Map each categorical field to a SQL condition matching invalid values. Apply after `with_geography`."""
    conditions = {
        name: f"({name} NOT IN ({string_literals(choices)}))"
        for name, choices in FORM_CHOICES.items()
    }
    return conditions | {COUNTRY: f"({COUNTRY} IS NOT NULL AND NOT is_listed)"}

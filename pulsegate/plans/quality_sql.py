"""DuckDB SQL equivalents of the patient data quality checks."""

from pulsegate.fields import (
    BINARY_FEATURES,
    CATEGORICAL_FEATURES,
    FORM_BOUNDS,
    FORM_CHOICES,
    INPUT_COLUMNS,
    TEXT_INPUTS,
)
from pulsegate.plans.shared_sql import (
    listed,
    unpivot,
    finite_or_null,
    pressure_columns,
    is_parsable_pressure,
    is_well_formed_pressure,
)

_BOUNDED = f"""
    bounds (field_name, low_bound, high_bound) AS (
        VALUES {", ".join(f"('{name}', {low}e0, {high}e0)" for name, (low, high) in FORM_BOUNDS.items())}),
    bounded AS (
        SELECT * FROM bounds LEFT JOIN ({unpivot("patients", "patient_id", FORM_BOUNDS, finite_or_null("@"))})
            USING (field_name))"""

_UNOFFERED = f"""
    offered AS (
        SELECT 'country' AS field_name, country AS value FROM countries
        {" ".join(f"UNION ALL SELECT '{name}', unnest({listed(choices)})" for name, choices in FORM_CHOICES.items())}),
    unoffered AS (
        SELECT * FROM ({unpivot("patients", "patient_id", CATEGORICAL_FEATURES)}) ANTI JOIN offered USING (field_name, value)
        WHERE value IS NOT NULL)"""

SPLIT_BLOOD_PRESSURE = f"SELECT patient_id, {pressure_columns()} FROM patients"

BLOOD_PRESSURE_WARNINGS = f"""
    SELECT patient_id, normalized_text, {is_parsable_pressure("normalized_text")} AS still_readable
    FROM (SELECT patient_id, replace(blood_pressure, ' ', '') AS normalized_text FROM patients)
    WHERE NOT {is_well_formed_pressure("normalized_text")}"""

DERIVE_GEOGRAPHY = """
    SELECT patient_id, countries.country IS NOT NULL AS is_listed,
        coalesce(countries.continent, 'Asia') AS derived_continent,
        coalesce(countries.hemisphere, 'Northern Hemisphere') AS derived_hemisphere,
        (patients.continent IS DISTINCT FROM derived_continent)
            OR (patients.hemisphere IS DISTINCT FROM derived_hemisphere) AS differs
    FROM patients LEFT JOIN countries ON patients.country = countries.country"""

LABEL_DISTRIBUTION = """
    SELECT (row_number() OVER (ORDER BY patient_count DESC, heart_attack_risk NULLS LAST))::INT AS label_rank,
        heart_attack_risk, patient_count, patient_count / sum(patient_count) OVER () AS share, is_valid,
        CASE WHEN is_valid THEN patient_count / sum(patient_count) OVER (PARTITION BY is_valid) END AS labelled_share
    FROM (SELECT heart_attack_risk, count(*) AS patient_count, coalesce(heart_attack_risk IN (0, 1), false) AS is_valid
        FROM patients GROUP BY heart_attack_risk)"""

RANGE_VIOLATIONS = f"""
    WITH {_BOUNDED}
    SELECT field_name, low_bound, high_bound, count(patient_id) - count(value) AS missing_count,
        count(*) FILTER (value < low_bound) AS below_count, count(*) FILTER (value > high_bound) AS above_count,
        count(*) FILTER (value BETWEEN low_bound AND high_bound) AS within_count
    FROM bounded GROUP BY field_name, low_bound, high_bound"""

DOMAIN_VIOLATIONS = f"""
    WITH {_UNOFFERED}
    SELECT field_name, value AS bad_value, count(*) AS patient_count, min(patient_id) AS first_patient_id
    FROM unoffered GROUP BY field_name, value"""

PATIENT_QUALITY_GATE = f"""
    WITH {_BOUNDED}, {_UNOFFERED},
    failures AS (
        SELECT patient_id, field_name FROM bounded WHERE value NOT BETWEEN low_bound AND high_bound
        UNION ALL SELECT patient_id, field_name FROM unoffered
        UNION ALL SELECT patient_id, field_name FROM ({unpivot("patients", "patient_id", BINARY_FEATURES)})
            WHERE value NOT IN (0, 1)
        UNION ALL SELECT patient_id, 'blood_pressure' FROM ({BLOOD_PRESSURE_WARNINGS}) WHERE normalized_text IS NOT NULL
        UNION ALL SELECT patient_id, 'heart_attack_risk' FROM patients
            WHERE heart_attack_risk IS NULL OR heart_attack_risk NOT IN (0, 1))
    SELECT patient_id, failed IS NULL AS accepted, coalesce(failed, []) AS failed_fields,
        {" + ".join(f"({name if name in TEXT_INPUTS else finite_or_null(name)} IS NULL)::INT" for name in INPUT_COLUMNS)}
            AS missing_inputs
    FROM patients
    LEFT JOIN (SELECT patient_id, list_sort(list(field_name)) AS failed FROM failures GROUP BY patient_id)
        USING (patient_id)"""

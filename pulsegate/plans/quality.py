"""Data quality checks to run on the patient table before training."""

from pyspark.sql import DataFrame, SparkSession

from pulsegate.fields import PATIENT_ID, BLOOD_PRESSURE, PRESSURE_FEATURES
from pulsegate.functions.pressure import is_parseable, is_well_formed, remove_spaces
from pulsegate.operators import patients
from pulsegate.operators.shaping import with_expressions
from pulsegate.sources.published import Published
from pulsegate.sources.tables import read_patients, read_table


def split_blood_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each patient's blood pressure string into systolic and diastolic values; both are null on failure."""
    return patients.with_blood_pressure(read_patients(spark, data_dir)).select(
        PATIENT_ID, *PRESSURE_FEATURES
    )


def blood_pressure_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List blood pressure strings that trigger the form's format warning, and whether each is still parseable."""
    normalized_df = read_patients(spark, data_dir).selectExpr(
        PATIENT_ID, f"{remove_spaces(BLOOD_PRESSURE)} AS normalized_text"
    )
    malformed_df = normalized_df.filter(f"NOT {is_well_formed('normalized_text')}")
    return with_expressions(
        malformed_df, still_readable=is_parseable("normalized_text")
    )


def derive_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each patient's continent and hemisphere by country, and flag mismatches with the recorded values."""
    enriched_df = patients.with_geography(
        read_patients(spark, data_dir), read_table(spark, data_dir, "countries")
    )
    return enriched_df.selectExpr(
        PATIENT_ID,
        "is_listed",
        "derived_continent",
        "derived_hemisphere",
        "NOT (continent <=> derived_continent AND hemisphere <=> derived_hemisphere) AS differs",
    )


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients per label value, including invalid values, to check that the label is binary."""
    return patients.label_counts(read_patients(spark, data_dir))


def range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, below-range and above-range values of each numeric input, using the form's bounds."""
    return patients.range_counts(read_patients(spark, data_dir))


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List categorical values outside the form's allowed values, with their patient counts."""
    return patients.invalid_category_values(
        read_patients(spark, data_dir), read_table(spark, data_dir, "countries")
    )


def patient_quality_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the label, range, domain and format checks, and accept or quarantine each patient record.

    Publishes `gated_patients` in a single pass with the partitions `route=accepted` and `route=quarantine`.
    Both preserve the original values and list each record's failed fields.
    """
    validated_df = patients.with_quality_checks(
        read_patients(spark, data_dir), read_table(spark, data_dir, "countries")
    )
    routed_df = with_expressions(
        validated_df, route="IF(accepted, 'accepted', 'quarantine')"
    )
    published_df = Published(spark, output_dir, "gated_patients").replace(
        routed_df, "route"
    )
    return published_df.select(
        PATIENT_ID, "accepted", "failed_fields", "missing_inputs"
    )

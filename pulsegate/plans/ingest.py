"""Ingestion jobs for clinic CSV exports and JSON submissions."""

from pyspark.sql import DataFrame, SparkSession

from pulsegate.fields import INPUT_COLUMNS
from pulsegate.operators import exports
from pulsegate.operators.shaping import with_expressions
from pulsegate.operators.submissions import (
    complete_records,
    coercion_failures,
    select_deduplicated,
    parse_payloads,
)
from pulsegate.sources.csv_exports import read_export_lines
from pulsegate.sources.published import Published
from pulsegate.sources.tables import (
    find_patients,
    read_patients,
    read_table,
    create_small_table,
)


def load_patient_exports(
    spark: SparkSession, data_dir: str | None = None, output_dir: str | None = None
) -> DataFrame:
    """Load clinic CSV exports into one typed, labelled patient table.

    Reads from `data_dir`, falling back to the path in `DATASET_PATH`. Publishes `patient_exports` in a
    single pass with two partitions: `route=accepted`, which is returned, and `route=quarantine`, which
    holds invalid lines and the lines of rejected files, each with its rejection reason.
    """
    lines_df = exports.route_lines(
        exports.validate_lines(read_export_lines(spark, data_dir))
    )
    routed_df = with_expressions(
        lines_df, route="IF(reason IS NULL, 'accepted', 'quarantine')"
    )
    published_df = Published(spark, output_dir, "patient_exports").replace(
        routed_df, "route"
    )
    return published_df.filter("route = 'accepted'").select(
        "file_id", "line_no", *exports.RECORD_COLUMNS
    )


def rejected_export_lines(
    spark: SparkSession, data_dir: str | None = None, output_dir: str | None = None
) -> DataFrame:
    """Return the export lines that fail validation, with reasons, and publish them as `export_quarantine`."""
    rejected_df = exports.validate_lines(read_export_lines(spark, data_dir)).filter(
        "reason IS NOT NULL"
    )
    columns = [*exports.file_columns(rejected_df), "line_no", "reason", "line_text"]
    return Published(spark, output_dir, "export_quarantine").replace(
        rejected_df.select(columns)
    )


def check_export_headers(spark: SparkSession, data_dir: str | None = None) -> DataFrame:
    """Report each export's normalised header and check for missing, extra and duplicate columns."""
    return exports.header_report(read_export_lines(spark, data_dir))


def infer_export_types(spark: SparkSession, data_dir: str | None = None) -> DataFrame:
    """Infer each export column's type from all its values, showing where bad data makes a numeric column a string."""
    return exports.infer_column_types(
        exports.validate_lines(read_export_lines(spark, data_dir))
    )


def merge_exports_into_patients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each patient's latest exported record into the training table.

    The first run seeds the published `patients` table from the patient table in `data_dir`, if one exists.
    Later runs merge into the published table. `output_dir` can then be used as the training jobs' `data_dir`.
    """
    target = Published(spark, output_dir, "patients")
    if target.versions():
        existing_df = target.read()
    elif find_patients(spark, data_dir):
        existing_df = exports.to_merge_target(read_patients(spark, data_dir))
    else:
        existing_df = exports.to_merge_target(
            create_small_table(spark, [], exports.RECORD_SCHEMA)
        )
    updates_df = exports.accepted_records(
        exports.validate_lines(read_export_lines(spark, data_dir))
    )
    merged_df = target.replace(exports.merge_records(existing_df, updates_df))
    return merged_df.select(*exports.RECORD_COLUMNS, "merge_action", "source_file_id")


def check_submission_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each submission is a JSON object with all input fields, and report missing and extra keys."""
    parsed_df = parse_payloads(read_table(spark, data_dir, "submissions"))
    return select_deduplicated(parsed_df, "status", "missing_fields", "extra_fields")


def coerce_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce each complete submission's values to the model's input types."""
    return select_deduplicated(
        complete_records(read_table(spark, data_dir, "submissions")), *INPUT_COLUMNS
    )


def coercion_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List submitted values that fail type coercion and would be silently imputed during scoring."""
    return coercion_failures(
        complete_records(read_table(spark, data_dir, "submissions"))
    )

"""Input table schemas and readers. Each table is a Parquet file or directory at `<data_dir>/<name>.parquet`."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pulsegate.fields import INPUT_COLUMNS, LABEL, PATIENT_ID
from pulsegate.sources.published import Published
from pulsegate.sources.storage import exists

# Timestamps are UTC, stored as TIMESTAMP_NTZ so that results do not depend on the session time zone.
SCHEMAS = {
    "export_lines": "file_id BIGINT, line_no BIGINT, received_at TIMESTAMP_NTZ, line_text STRING",
    "submissions": (
        "submission_id BIGINT, model_id BIGINT, submitted_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ, payload STRING"
    ),
    "outcomes": "outcome_id BIGINT, submission_id BIGINT, heart_attack_risk INT, confirmed_at TIMESTAMP_NTZ",
    "run_scores": (
        "run_id BIGINT, patient_id STRING, split_name STRING, label INT, score DOUBLE, scored_at TIMESTAMP_NTZ"
    ),
    "fold_scores": "candidate_id BIGINT, fold INT, patient_id STRING, label INT, score DOUBLE",
    "run_log": (
        "entry_id BIGINT, experiment_id BIGINT, run_id BIGINT, entry_kind STRING, entry_name STRING, "
        "entry_value STRING, logged_at TIMESTAMP_NTZ"
    ),
    "runs": "run_id BIGINT, run_name STRING, model_family STRING, cfg_name STRING, stage STRING",
    "countries": "country STRING, continent STRING, hemisphere STRING",
    "model_cards": "model_id BIGINT, published_at TIMESTAMP_NTZ, card_json STRING",
    "model_terms": (
        "model_id BIGINT, term_kind STRING, field_name STRING, qualifier STRING, "
        "fill_value DOUBLE, center DOUBLE, spread DOUBLE, weight DOUBLE"
    ),
    "model_countries": "model_id BIGINT, country STRING, saved_index DOUBLE",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the service's own tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def find_patients(spark: SparkSession, data_dir: str) -> str | None:
    """Return the path of the latest patient table published by the export merge, else `patients.parquet` or None."""
    published_paths = Published(spark, data_dir, "patients").versions()
    fallback_path = table_path(data_dir, "patients")
    if published_paths:
        return published_paths[-1]
    return fallback_path if exists(spark, fallback_path) else None


def read_patients(
    spark: SparkSession,
    data_dir: str,
    needed: Sequence[str] = (PATIENT_ID, *INPUT_COLUMNS, LABEL),
) -> DataFrame:
    """Read the patient table and validate that it has the required columns.

    The schema is inferred from the files: numeric columns may have any numeric type, and an explicit
    schema would read a missing column as nulls that are then silently imputed.
    """
    path = find_patients(spark, data_dir)
    if path is None:
        raise FileNotFoundError(
            f"{data_dir} has no patient table. merge_exports_into_patients makes one from CSV."
        )
    patients_df = spark.read.parquet(path)
    require_columns(patients_df, needed)
    return patients_df


def require_columns(df: DataFrame, needed: Iterable[str]) -> None:
    """Raise a `ValueError` listing any required columns that are missing."""
    missing_columns = sorted(set(needed) - set(df.columns))
    if missing_columns:
        raise ValueError(f"The table lacks these columns: {', '.join(missing_columns)}")


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame (e.g. model weights) via Arrow, so that reading it needs no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )

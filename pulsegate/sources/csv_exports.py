"""Locate clinic exports and read them as numbered lines.

A source is a CSV file, a directory of `.csv` files, or a data directory in which the files have
already been ingested into the `export_lines` table.
"""

import logging
import os

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from pulsegate.operators.lookup import Lookup
from pulsegate.operators.shaping import with_expressions, aggregate_by
from pulsegate.sources.storage import exists, is_file, materialize
from pulsegate.sources.tables import read_table, table_path

log = logging.getLogger(__name__)

SOURCE_ENV_VAR = "DATASET_PATH"
CSV_GLOB = "*.{csv,CSV}{,.gz,.bz2}"

_MIN_SPLITS_SETTING = "spark.sql.files.minPartitionNum"
_SOURCE_HINT = f"Give a CSV file, a folder of them or a folder with export_lines.parquet, or name one in {SOURCE_ENV_VAR}."


def resolve_source(spark: SparkSession, source: str | None) -> str:
    """Return `source` if it exists, falling back to the `DATASET_PATH` environment variable."""
    candidates = [
        str(path) for path in (source, os.environ.get(SOURCE_ENV_VAR)) if path
    ]
    for path in candidates:
        if exists(spark, path):
            if source and path != str(source):
                log.warning(
                    "%s does not exist; reading %s instead, which %s names.",
                    source,
                    path,
                    SOURCE_ENV_VAR,
                )
            return path
    raise FileNotFoundError(
        f"No patient exports were found{' at ' + ' or '.join(candidates) if candidates else ''}. {_SOURCE_HINT}"
    )


def has_export_lines_table(spark: SparkSession, source: str) -> bool:
    """Return whether the source is a data directory containing the `export_lines` table."""
    return exists(spark, table_path(source, "export_lines"))


def read_export_lines(spark: SparkSession, source: str | None) -> DataFrame:
    """Read all export lines as `file_id`, `line_no`, `received_at`, `line_text` and, if known, `file_path`."""
    source = resolve_source(spark, source)
    if has_export_lines_table(spark, source):
        return read_table(spark, source, "export_lines")
    lines_df = read_csv_lines(
        spark.read, source, "*" if is_file(spark, source) else CSV_GLOB
    )
    if not lines_df.inputFiles():
        raise FileNotFoundError(f"{source} holds no patient exports. {_SOURCE_HINT}")
    return with_line_numbers(lines_df)


def read_csv_lines(
    reader: DataFrameReader | DataStreamReader, path: str, glob_pattern: str = CSV_GLOB
) -> DataFrame:
    """Read plain or compressed CSV files as raw lines with file and input split metadata."""
    return reader.text(
        path, pathGlobFilter=glob_pattern, recursiveFileLookup=True
    ).selectExpr(
        "xxhash64(_metadata.file_path) AS file_id",
        "_metadata.file_path AS file_path",
        "_metadata.file_block_start AS split_start",
        """timestampadd(MILLISECOND, unix_millis(_metadata.file_modification_time), TIMESTAMP_NTZ '1970-01-01')
        AS received_at""",
        "value AS line_text",
    )


def with_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Add per-file line numbers to `read_csv_lines` output without shuffling a whole file into one task.

    Row IDs are consecutive within an input split, so a line number is the row ID plus a per-split offset.
    The first scan only counts lines and persists no text. Later scans must produce the same splits, so
    the minimum partition count, which otherwise depends on cluster size, is pinned. A scan with different
    splits fails instead of returning incorrect line numbers.
    """
    spark = lines_df.sparkSession
    if not spark.conf.get(_MIN_SPLITS_SETTING, None):
        spark.conf.set(_MIN_SPLITS_SETTING, str(spark.sparkContext.defaultParallelism))
    indexed_df = with_expressions(lines_df, read_no="monotonically_increasing_id()")
    split_keys = ["file_id", "split_start"]
    split_offsets_df = with_expressions(
        aggregate_by(
            indexed_df, split_keys, first_read="min(read_no)", last_read="max(read_no)"
        ),
        last_line="sum(last_read - first_read + 1) OVER (PARTITION BY file_id ORDER BY split_start)",
    )
    line_no_expr = """IF(read_no BETWEEN first_read AND last_read, last_line - (last_read - read_no),
        raise_error('The exports or the settings for splitting them changed while they were read.')) AS line_no"""
    joined_df = Lookup(materialize(split_offsets_df), split_keys, max_salts=1).attach(
        indexed_df
    )
    return joined_df.selectExpr(
        "file_id", "file_path", line_no_expr, "received_at", "line_text"
    )

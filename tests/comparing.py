"""Helpers for comparing a job's result with its reference SQL query."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from pulsegate.jobs import JOBS
from pulsegate.plans import (
    evaluation_sql,
    ingest_sql,
    preparation_sql,
    quality_sql,
    serving_sql,
    tracking_sql,
)
from pulsegate.streaming import final_results_sql

SQL_MODULES = (
    ingest_sql,
    quality_sql,
    preparation_sql,
    evaluation_sql,
    serving_sql,
    tracking_sql,
    final_results_sql,
)
SQL = {
    name: getattr(module, name.upper())
    for name in JOBS
    for module in SQL_MODULES
    if hasattr(module, name.upper())
}


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query with the Parquet tables in `data_dir` registered as views."""
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            conn.sql(f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')")
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(
    result_df: DataFrame, data_dir: str | Path, job_name: str
) -> None:
    assert_same_rows(result_df.toArrow(), run_sql(data_dir, SQL[job_name]))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and comparing doubles to nine significant digits."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        differences = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert not differences, f"in {actual_row}"


def _sorted_rows(table: pa.Table) -> list[dict]:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pylist()


def _values_match(got, wanted) -> bool:
    if type(got) is not type(wanted):
        return False
    if isinstance(got, list):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    return (
        math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
        if isinstance(got, float)
        else got == wanted
    )

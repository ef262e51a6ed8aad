"""Parse the lines of clinic CSV exports into typed patient records.

Input rows have `file_id`, `line_no`, `received_at` and `line_text`. Each line is joined to its file's header
through a lookup and parsed within its partition, so a large file is parsed in parallel by all tasks that read it.
"""

from pyspark.sql import DataFrame

from pulsegate.fields import (
    BINARY_FEATURES,
    INPUT_COLUMNS,
    LABEL,
    NUMERIC_INPUTS,
    PATIENT_ID,
    TEXT_INPUTS,
)
from pulsegate.functions.csv_cells import (
    CELL_TYPES,
    infer_cell_type,
    csv_cells,
    header_names,
    text_cell,
)
from pulsegate.functions.numbers import finite_or_null, number_from_text
from pulsegate.functions.sql import string, string_literals
from pulsegate.operators.lookup import Lookup
from pulsegate.operators.shaping import (
    with_expressions,
    with_mapped_columns,
    with_column_once,
    latest_per_key,
    ensure_parallelism,
    aggregate_by,
)
from pulsegate.sources.storage import materialize

_TEXT_COLUMNS = (PATIENT_ID, *TEXT_INPUTS)
_RECORD_VERSION = ("received_at", "source_file_id", "source_line_no")

RECORD_COLUMNS = (PATIENT_ID, *INPUT_COLUMNS, LABEL)
RECORD_SCHEMA = ", ".join(
    f"{name} {'INT' if name == LABEL else 'STRING' if name in _TEXT_COLUMNS else 'DOUBLE'}"
    for name in RECORD_COLUMNS
)
FILE_STATUS = "coalesce(status, 'no_header')"


def file_columns(lines: DataFrame) -> list[str]:
    """Return the columns that identify the source file: `file_id`, plus `file_path` for lines read from CSV files."""
    return [name for name in ("file_id", "file_path") if name in lines.columns]


def parse_headers(lines: DataFrame) -> DataFrame:
    """Return the normalised `column_names` and validation `status` of each file that has a header line."""
    headers = lines.filter("line_no = 1").selectExpr(
        "file_id", f"{header_names('line_text')} AS column_names"
    )
    return with_expressions(
        headers,
        status=f"""CASE WHEN NOT array_contains(column_names, '{LABEL}') THEN 'no_target'
            WHEN size(array_distinct(column_names)) < size(column_names) THEN 'duplicate_name'
            ELSE 'ok' END""",
    )


def header_report(lines: DataFrame) -> DataFrame:
    """Report each file's header status, missing input columns and extra columns."""
    files = aggregate_by(lines, file_columns(lines), data_lines="count_if(line_no > 1)")
    with_headers = with_expressions(
        files.join(parse_headers(lines), "file_id", "left"),
        column_names="nvl(column_names, array())",
    )
    return with_headers.selectExpr(
        *file_columns(lines),
        f"{FILE_STATUS} AS status",
        "column_names",
        f"sort_array(array_except(array({string_literals(INPUT_COLUMNS)}), column_names)) AS missing_inputs",
        f"sort_array(array_except(column_names, array({string_literals(RECORD_COLUMNS)}))) AS extra_columns",
        "data_lines",
    )


def validate_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Return the data lines with their parsed `cells`, label and rejection `reason` (null for valid lines).

    Headers are parsed from `lines` unless the output of `parse_headers` is passed as `headers`.
    """
    headers = materialize(parse_headers(lines)) if headers is None else headers
    # Many files share a header, so deduplicate the layouts and reference them by `layout_id`.
    files = with_expressions(headers, layout_id="xxhash64(to_json(column_names))")
    layouts = with_expressions(
        files.select("layout_id", "column_names", "status").distinct(),
        width="size(column_names)",
        places=f"transform(array({string_literals(RECORD_COLUMNS)}), name -> int(array_position(column_names, name)) - 1)",
    )
    with_layout_id = Lookup(files.select("file_id", "layout_id"), ["file_id"]).attach(
        ensure_parallelism(lines.filter("line_no > 1"))
    )
    with_layout = (
        Lookup(layouts, ["layout_id"]).attach(with_layout_id).drop("layout_id")
    )
    with_cells = with_column_once(
        with_layout, "cells", f"IF(status = 'ok', {csv_cells('line_text')}, NULL)"
    )
    return with_expressions(
        with_column_once(with_cells, LABEL, number_from_text(_cell(LABEL))),
        reason=f"""CASE WHEN NOT status <=> 'ok' THEN {FILE_STATUS}
            WHEN line_text = '' OR size(cells) != width THEN 'cell_count'
            WHEN NOT coalesce({LABEL} IN (0, 1), false) THEN 'bad_label' END""",
    )


def accepted_records(validated_lines: DataFrame) -> DataFrame:
    """Return the accepted lines as typed records. Missing columns, null tokens and malformed numbers become null."""
    return route_lines(validated_lines.filter("reason IS NULL")).drop(
        "reason", "line_text"
    )


def route_lines(validated_lines: DataFrame) -> DataFrame:
    """Return all data lines: accepted ones as typed records, rejected ones with their `reason` and `line_text`."""
    typed = with_expressions(validated_lines, places="IF(reason IS NULL, places, NULL)")
    for names, parser in (
        (_TEXT_COLUMNS, text_cell),
        ((*NUMERIC_INPUTS, *BINARY_FEATURES), number_from_text),
    ):
        typed = with_mapped_columns(
            typed, {name: _cell(name) for name in names}, parser
        )
    return typed.selectExpr(
        *file_columns(validated_lines),
        "line_no",
        "received_at",
        PATIENT_ID,
        *INPUT_COLUMNS,
        f"IF(reason IS NULL, int({LABEL}), NULL) AS {LABEL}",
        "reason",
        "IF(reason IS NULL, NULL, line_text) AS line_text",
    )


def infer_column_types(validated_lines: DataFrame) -> DataFrame:
    """Count the cell types per file and column over the accepted lines, and infer each column's data type."""
    file_keys = file_columns(validated_lines)
    cells = validated_lines.filter("reason IS NULL").selectExpr(
        *file_keys, "column_names", "posexplode(cells) AS (place, cell)"
    )
    cell_types = cells.selectExpr(
        *file_keys,
        "column_names[place] AS column_name",
        f"{infer_cell_type('cell')} AS kind",
    )
    count_exprs = {
        f"{cell_type}_cells": f"count_if(kind = {string(cell_type)})"
        for cell_type in CELL_TYPES
    }
    return aggregate_by(
        cell_types, [*file_keys, "column_name"], **count_exprs
    ).selectExpr(
        *file_keys,
        "column_name",
        """CASE WHEN text_cells > 0 THEN 'string' WHEN null_cells + decimal_cells = 0 THEN 'bigint'
        ELSE 'double' END AS inferred_type""",
        *count_exprs,
    )


def to_merge_target(patients: DataFrame) -> DataFrame:
    """Convert a patient table to the `merge_records` target schema, with rows versioned older than any export."""
    return patients.selectExpr(
        *(
            name if name in _TEXT_COLUMNS else f"{finite_or_null(name)} AS {name}"
            for name in (PATIENT_ID, *INPUT_COLUMNS)
        ),
        LABEL,
        "'kept' AS merge_action",
        "CAST(NULL AS BIGINT) AS source_file_id",
        "CAST(NULL AS BIGINT) AS source_line_no",
        "CAST(NULL AS TIMESTAMP_NTZ) AS received_at",
    )


def merge_records(target: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert each patient's latest exported record, replacing the whole row.

    Each target row tracks its source line and is overwritten only by a newer one, so the merge is
    idempotent and files can be merged in any order or across batches. When there are few changes,
    only the target's key and lineage columns are shuffled.
    """
    source = records.withColumnsRenamed(
        {"file_id": "source_file_id", "line_no": "source_line_no"}
    )
    latest = latest_per_key(
        source.filter(f"{PATIENT_ID} IS NOT NULL"), [PATIENT_ID], _RECORD_VERSION
    )
    new_version, old_version = (
        ", ".join(f"{alias}.{name}" for name in _RECORD_VERSION)
        for alias in ("new", "old")
    )
    target_versions = target.select(PATIENT_ID, "merge_action", *_RECORD_VERSION)
    newer = (
        latest.alias("new")
        .join(target_versions.alias("old"), PATIENT_ID, "left")
        .filter(f"({new_version}) > ({old_version})")
    )
    action_expr = "IF(nvl(old.merge_action, 'inserted') = 'inserted', 'inserted', 'updated') AS merge_action"
    changes = materialize(
        newer.selectExpr(
            *(f"new.{name}" for name in (*RECORD_COLUMNS, *_RECORD_VERSION)),
            action_expr,
        )
    )
    return (
        Lookup(changes.select(PATIENT_ID), [PATIENT_ID], max_salts=1)
        .attach(target, "anti")
        .unionByName(changes)
    )


def _cell(name: str) -> str:
    return f"get(cells, places[{RECORD_COLUMNS.index(name)}])"

"""DuckDB SQL equivalents of the ingestion jobs."""

from pulsegate.fields import INPUT_COLUMNS, TEXT_INPUTS
from pulsegate.plans.shared_sql import (
    SUBMISSION_CTES,
    expand_template,
    listed,
    parse_number,
    finite_or_null,
    is_parsable_pressure,
    trimmed,
)

_NULL_WORDS = "('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', 'None')"
_CELL = """("([^"]|"")*"|[^",]*),"""


def _typed_column_sql(name: str) -> str:
    cell = f"cells[list_position(column_names, '{name}')]"
    is_text = name in ("patient_id", *TEXT_INPUTS)
    return f"{f'CASE WHEN {cell} NOT IN {_NULL_WORDS} THEN {cell} END' if is_text else parse_number(cell)} AS {name}"


# CTEs: `files` has each file's header, `judged` each data line and any rejection reason, `loaded` the typed valid rows.
EXPORTS = f"""
    cut AS MATERIALIZED (
        SELECT *, CASE WHEN line_no = 1 AND starts_with(line_text, chr(65279)) THEN line_text[2:] ELSE line_text END
                || ',' AS closed,
            CASE WHEN regexp_full_match(closed, '({_CELL})*') THEN list_transform(
                regexp_extract_all(closed, '{_CELL}', 1),
                lambda cell: CASE WHEN starts_with(cell, '"') THEN replace(cell[2:-2], '""', '"') ELSE cell END)
            ELSE [] END AS cells
        FROM export_lines),
    headers AS (
        SELECT file_id, list_transform(cells, lambda cell: replace(lower({trimmed("cell")}), ' ', '_')) AS header
        FROM cut WHERE line_no = 1),
    files AS (
        SELECT file_id, data_lines, coalesce(header, []) AS column_names,
            CASE WHEN header IS NULL THEN 'no_header'
                WHEN NOT list_contains(header, 'heart_attack_risk') THEN 'no_target'
                WHEN list_unique(header) < len(header) THEN 'duplicate_name' ELSE 'ok' END AS status
        FROM (SELECT file_id, count(*) FILTER (line_no > 1) AS data_lines FROM export_lines GROUP BY file_id)
        LEFT JOIN headers USING (file_id)),
    judged AS (
        SELECT *, {_typed_column_sql("heart_attack_risk")},
            CASE WHEN status != 'ok' THEN status
                WHEN line_text = '' OR len(cells) != len(column_names) THEN 'cell_count'
                WHEN heart_attack_risk IS NULL OR heart_attack_risk NOT IN (0, 1) THEN 'bad_label' END AS reason
        FROM cut JOIN files USING (file_id) WHERE line_no > 1),
    loaded AS (
        SELECT file_id, line_no, {", ".join(map(_typed_column_sql, ("patient_id", *INPUT_COLUMNS)))},
            heart_attack_risk::INT AS heart_attack_risk, received_at
        FROM judged WHERE reason IS NULL)"""

# `field_values`: one row per JSON object and input field, with its JSON type and whether coercion succeeds.
FIELD_VALUES = f"""{SUBMISSION_CTES},
    field_values AS ({
    " UNION ALL ".join(
        f'''SELECT submission_id, submitted_at, status, '{name}' AS field_name, json_type(document, '{name}') AS kind,
            document ->> '{name}' AS content,
                {is_parsable_pressure(name) if name == "blood_pressure" else f"{name} IS NOT NULL"} AS survives
        FROM objects'''
        for name in INPUT_COLUMNS
    )
})"""

LOAD_PATIENT_EXPORTS = f"WITH {EXPORTS} SELECT * EXCLUDE (received_at) FROM loaded"

REJECTED_EXPORT_LINES = f"""
    WITH {EXPORTS} SELECT file_id, line_no, reason, line_text FROM judged WHERE reason IS NOT NULL"""

CHECK_EXPORT_HEADERS = f"""
    WITH {EXPORTS}
    SELECT file_id, status, column_names,
        list_sort(list_filter({listed(INPUT_COLUMNS)}, lambda name: NOT list_contains(column_names, name))) AS missing_inputs,
        list_sort(list_filter(list_distinct(column_names),
            lambda name: NOT list_contains({listed(("patient_id", *INPUT_COLUMNS, "heart_attack_risk"))}, name)))
                AS extra_columns,
        data_lines
    FROM files"""

INFER_EXPORT_TYPES = f"""
    WITH {EXPORTS},
    kinds AS (
        SELECT file_id, column_name,
            CASE WHEN cell IN {_NULL_WORDS} THEN 'null'
                WHEN regexp_full_match({trimmed("cell")}, '[+-]?[0-9]{{1,18}}') THEN 'integer'
                WHEN {parse_number("cell")} IS NOT NULL THEN 'decimal' ELSE 'text' END AS kind
        FROM (SELECT file_id, unnest(column_names) AS column_name, unnest(cells) AS cell FROM judged
            WHERE reason IS NULL))
    SELECT file_id, column_name,
        CASE WHEN bool_or(kind = 'text') THEN 'string' WHEN bool_and(kind = 'integer') THEN 'bigint'
            ELSE 'double' END AS inferred_type,
        {expand_template("count(*) FILTER (kind = '@') AS @_cells", ["null", "integer", "decimal", "text"])}
    FROM kinds GROUP BY file_id, column_name"""

MERGE_EXPORTS_INTO_PATIENTS = f"""
    WITH {EXPORTS},
    winners AS (
        SELECT * FROM loaded WHERE patient_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY received_at DESC, file_id DESC, line_no DESC) = 1)
    SELECT patient_id, {", ".join(INPUT_COLUMNS)}, heart_attack_risk,
        CASE WHEN patient_id IN (SELECT patient_id FROM patients) THEN 'updated' ELSE 'inserted' END AS merge_action,
        file_id AS source_file_id
    FROM winners
    UNION ALL
    SELECT patient_id, {", ".join(name if name in TEXT_INPUTS else finite_or_null(name) for name in INPUT_COLUMNS)},
        heart_attack_risk, 'kept', NULL
    FROM patients ANTI JOIN winners USING (patient_id)"""

CHECK_SUBMISSION_FIELDS = f"""
    WITH {SUBMISSION_CTES}
    SELECT submission_id, status, CASE WHEN status != 'bad_json' THEN absent END AS missing_fields,
        list_sort(list_filter(sent_keys, lambda name: NOT list_contains({listed(INPUT_COLUMNS)}, name))) AS extra_fields
    FROM sent"""

COERCE_SUBMISSIONS = f"WITH {SUBMISSION_CTES} SELECT submission_id, {', '.join(INPUT_COLUMNS)} FROM complete"

COERCION_REJECTS = f"""
    WITH {FIELD_VALUES}
    SELECT submission_id, field_name,
        CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(kind)
            ELSE 'number' END AS json_type,
        CASE WHEN kind = 'VARCHAR' THEN content END AS raw_text
    FROM field_values WHERE status = 'ok' AND kind != 'NULL' AND NOT survives"""

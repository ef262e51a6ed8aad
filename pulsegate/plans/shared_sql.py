"""Shared SQL fragments for the DuckDB reference queries that reproduce the jobs' results.

The queries prioritize readability over scalability and share no logic with the Spark jobs.
"""

from collections.abc import Iterable

from pulsegate.fields import (
    BINARY_FEATURES,
    CATEGORICAL_FEATURES,
    INPUT_COLUMNS,
    NUMERIC_FEATURES,
    NUMERIC_INPUTS,
)


def listed(values: Iterable[str]) -> str:
    """Format strings as a DuckDB list literal."""
    return "[" + ", ".join(f"'{value}'" for value in values) + "]"


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for the `@` placeholders in the template and join the results."""
    return separator.join(template.replace("@", name) for name in names)


def trimmed(expr: str) -> str:
    """Build SQL that trims leading and trailing whitespace."""
    return f"trim({expr}, ' ' || chr(9) || chr(10) || chr(13))"


def finite_or_null(expr: str) -> str:
    """Build SQL that casts a number to double, returning null if it is not finite."""
    return f"(CASE WHEN isfinite({expr}::DOUBLE) THEN {expr}::DOUBLE END)"


def parse_number(expr: str) -> str:
    """Build SQL that parses a string as a finite decimal number, returning null if it is invalid."""
    return rf"""(CASE WHEN regexp_full_match({trimmed(expr)}, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
        THEN {finite_or_null(f"TRY_CAST({trimmed(expr)} AS DOUBLE)")} END)"""


def share(numerator: str, denominator: str) -> str:
    """Build SQL for a ratio that is 0 when the denominator is zero."""
    return f"coalesce(({numerator})::DOUBLE / nullif({denominator}, 0), 0)"


def risk_band_sql(score: str, threshold: str) -> str:
    """Build SQL that maps a score to its risk band."""
    return f"""CASE WHEN {score} < {threshold} THEN 'BELOW THRESHOLD'
        WHEN {score} < {threshold} + 0.05e0 THEN 'SCREENING RANGE' ELSE 'ABOVE THRESHOLD' END"""


def is_well_formed_pressure(pressure: str) -> str:
    """Build a predicate that checks that a blood pressure string is exactly two slash-separated integers."""
    integer_checks = " AND ".join(
        f"regexp_full_match({trimmed(f'''split_part({pressure}, '/', {index})''')}, '[+-]?[0-9]+')"
        for index in (1, 2)
    )
    return (
        f"coalesce(len(string_split({pressure}, '/')) = 2 AND {integer_checks}, false)"
    )


def is_parsable_pressure(pressure: str) -> str:
    """Build a predicate that checks that the first two parts of a blood pressure string are numeric."""
    return (
        "("
        + " AND ".join(
            f"{parse_number(f'''split_part({pressure}, '/', {index})''')} IS NOT NULL"
            for index in (1, 2)
        )
        + ")"
    )


def pressure_columns(pressure: str = "blood_pressure") -> str:
    """Build select expressions that parse blood pressure into `systolic_bp` and `diastolic_bp`."""
    return ", ".join(
        f"CASE WHEN {is_parsable_pressure(pressure)} THEN {parse_number(f'''split_part({pressure}, '/', {index})''')} END AS {name}"
        for index, name in ((1, "systolic_bp"), (2, "diastolic_bp"))
    )


def unpivot(
    table: str, id_columns: str, value_columns: Iterable[str], value_template: str = "@"
) -> str:
    """Build a query that unpivots columns into rows of `field_no`, `field_name` and `value`."""
    return " UNION ALL ".join(
        f"SELECT {id_columns}, {index} AS field_no, '{name}' AS field_name, {value_template.replace('@', name)} AS value FROM {table}"
        for index, name in enumerate(value_columns, start=1)
    )


def curve_ctes(group_keys: str) -> str:
    """Build the CTEs `curve` (one row per group and distinct score) and `areas` (AUCs per group) from `scores`."""
    return f"""
    curve AS (
        SELECT {group_keys}, score AS threshold, count(*) AS tied_rows, sum(label)::BIGINT AS tied_positives,
            (sum(count(*)) OVER downward)::BIGINT AS flagged, (sum(sum(label)) OVER downward)::BIGINT AS true_positives,
            (sum(count(*)) OVER whole)::BIGINT AS row_count, (sum(sum(label)) OVER whole)::BIGINT AS positives
        FROM scores GROUP BY {group_keys}, score
        WINDOW whole AS (PARTITION BY {group_keys}), downward AS (PARTITION BY {group_keys} ORDER BY score DESC)),
    areas AS (
        SELECT {group_keys}, row_count, positives,
            (sum(tied_positives * (row_count - flagged + (tied_rows + 1) / 2)) - positives * (positives + 1) / 2)
                / nullif(positives * (row_count - positives), 0) AS roc_auc,
            sum(tied_positives * true_positives / flagged) / nullif(positives, 0) AS pr_auc
        FROM curve GROUP BY {group_keys}, row_count, positives)"""


def operating_point_ctes(group_keys: str) -> str:
    """Extend `curve_ctes` over `scores` with `points`, which has one row per group and precision floor."""
    return f"""{curve_ctes(group_keys)},
    lowest AS (
        SELECT {group_keys}, precision_floor,
            min(threshold) FILTER (true_positives / flagged >= precision_floor) AS threshold
        FROM (SELECT *, unnest([0.3e0, 0.4e0]) AS precision_floor FROM curve) GROUP BY {group_keys}, precision_floor),
    found AS (
        SELECT {group_keys}, precision_floor, threshold IS NOT NULL AS reachable, coalesce(threshold, 1) AS threshold,
            coalesce(true_positives / flagged, 1) AS precision, coalesce(true_positives / positives, 0) AS recall
        FROM lowest LEFT JOIN curve USING ({group_keys}, threshold)),
    points AS (
        SELECT found.*, avg((score >= threshold)::INT) AS predicted_positive_rate
        FROM found JOIN scores USING ({group_keys}) GROUP BY ALL)"""


def confusion_aggregates(prediction: str, label: str = "label") -> str:
    """Build aggregate expressions for the four confusion matrix counts."""
    return f"""count(*) FILTER ({prediction} AND {label} = 1) AS true_positives,
        count(*) FILTER ({prediction} AND {label} = 0) AS false_positives,
        count(*) FILTER (NOT {prediction} AND {label} = 1) AS false_negatives,
        count(*) FILTER (NOT {prediction} AND {label} = 0) AS true_negatives"""


def json_object(expr: str) -> str:
    """Build SQL that returns a string if it is a single strict JSON object, otherwise null.

    DuckDB's own validation also accepts trailing commas, NaN and Infinity.
    """
    outside_strings = rf"""regexp_replace({expr}, '"([^"\\]|\\.)*"', '""', 'g')"""
    return rf"""CASE WHEN json_valid({expr}) AND starts_with({trimmed(expr)}, '{{')
        AND NOT regexp_matches({outside_strings}, '(?i),\s*[\]}}]|nan|inf') THEN {expr} END"""


def json_text(key: str) -> str:
    """Build SQL that extracts a key from `document`, returning null unless its value is a string."""
    return f"(CASE WHEN json_type(document, '{key}') = 'VARCHAR' THEN document ->> '{key}' END)"


def _coercion_sql(name: str) -> str:
    json_type = f"json_type(document, '{name}')"
    raw_value = f"(document ->> '{name}')"
    if name in NUMERIC_INPUTS:
        return f"CASE WHEN {json_type} = 'BOOLEAN' THEN ({raw_value} = 'true')::DOUBLE ELSE {parse_number(raw_value)} END"
    if name in BINARY_FEATURES:
        return f"""CASE WHEN {json_type} NOT IN ('BOOLEAN', 'VARCHAR') THEN trunc({parse_number(raw_value)})
            WHEN lower({trimmed(raw_value)}) IN ('1', 'true', 't', 'yes', 'y') THEN 1
            WHEN lower({trimmed(raw_value)}) IN ('0', 'false', 'f', 'no', 'n') THEN 0 END"""
    return (
        f"replace({json_text(name)}, ' ', '')"
        if name == "blood_pressure"
        else json_text(name)
    )


FROZEN_THRESHOLD_SQL = "0.380669721e0"
PRECISION = share("true_positives", "true_positives + false_positives")
RECALL = share("true_positives", "true_positives + false_negatives")
F1 = share(
    "2 * true_positives", "2 * true_positives + false_positives + false_negatives"
)

USABLE_SCORES = "SELECT * FROM run_scores WHERE label IN (0, 1) AND isfinite(score)"
LABELLED_CTE = f"labelled AS (SELECT *, {pressure_columns()} FROM patients WHERE heart_attack_risk IN (0, 1))"

# `sent`: deduplicated submissions with their JSON keys. `objects`: those that are JSON objects, with typed inputs.
SUBMISSION_CTES = f"""
    documents AS MATERIALIZED (SELECT DISTINCT *, {json_object("payload")} AS document FROM submissions),
    sent AS (
        SELECT *, json_keys(document) AS sent_keys,
            list_sort(list_filter({listed(INPUT_COLUMNS)}, lambda name: NOT list_contains(sent_keys, name))) AS absent,
            CASE WHEN document IS NULL THEN 'bad_json' WHEN len(absent) > 0 THEN 'missing_fields'
                ELSE 'ok' END AS status
        FROM documents),
    objects AS (
        SELECT *, {", ".join(f"{_coercion_sql(name)} AS {name}" for name in INPUT_COLUMNS)} FROM sent WHERE document IS NOT NULL),
    complete AS (SELECT * FROM objects WHERE status = 'ok')"""

# `models`: all models with their status. `loadable`: the valid models. `current_model`: the latest valid model.
MODEL_CTES = f"""
    cards AS MATERIALIZED (SELECT *, {json_object("card_json")} AS document FROM model_cards),
    models AS (
        SELECT model_id, published_at, coalesce(terms, 0) AS term_count, {json_text("model_name")} AS model_name,
            {parse_number("(document ->> 'threshold')")} AS threshold,
            {parse_number("(document ->> 'precision_floor')")} AS precision_floor,
            left({json_text("created_at")}, 10) AS created_day,
            list_filter(['model_name', 'precision_floor', 'threshold'],
                lambda name: NOT list_contains(json_keys(document), name)) AS absent,
            CASE WHEN terms IS NULL OR card_json IS NULL THEN 'missing_artifact' WHEN document IS NULL THEN 'bad_json'
                WHEN len(absent) > 0 THEN 'missing_keys'
                    WHEN threshold IS NULL OR precision_floor IS NULL THEN 'bad_number'
                ELSE 'ok' END AS status
        FROM cards FULL JOIN (SELECT model_id, count(*) AS terms FROM model_terms GROUP BY model_id) USING (model_id)),
    loadable AS (SELECT model_id, published_at, model_name, threshold, precision_floor FROM models WHERE status = 'ok'),
    current_model AS (SELECT * FROM loadable ORDER BY published_at DESC, model_id DESC LIMIT 1)"""

# `scored`: one row per row of `asked` (`record_id`, `model_id` and the inputs), scored by summing the model's terms.
SCORING_CTES = f"""
    measured AS MATERIALIZED (SELECT *, {pressure_columns("replace(blood_pressure, ' ', '')")} FROM asked),
    terms AS (SELECT * FROM model_terms
        WHERE {expand_template("isfinite(@)", ["fill_value", "center", "spread", "weight"], " AND ")}),
    standardized AS (
        SELECT record_id, model_id, field_name, weight, value IS NULL AS is_filled,
            (coalesce(value, fill_value) - center) / (CASE WHEN spread = 0 THEN 1 ELSE spread END) AS z
        FROM ({unpivot("measured", "record_id, model_id", NUMERIC_FEATURES, finite_or_null("@"))})
        JOIN terms USING (model_id, field_name) WHERE term_kind = 'numeric' AND qualifier = ''),
    parts AS (
        SELECT record_id, model_id, 'numeric' AS term_kind, weight * z AS part FROM standardized
        UNION ALL SELECT record_id, model_id, term_kind, weight
            FROM measured JOIN terms USING (model_id) WHERE term_kind = 'intercept' AND field_name = ''
        UNION ALL SELECT a.record_id, a.model_id, term_kind, terms.weight * a.z * b.z
            FROM terms JOIN standardized a USING (model_id, field_name)
            JOIN standardized b ON (b.record_id = a.record_id AND b.model_id = a.model_id AND b.field_name = qualifier)
            WHERE term_kind = 'product'
        UNION ALL SELECT record_id, model_id, term_kind, weight * coalesce(value, fill_value)
            FROM ({unpivot("measured", "record_id, model_id", BINARY_FEATURES, finite_or_null("@"))})
            JOIN terms USING (model_id, field_name) WHERE term_kind = 'binary'
        UNION ALL SELECT record_id, model_id, term_kind, weight
            FROM ({unpivot("measured", "record_id, model_id", CATEGORICAL_FEATURES)})
            JOIN terms USING (model_id, field_name) WHERE term_kind = 'category' AND value = qualifier
        UNION ALL SELECT record_id, model_id, term_kind, weight * coalesce({finite_or_null("saved_index")}, fill_value)
            FROM measured JOIN terms USING (model_id) LEFT JOIN model_countries USING (model_id, country)
            WHERE term_kind = 'country' AND field_name = 'country'),
    sums AS (
        SELECT record_id, model_id, coalesce(list_sum(list_sort(list(part))), 0) AS log_odds,
            {expand_template("coalesce(sum(part) FILTER (term_kind = '@'), 0) AS @_sum",
                  ["intercept", "numeric", "product", "binary", "category", "country"])}
        FROM measured LEFT JOIN parts USING (record_id, model_id) GROUP BY record_id, model_id),
    scored AS (
        SELECT *, 1 / (1 + exp(-log_odds)) AS risk_score, risk_score >= threshold AS is_high_risk,
            {risk_band_sql("risk_score", "threshold")} AS risk_band
        FROM sums JOIN loadable USING (model_id))"""

# `screened`: complete submissions that request a loadable model, with that model's prediction.
SCREENING_CTES = f"""{SUBMISSION_CTES}, {MODEL_CTES},
    asked AS (SELECT *, submission_id AS record_id FROM complete SEMI JOIN loadable USING (model_id)), {SCORING_CTES},
    screened AS (SELECT * FROM asked JOIN scored USING (record_id, model_id))"""

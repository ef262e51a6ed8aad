"""DuckDB SQL equivalents of the data splitting and feature engineering jobs."""

from collections.abc import Sequence

from pulsegate.fields import BINARY_FEATURES, CATEGORICAL_FEATURES, NUMERIC_FEATURES
from pulsegate.plans.shared_sql import (
    LABELLED_CTE,
    SUBMISSION_CTES,
    curve_ctes,
    expand_template,
    listed,
    unpivot,
    finite_or_null,
    pressure_columns,
)

_ONE_HOT = ("sex", "diet", "continent", "hemisphere")
_PATIENT = "patient_id, heart_attack_risk"

_FOLDED = """
    folded AS (
        SELECT *, (3 * (row_number() OVER (PARTITION BY heart_attack_risk ORDER BY patient_id) - 1)
            // count(*) OVER (PARTITION BY heart_attack_risk))::INT AS fold
        FROM patients WHERE heart_attack_risk IN (0, 1))"""

_OUT_OF_FOLD = f"""{_FOLDED},
    lent AS (SELECT country, heart_attack_risk, unnest([(fold + 1) % 3, (fold + 2) % 3]) AS fold FROM folded),
    out_of_fold AS (
        SELECT {_PATIENT}, fold, rate, coalesce(peers, 0) AS peer_count, coalesce(cases, 0) AS peer_positives
        FROM folded
        LEFT JOIN (SELECT fold, sum(heart_attack_risk) / count(*) AS rate FROM lent GROUP BY fold) USING (fold)
        LEFT JOIN (SELECT fold, country, count(*) AS peers, sum(heart_attack_risk) AS cases FROM lent GROUP BY ALL)
            USING (fold, country))"""

# Statistics fitted on the labelled patients, plus all patients' feature values in long format.
_LEARNED = f"""{LABELLED_CTE},
    everyone AS (SELECT *, {pressure_columns()} FROM patients),
    numbers AS ({unpivot("everyone", _PATIENT, NUMERIC_FEATURES, finite_or_null("@"))}),
    flags AS ({unpivot("patients", _PATIENT, BINARY_FEATURES)}),
    texts AS ({unpivot("patients", _PATIENT, CATEGORICAL_FEATURES)}),
    scalings AS (
        SELECT field_name, count(value) AS observed_count, count(*) - count(value) AS missing_count, median_value,
            avg(coalesce(value, median_value)) AS mean_value, stddev_pop(coalesce(value, median_value)) AS std_value,
            CASE WHEN std_value = 0 THEN 1 ELSE std_value END AS divisor
        FROM numbers
        JOIN (SELECT field_name, median(value) AS median_value FROM numbers WHERE heart_attack_risk IN (0, 1)
            GROUP BY ALL)
            USING (field_name)
        WHERE heart_attack_risk IN (0, 1) GROUP BY field_name, median_value),
    modes AS (
        SELECT field_name, value AS mode_value, count(value) AS mode_count,
            (sum(count(*) - count(value)) OVER (PARTITION BY field_name))::BIGINT AS missing_count
        FROM flags WHERE heart_attack_risk IN (0, 1) GROUP BY field_name, value
        QUALIFY row_number() OVER (PARTITION BY field_name ORDER BY count(value) DESC, value) = 1),
    levels AS (
        SELECT field_name, (row_number() OVER (PARTITION BY field_name ORDER BY value NULLS LAST) - 1)::INT AS level_no,
            value AS level_value, count(*) AS patient_count, field_no
        FROM texts WHERE heart_attack_risk IN (0, 1) GROUP BY field_no, field_name, value),
    overall AS (SELECT avg(heart_attack_risk) FROM labelled),
    country_counts AS (
        SELECT country, count(*) AS patient_count, sum(heart_attack_risk)::BIGINT AS positives
        FROM labelled WHERE country IS NOT NULL GROUP BY country),
    standardized AS (
        SELECT patient_id, field_name, field_no, (coalesce(value, median_value) - mean_value) / divisor AS value
        FROM numbers JOIN scalings USING (field_name)),
    filled AS (SELECT patient_id, field_name, field_no, coalesce(value, mode_value) AS value
        FROM flags JOIN modes USING (field_name))"""


def _country_index_sql(smoothing: int) -> str:
    return f"coalesce((positives + {smoothing} * (FROM overall)) / (patient_count + {smoothing}), (FROM overall))"


def _feature_vectors_sql(
    keep: str,
    numeric: Sequence[str] = NUMERIC_FEATURES,
    binary: Sequence[str] = BINARY_FEATURES,
    one_hot: Sequence[str] = _ONE_HOT,
    products: bool = True,
    first_level: int = 0,
    smoothing: int = 20,
) -> str:
    return f"""
    WITH {_LEARNED},
    chosen AS (SELECT *, list_position({listed(numeric)}, field_name) AS place FROM standardized WHERE place > 0),
    entries (patient_id, block_no, major, minor, value) AS (
        SELECT patient_id, 1, place, 0, value FROM chosen
        UNION ALL SELECT patient_id, 2, a.place, b.place, a.value * b.value
            FROM chosen a JOIN chosen b USING (patient_id) WHERE {products} AND a.place < b.place
        UNION ALL SELECT patient_id, 3, list_position({listed(binary)}, field_name) AS place, 0, value FROM filled
            WHERE place > 0
        UNION ALL SELECT patient_id, 4, texts.field_no, level_no, (value IS NOT DISTINCT FROM level_value)::INT
            FROM texts JOIN levels USING (field_name) WHERE field_name IN {listed(one_hot)}
                AND level_no >= {first_level}
        UNION ALL SELECT patient_id, 5, 0, 0, {_country_index_sql(smoothing)} FROM patients LEFT JOIN country_counts
            USING (country))
    SELECT {keep}, list(value ORDER BY block_no, major, minor) AS features
    FROM patients JOIN entries USING (patient_id) GROUP BY {keep}"""


SPLIT_BALANCE = """
    WITH placed AS (
        SELECT heart_attack_risk AS label, row_number() OVER (PARTITION BY heart_attack_risk) AS place,
            count(*) OVER (PARTITION BY heart_attack_risk) AS members, 7 * members // 10 AS train
        FROM patients WHERE heart_attack_risk IN (0, 1)),
    assigned AS (
        SELECT label, unnest(CASE WHEN place <= train THEN ['train', 'train_val', 'all']
            WHEN place <= train + (members - train) // 2 THEN ['val', 'train_val', 'all']
            ELSE ['test', 'all'] END) AS split_name
        FROM placed)
    SELECT split_name, count(label) AS patient_count, count(*) FILTER (label = 1) AS positives,
        avg(label) AS positive_rate,
        patient_count / nullif(2 * (patient_count - positives), 0) AS negative_weight,
        patient_count / nullif(2 * positives, 0) AS positive_weight
    FROM (SELECT unnest(['train', 'val', 'test', 'train_val', 'all']) AS split_name)
    LEFT JOIN assigned USING (split_name) GROUP BY split_name"""

STRATIFIED_FOLDS = f"WITH {_FOLDED} SELECT {_PATIENT}, fold FROM folded"

FIT_NUMERIC_STATS = f"WITH {_LEARNED} SELECT field_name AS feature_name, * EXCLUDE (field_name) FROM scalings"

FIT_BINARY_MODES = f"WITH {_LEARNED} SELECT field_name AS feature_name, * EXCLUDE (field_name) FROM modes"

FIT_CATEGORY_LEVELS = f"WITH {_LEARNED} SELECT * EXCLUDE (field_no) FROM levels"

FIT_COUNTRY_RISK = f"""
    WITH {_LEARNED}
    SELECT *, (FROM overall) AS global_rate, {_country_index_sql(20)} AS country_risk_index FROM country_counts"""

APPLY_COUNTRY_RISK = f"""
    WITH {_LEARNED}, {SUBMISSION_CTES}
    SELECT submission_id, country, {_country_index_sql(20)} AS country_risk_index, patient_count IS NULL AS is_fallback
    FROM objects LEFT JOIN country_counts USING (country)"""

OUT_OF_FOLD_COUNTRY_RISK = f"""
    WITH {_OUT_OF_FOLD}
    SELECT patient_id, fold, peer_count, (peer_positives + 20 * rate) / (peer_count + 20) AS country_risk_index
    FROM out_of_fold"""

COUNTRY_SMOOTHING_SWEEP = f"""
    WITH {_OUT_OF_FOLD},
    scores AS (
        SELECT smoothing, heart_attack_risk AS label,
            round(CASE WHEN peer_count = 0 THEN rate
                ELSE (peer_positives + smoothing * rate) / (peer_count + smoothing) END, 9)
                AS score
        FROM (SELECT *, unnest([0, 5, 20, 100, 500]) AS smoothing FROM out_of_fold)),
    {curve_ctes("smoothing")}
    SELECT smoothing, row_count AS patient_count, roc_auc, pr_auc FROM areas"""

IMPUTE_AND_STANDARDIZE = f"""
    WITH {_LEARNED}
    SELECT patient_id, {expand_template("max(value) FILTER (field_name = '@') AS @", NUMERIC_FEATURES)},
        {expand_template("(max(value) FILTER (field_name = '@'))::INT AS @", BINARY_FEATURES)}
    FROM (FROM standardized UNION ALL FROM filled) GROUP BY patient_id"""

ONE_HOT_SUBMISSIONS = f"""
    WITH {_LEARNED}, {SUBMISSION_CTES},
    blocks AS (
        SELECT submission_id, field_name, levels.field_no,
            list((value IS NOT DISTINCT FROM level_value)::INT ORDER BY level_no) AS block
        FROM ({unpivot("objects", "submission_id", _ONE_HOT)}) JOIN levels USING (field_name) GROUP BY ALL)
    SELECT submission_id, flatten(list(block ORDER BY field_no)) AS all_levels,
        flatten(list(block[2:] ORDER BY field_no)) AS drop_first,
        coalesce(list(field_name ORDER BY field_no) FILTER (list_sum(block) = 0), []) AS unseen_fields
    FROM blocks GROUP BY submission_id"""

LINEAR_FEATURE_MATRIX = _feature_vectors_sql(_PATIENT, first_level=1)

TREE_FEATURE_MATRIX = _feature_vectors_sql(_PATIENT, products=False)

CUSTOM_SPEC_FEATURES = _feature_vectors_sql(
    "patient_id",
    ["age", "bmi", "stress_level"],
    ["smoking", "family_history"],
    ["diet", "country"],
    smoothing=50,
)

FEATURE_LAYOUTS = f"""
    WITH {_LEARNED},
    measures AS (SELECT unnest(names) AS name, generate_subscripts(names, 1) AS place
        FROM (SELECT {listed(NUMERIC_FEATURES)} AS names)),
    positions (block_no, block, major, minor, field_name, feature_name) AS (
        SELECT 1, 'numeric', place, 0, name, name FROM measures
        UNION ALL SELECT 2, 'product', a.place, b.place, a.name, a.name || '*' || b.name
            FROM measures a JOIN measures b ON a.place < b.place
        UNION ALL SELECT 3, 'binary', unnest(range({len(BINARY_FEATURES)})), 0, '', unnest({listed(BINARY_FEATURES)})
        UNION ALL SELECT 4, 'one_hot', field_no, level_no, field_name, concat_ws('=', field_name, level_value)
            FROM levels
        UNION ALL SELECT 5, 'index', 0, 0, '', 'country_risk_index')
    SELECT layout, (row_number() OVER (PARTITION BY layout ORDER BY block_no, major, minor))::INT AS feature_no,
        block, feature_name
    FROM (SELECT *, unnest(['linear', 'linear_interactions', 'tree', 'linear_country_both', 'linear_country_one_hot'])
        AS layout FROM positions)
    WHERE CASE block WHEN 'product' THEN layout = 'linear_interactions'
        WHEN 'index' THEN layout != 'linear_country_one_hot'
        WHEN 'one_hot' THEN (minor > 0 OR layout = 'tree') AND (field_name != 'country' OR layout LIKE '%country%')
        ELSE true END"""


def _target_encoding_sql(column: str, label: str) -> str:
    label_filter = f"FILTER ({label} IN (0, 1))"
    global_rate = f"avg({label}) {label_filter} OVER ()"
    category_window = f"{label_filter} OVER (PARTITION BY {column})"
    smoothed_rate = f"(coalesce(sum({label}) {category_window}, 0) + 20 * {global_rate}) / (count(*) {category_window} + 20)"
    return f"CASE WHEN {column} IS NULL THEN {global_rate} ELSE {smoothed_rate} END"


TARGET_ENCODE_COLUMNS = f"""
    SELECT patient_id, {_target_encoding_sql("diet", "heart_attack_risk")} AS diet_risk_index,
        {_target_encoding_sql("blood_pressure", "heart_attack_risk")} AS pressure_risk_index,
        {_target_encoding_sql("age", "diabetes")} AS age_diabetes_index
    FROM patients"""

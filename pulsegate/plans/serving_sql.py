"""DuckDB reference queries for the serving jobs."""

from pulsegate.fields import GEOGRAPHIC_FEATURES
from pulsegate.plans.shared_sql import (
    MODEL_CTES,
    PRECISION,
    RECALL,
    SCORING_CTES,
    SCREENING_CTES,
    SUBMISSION_CTES,
    confusion_aggregates,
    curve_ctes,
    expand_template,
)

_CARD_VALUES = ("model_name", "threshold", "precision_floor", "created_day")
_CURRENT_ID = "(SELECT model_id FROM current_model)"
_PATIENTS_SCORED = f"""{MODEL_CTES},
    asked AS (SELECT *, patient_id AS record_id, {_CURRENT_ID} AS model_id FROM patients), {SCORING_CTES}"""

CHECK_MODEL_ARTIFACTS = f"""
    WITH {MODEL_CTES}
    SELECT model_id, status, CASE WHEN status = 'missing_keys' THEN absent ELSE [] END AS missing_keys, term_count,
        {expand_template("CASE WHEN status = 'ok' THEN @ END AS @", _CARD_VALUES)},
        model_id IN {_CURRENT_ID} AS is_current
    FROM models"""

SCORE_SUBMISSIONS = f"""
    WITH {SCREENING_CTES}
    SELECT submission_id, sent.model_id,
        CASE WHEN NOT coalesce(sent.model_id IN (SELECT model_id FROM loadable), false) THEN 'no_model'
            WHEN sent.status = 'ok' THEN 'scored' ELSE sent.status END AS status,
        risk_score, is_high_risk, threshold AS threshold_used, precision_floor, model_name
    FROM sent LEFT JOIN screened USING (submission_id)"""

SCORE_PATIENT_TABLE = f"""
    WITH {_PATIENTS_SCORED}
    SELECT record_id AS patient_id, model_id, risk_score, is_high_risk, threshold AS threshold_used, risk_band
        FROM scored"""

SCORE_BREAKDOWN = f"""
    WITH {_PATIENTS_SCORED}
    SELECT record_id AS patient_id, model_id, intercept_sum, numeric_sum, product_sum, binary_sum, category_sum,
        country_sum, log_odds
    FROM scored"""

BACKTEST_SAVED_MODELS = f"""
    WITH {MODEL_CTES},
    asked AS (
        SELECT *, patient_id AS record_id, unnest((SELECT list(model_id) FROM loadable)) AS model_id
        FROM patients WHERE heart_attack_risk IN (0, 1)),
    {SCORING_CTES},
    scores AS (
        SELECT model_id, heart_attack_risk AS label, risk_score AS score, is_high_risk
        FROM asked JOIN scored USING (record_id, model_id)),
    {curve_ctes("model_id")},
    judged AS (
        SELECT model_id, threshold, precision_floor, {confusion_aggregates("is_high_risk")}, {PRECISION} AS precision,
            {RECALL} AS recall, precision >= precision_floor AS floor_met
        FROM loadable LEFT JOIN scores USING (model_id) GROUP BY model_id, threshold, precision_floor)
    SELECT judged.*, roc_auc, pr_auc FROM judged LEFT JOIN areas USING (model_id)"""

SERVED_PRECISION_AUDIT = f"""
    WITH {SCREENING_CTES},
    truths AS (
        SELECT submission_id, heart_attack_risk AS label FROM outcomes WHERE heart_attack_risk IN (0, 1)
        QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY confirmed_at DESC, outcome_id DESC) = 1)
    SELECT model_id, date_trunc('month', submitted_at)::DATE AS month_start, count(*) AS scored_count,
        count(*) FILTER (is_high_risk) AS flagged, count(*) - count(label) AS without_outcome,
            {confusion_aggregates("is_high_risk")},
        {PRECISION} AS precision, {RECALL} AS recall, precision >= precision_floor AS floor_met
    FROM screened LEFT JOIN truths USING (submission_id) GROUP BY model_id, month_start, precision_floor"""

MODEL_SWAP_IMPACT = f"""
    WITH {SUBMISSION_CTES}, {MODEL_CTES},
    asked AS (
        SELECT * REPLACE (unnest(list_distinct([model_id, {_CURRENT_ID}])) AS model_id), submission_id AS record_id
        FROM complete),
    {SCORING_CTES}
    SELECT own.model_id AS old_model_id, own.risk_band AS old_band, newer.risk_band AS new_band,
        newer.model_id AS new_model_id, count(*) AS submission_count,
        avg(own.risk_score) AS mean_old_score, avg(newer.risk_score) AS mean_new_score
    FROM complete
    JOIN scored own ON own.record_id = submission_id AND own.model_id = complete.model_id
    JOIN scored newer ON newer.record_id = submission_id AND newer.model_id = {_CURRENT_ID}
    GROUP BY ALL"""

COUNTRY_SHIFT_IMPACT = f"""
    WITH {_PATIENTS_SCORED},
    homes AS (SELECT country, continent, hemisphere FROM patients UNION SELECT country, continent, hemisphere
        FROM countries),
    pulls AS (
        SELECT homes.*, coalesce((
            SELECT sum(weight * CASE term_kind
                WHEN 'category' THEN (qualifier = CASE field_name WHEN 'country' THEN homes.country
                    WHEN 'continent' THEN homes.continent WHEN 'hemisphere' THEN homes.hemisphere END)::INT
                WHEN 'country' THEN (field_name = 'country')::INT * coalesce(saved_index, fill_value) END)
            FROM terms WHERE terms.model_id = {_CURRENT_ID}), 0) AS pull
        FROM homes
        LEFT JOIN (FROM model_countries WHERE model_id = {_CURRENT_ID} AND isfinite(saved_index)) USING (country)),
    moved AS (
        SELECT log_odds - pull AS rest, threshold, is_high_risk,
            unnest((SELECT list({{'country': country, 'pull': pull}}) FROM countries NATURAL JOIN pulls)) AS place
        FROM scored JOIN patients ON patient_id = record_id
        JOIN pulls ON {expand_template("(pulls.@ IS NOT DISTINCT FROM patients.@)", GEOGRAPHIC_FEATURES, " AND ")})
    SELECT place.country AS country, count(*) AS patient_count, avg(score) AS mean_score,
        count(*) FILTER (score >= threshold) AS flagged,
        count(*) FILTER (score >= threshold AND NOT is_high_risk) AS newly_flagged,
        count(*) FILTER (score < threshold AND is_high_risk) AS no_longer_flagged
    FROM (SELECT *, 1 / (1 + exp(-rest - place.pull)) AS score FROM moved) GROUP BY place.country"""

SERVING_INPUT_SKEW = f"""
    WITH {SCREENING_CTES}
    SELECT model_id, field_name, count(*) AS submission_count, count(*) FILTER (is_filled) AS filled_count,
        avg(z) AS mean_value, stddev_pop(z) AS std_value
    FROM standardized GROUP BY model_id, field_name"""

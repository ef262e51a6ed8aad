"""DuckDB reference queries for the streaming jobs' results once all input is processed. Used only by tests."""

from pulsegate.plans.ingest_sql import EXPORTS, FIELD_VALUES
from pulsegate.plans.shared_sql import (
    MODEL_CTES,
    SCORING_CTES,
    SCREENING_CTES,
    SUBMISSION_CTES,
    USABLE_SCORES,
    curve_ctes,
    is_well_formed_pressure,
)

STREAM_LOAD_EXPORTS = f"""
    WITH {EXPORTS}
    SELECT file_id, status, count(line_no) AS accepted_lines, count(*) FILTER (heart_attack_risk = 1) AS positives,
        data_lines - accepted_lines AS rejected_lines
    FROM files LEFT JOIN loaded USING (file_id) GROUP BY file_id, status, data_lines"""

SCREEN_FORM_STREAM = f"""
    WITH {SUBMISSION_CTES}, {MODEL_CTES},
    asked AS (
        SELECT complete.* REPLACE (coalesce(countries.continent, 'Asia') AS continent,
            coalesce(countries.hemisphere, 'Northern Hemisphere') AS hemisphere), submission_id AS record_id
        FROM complete LEFT JOIN countries ON countries.country = complete.country),
    {SCORING_CTES}
    SELECT submission_id, model_id, risk_score, round(100 * risk_score, 1) AS risk_percent, threshold AS threshold_used,
        risk_band, NOT {is_well_formed_pressure("blood_pressure")} AS bp_warning
    FROM asked JOIN scored USING (record_id, model_id)"""

STREAM_DAILY_BANDS = f"""
    WITH {SCREENING_CTES}
    SELECT submitted_at::DATE AS submitted_day, model_id, risk_band, count(*) AS submission_count,
        avg(risk_score) AS mean_score, count(*) FILTER (received_at::DATE > submitted_at::DATE) AS late_count
    FROM screened GROUP BY submitted_day, model_id, risk_band"""

STREAM_INPUT_QUALITY = f"""
    WITH {FIELD_VALUES}
    SELECT submitted_at::DATE AS submitted_day, field_name, count(*) FILTER (kind IS NULL) AS absent_count,
        count(*) FILTER (kind = 'NULL') AS null_count, count(*) FILTER (kind != 'NULL' AND NOT survives) AS lost_count,
        count(*) FILTER (survives) AS readable_count
    FROM field_values GROUP BY submitted_day, field_name"""

STREAM_OUTCOME_MATCH = f"""
    WITH {SCREENING_CTES}
    SELECT outcome_id, submission_id, model_id, risk_score, heart_attack_risk,
        ['true_negative', 'false_negative', 'false_positive',
            'true_positive'][1 + heart_attack_risk + 2 * is_high_risk::INT]
            AS verdict
    FROM screened JOIN (SELECT DISTINCT * FROM outcomes WHERE heart_attack_risk IN (0, 1)) USING (submission_id)
    WHERE confirmed_at BETWEEN submitted_at AND submitted_at + INTERVAL 30 DAY"""

STREAM_OPERATING_POINT = f"""
    WITH scores AS ({USABLE_SCORES}), {curve_ctes("run_id")},
    best AS (
        SELECT steps.run_id, step, true_positives, flagged
        FROM (SELECT run_id, unnest(range(1001)) / 1000 AS step FROM areas) steps
        ASOF JOIN curve ON steps.run_id = curve.run_id AND step <= threshold
        WHERE true_positives / flagged >= 0.4e0 QUALIFY step = min(step) OVER (PARTITION BY steps.run_id))
    SELECT run_id, row_count, positives, step IS NOT NULL AS reachable, coalesce(step, 1) AS threshold,
        coalesce(true_positives / positives, 0) AS recall, coalesce(true_positives / flagged, 1) AS precision
    FROM areas LEFT JOIN best USING (run_id)"""

STREAM_RUN_LOG_STATE = """
    SELECT run_id, entry_kind, entry_name, entry_id, experiment_id, entry_value FROM run_log
    QUALIFY row_number() OVER (PARTITION BY run_id, entry_kind, entry_name
        ORDER BY logged_at DESC, entry_id DESC) = 1"""

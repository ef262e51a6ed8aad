"""DuckDB SQL equivalents of the evaluation jobs."""

from pulsegate.fields import CATEGORICAL_FEATURES
from pulsegate.plans.shared_sql import (
    F1,
    FROZEN_THRESHOLD_SQL,
    PRECISION,
    RECALL,
    USABLE_SCORES,
    risk_band_sql,
    confusion_aggregates,
    curve_ctes,
    expand_template,
    operating_point_ctes,
    unpivot,
    share,
)

_ALL = f"scores AS ({USABLE_SCORES}), {operating_point_ctes('run_id')}"
_TEST = f"scores AS ({USABLE_SCORES} AND split_name = 'test'), {operating_point_ctes('run_id')}"

_FLOOR_COLUMNS = """p@.recall AS recall_at_precision_@, p@.threshold AS threshold_at_precision_@,
    p@.precision AS precision_at_precision_@, p@.predicted_positive_rate AS pred_pos_rate_at_precision_@"""

PR_CURVE = f"""
    WITH {_ALL}
    SELECT run_id, threshold, tied_rows, tied_positives, flagged, true_positives,
        true_positives / flagged AS precision, true_positives / nullif(positives, 0) AS recall
    FROM curve"""

ROC_CURVE = f"""
    WITH {_ALL},
    corners AS (
        SELECT run_id, threshold, true_positives, flagged - true_positives AS false_positives FROM curve
        WINDOW downward AS (PARTITION BY run_id ORDER BY threshold DESC)
        QUALIFY flagged IN (tied_rows, row_count)
            OR tied_rows != lead(tied_rows) OVER downward OR tied_positives != lead(tied_positives) OVER downward
        UNION ALL SELECT run_id, NULL, 0, 0 FROM areas)
    SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY threshold DESC NULLS FIRST) - 1 AS point_no,
        threshold, true_positives, false_positives,
        true_positives / nullif(positives, 0) AS tpr, false_positives / nullif(row_count - positives, 0) AS fpr
    FROM corners JOIN areas USING (run_id)"""

THRESHOLD_SWEEP = f"""
    SELECT run_id, step_no::INT AS step_no, step_no / 100 AS threshold,
        count(*) FILTER (score >= step_no / 100) AS flagged,
        count(*) FILTER (score >= step_no / 100 AND label = 1) AS true_positives,
        {share("true_positives", "flagged")} AS precision, {share("true_positives", "sum(label)")} AS recall,
        flagged / count(*) AS predicted_positive_rate
    FROM (SELECT *, unnest(range(101)) AS step_no FROM ({USABLE_SCORES})) GROUP BY run_id, step_no"""

ROC_AUC = f"WITH {_ALL} SELECT run_id, positives, row_count - positives AS negatives, roc_auc FROM areas"

AVERAGE_PRECISION = f"WITH {_ALL} SELECT run_id, row_count, positives / row_count AS positive_rate, pr_auc FROM areas"

PRECISION_FLOOR_TABLE = f"WITH {_ALL} SELECT * FROM points"

CONFUSION_AT_FLOORS = f"""
    WITH {_ALL}
    SELECT run_id, precision_floor, actual, predicted, threshold,
        count(*) FILTER (label = actual AND (score >= threshold)::INT = predicted) AS row_count
    FROM (SELECT *, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted FROM points)
    JOIN scores USING (run_id) GROUP BY run_id, precision_floor, actual, predicted, threshold"""

CLASSIFICATION_METRICS = f"""
    SELECT run_id, split_name, {confusion_aggregates("score > 0.5")}, (true_positives + true_negatives) / count(*) AS accuracy,
        {PRECISION} AS precision, {RECALL} AS recall, {F1} AS f1, avg((score > 0.5)::INT) AS predicted_positive_rate
    FROM ({USABLE_SCORES}) GROUP BY run_id, split_name"""

SUMMARIZE_RUNS = f"""
    WITH {_TEST}
    SELECT run_id, run_name, model_family, cfg_name, row_count AS test_rows,
        accuracy, usual.precision, usual.recall, f1, roc_auc, pr_auc, {expand_template(_FLOOR_COLUMNS, ["30", "40"])},
        (row_number() OVER (ORDER BY p40.recall DESC, round(pr_auc, 9) DESC NULLS LAST, run_id))::INT AS run_rank
    FROM areas
    JOIN (FROM ({CLASSIFICATION_METRICS}) WHERE split_name = 'test') usual USING (run_id)
    JOIN (FROM points WHERE precision_floor = 0.3e0) p30 USING (run_id)
    JOIN (FROM points WHERE precision_floor = 0.4e0) p40 USING (run_id)
    LEFT JOIN runs USING (run_id)"""

FROZEN_THRESHOLD_REPORT = f"""
    WITH {_TEST},
    frozen AS (
        SELECT run_id, {confusion_aggregates(f"score >= {FROZEN_THRESHOLD_SQL}")}, {PRECISION} AS frozen_precision, {RECALL} AS frozen_recall,
            avg((score >= {FROZEN_THRESHOLD_SQL})::INT) AS frozen_flagged_rate, frozen_precision >= 0.4e0 AS floor_met
        FROM scores GROUP BY run_id)
    SELECT frozen.*, threshold AS derived_threshold, recall AS derived_recall, precision AS derived_precision,
        predicted_positive_rate AS derived_flagged_rate
    FROM frozen JOIN points USING (run_id) WHERE precision_floor = 0.4e0"""

RISK_BAND_OUTCOMES = f"""
    SELECT run_id, risk_band, count(*) FILTER (own_band = risk_band) AS row_count,
        count(*) FILTER (own_band = risk_band AND label = 1) AS positives,
        row_count / count(*) AS share, positives / nullif(row_count, 0) AS positive_rate
    FROM (SELECT *, {risk_band_sql("score", FROZEN_THRESHOLD_SQL)} AS own_band,
        unnest(['BELOW THRESHOLD', 'SCREENING RANGE', 'ABOVE THRESHOLD']) AS risk_band FROM ({USABLE_SCORES}))
    GROUP BY run_id, risk_band"""

SCORE_CALIBRATION = f"""
    SELECT run_id, {expand_template("(score >= 0.@e0)::INT", "123456789", " + ")} AS bin_no, count(*) AS row_count,
        sum(label)::BIGINT AS positives, avg(score) AS mean_score, avg(label) AS positive_rate
    FROM ({USABLE_SCORES}) GROUP BY run_id, bin_no"""

SELECT_AND_FREEZE_THRESHOLD = f"""
    WITH scores AS ({USABLE_SCORES} AND split_name = 'val'), {operating_point_ctes("run_id")},
    chosen AS (SELECT * FROM points JOIN areas USING (run_id) WHERE precision_floor = 0.4e0),
    tested AS (
        SELECT run_id, count(*) AS tested_rows, {confusion_aggregates("score >= threshold")}, {PRECISION} AS test_precision,
            {RECALL} AS test_recall, avg((score >= threshold)::INT) AS test_flagged_rate
        FROM ({USABLE_SCORES} AND split_name = 'test') JOIN chosen USING (run_id) GROUP BY run_id)
    SELECT run_id, threshold, recall AS val_recall, precision AS val_precision, pr_auc AS val_pr_auc,
        coalesce(tested_rows, 0) AS test_rows, test_precision, test_recall, test_flagged_rate,
        row_number() OVER (ORDER BY recall DESC, round(pr_auc, 9) DESC NULLS LAST, run_id) = 1 AS is_chosen
    FROM chosen LEFT JOIN tested USING (run_id)"""

RANK_SEARCH_CANDIDATES = f"""
    WITH scores AS (SELECT * FROM fold_scores WHERE label IN (0, 1) AND isfinite(score)), {curve_ctes("candidate_id, fold")},
    means AS (
        SELECT candidate_id, count(pr_auc)::INT AS scored_folds,
            CASE WHEN count(pr_auc) = (SELECT count(DISTINCT fold)
                FROM fold_scores) THEN avg(pr_auc) END AS mean_pr_auc,
            min(pr_auc) AS min_pr_auc, max(pr_auc) AS max_pr_auc
        FROM (SELECT DISTINCT candidate_id FROM fold_scores) LEFT JOIN areas USING (candidate_id)
            GROUP BY candidate_id),
    ranks AS (SELECT *, (rank() OVER (ORDER BY round(mean_pr_auc, 9) DESC NULLS LAST))::INT AS candidate_rank
        FROM means)
    SELECT *, mean_pr_auc IS NOT NULL
        AND candidate_id = (SELECT min(candidate_id) FROM ranks WHERE candidate_rank = 1) AS is_best
    FROM ranks"""

SUBGROUP_PERFORMANCE = f"""
    WITH paired AS (SELECT * FROM ({USABLE_SCORES}) JOIN patients USING (patient_id))
    SELECT run_id, field_name, value AS group_value, count(*) AS row_count, sum(label)::BIGINT AS positives,
        count(*) FILTER (score >= {FROZEN_THRESHOLD_SQL}) AS flagged,
            count(*) FILTER (score >= {FROZEN_THRESHOLD_SQL} AND label = 1) AS true_positives,
        {share("true_positives", "flagged")} AS precision, {share("true_positives", "positives")} AS recall,
        precision >= 0.4e0 AS floor_met
    FROM ({unpivot("paired", "run_id, label, score", CATEGORICAL_FEATURES)}) WHERE value IS NOT NULL
        GROUP BY run_id, field_name, value"""

COUNTRY_OPERATING_POINTS = f"""
    WITH scores AS (SELECT * FROM ({USABLE_SCORES}) JOIN patients USING (patient_id) WHERE country IS NOT NULL),
    {operating_point_ctes("run_id, country")}
    SELECT run_id, country, row_count, positives, reachable, threshold, recall, precision, predicted_positive_rate
    FROM points JOIN areas USING (run_id, country) WHERE precision_floor = 0.4e0"""

RUN_FLAG_AGREEMENT = f"""
    WITH newest AS (
        SELECT run_id, patient_id, label, score >= {FROZEN_THRESHOLD_SQL} AS flag FROM ({USABLE_SCORES})
        QUALIFY row_number() OVER (PARTITION BY run_id, patient_id ORDER BY scored_at DESC, score DESC, label DESC) = 1)
    SELECT a.run_id AS run_a, b.run_id AS run_b, count(*) AS shared_patients,
        count(*) FILTER (a.flag AND b.flag) AS both_flag, count(*) FILTER (a.flag AND NOT b.flag) AS only_a,
        count(*) FILTER (b.flag AND NOT a.flag) AS only_b, count(*) FILTER (NOT a.flag AND NOT b.flag) AS neither_flags,
        count(*) FILTER (a.flag AND NOT b.flag AND a.label + b.label = 2) AS cases_only_a,
        count(*) FILTER (b.flag AND NOT a.flag AND a.label + b.label = 2) AS cases_only_b
    FROM newest a JOIN newest b ON a.patient_id = b.patient_id AND a.run_id < b.run_id GROUP BY a.run_id, b.run_id"""

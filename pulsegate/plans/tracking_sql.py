"""DuckDB reference queries for the tracking jobs."""

from pulsegate.plans.evaluation_sql import SUMMARIZE_RUNS
from pulsegate.plans.shared_sql import expand_template, parse_number


def _pivot_entry_sql(kind: str) -> str:
    return f"max(entry_value) FILTER (entry_kind = '{kind}' AND entry_name = '@')"


_BOARD = f"""
    entries AS (
        SELECT * FROM run_log QUALIFY row_number() OVER (
            PARTITION BY experiment_id, run_id, entry_kind, entry_name ORDER BY logged_at DESC, entry_id DESC) = 1),
    wide AS (
        SELECT experiment_id, run_id, {expand_template(f"{_pivot_entry_sql('param')} AS @", ["model_name"])},
            {expand_template(f"{_pivot_entry_sql('tag')} AS @", ["stage", "model_type", "cfg_name"])},
            {expand_template(f"{parse_number(_pivot_entry_sql('metric'))} AS @",
                  ["recall_at_precision_40", "threshold_at_precision_40", "pr_auc", "roc_auc"])}
        FROM entries GROUP BY experiment_id, run_id),
    board AS (
        SELECT *, row_number() OVER (PARTITION BY experiment_id
            ORDER BY recall_at_precision_40 DESC NULLS LAST, pr_auc DESC NULLS LAST, run_id) AS run_rank
        FROM wide)"""

RUN_LOG_LEADERBOARD = f"WITH {_BOARD} SELECT * FROM board"

BEST_LOGGED_RUNS = f"""
    WITH {_BOARD}
    SELECT experiment_id, run_id, count(*) OVER (PARTITION BY experiment_id) AS runs_compared,
        recall_at_precision_40, threshold_at_precision_40, pr_auc,
        lead(recall_at_precision_40) OVER (PARTITION BY experiment_id ORDER BY run_rank) AS runner_up_recall,
        coalesce(texts, []) AS params
    FROM board LEFT JOIN (
        SELECT experiment_id, run_id, list(entry_name || '=' || entry_value ORDER BY entry_name) AS texts
        FROM entries WHERE entry_kind = 'param' AND entry_value IS NOT NULL GROUP BY ALL) USING (experiment_id, run_id)
    WHERE recall_at_precision_40 IS NOT NULL QUALIFY run_rank = 1"""

LOG_RUN_METRICS = f"""
    WITH computed AS (
        SELECT run_id, metric_name, metric_value
        FROM (SELECT * EXCLUDE (run_name, model_family, cfg_name, test_rows, run_rank) FROM ({SUMMARIZE_RUNS}))
        UNPIVOT INCLUDE NULLS (metric_value FOR metric_name IN (COLUMNS(* EXCLUDE (run_id))))),
    earlier AS (
        SELECT run_id, entry_name AS metric_name, {parse_number("entry_value")} AS metric_value
        FROM run_log WHERE entry_kind = 'metric'
        QUALIFY row_number() OVER (PARTITION BY run_id, entry_name ORDER BY logged_at DESC, entry_id DESC) = 1)
    SELECT *, 'computed' AS origin FROM computed
    UNION ALL SELECT *, 'logged' FROM earlier ANTI JOIN computed USING (run_id, metric_name)"""

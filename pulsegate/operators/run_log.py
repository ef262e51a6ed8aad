"""Queries over the tracking log, which has one row per logged tag, parameter or metric. The latest entry is used."""

from pyspark.sql import DataFrame

from pulsegate.functions.numbers import number_from_text
from pulsegate.functions.sql import string
from pulsegate.operators.ordering import desc_sort_keys, with_row_number
from pulsegate.operators.shaping import (
    with_expressions,
    latest_per_key,
    aggregate_by,
    union_all,
)
from pulsegate.policy import SELECTION_METRIC
from pulsegate.sources.storage import materialize

RUN_KEYS = ("experiment_id", "run_id")
ENTRY_VERSION = ("logged_at", "entry_id")

# Maps each entry shown on the leaderboard to its entry kind.
REPORTED_ENTRIES = {
    "model_name": "param",
    "stage": "tag",
    "model_type": "tag",
    "cfg_name": "tag",
    "recall_at_precision_40": "metric",
    "threshold_at_precision_40": "metric",
    "pr_auc": "metric",
    "roc_auc": "metric",
}

_LEADERBOARD_SORT_KEYS = (
    *desc_sort_keys(SELECTION_METRIC),
    *desc_sort_keys("pr_auc"),
    "run_id",
)


def pivot_runs(log_df: DataFrame) -> DataFrame:
    """Pivot to one row per run with the latest value of each reported entry. Non-numeric metrics become null."""
    latest_value_exprs = {
        name: f"""max(struct(logged_at, entry_id, entry_value))
        FILTER (WHERE entry_name = {string(name)} AND entry_kind = {string(kind)}).entry_value"""
        for name, kind in REPORTED_ENTRIES.items()
    }
    metric_exprs = {
        name: number_from_text(name)
        for name, kind in REPORTED_ENTRIES.items()
        if kind == "metric"
    }
    return with_expressions(
        aggregate_by(log_df, RUN_KEYS, **latest_value_exprs), metric_exprs
    )


def leaderboard(log_df: DataFrame) -> DataFrame:
    """Return the pivoted runs with their `run_rank` within each experiment. Scales to any number of runs."""
    return with_row_number(
        pivot_runs(log_df), ["experiment_id"], _LEADERBOARD_SORT_KEYS, "run_rank"
    )


def best_runs(log_df: DataFrame) -> DataFrame:
    """Return each experiment's best run, with its parameters as `name=value` and the runner-up's recall."""
    metric_cols = (SELECTION_METRIC, "threshold_at_precision_40", "pr_auc")
    candidates_df = materialize(
        pivot_runs(log_df)
        .filter(f"{SELECTION_METRIC} IS NOT NULL")
        .select(*RUN_KEYS, *metric_cols)
    )
    # Spark keeps only the top two runs per experiment in each task before this window's shuffle.
    ranked_df = with_expressions(
        candidates_df,
        place=f"row_number() OVER (PARTITION BY experiment_id ORDER BY {', '.join(_LEADERBOARD_SORT_KEYS)})",
    )
    top_runs_df = aggregate_by(
        ranked_df.filter("place <= 2"),
        ["experiment_id"],
        **{name: f"min_by({name}, place)" for name in ("run_id", *metric_cols)},
        runner_up_recall=f"max(IF(place = 2, {SELECTION_METRIC}, NULL))",
    )
    best_runs_df = materialize(
        top_runs_df.join(
            aggregate_by(candidates_df, ["experiment_id"], runs_compared="count(*)"),
            "experiment_id",
        )
    )
    param_entries_df = log_df.filter("entry_kind = 'param'").join(
        best_runs_df, list(RUN_KEYS), "semi"
    )
    params_df = aggregate_by(
        latest_per_key(
            param_entries_df, [*RUN_KEYS, "entry_name"], ENTRY_VERSION
        ).filter("entry_value IS NOT NULL"),
        RUN_KEYS,
        params="sort_array(collect_list(struct(entry_name, entry_name || '=' || entry_value AS text))).text",
    )
    return best_runs_df.join(params_df, list(RUN_KEYS), "left").selectExpr(
        *RUN_KEYS,
        "runs_compared",
        *metric_cols,
        "runner_up_recall",
        "nvl(params, array()) AS params",
    )


def latest_metrics(log_df: DataFrame) -> DataFrame:
    """Return the latest logged value per run and metric, in the long format used by `upsert_metrics`."""
    return latest_per_key(
        log_df.filter("entry_kind = 'metric'"), ["run_id", "entry_name"], ENTRY_VERSION
    ).selectExpr(
        "run_id",
        "entry_name AS metric_name",
        f"{number_from_text('entry_value')} AS metric_value",
        "'logged' AS origin",
    )


def upsert_metrics(*metric_dfs: DataFrame) -> DataFrame:
    """Upsert long-format metric tables by run and metric name. Later tables take precedence."""
    prioritized_dfs = [
        with_expressions(df, _layer=str(priority))
        for priority, df in enumerate(metric_dfs)
    ]
    return latest_per_key(
        union_all(prioritized_dfs), ["run_id", "metric_name"], ["_layer"]
    ).drop("_layer")

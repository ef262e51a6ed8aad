"""Jobs that read and update the experiment tracking store."""

from pyspark.sql import DataFrame, SparkSession

from pulsegate.operators import run_log
from pulsegate.operators.curves import threshold_curve, filter_valid_scores
from pulsegate.operators.metrics import metric_names, metrics_report
from pulsegate.operators.shaping import with_expressions
from pulsegate.sources.published import Published
from pulsegate.sources.tables import read_table


def run_log_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the tracking log to one row per run, ranked within its experiment."""
    return run_log.leaderboard(read_table(spark, data_dir, "run_log"))


def best_logged_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best run per experiment, with the threshold and parameters needed to refit it."""
    return run_log.best_runs(read_table(spark, data_dir, "run_log"))


def log_run_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the logged metrics, then freshly computed test metrics, into the stored table `current_metrics`."""
    test_scores_df = filter_valid_scores(
        read_table(spark, data_dir, "run_scores")
    ).filter("split_name = 'test'")
    report_df = metrics_report(threshold_curve(test_scores_df, ["run_id"]), ["run_id"])
    computed_df = with_expressions(
        report_df.unpivot("run_id", metric_names(), "metric_name", "metric_value"),
        origin="'computed'",
    )
    logged_df = run_log.latest_metrics(read_table(spark, data_dir, "run_log"))
    target = Published(spark, output_dir, "current_metrics")
    return target.replace(
        run_log.upsert_metrics(target.read_like(logged_df), logged_df, computed_df)
    )

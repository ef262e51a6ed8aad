"""Streaming jobs that track the scores and log entries of model runs."""

from pyspark.sql import DataFrame, SparkSession

from pulsegate.operators.curves import grid_curve, grid_histogram, filter_valid_scores
from pulsegate.operators.metrics import operating_points
from pulsegate.operators.run_log import ENTRY_VERSION
from pulsegate.operators.shaping import latest_per_key
from pulsegate.policy import PRECISION_FLOOR
from pulsegate.sources.published import Published
from pulsegate.sources.tables import SCHEMAS
from pulsegate.streaming.runner import DEFAULT_TRIGGER, TriggerOptions, StreamJob

GRID_STEPS = 1000

ENTRY_KEY = ("run_id", "entry_kind", "entry_name")

# Compact `current_entries` into a full snapshot only after this many change sets.
MAX_CHANGE_SETS = 32
_WHOLE = "-whole"


def stream_operating_point(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerOptions = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain `operating_points`: each run's lowest threshold, in steps of 0.001, that meets the precision floor.

    State is bounded to one count per run and step, regardless of how many scores arrive.
    """

    def select_operating_points(histogram_df: DataFrame) -> DataFrame:
        points_df = operating_points(
            grid_curve(histogram_df, ["run_id"], GRID_STEPS),
            ["run_id"],
            [PRECISION_FLOOR],
        )
        return points_df.select(
            "run_id",
            "row_count",
            "positives",
            "reachable",
            "threshold",
            "recall",
            "precision",
        )

    job = StreamJob(spark, output_dir, "operating_points", pace)
    scores_df = filter_valid_scores(job.read(data_dir, "run_scores"))
    return job.keep_current(
        grid_histogram(scores_df, ["run_id"], GRID_STEPS), select_operating_points
    )


def stream_run_log_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerOptions = DEFAULT_TRIGGER,
) -> DataFrame:
    """Upsert the run log into `current_entries`, keeping each run's latest tag, parameter and metric values.

    Each batch writes only its own change set, and change sets are periodically compacted into a snapshot.
    The latest entry wins regardless of arrival order, so late rows and replayed batches are safe.
    """
    job = StreamJob(spark, output_dir, "current_entries", pace)

    def upsert(batch_df: DataFrame, _: int) -> None:
        live_versions = _live_versions(job.target)
        needs_snapshot = not 0 < len(live_versions) <= MAX_CHANGE_SETS
        entries_df = (
            batch_df.unionByName(_read_entries(spark, live_versions))
            if needs_snapshot
            else batch_df
        )
        with job.target.new_version(_WHOLE if needs_snapshot else "") as version_dir:
            latest_per_key(entries_df, ENTRY_KEY, ENTRY_VERSION).write.parquet(
                version_dir
            )

    job.for_each_batch(job.read(data_dir, "run_log"), upsert)
    return read_current_entries(spark, job.output_dir)


def read_current_entries(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the table maintained by `stream_run_log_state`, as of its last committed batch."""
    live_versions = _live_versions(Published(spark, output_dir, "current_entries"))
    entries_df = _read_entries(spark, live_versions)
    current_df = (
        latest_per_key(entries_df, ENTRY_KEY, ENTRY_VERSION)
        if len(live_versions) > 1
        else entries_df
    )
    return current_df.select(*ENTRY_KEY, "entry_id", "experiment_id", "entry_value")


def _live_versions(target: Published) -> list[str]:
    """Return the paths of the latest snapshot and the change sets written after it."""
    versions = target.versions(last=MAX_CHANGE_SETS + 1)
    return versions[
        max(
            (
                i
                for i, version_dir in enumerate(versions)
                if version_dir.endswith(_WHOLE)
            ),
            default=0,
        ) :
    ]


def _read_entries(spark: SparkSession, folders: list[str]) -> DataFrame:
    return spark.read.schema(SCHEMAS["run_log"]).parquet(*folders)

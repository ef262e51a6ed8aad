"""Streaming jobs that screen and monitor submissions.

Submissions are deduplicated however late a duplicate arrives, so these jobs keep a few bytes of state
per submission. At scale, use the RocksDB state store, as `build_session` does.

Models and model cards are loaded and validated at job startup. If a model has become loadable since the
previous start, the submissions that requested it in the meantime are backfilled from the source table.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pulsegate.fields import INPUT_COLUMNS, LABEL
from pulsegate.functions.decisions import confusion_category
from pulsegate.functions.sql import string_literals
from pulsegate.operators.lookup import Lookup
from pulsegate.operators.registry import ModelRegistry
from pulsegate.operators.scoring import NO_MODEL_MESSAGE, Scorer
from pulsegate.operators.serving import screen_forms, screen_submissions
from pulsegate.operators.shaping import (
    with_expressions,
    aggregate_by,
    union_all,
    deduplicate,
)
from pulsegate.operators.submissions import (
    FIELD_STATES,
    select_deduplicated,
    partial_records,
    with_field_states,
)
from pulsegate.sources.tables import read_table, table_path
from pulsegate.streaming.runner import DEFAULT_TRIGGER, TriggerOptions, StreamJob

log = logging.getLogger(__name__)

# An outcome is matched to a screening only if it is confirmed within this many days of the submission.
FOLLOW_UP_DAYS = 30

# Streaming joins have no adaptive skew handling, so salt the join key of submissions with more outcomes than this.
OUTCOMES_PER_SALT = 50_000

_FORM_RESULTS = "form_results"


def screen_form_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerOptions = DEFAULT_TRIGGER,
) -> DataFrame:
    """Score screening forms and append the risk score, percent, band and blood pressure warning to `form_results`.

    Rejected submissions are appended too, with the reason; see `read_unscored_submissions`. No input value is written.
    """
    job = StreamJob(spark, output_dir, _FORM_RESULTS, pace)
    countries_df = read_table(spark, data_dir, "countries")
    results_df = _screen_stream(
        job, data_dir, lambda df, scorer: screen_forms(df, scorer, countries_df)
    )
    return (
        job.append(deduplicate(results_df, "submission_id", "status"))
        .filter("status = 'scored'")
        .drop("status")
    )


def read_unscored_submissions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read submissions that `screen_form_stream` rejected and has not scored since, with the reason as `status`."""
    results_df = spark.read.parquet(table_path(output_dir, _FORM_RESULTS))
    # Any other status supersedes `no_model`, since it was recorded after the model became available.
    latest_df = aggregate_by(
        results_df,
        ["submission_id", "model_id"],
        status="max_by(status, status != 'no_model')",
    )
    return latest_df.filter("status != 'scored'")


def stream_daily_bands(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerOptions = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain `daily_bands`: screened submissions aggregated by submission date, model and risk band."""

    def assign_risk_bands(submissions_df: DataFrame, scorer: Scorer) -> DataFrame:
        return screen_submissions(submissions_df, scorer).selectExpr(
            "submission_id",
            "date(submitted_at) AS submitted_day",
            "date(received_at) > date(submitted_at) AS is_late",
            "model_id",
            "risk_band",
            "risk_score",
        )

    job = StreamJob(spark, output_dir, "daily_bands", pace)
    daily_df = aggregate_by(
        deduplicate(_screen_stream(job, data_dir, assign_risk_bands), "submission_id"),
        ["submitted_day", "model_id", "risk_band"],
        submission_count="count(*)",
        mean_score="avg(risk_score)",
        late_count="count_if(is_late)",
    )
    return job.keep_current(daily_df)


def stream_input_quality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerOptions = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain `input_quality`: counts of absent, null, lost and readable values per day and input field."""
    job = StreamJob(spark, output_dir, "input_quality", pace)
    records_df = with_field_states(partial_records(job.read(data_dir, "submissions")))
    fields_df = select_deduplicated(
        records_df, "date(submitted_at) AS submitted_day", "field_states"
    ).selectExpr("submitted_day", "posexplode(field_states) AS (field_no, state)")
    count_exprs = {
        f"{state}_count": f"count_if(state = {code})"
        for code, state in enumerate(FIELD_STATES)
    }
    daily_df = aggregate_by(fields_df, ["submitted_day", "field_no"], **count_exprs)
    field_name_expr = f"array({string_literals(INPUT_COLUMNS)})[field_no] AS field_name"
    return job.keep_current(
        daily_df.selectExpr("submitted_day", field_name_expr, *count_exprs)
    )


def stream_outcome_match(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerOptions = DEFAULT_TRIGGER,
) -> DataFrame:
    """Join outcomes to screened submissions, in either arrival order, and append verdicts to `outcome_matches`.

    Each decision is stored once in the join state, unless its submission was detected as a skewed key at
    any startup, in which case it is replicated per salt.
    """
    job = StreamJob(spark, output_dir, "outcome_matches", pace)
    salt_state = job.memory("salts")
    existing_outcomes_df = read_table(spark, data_dir, "outcomes")
    salt_counts_df = aggregate_by(
        existing_outcomes_df,
        ["submission_id"],
        salts=f"int(ceil(count(*) / {OUTCOMES_PER_SALT}))",
    )
    skewed_df = salt_counts_df.filter("salts > 1")
    # Outcomes buffered in the join state keep their salt, so a submission's salt count must never decrease.
    all_skewed_df = salt_state.replace(
        aggregate_by(
            skewed_df.union(salt_state.read_like(skewed_df)),
            ["submission_id"],
            salts="max(salts)",
        )
    )
    salt_lookup = Lookup(all_skewed_df, ["submission_id"])

    def screen_and_salt(submissions_df: DataFrame, scorer: Scorer) -> DataFrame:
        columns = (
            "submission_id",
            "model_id",
            "submitted_at",
            "risk_score",
            "is_high_risk",
        )
        salt_expr = "explode(sequence(0, nvl(salts, 1) - 1)) AS salt"
        return salt_lookup.attach(
            screen_submissions(submissions_df, scorer).select(*columns)
        ).selectExpr(*columns, salt_expr)

    join_keys = ["submission_id", "salt"]
    decisions_df = deduplicate(
        _screen_stream(job, data_dir, screen_and_salt, again=salt_lookup), *join_keys
    )
    outcomes_df = deduplicate(
        job.read(data_dir, "outcomes").filter(f"{LABEL} IN (0, 1)"), "outcome_id"
    )
    joined_df = with_expressions(
        salt_lookup.attach(outcomes_df), salt="pmod(hash(outcome_id), nvl(salts, 1))"
    ).join(decisions_df, join_keys)
    in_window_df = joined_df.filter(
        f"confirmed_at BETWEEN submitted_at AND submitted_at + INTERVAL {FOLLOW_UP_DAYS} DAYS"
    )
    matches_df = with_expressions(
        in_window_df, verdict=confusion_category("is_high_risk", LABEL)
    )
    return job.append(
        matches_df.select(
            "outcome_id", "submission_id", "model_id", "risk_score", LABEL, "verdict"
        )
    )


def _screen_stream(
    job: StreamJob,
    data_dir: str,
    screen: Callable[[DataFrame, Scorer], DataFrame],
    again: Lookup | None = None,
) -> DataFrame:
    """Apply `screen` to incoming submissions, backfilling those with a newly loadable model or a key in `again`.

    A submission may be emitted more than once, so the caller must deduplicate.
    """
    scorer = ModelRegistry.read(job.spark, data_dir).scorer()
    model_state = job.memory("models")
    loadable_df = scorer.models.table.select("model_id")
    backfill_dfs = []
    if loadable_df.isEmpty():
        log.warning(
            "%s Submissions are scored at the first start after their model can be loaded.",
            NO_MODEL_MESSAGE,
        )
    if model_state.versions():
        new_models = Lookup(
            loadable_df.subtract(model_state.read_like(loadable_df)), ["model_id"]
        )
        submissions_df = read_table(job.spark, data_dir, "submissions")
        backfill_lookups = [
            lookup
            for lookup in (new_models, again)
            if lookup and not lookup.table.isEmpty()
        ]
        backfill_dfs = [
            lookup.attach(submissions_df, "semi") for lookup in backfill_lookups
        ]
    stream_df = screen(job.read(data_dir, "submissions"), scorer)
    screened_df = job.with_supplement(
        stream_df, screen(union_all(backfill_dfs), scorer) if backfill_dfs else None
    )
    model_state.replace(loadable_df)
    return screened_df

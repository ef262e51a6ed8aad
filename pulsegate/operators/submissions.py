"""Parse the JSON `payload` of submitted records. All steps are row-wise and support batch and streaming input."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegate.fields import (
    BINARY_FEATURES,
    INPUT_COLUMNS,
    NUMERIC_INPUTS,
    BLOOD_PRESSURE,
    TEXT_INPUTS,
)
from pulsegate.functions.json_values import (
    JsonValue,
    parse_with_sentinel,
    extract_validated_members,
)
from pulsegate.functions.oversized_json import (
    MIN_OVERSIZED_CHARS,
    REPARSED_SCHEMA,
    reread,
)
from pulsegate.functions.pressure import is_parseable, remove_spaces
from pulsegate.functions.sql import array, string, string_literals
from pulsegate.operators.shaping import (
    with_expressions,
    with_mapped_columns,
    with_column_once,
    ensure_parallelism,
    deduplicate,
)
from pulsegate.session import ship_package

FIELD_STATES = ("absent", "null", "lost", "readable")

_COERCIONS = (
    (NUMERIC_INPUTS, JsonValue.as_number),
    (BINARY_FEATURES, JsonValue.as_flag),
    (TEXT_INPUTS, JsonValue.as_string),
)
_IS_LONG = f"octet_length(payload) >= {MIN_OVERSIZED_CHARS}"
_INPUT_NAMES = f"array({string_literals(INPUT_COLUMNS)})"
_READABLE_FLAGS = array(
    is_parseable(name) if name == BLOOD_PRESSURE else f"{name} IS NOT NULL"
    for name in INPUT_COLUMNS
)


def with_json_members(df: DataFrame, json_col: str) -> DataFrame:
    """Add `members`, a map of the top-level fields in `json_col`, or null if it is not a JSON object."""
    parsed_df = with_column_once(df, "_parsed", parse_with_sentinel(json_col))
    return with_column_once(
        parsed_df, "members", extract_validated_members("_parsed", json_col)
    ).drop("_parsed")


def parse_payloads(submissions_df: DataFrame) -> DataFrame:
    """Parse each payload and add `members`, sorted `missing_fields` and `extra_fields`, and `status`."""
    expected_fields = f"array({string_literals(sorted(INPUT_COLUMNS))})"
    parsed_df = with_json_members(ensure_parallelism(submissions_df), "payload")
    if submissions_df.isStreaming or _may_have_oversized_payloads(submissions_df):
        parsed_df = _reparse_oversized_payloads(parsed_df)
    return with_expressions(
        with_column_once(
            parsed_df,
            "missing_fields",
            f"array_except({expected_fields}, map_keys(members))",
        ),
        extra_fields=f"sort_array(array_except(map_keys(members), {expected_fields}))",
        status="""CASE WHEN members IS NULL THEN 'bad_json'
            WHEN size(missing_fields) > 0 THEN 'missing_fields' ELSE 'ok' END""",
    )


def with_inputs(
    parsed_df: DataFrame, columns: Sequence[str] = INPUT_COLUMNS
) -> DataFrame:
    """Add the given input fields as typed columns. Values that fail type coercion become null."""
    typed_df = parsed_df
    for field_group, coerce_fn in _COERCIONS:
        typed_df = _coerce(
            typed_df, [name for name in field_group if name in columns], coerce_fn
        )
    return (
        with_expressions(typed_df, {BLOOD_PRESSURE: remove_spaces(BLOOD_PRESSURE)})
        if BLOOD_PRESSURE in columns
        else typed_df
    )


def complete_records(submissions_df: DataFrame) -> DataFrame:
    """Return submissions that contain every input key, with the inputs as typed columns."""
    return with_inputs(parse_payloads(submissions_df).filter("status = 'ok'"))


def partial_records(
    submissions_df: DataFrame, columns: Sequence[str] = INPUT_COLUMNS
) -> DataFrame:
    """Return submissions whose payload is a JSON object, even if incomplete, with the given inputs as typed columns."""
    return with_inputs(
        parse_payloads(submissions_df).filter("members IS NOT NULL"), columns
    )


def select_deduplicated(df: DataFrame, *expressions: str) -> DataFrame:
    """Select `submission_id` and the given expressions, then deduplicate submissions.

    Duplicates are exact copies, so they can be dropped after projecting to these few
    columns, which avoids shuffling the payload.
    """
    return deduplicate(df.selectExpr("submission_id", *expressions), "submission_id")


def coercion_failures(df: DataFrame) -> DataFrame:
    """Return one row per submission and field whose provided value failed coercion and would be imputed."""
    unreadable_fields = f"array_compact(zip_with({_INPUT_NAMES}, {_READABLE_FLAGS}, (name, survives) -> IF(survives, NULL, name)))"
    fields_df = with_expressions(df, field_name=f"explode({unreadable_fields})")
    raw_value = JsonValue("payload", "field_name", "members[field_name]")
    failures_df = with_expressions(
        fields_df.filter(f"{raw_value.text} IS NOT NULL"),
        json_type=raw_value.type_name(),
    )
    raw_text = f"IF(json_type = 'string', {raw_value.text}, NULL) AS raw_text"
    return failures_df.selectExpr(
        "submission_id", "field_name", "json_type", raw_text
    ).distinct()


def with_field_states(df: DataFrame) -> DataFrame:
    """Add `field_states`, an array with one index into `FIELD_STATES` per input, in `INPUT_COLUMNS` order."""
    absent_code, null_code, invalid_code, valid_code = (
        f"{code}Y" for code in range(len(FIELD_STATES))
    )
    state_expr = f"""CASE WHEN survives THEN {valid_code} WHEN members[name] IS NOT NULL THEN {invalid_code}
        WHEN map_contains_key(members, name) THEN {null_code} ELSE {absent_code} END"""
    return with_expressions(
        df,
        field_states=f"zip_with({_INPUT_NAMES}, {_READABLE_FLAGS}, (name, survives) -> {state_expr})",
    )


def _may_have_oversized_payloads(submissions_df: DataFrame) -> bool:
    """Check whether any oversized payload fails to parse. If none does, no Python workers are needed."""
    oversized_df = with_json_members(
        submissions_df.select("payload").filter(_IS_LONG), "payload"
    )
    return not oversized_df.filter("members IS NULL").isEmpty()


def _reparse_oversized_payloads(parsed_df: DataFrame) -> DataFrame:
    """Reparse rejected oversized payloads with an Arrow UDF and replace each with the returned `outline`.

    All other payloads stay in the JVM.
    """
    ship_package(parsed_df.sparkSession)
    rejected_payload = F.expr(f"IF(members IS NULL AND {_IS_LONG}, payload, NULL)")
    reparsed_df = with_column_once(
        parsed_df.withColumn(
            "_reread", F.arrow_udf(reread, REPARSED_SCHEMA)(rejected_payload)
        ),
        "_again",
        "_reread",
    )
    merged_df = with_expressions(
        reparsed_df,
        members="nvl(members, _again.members)",
        payload="nvl(_again.outline, payload)",
    )
    return merged_df.drop("_reread", "_again")


def _coerce(
    parsed_df: DataFrame, columns: Sequence[str], coerce_fn: Callable[[JsonValue], str]
) -> DataFrame:
    source_exprs = {
        name: f"struct({string(name)} AS key, members[{string(name)}] AS text)"
        for name in columns
    }
    return with_mapped_columns(
        parsed_df,
        source_exprs,
        lambda item: coerce_fn(JsonValue("payload", f"{item}.key", f"{item}.text")),
    )

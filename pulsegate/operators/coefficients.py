"""Pivot the terms of saved linear models into one row of coefficients per model.

A saved model is a table of terms. Each term adds `weight` times a value to the log odds, where the
value depends on the term kind:

- `intercept`: 1.
- `numeric`: the feature, imputed with `fill_value` if missing, standardised as `(x - center) / spread`.
- `product`: the product of the `numeric` values of `field_name` and `qualifier`.
- `binary`: the feature, imputed with `fill_value` if missing.
- `category`: 1 if the field equals `qualifier`.
- `no_category`: 1 if the field is null. Stored only in a model's own directory, not in the registry.
- `country`: the model's saved risk index for the record's country, defaulting to `fill_value`.

A term that matches none of these kinds, or has a null or non-finite parameter, is invalid and ignored.

In the pivoted row, features are indexed from 1 within their role, and missing terms default to 0:

- `intercept`.
- `slope_i`, `fill_i`, `center_i`, `spread_i` for numeric feature i, and `pair_i_j` for i <= j.
- `flag_i` for binary feature i, and `no_flag_i`, the contribution of a missing value.
- `levels_i`, a map from level to weight, for categorical feature i, and `no_level_i` for null.
- `country`, and `no_country`, the contribution of a country that has no risk index.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame

from pulsegate.fields import COUNTRY
from pulsegate.functions.numbers import is_finite
from pulsegate.functions.sql import array, string, string_literals
from pulsegate.operators.features import ALL_FEATURES, FeatureSpec
from pulsegate.operators.shaping import with_expressions, aggregate_by

_HAS_FINITE_PARAMS = " AND ".join(
    map(is_finite, ("fill_value", "center", "spread", "weight"))
)
_SAFE_SCALE = "IF(spread = 0, 1D, spread)"


def select_numeric_terms(terms: DataFrame) -> DataFrame:
    """Return the `numeric` terms whose parameters are all finite, replacing a `spread` of 0 with 1."""
    return with_expressions(
        terms.filter(
            f"term_kind = 'numeric' AND qualifier = '' AND {_HAS_FINITE_PARAMS}"
        ),
        spread=_SAFE_SCALE,
    )


def build_coefficient_rows(
    terms: DataFrame, spec: FeatureSpec = ALL_FEATURES
) -> DataFrame:
    """Return one row per `model_id` with its coefficients in the `model` struct, even if all its terms are invalid."""
    slots = _map_terms_to_slots(terms.repartition("model_id"), spec)
    slots_by_model = aggregate_by(
        aggregate_by(slots, ["model_id", "slot", "level"], value="sum(value)"),
        ["model_id"],
        numbers="map_from_entries(collect_list(struct(slot, value)) FILTER (WHERE slot IS NOT NULL AND level IS NULL))",
        levels="collect_list(struct(slot, struct(level, value) AS entry)) FILTER (WHERE level IS NOT NULL)",
    )
    scalar_exprs = (
        f"nvl(numbers[{string(slot)}], 0D) AS {slot}"
        for slot in _numeric_slot_names(spec)
    )
    level_map_exprs = (
        f"map_from_entries(filter(levels, level -> level.slot = 'levels_{i}').entry) AS levels_{i}"
        for i in _feature_indices(spec.categorical)
    )
    return slots_by_model.selectExpr(
        "model_id", f"struct({', '.join([*scalar_exprs, *level_map_exprs])}) AS model"
    )


def _map_terms_to_slots(terms: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Explode each term into (`model_id`, `level`, `slot`, `value`) rows. Invalid terms get a null `slot`."""
    left_idx = _feature_index_expr(spec.numeric, "field_name")
    right_idx = _feature_index_expr(spec.numeric, "qualifier")
    suffix_expr = f"""CASE
        WHEN term_kind = 'intercept' AND field_name = '' THEN ''
        WHEN term_kind = 'numeric' AND qualifier = '' THEN '_' || {left_idx}
        WHEN term_kind = 'product' AND {left_idx} <= {right_idx} THEN '_' || {left_idx} || '_' || {right_idx}
        WHEN term_kind = 'product' THEN '_' || {right_idx} || '_' || {left_idx}
        WHEN term_kind = 'binary' THEN '_' || {_feature_index_expr(spec.binary, "field_name")}
        WHEN term_kind IN ('category', 'no_category') THEN '_' || {_feature_index_expr(spec.categorical, "field_name")}
        WHEN term_kind = 'country' AND field_name = '{COUNTRY}' THEN '' END"""
    entries_expr = f"""CASE term_kind
        WHEN 'numeric' THEN {_slot_entries_expr(slope="weight", fill="fill_value", center="center", spread=_SAFE_SCALE)}
        WHEN 'product' THEN {_slot_entries_expr(pair="weight")}
        WHEN 'binary' THEN {_slot_entries_expr(flag="weight", no_flag="weight * fill_value")}
        WHEN 'category' THEN {_slot_entries_expr(levels="weight")}
        WHEN 'no_category' THEN {_slot_entries_expr(no_level="weight")}
        WHEN 'country' THEN {_slot_entries_expr(country="weight", no_country="weight * fill_value")}
        ELSE {_slot_entries_expr(intercept="weight")} END"""
    return with_expressions(
        terms, suffix=f"IF({_HAS_FINITE_PARAMS}, {suffix_expr}, NULL)"
    ).selectExpr(
        "model_id",
        "IF(term_kind = 'category', qualifier, NULL) AS level",
        f"inline({entries_expr})",
    )


def _slot_entries_expr(**values: str) -> str:
    return array(
        f"struct('{prefix}' || suffix AS slot, {value} AS value)"
        for prefix, value in values.items()
    )


def _feature_index_expr(names: Sequence[str], name_column: str) -> str:
    return f"nullif(array_position(CAST(array({string_literals(names)}) AS ARRAY<STRING>), {name_column}), 0)"


def _feature_indices(names: Sequence[str]) -> range:
    return range(1, len(names) + 1)


def _numeric_slot_names(spec: FeatureSpec) -> list[str]:
    numeric_indices = _feature_indices(spec.numeric)
    return [
        "intercept",
        *(
            f"{prefix}_{i}"
            for i in numeric_indices
            for prefix in ("slope", "fill", "center", "spread")
        ),
        *(
            f"pair_{i}_{j}"
            for i, j in combinations_with_replacement(numeric_indices, 2)
        ),
        *(
            f"{prefix}_{i}"
            for i in _feature_indices(spec.binary)
            for prefix in ("flag", "no_flag")
        ),
        *(f"no_level_{i}" for i in _feature_indices(spec.categorical)),
        "country",
        "no_country",
    ]

"""Fit feature preprocessing on training data and apply it to any DataFrame.

Fitting runs a few aggregations. Transforming is a single projection over literals, plus the country lookup.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import accumulate, combinations, pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame

from pulsegate.fields import (
    BINARY_FEATURES,
    CATEGORICAL_FEATURES,
    COUNTRY,
    LABEL,
    NUMERIC_FEATURES,
    BLOOD_PRESSURE,
    PRESSURE_FEATURES,
)
from pulsegate.functions.numbers import finite_or_null
from pulsegate.functions.sql import array, array_constant, double, quoted, string, total
from pulsegate.operators.levels import Levels, one_hot_arrays
from pulsegate.operators.patients import filter_labelled, with_blood_pressure
from pulsegate.operators.shaping import with_expressions
from pulsegate.operators.statistics import modes, numeric_statistics
from pulsegate.operators.target_encoding import TargetEncoder, TargetEncoding
from pulsegate.policy import COUNTRY_SMOOTHING
from pulsegate.session import run_concurrently
from pulsegate.sources.tables import require_columns, create_small_table

_PREPARED_PREFIX = "_ready_"
_POSITIONS_SCHEMA = "feature_no INT, block STRING, field_name STRING, detail STRING"
_SCALING_TYPE = "struct<fill_value: double, mean: double, divisor: double>"


@dataclass(frozen=True)
class FeatureSpec:
    """The feature columns, grouped by role. All other columns are ignored."""

    numeric: Sequence[str] = NUMERIC_FEATURES
    binary: Sequence[str] = BINARY_FEATURES
    categorical: Sequence[str] = CATEGORICAL_FEATURES

    def prepare(self, records: DataFrame) -> DataFrame:
        """Parse the blood pressure string if needed, and validate that all feature columns are present."""
        if BLOOD_PRESSURE in records.columns and set(self.numeric) & (
            set(PRESSURE_FEATURES) - set(records.columns)
        ):
            records = with_blood_pressure(records)
        require_columns(records, [*self.numeric, *self.binary, *self.categorical])
        return records


@dataclass(frozen=True)
class FeatureOptions:
    """Encoding options that determine the feature vector layout.

    With `country_index`, `index_column` is target encoded as its smoothed positive rate, and is also one-hot
    encoded only if `country_one_hot` is set. Both options are ignored unless that column is categorical.
    """

    drop_first_level: bool = True
    interactions: bool = False
    country_index: bool = True
    country_one_hot: bool = False
    smoothing: float = COUNTRY_SMOOTHING
    index_column: str = COUNTRY

    @classmethod
    def for_model(
        cls, model_type: str, **overrides: bool | float | str
    ) -> "FeatureOptions":
        """Return the default options for a `linear` or `tree` model, with any overrides applied."""
        defaults = {
            "linear": cls(interactions=True),
            "tree": cls(drop_first_level=False),
        }
        if model_type not in defaults:
            raise ValueError(
                f"Unknown model type {model_type!r}; choose one of {sorted(defaults)}."
            )
        return replace(defaults[model_type], **overrides)


ALL_FEATURES = FeatureSpec()
LAYOUTS = {
    "linear": FeatureOptions(),
    "linear_interactions": FeatureOptions.for_model("linear"),
    "tree": FeatureOptions.for_model("tree"),
    "linear_country_both": FeatureOptions(country_one_hot=True),
    "linear_country_one_hot": FeatureOptions(country_one_hot=True, country_index=False),
}


class Scaling(NamedTuple):
    """Imputation and standardisation parameters for one numeric feature."""

    fill_value: float
    mean: float
    divisor: float


class NumericTerm(NamedTuple):
    """A feature vector element that is not one-hot encoded: the product of its preprocessed `factors`."""

    block: str
    factors: tuple[str, ...]


@dataclass(frozen=True)
class Layout:
    """Feature vector layout: `leading` numeric terms, one-hot `blocks` with their sizes, `trailing` numeric terms."""

    leading: list[NumericTerm]
    blocks: dict[str, int]
    trailing: list[NumericTerm]
    skipped_levels: int

    @classmethod
    def of(cls, spec: FeatureSpec, options: FeatureOptions, levels: Levels) -> "Layout":
        """Build the layout for a feature spec, options and fitted levels."""
        pairs = combinations(spec.numeric, 2) if options.interactions else []
        leading = [NumericTerm("numeric", (name,)) for name in spec.numeric] + [
            NumericTerm("product", pair) for pair in pairs
        ]
        leading += [NumericTerm("binary", (name,)) for name in spec.binary]
        skipped_levels = int(options.drop_first_level)
        encoder = _index_encoder(spec, options)
        blocks = {
            name: max(levels.sizes[name] - skipped_levels, 0)
            for name in _one_hot_fields(spec, options)
        }
        return cls(
            leading,
            blocks,
            [NumericTerm("index", (encoder.output,))] if encoder else [],
            skipped_levels,
        )

    @property
    def width(self) -> int:
        """The length of the feature vector."""
        return len(self.leading) + sum(self.blocks.values()) + len(self.trailing)

    @property
    def amount_nos(self) -> dict[NumericTerm, int]:
        """The 1-based position of each numeric term."""
        indexed_terms = (
            *enumerate(self.leading, 1),
            *enumerate(self.trailing, self.width + 1 - len(self.trailing)),
        )
        return {term: position for position, term in indexed_terms}

    @property
    def block_nos(self) -> dict[str, range]:
        """The 1-based position range of each one-hot block."""
        offsets = accumulate(self.blocks.values(), initial=len(self.leading) + 1)
        return {
            name: range(*bounds)
            for name, bounds in zip(self.blocks, pairwise(offsets), strict=True)
        }

    def described(self, levels: Levels) -> DataFrame:
        """Return one row per `feature_no`, with its `block`, `field_name`, `detail` and `feature_name`.

        `detail` is an interaction's second factor or a one-hot level. Feature names look like `age`,
        `age*bmi`, `sex=Male`, or just `sex` for the null level.
        """
        rows = [
            (position, block, *(*factors, None)[:2])
            for (block, factors), position in self.amount_nos.items()
        ]
        positions = create_small_table(
            levels.table.sparkSession, rows, _POSITIONS_SCHEMA
        )
        if self.blocks:
            offsets = ", ".join(
                f"{string(name)}, {block_range.start}"
                for name, block_range in self.block_nos.items()
            )
            indexed_levels = with_expressions(
                levels.table,
                feature_no=f"map({offsets})[field_name] + level_no - {self.skipped_levels}",
            )
            one_hot = indexed_levels.filter(
                f"feature_no IS NOT NULL AND level_no >= {self.skipped_levels}"
            )
            positions = positions.union(
                one_hot.selectExpr(
                    "feature_no", "'one_hot'", "field_name", "level_value"
                )
            )
        return with_expressions(
            positions,
            feature_name="concat_ws(IF(block = 'product', '*', '='), field_name, detail)",
        )


@dataclass(frozen=True)
class FittedFeatures:
    """Preprocessing state fitted on training data, used to transform records into features."""

    spec: FeatureSpec
    options: FeatureOptions
    scalings: dict[str, Scaling]
    modes: dict[str, float]
    levels: Levels
    index: TargetEncoding | None

    @classmethod
    def fit(
        cls,
        patients: DataFrame,
        options: FeatureOptions,
        spec: FeatureSpec = ALL_FEATURES,
    ) -> "FittedFeatures":
        """Fit on the labelled rows. The four components read separate columns and are fitted concurrently."""
        require_columns(patients, [LABEL])
        train_df = filter_labelled(spec.prepare(patients))
        encoder = _index_encoder(spec, options)
        components = run_concurrently(
            train_df.sparkSession,
            [
                lambda: _fit_scalings(train_df, spec.numeric),
                lambda: _fit_modes(train_df, spec.binary),
                lambda: Levels.fit(train_df, _one_hot_fields(spec, options)),
                lambda: encoder and encoder.fit(train_df),
            ],
        )
        return cls(spec, options, *components)

    @classmethod
    def fit_layouts(
        cls, patients: DataFrame, layouts: Mapping[str, FeatureOptions]
    ) -> dict[str, "FittedFeatures"]:
        """Fit once for several layouts, which must share the same `index_column` and `smoothing`."""
        ((smoothing, index_column),) = {
            (options.smoothing, options.index_column) for options in layouts.values()
        }
        combined_options = FeatureOptions(
            country_index=any(options.country_index for options in layouts.values()),
            country_one_hot=any(
                options.country_one_hot or not options.country_index
                for options in layouts.values()
            ),
            smoothing=smoothing,
            index_column=index_column,
        )
        fitted = cls.fit(patients, combined_options)
        return {
            name: replace(fitted, options=options) for name, options in layouts.items()
        }

    @cached_property
    def layout(self) -> Layout:
        """The layout of the feature vector."""
        return Layout.of(self.spec, self.options, self.levels)

    def in_full(self) -> "FittedFeatures":
        """Return a copy with every fitted feature and no interactions, from which any other layout can be derived."""
        options = replace(
            self.options,
            drop_first_level=False,
            interactions=False,
            country_index=self.index is not None,
            country_one_hot=self.options.index_column in self.levels.sizes,
        )
        return replace(self, options=options)

    def standardize(self, records: DataFrame) -> DataFrame:
        """Impute the numeric and binary columns, and standardise the numeric ones."""
        return self._filled(self.spec.prepare(records), prefix="")

    def encode(self, records: DataFrame) -> DataFrame:
        """Add the features in the compact format used for model training.

        `amounts` holds the numeric terms in layout order; `level_places` holds the one-hot features as indices.
        """
        terms_expr = array(map(_numeric_term_expr, self.layout.amount_nos))
        return self._prepared(records).selectExpr(
            *map(quoted, records.columns),
            f"CAST({terms_expr} AS ARRAY<DOUBLE>) AS amounts",
            "level_places",
        )

    def transform(
        self, records: DataFrame, passthrough_columns: Sequence[str]
    ) -> DataFrame:
        """Return `passthrough_columns` and the dense feature vector as the `features` array."""
        layout = self.layout
        array_exprs = [
            array(map(_numeric_term_expr, layout.leading)),
            *one_hot_arrays(layout.blocks),
        ]
        array_exprs += [array([_numeric_term_expr(term)]) for term in layout.trailing]
        vector_expr = (
            f"CAST(concat({', '.join(array_exprs)}) AS ARRAY<DOUBLE>) AS features"
        )
        return self._prepared(records).selectExpr(
            *map(quoted, passthrough_columns), vector_expr
        )

    def with_weighted_sums(
        self,
        records: DataFrame,
        layout_weights: Sequence[tuple[Layout, Sequence[float]]],
        output_column: str,
    ) -> DataFrame:
        """Add an array with one dot product of features and weights per layout, without assembling feature vectors.

        Must be called on the `in_full` version of the fitted features that produced the layouts.
        """
        dot_products, level_weights = [], []
        for layout, weights in layout_weights:
            term_exprs = [
                f"{double(weights[i - 1])} * {_numeric_term_expr(term)}"
                for term, i in layout.amount_nos.items()
            ]
            for field, block_range in layout.block_nos.items():
                term_exprs.append(
                    f"get(_by_place[{len(level_weights)}], level_places[{list(self.layout.blocks).index(field)}])"
                )
                level_weights.append(
                    [0.0] * (1 + layout.skipped_levels)
                    + [weights[i - 1] for i in block_range]
                )
            dot_products.append(total(term_exprs))
        prepared = self._prepared(records).withColumn(
            "_by_place", array_constant(level_weights, "array<double>")
        )
        return prepared.selectExpr(
            *map(quoted, records.columns),
            f"{array(dot_products)} AS {quoted(output_column)}",
        )

    def _filled(self, records: DataFrame, prefix: str) -> DataFrame:
        # Iterating over an array literal keeps the generated code small and identical across fits.
        scalings = self.scalings | {
            name: Scaling(mode, 0.0, 1.0) for name, mode in self.modes.items()
        }
        scalings_literal = array_constant(
            [scaling._asdict() for scaling in scalings.values()], _SCALING_TYPE
        )
        scaled = with_expressions(
            records.withColumn("_scalings", scalings_literal),
            _filled=f"""zip_with({array(f"double({quoted(name)})" for name in scalings)}, _scalings,
            (value, scaling) -> (nvl({finite_or_null("value")}, scaling.fill_value) - scaling.mean) / scaling.divisor)""",
        )
        column_exprs = {
            prefix + name: f"nvl(get(_filled, {i}), 0D)"
            for i, name in enumerate(scalings)
        }
        return with_expressions(scaled, column_exprs).drop("_scalings", "_filled")

    def _prepared(self, records: DataFrame) -> DataFrame:
        records = self.spec.prepare(records)
        target_encoded = self.index.apply(records) if self.layout.trailing else records
        with_level_indices = self.levels.with_places(
            target_encoded, list(self.layout.blocks), self.layout.skipped_levels
        )
        return self._filled(with_level_indices, _PREPARED_PREFIX)


def _index_encoder(spec: FeatureSpec, options: FeatureOptions) -> TargetEncoder | None:
    if options.country_index and options.index_column in spec.categorical:
        return TargetEncoder(
            options.index_column,
            LABEL,
            f"{options.index_column}_risk_index",
            options.smoothing,
        )
    return None


def _one_hot_fields(spec: FeatureSpec, options: FeatureOptions) -> list[str]:
    target_encode_only = options.country_index and not options.country_one_hot
    return [
        name
        for name in spec.categorical
        if not (target_encode_only and name == options.index_column)
    ]


def _fit_scalings(train_df: DataFrame, names: Sequence[str]) -> dict[str, Scaling]:
    rows = numeric_statistics(train_df, names).collect() if names else []
    observed = (row for row in rows if row.observed_count)
    scalings = {
        row.feature_name: Scaling(row.median_value, row.mean_value, row.divisor)
        for row in observed
    }
    return _order_by_names(scalings, names)


def _fit_modes(train_df: DataFrame, names: Sequence[str]) -> dict[str, float]:
    rows = modes(train_df, names).collect() if names else []
    return _order_by_names(
        {row.feature_name: row.mode_value for row in rows if row.mode_count}, names
    )


def _order_by_names(fitted_values: dict, names: Sequence[str]) -> dict:
    missing = [name for name in names if name not in fitted_values]
    if missing:
        raise ValueError(
            f"No labelled row has a value for {', '.join(missing)}, so there is nothing to fill in with."
        )
    return {name: fitted_values[name] for name in names}


def _numeric_term_expr(amount: NumericTerm) -> str:
    prefix = "" if amount.block == "index" else _PREPARED_PREFIX
    return " * ".join(quoted(prefix + factor) for factor in amount.factors)

"""Score records with saved linear models using per-record expressions, without exploding to one row per term."""

import json
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegate.fields import COUNTRY, GEOGRAPHIC_FEATURES
from pulsegate.functions.decisions import sigmoid
from pulsegate.functions.numbers import finite_or_null, is_finite
from pulsegate.functions.sql import array, quoted, total
from pulsegate.operators.features import ALL_FEATURES, FeatureSpec
from pulsegate.operators.lookup import Lookup
from pulsegate.operators.shaping import with_expressions

PARTIAL_SUMS = (
    "intercept_sum",
    "numeric_sum",
    "product_sum",
    "binary_sum",
    "category_sum",
    "country_sum",
)
NO_MODEL_MESSAGE = "No saved model is loadable. Run check_model_artifacts to see why, or finalize_model to make one."


class Scorer:
    """Scores each batch or streaming record with the model identified by its `model_id`.

    `models` is the output of `build_coefficient_rows`, plus any extra columns to add to scored records.
    Records without a matching model are retained with a null score.
    """

    def __init__(
        self,
        models: DataFrame,
        model_countries: DataFrame,
        spec: FeatureSpec = ALL_FEATURES,
    ):
        self.models = Lookup(models, ["model_id"])
        self._countries = Lookup(
            model_countries.filter(is_finite("saved_index")), ["model_id", COUNTRY]
        )
        self._spec = spec

    def score(self, df: DataFrame) -> DataFrame:
        """Add `risk_score`, `log_odds`, its `PARTIAL_SUMS` and its geographic contribution, `geography_sum`."""
        return _score_records(
            self.models.attach(self._countries.attach(self._spec.prepare(df))),
            self._spec,
        )


class SingleScorer:
    """Scores all records with a single model whose coefficients are inlined as literals in the query plan.

    `model` is a single row with the schema that `Scorer` expects; its columns are added to scored records.
    The `threshold` attribute is None unless that row defines one.
    """

    def __init__(
        self,
        model: DataFrame,
        model_countries: DataFrame,
        spec: FeatureSpec = ALL_FEATURES,
    ):
        model_row = model.selectExpr("model_id", "to_json(struct(*))").first()
        if model_row is None:
            raise LookupError(NO_MODEL_MESSAGE)
        self.model_id, model_json = model_row
        self.threshold = json.loads(model_json).get("threshold")
        self._constants = F.from_json(F.lit(model_json), model.schema)
        countries_df = model_countries.filter(
            f"model_id = {self.model_id} AND {is_finite('saved_index')}"
        )
        self._countries = Lookup(countries_df.drop("model_id"), [COUNTRY])
        self._spec = spec

    def score(self, df: DataFrame) -> DataFrame:
        """Add `risk_score`, `log_odds`, its `PARTIAL_SUMS` and its geographic contribution, `geography_sum`."""
        return _score_records(self._bound(df), self._spec)

    def score_without(
        self, df: DataFrame, ablations: Sequence[Collection[str]], index_col: str
    ) -> DataFrame:
        """Compute one `risk_score` per record and feature set in `ablations`, treating those features as null.

        `index_col` holds the index of the feature set. Scores match `score` exactly, but each record's
        values are validated and looked up only once.
        """
        feature_terms = _feature_terms(self._spec, quoted)
        null_terms = _feature_terms(self._spec, lambda _: "NULL")
        prepared_df = with_expressions(
            self._bound(df), {term: sql for term, (_, sql) in feature_terms.items()}
        )
        exploded_df = with_expressions(
            prepared_df, {index_col: f"explode(sequence(0, {len(ablations) - 1}))"}
        )
        masked_terms = {}
        for term, (feature, sql) in null_terms.items():
            mask_conditions = [
                f"{quoted(index_col)} = {i}"
                for i, omitted in enumerate(ablations)
                if feature in omitted
            ]
            masked_terms[term] = (
                f"IF({' OR '.join(['false', *mask_conditions])}, {sql}, {term})"
            )
        sum_exprs = _partial_sums(
            self._spec,
            {term: term for term in feature_terms},
            lambda terms: f"({' + '.join(terms)})",
        )
        log_odds = total(f"({sum_exprs[name]})" for name in PARTIAL_SUMS)
        return with_expressions(
            with_expressions(exploded_df, masked_terms), risk_score=sigmoid(log_odds)
        ).drop("model", "saved_index", *feature_terms)

    def _bound(self, df: DataFrame) -> DataFrame:
        joined_df = self._countries.attach(self._spec.prepare(df.drop("model_id")))
        return (
            joined_df.withColumn("_constants", self._constants)
            .select("*", "_constants.*")
            .drop("_constants")
        )


def _score_records(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Score records that already have a `model` column and their country's `saved_index`."""
    terms = {term: sql for term, (_, sql) in _feature_terms(spec, quoted).items()}
    z_score_exprs = {f"_z{i}": terms[f"_z{i}"] for i, _ in _numbered(spec.numeric)}
    sums_df = with_expressions(
        with_expressions(df, z_score_exprs), _partial_sums(spec, terms, _looped_sum)
    )
    scored_df = with_expressions(
        with_expressions(sums_df, log_odds=total(PARTIAL_SUMS)),
        risk_score=sigmoid("log_odds"),
    )
    return scored_df.drop("model", "saved_index", *z_score_exprs)


def _feature_terms(
    spec: FeatureSpec, value_expr: Callable[[str], str]
) -> dict[str, tuple[str, str]]:
    """Map the name of each single-feature model term to its feature name and SQL expression."""
    terms = {
        "_country": (
            COUNTRY,
            f"nvl(model.country * {value_expr('saved_index')}, model.no_country)",
        )
    }
    for i, name in _numbered(spec.numeric):
        # A feature with no model term has a spread of 0, which zeroes its value and all its interaction terms.
        imputed = f"nvl({finite_or_null(value_expr(name))}, model.fill_{i})"
        terms[f"_z{i}"] = (
            name,
            f"nvl(try_divide({imputed} - model.center_{i}, model.spread_{i}), 0D)",
        )
    for i, name in _numbered(spec.binary):
        terms[f"_flag{i}"] = (
            name,
            f"nvl(model.flag_{i} * {finite_or_null(value_expr(name))}, model.no_flag_{i})",
        )
    for i, name in _numbered(spec.categorical):
        weight = f"nvl(model.levels_{i}[string({value_expr(name)})], 0D)"
        terms[f"_level{i}"] = (
            name,
            f"IF({value_expr(name)} IS NULL, model.no_level_{i}, {weight})",
        )
    return terms


def _partial_sums(
    spec: FeatureSpec,
    terms: Mapping[str, str],
    sum_in_order: Callable[[list[str]], str],
) -> dict[str, str]:
    numeric_indices = range(1, len(spec.numeric) + 1)
    interaction_sums = {
        i: total(f"model.pair_{i}_{j} * _z{j}" for j in numeric_indices[i - 1 :])
        for i in numeric_indices
    }
    level_terms = {name: terms[f"_level{i}"] for i, name in _numbered(spec.categorical)}
    return {
        "intercept_sum": "model.intercept",
        "numeric_sum": total(f"model.slope_{i} * _z{i}" for i in numeric_indices),
        "product_sum": total(f"_z{i} * {interaction_sums[i]}" for i in numeric_indices),
        "binary_sum": total(terms[f"_flag{i}"] for i, _ in _numbered(spec.binary)),
        "category_sum": sum_in_order(["0D", *level_terms.values()]),
        "country_sum": terms["_country"],
        "geography_sum": total(
            [
                terms["_country"],
                *(
                    level_terms[name]
                    for name in GEOGRAPHIC_FEATURES
                    if name in level_terms
                ),
            ]
        ),
    }


def _looped_sum(terms: list[str]) -> str:
    """Sum terms with SQL `aggregate`.

    This also excludes all partial sums from whole-stage codegen, where they would be too large to compile.
    """
    return f"aggregate({array(terms)}, 0D, (so_far, term) -> so_far + term)"


def _numbered(names: Sequence[str]) -> Iterator[tuple[int, str]]:
    return enumerate(names, start=1)

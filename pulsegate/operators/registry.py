"""Model registry: model card validation and selection of the current model for serving."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegate.functions.json_values import JsonValue
from pulsegate.functions.sql import string, string_literals
from pulsegate.operators.coefficients import build_coefficient_rows
from pulsegate.operators.features import ALL_FEATURES, FeatureSpec
from pulsegate.operators.scoring import NO_MODEL_MESSAGE, Scorer, SingleScorer
from pulsegate.operators.shaping import with_expressions, aggregate_by
from pulsegate.operators.submissions import with_json_members
from pulsegate.sources.published import Published
from pulsegate.sources.storage import materialize
from pulsegate.sources.tables import read_table

# A model can only be served if its card contains these keys.
REQUIRED_CARD_KEYS = ("model_name", "precision_floor", "threshold")

# A data directory's model tables are published under this name once a model has been registered there.
REGISTRY = "registry"
REGISTRY_TABLES = ("model_cards", "model_terms", "model_countries")

_CARD_VALUES = ("model_name", "threshold", "precision_floor", "created_day")


def parse_model_cards(cards_df: DataFrame) -> DataFrame:
    """Parse the serving fields from `card_json`, adding `missing_keys` and a validation `status`."""
    name, floor, threshold, created_at = (
        JsonValue("card_json", key, f"members[{key}]")
        for key in map(string, (*REQUIRED_CARD_KEYS, "created_at"))
    )
    parsed_df = with_expressions(
        with_json_members(cards_df, "card_json"),
        missing_keys=f"array_except(array({string_literals(REQUIRED_CARD_KEYS)}), map_keys(members))",
        model_name=name.as_string(),
        threshold=threshold.as_strict_number(),
        precision_floor=floor.as_strict_number(),
        created_day=f"left({created_at.as_string()}, 10)",
    )
    return with_expressions(
        parsed_df,
        status="""CASE WHEN card_json IS NULL THEN 'missing_artifact' WHEN members IS NULL THEN 'bad_json'
            WHEN size(missing_keys) > 0 THEN 'missing_keys'
            WHEN threshold IS NULL OR precision_floor IS NULL THEN 'bad_number' ELSE 'ok' END""",
    )


@dataclass(frozen=True)
class ModelRegistry:
    """The three tables that store saved models. A model is loadable if it has terms and a valid card."""

    cards: DataFrame
    terms: DataFrame
    countries: DataFrame
    spec: FeatureSpec = ALL_FEATURES

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "ModelRegistry":
        """Read the latest published registry in `data_dir`, falling back to the unversioned tables."""
        (registry_dir,) = Published(spark, data_dir, REGISTRY).versions(last=1) or [
            data_dir
        ]
        return cls(*(read_table(spark, registry_dir, name) for name in REGISTRY_TABLES))

    def report(self) -> DataFrame:
        """List every model that has a card or terms, with the first reason it cannot be served, if any."""
        term_counts_df = aggregate_by(self.terms, ["model_id"], term_count="count(*)")
        models_df = with_expressions(
            parse_model_cards(self.cards).join(term_counts_df, "model_id", "full"),
            status="IF(term_count IS NULL OR status IS NULL, 'missing_artifact', status)",
        ).selectExpr(
            "model_id",
            "status",
            "IF(status = 'missing_keys', missing_keys, array()) AS missing_keys",
            "coalesce(term_count, 0) AS term_count",
            *(f"IF(status = 'ok', {name}, NULL) AS {name}" for name in _CARD_VALUES),
            "published_at",
        )
        report_df = materialize(models_df)
        current_id = (
            _latest_model(report_df.filter("status = 'ok'")).select("model_id").scalar()
        )
        return report_df.withColumn(
            "is_current", F.col("model_id").eqNullSafe(current_id)
        ).drop("published_at")

    def scorer(self) -> Scorer:
        """Return a scorer for all loadable models. Scoring adds `model_name`, `threshold` and `precision_floor`."""
        return Scorer(materialize(self._loadable()), self.countries, self.spec)

    def current(self) -> SingleScorer:
        """Return a scorer for the most recently published loadable model. Raises `LookupError` if there is none."""
        return SingleScorer(
            _latest_model(self._loadable()).drop("published_at"),
            self.countries,
            self.spec,
        )

    def valid_cards(self) -> DataFrame:
        """Return the serving fields of each model card that passes validation."""
        return (
            parse_model_cards(self.cards)
            .filter("status = 'ok'")
            .select("model_id", "published_at", *REQUIRED_CARD_KEYS)
        )

    def _loadable(self) -> DataFrame:
        return build_coefficient_rows(self.terms, self.spec).join(
            self.valid_cards(), "model_id"
        )


def current_model_id(scorer: Scorer) -> int:
    """Return the ID of the most recently published model in a scorer from `ModelRegistry.scorer`."""
    latest_model = _latest_model(
        scorer.models.table.select("model_id", "published_at")
    ).first()
    if latest_model is None:
        raise LookupError(NO_MODEL_MESSAGE)
    return latest_model.model_id


def _latest_model(models_df: DataFrame) -> DataFrame:
    return models_df.orderBy(F.desc("published_at"), F.desc("model_id")).limit(1)

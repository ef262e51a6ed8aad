"""Spark ML adapters for features and metrics, so that any Spark ML classifier can be trained and tuned."""

import math

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.util import (
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegate.fields import LABEL
from pulsegate.learning.artifacts import load_features, save_features
from pulsegate.operators.curves import threshold_curve, filter_valid_scores
from pulsegate.operators.features import (
    ALL_FEATURES,
    FeatureOptions,
    FeatureSpec,
    FittedFeatures,
)
from pulsegate.operators.metrics import metric_names, metrics_report
from pulsegate.sources.storage import materialize

MIN_TRAINING_TASKS = 8
ROWS_PER_TRAINING_TASK = 1_000_000


def build_classifier_pipeline(
    classifier: Estimator,
    model_type: str,
    spec: FeatureSpec = ALL_FEATURES,
    **options: bool | float,
) -> Pipeline:
    """Build a pipeline with the feature stage for a `linear` or `tree` model, followed by the classifier."""
    feature_estimator = FeatureEstimator(
        FeatureOptions.for_model(model_type, **options), spec
    )
    return Pipeline(
        stages=[
            feature_estimator,
            classifier.copy({classifier.getParam("labelCol"): LABEL}),
        ]
    )


def fit_reproducibly(pipeline: Pipeline, df: DataFrame, key_col: str) -> PipelineModel:
    """Fit a pipeline from `build_classifier_pipeline` deterministically, regardless of file layout or cluster.

    Spark ML samples within each partition, so rows are repartitioned and sorted by their unique key.
    """
    feature_estimator, classifier = pipeline.getStages()
    feature_model = feature_estimator.fit(df)
    num_partitions = max(
        MIN_TRAINING_TASKS, math.ceil(df.count() / ROWS_PER_TRAINING_TASK)
    )
    partitioned_df = (
        feature_model.transform(df)
        .repartition(num_partitions, key_col)
        .sortWithinPartitions(key_col)
    )
    return PipelineModel([feature_model, classifier.fit(partitioned_df)])


def positive_probability(probability_col: str = "probability") -> Column:
    """Extract the positive-class (label 1) probability from a classifier's output."""
    return vector_to_array(F.col(probability_col))[1]


class FeatureEstimator(Estimator):
    """Pipeline stage that fits `FittedFeatures`."""

    def __init__(self, options: FeatureOptions, spec: FeatureSpec = ALL_FEATURES):
        super().__init__()
        self.options = options
        self.spec = spec

    def _fit(self, dataset: DataFrame) -> "FeatureModel":
        return FeatureModel(FittedFeatures.fit(dataset, self.options, self.spec))


class FeatureModel(Model, MLReadable, MLWritable):
    """Transformer that adds the `features` vector column. Saved and loaded as part of its `PipelineModel`."""

    def __init__(self, features: FittedFeatures):
        super().__init__()
        self.features = features

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.features.transform(dataset, dataset.columns).withColumn(
            "features", array_to_vector("features")
        )

    def write(self) -> MLWriter:
        """Return an `MLWriter` for this stage."""
        return _FeatureWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        """Return an `MLReader` for this class."""
        return _FeatureReader()


class ScreeningEvaluator(Evaluator):
    """Evaluator that computes one of the exact run metrics, for use with `CrossValidator`.

    Spark's built-in evaluator bins scores, and its `areaUnderPR` uses the trapezoidal rule, unlike `pr_auc`.
    """

    def __init__(self, metric: str = "pr_auc"):
        super().__init__()
        if metric not in metric_names():
            raise ValueError(
                f"Unknown metric {metric!r}; choose one of {metric_names()}."
            )
        self.metric = metric

    def _evaluate(self, dataset: DataFrame) -> float:
        scores_df = materialize(
            filter_valid_scores(
                dataset.select(
                    F.col(LABEL).alias("label"), positive_probability().alias("score")
                )
            )
        )
        return (
            metrics_report(threshold_curve(scores_df, []), [])
            .select(self.metric)
            .first()[0]
        )


class _FeatureWriter(MLWriter):
    def __init__(self, stage: FeatureModel):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.stage, path, self.sparkSession)
        save_features(self.sparkSession, self.stage.features, path)


class _FeatureReader(MLReader):
    def load(self, path: str) -> FeatureModel:
        return FeatureModel(load_features(self.sparkSession, path))

"""Attack detectors: a frozen transformer and a classifier that scores its features."""

from __future__ import annotations

import warnings
from dataclasses import dataclass
from typing import Any, ClassVar, NamedTuple

from pyspark.ml import classification as mllib
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.defaults import SEED
from flowsieve.features.transformers import ARTIFACTS, Artifact, FeatureTransformer
from flowsieve.functions.columns import column
from flowsieve.models.logistic import fit_logistic, predict_probability
from flowsieve.roles import ColumnRoles
from flowsieve.sources.folders import read_json, write_json
from flowsieve.sources.scratch import checkpoint

DECISION_THRESHOLD = 0.5
_HIDDEN_UNITS = 16


class _ModelSpec(NamedTuple):
    estimator: type
    model: type
    settings: dict[str, Any]


_MODEL_SPECS = {
    "neural": _ModelSpec(
        mllib.MultilayerPerceptronClassifier,
        mllib.MultilayerPerceptronClassificationModel,
        {"maxIter": 40, "blockSize": 512},
    ),
    "forest": _ModelSpec(
        mllib.RandomForestClassifier,
        mllib.RandomForestClassificationModel,
        {"numTrees": 20, "maxDepth": 8},
    ),
    "boosted": _ModelSpec(
        mllib.GBTClassifier,
        mllib.GBTClassificationModel,
        {"maxIter": 12, "maxDepth": 4, "stepSize": 0.3},
    ),
}
KINDS = ("logistic", *_MODEL_SPECS)


def artifact_for(kind: str, include_leaks: bool = False) -> Artifact:
    """Return the transformer artifact for this kind of classifier."""
    for artifact in ARTIFACTS.values():
        if kind in artifact.serves and artifact.ttl_included == include_leaks:
            return artifact
    raise ValueError(f"kind must be one of {KINDS}")


def training_examples(
    train_df: DataFrame, transformer: FeatureTransformer, roles: ColumnRoles
) -> DataFrame:
    """Return the `features` and `label` columns, checkpointed for iterative training.

    Rows are repartitioned and sorted by row id, which balances the tasks and makes seeded sampling
    independent of the input order.
    """
    row_id = column(roles.row_id)
    return checkpoint(
        transformer.with_array(train_df)
        .repartition(row_id)
        .sortWithinPartitions(row_id)
        .select("features", column(roles.target).alias("label"))
    )


@dataclass(frozen=True)
class LogisticClassifier:
    """A logistic regression model, stored as an intercept followed by one weight per feature."""

    weights: list[float]
    kind: ClassVar[str] = "logistic"

    def score(self, df: DataFrame) -> DataFrame:
        return df.withColumn("score", predict_probability(self.weights))

    def write(self, spark: SparkSession, path: str) -> None:
        write_json(spark, f"{path}/weights.json", self.weights)


@dataclass(frozen=True)
class MllibClassifier:
    """A fitted neural network, random forest or boosted ensemble."""

    kind: str
    model: Any

    def score(self, df: DataFrame) -> DataFrame:
        # A model trained without any attacks has no positive-class probability.
        attack_probability = F.zeroifnull(
            F.get(vector_to_array(F.col("_probability")), 1)
        )
        scored_df = self.model.transform(_add_feature_vector(df, self.kind))
        return scored_df.withColumn("score", attack_probability).drop(
            "_vector", "_probability"
        )

    def write(self, spark: SparkSession, path: str) -> None:
        self.model.write().session(spark).save(path)


Classifier = LogisticClassifier | MllibClassifier


def fit_classifier(
    kind: str, examples: DataFrame, width: int, seed: int = SEED, **settings: Any
) -> Classifier:
    """Fit one of the `KINDS` to `training_examples`; `settings` override its defaults."""
    if examples.isEmpty():
        warnings.warn(
            "there are no training rows, so every score will be 0.5", stacklevel=2
        )
        return LogisticClassifier([0.0] * (width + 1))
    if kind == "logistic":
        return LogisticClassifier(fit_logistic(examples, width, **settings))
    layer_params = {"layers": [width, _HIDDEN_UNITS, 2]} if kind == "neural" else {}
    estimator = _MODEL_SPECS[kind].estimator(
        seed=seed, **_MODEL_SPECS[kind].settings | layer_params | settings
    )
    estimator.setFeaturesCol("_vector").setProbabilityCol("_probability")
    model = estimator.fit(_add_feature_vector(examples, kind))
    return MllibClassifier(kind, model.setRawPredictionCol("").setPredictionCol(""))


def read_classifier(spark: SparkSession, kind: str, path: str) -> Classifier:
    """Load a classifier saved by its `write` method."""
    if kind == "logistic":
        return LogisticClassifier(read_json(spark, f"{path}/weights.json"))
    return MllibClassifier(
        kind, _MODEL_SPECS[kind].model.read().session(spark).load(path)
    )


@dataclass(frozen=True)
class Detector:
    """Scores a cleaned batch or streaming DataFrame using only its predictor columns."""

    transformer: FeatureTransformer
    classifier: Classifier

    def score(self, df: DataFrame) -> DataFrame:
        """Add the attack probability as `score`, and the thresholded 0/1 `prediction`."""
        scored_df = self.classifier.score(self.transformer.with_array(df)).drop(
            "features"
        )
        return scored_df.withColumn(
            "prediction", (F.col("score") >= DECISION_THRESHOLD).cast("int")
        )


def _add_feature_vector(df: DataFrame, kind: str) -> DataFrame:
    """Add the feature vector. For a neural network, apply asinh so outliers do not saturate it."""
    features = (
        F.transform("features", lambda x: F.asinh(x))
        if kind == "neural"
        else "features"
    )
    return df.withColumn("_vector", array_to_vector(features))

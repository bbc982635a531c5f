"""Queries that train models using the prepared splits and transformers."""

from pyspark.sql import DataFrame, SparkSession

from flowsieve.models.detector import training_examples
from flowsieve.models.families import predict_families
from flowsieve.models.logistic import fit_logistic
from flowsieve.models.reliance import compute_permutation_importance
from flowsieve.queries.inputs import (
    read_cleaned_train_test,
    create_experiment,
    fit_transformer_on_train,
    read_stored_splits,
    read_train_split,
)
from flowsieve.roles import RAW_FLOWS, STORED_FLOWS
from flowsieve.sources.scratch import scratch_path
from flowsieve.sources.tables import create_small_df


def train_logistic_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a logistic regression on the primary linear features and score val and test."""
    return _train_and_score(spark, data_dir, "logistic")


def train_neural_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a single-hidden-layer network on the primary linear features and score val and test."""
    return _train_and_score(spark, data_dir, "neural")


def train_forest_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest on the primary tree features and score val and test."""
    return _train_and_score(spark, data_dir, "forest")


def train_boosted_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train gradient-boosted trees on the primary tree features and score val and test."""
    return _train_and_score(spark, data_dir, "boosted")


def train_leak_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the same random forest with and without the leaky columns and score val and test."""
    scores = create_experiment(spark, data_dir).ablate(
        "forest", scratch_path(spark, "ablation")
    )
    return scores.select("flow_id", "split", "label", "score", "ttl_score")


def tune_detector_on_val(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return val scores for random forests of three depths, and test scores for the best one only."""
    scores = create_experiment(spark, data_dir).tune_forest(
        scratch_path(spark, "tuning")
    )
    return scores.select("max_depth", "flow_id", "split", "label", "chosen", "score")


def train_family_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier and predict the attack family of every holdout flow."""
    return predict_families(
        *read_cleaned_train_test(spark, data_dir), RAW_FLOWS, "attack_cat"
    )


def fit_logistic_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit to convergence and return the intercept and the weight of each primary linear feature."""
    train = read_train_split(spark, data_dir)
    transformer = fit_transformer_on_train(spark, data_dir, "preprocess_linear")
    feature_names = [feature.name for feature in transformer.features]
    weights = fit_logistic(
        training_examples(train, transformer, STORED_FLOWS), len(feature_names)
    )
    rows = zip(
        range(-1, len(feature_names)),
        ["intercept", *feature_names],
        weights,
        strict=True,
    )
    return create_small_df(spark, rows, "position int, feature string, weight double")


def rank_feature_reliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank predictors by permutation importance in a random forest without the known leaky columns."""
    transformer = fit_transformer_on_train(spark, data_dir, "preprocess_tree")
    return compute_permutation_importance(
        read_stored_splits(spark, data_dir), transformer, STORED_FLOWS
    )


def _train_and_score(spark: SparkSession, data_dir: str, model_type: str) -> DataFrame:
    experiment = create_experiment(spark, data_dir)
    detector = experiment.train(model_type, scratch_path(spark, "detector"))
    return experiment.evaluate(detector, scratch_path(spark, "evaluation"))

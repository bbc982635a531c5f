"""Input readers and setup helpers shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from flowsieve.features.state import FittedState
from flowsieve.features.store import save_state
from flowsieve.features.transformers import (
    FeatureEncoder,
    FeatureTransformer,
    load_transformer,
)
from flowsieve.operators.cleaning import clean
from flowsieve.operators.evaluation import join_ground_truth
from flowsieve.operators.splitting import get_training_rows
from flowsieve.plans.train import Experiment
from flowsieve.roles import RAW_FLOWS, STORED_FLOWS
from flowsieve.sources.scratch import scratch_path
from flowsieve.sources.tables import read_table


def read_raw_train_test(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the raw training and holdout flows."""
    return read_table(spark, data_dir, "flows_train"), read_table(
        spark, data_dir, "flows_test"
    )


def read_cleaned_flows(
    spark: SparkSession, data_dir: str, table_name: str = "flows_train"
) -> DataFrame:
    """Read and clean a table of raw flows."""
    return clean(read_table(spark, data_dir, table_name), RAW_FLOWS)


def read_cleaned_train_test(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read and clean the training and holdout flows."""
    return read_cleaned_flows(spark, data_dir), read_cleaned_flows(
        spark, data_dir, "flows_test"
    )


def read_stored_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cleaned flows of the stored train, val and test splits."""
    return read_table(spark, data_dir, "flow_splits")


def read_train_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the train split of the stored flows."""
    return get_training_rows(read_stored_splits(spark, data_dir))


def fit_transformer_on_train(
    spark: SparkSession, data_dir: str, name: str
) -> FeatureTransformer:
    """Fit the named transformer on the train split."""
    return FeatureEncoder(name, STORED_FLOWS).fit(read_train_split(spark, data_dir))


def fit_and_save_artifacts(spark: SparkSession, data_dir: str) -> str:
    """Fit on the train split, save the fitted state, and return the artifacts directory."""
    artifacts_dir = scratch_path(spark, "artifacts")
    save_state(
        FittedState.fit(read_train_split(spark, data_dir), STORED_FLOWS), artifacts_dir
    )
    return artifacts_dir


def fit_and_reload_transformer(
    spark: SparkSession, data_dir: str, name: str
) -> FeatureTransformer:
    """Fit and save a transformer, then load it by name as a downstream consumer would."""
    return load_transformer(spark, fit_and_save_artifacts(spark, data_dir), name)


def read_scored_flows(
    spark: SparkSession, data_dir: str, *output_columns: str
) -> DataFrame:
    """Read each run's `prediction`, `score` or both for labelled flows, with the ground truth."""
    ground_truth = read_table(spark, data_dir, "eval_labels")
    return join_ground_truth(
        read_table(spark, data_dir, "model_scores"), ground_truth, *output_columns
    )


def create_experiment(spark: SparkSession, data_dir: str) -> Experiment:
    """Create a training experiment from the stored splits and newly fitted artifacts."""
    artifacts_dir = fit_and_save_artifacts(spark, data_dir)
    return Experiment(read_stored_splits(spark, data_dir), artifacts_dir, STORED_FLOWS)

"""Fit imputers, scalers and encoders on the train split, and apply them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowsieve.defaults import SPLITS
from flowsieve.features import numeric
from flowsieve.features.one_hot import InfrequentLevelPolicy, level_counts
from flowsieve.features.ordinal import LevelCodes
from flowsieve.features.state import FittedState
from flowsieve.features.store import load_state
from flowsieve.features.transformers import ARTIFACTS
from flowsieve.features.validation import feature_ranges
from flowsieve.functions.values import fill_missing_level
from flowsieve.plans.featurize import fit_artifacts
from flowsieve.queries.inputs import (
    read_cleaned_flows,
    read_cleaned_train_test,
    fit_transformer_on_train,
    fit_and_save_artifacts,
    fit_and_reload_transformer,
    read_stored_splits,
    read_train_split,
)
from flowsieve.roles import STORED_FLOWS
from flowsieve.session import run_concurrently
from flowsieve.sources.scratch import scratch_path
from flowsieve.sources.tables import create_small_df

_CATEGORIES = STORED_FLOWS.categorical
_CHECKS_SCHEMA = (
    "artifact string, ttl_included boolean, is_primary boolean, n_features_out int, "
    "train_rows bigint, val_rows bigint, test_rows bigint, missing_cells bigint"
)
_LINEAGE_SCHEMA = (
    "artifact string, is_primary boolean, n_features_out int, serves array<string>, "
    "flowsieve_version string, spark_version string, random_state int, "
    "train_fingerprint string, val_fingerprint string, test_fingerprint string"
)


def fit_feature_artifacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, validate and publish the four transformers, and return a summary row for each."""
    return _publish_artifacts(spark, data_dir, _CHECKS_SCHEMA)


def lineage_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four transformers, and return their software versions and data lineage."""
    return _publish_artifacts(spark, data_dir, _LINEAGE_SCHEMA)


def apply_linear_artifact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale and one-hot encode all splits with the saved primary linear transformer."""
    transformer = fit_and_reload_transformer(spark, data_dir, "preprocess_linear")
    return transformer.transform(read_stored_splits(spark, data_dir))


def apply_tree_artifact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and ordinal-encode all splits with the saved primary tree transformer."""
    transformer = fit_and_reload_transformer(spark, data_dir, "preprocess_tree")
    return transformer.transform(read_stored_splits(spark, data_dir))


def featurize_raw_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean another capture and apply the saved linear transformer with leakage columns."""
    transformer = fit_and_reload_transformer(
        spark, data_dir, "preprocess_linear_with_ttl"
    )
    return transformer.transform(read_cleaned_flows(spark, data_dir)).drop("attack_cat")


def linear_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the primary linear features of all splits, with a named column per one-hot feature."""
    transformer = fit_transformer_on_train(spark, data_dir, "preprocess_linear")
    return transformer.to_columns(read_stored_splits(spark, data_dir))


def fitted_state_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fitted medians, scales, level counts and codes after a save/load round trip."""
    return load_state(spark, fit_and_save_artifacts(spark, data_dir)).as_table()


def feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered output feature names of the four transformers."""
    state = FittedState.fit(read_train_split(spark, data_dir), STORED_FLOWS)
    rows = [
        (name, position, feature.name, feature.column_name)
        for name, artifact in ARTIFACTS.items()
        for position, feature in enumerate(artifact.build(state).features)
    ]
    schema = "artifact string, position int, feature string, column_name string"
    return create_small_df(spark, rows, schema)


def validate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the linear features of every split for missing values, and report their ranges."""
    transformer = fit_transformer_on_train(spark, data_dir, "preprocess_linear")
    return feature_ranges(read_stored_splits(spark, data_dir), transformer)


def impute_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return imputed predictors without leakage columns, for models that take string categories."""
    splits = read_stored_splits(spark, data_dir)
    numeric_cols = STORED_FLOWS.numbers(splits, include_leaks=False)
    stats = numeric.fit_numeric(read_train_split(spark, data_dir), numeric_cols)
    return (
        numeric.impute(splits, numeric_cols, stats)
        .withColumns({name: fill_missing_level(F.col(name)) for name in _CATEGORIES})
        .selectExpr("flow_id", "split", *numeric_cols, *_CATEGORIES, "label")
    )


def fit_robust_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median, quartiles and scale of every numeric predictor in train."""
    return _compute_numeric_stats(read_train_split(spark, data_dir)).drop("present")


def robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute, centre and scale the numeric predictors of all splits using train statistics."""
    splits = read_stored_splits(spark, data_dir)
    numeric_cols = STORED_FLOWS.numbers(splits)
    stats = numeric.fit_numeric(read_train_split(spark, data_dir), numeric_cols)
    return numeric.scale(splits, numeric_cols, stats).selectExpr(
        "flow_id", "split", *numeric_cols
    )


def refit_leak_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare medians and scales fitted on train and on all splits to show the leakage effect."""

    def fit_stats(df: DataFrame, prefix: str) -> DataFrame:
        stat_exprs = (f"{name} AS {prefix}_{name}" for name in ("median", "scale"))
        return _compute_numeric_stats(df).selectExpr("column_name", *stat_exprs)

    train_stats, all_stats = run_concurrently(
        spark,
        lambda: fit_stats(read_train_split(spark, data_dir), "train"),
        lambda: fit_stats(read_stored_splits(spark, data_dir), "all"),
    )
    return train_stats.join(all_stats, "column_name")


def fold_rare_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each train level's frequency rank and whether it is kept or grouped as infrequent."""
    return InfrequentLevelPolicy().explain(
        level_counts(read_train_split(spark, data_dir), _CATEGORIES)
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name of the active one-hot feature for each flow and categorical column."""
    counts = level_counts(read_train_split(spark, data_dir), _CATEGORIES)
    vocabularies = InfrequentLevelPolicy().fit(counts, _CATEGORIES)
    features = (v.feature().alias(f"{v.column_name}_feature") for v in vocabularies)
    return read_stored_splits(spark, data_dir).select("flow_id", "split", *features)


def level_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each split whose level is kept, infrequent, or unseen in train."""
    return InfrequentLevelPolicy().coverage(
        read_stored_splits(spark, data_dir), _CATEGORIES
    )


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode the holdout's categorical columns using the full raw train vocabulary."""
    train, holdout = read_cleaned_train_test(spark, data_dir)
    encoder = LevelCodes.fit(level_counts(train, _CATEGORIES))
    output_cols = {name: f"{name}_code" for name in _CATEGORIES}
    return encoder.encode(holdout.select("id", *_CATEGORIES), output_cols).select(
        "id", *output_cols.values()
    )


def _publish_artifacts(
    spark: SparkSession, data_dir: str, schema_ddl: str
) -> DataFrame:
    """Run the fitting job and return the manifest fields in `schema_ddl`, one row per artifact."""
    splits = read_stored_splits(spark, data_dir)
    schema = StructType.fromDDL(schema_ddl)
    manifest = fit_artifacts(splits, scratch_path(spark, "artifacts"), STORED_FLOWS)
    lineage = {
        "random_state": manifest["random_state"],
        **{
            f"{name}_version": version for name, version in manifest["versions"].items()
        },
        **{
            f"{split}_fingerprint": manifest["split_fingerprints"].get(split)
            for split in SPLITS
        },
    }
    entries = [
        {"artifact": name, **fields, **lineage}
        for name, fields in manifest["artifacts"].items()
    ]
    return create_small_df(
        spark, [[entry[name] for name in schema.names] for entry in entries], schema
    )


def _compute_numeric_stats(df: DataFrame) -> DataFrame:
    stats = numeric.fit_numeric(df, STORED_FLOWS.numbers(df))
    return numeric.stats_table(df.sparkSession, stats)

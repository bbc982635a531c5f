"""Data profiling queries: shape, class balance, nulls, duplicates, categories, drift and correlations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.features.numeric import fit_numeric, impute
from flowsieve.operators import distributions, duplicates, levels, profile
from flowsieve.operators.reshape import apply_to_train_and_test
from flowsieve.plans import profile as audit
from flowsieve.queries.inputs import (
    read_cleaned_train_test,
    read_raw_train_test,
    read_train_split,
)
from flowsieve.roles import RAW_FLOWS, STORED_FLOWS
from flowsieve.sources.scratch import scratch_path
from flowsieve.sources.tables import read_table


def profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full profiling report for the raw flows and return its summary."""
    return audit.profile(
        *read_raw_train_test(spark, data_dir), scratch_path(spark, "profile")
    )


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, column count and column names of each table."""
    return apply_to_train_and_test(
        *read_raw_train_test(spark, data_dir), profile.table_shape
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return class counts and proportions for train and test side by side."""
    return profile.class_balance(*read_raw_train_test(spark, data_dir), "label")


def text_column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each string column; many numeric strings indicate a numeric column stored as text."""
    return apply_to_train_and_test(
        *read_raw_train_test(spark, data_dir), profile.text_column_audit
    )


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns ranked by their missing values, and how many of those belong to attacks."""
    return apply_to_train_and_test(
        *read_raw_train_test(spark, data_dir), profile.missing_profile, "label"
    )


def numeric_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw range of each numeric predictor to expose invalid flags and outliers."""
    return apply_to_train_and_test(
        *read_raw_train_test(spark, data_dir), profile.numeric_ranges, RAW_FLOWS
    )


def duplicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate rows in each table, ignoring the ID column."""
    return apply_to_train_and_test(
        *read_raw_train_test(spark, data_dir), duplicates.duplicate_profile, RAW_FLOWS
    )


def duplicates_by_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates per attack family to show why deduplication shifts the class balance."""
    train, test = read_raw_train_test(spark, data_dir)
    return apply_to_train_and_test(
        train, test, duplicates.duplicates_by_family, RAW_FLOWS, "attack_cat"
    )


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return train and test row counts per level, flagging levels found in only one table."""
    return levels.compute_category_drift(_compare_raw_levels(spark, data_dir))


def category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the train, test, train-only and test-only levels of each categorical column."""
    return levels.compute_category_cardinality(
        _compare_raw_levels(spark, data_dir), RAW_FLOWS.categorical
    )


def sorted_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized train levels in sorted order, with their row counts."""
    train = read_table(spark, data_dir, "flows_train")
    counts = levels.count_levels(train, RAW_FLOWS.categorical, train_rows=F.lit(True))
    return levels.sort_train_levels(counts)


def _compare_raw_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return levels.compare_levels(
        *read_raw_train_test(spark, data_dir), RAW_FLOWS.categorical
    )


def numeric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift between train and test for each cleaned numeric predictor."""
    train, test = read_cleaned_train_test(spark, data_dir)
    return distributions.compute_numeric_drift(
        train, test, RAW_FLOWS.numbers(train), RAW_FLOWS.target
    )


def predictor_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Spearman correlations among the train split's imputed numeric predictors and label."""
    train = read_train_split(spark, data_dir)
    stats = fit_numeric(train, STORED_FLOWS.numbers(train))
    imputed_df = impute(train, list(stats), stats)
    columns = [*stats, STORED_FLOWS.target]
    return distributions.compute_rank_correlations(
        imputed_df, columns, STORED_FLOWS.row_id
    )

"""Queries that clean, deduplicate, decontaminate and split the data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.defaults import SPLITS
from flowsieve.operators import cleaning, duplicates, splitting, twins
from flowsieve.operators.reshape import apply_to_train_and_test
from flowsieve.plans.merge import TrainingStore
from flowsieve.plans.prepare import StageCounts, prepare
from flowsieve.queries.inputs import (
    read_cleaned_flows,
    read_cleaned_train_test,
    read_raw_train_test,
    read_stored_splits,
)
from flowsieve.roles import RAW_FLOWS, ColumnRoles
from flowsieve.sources.scratch import checkpoint, scratch_path
from flowsieve.sources.split_store import SplitStore
from flowsieve.sources.tables import read_table, create_small_df, write_report

_MANIFEST_SCHEMA = (
    "raw_train_rows bigint, raw_test_rows bigint, is_ftp_login_max_before_clamp bigint, "
    "duplicates_removed bigint, overlap_removed bigint, rows_left bigint, train_rows bigint, "
    "val_rows bigint, test_rows bigint, random_state int, val_fraction double, "
    "feature_columns array<string>"
)
_DOCUMENT_ROLES = ColumnRoles(row_id="doc_id", target="toxic", categorical=("lang",))


def prepare_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the train, val and test splits from the raw flows, then read them back."""
    return prepare(
        *read_raw_train_test(spark, data_dir), scratch_path(spark, "splits")
    ).read()


def split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the splits from the raw flows, and report the size and class balance of each."""
    return splitting.compute_split_balance(prepare_splits(spark, data_dir), "label")


def split_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a JSON manifest of preparation row counts and the settings to reproduce the splits."""
    manifest = StageCounts.count(*read_raw_train_test(spark, data_dir)).manifest()
    manifest_df = create_small_df(spark, [list(manifest.values())], _MANIFEST_SCHEMA)
    return write_report(manifest_df, scratch_path(spark, "manifest"))


def class_balance_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count and class balance after each preparation stage."""
    return StageCounts.count(*read_raw_train_test(spark, data_dir)).balance(spark)


def split_store_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one directory per split, then read back only the labels to report class balance."""
    store = SplitStore(spark, scratch_path(spark, "splits"))
    store.write(read_stored_splits(spark, data_dir))
    train, val, test = (store.read(split).select("split", "label") for split in SPLITS)
    return splitting.compute_split_balance(train.union(val).union(test), "label")


def clean_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stateless cleaning rules to all raw train and test flows."""
    return apply_to_train_and_test(
        *read_raw_train_test(spark, data_dir), cleaning.clean, RAW_FLOWS
    )


def cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values changed by each cleaning rule in train and in test."""
    return apply_to_train_and_test(
        *read_raw_train_test(spark, data_dir), cleaning.cleaning_impact, RAW_FLOWS
    )


def features_and_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the primary model's features and target from the cleaned training flows.

    The attack category and leakage columns are excluded.
    """
    return cleaning.select_features_and_target(
        read_cleaned_flows(spark, data_dir), RAW_FLOWS, include_leaks=False
    )


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the cleaned training records, returning each group's first row and row count."""
    return duplicates.deduplicate(read_cleaned_flows(spark, data_dir), RAW_FLOWS)


def holdout_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout's distinct feature patterns, which must not appear in train."""
    return duplicates.distinct_patterns(
        read_cleaned_flows(spark, data_dir, "flows_test"), RAW_FLOWS
    )


def remove_holdout_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop cleaned training rows whose feature pattern is in the holdout, without deduplicating."""
    return twins.remove_overlapping_rows(
        *read_cleaned_train_test(spark, data_dir), RAW_FLOWS
    )


def row_fates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each raw training row as kept, duplicate or overlap, with the matching row ids."""
    return twins.classify_training_rows(
        *read_cleaned_train_test(spark, data_dir), RAW_FLOWS
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the raw training rows into train and val with exact sizes, stratified by label."""
    labels = read_table(spark, data_dir, "flows_train").select("id", "label")
    return splitting.stratified_split(labels, "label", F.col("id"))


def merge_new_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a training store, merge the feed into it, and return the resulting records."""
    train, holdout = read_raw_train_test(spark, data_dir)
    store = TrainingStore(spark, scratch_path(spark, "training-store"))
    store.create(train, holdout)
    store.merge(read_table(spark, data_dir, "flow_feed"), holdout)
    return store.records().select(
        "origin", "id", "label", "train_copies", "feed_copies"
    )


def prepare_other_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and split labelled documents, reusing the operators with different column roles.

    The output omits the text, so it is replaced by its SHA-256 hash to reduce shuffle size.
    """
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", F.unhex(F.sha2("text", 256)).alias("text"), "lang"
    )
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    labelled = documents.join(labels.filter(F.col("toxic").isin(0, 1)), "doc_id")
    deduplicated = duplicates.deduplicate(
        cleaning.clean(labelled, _DOCUMENT_ROLES), _DOCUMENT_ROLES
    )
    return splitting.stratified_split(
        checkpoint(deduplicated.drop("text")), "toxic", F.col("doc_id")
    )

"""Queries that detect data leakage: columns that leak the label, and train/holdout overlap."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.functions import values
from flowsieve.operators import (
    duplicates,
    leaks,
    near_twins,
    overlap,
    profile,
    rule_search,
    twins,
)
from flowsieve.queries.inputs import (
    read_cleaned_flows,
    read_cleaned_train_test,
    read_raw_train_test,
    read_stored_splits,
)
from flowsieve.roles import RAW_FLOWS, STORED_FLOWS
from flowsieve.sources.tables import read_table


def top_values_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four most frequent values of each leakage column per class."""
    return profile.get_top_values(_count_leak_values(spark, data_dir))


def class_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 60-bin histogram of each leakage column per class."""
    return profile.compute_histogram(_count_leak_values(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy of predicting attack from a high source TTL at each threshold."""
    train = read_table(spark, data_dir, "flows_train")
    return leaks.sweep_thresholds(train, "sttl", "label").drop("n_rows")


def threshold_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each holdout flow using the TTL threshold with the best training accuracy."""
    best_rule = threshold_sweep(spark, data_dir).filter("is_best").first()
    threshold = F.lit(best_rule and best_rule.threshold).cast("int")
    prediction = values.threshold_rule(F.col("sttl"), threshold)
    return read_table(spark, data_dir, "flows_test").select(
        "id", "label", threshold.alias("threshold"), prediction.alias("prediction")
    )


def leak_scan_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most accurate single-threshold rule for each numeric feature."""
    train = read_cleaned_flows(spark, data_dir)
    return rule_search.find_best_rules(train, RAW_FLOWS.numbers(train), "label")


def leak_scan_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each string column predicts the label on its own.

    This shows why the attack category is excluded from the features.
    """
    columns = [*RAW_FLOWS.categorical, *RAW_FLOWS.annotations]
    return leaks.compute_level_purity(
        read_table(spark, data_dir, "flows_train"), columns, "label"
    )


def leak_rule_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a depth-3 tree of threshold rules to find columns that jointly leak the label."""
    train = read_cleaned_flows(spark, data_dir)
    return rule_search.fit_rule_tree(train, RAW_FLOWS.numbers(train), "label")


def overlap_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw train and test rows that also appear in the other set, ignoring the id."""
    return overlap.count_record_overlap(
        *read_raw_train_test(spark, data_dir), RAW_FLOWS
    )


def overlap_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count overlap under each definition to reconcile the audit and preparation counts."""
    return overlap.reconcile_overlap(*read_raw_train_test(spark, data_dir), RAW_FLOWS)


def most_repeated_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent feature patterns in train, with label and holdout row counts."""
    return overlap.find_most_repeated_patterns(
        *read_cleaned_train_test(spark, data_dir), RAW_FLOWS
    )


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the feature patterns labelled as both normal and attack in train."""
    return duplicates.find_label_conflicts(
        read_cleaned_flows(spark, data_dir), RAW_FLOWS
    )


def split_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate flows within and across the stored train, val and test splits."""
    return overlap.compute_split_leakage(
        read_stored_splits(spark, data_dir), STORED_FLOWS
    )


def memorized_test_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a memorization baseline on test, without removing holdout overlap from train."""
    return overlap.score_memorization_baseline(
        *read_cleaned_train_test(spark, data_dir), RAW_FLOWS
    )


def near_twin_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each holdout flow's closest near-duplicate in the prepared training data.

    Near-duplicates differ in at most two features.
    """
    train, holdout = read_cleaned_train_test(spark, data_dir)
    prepared = twins.drop_marked_overlap(
        twins.deduplicate_and_mark_overlap(train, holdout, RAW_FLOWS)
    )
    return near_twins.near_twins(prepared, holdout, RAW_FLOWS)


def _count_leak_values(spark: SparkSession, data_dir: str) -> DataFrame:
    train = read_table(spark, data_dir, "flows_train")
    return profile.count_values_by_class(train, RAW_FLOWS.leaks, "label")
